"""Dated copies of a table: the copy in force at a date, and histories with validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(left: DataFrame, right: DataFrame, left_time: str, right_time: str, by: Sequence[str] = ()) -> DataFrame:
    """Each left row with the latest right row of the same ``by`` keys at or before its time.

    Right rows must have a unique time within their keys; where none is early enough, their
    columns are null. Both sides are merged into one ordered sequence per key, so no pair of rows
    is compared. Null keys equal each other. Without ``by`` keys all rows form one sequence: only for small tables such
    as calendars.
    """
    keys = list(by)
    added = [c for c in right.columns if c not in keys]
    tagged = right.select(*keys, F.col(right_time).alias("_time"), F.struct(*added).alias("_match"), F.lit(0).alias("_side"))
    rows = left.select(*keys, F.col(left_time).alias("_time"), F.struct(*left.columns).alias("_row"), F.lit(1).alias("_side"))
    order = Window.partitionBy(*keys).orderBy("_time", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = tagged.unionByName(rows, allowMissingColumns=True).withColumn("_match", F.last("_match", ignorenulls=True).over(order))
    matched = merged.where("_side = 1")
    return matched.select("_row.*", *[F.col("_match")[c].alias(c) for c in added])


def validity_intervals(copies: DataFrame, key: str, state: Sequence[str], time: str = "valid_from") -> DataFrame:
    """Turn full copies, one row per ``key`` and copy, into one row per unbroken run of equal states.

    Returns ``key``, the ``state`` columns, ``valid_from`` (of the run's first copy) and ``valid_to``: the date
    of the first copy after the run, null while it lasts. Nulls are equal to each other. A key that
    is missing from a copy starts a new run when it is back. The dates of the copies alone form
    one sequence; rows are only ordered within their key.
    """
    in_time = Window.orderBy(time)
    dates = copies.select(time).distinct().select(time, F.row_number().over(in_time).alias("_copy"), F.lead(time).over(in_time).alias("_next"))
    placed = copies.join(dates, time).select(key, time, "_copy", "_next", F.struct(*state).alias("_state"))
    per_key = Window.partitionBy(key).orderBy("_copy")
    continues = (F.lag("_copy").over(per_key) == F.col("_copy") - 1) & F.lag("_state").over(per_key).eqNullSafe(F.col("_state"))
    runs = placed.withColumn("_starts", (~F.coalesce(continues, F.lit(False))).cast("int")).withColumn("_run", F.sum("_starts").over(per_key))
    spans = runs.groupBy(key, "_run").agg(
        F.min_by("_state", "_copy").alias("_state"), F.min(time).alias("valid_from"), F.max_by("_next", "_copy").alias("valid_to")
    )
    return spans.select(key, *[F.col("_state")[c].alias(c) for c in state], "valid_from", "valid_to")
