"""Time-series windows and rollups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackline.functions.dates import month_end, period_month
from trackline.schemas import MONTHLY_AGGREGATION


def date_window(df: DataFrame, period_col: str = "period") -> DataFrame:
    """One row: first day of the earliest month and last day of the latest month.

    Periods are compared as months, so the aggregation is a global min/max with a
    partial aggregate per task.
    """
    month = period_month(F.col(period_col))
    return df.where(F.col(period_col).isNotNull()).agg(
        F.min(month).alias("start_date"), month_end(F.max(month)).alias("end_date")
    )


# Sums are accumulated as exact decimals of this type, so that they do not depend on the
# order rows arrive in: the same days give bit-identical monthly values on any cluster,
# and identical station-months can be merged by exact comparison.
EXACT_SUM_TYPE = "decimal(30,8)"


def exact_sum(c: Column) -> Column:
    """Order-independent sum of a double column, as a double (null when no values)."""
    return F.sum(c.cast(EXACT_SUM_TYPE)).cast("double")


def exact_mean(c: Column) -> Column:
    """Order-independent mean of a double column: the exact sum divided by the count."""
    return exact_sum(c) / F.count(c)


def monthly_aggregates(spec: Mapping[str, str] = MONTHLY_AGGREGATION) -> list:
    """Aggregate expressions for a daily-to-monthly rollup.

    Inputs must have NaN already turned to null. Means, maxima and minima of no values are
    null; a sum of no values is 0. Sums and means are exact in the inputs' first 8 decimals.
    """
    out = []
    for col, how in spec.items():
        c = F.col(col)
        if how == "mean":
            out.append(exact_mean(c).alias(col))
        elif how == "max":
            out.append(F.max(c).alias(col))
        elif how == "min":
            out.append(F.min(c).alias(col))
        elif how == "sum":
            out.append(F.coalesce(exact_sum(c), F.lit(0.0)).alias(col))
        else:
            raise ValueError(f"unknown aggregation {how!r} for {col}")
    return out


def monthly_rollup(
    daily: DataFrame,
    keys: Sequence[str],
    date_col: str = "obs_date",
    spec: Mapping[str, str] = MONTHLY_AGGREGATION,
) -> DataFrame:
    """Reduce daily rows to one row per key and month (first day of the month)."""
    return daily.groupBy(*keys, F.trunc(F.col(date_col), "MM").alias("month")).agg(*monthly_aggregates(spec))


def union_by_name(*frames: DataFrame) -> DataFrame:
    """Stack frames by column name, keeping duplicates; missing columns become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def fallback_if_empty(primary: DataFrame, saved: DataFrame) -> DataFrame:
    """``primary`` when it has rows, else ``saved``; decided without collecting data.

    The saved rows are kept only when ``primary`` has none, through a scalar subquery
    over ``primary``'s row count.
    """
    has_primary = primary.limit(1).select(F.count(F.lit(1)) > 0).scalar()
    return primary.unionByName(saved.where(~has_primary))
