"""Punctuality lines as a stream: latest revisions, station-month totals with retraction, late lines.

Each job merges micro-batches into tables partitioned by month. State is versioned by
micro-batch, so one that is repeated after a stop starts from the same state and writes the
same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackline.functions.dates import period_month
from trackline.operators.dedup import keep_last
from trackline.plans.punctuality import latest_revision, with_route_month
from trackline.schemas import ROUTE, ROUTE_MONTH, ddl_schema, schema_of
from trackline.streaming.tables import (
    FILES_PER_BATCH,
    one_of,
    overwrite_partitions,
    read_current,
    read_or_empty,
    read_stream,
    run_to_end,
    touched_values,
    write_version,
)


def _null_safe_on(left: DataFrame, right: DataFrame, cols) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


# Latest revision ----------------------------------------------------------------------


# Route buckets per month partition of the latest-revision table: a late revision
# rewrites only its own bucket of its month.
ROUTE_BUCKETS = 8
LATEST_PARTITIONS = ["period_month", "route_bucket"]


def _with_partition(df: DataFrame) -> DataFrame:
    """Add the partition of each line; periods that name no month share one."""
    month = F.coalesce(F.date_format(period_month(F.col("period")), "yyyy-MM"), F.lit("none"))
    bucket = F.pmod(F.xxhash64(*ROUTE), F.lit(ROUTE_BUCKETS)).cast("int")
    return df.withColumns({"period_month": month, "route_bucket": bucket})


def latest_table_schema():
    partition = [T.StructField("period_month", T.StringType()), T.StructField("route_bucket", T.IntegerType())]
    return T.StructType(schema_of("punctuality").fields + partition)


def read_latest(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The latest-revision table with its partition columns, as of now or ``before`` a micro-batch."""
    return read_current(spark, table, latest_table_schema(), LATEST_PARTITIONS, before)


def touched_latest(spark: SparkSession, table: str, incoming: DataFrame, before: int) -> DataFrame:
    """Rows of the latest table in the (month, bucket) partitions that ``incoming`` touches.

    Partition filters on the touched months and buckets prune the read; a semi-join keeps
    exactly the touched combinations.
    """
    touched = incoming.select(*LATEST_PARTITIONS).distinct().checkpoint()
    existing = read_latest(spark, table, before)
    for c in LATEST_PARTITIONS:
        existing = existing.where(one_of(c, touched_values(touched, c)))
    return existing.join(touched, LATEST_PARTITIONS, "left_semi")


def merge_latest_into(spark: SparkSession, lines: DataFrame, table: str, version: int) -> None:
    """Merge the lines of micro-batch ``version`` into the latest-revision table, which keeps their columns.

    The table is partitioned by month and route bucket; only touched partitions are read and
    written anew. Merging a version again gives the same table.
    """
    incoming = _with_partition(with_route_month(lines))
    existing = touched_latest(spark, table, incoming, version).select(*incoming.columns)
    # All lines of a route-month are in one partition of the table, so rows are shuffled once.
    merged = existing.unionByName(incoming).repartition(*LATEST_PARTITIONS)
    write_version(keep_last(merged, [*LATEST_PARTITIONS, *ROUTE_MONTH]), table, version, LATEST_PARTITIONS)


def stream_latest_revision(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Keep ``table`` holding the latest line of every route-month as lines stream in."""
    stream = read_stream(spark, source, schema_of("punctuality"), max_files_per_trigger)
    run_to_end(stream, lambda batch, batch_id: merge_latest_into(spark, batch, table, batch_id), checkpoint)
    return read_latest(spark, table).select(*schema_of("punctuality").fieldNames())


# Station-month totals with retraction ---------------------------------------------------

DELTA_DDL = (
    "departure_station string, routes bigint, planned_sum bigint, planned_n bigint, "
    "cancelled_sum bigint, cancelled_n bigint, late_sum bigint, late_n bigint, "
    "late_full bigint, run_full bigint, month date, batch_id bigint"
)

TOTALS_DDL = (
    "departure_station string, routes bigint, planned_trains bigint, cancelled_trains bigint, "
    "late_arrivals bigint, late_arrival_rate double, month date"
)


COUNTED_COLUMNS = ["row_id", *ROUTE_MONTH, "planned_trains", "cancelled_trains", "late_arrivals"]


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    """What each latest line adds to its station-month (``sign`` -1 takes it back)."""
    full = F.col("planned_trains").isNotNull() & F.col("cancelled_trains").isNotNull() & F.col("late_arrivals").isNotNull()
    s = F.lit(sign).cast("bigint")

    def part(c: str) -> Column:
        return s * F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    def present(c: str) -> Column:
        return s * F.col(c).isNotNull().cast("bigint")

    return rows.select(
        "departure_station",
        period_month(F.col("period")).alias("month"),
        s.alias("routes"),
        part("planned_trains").alias("planned_sum"),
        present("planned_trains").alias("planned_n"),
        part("cancelled_trains").alias("cancelled_sum"),
        present("cancelled_trains").alias("cancelled_n"),
        part("late_arrivals").alias("late_sum"),
        present("late_arrivals").alias("late_n"),
        (s * F.when(full, F.col("late_arrivals")).otherwise(0)).alias("late_full"),
        (s * F.when(full, F.col("planned_trains") - F.col("cancelled_trains")).otherwise(0)).alias("run_full"),
    )


def batch_deltas(spark: SparkSession, lines: DataFrame, latest_table: str, version: int) -> DataFrame:
    """Per station-month change from micro-batch ``version``: new winning lines added, replaced lines retracted."""
    cols = lines.columns
    incoming = _with_partition(latest_revision(lines)).checkpoint()
    old = touched_latest(spark, latest_table, incoming, version).select(*cols)
    incoming = incoming.select(*cols)
    n, o = incoming.alias("n"), old.alias("o")
    joined = n.join(o, _null_safe_on(n, o, ROUTE_MONTH), "left")
    winners = joined.where(F.col("o.row_id").isNull() | (F.col("n.row_id") > F.col("o.row_id")))
    added = _contributions(winners.select("n.*"), 1)
    retracted = _contributions(winners.where(F.col("o.row_id").isNotNull()).select("o.*"), -1)
    sums = [F.sum(c).alias(c) for c in ["routes", "planned_sum", "planned_n", "cancelled_sum", "cancelled_n", "late_sum", "late_n", "late_full", "run_full"]]
    return added.unionByName(retracted).groupBy("departure_station", "month").agg(*sums)


def totals_from_deltas(deltas: DataFrame) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ["routes", "planned_sum", "planned_n", "cancelled_sum", "cancelled_n", "late_sum", "late_n", "late_full", "run_full"]]
    agg = deltas.groupBy("departure_station", "month").agg(*sums).where(F.col("routes") > 0)
    return agg.select(
        "departure_station",
        F.col("routes").cast("bigint"),
        F.when(F.col("planned_n") > 0, F.col("planned_sum")).cast("bigint").alias("planned_trains"),
        F.when(F.col("cancelled_n") > 0, F.col("cancelled_sum")).cast("bigint").alias("cancelled_trains"),
        F.when(F.col("late_n") > 0, F.col("late_sum")).cast("bigint").alias("late_arrivals"),
        F.when(F.col("run_full") > 0, F.col("late_full") / F.col("run_full")).alias("late_arrival_rate"),
        "month",
    )


def stream_station_totals(
    spark: SparkSession,
    source: str,
    work_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Keep per-station monthly totals current; a revision retracts the line it replaces.

    Tables below ``work_dir``: ``latest`` (counts of the latest line per route-month), ``deltas`` (signed
    changes per micro-batch, partitioned by month and micro-batch) and ``totals``.
    """
    latest, deltas_path, totals = f"{work_dir}/latest", f"{work_dir}/deltas", f"{work_dir}/totals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*COUNTED_COLUMNS)
        delta = batch_deltas(spark, batch, latest, batch_id).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        delta = delta.checkpoint()
        overwrite_partitions(delta.select(*ddl_schema(DELTA_DDL).fieldNames()), deltas_path, ["month", "batch_id"])
        merge_latest_into(spark, batch, latest, batch_id)
        months = touched_values(delta, "month")
        if months:
            affected = read_or_empty(spark, deltas_path, ddl_schema(DELTA_DDL)).where(one_of("month", months))
            fresh = totals_from_deltas(affected).checkpoint()
            overwrite_partitions(fresh.select(*ddl_schema(TOTALS_DDL).fieldNames()), totals, ["month"])

    stream = read_stream(spark, source, schema_of("punctuality"), max_files_per_trigger)
    run_to_end(stream, handle, checkpoint)
    return read_or_empty(spark, totals, ddl_schema(TOTALS_DDL)).select(
        "departure_station", "month", "routes", "planned_trains", "cancelled_trains", "late_arrivals", "late_arrival_rate"
    )


# Late lines -----------------------------------------------------------------------------

LATE_DDL = "row_id bigint, period string, latest_seen_period string, batch_id bigint"
SEEN_DDL = (
    "departure_station string, arrival_station string, service string, max_period string"
)


def late_in_batch(lines: DataFrame, seen: DataFrame, block_size: int = 1 << 16) -> DataFrame:
    """Lines whose route already had a line with the same or a later period.

    The latest period seen before a line is the larger of the route's state from earlier
    micro-batches and the maximum over the route's lower row_ids in this one. That running
    maximum is computed by blocks of ``block_size`` consecutive row_ids, so no window holds
    more than one block of a route, however many lines the route has: the maximum per
    route and block (one row per block), a running maximum over the route's earlier blocks,
    and a running maximum inside each route-block.
    """
    usable = lines.where(
        F.col("period").isNotNull() & F.col("departure_station").isNotNull() & F.col("arrival_station").isNotNull()
    ).select("row_id", "period", *ROUTE, F.floor(F.col("row_id") / block_size).alias("_block"))
    per_block = usable.groupBy(*ROUTE, "_block").agg(F.max("period").alias("_block_max"))
    earlier = Window.partitionBy(*ROUTE).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_block.select(*ROUTE, "_block", F.max("_block_max").over(earlier).alias("_before_block"))
    inside = Window.partitionBy(*ROUTE, "_block").orderBy("row_id").rowsBetween(Window.unboundedPreceding, -1)
    running = usable.withColumn("_in_block", F.max("period").over(inside))
    r = running.alias("r")
    c = carried.alias("c")
    with_blocks = r.join(c, _null_safe_on(r, c, ROUTE) & (F.col("r._block") == F.col("c._block")), "left").select(
        "r.row_id", "r.period", *[F.col(f"r.{k}").alias(k) for k in ROUTE], "r._in_block", "c._before_block"
    )
    s_ = seen.alias("s")
    w = with_blocks.alias("w")
    joined = w.join(s_, _null_safe_on(w, s_, ROUTE), "left")
    prior = F.greatest(F.col("w._in_block"), F.col("w._before_block"), F.col("s.max_period"))
    return joined.select(
        F.col("w.row_id").alias("row_id"), F.col("w.period").alias("period"), prior.alias("latest_seen_period")
    ).where(F.col("latest_seen_period") >= F.col("period"))


def stream_late_lines(
    spark: SparkSession, source: str, work_dir: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Flag lines arriving after a line of their route with the same or a later month.

    State per route (the latest period seen) lives in ``work_dir/seen``; flagged lines are
    written per micro-batch to ``work_dir/late``. All waiting files form one micro-batch
    unless limited, since lines are judged in the order of ``row_id`` within a micro-batch.
    """
    late_path, seen_path = f"{work_dir}/late", f"{work_dir}/seen"

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = read_current(spark, seen_path, ddl_schema(SEEN_DDL), before=batch_id)
        late = late_in_batch(batch, seen).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        overwrite_partitions(late, late_path, ["batch_id"])
        batch_max = (
            batch.where(F.col("period").isNotNull() & F.col("departure_station").isNotNull() & F.col("arrival_station").isNotNull())
            .groupBy(*ROUTE)
            .agg(F.max("period").alias("max_period"))
        )
        merged = seen.unionByName(batch_max).groupBy(*ROUTE).agg(F.max("max_period").alias("max_period")).checkpoint()
        write_version(merged, seen_path, batch_id)

    stream = read_stream(spark, source, schema_of("punctuality"), max_files_per_trigger)
    run_to_end(stream, handle, checkpoint)
    return read_or_empty(spark, late_path, ddl_schema(LATE_DDL)).select("row_id", "period", "latest_seen_period")


# Expected results as DuckDB SQL, over the input tables as views -----------------------

LATE_LINE_DETECTION_SQL = """
SELECT row_id, period, latest_seen_period FROM (
  SELECT row_id, period, max(period) OVER (
           PARTITION BY departure_station, arrival_station, service ORDER BY row_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_seen_period
  FROM punctuality
  WHERE period IS NOT NULL AND departure_station IS NOT NULL AND arrival_station IS NOT NULL
) WHERE latest_seen_period >= period"""
