"""Weather observations and fetch attempts as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.functions.records import is_rate_limited
from trackline.operators.cleaning import nan_to_null_all
from trackline.operators.joins import anti_join_null_safe
from trackline.plans.weather import MONTHLY_COLUMNS, POSITION, monthly_for_stations
from trackline.schemas import WEATHER_DAILY_DDL, WEATHER_MEASURES, ddl_schema, schema_of
from trackline.streaming.tables import (
    FILES_PER_BATCH,
    one_of,
    overwrite_partitions,
    read_or_empty,
    read_stream,
    run_to_end,
    touched_values,
)

DAILY_COLUMNS = [*POSITION, "obs_date", *WEATHER_MEASURES]
ACCEPTED_DDL = WEATHER_DAILY_DDL + ", obs_month date"


def accept_new_rows(spark: SparkSession, batch: DataFrame, accepted_path: str) -> list:
    """Append the micro-batch's rows not seen before (all columns equal, NaN = NaN, null = null).

    Returns the months the new rows fall in. Already accepted rows are looked up only in the
    month partitions the micro-batch touches. Replaying a micro-batch appends nothing twice.
    """
    rows = batch.select(*DAILY_COLUMNS).distinct().withColumn("obs_month", F.trunc("obs_date", "MM"))
    rows = rows.checkpoint()
    months = touched_values(rows, "obs_month")
    if not months:
        return months
    seen = read_or_empty(spark, accepted_path, ddl_schema(ACCEPTED_DDL)).where(one_of("obs_month", months))
    fresh = anti_join_null_safe(rows, seen, DAILY_COLUMNS + ["obs_month"]).checkpoint()
    fresh.write.mode("append").partitionBy("obs_month").parquet(accepted_path)
    return months


def stream_daily_dedup(
    spark: SparkSession, source: str, accepted_path: str, checkpoint: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Pass each distinct daily row through once, appending accepted rows per micro-batch."""
    stream = read_stream(spark, source, schema_of("weather_daily"), max_files_per_trigger)
    run_to_end(stream, lambda batch, batch_id: accept_new_rows(spark, batch, accepted_path), checkpoint)
    return read_or_empty(spark, accepted_path, ddl_schema(ACCEPTED_DDL)).select(*DAILY_COLUMNS)


MONTHLY_DDL = (
    "station string, " + ", ".join(f"{m} double" for m in WEATHER_MEASURES) + ", month date"
)


def stream_monthly_weather(
    spark: SparkSession,
    source: str,
    stations: DataFrame,
    start,
    end,
    work_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Keep station-month weather current as daily rows land; late rows rewrite their months.

    ``stations`` (station, latitude, longitude) and the window [start, end] are fixed for
    the run. Accepted daily rows live in ``work_dir/daily``; the output, partitioned by
    month, in ``work_dir/monthly``. Each micro-batch recomputes exactly the months it
    touched from the accepted rows, so a replay gives the same table.
    """
    accepted, monthly = f"{work_dir}/daily", f"{work_dir}/monthly"
    fixed = stations.select("station", *POSITION).checkpoint()

    def handle(batch: DataFrame, batch_id: int) -> None:
        inside = batch.where(F.col("obs_date").between(start, end))
        months = accept_new_rows(spark, inside, accepted)
        if not months:
            return
        daily = read_or_empty(spark, accepted, ddl_schema(ACCEPTED_DDL)).where(one_of("obs_month", months))
        fresh = monthly_for_stations(nan_to_null_all(daily.select(*DAILY_COLUMNS)), fixed).checkpoint()
        overwrite_partitions(fresh.select(*ddl_schema(MONTHLY_DDL).fieldNames()), monthly, ["month"])

    stream = read_stream(spark, source, schema_of("weather_daily"), max_files_per_trigger)
    run_to_end(stream, handle, checkpoint)
    return read_or_empty(spark, monthly, ddl_schema(MONTHLY_DDL)).select(*MONTHLY_COLUMNS)


# Fetch attempts -------------------------------------------------------------------------

STATUS_DDL = (
    "latitude double, longitude double, window_start date, window_end date, attempts bigint, "
    "last_status string, last_error_text string, last_attempt_at timestamp"
)


def fetch_status_stream(attempts: DataFrame) -> DataFrame:
    """Per requested position and window: distinct attempts and the latest attempt's outcome.

    Copies of a logged line are dropped by ``attempt_id`` in the state store; the latest
    attempt is the maximum of (attempted_at, attempt_id), whatever order lines arrive in.
    """
    unique = attempts.dropDuplicates(["attempt_id"])
    last = F.max(F.struct("attempted_at", "attempt_id", "status", "error_text"))
    return unique.groupBy("latitude", "longitude", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("attempts"), last.alias("_last")
    )


def stream_fetch_status(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Maintain the current fetch status per request; the table is replaced by each update."""
    stream = fetch_status_stream(read_stream(spark, source, schema_of("fetch_log"), max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "latitude",
            "longitude",
            "window_start",
            "window_end",
            F.col("attempts").cast("bigint"),
            F.col("_last.status").alias("last_status"),
            F.col("_last.error_text").alias("last_error_text"),
            F.col("_last.attempted_at").alias("last_attempt_at"),
        ).write.mode("overwrite").parquet(table)

    run_to_end(stream, handle, checkpoint, output_mode="complete")
    return read_or_empty(spark, table, ddl_schema(STATUS_DDL))


WINDOW_DDL = "window_start timestamp, attempts bigint, failures bigint, rate_limited bigint"


def error_rate_stream(attempts: DataFrame, width: str = "1 hour") -> DataFrame:
    """Attempts, failures and rate-limited failures per tumbling window of attempt time."""
    unique = attempts.dropDuplicates(["attempt_id"])
    failed = F.col("status") == "error"
    return unique.groupBy(F.window("attempted_at", width).alias("w")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(failed.cast("bigint")).alias("failures"),
        F.sum((failed & is_rate_limited(F.col("error_text"))).cast("bigint")).alias("rate_limited"),
    )


def stream_error_rates(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Hourly attempt and failure counts; late attempts update their own window."""
    stream = error_rate_stream(read_stream(spark, source, schema_of("fetch_log"), max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("w.start").alias("window_start"),
            F.col("attempts").cast("bigint"),
            F.coalesce(F.col("failures"), F.lit(0)).cast("bigint").alias("failures"),
            F.coalesce(F.col("rate_limited"), F.lit(0)).cast("bigint").alias("rate_limited"),
        ).write.mode("overwrite").parquet(table)

    run_to_end(stream, handle, checkpoint, output_mode="complete")
    return read_or_empty(spark, table, ddl_schema(WINDOW_DDL))


# Expected results as DuckDB SQL, over the input tables as views -----------------------

FETCH_LOG_STREAM_STATUS_SQL = """
WITH attempts AS (SELECT DISTINCT * FROM fetch_log),
ranked AS (
  SELECT *, count(*) OVER w AS attempts,
         row_number() OVER (PARTITION BY latitude, longitude, window_start, window_end
                            ORDER BY attempted_at DESC, attempt_id DESC) AS rn
  FROM attempts WINDOW w AS (PARTITION BY latitude, longitude, window_start, window_end)
)
SELECT latitude, longitude, window_start, window_end, attempts, status AS last_status,
       error_text AS last_error_text, attempted_at AT TIME ZONE 'UTC' AS last_attempt_at
FROM ranked WHERE rn = 1"""

FETCH_ERROR_RATE_WINDOWS_SQL = """
WITH attempts AS (SELECT DISTINCT * FROM fetch_log)
SELECT date_trunc('hour', attempted_at AT TIME ZONE 'UTC') AS window_start, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'error') AS failures,
       count(*) FILTER (WHERE status = 'error' AND (lower(error_text) LIKE '%429%' OR lower(error_text) LIKE '%rate limit%'
             OR lower(error_text) LIKE '%too many requests%' OR lower(error_text) LIKE '%quota%')) AS rate_limited
FROM attempts GROUP BY 1"""
