"""The weather stage: asking for station positions batch by batch, in runs that may stop anywhere.

Every batch of answers is saved before the next one is asked for. A run starts from what the folder
holds: positions without a saved answer are asked for, whether their batch never ran, failed or
can no longer be read.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.functions.records import is_rate_limited
from trackline.operators.dedup import assign_batches
from trackline.plans.stations import stations_from_tables
from trackline.plans.weather import (
    POSITION,
    expand_series,
    monthly_for_stations,
    observations_in_window,
    request_plan,
    responses_done,
    window_bounds,
)
from trackline.schemas import REQUEST_BATCH_SIZE, WEATHER_MEASURES, ddl_schema
from trackline.session import state_path, work_path
from trackline.sources.files import scan_batches, unreadable_files, write_parquet, write_sorted_parquet
from trackline.sources.lookup import batched_lookup
from trackline.sources.tables import Tables

REQUEST_KEY = [*POSITION, "start_date", "end_date"]
DAY_COLUMNS = ["obs_date", *WEATHER_MEASURES]
# A position's answer stands in one row, so no part of it can be missing.
ANSWER_COLUMNS = [*REQUEST_KEY, "status", "error_text", "days"]
ANSWERS_DDL = (
    "latitude double, longitude double, start_date date, end_date date, status string, error_text string, days array<struct<obs_date date, "
    + ", ".join(f"{m} double" for m in WEATHER_MEASURES)
    + ">>, run_no int, batch_no bigint"
)

Ask = Callable[[DataFrame], DataFrame]


def plan_batches(stations: DataFrame, start, end, size: int = REQUEST_BATCH_SIZE) -> DataFrame:
    """The request of every station position, in batches of ``size`` by latitude, then longitude."""
    return assign_batches(request_plan(stations, start, end), POSITION, size)


def write_by_batch(rows: DataFrame, path: str) -> DataFrame:
    """Write each batch as one file in a folder of its own and return the table read back.

    Reading a batch then opens one file however many there are, and needs no filter compiled anew for it.
    """
    return write_parquet(rows.repartition("batch_no"), path, partition_by=["batch_no"])


def fetch_batches(requests: DataFrame, ask: Ask, folder: str, run_no: int, last_batch: int | None = None) -> None:
    """Ask for every request without a saved answer, one batch after the other, up to ``last_batch``.

    ``ask`` takes the requests of a batch and returns ``ANSWER_COLUMNS`` for each, with ``status`` 'ok' or 'error'.
    The loop is the service's own limit: it takes one small batch at a time, and a pause between them
    belongs into ``ask``.
    """
    spark = requests.sparkSession
    done = saved_answers(spark, folder).where("status = 'ok'").select(*REQUEST_KEY)
    pending = write_by_batch(requests.join(done, REQUEST_KEY, "left_anti"), work_path(spark, "pending", uuid.uuid4().hex))
    for (batch_no,) in pending.select("batch_no").distinct().orderBy("batch_no").toLocalIterator():
        if last_batch is not None and batch_no > last_batch:
            return
        answers = ask(pending.where(F.col("batch_no") == batch_no)).select(*ANSWER_COLUMNS)
        answers.coalesce(1).write.mode("append").parquet(f"{folder}/answers/run_no={run_no}/batch_no={batch_no}")


def saved_answers(spark: SparkSession, folder: str) -> DataFrame:
    """All answers saved below ``folder``, of every run; files that can't be read are left out.

    Those are listed by ``unreadable_files``; their positions count as not asked for.
    """
    return scan_batches(spark, f"{folder}/answers", ddl_schema(ANSWERS_DDL))


def asked_positions(answers: DataFrame) -> DataFrame:
    """One row per run and position asked for, with the number of distinct days answered."""
    days = F.size(F.array_distinct(F.transform("days", lambda day: day["obs_date"])))
    return answers.select("run_no", *POSITION, "batch_no", "status", F.when(F.col("status") == "ok", days).otherwise(0).cast("bigint").alias("days"))


def answered_days(answers: DataFrame) -> DataFrame:
    """The daily rows of all successful answers."""
    return answers.where("status = 'ok'").select(*POSITION, F.inline("days"))


def ask_landed(requests: DataFrame, daily: DataFrame) -> Ask:
    """Answers from daily rows that have landed: a position without any inside its window is an error.

    One join answers all requests; the answers are kept by batch, so asking for one reads only its part.
    """
    inside = daily.select(*POSITION, *DAY_COLUMNS).join(
        requests.select(*REQUEST_KEY), POSITION
    ).where(F.col("obs_date").between(F.col("start_date"), F.col("end_date")))
    found = inside.groupBy(*REQUEST_KEY).agg(F.collect_list(F.struct(*DAY_COLUMNS)).alias("days"))
    answers = requests.select(*REQUEST_KEY, "batch_no").join(found, REQUEST_KEY, "left")
    missing = F.col("days").isNull()
    answers = answers.select(
        *REQUEST_KEY,
        F.when(missing, "error").otherwise("ok").alias("status"),
        F.when(missing, "no data for this position").alias("error_text"),
        "days",
        "batch_no",
    )
    path = work_path(requests.sparkSession, "landed_answers", uuid.uuid4().hex)
    kept = write_by_batch(answers, path)

    def ask(batch: DataFrame) -> DataFrame:
        return kept.join(F.broadcast(batch.select(*REQUEST_KEY, "batch_no")), [*REQUEST_KEY, "batch_no"])

    return ask


def ask_service(fetcher) -> Ask:
    """Answers from the weather service, through a ``fetcher`` as ``batched_lookup`` takes it."""

    def ask(batch: DataFrame) -> DataFrame:
        # Saved first, so that the service is called once however often the response is read.
        path = work_path(batch.sparkSession, "responses", uuid.uuid4().hex)
        responses = write_parquet(batched_lookup(batch, fetcher, partitions=1), path)
        series = responses.where("status = 'ok'").withColumn("response_id", F.lit(0))
        days = expand_series(series).groupBy(*POSITION).agg(F.collect_list(F.struct(*DAY_COLUMNS)).alias("days"))
        return responses.join(days, POSITION, "left").select(
            *REQUEST_KEY,
            F.when(F.col("days").isNull(), "error").otherwise("ok").alias("status"),
            F.when(F.col("days").isNull(), F.coalesce("error_text", F.lit("invalid series"))).alias("error_text"),
            "days",
        )

    return ask


def write_monthly(stations: DataFrame, answers: DataFrame, start, end, folder: str) -> DataFrame:
    """Write weather_monthly, ordered by station and month, from the saved answers."""
    daily = observations_in_window(answered_days(answers), start, end)
    return write_sorted_parquet(monthly_for_stations(daily, stations), f"{folder}/weather_monthly", ["station", "month"])


# Jobs -----------------------------------------------------------------------------------


def weather_stage_resumed(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """The whole weather stage in two runs on one folder, for a service that allows half the batches a day.

    The first run stops halfway, the second asks for what is missing and writes weather_monthly. Returns
    the positions asked for in each run.
    """
    folder = folder or work_path(spark, "weather_stage", uuid.uuid4().hex)
    t = Tables(spark, source_dir)
    start, end = window_bounds(t.punctuality)
    stations = write_parquet(stations_from_tables(t), f"{folder}/stations_clean")
    requests = write_parquet(plan_batches(stations, start, end), f"{folder}/requests")
    ask = ask_landed(requests, t.weather_daily)
    half = (requests.agg(F.max("batch_no")).first()[0] or 0) // 2
    fetch_batches(requests, ask, folder, run_no=1, last_batch=half)
    fetch_batches(requests, ask, folder, run_no=2)
    write_parquet(unreadable_files(spark, f"{folder}/answers"), f"{folder}/unreadable_answers")
    answers = saved_answers(spark, folder)
    write_monthly(stations, answers, start, end, folder)
    return asked_positions(answers)


def weather_fetch_resumable(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fetch the positions that no saved response covers, continuing from the run before.

    Answers come from the days that have landed, and are kept where the next run finds them. Returns this
    run's positions with the attempts logged for them earlier.
    """
    t = Tables(spark, source_dir)
    folder = state_path(spark, "weather_fetch", hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12])
    start, end = window_bounds(t.punctuality)
    pending = stations_from_tables(t).join(responses_done(t.weather_responses, start, end), POSITION, "left_anti")
    requests = write_parquet(plan_batches(pending, start, end), work_path(spark, "requests", uuid.uuid4().hex))
    columns = [*POSITION, *DAY_COLUMNS]
    landed = t.weather_daily.select(columns).unionByName(expand_series(t.weather_responses).select(columns))
    run_no = 1 + (saved_answers(spark, folder).agg(F.max("run_no")).first()[0] or 0)
    fetch_batches(requests, ask_landed(requests, landed), folder, run_no)
    answers = saved_answers(spark, folder).where(F.col("run_no") == run_no)
    in_window = (F.col("window_start") == start) & (F.col("window_end") == end)
    attempts = t.fetch_log.where(in_window).groupBy(*POSITION).agg(F.count_distinct("attempt_id").alias("attempts_before"))
    reasons = answers.select(*POSITION, "error_text", is_rate_limited(F.col("error_text")).alias("rate_limited"))
    return (
        asked_positions(answers)
        .join(reasons, POSITION)
        .join(attempts, POSITION, "left")
        .withColumn("attempts_before", F.coalesce("attempts_before", F.lit(0)).cast("bigint"))
    )
