"""Streaming jobs: micro-batches of any size and a restart give the batch result."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trackline.plans.punctuality import latest_revision, station_monthly
from trackline.schemas import schema_of
from trackline.sources.tables import Tables
from trackline.streaming.punctuality import (
    SEEN_DDL,
    late_in_batch,
    merge_latest_into,
    read_latest,
    stream_late_lines,
    stream_latest_revision,
    stream_station_totals,
)
from trackline.streaming.weather import stream_daily_dedup, stream_fetch_status

from table_compare import rows_of


def land_in_chunks(df, folder: str, order_col: str, chunks: int) -> list:
    """Append ``df`` to ``folder`` as consecutive files by ``order_col``; returns the chunk frames."""
    bounds = df.approxQuantile(order_col, [i / chunks for i in range(1, chunks)], 0.0)
    edges = [None, *bounds, None]
    parts = []
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > lo)
        if hi is not None:
            cond = cond & (F.col(order_col) <= hi)
        parts.append(df.where(cond))
    return parts


def append(part, folder):
    part.coalesce(1).write.mode("append").parquet(folder)


def test_latest_revision_stream_with_restart(spark, sf001, tmp_path):
    lines = Tables(spark, sf001).punctuality
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    parts = land_in_chunks(lines, src, "row_id", 4)
    append(parts[0], src)
    append(parts[1], src)
    stream_latest_revision(spark, src, table, ckpt, max_files_per_trigger=1)
    append(parts[2], src)
    append(parts[3], src)
    out = stream_latest_revision(spark, src, table, ckpt, max_files_per_trigger=1)
    assert rows_of(out) == rows_of(latest_revision(lines))


def test_merge_is_idempotent(spark, sf001, tmp_path):
    lines = Tables(spark, sf001).punctuality.limit(3000)
    table = str(tmp_path / "t")
    columns = schema_of("punctuality").fieldNames()
    merge_latest_into(spark, lines, table, 0)
    once = rows_of(read_latest(spark, table).select(*columns))
    assert once == rows_of(latest_revision(lines))
    for version in (0, 1):
        merge_latest_into(spark, lines, table, version)
        assert rows_of(read_latest(spark, table).select(*columns)) == once


# Made-up lines for the tests below: revisions across files, and periods that name no month.
LINES = [
    [(1, "2024-01", "A", "B", 10), (2, "", "A", "B", 4), (3, "soon", "A", "C", 5)],
    [(4, "2024-01", "A", "B", 20), (5, "2024-02", "A", "B", 30), (6, "soon", "A", "C", 7)],
    [(7, "2024-01", "A", "C", 1), (8, "2024-02", "A", "B", 40), (9, "2024-01", "A", "B", 2)],
]


def land_made_up_lines(spark, folder):
    schema = schema_of("punctuality")
    for rows in LINES:
        given = spark.createDataFrame(
            rows, "row_id long, period string, departure_station string, arrival_station string, planned_trains long"
        )
        missing = [F.lit(None).alias(f.name) for f in schema if f.name not in given.columns]
        append(given.select("*", *missing).select(*[F.col(f.name).cast(f.dataType) for f in schema]), folder)
    return spark.read.schema(schema).parquet(folder)


def late_lines_at_once(lines):
    seen = lines.sparkSession.createDataFrame([], SEEN_DDL)
    return late_in_batch(lines, seen)


def test_station_totals_retract_replaced_lines(spark, sf001, tmp_path):
    lines = Tables(spark, sf001).punctuality
    src = str(tmp_path / "src")
    for part in land_in_chunks(lines, src, "row_id", 3):
        append(part, src)
    out = stream_station_totals(spark, src, str(tmp_path / "work"), str(tmp_path / "ckpt"), max_files_per_trigger=1)
    expected = station_monthly(latest_revision(lines)).drop("_run_full")
    assert rows_of(out) == rows_of(expected)


def test_late_lines_across_batches(spark, sf001, tmp_path):
    lines = Tables(spark, sf001).punctuality
    src = str(tmp_path / "src")
    for part in land_in_chunks(lines, src, "row_id", 3):
        append(part, src)
    out = stream_late_lines(spark, src, str(tmp_path / "work"), str(tmp_path / "ckpt"), max_files_per_trigger=1)
    from pyspark.sql import Window

    w = Window.partitionBy("departure_station", "arrival_station", "service").orderBy("row_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    usable = lines.where(
        F.col("period").isNotNull() & F.col("departure_station").isNotNull() & F.col("arrival_station").isNotNull()
    )
    brute = (
        usable.withColumn("latest_seen_period", F.max("period").over(w))
        .where(F.col("latest_seen_period") >= F.col("period"))
        .select("row_id", "period", "latest_seen_period")
    )
    assert rows_of(out) == rows_of(brute)


def test_daily_dedup_keeps_nan_and_drops_repeats(spark, odd, tmp_path):
    daily = Tables(spark, odd).weather_daily
    src = str(tmp_path / "src")
    half = daily.sample(fraction=0.5, seed=3)
    append(half, src)
    append(daily, src)
    out = stream_daily_dedup(spark, src, str(tmp_path / "acc"), str(tmp_path / "ckpt"), max_files_per_trigger=1)
    assert rows_of(out) == rows_of(daily.distinct())


def test_fetch_status_any_arrival_order(spark, odd, tmp_path):
    log = Tables(spark, odd).fetch_log
    src = str(tmp_path / "src")
    append(log.orderBy(F.col("attempted_at").desc()).limit(10), src)
    append(log, src)
    out = stream_fetch_status(spark, src, str(tmp_path / "status"), str(tmp_path / "ckpt"), max_files_per_trigger=1)
    ranked = log.dropDuplicates(["attempt_id"]).groupBy("latitude", "longitude", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.struct("attempted_at", "attempt_id", "status", "error_text")).alias("l"),
    )
    expected = ranked.select(
        "latitude", "longitude", "window_start", "window_end", "attempts",
        F.col("l.status"), F.col("l.error_text"), F.col("l.attempted_at"),
    )
    assert rows_of(out) == rows_of(expected)


def test_late_lines_with_small_blocks_match_brute_force(spark):
    # Made-up lines for the test: one hot route over many blocks, null services, repeats.
    rows = []
    periods = ["2024-03", "2024-01", "2024-02", "2024-02", "2024-05", "2024-04", "2024-05", "2024-01"]
    for i in range(200):
        route = ("HOT", "B", None) if i % 3 else (f"S{i % 4}", "B", "National")
        rows.append((i, periods[i % len(periods)], *route))
    lines = spark.createDataFrame(rows, "row_id bigint, period string, departure_station string, arrival_station string, service string")
    seen = spark.createDataFrame([("S1", "B", "National", "2024-04")], "departure_station string, arrival_station string, service string, max_period string")
    got = sorted(tuple(r) for r in late_in_batch(lines, seen, block_size=7).collect())
    best = {("S1", "B", "National"): "2024-04"}
    expected = []
    for rid, period, *route in rows:
        key = tuple(route)
        if key in best and best[key] >= period:
            expected.append((rid, period, best[key]))
        best[key] = max(best.get(key, period), period)
    assert got == sorted(expected)


def test_monthly_weather_stream_rewrites_months_of_late_rows(spark, sf001, tmp_path):
    from trackline.plans.stations import stations_from_tables
    from trackline.plans.weather import monthly_from_daily, window_bounds
    from trackline.streaming.weather import stream_monthly_weather

    t = Tables(spark, sf001)
    daily = t.weather_daily
    src, work, ckpt = str(tmp_path / "src"), str(tmp_path / "work"), str(tmp_path / "ckpt")
    start, end = window_bounds(t.punctuality)
    stations = stations_from_tables(t)
    append(daily.where(F.dayofmonth("obs_date") > 10), src)
    stream_monthly_weather(spark, src, stations, start, end, work, ckpt, max_files_per_trigger=1)
    append(daily.where(F.dayofmonth("obs_date") <= 10), src)
    out = stream_monthly_weather(spark, src, stations, start, end, work, ckpt, max_files_per_trigger=1)
    assert rows_of(out) == rows_of(monthly_from_daily(t))


def test_daily_dedup_restart_emits_nothing_twice(spark, odd, tmp_path):
    daily = Tables(spark, odd).weather_daily
    src, acc, ckpt = str(tmp_path / "src"), str(tmp_path / "acc"), str(tmp_path / "ckpt")
    append(daily.where(F.month("obs_date") <= 6), src)
    first = stream_daily_dedup(spark, src, acc, ckpt, max_files_per_trigger=1).count()
    append(daily, src)
    out = stream_daily_dedup(spark, src, acc, ckpt, max_files_per_trigger=1)
    assert first == daily.where(F.month("obs_date") <= 6).distinct().count()
    assert rows_of(out) == rows_of(daily.distinct())


def test_merged_table_keeps_the_columns_of_its_lines(spark, sf001, tmp_path):
    lines = Tables(spark, sf001).punctuality.select("row_id", "period", "departure_station", "arrival_station", "service").limit(300)
    merge_latest_into(spark, lines, str(tmp_path / "t"), 0)
    assert "cancellation_comment" not in spark.read.parquet(str(tmp_path / "t/rows")).columns
    assert read_latest(spark, str(tmp_path / "t")).count() == latest_revision(lines).count()
