"""Table operators on small hand-made tables: survivors, cardinality checks, rollups."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trackline.functions.sphere import great_circle_km
from trackline.operators.dedup import assign_batches, chunk_by_order, keep_first, keep_most_complete, whole_chunks
from trackline.operators.joins import CardinalityError, apply_aliases, assert_unique_keys, join_many_to_one
from trackline.operators.nearest import nearest_sites
from trackline.operators.quality import missing_counts, require_columns, MissingInputError
from trackline.operators.rollup import fallback_if_empty, monthly_rollup
from trackline.plans.geography import most_complete_communes
from trackline.plans.weather import expand_series
from trackline.schemas import WEATHER_MEASURES


def test_most_complete_commune_wins_and_ties_go_to_file_order(spark):
    communes = spark.createDataFrame(
        [
            (1, "COM", "1001", None, None, "a"),
            (2, "COM", "01001", "01", "84", "b"),
            (3, "COM", "1001.0", "02", "32", "c"),
            (4, "COM", "1002", "01", None, "d"),
            (5, "COM", "1002", None, "84", "e"),
        ],
        "row_id bigint, typecom string, com string, dep string, reg string, commune_name string",
    )
    got = {r["com"]: (r["dep"], r["reg"], r["row_id"]) for r in most_complete_communes(communes).collect()}
    assert got == {"01001": ("01", "84", 2), "01002": ("01", None, 4)}


@settings(max_examples=10, deadline=None)
@given(st.integers(min_value=1, max_value=7))
def test_survivor_does_not_depend_on_partitioning(spark, parts):
    rows = [(i, f"k{i % 5}", None if i % 3 else "x", None if i % 4 else "y") for i in range(40)]
    df = spark.createDataFrame(rows, "row_id bigint, k string, a string, b string")
    base = sorted(keep_most_complete(df, ["k"], ["a", "b"]).collect())
    shuffled = sorted(keep_most_complete(df.repartition(parts), ["k"], ["a", "b"]).collect())
    assert base == shuffled
    firsts = sorted(keep_first(df.repartition(parts), ["k"]).select("k", "row_id").collect())
    assert firsts == [(f"k{i}", i) for i in range(5)]


def test_join_fails_on_repeated_dimension_key_even_unmatched(spark):
    left = spark.createDataFrame([("a",)], "code string")
    dim = spark.createDataFrame([("b", 1), ("b", 2), ("a", 3)], "code2 string, v int")
    with pytest.raises(Exception, match="repeat after deduplication"):
        join_many_to_one(left, dim, ["code"], ["code2"]).collect()
    with pytest.raises(CardinalityError):
        assert_unique_keys(dim, ["code2"])


def test_join_keeps_left_rows(spark):
    left = spark.createDataFrame([("a",), ("z",), (None,)], "code string")
    dim = spark.createDataFrame([("a", 1), (None, 2)], "code2 string, v int")
    out = join_many_to_one(left, dim, ["code"], ["code2"]).collect()
    assert sorted((r["code"] or "", r["v"]) for r in out) == [("", None), ("a", 1), ("z", None)]


def test_aliases_apply_once_and_exactly(spark):
    labels = spark.createDataFrame([("ST A",), ("ST A ",), ("B",)], "station string")
    aliases = spark.createDataFrame([("ST A", "Saint-A"), ("Saint-A", "Never")], "station string, match_name string")
    got = dict(apply_aliases(labels, "station", aliases, "match_name").select("station", "match_name").collect())
    assert got == {"ST A": "Saint-A", "ST A ": "ST A ", "B": "B"}


def test_batches_of_ten(spark):
    df = spark.range(23).withColumnRenamed("id", "x")
    sizes = assign_batches(df, ["x"], 10).groupBy("batch_no").count().orderBy("batch_no").collect()
    assert [(r[0], r[1]) for r in sizes] == [(1, 10), (2, 10), (3, 3)]


def test_chunks_follow_row_order_across_blocks(spark):
    ids = [5, 1, 3_000_000, 2_500_000, 7, 1_048_576, 1_048_575]
    df = spark.createDataFrame([(i,) for i in ids], "row_id bigint").repartition(3)
    out = {r["row_id"]: r["chunk_no"] for r in chunk_by_order(df, "row_id", 2).collect()}
    ranked = sorted(ids)
    assert out == {rid: i // 2 + 1 for i, rid in enumerate(ranked)}


def test_weather_series_month_split_with_offset(spark):
    nan = math.nan
    values = {
        "temperature_2m_mean": [2, 4, nan, 6],
        "temperature_2m_max": [5, 7, 8, nan],
        "temperature_2m_min": [-1, 0, 1, 2],
        "precipitation_sum": [1, 2, nan, nan],
        "rain_sum": [1, 0.5, nan, nan],
        "snowfall_sum": [0, 1.5, 0, 0],
        "wind_speed_10m_max": [10, 20, nan, nan],
        "wind_gusts_10m_max": [30, 25, 40, 35],
        "daylight_duration": [33000, 33200, 33400, 33600],
    }
    row = (1, 48.0, 2.0, "Europe/Paris", 3600, 1706569200, 1706914800, 86400, *[[float(v) for v in values[m]] for m in WEATHER_MEASURES], dt.datetime(2024, 3, 1))
    from trackline.schemas import WEATHER_RESPONSES_DDL

    responses = spark.createDataFrame([row], WEATHER_RESPONSES_DDL)
    daily = expand_series(responses)
    assert [str(r[0]) for r in daily.select("obs_date").orderBy("obs_date").collect()] == [
        "2024-01-30",
        "2024-01-31",
        "2024-02-01",
        "2024-02-02",
    ]
    monthly = {str(r["month"]): r for r in monthly_rollup(daily, ["latitude", "longitude"]).collect()}
    jan, feb = monthly["2024-01-01"], monthly["2024-02-01"]
    expected_jan = dict(zip(WEATHER_MEASURES, [3, 7, -1, 3, 1.5, 1.5, 20, 30, 33100]))
    expected_feb = dict(zip(WEATHER_MEASURES, [6, 8, 1, 0, 0, 0, None, 40, 33500]))
    for m in WEATHER_MEASURES:
        assert jan[m] == expected_jan[m], m
        assert feb[m] == expected_feb[m], m


def test_short_array_rejected(spark):
    from trackline.plans.weather import rejected_arrays
    from trackline.schemas import WEATHER_RESPONSES_DDL

    arrays = [[1.0, 2.0]] * 9
    arrays[4] = [1.0]
    row = (7, 1.0, 2.0, "UTC", 0, 0, 172800, 86400, *arrays, dt.datetime(2024, 1, 1))
    responses = spark.createDataFrame([row], WEATHER_RESPONSES_DDL)
    assert [tuple(r) for r in rejected_arrays(responses).collect()] == [(7, "rain_sum", 2, 1)]
    assert expand_series(responses).count() == 0


def test_missing_counts_count_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), ""), (None, None)], "x double, s string")
    assert dict(missing_counts(df).collect()) == {"x": 2, "s": 1}


def test_require_columns_lists_every_violation():
    with pytest.raises(MissingInputError) as err:
        require_columns({"a": ["x"], "b": None}, {"a": ["x", "y"], "b": ["z"]})
    assert "a.y" in str(err.value) and "table b" in str(err.value)


def test_fallback_if_empty(spark):
    saved = spark.createDataFrame([(1,)], "v int")
    empty = spark.createDataFrame([], "v int")
    fresh = spark.createDataFrame([(2,)], "v int")
    assert [r[0] for r in fallback_if_empty(empty, saved).collect()] == [1]
    assert [r[0] for r in fallback_if_empty(fresh, saved).collect()] == [2]


def test_local_dates_do_not_depend_on_session_time_zone(spark):
    from trackline.functions.dates import local_date

    df = spark.createDataFrame([(1706569200 + 86400 * 2, 3600), (-1, 0), (1706569199, 3600)], "t bigint, o bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        west = [str(r[0]) for r in df.select(local_date(F.col("t"), F.col("o"))).collect()]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        east = [str(r[0]) for r in df.select(local_date(F.col("t"), F.col("o"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert west == east == ["2024-02-01", "1969-12-31", "2024-01-29"]


def test_chunks_stay_whole_across_partitions(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr("(id * 37) % 5000 AS x")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        rows = whole_chunks(df, ["x"], 100).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set(coalesce, before)
    assert sorted((r["x"], r["chunk_no"]) for r in rows) == [(x, x // 100 + 1) for x in range(5000)]
    assert len({(r["part"], r["chunk_no"]) for r in rows}) == 50
    assert len({r["part"] for r in rows}) > 2


def test_numbering_chunks_shuffles_ids_only(spark):
    df = spark.range(0, 3000, 3).selectExpr("id AS row_id", "concat('text ', id) AS text")
    chunks = chunk_by_order(df, "row_id", 10)
    assert {r["row_id"]: r["chunk_no"] for r in chunks.collect()} == {i * 3: i // 10 + 1 for i in range(1000)}
    assert "Exchange hashpartitioning" not in chunks._jdf.queryExecution().executedPlan().toString()


def test_nearest_sites_in_order(spark):
    rng = random.Random(5)
    places = [(round(rng.uniform(-90, 90), 3), round(rng.uniform(-180, 180), 3)) for _ in range(150)]
    near = [(48 + i / 1000, 2.0) for i in range(20)]
    points, sites = places[:40] + [(48.0051, 2.0)], places[30:] + near
    schema = "latitude double, longitude double"
    distance = great_circle_km(F.col("p.latitude"), F.col("p.longitude"), F.col("s.latitude"), F.col("s.longitude"))
    p, s = spark.createDataFrame(points, schema), spark.createDataFrame(sites, schema)
    every = p.alias("p").crossJoin(s.alias("s")).select("p.*", F.struct(F.round(distance, 6), "s.latitude", "s.longitude").alias("site"))
    first = every.groupBy("latitude", "longitude").agg(F.slice(F.sort_array(F.collect_list("site")), 1, 4).alias("sites")).collect()
    expected = {(r[0], r[1], i, site[1], site[2]) for r in first for i, site in enumerate(r["sites"], 1)}
    found = nearest_sites(p, s, 4).select("latitude", "longitude", "place", "site_latitude", "site_longitude").collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(points) * 4
    assert nearest_sites(p, s.limit(3), 4).count() == len(points) * 3
