"""Registry history, as-of resolution, position drift and the search for the nearest weather."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from trackline.operators.history import as_of_join, validity_intervals
from trackline.operators.nearest import nearest_site
from trackline.plans import registry
from trackline.schemas import REGISTRY_SNAPSHOTS_DDL

from table_compare import normalise, rows_of

JAN, FEB, MAR, APR = (dt.date(2024, m, 1) for m in range(1, 5))


def snapshots(spark, *rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], REGISTRY_SNAPSHOTS_DDL)


def test_history_merges_equal_states_and_splits_at_gaps(spark):
    copies = registry.registry_copies(
        snapshots(
            spark,
            (JAN, 1, "Ville", "1.0, 2.0", "1053"),
            (FEB, 1, "Ville", "1.0,2.0", "01053"),  # spacing and a lost zero change nothing
            (MAR, 2, "Port", None, None),
            (APR, 1, "Ville", "1.0, 2.0", "01053"),
            (JAN, 2, "Port", "9, 9", None),
            (JAN, 2, "Port", None, None),  # the later of two lines counts
            (FEB, 2, "Port", "unknown", "nan"),
            (APR, 2, "Port TGV", None, None),
        )
    )
    got = rows_of(validity_intervals(copies, "station_id", ["registry_name", "latitude", "longitude", "commune_code"]))
    assert got == sorted(
        [
            (1, "Ville", 1.0, 2.0, "01053", JAN, MAR),
            (1, "Ville", 1.0, 2.0, "01053", APR, None),
            (2, "Port", None, None, None, JAN, APR),
            (2, "Port TGV", None, None, None, APR, None),
        ],
        key=repr,
    )


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_gives_back_every_copy(spark, request, folder):
    path = request.getfixturevalue(folder)
    history = registry.registry_history(spark, path).cache()
    copies = registry.registry_copies(spark.read.parquet(f"{path}/registry_snapshots.parquet")).cache()
    for (day,) in copies.select("valid_from").distinct().collect():
        valid = history.where((history.valid_from <= day) & (history.valid_to.isNull() | (history.valid_to > day)))
        assert rows_of(valid.drop("valid_from", "valid_to")) == rows_of(copies.where(copies.valid_from == day).drop("valid_from"))


def test_drift_passes_over_copies_without_a_position(spark):
    copies = registry.registry_copies(
        snapshots(
            spark,
            (JAN, 1, "A", "0, 0", None),
            (FEB, 1, "A", "0", None),
            (MAR, 1, "B", "0, 90, 7", None),
            (APR, 1, "B", " 0 ,0", None),
            (JAN, 2, "C", "5, 5", None),
            (APR, 2, "D", "5,5", "1"),
        )
    )
    quarter = 6371 * math.pi / 2
    got = rows_of(registry.position_changes(copies))
    assert got == [
        (1, "B", JAN, MAR, 0.0, 0.0, 0.0, 90.0, round(quarter, 6)),
        (1, "B", MAR, APR, 0.0, 90.0, 0.0, 0.0, round(quarter, 6)),
    ]


def test_reference_uses_the_copy_in_force(spark):
    lines = spark.createDataFrame(
        [("VILLE", "2023-12"), ("VILLE", "2024-01"), ("VILLE", "2024-02"), ("VILLE", "2024-03"), ("VILLE", "2024-03"), ("VILLE", "x"), ("VILLE", None), ("12", "2024-01")],
        "departure_station string, period string",
    )
    aliases = spark.createDataFrame([], "station string, match_name string")
    excluded = spark.createDataFrame([], "station string")
    rows = [(dt.date(2024, 1, 1), 1, "Ville", "1,1", None), (dt.date(2024, 2, 2), 2, "Ville", "2,2", None), (dt.date(2024, 2, 2), 3, "Autre", "3,3", None)]
    later = (dt.date(2024, 4, 1), 4, "Autre", "4,4", None)

    def resolved(*copies):
        found = registry.reference_as_of(lines, aliases, excluded, registry.registry_copies(snapshots(spark, *copies)))
        return rows_of(found.select("month", "station_id", "latitude"))

    expected = [(dt.date(2023, 12, 1), None, None), (JAN, 1, 1.0), (FEB, 1, 1.0), (MAR, 2, 2.0)]
    assert resolved(*rows) == sorted(expected, key=repr)
    assert resolved(*rows, later) == resolved(*rows)


def test_as_of_join_keeps_keys_apart(spark):
    left = spark.createDataFrame([("a", 5), ("a", 1), ("b", 9), (None, 3)], "k string, t int")
    right = spark.createDataFrame([("a", 2, "x"), ("a", 5, "y"), (None, 3, "z")], "k string, since int, v string")
    got = as_of_join(left, right, "t", "since", by=["k"])
    assert got.columns == ["k", "t", "since", "v"]
    assert rows_of(got) == sorted([("a", 5, 5, "y"), ("a", 1, None, None), ("b", 9, None, None), (None, 3, 3, "z")], key=repr)


def test_nearest_site_at_poles_date_line_and_ties(spark):
    points = spark.createDataFrame(
        [(1, 89.9, 0.0), (2, 0.0, 179.9), (3, 0.0, 0.0), (4, -90.0, 12.0), (5, 10.0, 20.0), (5, 10.0, 20.0), (6, 45.0, 180.0)],
        "id int, latitude double, longitude double",
    )
    sites = spark.createDataFrame(
        [(89.9, 180.0), (80.0, 0.0), (0.0, -179.9), (0.0, 170.0), (1.0, 1.0), (1.0, -1.0), (-1.0, 1.0), (-80.0, 5.0), (10.0, 20.0), (45.0, -180.0)],
        "latitude double, longitude double",
    )
    got = {r["id"]: (r["site_latitude"], r["site_longitude"], r["distance_km"]) for r in nearest_site(points, sites).collect()}
    assert {k: v[:2] for k, v in got.items()} == {
        1: (89.9, 180.0),
        2: (0.0, -179.9),
        3: (-1.0, 1.0),
        4: (-80.0, 5.0),
        5: (10.0, 20.0),
        6: (45.0, -180.0),
    }
    assert got[5][2] == 0
    assert got[1][2] == pytest.approx(6371 * math.radians(0.2))
    assert nearest_site(points, sites.limit(0)).count() == 0
    # However far: the only site is on the other side of the globe.
    opposite = nearest_site(points.where("id = 3"), spark.createDataFrame([(0.0, 180.0)], sites.schema)).first()
    assert opposite["distance_km"] == pytest.approx(6371 * math.pi)


def test_nearest_site_equals_comparing_all(spark):
    spread = "select id, degrees(asin(2 * rand({0}) - 1)) latitude, 360 * rand({1}) - 180 longitude from range({2})"
    near = "select 1000 + id id, 48 + rand(7) / 50 latitude, 2 + rand(8) / 50 longitude from range(300)"
    points = spark.sql(spread.format(1, 2, 200) + " union all " + near).cache()
    sites = spark.sql(spread.format(3, 4, 50) + " union all " + near.replace("7", "9")).drop("id").cache()

    def vector(row):
        a, b = math.radians(row["latitude"]), math.radians(row["longitude"])
        return math.cos(a) * math.cos(b), math.cos(a) * math.sin(b), math.sin(a)

    all_sites = [(vector(s), s["latitude"]) for s in sites.collect()]
    best = {p["id"]: min((math.dist(vector(p), v), lat) for v, lat in all_sites)[1] for p in points.collect()}
    assert {r["id"]: r["site_latitude"] for r in nearest_site(points, sites).collect()} == best


CASES = {
    "history": (registry.registry_history, registry.REGISTRY_HISTORY_SQL),
    "drift": (registry.registry_position_drift, registry.REGISTRY_POSITION_DRIFT_SQL),
    "as_of": (registry.station_reference_as_of, registry.STATION_REFERENCE_AS_OF_SQL),
    "nearest": (registry.nearest_weather_position, registry.NEAREST_WEATHER_POSITION_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    job, statement = CASES[name]
    con = duckdb.connect()
    for table in ["punctuality", "station_registry", "station_aliases", "excluded_stations", "weather_daily", "registry_snapshots"]:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/{table}.parquet')")
    relation = con.sql(statement)
    got = job(spark, path)
    assert got.columns == relation.columns
    assert rows_of(got) == sorted((tuple(normalise(v) for v in r) for r in relation.fetchall()), key=repr)
