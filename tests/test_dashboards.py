"""Located routes, successors of ended names, coverage, drill-down totals and gap-free weather, worked out by hand."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from trackline.plans import dashboards, routes, weather_gaps
from trackline.plans.punctuality import latest_revision
from trackline.schemas import WEATHER_MEASURES, schema_of
from trackline.sources.tables import Tables

from table_compare import rows_of


def table(spark, name, *rows):
    names = schema_of(name).fieldNames()
    return spark.createDataFrame([tuple(({"row_id": i} | r).get(n) for n in names) for i, r in enumerate(rows)], schema_of(name))


def line(departure, arrival, period="2024-01", **others):
    return {"period": period, "departure_station": departure, "arrival_station": arrival} | others


def test_both_ends_of_a_route_are_located_alike(spark):
    registry = table(
        spark,
        "station_registry",
        {"station_id": 1, "registry_name": "Équateur", "position_text": "0, 0"},
        {"station_id": 2, "registry_name": "QUART", "position_text": "0, 90"},
        {"station_id": 3, "registry_name": "Quart", "position_text": "0, 95"},
        {"station_id": 4, "registry_name": "Ailleurs", "position_text": "91, 0"},
    )
    lines = table(
        spark,
        "punctuality",
        line("EQUATEUR", "Quart", mean_journey_min=999.0),
        line("EQUATEUR", "Quart", mean_journey_min=60.0),  # replaces the line above
        line("EQUATEUR", "Quart", "2024-02", mean_journey_min=180.0),
        line("EQUATEUR", "Quart", "2024-03", mean_journey_min=float("nan")),
        line("Quart", "EQUATEUR", service="National", mean_journey_min=0.0),
        line("EQUATEUR", "Ailleurs", mean_journey_min=5.0),
        line("Abroad", "123"),
    )
    journeys = routes.mean_journeys(latest_revision(lines))
    labels = lines.select("departure_station").union(lines.select("arrival_station"))
    aliases, excluded = table(spark, "station_aliases"), table(spark, "excluded_stations", {"station": "Abroad"})
    got = routes.located_routes(journeys, routes.label_positions(labels, registry, aliases, excluded))
    quarter = round(6371 * math.pi / 2, 6)
    expected = [
        ("EQUATEUR", "Quart", None, 0.0, 0.0, 0.0, 90.0, quarter, 120.0, round(6371 * math.pi / 4, 6)),
        ("Quart", "EQUATEUR", "National", 0.0, 90.0, 0.0, 0.0, quarter, 0.0, None),
        ("EQUATEUR", "Ailleurs", None, 0.0, 0.0, 91.0, 0.0, None, 5.0, None),
        ("Abroad", "123", None, None, None, None, None, None, None, None),
    ]
    assert rows_of(got) == sorted(expected, key=repr)


def test_successor_shares_most_destinations(spark):
    lines = table(
        spark,
        "punctuality",
        *[line("Vieux", a) for a in "ABC"],
        line("VIEUX ", "b", "2024-02"),
        line("Trop tôt", "A", "2024-02"),  # begins in the month in which the old name ends
        *[line("Neuf", a, "2024-04") for a in "AB"],
        *[line("Nouveau", a, "2024-03") for a in "AB"],
        *[line("Grand", a, "2024-03") for a in "ABCDEFG"],
        line("Neuf", None, "2024-12"),
        line("12", "A", "2024-12"),
    )
    got = routes.successors(routes.named_links(lines, table(spark, "excluded_stations")))
    march, february = dt.date(2024, 3, 1), dt.date(2024, 2, 1)
    assert rows_of(got) == sorted(
        [
            ("VIEUX", february, "NOUVEAU", march, 2, round(2 / 3, 6)),  # as good as NEUF, and earlier
            ("TROP TOT", february, "NOUVEAU", march, 1, 0.5),
            ("NOUVEAU", march, "NEUF", dt.date(2024, 4, 1), 2, 1.0),
            ("GRAND", march, "NEUF", dt.date(2024, 4, 1), 2, round(2 / 7, 6)),
        ],
        key=repr,
    )


def test_coverage_counts_a_label_once(spark):
    lines = table(
        spark,
        "punctuality",
        line("A", "B", planned_trains=5),
        line("A", "B", planned_trains=30),
        line("A", "C", planned_trains=None),
        line("D", None, planned_trains=99),  # no route, so no traffic
        line("E", "A", planned_trains=10),
    )
    twice = spark.createDataFrame([("A", 1.0), ("A", 2.0), ("X", 3.0)], "station string, latitude double")
    got = dashboards.coverage(dashboards.label_traffic(lines), {"located": twice})
    assert rows_of(got) == [("A", True, 30, 0.75), ("D", False, 0, 0.0), ("E", False, 10, 0.25)]
    idle = dashboards.coverage(dashboards.label_traffic(lines.where("departure_station = 'D'")), {"located": twice})
    assert rows_of(idle) == [("D", False, 0, None)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_trains_of_a_group_equal_those_of_its_parts(spark, request, folder):
    path = request.getfixturevalue(folder)
    got = dashboards.punctuality_drilldown(spark, path)
    sums = [F.sum(c).alias(c) for c in dashboards.TRAINS]
    totals = {tuple(r) for r in got.groupBy("place_level", "time_level").agg(*sums).drop("place_level", "time_level").collect()}
    latest = latest_revision(Tables(spark, path).punctuality)
    assert totals == {tuple(latest.agg(*sums).first())}
    keys = ["place_level", *dashboards.PLACE, "time_level", "start_date"]
    assert got.count() == got.select(*keys).distinct().count()


def test_missing_days_are_borrowed_by_measure(spark, tmp_path):
    start, end = (F.lit(d).cast("date") for d in ("2024-01-01", "2024-01-03"))

    def day(longitude, number, value, latitude=0.0, **others):
        measures = dict.fromkeys(WEATHER_MEASURES, value) | others
        return {"latitude": latitude, "longitude": longitude, "obs_date": dt.date(2024, 1, number)} | measures

    daily = table(
        spark,
        "weather_daily",
        day(10.0, 1, 1.0),
        day(10.0, 1, 1.0),  # a repeat
        day(10.0, 1, 3.0),  # another source's value: the mean of both counts
        day(10.0, 2, 5.0, rain_sum=float("nan")),
        day(12.0, 2, 7.0),
        day(8.0, 2, 8.0),  # as far as 12.0, at the lower longitude
        day(10.0, 2, 100.0, latitude=95.0),  # not on the globe: lends nothing
    )
    known = weather_gaps.known_days(daily, table(spark, "weather_responses"), start, end)
    positions = spark.createDataFrame([(0.0, 10.0), (0.0, 9.9), (95.0, 10.0)], "latitude double, longitude double")
    days = weather_gaps.complete_days(positions, known, start, end, str(tmp_path))
    got = {(r["latitude"], r["longitude"], r["obs_date"].day): (r["temperature_2m_mean"], r["rain_sum"], r["borrowed"]) for r in days.collect()}
    assert got == {
        (0.0, 10.0, 1): (2.0, 2.0, False),
        (0.0, 10.0, 2): (5.0, 8.0, True),
        (0.0, 10.0, 3): (None, None, False),
        (0.0, 9.9, 1): (2.0, 2.0, True),
        (0.0, 9.9, 2): (5.0, 8.0, True),
        (0.0, 9.9, 3): (None, None, False),
        (95.0, 10.0, 1): (None, None, False),
        (95.0, 10.0, 2): (100.0, 100.0, False),
        (95.0, 10.0, 3): (None, None, False),
    }
    stations = spark.createDataFrame([("S", 0.0, 9.9), ("T", 0.0, 9.9)], "station string, latitude double, longitude double")
    monthly = weather_gaps.monthly_complete(stations, days).select("station", "temperature_2m_mean", "rain_sum", "borrowed_days")
    assert rows_of(monthly) == [("S", 3.5, 10.0, 2), ("T", 3.5, 10.0, 2)]
