"""Punctuality figures worked out by hand on small made-up exports."""

from __future__ import annotations

from datetime import date
from math import nan, sqrt

import pytest

from trackline.plans import punctuality
from trackline.schemas import schema_of
from trackline.sources.tables import table_path

from table_compare import rows_of

MEASURES = ("planned_trains", "cancelled_trains", "late_arrivals", "mean_delay_all_arrivals_min")


def export(spark, folder, lines) -> str:
    """Land an export of ``(period, departure, arrival, *measures[, other columns])`` lines in file order."""
    names, rows = schema_of("punctuality").fieldNames(), []
    for i, line in enumerate(lines):
        others = line[-1] if isinstance(line[-1], dict) else {}
        keys = ("period", "departure_station", "arrival_station", *MEASURES)
        values = {"row_id": i, "service": "National"} | dict(zip(keys, line[: len(line) - bool(others)])) | others
        rows.append(tuple(values.get(n) for n in names))
    spark.createDataFrame(rows, schema_of("punctuality")).write.parquet(table_path(str(folder), "punctuality"))
    return str(folder)


@pytest.fixture(scope="module")
def network(spark, tmp_path_factory) -> str:
    lines = [
        ("2023-01", "A", "B", 100, 10, 9, 2.0),  # revised by the next line
        ("2023-01", "A", "B", 100, 0, 20, 4.0),
        ("2023-01", "A", "C", 50, None, 5, 10.0),
        ("2023-01", "D", "B", 200, 0, 40, 1.0, {"late_over_15_min": 7, "late_over_30_min": 3}),
        ("2023-01", "E", "B", 100, 0, 10, nan),
        ("2023-01", "F", "B", 99, 0, 99, None),
        ("2023-02", "A", "B", 10, 10, 0, 7.0),  # no train ran
        ("2023-12", "A", "B", 300, 0, 30, 0.0),
        ("2024-01", "A", "B", 100, 0, 0, 8.0),
        ("2025-01", "D", "B", 10, 0, 1, 3.0),
        (None, "A", "B", 1, 1, 1, 1.0),
        ("2023-01", "A", None, 1, 1, 1, 1.0),
    ]
    return export(spark, tmp_path_factory.mktemp("network"), lines)


def month(year: int, number: int) -> date:
    return date(year, number, 1)


EXPECTED = {
    "station_monthly_punctuality": [
        ("A", month(2023, 1), 2, 150, 0, 25, 0.2),  # the rate leaves out the route without cancellations
        ("D", month(2023, 1), 1, 200, 0, 40, 0.2),
        ("E", month(2023, 1), 1, 100, 0, 10, 0.1),
        ("F", month(2023, 1), 1, 99, 0, 99, 1.0),
        ("A", month(2023, 2), 1, 10, 10, 0, None),
        ("A", month(2023, 12), 1, 300, 0, 30, 0.1),
        ("A", month(2024, 1), 1, 100, 0, 0, 0.0),
        ("D", month(2025, 1), 1, 10, 0, 1, 0.1),
    ],
    "station_delay_rank_per_month": [
        (month(2023, 1), "A", 0.2, 1),
        (month(2023, 1), "D", 0.2, 1),
        (month(2023, 1), "E", 0.1, 3),
        (month(2023, 12), "A", 0.1, 1),
        (month(2024, 1), "A", 0.0, 1),
    ],
    "route_yearly_punctuality": [
        ("A", "B", "National", 2023, 3, 410, 10, 50, 1.0),
        ("A", "C", "National", 2023, 1, 50, None, 5, None),
        ("D", "B", "National", 2023, 1, 200, 0, 40, 1.0),
        ("E", "B", "National", 2023, 1, 100, 0, 10, None),
        ("F", "B", "National", 2023, 1, 99, 0, 99, None),
        ("A", "B", "National", 2024, 1, 100, 0, 0, 8.0),
        ("D", "B", "National", 2025, 1, 10, 0, 1, 3.0),
    ],
    "route_delay_year_over_year": [("A", "B", "National", 2024, 8.0, 1.0, 7.0)],
    "station_rolling_12m_delay": [
        ("A", month(2023, 1), 1, 4.0),
        ("A", month(2023, 2), 2, 4.0),
        ("A", month(2023, 12), 3, 1.0),
        ("A", month(2024, 1), 3, 2.0),  # January 2023 has left the window
        ("D", month(2023, 1), 1, 1.0),
        ("D", month(2025, 1), 1, 3.0),
    ],
    "network_monthly_summary": [
        (month(2023, 1), 5, 549, 0, 174, 7, 3, 0),
        (month(2023, 2), 1, 10, 10, 0, 0, 0, 0),
        (month(2023, 12), 1, 300, 0, 30, 0, 0, 0),
        (month(2024, 1), 1, 100, 0, 0, 0, 0, 0),
        (month(2025, 1), 1, 10, 0, 1, 0, 0, 0),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_totals_and_rates(spark, network, job):
    assert rows_of(getattr(punctuality, job)(spark, network)) == sorted(EXPECTED[job], key=repr)


def test_ten_worst_routes_with_ties(spark, tmp_path):
    tied = [("2023-05", name, "X", 1000, 0, 100) for name in "aBcdefghijk"]
    lines = [
        *tied,
        ("2023-01", "Z", "X", 600, 100, 250),
        ("2023-02", "Z", "X", 600, 100, 250),
        ("2023-02", "Few", "X", 999, 0, 999),
        ("2023-02", "Unknown", "X", 5000, None, 5000),
        ("2024-02", "a", "X", 1000, 0, 0),
    ]
    # Capitals come first in binary order; of eleven routes with equal rates, two find no place.
    expected = [(2023, 1, "Z", "X", "National", 1000, 500, 0.5), (2024, 1, "a", "X", "National", 1000, 0, 0.0)]
    expected += [(2023, rank, name, "X", "National", 1000, 100, 0.1) for rank, name in enumerate("Bacdefghi", 2)]
    assert rows_of(punctuality.worst_routes_per_year(spark, export(spark, tmp_path, lines))) == sorted(expected, key=repr)


def test_cancellation_peaks_need_a_year_of_months(spark, tmp_path):
    def route(name, cancelled):
        return [(f"2023-{i:02}", name, "X", 10, c, 0) for i, c in enumerate(cancelled, 1)]

    lines = [
        *route("One peak", [0] * 11 + [5]),
        *route("Two peaks", [0] * 10 + [5, 5]),
        *route("Steady", [5] * 12),
        *route("Eleven months", [0] * 10 + [5]),
        ("2023-12", "Eleven months", "X", 0, 0, 0),
        *route("Unknown month", [0] * 10 + [5, None]),
    ]
    # One peak of height h among n months lies sqrt(n - 1) deviations above the mean.
    expected = [("One peak", "X", "National", "2023-12", 0.5, round(sqrt(11), 6))]
    assert rows_of(punctuality.cancellation_anomalies(spark, export(spark, tmp_path, lines))) == expected


def test_checks_name_every_reason_in_order(spark, tmp_path):
    lines = [
        (None, "A", "B"),
        ("2024-13", "A", "B"),
        ("2024-1", "A", "B"),
        ("2024-01\n", "A", "B"),
        ("2024-01", "A", None),
        ("2024-01", "A", "B", {"late_departures": -1}),
        ("2024-01", "A", "B", 4, 5),
        ("2024-01", "A", "B", {"late_over_60_min": 3, "late_over_30_min": 2}),
        ("2024-01", "A", "B", 9, 0, 2, {"late_over_15_min": 3}),
        (None, None, "B", -1, 0),
        ("2024-01", "A", "B", 4, 4, 2, {"late_over_15_min": 2, "late_over_30_min": 2, "late_over_60_min": 2}),
        ("2024-01", "A", "B", {"late_over_60_min": 5, "late_over_15_min": 4}),  # only neighbouring bands are compared
    ]
    reasons = [
        ["null_period"], ["bad_period"], ["bad_period"], ["bad_period"], ["null_label"], ["negative_count"],
        ["cancelled_over_planned"], ["late_not_nested"], ["late_not_nested"],
        ["null_period", "null_label", "negative_count", "cancelled_over_planned"],
    ]
    got = {r.row_id: r.reasons for r in punctuality.punctuality_row_checks(spark, export(spark, tmp_path, lines)).collect()}
    assert got == dict(enumerate(reasons))
