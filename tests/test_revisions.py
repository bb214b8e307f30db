"""Revised figures, words of delay comments, and the analysis table."""

from __future__ import annotations

import pytest

from trackline.plans import revisions
from trackline.schemas import schema_of

from table_compare import rows_of

ROUTE_A = {"period": "2024-01", "departure_station": "A", "arrival_station": "B"}


def lines(spark, *rows):
    names = schema_of("punctuality").fieldNames()
    return spark.createDataFrame([tuple(({"row_id": i} | r).get(n) for n in names) for i, r in enumerate(rows)], schema_of("punctuality"))


def test_only_first_and_latest_figures_are_compared(spark):
    table = lines(
        spark,
        ROUTE_A | {"planned_trains": 10, "mean_journey_min": float("nan"), "late_arrivals": 1, "cancelled_trains": 3},
        ROUTE_A | {"planned_trains": 99, "late_arrivals": 2, "cancelled_trains": 3},
        ROUTE_A | {"planned_trains": 10, "late_arrivals": None, "cancelled_trains": 4, "arrival_delay_comment": "new"},
        ROUTE_A | {"service": "National", "planned_trains": 7},  # a null service is a route of its own
        ROUTE_A | {"arrival_station": None, "planned_trains": 1},
        ROUTE_A | {"arrival_station": None, "planned_trains": 2},
    )
    got = rows_of(revisions.revised_figures(table))
    key = ("2024-01", "A", "B", None)
    assert got == [(*key, "cancelled_trains", 3.0, 4.0), (*key, "late_arrivals", 1.0, None)]


def test_words_keep_accents_and_combining_marks(spark):
    causes = [c for c in schema_of("punctuality").fieldNames() if c.startswith("pct_delay_cause_")]
    shares = dict.fromkeys(causes, 0.0)
    table = lines(
        spark,
        shares | {causes[1]: 60.0, "arrival_delay_comment": "Été, ÉTÉ! l\'été\n2x e\u0301te\u0301"},
        shares | {causes[1]: 50.0, causes[3]: 50.0, "arrival_delay_comment": "x été"},  # ties go to the earlier cause
        shares | {causes[5]: 1.0, "arrival_delay_comment": "Été"},
        shares | {causes[5]: float("nan"), "arrival_delay_comment": "dropped"},
        shares | {causes[5]: None, "arrival_delay_comment": "dropped"},
    )
    infrastructure, handling = (causes[k].removeprefix("pct_delay_cause_") for k in (1, 5))
    expected = [
        (infrastructure, "été", 2, round(2 / 3, 6)),
        (handling, "été", 1, round(1 / 3, 6)),
        (infrastructure, "l", 1, 1.0),
        (infrastructure, "x", 2, 1.0),
        (infrastructure, "e\u0301te\u0301", 1, 1.0),
    ]
    assert rows_of(revisions.comment_words(table)) == sorted(expected, key=repr)
