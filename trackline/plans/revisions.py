"""What the export's revisions changed, and what its delay comments speak of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.operators.cleaning import drop_null_keys, nan_to_null_all
from trackline.plans import sql_text as sql
from trackline.plans.punctuality import latest_revision
from trackline.schemas import ROUTE_MONTH, schema_of
from trackline.sources.tables import Tables

CAUSE_PREFIX = "pct_delay_cause_"


def _columns(*kinds: str) -> list[str]:
    return [f.name for f in schema_of("punctuality") if f.dataType.simpleString() in kinds and f.name != "row_id"]


def revised_figures(punctuality: DataFrame) -> DataFrame:
    """Per route-month, the figures whose first and latest published values differ, null and NaN being equal.

    The first and the latest line of each route-month are found in one aggregation that keeps two lines a task.
    """
    figures = _columns("bigint", "double")
    lines = nan_to_null_all(drop_null_keys(punctuality, ROUTE_MONTH[:3])).select(*ROUTE_MONTH, "row_id", F.struct(*figures).alias("_figures"))
    ends = lines.groupBy(*ROUTE_MONTH).agg(
        F.min_by("_figures", "row_id").alias("_first"), F.max_by("_figures", "row_id").alias("_latest")
    )
    compared = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"_first.{c}").cast("double").alias("first_value"),
                F.col(f"_latest.{c}").cast("double").alias("latest_value"),
                (~F.col(f"_first.{c}").eqNullSafe(F.col(f"_latest.{c}"))).alias("changed"),
            )
            for c in figures
        ]
    )
    changes = ends.select(*ROUTE_MONTH, F.inline(F.filter(compared, lambda c: c["changed"])))
    return changes.drop("changed")


def comment_words(latest: DataFrame) -> DataFrame:
    """Words of arrival-delay comments by the main delay cause of their line.

    Words are runs of letters and combining marks, in lower case; a line counts once for each of its words. Lines
    without a comment or with an unknown cause share are left out. ``share`` is the cause's part of
    the word's lines. One shuffle by word gives the counts of all causes and their total.
    """
    causes = [c for c in _columns("double") if c.startswith(CAUSE_PREFIX)]
    lines = drop_null_keys(nan_to_null_all(latest.select("arrival_delay_comment", *causes)), ["arrival_delay_comment", *causes])
    greatest = F.greatest(*causes)
    cause = F.coalesce(*[F.when(F.col(c) == greatest, F.lit(c.removeprefix(CAUSE_PREFIX))) for c in causes])
    words = F.regexp_extract_all("arrival_delay_comment", F.lit(r"[\p{L}\p{M}]+"), 0)
    found = lines.select(cause.alias("cause"), F.explode(F.array_distinct(F.transform(words, F.lower))).alias("word"))
    names = [c.removeprefix(CAUSE_PREFIX) for c in causes]
    counted = found.groupBy("word").agg(F.count("*").alias("_all"), *[F.count_if(F.col("cause") == n).alias(n) for n in names])
    by_cause = counted.unpivot(["word", "_all"], names, "cause", "lines").where("lines > 0")
    return by_cause.select("cause", "word", "lines", (F.col("lines") / F.col("_all")).alias("share"))


# Jobs -----------------------------------------------------------------------------------


def punctuality_revision_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published figures that later revisions changed: the value first published and the latest one."""
    return revised_figures(Tables(spark, source_dir).punctuality)


def delay_comment_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each word of the arrival-delay comments goes with each main delay cause."""
    return comment_words(latest_revision(Tables(spark, source_dir).punctuality))


# Expected results as DuckDB SQL, over the input tables as views -----------------------

_FIGURES = [
    "mean_journey_min", "planned_trains", "cancelled_trains", "late_departures", "mean_delay_late_departures_min",
    "mean_delay_all_departures_min", "late_arrivals", "mean_delay_late_arrivals_min", "mean_delay_all_arrivals_min",
    "late_over_15_min", "mean_delay_over_15_air_competing_min", "late_over_30_min", "late_over_60_min",
    "pct_delay_cause_external", "pct_delay_cause_infrastructure", "pct_delay_cause_traffic_management",
    "pct_delay_cause_rolling_stock", "pct_delay_cause_station_and_stock_reuse", "pct_delay_cause_passenger_handling",
]

PUNCTUALITY_REVISION_CHANGES_SQL = """WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period, departure_station, arrival_station, service ORDER BY row_id) AS first_no,
         row_number() OVER (PARTITION BY period, departure_station, arrival_station, service ORDER BY row_id DESC) AS last_no
  FROM punctuality WHERE period IS NOT NULL AND departure_station IS NOT NULL AND arrival_station IS NOT NULL
),
pairs AS (
  SELECT a.period, a.departure_station, a.arrival_station, a.service, a AS a, b AS b
  FROM (SELECT * FROM ranked WHERE first_no = 1) a JOIN (SELECT * FROM ranked WHERE last_no = 1) b
    ON a.period = b.period AND a.departure_station = b.departure_station AND a.arrival_station = b.arrival_station
   AND a.service IS NOT DISTINCT FROM b.service
),
figures AS (
""" + "\n  UNION ALL ".join(
    f"SELECT period, departure_station, arrival_station, service, '{c}' AS column_name, "
    f"{sql.nan_null_sql(f'CAST(a.{c} AS DOUBLE)')} AS first_value, {sql.nan_null_sql(f'CAST(b.{c} AS DOUBLE)')} AS latest_value FROM pairs"
    for c in _FIGURES
) + "\n)\nSELECT * FROM figures WHERE first_value IS DISTINCT FROM latest_value"

_SHARES = _FIGURES[-6:]

DELAY_COMMENT_WORDS_SQL = f"""WITH {sql.LATEST_CTE},
caused AS (
  SELECT arrival_delay_comment AS text, CASE {" ".join(f"WHEN {c} = greatest({', '.join(_SHARES)}) THEN '{c.removeprefix(CAUSE_PREFIX)}'" for c in _SHARES)} END AS cause
  FROM latest WHERE arrival_delay_comment IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in _SHARES)}
),
words AS (
  SELECT cause, unnest(list_distinct(list_transform(regexp_extract_all(text, '[\\pL\\pM]+'), lambda w: lower(w)))) AS word FROM caused
),
counted AS (SELECT cause, word, count(*) AS lines FROM words GROUP BY ALL)
SELECT cause, word, lines, lines / sum(lines) OVER (PARTITION BY word) AS share FROM counted"""
