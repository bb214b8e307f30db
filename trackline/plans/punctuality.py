"""Punctuality: latest revisions of the export and the rollups built on them.

Every rollup aggregates before it joins or ranks: sums are partial-aggregated in each
task, so a hot departure label costs one partial row per task, never one large group.
Windows run only over already aggregated rows (one per route-month or label-month).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackline.functions.dates import period_month
from trackline.functions.records import json_record, null_nans
from trackline.operators.cleaning import drop_null_keys, rename_columns
from trackline.operators.dedup import chunk_by_order, keep_last
from trackline.plans import sql_text as sql
from trackline.schemas import (
    EXPORT_RENAMES,
    PUNCTUALITY_DDL,
    MAX_IDENTIFIER_BYTES,
    PUNCTUALITY_COUNTS,
    ROUTE,
    ROUTE_MONTH,
    UPLOAD_CHUNK_SIZE,
    column_names,
)
from trackline.sources.files import write_parquet
from trackline.sources.tables import Tables
from trackline.session import work_path

def month_of() -> Column:
    """First day of the line's period."""
    return period_month(F.col("period"))


def year_of() -> Column:
    return F.year(period_month(F.col("period"))).cast("int")


def latest_revision(punctuality: DataFrame) -> DataFrame:
    """One line per route-month (null service a value of its own): the highest row_id.

    Re-applying lines, or applying them in several batches, gives the same table.
    """
    return keep_last(with_route_month(punctuality), ROUTE_MONTH)


def with_route_month(punctuality: DataFrame) -> DataFrame:
    """The lines that name a month and both ends of their route."""
    return drop_null_keys(punctuality, ["period", "departure_station", "arrival_station"])


def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new lines into a latest-revision table: per route-month the highest row_id wins."""
    return latest_revision(existing.unionByName(incoming))


def _complete(*cols: str) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den)


def station_monthly(latest: DataFrame) -> DataFrame:
    """Trains, cancellations and late arrivals per departure label and month."""
    full = _complete("planned_trains", "cancelled_trains", "late_arrivals")
    run = F.col("planned_trains") - F.col("cancelled_trains")
    agg = latest.groupBy("departure_station", month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("routes"),
        F.sum("planned_trains").alias("planned_trains"),
        F.sum("cancelled_trains").alias("cancelled_trains"),
        F.sum("late_arrivals").alias("late_arrivals"),
        F.sum(F.when(full, F.col("late_arrivals"))).alias("_late_full"),
        F.sum(F.when(full, run)).alias("_run_full"),
    )
    return agg.select(
        "departure_station",
        "month",
        "routes",
        "planned_trains",
        "cancelled_trains",
        "late_arrivals",
        _ratio(F.col("_late_full"), F.col("_run_full")).alias("late_arrival_rate"),
        "_run_full",
    )


def route_yearly(latest: DataFrame) -> DataFrame:
    """Yearly trains, cancellations, late arrivals and train-weighted mean delay per route."""
    run = F.col("planned_trains") - F.col("cancelled_trains")
    delay = F.col("mean_delay_all_arrivals_min")
    usable = _complete("planned_trains", "cancelled_trains", "mean_delay_all_arrivals_min") & ~F.isnan(delay)
    agg = latest.groupBy(*ROUTE, year_of().alias("year")).agg(
        F.count(F.lit(1)).alias("months"),
        F.sum("planned_trains").alias("planned_trains"),
        F.sum("cancelled_trains").alias("cancelled_trains"),
        F.sum("late_arrivals").alias("late_arrivals"),
        F.sum(F.when(usable, delay * run)).alias("_num"),
        F.sum(F.when(usable, run)).alias("_den"),
    )
    return agg.select(
        *ROUTE,
        "year",
        "months",
        "planned_trains",
        "cancelled_trains",
        "late_arrivals",
        _ratio(F.col("_num"), F.col("_den")).alias("mean_arrival_delay"),
    )


def year_over_year(yearly: DataFrame) -> DataFrame:
    """Change of each route's yearly mean delay from the calendar year just before."""
    w = Window.partitionBy(*ROUTE).orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_delay = F.lag("mean_arrival_delay").over(w)
    with_prev = yearly.select(*ROUTE, "year", "mean_arrival_delay", prev_year.alias("_py"), prev_delay.alias("previous_delay"))
    return with_prev.where(
        (F.col("_py") == F.col("year") - 1) & F.col("mean_arrival_delay").isNotNull() & F.col("previous_delay").isNotNull()
    ).select(
        *ROUTE,
        "year",
        "mean_arrival_delay",
        "previous_delay",
        (F.col("mean_arrival_delay") - F.col("previous_delay")).alias("change"),
    )


def rolling_delay(latest: DataFrame, months: int = 12) -> DataFrame:
    """Trailing train-weighted mean arrival delay per label over ``months`` calendar months."""
    delay = F.col("mean_delay_all_arrivals_min")
    run = F.col("planned_trains") - F.col("cancelled_trains")
    usable = latest.where(_complete("planned_trains", "cancelled_trains", "mean_delay_all_arrivals_min") & ~F.isnan(delay))
    monthly = usable.groupBy("departure_station", month_of().alias("month")).agg(
        F.sum(delay * run).alias("_num"), F.sum(run).alias("_den")
    )
    index = F.year("month") * 12 + F.month("month")
    w = Window.partitionBy("departure_station").orderBy(index).rangeBetween(-(months - 1), 0)
    return monthly.where(F.col("month").isNotNull()).select(
        "departure_station",
        "month",
        F.count(F.lit(1)).over(w).cast("bigint").alias("months_used"),
        _ratio(F.sum("_num").over(w), F.sum("_den").over(w)).alias("rolling_delay"),
    )


def delay_rank(monthly: DataFrame, min_trains: int = 100) -> DataFrame:
    """Rank labels per month by late-arrival rate among those running enough trains."""
    eligible = monthly.where((F.col("_run_full") >= min_trains) & F.col("late_arrival_rate").isNotNull())
    w = Window.partitionBy("month").orderBy(F.col("late_arrival_rate").desc())
    return eligible.select("month", "departure_station", "late_arrival_rate", F.rank().over(w).cast("int").alias("rank"))


def network_summary(latest: DataFrame) -> DataFrame:
    """Network-wide monthly totals; sums of nothing are 0."""
    sums = ["planned_trains", "cancelled_trains", "late_arrivals", "late_over_15_min", "late_over_30_min", "late_over_60_min"]
    return latest.groupBy(month_of().alias("month")).agg(
        F.count(F.lit(1)).alias("routes"), *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in sums]
    )


def label_first_last(punctuality: DataFrame) -> DataFrame:
    """First and last month, lines and distinct (arrival, service) routes per raw label."""
    labelled = punctuality.where(F.col("departure_station").isNotNull())
    return labelled.groupBy("departure_station").agg(
        F.min(month_of()).alias("first_month"),
        F.max(month_of()).alias("last_month"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.struct("arrival_station", "service")).alias("routes"),
    )


def activity_gaps(punctuality: DataFrame) -> DataFrame:
    """Per route: first and last month, active months and calendar months without a line."""
    lines = drop_null_keys(punctuality, ["period", "departure_station", "arrival_station"])
    route_months = lines.select(*ROUTE, month_of().alias("month")).where(F.col("month").isNotNull()).distinct()
    agg = route_months.groupBy(*ROUTE).agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"), F.count(F.lit(1)).alias("active_months")
    )
    span = F.months_between("last_month", "first_month").cast("bigint") + 1
    return agg.select(*ROUTE, "first_month", "last_month", "active_months", (span - F.col("active_months")).alias("missing_months"))


def cancellation_outliers(latest: DataFrame, min_months: int = 12, threshold: float = 3.0) -> DataFrame:
    """Route-months whose cancellation rate is ``threshold`` population deviations above the route mean.

    A route has one latest line per month, so each route's window is bounded by the
    number of months in the export.
    """
    rows = latest.where((F.col("planned_trains") > 0) & F.col("cancelled_trains").isNotNull()).select(
        *ROUTE, "period", (F.col("cancelled_trains") / F.col("planned_trains")).alias("cancellation_rate")
    )
    w = Window.partitionBy(*ROUTE)
    stats = rows.select(
        "*",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg("cancellation_rate").over(w).alias("_mean"),
        F.stddev_pop("cancellation_rate").over(w).alias("_sd"),
    )
    z = (F.col("cancellation_rate") - F.col("_mean")) / F.col("_sd")
    return stats.where((F.col("_n") >= min_months) & (F.col("_sd") > 0)).select(
        *ROUTE, "period", "cancellation_rate", z.alias("z_score")
    ).where(F.col("z_score") >= threshold)


def worst_routes(latest: DataFrame, min_trains: int = 1000, top: int = 10) -> DataFrame:
    """Per year, the ``top`` routes by late-arrival rate among routes running enough trains."""
    full = latest.where(_complete("planned_trains", "cancelled_trains", "late_arrivals"))
    yearly = full.groupBy(*ROUTE, year_of().alias("year")).agg(
        F.sum(F.col("planned_trains") - F.col("cancelled_trains")).alias("trains_run"),
        F.sum("late_arrivals").alias("late_arrivals"),
    )
    eligible = yearly.where(F.col("trains_run") >= min_trains).withColumn(
        "late_arrival_rate", F.col("late_arrivals") / F.col("trains_run")
    )
    w = Window.partitionBy("year").orderBy(
        F.col("late_arrival_rate").desc(), *[F.col(c).asc() for c in ROUTE]
    )
    ranked = eligible.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select(
        "year", "rank", *ROUTE, F.col("trains_run").cast("bigint"), F.col("late_arrivals").cast("bigint"), "late_arrival_rate"
    )


ROW_CHECKS = [
    "null_period",
    "bad_period",
    "null_label",
    "negative_count",
    "cancelled_over_planned",
    "late_not_nested",
]


def row_check_reasons(punctuality: DataFrame) -> Column:
    """Names of the consistency checks a line fails, in check order (empty when none)."""
    period = F.col("period")
    negative = F.lit(False)
    for c in PUNCTUALITY_COUNTS:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))

    def gt(a: str, b: str) -> Column:
        return F.coalesce(F.col(a) > F.col(b), F.lit(False))

    checks = {
        "null_period": period.isNull(),
        "bad_period": period.isNotNull() & ~period.rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"),
        "null_label": F.col("departure_station").isNull() | F.col("arrival_station").isNull(),
        "negative_count": negative,
        "cancelled_over_planned": gt("cancelled_trains", "planned_trains"),
        "late_not_nested": gt("late_over_60_min", "late_over_30_min")
        | gt("late_over_30_min", "late_over_15_min")
        | gt("late_over_15_min", "late_arrivals"),
    }
    flagged = F.array(*[F.when(checks[name], F.lit(name)) for name in ROW_CHECKS])
    return F.filter(flagged, lambda x: x.isNotNull())


def split_row_checks(punctuality: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing lines unchanged, failing lines whole with their reasons)."""
    checked = punctuality.withColumn("reasons", row_check_reasons(punctuality))
    failing = checked.where(F.size("reasons") > 0)
    passing = checked.where(F.size("reasons") == 0).drop("reasons")
    return passing, failing


def export_records(punctuality: DataFrame, chunk_size: int = UPLOAD_CHUNK_SIZE) -> DataFrame:
    """Each line as a JSON record with the target's column names, numbered in chunks by row_id."""
    renamed = rename_columns(null_nans(punctuality), EXPORT_RENAMES)
    check_identifier_lengths(renamed.columns)
    return chunk_by_order(renamed, "row_id", chunk_size).select("row_id", "chunk_no", json_record(renamed).alias("record"))


class IdentifierTooLongError(ValueError):
    """A column name is longer than the target database accepts."""


def check_identifier_lengths(columns: list[str], limit: int = MAX_IDENTIFIER_BYTES) -> None:
    too_long = [c for c in columns if len(c.encode("utf-8")) > limit]
    if too_long:
        raise IdentifierTooLongError(f"column names longer than {limit} bytes: {too_long}")


# Jobs -----------------------------------------------------------------------------------


def _latest(spark: SparkSession, source_dir: str) -> DataFrame:
    return latest_revision(Tables(spark, source_dir).punctuality)


def punctuality_latest_revision(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest revision of each route-month, written as a table partitioned by period."""
    lines = Tables(spark, source_dir).punctuality
    # Range-cluster by period and route first: the window needs no further shuffle, and
    # each task writes the files of a few adjacent months instead of one file per month.
    clustered = lines.repartitionByRange("period", "departure_station", "arrival_station")
    cols = column_names("punctuality")
    latest = latest_revision(clustered).select(*cols)
    return write_parquet(latest, work_path(spark, "punctuality_latest"), partition_by=["period"]).select(*cols)


def station_monthly_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trains, cancellations, late arrivals and late-arrival rate per departure label and month."""
    return station_monthly(_latest(spark, source_dir)).drop("_run_full")


def route_yearly_punctuality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly trains, cancellations, late arrivals and train-weighted mean delay per route."""
    return route_yearly(_latest(spark, source_dir))


def route_delay_year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each route's yearly mean arrival delay from the calendar year before."""
    return year_over_year(route_yearly(_latest(spark, source_dir)))


def station_rolling_12m_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trailing twelve-month train-weighted mean arrival delay per departure label."""
    return rolling_delay(_latest(spark, source_dir))


def station_delay_rank_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Labels ranked each month by late-arrival rate among those running at least 100 trains."""
    return delay_rank(station_monthly(_latest(spark, source_dir)))


def network_monthly_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Network-wide monthly totals of routes, trains, cancellations and late arrivals by delay band."""
    return network_summary(_latest(spark, source_dir))


def label_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last month, lines and routes of every raw departure label, to trace renamed stations."""
    return label_first_last(Tables(spark, source_dir).punctuality)


def route_activity_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per route, its first and last month and the calendar months without a line between them."""
    return activity_gaps(Tables(spark, source_dir).punctuality)


def cancellation_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Route-months whose cancellation rate is at least three population deviations above the route mean."""
    return cancellation_outliers(_latest(spark, source_dir))


def worst_routes_per_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten routes with the highest late-arrival rate each year among routes running 1,000 trains."""
    return worst_routes(_latest(spark, source_dir))


def punctuality_row_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing lines with their reasons; they are written whole to a quarantine table."""
    passing, failing = split_row_checks(Tables(spark, source_dir).punctuality)
    path = work_path(spark, "punctuality_quarantine")
    failing.write.mode("overwrite").parquet(path)
    passing.write.mode("overwrite").parquet(work_path(spark, "punctuality_checked"))
    return spark.read.parquet(path).select("row_id", "reasons")


def export_json_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every punctuality line as a JSON record with the target column names, numbered in chunks of 500."""
    return export_records(Tables(spark, source_dir).punctuality)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values (null, or NaN in double columns) per column of the punctuality export."""
    from trackline.operators.quality import missing_counts

    return missing_counts(Tables(spark, source_dir).punctuality)


def approx_distinct_routes_per_month(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct routes per month with HyperLogLog++ (relative standard deviation ``rsd``)."""
    lines = Tables(spark, source_dir).punctuality.where(F.col("period").isNotNull())
    labelled = F.col("departure_station").isNotNull() & F.col("arrival_station").isNotNull()
    return lines.groupBy("period").agg(
        F.approx_count_distinct(F.when(labelled, F.struct(*ROUTE)), rsd).cast("double").alias("routes_estimate")
    )


def approx_delay_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of monthly mean arrival delay per label, rank error 1/accuracy."""
    latest = _latest(spark, source_dir)
    v = F.col("mean_delay_all_arrivals_min")
    values = latest.where(v.isNotNull() & ~F.isnan(v))
    agg = values.groupBy("departure_station").agg(
        F.count(F.lit(1)).alias("values"), F.percentile_approx(v, [0.5, 0.9], accuracy).alias("_q")
    )
    return agg.select("departure_station", "values", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_departure_labels(spark: SparkSession, source_dir: str, share: float = 0.02, top: int = 50) -> DataFrame:
    """Labels carrying at least ``share`` of the labelled lines, heaviest first.

    Counts are exact partial aggregates (one row per label and task before the shuffle),
    so they meet any overestimate bound; the share threshold uses the total as a scalar
    subquery.
    """
    lines = Tables(spark, source_dir).punctuality.where(F.col("departure_station").isNotNull())
    counts = lines.groupBy("departure_station").agg(F.count(F.lit(1)).alias("lines_estimate"))
    total = counts.select(F.sum("lines_estimate")).scalar()
    return (
        counts.where(F.col("lines_estimate") >= total * share)
        .orderBy(F.col("lines_estimate").desc(), F.col("departure_station"))
        .limit(top)
    )


# Expected results as DuckDB SQL, over the input tables as views -----------------------

_ROUTE = "departure_station, arrival_station, service"
_FULL3 = "planned_trains IS NOT NULL AND cancelled_trains IS NOT NULL"

PUNCTUALITY_LATEST_REVISION_SQL = f"WITH {sql.LATEST_CTE}\nSELECT * FROM latest"

STATION_MONTHLY_PUNCTUALITY_SQL = f"""WITH {sql.STATION_MONTHLY_CTE}
SELECT departure_station, month, routes, planned_trains, cancelled_trains, late_arrivals,
       CASE WHEN run_full > 0 THEN late_full / run_full END AS late_arrival_rate
FROM station_monthly"""

ROUTE_YEARLY_CTE = f"""{sql.LATEST_CTE},
yearly AS (
  SELECT {_ROUTE}, CAST(year({sql.month_sql("period")}) AS INTEGER) AS year, count(*) AS months,
         CAST(sum(planned_trains) AS BIGINT) AS planned_trains,
         CAST(sum(cancelled_trains) AS BIGINT) AS cancelled_trains,
         CAST(sum(late_arrivals) AS BIGINT) AS late_arrivals,
         sum(CASE WHEN {_FULL3} AND mean_delay_all_arrivals_min IS NOT NULL AND NOT isnan(mean_delay_all_arrivals_min)
                  THEN mean_delay_all_arrivals_min * (planned_trains - cancelled_trains) END) AS num,
         sum(CASE WHEN {_FULL3} AND mean_delay_all_arrivals_min IS NOT NULL AND NOT isnan(mean_delay_all_arrivals_min)
                  THEN planned_trains - cancelled_trains END) AS den
  FROM latest GROUP BY ALL
),
route_yearly AS (
  SELECT {_ROUTE}, year, months, planned_trains, cancelled_trains, late_arrivals,
         CASE WHEN den > 0 THEN num / den END AS mean_arrival_delay
  FROM yearly
)"""

ROUTE_YEARLY_PUNCTUALITY_SQL = f"WITH {ROUTE_YEARLY_CTE}\nSELECT * FROM route_yearly"

ROUTE_DELAY_YEAR_OVER_YEAR_SQL = f"""WITH {ROUTE_YEARLY_CTE}
SELECT c.departure_station, c.arrival_station, c.service, c.year, c.mean_arrival_delay,
       p.mean_arrival_delay AS previous_delay, c.mean_arrival_delay - p.mean_arrival_delay AS change
FROM route_yearly c JOIN route_yearly p
  ON c.departure_station = p.departure_station AND c.arrival_station = p.arrival_station
 AND c.service IS NOT DISTINCT FROM p.service AND c.year = p.year + 1
WHERE c.mean_arrival_delay IS NOT NULL AND p.mean_arrival_delay IS NOT NULL"""

STATION_ROLLING_12M_DELAY_SQL = f"""WITH {sql.LATEST_CTE},
monthly AS (
  SELECT departure_station, {sql.month_sql("period")} AS month,
         sum(mean_delay_all_arrivals_min * (planned_trains - cancelled_trains)) AS num,
         sum(planned_trains - cancelled_trains) AS den
  FROM latest
  WHERE {_FULL3} AND mean_delay_all_arrivals_min IS NOT NULL AND NOT isnan(mean_delay_all_arrivals_min)
  GROUP BY ALL
)
SELECT a.departure_station, a.month, count(*) AS months_used,
       CASE WHEN sum(b.den) > 0 THEN sum(b.num) / sum(b.den) END AS rolling_delay
FROM monthly a JOIN monthly b
  ON a.departure_station = b.departure_station AND b.month BETWEEN a.month - INTERVAL 11 MONTH AND a.month
WHERE a.month IS NOT NULL
GROUP BY a.departure_station, a.month"""

STATION_DELAY_RANK_PER_MONTH_SQL = f"""WITH {sql.STATION_MONTHLY_CTE},
rated AS (SELECT departure_station, month, run_full, CASE WHEN run_full > 0 THEN late_full / run_full END AS rate
          FROM station_monthly)
SELECT month, departure_station, rate AS late_arrival_rate,
       CAST(rank() OVER (PARTITION BY month ORDER BY rate DESC) AS INTEGER) AS rank
FROM rated WHERE run_full >= 100 AND rate IS NOT NULL"""

NETWORK_MONTHLY_SUMMARY_SQL = f"""WITH {sql.LATEST_CTE}
SELECT {sql.month_sql("period")} AS month, count(*) AS routes,
       {", ".join(f"CAST(coalesce(sum({c}), 0) AS BIGINT) AS {c}" for c in ["planned_trains", "cancelled_trains", "late_arrivals", "late_over_15_min", "late_over_30_min", "late_over_60_min"])}
FROM latest GROUP BY 1"""

LABEL_HISTORY_SQL = f"""
SELECT departure_station, min({sql.month_sql("period")}) AS first_month, max({sql.month_sql("period")}) AS last_month,
       count(*) AS lines, count(DISTINCT {{'a': arrival_station, 's': service}}) AS routes
FROM punctuality WHERE departure_station IS NOT NULL GROUP BY departure_station"""

ROUTE_ACTIVITY_GAPS_SQL = f"""
WITH rm AS (
  SELECT DISTINCT {_ROUTE}, {sql.month_sql("period")} AS month FROM punctuality
  WHERE period IS NOT NULL AND departure_station IS NOT NULL AND arrival_station IS NOT NULL
), g AS (
  SELECT {_ROUTE}, min(month) AS first_month, max(month) AS last_month, count(*) AS active_months
  FROM rm WHERE month IS NOT NULL GROUP BY ALL
)
SELECT {_ROUTE}, first_month, last_month, active_months,
       CAST((year(last_month) * 12 + month(last_month)) - (year(first_month) * 12 + month(first_month)) + 1
            - active_months AS BIGINT) AS missing_months
FROM g"""

CANCELLATION_ANOMALIES_SQL = f"""WITH {sql.LATEST_CTE},
rows_ AS (
  SELECT {_ROUTE}, period, cancelled_trains / planned_trains AS cancellation_rate FROM latest
  WHERE planned_trains > 0 AND cancelled_trains IS NOT NULL
),
stats AS (
  SELECT *, count(*) OVER w AS n, avg(cancellation_rate) OVER w AS mu, stddev_pop(cancellation_rate) OVER w AS sd
  FROM rows_ WINDOW w AS (PARTITION BY {_ROUTE})
)
SELECT {_ROUTE}, period, cancellation_rate, (cancellation_rate - mu) / sd AS z_score
FROM stats WHERE n >= 12 AND sd > 0 AND (cancellation_rate - mu) / sd >= 3"""

WORST_ROUTES_PER_YEAR_SQL = f"""WITH {sql.LATEST_CTE},
y AS (
  SELECT {_ROUTE}, CAST(year({sql.month_sql("period")}) AS INTEGER) AS year,
         CAST(sum(planned_trains - cancelled_trains) AS BIGINT) AS trains_run,
         CAST(sum(late_arrivals) AS BIGINT) AS late_arrivals
  FROM latest WHERE {_FULL3} AND late_arrivals IS NOT NULL GROUP BY ALL
),
r AS (
  SELECT *, late_arrivals / trains_run AS late_arrival_rate,
         CAST(row_number() OVER (PARTITION BY year ORDER BY late_arrivals / trains_run DESC,
              departure_station NULLS FIRST, arrival_station NULLS FIRST, service NULLS FIRST) AS INTEGER) AS rank
  FROM y WHERE trains_run >= 1000
)
SELECT year, rank, {_ROUTE}, trains_run, late_arrivals, late_arrival_rate FROM r WHERE rank <= 10"""

_COUNTS = ["planned_trains", "cancelled_trains", "late_departures", "late_arrivals", "late_over_15_min", "late_over_30_min", "late_over_60_min"]

PUNCTUALITY_ROW_CHECKS_SQL = f"""
SELECT row_id, reasons FROM (
  SELECT row_id, list_filter([
    CASE WHEN period IS NULL THEN 'null_period' END,
    CASE WHEN period IS NOT NULL AND NOT regexp_full_match(period, '[0-9]{{4}}-(0[1-9]|1[0-2])') THEN 'bad_period' END,
    CASE WHEN departure_station IS NULL OR arrival_station IS NULL THEN 'null_label' END,
    CASE WHEN {" OR ".join(f"coalesce({c} < 0, false)" for c in _COUNTS)} THEN 'negative_count' END,
    CASE WHEN coalesce(cancelled_trains > planned_trains, false) THEN 'cancelled_over_planned' END,
    CASE WHEN coalesce(late_over_60_min > late_over_30_min, false) OR coalesce(late_over_30_min > late_over_15_min, false)
              OR coalesce(late_over_15_min > late_arrivals, false) THEN 'late_not_nested' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM punctuality
) WHERE len(reasons) > 0"""


def _null_profile_sql() -> str:
    parts = []
    for field in PUNCTUALITY_DDL.split(", "):
        name, kind = field.split(" ")
        cond = f"{name} IS NULL" + (f" OR isnan({name})" if kind == "double" else "")
        parts.append(f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {cond}) AS missing FROM punctuality")
    return "\nUNION ALL ".join(parts)


NULL_PROFILE_SQL = _null_profile_sql()
