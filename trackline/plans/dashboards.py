"""Figures for dashboards: what the published tables cover, and totals at every level of place and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.functions.dates import period_month
from trackline.plans import sql_text as sql
from trackline.plans.analysis import GEO_SQL_CTE, label_places
from trackline.plans.geography import info_geo
from trackline.plans.punctuality import latest_revision
from trackline.plans.stations import kept_labels, reference_from_tables, stations_clean
from trackline.plans.weather import POSITION, window_bounds
from trackline.schemas import ROUTE, ROUTE_MONTH
from trackline.session import work_path
from trackline.sources.files import write_parquet
from trackline.sources.tables import Tables

PLACE = ["region_name", "department_name", "departure_station"]
# How many of the place columns each level shows.
PLACE_LEVELS = {"network": 0, "region": 1, "department": 2, "station": 3}
TRAINS = ["planned_trains", "cancelled_trains", "late_arrivals"]


def label_traffic(punctuality: DataFrame) -> DataFrame:
    """Every departure label with the planned trains of its latest lines, 0 where there are none."""
    latest = latest_revision(punctuality.select("row_id", *ROUTE_MONTH, "planned_trains"))
    trains = latest.groupBy("departure_station").agg(F.sum("planned_trains").alias("planned_trains"))
    labels = punctuality.select("departure_station").where("departure_station is not null").distinct()
    planned = F.coalesce("planned_trains", F.lit(0)).cast("bigint").alias("planned_trains")
    return labels.join(trains, "departure_station", "left").select("departure_station", planned)


def coverage(traffic: DataFrame, stages: dict[str, DataFrame]) -> DataFrame:
    """Each label of ``traffic`` with a flag per stage, true if the stage's table has it as ``station``, and its traffic share."""
    out = traffic
    for name, df in stages.items():
        reached = df.select(F.col("station").alias("departure_station"), F.lit(True).alias(name)).distinct()
        out = out.join(reached, "departure_station", "left")
    total = traffic.select(F.sum("planned_trains")).scalar()
    flags = [F.coalesce(name, F.lit(False)).alias(name) for name in stages]
    share = F.when(total != 0, F.col("planned_trains") / total).alias("traffic_share")
    return out.select("departure_station", *flags, "planned_trains", share)


def drilldown(latest: DataFrame, places: DataFrame) -> DataFrame:
    """Totals of the latest lines at four levels of place by two of time.

    A route belongs to one departure label and so to one place at each level. Distinct routes are
    therefore counted once per label and period, and added up from there; the levels of place are
    laid out only after the lines are reduced to labels.
    """
    month = period_month(F.col("period"))
    times = [("month", month), ("year", F.trunc(month, "year"))]
    time = F.inline(F.array(*[F.struct(F.lit(n).alias("time_level"), day.alias("start_date")) for n, day in times]))
    complete = F.col("planned_trains").isNotNull() & F.col("cancelled_trains").isNotNull() & F.col("late_arrivals").isNotNull()
    run = F.col("planned_trains") - F.col("cancelled_trains")
    counted = [F.when(complete, F.col("late_arrivals")).alias("_late"), F.when(complete, run).alias("_run")]
    measures = [*TRAINS, "_late", "_run"]

    def totals() -> list[Column]:
        return [F.sum(m).alias(m) for m in measures]

    dated = latest.select(*ROUTE, *TRAINS, *counted, time)
    routes = dated.groupBy(*ROUTE, "time_level", "start_date").agg(*totals())
    labels = routes.groupBy("departure_station", "time_level", "start_date").agg(F.count(F.lit(1)).alias("routes"), *totals())
    placed = labels.join(places.select(*PLACE), "departure_station", "left")

    def shown(depth: int) -> list[Column]:
        return [(F.col(c) if i < depth else F.lit(None).cast("string")).alias(c) for i, c in enumerate(PLACE)]

    levels = [F.struct(F.lit(name).alias("place_level"), *shown(depth)) for name, depth in PLACE_LEVELS.items()]
    laid_out = placed.select("time_level", "start_date", "routes", *measures, F.inline(F.array(*levels)))
    keys = ["place_level", *PLACE, "time_level", "start_date"]
    return laid_out.groupBy(*keys).agg(F.sum("routes").alias("routes"), *totals()).select(
        *keys,
        "routes",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in TRAINS],
        F.when(F.col("_run") > 0, F.col("_late") / F.col("_run")).alias("late_arrival_rate"),
    )


# Jobs -----------------------------------------------------------------------------------


def enrichment_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """At which stages each departure label drops out of the published tables, and how much traffic goes with it."""
    t = Tables(spark, source_dir)
    traffic = write_parquet(label_traffic(t.punctuality), work_path(spark, "label_traffic"))
    reference = write_parquet(reference_from_tables(t), work_path(spark, "coverage_reference"))
    located = stations_clean(reference)
    start, end = window_bounds(t.punctuality)
    observed = t.weather_daily.where(F.col("obs_date").between(start, end)).select(*POSITION).distinct()
    stages = {
        "kept": kept_labels(traffic, t.excluded_stations),
        "matched": reference.where("registry_name is not null"),
        "located": located,
        "has_geography": info_geo(reference, t.communes, t.departments),
        "has_weather": located.join(observed, POSITION, "left_semi"),
    }
    return coverage(traffic, stages)


def punctuality_drilldown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Punctuality totals from network to region, department and station, by year and by month."""
    t = Tables(spark, source_dir)
    reference = write_parquet(reference_from_tables(t), work_path(spark, "drilldown_reference"))
    places = label_places(stations_clean(reference), info_geo(reference, t.communes, t.departments))
    return drilldown(latest_revision(t.punctuality.select("row_id", *ROUTE_MONTH, *TRAINS)), places)


# Expected results as DuckDB SQL, over the input tables as views -----------------------

ENRICHMENT_COVERAGE_SQL = f"""WITH {GEO_SQL_CTE},
{sql.LATEST_CTE},
{sql.WINDOW_CTE},
traffic AS (
  SELECT departure_station, CAST(coalesce((SELECT sum(planned_trains) FROM latest l WHERE l.departure_station = p.departure_station), 0) AS BIGINT)
           AS planned_trains
  FROM (SELECT DISTINCT departure_station FROM punctuality WHERE departure_station IS NOT NULL) p
)
SELECT departure_station,
       departure_station IN (SELECT station FROM kept) AS kept,
       departure_station IN (SELECT station FROM reference WHERE registry_name IS NOT NULL) AS matched,
       departure_station IN (SELECT station FROM stations_clean) AS located,
       departure_station IN (SELECT station FROM info_geo) AS has_geography,
       departure_station IN (
         SELECT station FROM stations_clean s JOIN weather_daily w ON w.latitude = s.latitude AND w.longitude = s.longitude, win
         WHERE w.obs_date BETWEEN win.start_date AND win.end_date) AS has_weather,
       planned_trains, planned_trains / nullif((SELECT sum(planned_trains) FROM traffic), 0) AS traffic_share
FROM traffic"""

PUNCTUALITY_DRILLDOWN_SQL = f"""WITH {GEO_SQL_CTE},
{sql.LATEST_CTE},
places AS (
  SELECT s.station, g.region_name, g.department_name
  FROM (SELECT station, min((latitude, longitude)) AS place FROM stations_clean GROUP BY station) s
  LEFT JOIN (
    SELECT station, (latitude, longitude) AS place, min((commune_code, department_name, region_name)) AS lowest,
           lowest[2] AS department_name, lowest[3] AS region_name
    FROM info_geo GROUP BY ALL) g ON g.station = s.station AND g.place = s.place
),
lines AS (
  SELECT l.*, p.region_name, p.department_name, t.time_level, date_trunc(t.time_level, {sql.month_sql("period")})::DATE AS start_date,
         planned_trains IS NOT NULL AND cancelled_trains IS NOT NULL AND late_arrivals IS NOT NULL AS complete
  FROM latest l LEFT JOIN places p ON p.station = l.departure_station, (VALUES ('month'), ('year')) t(time_level)
),
levels AS (
  SELECT region_name, department_name, departure_station, time_level, start_date,
         GROUPING(region_name) + GROUPING(department_name) + GROUPING(departure_station) AS hidden,
         count(DISTINCT (departure_station, arrival_station, service)) AS routes,
         CAST(coalesce(sum(planned_trains), 0) AS BIGINT) AS planned_trains,
         CAST(coalesce(sum(cancelled_trains), 0) AS BIGINT) AS cancelled_trains,
         CAST(coalesce(sum(late_arrivals), 0) AS BIGINT) AS late_arrivals,
         sum(late_arrivals) FILTER (WHERE complete) AS late, sum(planned_trains - cancelled_trains) FILTER (WHERE complete) AS run
  FROM lines
  GROUP BY GROUPING SETS (
    (time_level, start_date), (region_name, time_level, start_date), (region_name, department_name, time_level, start_date),
    (region_name, department_name, departure_station, time_level, start_date))
)
SELECT ['station', 'department', 'region', 'network'][hidden + 1] AS place_level, region_name, department_name, departure_station,
       time_level, start_date, routes, planned_trains, cancelled_trains, late_arrivals, CASE WHEN run > 0 THEN late / run END AS late_arrival_rate
FROM levels"""
