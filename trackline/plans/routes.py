"""Routes on the map, and stations that live on under another name.

Station names are folded and located once per distinct label, never once per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.functions.dates import period_month
from trackline.functions.sphere import great_circle_km, on_globe
from trackline.functions.text import name_key
from trackline.operators.rollup import exact_mean
from trackline.plans import sql_text as sql
from trackline.plans.punctuality import latest_revision
from trackline.plans.stations import kept_labels, station_reference, stations_clean
from trackline.schemas import ROUTE, ROUTE_MONTH
from trackline.session import work_path
from trackline.sources.files import write_parquet
from trackline.sources.tables import Tables


def label_positions(labels: DataFrame, registry: DataFrame, aliases: DataFrame, excluded: DataFrame) -> DataFrame:
    """The lowest position of each located label; ``labels`` has one column ``departure_station``."""
    located = stations_clean(station_reference(labels, registry, aliases, excluded))
    lowest = F.min(F.struct("latitude", "longitude")).alias("_position")
    return located.groupBy("station").agg(lowest).select("station", "_position.latitude", "_position.longitude")


def mean_journeys(latest: DataFrame) -> DataFrame:
    """Each route with its mean journey time, every month counting once; null where no month has one."""
    minutes = F.col("mean_journey_min")
    return latest.groupBy(*ROUTE).agg(exact_mean(F.when(~F.isnan(minutes), minutes)).alias("mean_journey_min"))


def located_routes(routes: DataFrame, positions: DataFrame) -> DataFrame:
    """Routes with the position of both ends, the distance between them and the speed, each null where unknown."""
    out = routes
    for end in ("departure", "arrival"):
        place = positions.select(
            F.col("station").alias(f"{end}_station"),
            F.col("latitude").alias(f"{end}_latitude"),
            F.col("longitude").alias(f"{end}_longitude"),
        )
        out = out.join(place, f"{end}_station", "left")
    ends = [F.col(f"{end}_{part}") for end in ("departure", "arrival") for part in ("latitude", "longitude")]
    distance = F.when(on_globe(*ends[:2]) & on_globe(*ends[2:]), great_circle_km(*ends))
    minutes = F.col("mean_journey_min")
    return out.withColumn("distance_km", distance).select(
        *ROUTE,
        *ends,
        "distance_km",
        "mean_journey_min",
        F.when(minutes > 0, F.col("distance_km") * 60 / minutes).alias("speed_kmh"),
    )


def named_links(punctuality: DataFrame, excluded: DataFrame) -> DataFrame:
    """Each folded departure name and arrival name with the first and last month of their lines."""
    lines = punctuality.select("departure_station", "arrival_station", period_month(F.col("period")).alias("month"))
    span = [F.min("month").alias("first_month"), F.max("month").alias("last_month")]
    by_label = lines.where("month is not null and arrival_station is not null").groupBy("departure_station", "arrival_station").agg(*span)
    kept = by_label.join(kept_labels(by_label, excluded), F.col("departure_station") == F.col("station"), "left_semi")
    names = [name_key(F.col(f"{end}_station")).alias(name) for end, name in (("departure", "name_key"), ("arrival", "destination"))]
    merged = [F.min("first_month").alias("first_month"), F.max("last_month").alias("last_month")]
    return kept.select(*names, "first_month", "last_month").groupBy("name_key", "destination").agg(*merged)


def successors(links: DataFrame) -> DataFrame:
    """Each name that ended with the later name that shares the greatest part of its destinations.

    Only names that ended meet names that began after some name had ended, so names that run
    through the whole time, the bulk of them, never meet each other at a busy destination.
    """
    names = links.groupBy("name_key").agg(
        F.min("first_month").alias("first_month"), F.max("last_month").alias("last_month"), F.count(F.lit(1)).alias("destinations")
    )
    ended = names.where(F.col("last_month") < names.select(F.max("last_month")).scalar())
    begun = names.where(F.col("first_month") > names.select(F.min("last_month")).scalar())
    reached = links.select("name_key", "destination")
    old = reached.join(ended.drop("first_month"), "name_key")
    new = reached.join(begun.drop("last_month"), "name_key").select(
        F.col("name_key").alias("successor"), "destination", "first_month", F.col("destinations").alias("_others")
    )
    met = old.join(new, (old.destination == new.destination) & (new.first_month > old.last_month))
    shared = met.groupBy("name_key", "last_month", "destinations", "successor", "first_month", "_others").agg(
        F.count(F.lit(1)).alias("shared")
    )
    overlap = F.col("shared") / (F.col("destinations") + F.col("_others") - F.col("shared"))
    rank = F.struct((-overlap).alias("less"), "first_month", "successor", "shared")
    return shared.groupBy("name_key", "last_month").agg(F.min(rank).alias("_best")).select(
        "name_key",
        "last_month",
        "_best.successor",
        F.col("_best.first_month").alias("successor_first_month"),
        F.col("_best.shared").alias("shared_destinations"),
        (-F.col("_best.less")).alias("overlap"),
    )


# Jobs -----------------------------------------------------------------------------------


def build_route_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every route with both ends located, its distance and its mean speed; written as route_reference."""
    t = Tables(spark, source_dir)
    latest = latest_revision(t.punctuality.select("row_id", *ROUTE_MONTH, "mean_journey_min"))
    routes = write_parquet(mean_journeys(latest), work_path(spark, "route_journeys"))
    arrivals = routes.select(F.col("arrival_station").alias("departure_station"))
    labels = routes.select("departure_station").union(arrivals)
    positions = label_positions(labels, t.station_registry, t.station_aliases, t.excluded_stations)
    return write_parquet(located_routes(routes, positions), work_path(spark, "route_reference"))


def label_successors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departure names that ended, each with the later name that best took over its destinations."""
    t = Tables(spark, source_dir)
    return successors(write_parquet(named_links(t.punctuality, t.excluded_stations), work_path(spark, "named_links")))


# Expected results as DuckDB SQL, over the input tables as views -----------------------

ROUTE_REFERENCE_SQL = f"""WITH {sql.LATEST_CTE},
ends AS (SELECT departure_station AS station FROM latest UNION SELECT arrival_station FROM latest),
registry AS (
  SELECT {sql.name_key_sql("registry_name")} AS name_key, {sql.number_sql(sql.part_sql("position_text", 0))} AS latitude,
         {sql.number_sql(sql.part_sql("position_text", 1))} AS longitude
  FROM station_registry
),
matched AS (
  SELECT e.station, {sql.name_key_sql("coalesce((SELECT min(match_name) FROM station_aliases a WHERE a.station = e.station), e.station)")} AS name_key
  FROM ends e
  WHERE NOT regexp_full_match(station, '\\pN+') AND station NOT IN (SELECT station FROM excluded_stations WHERE station IS NOT NULL)
),
places AS (
  SELECT station, latitude, longitude FROM (
    SELECT station, latitude, longitude, row_number() OVER (PARTITION BY station ORDER BY latitude, longitude) AS rn
    FROM matched JOIN registry USING (name_key) WHERE latitude IS NOT NULL AND longitude IS NOT NULL) WHERE rn = 1
),
routes AS (
  SELECT departure_station, arrival_station, service, {sql.exact_mean_sql(sql.nan_null_sql("mean_journey_min"))} AS mean_journey_min FROM latest GROUP BY ALL
),
measured AS (
  SELECT r.*, d.latitude AS departure_latitude, d.longitude AS departure_longitude, a.latitude AS arrival_latitude,
         a.longitude AS arrival_longitude,
         CASE WHEN abs(d.latitude) <= 90 AND abs(a.latitude) <= 90 AND abs(d.longitude) <= 180 AND abs(a.longitude) <= 180
              THEN {sql.great_circle_sql("d.latitude", "d.longitude", "a.latitude", "a.longitude")} END AS distance_km
  FROM routes r LEFT JOIN places d ON d.station = r.departure_station LEFT JOIN places a ON a.station = r.arrival_station
)
SELECT departure_station, arrival_station, service, departure_latitude, departure_longitude, arrival_latitude, arrival_longitude,
       distance_km, mean_journey_min, CASE WHEN mean_journey_min > 0 THEN distance_km / (mean_journey_min / 60) END AS speed_kmh
FROM measured"""

LABEL_SUCCESSORS_SQL = f"""WITH {sql.KEPT_LABELS_CTE},
lines AS (
  SELECT {sql.name_key_sql("departure_station")} AS name_key, {sql.name_key_sql("arrival_station")} AS destination,
         {sql.month_sql("period")} AS month
  FROM punctuality
  WHERE departure_station IN (SELECT station FROM kept) AND arrival_station IS NOT NULL AND {sql.month_sql("period")} IS NOT NULL
),
names AS (
  SELECT name_key, min(month) AS first_month, max(month) AS last_month, list(DISTINCT destination) AS reached FROM lines GROUP BY name_key
),
pairs AS (
  SELECT o.name_key, o.last_month, n.name_key AS successor, n.first_month AS successor_first_month,
         len(list_intersect(o.reached, n.reached)) AS shared_destinations,
         len(list_intersect(o.reached, n.reached)) / len(list_distinct(o.reached || n.reached)) AS overlap
  FROM names o JOIN names n ON n.first_month > o.last_month
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY name_key ORDER BY overlap DESC, successor_first_month, successor) AS rn
  FROM pairs WHERE shared_destinations > 0
) WHERE rn = 1"""
