"""The station registry over time, from its dated full copies, and where the nearest weather is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackline.functions.codes import latitude_of, longitude_of, pad_code
from trackline.functions.dates import period_month
from trackline.functions.sphere import great_circle_km, on_globe
from trackline.functions.text import name_key
from trackline.operators.dedup import keep_last
from trackline.operators.history import as_of_join, validity_intervals
from trackline.operators.nearest import nearest_site
from trackline.plans import sql_text as sql
from trackline.plans.stations import aliased_labels, kept_labels
from trackline.sources.tables import Tables


def registry_copies(snapshots: DataFrame) -> DataFrame:
    """One row per copy and station, the later line of two, with its parsed position."""
    return keep_last(snapshots, ["valid_from", "station_id"]).select(
        "valid_from",
        "station_id",
        "registry_name",
        latitude_of(F.col("position_text")).alias("latitude"),
        longitude_of(F.col("position_text")).alias("longitude"),
        pad_code(F.col("commune_code"), 5).alias("commune_code"),
    )


def position_changes(copies: DataFrame) -> DataFrame:
    """Stations whose position differs from the one in the latest earlier copy that has any."""
    known = copies.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    in_time = Window.partitionBy("station_id").orderBy("valid_from")
    before = F.lag(F.struct("valid_from", "latitude", "longitude")).over(in_time)
    moved = known.withColumn("_old", before).where(
        (F.col("_old.latitude") != F.col("latitude")) | (F.col("_old.longitude") != F.col("longitude"))
    )
    places = [F.col("_old.latitude"), F.col("_old.longitude"), F.col("latitude"), F.col("longitude")]
    return moved.select(
        "station_id",
        "registry_name",
        F.col("_old.valid_from").alias("from_date"),
        F.col("valid_from").alias("to_date"),
        *[c.alias(n) for c, n in zip(places, ["old_latitude", "old_longitude", "new_latitude", "new_longitude"])],
        great_circle_km(*places).alias("distance_km"),
    )


def reference_as_of(punctuality: DataFrame, aliases: DataFrame, excluded: DataFrame, copies: DataFrame) -> DataFrame:
    """Each kept label and month with the stations of its name in the registry copy in force on the month's first day."""
    runs = punctuality.select("departure_station", period_month(F.col("period")).alias("month")).where("month is not null").distinct()
    labels = aliased_labels(kept_labels(runs, excluded), aliases).select("station", "name_key")
    months = runs.select("month").distinct()
    in_force = as_of_join(months, copies.select("valid_from").distinct(), "month", "valid_from")
    wanted = runs.withColumnRenamed("departure_station", "station").join(labels, "station").join(in_force, "month")
    named = copies.select(
        F.col("valid_from").alias("_copy"),
        name_key(F.col("registry_name")).alias("_key"),
        "station_id",
        "registry_name",
        "latitude",
        "longitude",
    )
    found = wanted.join(named, (wanted.valid_from == named._copy) & (wanted.name_key == named._key), "left")
    return found.select("station", "month", "name_key", "station_id", "registry_name", "latitude", "longitude")


# Jobs -----------------------------------------------------------------------------------


def registry_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The registry's copies as one history: each state of a station with the dates it was valid."""
    copies = registry_copies(Tables(spark, source_dir).registry_snapshots)
    return validity_intervals(copies, "station_id", ["registry_name", "latitude", "longitude", "commune_code"])


def registry_position_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stations that moved between registry copies, with both positions and the distance."""
    return position_changes(registry_copies(Tables(spark, source_dir).registry_snapshots))


def station_reference_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departure labels resolved month by month against the registry copy that was valid then."""
    t = Tables(spark, source_dir)
    return reference_as_of(t.punctuality, t.station_aliases, t.excluded_stations, registry_copies(t.registry_snapshots))


def nearest_weather_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every located registry station the nearest position with landed weather, and how far it is."""
    t = Tables(spark, source_dir)
    stations = t.station_registry.select(
        "station_id", latitude_of(F.col("position_text")).alias("latitude"), longitude_of(F.col("position_text")).alias("longitude")
    )
    located = on_globe(F.col("latitude"), F.col("longitude"))
    sites = t.weather_daily.where(located).select("latitude", "longitude").distinct()
    return nearest_site(stations.where(located), sites).select(
        "station_id", F.col("site_latitude").alias("weather_latitude"), F.col("site_longitude").alias("weather_longitude"), "distance_km"
    )


# Expected results as DuckDB SQL, over the input tables as views -----------------------

COPIES_CTE = f"""copies AS (
  SELECT valid_from, station_id, registry_name,
         {sql.number_sql(sql.part_sql("position_text", 0))} AS latitude,
         {sql.number_sql(sql.part_sql("position_text", 1))} AS longitude,
         {sql.pad_sql("commune_code", 5)} AS commune_code
  FROM (SELECT *, row_number() OVER (PARTITION BY valid_from, station_id ORDER BY row_id DESC) AS rn FROM registry_snapshots)
  WHERE rn = 1
)"""


REGISTRY_HISTORY_SQL = f"""WITH {COPIES_CTE},
dates AS (SELECT valid_from, row_number() OVER (ORDER BY valid_from) AS no FROM (SELECT DISTINCT valid_from FROM copies)),
numbered AS (
  SELECT c.*, d.no, d.no - row_number() OVER (
    PARTITION BY station_id, registry_name, latitude, longitude, commune_code ORDER BY d.no) AS run
  FROM copies c JOIN dates d USING (valid_from)
)
SELECT station_id, registry_name, latitude, longitude, commune_code, min(valid_from) AS valid_from,
       (SELECT valid_from FROM dates WHERE no = max(n.no) + 1) AS valid_to
FROM numbered n GROUP BY station_id, registry_name, latitude, longitude, commune_code, run"""

REGISTRY_POSITION_DRIFT_SQL = f"""WITH {COPIES_CTE},
placed AS (SELECT * FROM copies WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT b.station_id, b.registry_name, a.valid_from AS from_date, b.valid_from AS to_date, a.latitude AS old_latitude,
         a.longitude AS old_longitude, b.latitude AS new_latitude, b.longitude AS new_longitude
  FROM placed b JOIN placed a ON a.station_id = b.station_id AND a.valid_from = (
    SELECT max(p.valid_from) FROM placed p WHERE p.station_id = b.station_id AND p.valid_from < b.valid_from)
)
SELECT *, {sql.great_circle_sql("old_latitude", "old_longitude", "new_latitude", "new_longitude")} AS distance_km
FROM pairs WHERE old_latitude <> new_latitude OR old_longitude <> new_longitude"""

STATION_REFERENCE_AS_OF_SQL = f"""WITH {sql.KEPT_LABELS_CTE},
{COPIES_CTE},
runs AS (SELECT DISTINCT departure_station AS station, {sql.month_sql("period")} AS month FROM punctuality),
dated AS (
  SELECT station, month, (SELECT max(valid_from) FROM copies WHERE valid_from <= month) AS copy FROM runs WHERE month IS NOT NULL
)
SELECT d.station, d.month, a.name_key, c.station_id, c.registry_name, c.latitude, c.longitude
FROM dated d JOIN aliased a ON a.station = d.station
LEFT JOIN copies c ON c.valid_from = d.copy AND {sql.name_key_sql("c.registry_name")} = a.name_key"""

NEAREST_WEATHER_POSITION_SQL = f"""WITH stations AS (
  SELECT station_id, {sql.number_sql(sql.part_sql("position_text", 0))} AS latitude,
         {sql.number_sql(sql.part_sql("position_text", 1))} AS longitude
  FROM station_registry
),
sites AS (
  SELECT DISTINCT latitude AS weather_latitude, longitude AS weather_longitude FROM weather_daily
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
pairs AS (
  SELECT station_id, weather_latitude, weather_longitude,
         {sql.great_circle_sql("latitude", "longitude", "weather_latitude", "weather_longitude")} AS distance_km
  FROM stations, sites WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
)
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY station_id ORDER BY round(distance_km, 6), weather_latitude, weather_longitude) AS rn FROM pairs
) WHERE rn = 1"""
