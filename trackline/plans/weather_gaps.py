"""Monthly weather without gaps: days that a station's place lacks are borrowed from the nearest place that has them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.functions.sphere import on_globe
from trackline.operators.cleaning import nan_to_null_all
from trackline.operators.nearest import nearest_site, nearest_sites
from trackline.operators.rollup import monthly_aggregates
from trackline.plans import sql_text as sql
from trackline.plans.stations import stations_from_tables
from trackline.plans.weather import POSITION, expand_series, rejected_arrays, station_positions, window_bounds
from trackline.schemas import WEATHER_MEASURES
from trackline.session import work_path
from trackline.sources.files import write_parquet, write_sorted_parquet
from trackline.sources.tables import Tables

DAY = [*POSITION, "obs_date"]

# Nearest places that are asked for a missing value before all places of its day are searched.
NEIGHBOURS = 5


def known_days(daily: DataFrame, responses: DataFrame, start: Column, end: Column) -> DataFrame:
    """One row per position and date of the window with each measure's value, the mean where sources differ."""
    columns = [*DAY, *WEATHER_MEASURES]
    every = daily.select(*columns).unionByName(expand_series(responses).select(*columns))
    inside = nan_to_null_all(every.where(F.col("obs_date").between(start, end)))

    def settled(measure: str) -> Column:
        # Sorted, so that the mean does not depend on the order in which rows arrive.
        values = F.sort_array(F.collect_set(measure))
        total = F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        return F.when(F.size(values) > 0, total / F.size(values)).alias(measure)

    return inside.groupBy(*DAY).agg(*[settled(m) for m in WEATHER_MEASURES])


def complete_days(positions: DataFrame, known: DataFrame, start: Column, end: Column, work_folder: str) -> DataFrame:
    """Every position and day of the window with all measures that any place has that day, and whether one was borrowed.

    Most gaps are whole days of places without weather, which the nearest place with any weather
    fills in one join. The next nearest places fill nearly all others. Only what they all lack is
    searched by day and measure.
    """
    days = positions.select(*POSITION, F.explode(F.sequence(start, end)).alias("obs_date"))
    located = on_globe(F.col("latitude"), F.col("longitude"))
    lenders = known.where(located)
    neighbours = nearest_sites(positions.where(located), lenders.select(*POSITION).distinct(), NEIGHBOURS).drop("distance_km")
    neighbours = write_parquet(neighbours, f"{work_folder}/neighbours")
    nearest = neighbours.where("place = 1").drop("place")
    lent = lenders.select(
        F.col("latitude").alias("site_latitude"),
        F.col("longitude").alias("site_longitude"),
        "obs_date",
        *[F.col(m).alias(f"_lent_{m}") for m in WEATHER_MEASURES],
    )
    own = days.join(known, DAY, "left").join(nearest, POSITION, "left").join(lent, ["site_latitude", "site_longitude", "obs_date"], "left")
    borrowed = _any([F.col(m).isNull() & F.col(f"_lent_{m}").isNotNull() for m in WEATHER_MEASURES])
    first = own.select(*DAY, borrowed.alias("_borrowed"), *[F.coalesce(m, f"_lent_{m}").alias(m) for m in WEATHER_MEASURES])
    first = write_parquet(first, f"{work_folder}/first_pass")

    lacking = first.where(_any([F.col(m).isNull() for m in WEATHER_MEASURES])).select(*DAY, *[F.col(m).isNull().alias(m) for m in WEATHER_MEASURES])
    asked = lacking.join(F.broadcast(neighbours.where("place > 1")), POSITION).join(lent, ["site_latitude", "site_longitude", "obs_date"])
    offered = [F.min(F.when(F.col(m) & F.col(f"_lent_{m}").isNotNull(), F.struct("place", f"_lent_{m}")))[f"_lent_{m}"] for m in WEATHER_MEASURES]
    near = asked.groupBy(*DAY).agg(*[value.alias(f"_near_{m}") for m, value in zip(WEATHER_MEASURES, offered)])
    first = write_parquet(_filled(first, near, "_near_"), f"{work_folder}/second_pass")

    missing = F.array_compact(F.array(*[F.when(F.col(m).isNull(), F.lit(m)) for m in WEATHER_MEASURES]))
    gaps = first.where(located).select(*DAY, F.explode(missing).alias("measure"))
    wanted = ["obs_date", "measure"]
    values = F.inline(F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in WEATHER_MEASURES]))
    offers = lenders.select(*DAY, values).where("value is not null").join(gaps.select(*wanted).distinct(), wanted, "left_semi")
    offers = write_parquet(offers, f"{work_folder}/offers")
    lender = offers.select(F.col("latitude").alias("site_latitude"), F.col("longitude").alias("site_longitude"), *wanted, "value")
    found = nearest_site(gaps, offers, within=wanted).join(lender, ["site_latitude", "site_longitude", *wanted])
    filled = found.groupBy(*DAY).agg(*[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(f"_far_{m}") for m in WEATHER_MEASURES])
    return _filled(first, filled, "_far_").withColumnRenamed("_borrowed", "borrowed")


def _filled(days: DataFrame, found: DataFrame, prefix: str) -> DataFrame:
    """Days with their missing measures taken from ``found``, whose columns have a prefix; notes which days borrowed."""
    late = _any([F.col(f"{prefix}{m}").isNotNull() for m in WEATHER_MEASURES])
    values = [F.coalesce(m, f"{prefix}{m}").alias(m) for m in WEATHER_MEASURES]
    return days.join(found, DAY, "left").select(*DAY, (F.col("_borrowed") | late).alias("_borrowed"), *values)


def _any(conditions: list[Column]) -> Column:
    out = F.lit(False)
    for condition in conditions:
        out = out | condition
    return out


def monthly_complete(stations: DataFrame, days: DataFrame) -> DataFrame:
    """Completed days rolled up per position and month, with the days that borrowed, for every station there."""
    month = F.trunc("obs_date", "month").alias("month")
    borrowed = F.count_if("borrowed").alias("borrowed_days")
    per_position = days.groupBy(*POSITION, month).agg(*monthly_aggregates(), borrowed)
    return stations.join(per_position, POSITION).select("station", *POSITION, "month", *WEATHER_MEASURES, "borrowed_days")


# Jobs -----------------------------------------------------------------------------------


def weather_monthly_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-free monthly weather of every located departure station, written as a table; invalid responses are set aside."""
    t = Tables(spark, source_dir)
    folder = work_path(spark, "weather_gaps")
    write_parquet(rejected_arrays(t.weather_responses), f"{folder}/quarantine")
    stations = write_parquet(stations_from_tables(t), f"{folder}/stations")
    start, end = window_bounds(t.punctuality)
    known = write_parquet(known_days(t.weather_daily, t.weather_responses, start, end), f"{folder}/known_days")
    days = complete_days(station_positions(stations), known, start, end, folder)
    return write_sorted_parquet(monthly_complete(stations, days), work_path(spark, "weather_monthly_complete"), ["station", "month"])


# Expected result as DuckDB SQL, over the input tables as views -------------------------

_LONG_SQL = " UNION ALL ".join(
    f"SELECT latitude, longitude, obs_date, '{m}' AS measure, {sql.nan_null_sql(m)} AS value FROM every" for m in sql.MEASURES
)
_WIDE_SQL = ", ".join(f"max(value) FILTER (WHERE measure = '{m}') AS {m}" for m in sql.MEASURES)
_UNNESTED_SQL = ", ".join(f"unnest({m}) AS {m}" for m in sql.MEASURES)
_VALID_SQL = " AND ".join(f"len({m}) = greatest(ceil((end_s - start_s) / step_s), 0)" for m in sql.MEASURES)

WEATHER_MONTHLY_COMPLETE_SQL = f"""WITH {sql.REFERENCE_CTE},
{sql.WINDOW_CTE},
served AS (
  SELECT latitude, longitude, start_s, step_s, utc_offset_s, unnest(range(len(temperature_2m_mean))) AS k, {_UNNESTED_SQL}
  FROM weather_responses WHERE step_s > 0 AND {_VALID_SQL}
),
every AS (
  SELECT latitude, longitude, obs_date, {", ".join(sql.MEASURES)} FROM weather_daily
  UNION ALL
  SELECT latitude, longitude, DATE '1970-01-01' + CAST(floor((start_s + k * step_s + utc_offset_s) / 86400) AS INTEGER), {", ".join(sql.MEASURES)}
  FROM served
),
known AS (
  SELECT latitude, longitude, obs_date, measure, avg(DISTINCT value) AS value
  FROM ({_LONG_SQL}), win WHERE value IS NOT NULL AND obs_date BETWEEN start_date AND end_date GROUP BY ALL
),
positions AS (SELECT DISTINCT latitude, longitude FROM stations_clean),
distances AS (
  SELECT p.latitude, p.longitude, k.latitude AS from_latitude, k.longitude AS from_longitude,
         p.latitude = k.latitude AND p.longitude = k.longitude AS own,
         abs(p.latitude) <= 90 AND abs(k.latitude) <= 90 AND abs(p.longitude) <= 180 AND abs(k.longitude) <= 180 AS lends,
         CASE WHEN lends THEN round({sql.great_circle_sql("p.latitude", "p.longitude", "k.latitude", "k.longitude")}, 6) END AS km
  FROM positions p, (SELECT DISTINCT latitude, longitude FROM known) k
),
chosen AS (
  SELECT d.latitude, d.longitude, k.obs_date, k.measure,
         arg_min(k.value, (NOT own, km, from_latitude, from_longitude)) AS value, NOT bool_or(own) AS borrowed
  FROM distances d JOIN known k ON k.latitude = d.from_latitude AND k.longitude = d.from_longitude
  WHERE own OR lends GROUP BY ALL
),
days AS (
  SELECT latitude, longitude, CAST(day AS DATE) AS obs_date
  FROM positions, (SELECT unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS day FROM win)
),
wide AS (SELECT latitude, longitude, obs_date, {_WIDE_SQL}, bool_or(borrowed) AS borrowed FROM chosen GROUP BY ALL),
months AS (
  SELECT latitude, longitude, CAST(date_trunc('month', obs_date) AS DATE) AS month, {sql.MONTHLY_AGG_SQL},
         count(*) FILTER (WHERE borrowed) AS borrowed_days
  FROM days LEFT JOIN wide USING (latitude, longitude, obs_date) GROUP BY ALL
)
SELECT s.station, m.* FROM stations_clean s JOIN months m ON m.latitude = s.latitude AND m.longitude = s.longitude"""
