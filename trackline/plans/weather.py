"""Weather: request planning, response expansion and the monthly rollup per station.

Daily observations are reduced per position and month before they meet the station
table, so the join handles one row per position-month instead of one per day, and a
position shared by several labels is aggregated once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.functions.dates import local_date, series_length
from trackline.operators.cleaning import nan_to_null_all
from trackline.operators.dedup import assign_batches
from trackline.operators.rollup import date_window, monthly_rollup
from trackline.plans import sql_text as sql
from trackline.plans.stations import stations_from_tables
from trackline.schemas import REQUEST_BATCH_SIZE, WEATHER_MEASURES, WEATHER_TIMEZONE
from trackline.sources.files import write_sorted_parquet
from trackline.sources.tables import Tables
from trackline.session import work_path

POSITION = ["latitude", "longitude"]
MONTHLY_COLUMNS = ["station", "month", *WEATHER_MEASURES]


def window_bounds(punctuality: DataFrame) -> tuple[Column, Column]:
    """Start and end of the weather window, as literals.

    The window is a one-row aggregate of the export (a partial min/max per task); taking
    its two dates to the driver lets the date filter reach the Parquet scans of daily
    weather, where row groups outside the window are skipped.
    """
    row = date_window(punctuality).first()
    start = row["start_date"] if row else None
    end = row["end_date"] if row else None
    return F.lit(start).cast("date"), F.lit(end).cast("date")


def observations_in_window(daily: DataFrame, start: Column, end: Column) -> DataFrame:
    """Landed daily rows inside the window, exact repeats once, NaN as null."""
    inside = daily.where(F.col("obs_date").between(start, end)).select(*POSITION, "obs_date", *WEATHER_MEASURES)
    return nan_to_null_all(inside.distinct())


def station_positions(stations: DataFrame) -> DataFrame:
    return stations.select(*POSITION).distinct()


def monthly_for_stations(daily: DataFrame, stations: DataFrame) -> DataFrame:
    """Station-month weather: rolled up per position and month, joined to labels, distinct.

    The rollup runs before the join (partial aggregates per task), so the join meets one
    row per position and month; the station table is small and broadcast by size. A label
    with two positions keeps one row per position unless all nine values agree.
    """
    per_position = monthly_rollup(daily, POSITION)
    joined = stations.join(per_position, POSITION)
    return joined.select(*MONTHLY_COLUMNS).distinct()


def response_validity(responses: DataFrame) -> DataFrame:
    """Responses with their expected series length and whether every array has it."""
    n = series_length(F.col("start_s"), F.col("end_s"), F.col("step_s"))
    ok = F.lit(True)
    for m in WEATHER_MEASURES:
        ok = ok & (F.size(F.col(m)) == F.col("expected_length"))
    return responses.withColumn("expected_length", n).withColumn("valid", F.coalesce(ok, F.lit(False)))


def rejected_arrays(responses: DataFrame) -> DataFrame:
    """One row per response and measure whose array length differs from the time axis."""
    checked = response_validity(responses)
    per_measure = F.explode(
        F.array(*[F.struct(F.lit(m).alias("measure"), F.size(F.col(m)).cast("bigint").alias("actual_length")) for m in WEATHER_MEASURES])
    )
    return (
        checked.where(~F.col("valid"))
        .select("response_id", F.col("expected_length").cast("bigint").alias("expected_length"), per_measure.alias("_m"))
        .select("response_id", "_m.measure", "expected_length", "_m.actual_length")
        .where(F.col("actual_length").isNull() | (F.col("actual_length") != F.col("expected_length")))
    )


def expand_series(responses: DataFrame) -> DataFrame:
    """One row per valid response and local day, measures taken by position, NaN as null."""
    valid = response_validity(responses).where(F.col("valid"))
    zipped = F.arrays_zip(*[F.col(m) for m in WEATHER_MEASURES])
    exploded = valid.select(
        "response_id", *POSITION, "start_s", "step_s", "utc_offset_s", F.posexplode(zipped).alias("_k", "_v")
    )
    day = local_date(F.col("start_s") + F.col("_k") * F.col("step_s"), F.col("utc_offset_s"))
    out = exploded.select(
        "response_id", *POSITION, day.alias("obs_date"), *[F.col(f"_v.{m}").alias(m) for m in WEATHER_MEASURES]
    )
    return nan_to_null_all(out)


def responses_done(responses: DataFrame, start: Column, end: Column) -> DataFrame:
    """Positions with a valid response covering exactly the window [start, end]."""
    checked = response_validity(responses).where(F.col("valid") & (F.col("expected_length") > 0))
    first = local_date(F.col("start_s"), F.col("utc_offset_s"))
    last = local_date(F.col("start_s") + (F.col("expected_length") - 1) * F.col("step_s"), F.col("utc_offset_s"))
    return checked.where((first == start) & (last == end)).select(*POSITION).distinct()


def request_plan(stations: DataFrame, start: Column, end: Column) -> DataFrame:
    """Every distinct position with the window, the variable list and the time zone."""
    return station_positions(stations).select(
        *POSITION,
        start.alias("start_date"),
        end.alias("end_date"),
        F.lit(WEATHER_TIMEZONE).alias("timezone"),
        F.array(*[F.lit(m) for m in WEATHER_MEASURES]).alias("variables"),
    )


def monthly_from_daily(t: Tables) -> DataFrame:
    start, end = window_bounds(t.punctuality)
    return monthly_for_stations(observations_in_window(t.weather_daily, start, end), stations_from_tables(t))


def monthly_from_responses(t: Tables) -> DataFrame:
    daily = expand_series(t.weather_responses).drop("response_id").distinct()
    return monthly_for_stations(daily, stations_from_tables(t))


# Jobs -----------------------------------------------------------------------------------


def weather_date_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """The weather window: first day of the earliest month to the last day of the latest month."""
    return date_window(Tables(spark, source_dir).punctuality)


def weather_monthly_from_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-month weather from landed daily rows; written as weather_monthly by station and month."""
    out = monthly_from_daily(Tables(spark, source_dir))
    return write_sorted_parquet(out, work_path(spark, "weather_monthly"), ["station", "month"])


def weather_monthly_from_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station-month weather from raw responses; invalid responses go to a quarantine table."""
    t = Tables(spark, source_dir)
    rejected_arrays(t.weather_responses).write.mode("overwrite").parquet(work_path(spark, "weather_response_quarantine"))
    out = monthly_from_responses(t)
    return write_sorted_parquet(out, work_path(spark, "weather_monthly_responses"), ["station", "month"])


def weather_series_expand(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per valid raw weather response and local day, with its nine measures."""
    return expand_series(Tables(spark, source_dir).weather_responses)


def weather_response_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected response arrays, written to a quarantine table; valid responses pass on."""
    t = Tables(spark, source_dir)
    path = work_path(spark, "weather_response_quarantine")
    rejected_arrays(t.weather_responses).write.mode("overwrite").parquet(path)
    valid = response_validity(t.weather_responses).where(F.col("valid")).drop("expected_length", "valid")
    valid.write.mode("overwrite").parquet(work_path(spark, "weather_responses_valid"))
    return spark.read.parquet(path)


def weather_pending_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Station positions whose weather for the current window is not yet saved."""
    t = Tables(spark, source_dir)
    start, end = window_bounds(t.punctuality)
    plan = station_positions(stations_from_tables(t))
    done = responses_done(t.weather_responses, start, end)
    return plan.join(done, POSITION, "left_anti").select(*POSITION, start.alias("start_date"), end.alias("end_date"))


def request_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct positions cut into consecutive batches of ten by latitude, then longitude."""
    positions = station_positions(stations_from_tables(Tables(spark, source_dir)))
    return assign_batches(positions, ["latitude", "longitude"], REQUEST_BATCH_SIZE)


def weather_request_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every station position to fetch with the window, variable list and time zone."""
    t = Tables(spark, source_dir)
    start, end = window_bounds(t.punctuality)
    return request_plan(stations_from_tables(t), start, end)


def station_daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily observations inside the date window attached to each resolved station by position."""
    t = Tables(spark, source_dir)
    start, end = window_bounds(t.punctuality)
    obs = observations_in_window(t.weather_daily, start, end)
    return stations_from_tables(t).join(obs, POSITION).select("station", *POSITION, "obs_date", *WEATHER_MEASURES)


def stations_without_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolved station positions with no landed daily weather inside the date window."""
    t = Tables(spark, source_dir)
    start, end = window_bounds(t.punctuality)
    seen = t.weather_daily.where(F.col("obs_date").between(start, end)).select(*POSITION)
    return stations_from_tables(t).join(seen, POSITION, "left_anti").select("station", *POSITION)


def weather_month_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days present and days with all nine measures, per landed position and month."""
    daily = Tables(spark, source_dir).weather_daily
    complete = F.lit(True)
    for m in WEATHER_MEASURES:
        complete = complete & F.col(m).isNotNull() & ~F.isnan(F.col(m))
    per_day = daily.groupBy(*POSITION, "obs_date").agg(F.max(complete.cast("int")).alias("_complete"))
    month = F.trunc(F.col("obs_date"), "MM")
    return per_day.groupBy(*POSITION, month.alias("month")).agg(
        F.count(F.lit(1)).alias("days_present"), F.sum("_complete").cast("bigint").alias("days_complete")
    ).select(
        *POSITION,
        "month",
        F.dayofmonth(F.last_day("month")).cast("int").alias("days_in_month"),
        "days_present",
        "days_complete",
    )


def weather_extremes_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hottest, coldest and wettest month per station; ties go to the earliest month."""
    monthly = monthly_from_daily(Tables(spark, source_dir))
    day_no = F.datediff(F.col("month"), F.lit("1970-01-01").cast("date"))
    hot = F.max(F.when(F.col("temperature_2m_max").isNotNull(), F.struct(F.col("temperature_2m_max").alias("v"), (-day_no).alias("k"), F.col("month").alias("m"))))
    cold = F.min(F.when(F.col("temperature_2m_min").isNotNull(), F.struct(F.col("temperature_2m_min").alias("v"), day_no.alias("k"), F.col("month").alias("m"))))
    wet = F.max(F.when(F.col("precipitation_sum").isNotNull(), F.struct(F.col("precipitation_sum").alias("v"), (-day_no).alias("k"), F.col("month").alias("m"))))
    agg = monthly.groupBy("station").agg(hot.alias("hot"), cold.alias("cold"), wet.alias("wet"))
    return agg.where(F.col("hot").isNotNull() & F.col("cold").isNotNull() & F.col("wet").isNotNull()).select(
        "station",
        F.col("hot.m").alias("hottest_month"),
        F.col("hot.v").alias("max_temperature"),
        F.col("cold.m").alias("coldest_month"),
        F.col("cold.v").alias("min_temperature"),
        F.col("wet.m").alias("wettest_month"),
        F.col("wet.v").alias("max_precipitation"),
    )


def station_weather_normals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per station and calendar month: years of data and mean temperature and precipitation."""
    monthly = monthly_from_daily(Tables(spark, source_dir))
    return monthly.groupBy("station", F.month("month").cast("int").alias("calendar_month")).agg(
        F.count(F.lit(1)).alias("years"),
        F.avg("temperature_2m_mean").alias("mean_temperature"),
        F.avg("precipitation_sum").alias("mean_precipitation"),
    )


def weather_monthly_merged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fresh monthly results stacked with saved ones, distinct; written only when rows exist."""
    t = Tables(spark, source_dir)
    fresh = monthly_from_responses(t)
    saved = monthly_from_daily(t)
    merged = fresh.unionByName(saved).distinct()
    path = work_path(spark, "weather_monthly_merged")
    merged = merged.checkpoint()
    if merged.isEmpty():
        return merged
    return write_sorted_parquet(merged, path, ["station", "month"])


def fetch_failure_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each failed fetch attempt once, labelled rate-limited or not from its error text."""
    from trackline.functions.records import is_rate_limited

    log = Tables(spark, source_dir).fetch_log
    failed = log.where(F.col("status") == "error").groupBy("attempt_id").agg(F.first("error_text").alias("error_text"))
    return failed.select("attempt_id", "error_text", is_rate_limited(F.col("error_text")).alias("rate_limited"))


# Expected results as DuckDB SQL, over the input tables as views -----------------------

WEATHER_DATE_WINDOW_SQL = f"WITH {sql.WINDOW_CTE}\nSELECT start_date, end_date FROM win"

WEATHER_MONTHLY_FROM_DAILY_SQL = f"WITH {sql.MONTHLY_FROM_DAILY_CTE}\nSELECT * FROM weather_monthly"

STATION_DAILY_WEATHER_SQL = f"""WITH {sql.REFERENCE_CTE},
{sql.WINDOW_CTE},
{sql.OBS_CTE}
SELECT s.station, s.latitude, s.longitude, o.obs_date, {", ".join("o." + m for m in sql.MEASURES)}
FROM stations_clean s JOIN obs o ON s.latitude = o.latitude AND s.longitude = o.longitude"""

STATIONS_WITHOUT_WEATHER_SQL = f"""WITH {sql.REFERENCE_CTE},
{sql.WINDOW_CTE}
SELECT s.station, s.latitude, s.longitude FROM stations_clean s
WHERE NOT EXISTS (
  SELECT 1 FROM weather_daily w, win
  WHERE w.latitude = s.latitude AND w.longitude = s.longitude AND w.obs_date BETWEEN win.start_date AND win.end_date)"""

_COMPLETE = " AND ".join(f"{m} IS NOT NULL AND NOT isnan({m})" for m in sql.MEASURES)

WEATHER_MONTH_COVERAGE_SQL = f"""
SELECT latitude, longitude, month, CAST(day(last_day(month)) AS INTEGER) AS days_in_month,
       count(DISTINCT obs_date) AS days_present,
       count(DISTINCT CASE WHEN complete THEN obs_date END) AS days_complete
FROM (SELECT latitude, longitude, obs_date, CAST(date_trunc('month', obs_date) AS DATE) AS month,
             ({_COMPLETE}) AS complete FROM weather_daily)
GROUP BY latitude, longitude, month"""

WEATHER_REQUEST_PLAN_SQL = f"""WITH {sql.REFERENCE_CTE},
{sql.WINDOW_CTE}
SELECT DISTINCT s.latitude, s.longitude, win.start_date, win.end_date, 'Europe/Paris' AS timezone,
       [{", ".join(repr(m) for m in sql.MEASURES)}] AS variables
FROM stations_clean s, win"""

REQUEST_BATCHES_SQL = f"""WITH {sql.REFERENCE_CTE}
SELECT latitude, longitude,
       CAST((row_number() OVER (ORDER BY latitude, longitude) - 1) // 10 + 1 AS BIGINT) AS batch_no
FROM (SELECT DISTINCT latitude, longitude FROM stations_clean)"""

_N = "(CASE WHEN step_s > 0 THEN greatest(CAST(ceil((end_s - start_s) / step_s) AS BIGINT), 0) ELSE 0 END)"
_VALID = " AND ".join(f"len({m}) = n" for m in sql.MEASURES)


def _local_day_sql(instant: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(({instant}) / 86400) AS INTEGER))"


RESPONSES_CTE = f"""checked AS (
  SELECT *, {_N} AS n FROM weather_responses
),
valid AS (SELECT * FROM checked WHERE {_VALID}),
expanded AS (
  SELECT response_id, latitude, longitude,
         {_local_day_sql("start_s + k * step_s + utc_offset_s")} AS obs_date,
         {", ".join(f"{sql.nan_null_sql(f'{m}[k + 1]')} AS {m}" for m in sql.MEASURES)}
  FROM valid, range(0, n) AS t(k)
)"""

WEATHER_SERIES_EXPAND_SQL = f"WITH {RESPONSES_CTE}\nSELECT * FROM expanded"

WEATHER_RESPONSE_QUARANTINE_SQL = f"""WITH {RESPONSES_CTE}
SELECT response_id, measure, n AS expected_length, actual_length FROM (
  SELECT response_id, n, unnest([{", ".join(repr(m) for m in sql.MEASURES)}]) AS measure,
         unnest([{", ".join(f"CAST(len({m}) AS BIGINT)" for m in sql.MEASURES)}]) AS actual_length
  FROM checked
) WHERE actual_length <> n"""

MONTHLY_FROM_RESPONSES_CTE = f"""{sql.REFERENCE_CTE},
{RESPONSES_CTE},
resp_daily AS (SELECT DISTINCT latitude, longitude, obs_date, {", ".join(sql.MEASURES)} FROM expanded),
resp_per_position AS (
  SELECT latitude, longitude, CAST(date_trunc('month', obs_date) AS DATE) AS month, {sql.MONTHLY_AGG_SQL}
  FROM resp_daily GROUP BY ALL
),
responses_monthly AS (
  SELECT DISTINCT s.station, p.month, {", ".join("p." + m for m in sql.MEASURES)}
  FROM stations_clean s JOIN resp_per_position p ON s.latitude = p.latitude AND s.longitude = p.longitude
)"""

WEATHER_MONTHLY_FROM_RESPONSES_SQL = f"WITH {MONTHLY_FROM_RESPONSES_CTE}\nSELECT * FROM responses_monthly"

WEATHER_PENDING_REQUESTS_SQL = f"""WITH {sql.REFERENCE_CTE},
{sql.WINDOW_CTE},
{RESPONSES_CTE}
SELECT DISTINCT s.latitude, s.longitude, win.start_date, win.end_date FROM stations_clean s, win
WHERE NOT EXISTS (
  SELECT 1 FROM valid v
  WHERE v.latitude = s.latitude AND v.longitude = s.longitude AND v.n > 0
    AND {_local_day_sql("v.start_s + v.utc_offset_s")} = win.start_date
    AND {_local_day_sql("v.start_s + (v.n - 1) * v.step_s + v.utc_offset_s")} = win.end_date)"""

FETCH_FAILURE_CLASSES_SQL = """
SELECT attempt_id, any_value(error_text) AS error_text,
       coalesce(bool_or(lower(error_text) LIKE '%429%' OR lower(error_text) LIKE '%rate limit%'
                OR lower(error_text) LIKE '%too many requests%' OR lower(error_text) LIKE '%quota%'), false)
         AS rate_limited
FROM fetch_log WHERE status = 'error' GROUP BY attempt_id"""

WEATHER_EXTREMES_BY_STATION_SQL = f"""WITH {sql.MONTHLY_FROM_DAILY_CTE},
hot AS (SELECT station, month AS hottest_month, temperature_2m_max AS max_temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY temperature_2m_max DESC, month) AS rn
  FROM weather_monthly WHERE temperature_2m_max IS NOT NULL) WHERE rn = 1),
cold AS (SELECT station, month AS coldest_month, temperature_2m_min AS min_temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY temperature_2m_min, month) AS rn
  FROM weather_monthly WHERE temperature_2m_min IS NOT NULL) WHERE rn = 1),
wet AS (SELECT station, month AS wettest_month, precipitation_sum AS max_precipitation FROM (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY precipitation_sum DESC, month) AS rn
  FROM weather_monthly WHERE precipitation_sum IS NOT NULL) WHERE rn = 1)
SELECT hot.station, hottest_month, max_temperature, coldest_month, min_temperature, wettest_month, max_precipitation
FROM hot JOIN cold USING (station) JOIN wet USING (station)"""

STATION_WEATHER_NORMALS_SQL = f"""WITH {sql.MONTHLY_FROM_DAILY_CTE}
SELECT station, CAST(month(month) AS INTEGER) AS calendar_month, count(*) AS years,
       avg(temperature_2m_mean) AS mean_temperature, avg(precipitation_sum) AS mean_precipitation
FROM weather_monthly GROUP BY ALL"""

WEATHER_MONTHLY_MERGED_SQL = f"""WITH {sql.MONTHLY_FROM_DAILY_CTE},
{MONTHLY_FROM_RESPONSES_CTE.replace(sql.REFERENCE_CTE + ",", "", 1)}
SELECT * FROM responses_monthly UNION SELECT * FROM weather_monthly"""

WEATHER_DAILY_DISTINCT_SQL = "SELECT DISTINCT * FROM weather_daily"
