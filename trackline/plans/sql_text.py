"""DuckDB expressions shared by the SQL statements of what each job returns.

These statements run over the input tables registered as views under their own names.
It is a second, independent statement of each job's result, used by the tests.
"""

from __future__ import annotations


def name_key_sql(col: str) -> str:
    """Matching key of a name: accents stripped, non-ASCII deleted, upper-cased, punctuation to one space."""
    return (
        f"trim(regexp_replace(upper(regexp_replace(strip_accents({col}), '[^[:ascii:]]', '', 'g')), "
        f"'[^A-Z0-9]+', ' ', 'g'))"
    )


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '^[[:space:]\\x1c-\\x1f\\xa0]+|[[:space:]\\x1c-\\x1f\\xa0]+$', '', 'g')"


def pad_sql(col: str, width: int) -> str:
    """Code padded to ``width``: '.0' removed, stripped, sentinels null, zero-filled after a sign."""
    t = strip_sql(f"replace(CAST({col} AS VARCHAR), '.0', '')")
    return (
        f"(CASE WHEN {t} IS NULL OR {t} IN ('', 'nan', 'None', '<NA>') THEN NULL "
        f"WHEN length({t}) >= {width} THEN {t} "
        f"WHEN left({t}, 1) IN ('-', '+') THEN left({t}, 1) || lpad(substr({t}, 2), {width - 1}, '0') "
        f"ELSE lpad({t}, {width}, '0') END)"
    )


def number_sql(col: str) -> str:
    """A double when the trimmed text is a plain decimal number, else null."""
    t = strip_sql(col)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def part_sql(col: str, index: int) -> str:
    """The ``index``-th (0-based) comma-separated part of a text."""
    return f"(string_split({col}, ','))[{index + 1}]"


def month_sql(period: str) -> str:
    return f"CAST(try_strptime({period}, '%Y-%m') AS DATE)"


def nan_null_sql(col: str) -> str:
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


def great_circle_sql(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Distance in km along a sphere of radius 6371 km, by half angles."""
    half = f"pow(sin(radians({lat_b} - {lat_a}) / 2), 2) + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)"
    return f"2 * 6371 * asin(least(1.0, sqrt({half})))"


MEASURES = [
    "temperature_2m_mean",
    "temperature_2m_max",
    "temperature_2m_min",
    "precipitation_sum",
    "rain_sum",
    "snowfall_sum",
    "wind_speed_10m_max",
    "wind_gusts_10m_max",
    "daylight_duration",
]

def exact_sum_sql(col: str) -> str:
    """Sum accumulated as an exact decimal, as the jobs do, then turned into a double."""
    return f"CAST(sum(CAST({col} AS DECIMAL(30, 8))) AS DOUBLE)"


def exact_mean_sql(col: str) -> str:
    return f"({exact_sum_sql(col)} / count({col}))"


MONTHLY_AGG_SQL = ", ".join(
    [
        f"{exact_mean_sql('temperature_2m_mean')} AS temperature_2m_mean",
        "max(temperature_2m_max) AS temperature_2m_max",
        "min(temperature_2m_min) AS temperature_2m_min",
        f"coalesce({exact_sum_sql('precipitation_sum')}, 0.0) AS precipitation_sum",
        f"coalesce({exact_sum_sql('rain_sum')}, 0.0) AS rain_sum",
        f"coalesce({exact_sum_sql('snowfall_sum')}, 0.0) AS snowfall_sum",
        "max(wind_speed_10m_max) AS wind_speed_10m_max",
        "max(wind_gusts_10m_max) AS wind_gusts_10m_max",
        f"{exact_mean_sql('daylight_duration')} AS daylight_duration",
    ]
)

KEPT_LABELS_CTE = f"""kept AS (
  SELECT DISTINCT departure_station AS station FROM punctuality
  WHERE departure_station IS NOT NULL
    AND NOT regexp_full_match(departure_station, '\\pN+')
    AND departure_station NOT IN (SELECT station FROM excluded_stations WHERE station IS NOT NULL)
),
aliased AS (
  SELECT k.station, coalesce(a.match_name, k.station) AS match_name,
         {name_key_sql("coalesce(a.match_name, k.station)")} AS name_key
  FROM kept k LEFT JOIN (SELECT station, min(match_name) AS match_name FROM station_aliases GROUP BY station) a
    ON k.station = a.station
)"""

REFERENCE_CTE = f"""{KEPT_LABELS_CTE},
reg AS (
  SELECT registry_name, position_text, commune_code, {name_key_sql("registry_name")} AS name_key,
         {number_sql(part_sql("position_text", 0))} AS latitude,
         {number_sql(part_sql("position_text", 1))} AS longitude
  FROM station_registry
),
reference AS (
  SELECT a.station, a.match_name, a.name_key, r.registry_name, r.position_text, r.commune_code,
         r.latitude, r.longitude
  FROM aliased a LEFT JOIN reg r ON a.name_key = r.name_key
),
stations_clean AS (
  SELECT DISTINCT station, latitude, longitude FROM reference
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
)"""

WINDOW_CTE = f"""win AS (
  SELECT min({month_sql("period")}) AS start_date,
         CAST(last_day(max({month_sql("period")})) AS DATE) AS end_date
  FROM punctuality WHERE period IS NOT NULL
)"""

LATEST_CTE = """latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY period, departure_station, arrival_station, service ORDER BY row_id DESC) AS rn
    FROM punctuality
    WHERE period IS NOT NULL AND departure_station IS NOT NULL AND arrival_station IS NOT NULL
  ) WHERE rn = 1
)"""

OBS_CTE = (
    "obs AS (\n  SELECT latitude, longitude, obs_date, "
    + ", ".join(f"{nan_null_sql(m)} AS {m}" for m in MEASURES)
    + "\n  FROM (SELECT DISTINCT latitude, longitude, obs_date, "
    + ", ".join(MEASURES)
    + "\n        FROM weather_daily, win WHERE obs_date BETWEEN win.start_date AND win.end_date)\n)"
)

MONTHLY_FROM_DAILY_CTE = f"""{REFERENCE_CTE},
{WINDOW_CTE},
{OBS_CTE},
per_position AS (
  SELECT latitude, longitude, CAST(date_trunc('month', obs_date) AS DATE) AS month, {MONTHLY_AGG_SQL}
  FROM obs o WHERE EXISTS (
    SELECT 1 FROM stations_clean s WHERE s.latitude = o.latitude AND s.longitude = o.longitude)
  GROUP BY ALL
),
weather_monthly AS (
  SELECT DISTINCT s.station, p.month, {", ".join("p." + m for m in MEASURES)}
  FROM stations_clean s JOIN per_position p ON s.latitude = p.latitude AND s.longitude = p.longitude
)"""

STATION_MONTHLY_CTE = f"""{LATEST_CTE},
station_monthly AS (
  SELECT departure_station, {month_sql("period")} AS month,
         count(*) AS routes,
         CAST(sum(planned_trains) AS BIGINT) AS planned_trains,
         CAST(sum(cancelled_trains) AS BIGINT) AS cancelled_trains,
         CAST(sum(late_arrivals) AS BIGINT) AS late_arrivals,
         sum(CASE WHEN planned_trains IS NOT NULL AND cancelled_trains IS NOT NULL AND late_arrivals IS NOT NULL
                  THEN late_arrivals END) AS late_full,
         sum(CASE WHEN planned_trains IS NOT NULL AND cancelled_trains IS NOT NULL AND late_arrivals IS NOT NULL
                  THEN planned_trains - cancelled_trains END) AS run_full
  FROM latest GROUP BY ALL
)"""
