"""Declared schemas and fixed vocabularies of the input tables."""

from __future__ import annotations

import functools

from pyspark.sql import types as T

# The nine daily weather measures, in the order the weather service is asked for them.
WEATHER_MEASURES = [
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

# How each measure is reduced from days to a month.
MONTHLY_AGGREGATION = {
    "temperature_2m_mean": "mean",
    "temperature_2m_max": "max",
    "temperature_2m_min": "min",
    "precipitation_sum": "sum",
    "rain_sum": "sum",
    "snowfall_sum": "sum",
    "wind_speed_10m_max": "max",
    "wind_gusts_10m_max": "max",
    "daylight_duration": "mean",
}

# Time zone the weather service is asked to report local days in.
WEATHER_TIMEZONE = "Europe/Paris"

# Number of station positions per weather request, and rows per upload chunk.
REQUEST_BATCH_SIZE = 10
UPLOAD_CHUNK_SIZE = 500

# Lower-cased substrings that mark a failed fetch as rate-limited.
RATE_LIMIT_MARKERS = ["429", "rate limit", "too many requests", "quota"]

# Text values that mean "missing" in administrative code columns.
CODE_SENTINELS = ["", "nan", "None", "<NA>"]

# Long export column names and the short names the target tables use.
EXPORT_RENAMES = {
    "pct_delay_cause_passenger_handling": "prct_retard_cause_voyageurs",
    "pct_delay_cause_station_and_stock_reuse": "prct_retard_cause_gare_materiel",
    "mean_delay_over_15_air_competing_min": "retard_moyen_trains_retard_15_vol",
}

# PostgreSQL truncates identifiers beyond this many bytes.
MAX_IDENTIFIER_BYTES = 63

PUNCTUALITY_DDL = (
    "row_id bigint, period string, service string, departure_station string, "
    "arrival_station string, mean_journey_min double, planned_trains bigint, "
    "cancelled_trains bigint, cancellation_comment string, late_departures bigint, "
    "mean_delay_late_departures_min double, mean_delay_all_departures_min double, "
    "departure_delay_comment string, late_arrivals bigint, mean_delay_late_arrivals_min double, "
    "mean_delay_all_arrivals_min double, arrival_delay_comment string, late_over_15_min bigint, "
    "mean_delay_over_15_air_competing_min double, late_over_30_min bigint, late_over_60_min bigint, "
    "pct_delay_cause_external double, pct_delay_cause_infrastructure double, "
    "pct_delay_cause_traffic_management double, pct_delay_cause_rolling_stock double, "
    "pct_delay_cause_station_and_stock_reuse double, pct_delay_cause_passenger_handling double"
)

STATION_REGISTRY_DDL = (
    "station_id bigint, registry_name string, position_text string, commune_code string, "
    "trigram string, segment string"
)

COMMUNES_DDL = "row_id bigint, typecom string, com string, dep string, reg string, commune_name string"

DEPARTMENTS_DDL = (
    "row_id bigint, department_code string, department_name string, region_code string, "
    "region_name string"
)

STATION_ALIASES_DDL = "station string, match_name string"
EXCLUDED_STATIONS_DDL = "station string"

WEATHER_DAILY_DDL = "latitude double, longitude double, obs_date date, " + ", ".join(
    f"{m} double" for m in WEATHER_MEASURES
)

WEATHER_RESPONSES_DDL = (
    "response_id bigint, latitude double, longitude double, timezone string, utc_offset_s bigint, "
    "start_s bigint, end_s bigint, step_s bigint, "
    + ", ".join(f"{m} array<double>" for m in WEATHER_MEASURES)
    + ", fetched_at timestamp"
)

FETCH_LOG_DDL = (
    "attempt_id bigint, run_id bigint, batch_no bigint, latitude double, longitude double, "
    "window_start date, window_end date, status string, error_text string, attempted_at timestamp"
)

REGISTRY_SNAPSHOTS_DDL = (
    "row_id bigint, valid_from date, station_id bigint, registry_name string, position_text string, commune_code string"
)

TABLE_DDL = {
    "punctuality": PUNCTUALITY_DDL,
    "station_registry": STATION_REGISTRY_DDL,
    "communes": COMMUNES_DDL,
    "departments": DEPARTMENTS_DDL,
    "station_aliases": STATION_ALIASES_DDL,
    "excluded_stations": EXCLUDED_STATIONS_DDL,
    "weather_daily": WEATHER_DAILY_DDL,
    "weather_responses": WEATHER_RESPONSES_DDL,
    "fetch_log": FETCH_LOG_DDL,
    "registry_snapshots": REGISTRY_SNAPSHOTS_DDL,
}

ROUTE = ["departure_station", "arrival_station", "service"]
ROUTE_MONTH = ["period", "departure_station", "arrival_station", "service"]

PUNCTUALITY_COUNTS = [
    "planned_trains",
    "cancelled_trains",
    "late_departures",
    "late_arrivals",
    "late_over_15_min",
    "late_over_30_min",
    "late_over_60_min",
]


@functools.cache
def ddl_schema(ddl: str) -> T.StructType:
    """A schema from its DDL text, parsed once (needs a running session)."""
    return T.StructType.fromDDL(ddl)


def schema_of(name: str) -> T.StructType:
    """The declared Spark schema of an input table."""
    return ddl_schema(TABLE_DDL[name])


def column_names(name: str) -> list[str]:
    return [f.name for f in schema_of(name).fields]
