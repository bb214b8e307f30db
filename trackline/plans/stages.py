"""End-to-end stages: input checks, landing of raw sources, the transform stage and table shapes."""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.operators.cleaning import drop_incomplete
from trackline.operators.quality import column_presence, column_profile, missing_counts, proposed_types, require_columns, table_shape
from trackline.plans.analysis import GEO_SQL_CTE as INFO_GEO_SQL_BODY
from trackline.plans.geography import INFO_GEO_COLUMNS, info_geo_joined
from trackline.plans.stations import reference_from_tables, stations_clean
from trackline.schemas import TABLE_DDL, schema_of
from trackline.sources.files import DEFAULT_NA_TOKENS, scan_csv, write_parquet
from trackline.sources.tables import Tables, table_path
from trackline.session import work_path

# Columns the transform stage needs in each raw source; departments.region_code is optional.
REQUIRED_COLUMNS = {
    "punctuality": ["period", "departure_station"],
    "station_registry": ["registry_name", "position_text", "commune_code"],
    "communes": ["row_id", "com", "dep", "reg"],
    "departments": ["row_id", "department_code"],
}

RAW_SOURCES = ["punctuality", "station_registry", "communes", "departments"]

ALL_TABLES = [
    "punctuality",
    "station_registry",
    "communes",
    "departments",
    "station_aliases",
    "excluded_stations",
    "weather_daily",
    "weather_responses",
    "fetch_log",
]


def table_columns(spark: SparkSession, source_dir: str, names: Sequence[str]) -> dict[str, list[str] | None]:
    """Column names of each table below ``source_dir`` (None for a missing table); reads footers only."""
    out: dict[str, list[str] | None] = {}
    for name in names:
        try:
            out[name] = spark.read.parquet(table_path(source_dir, name)).columns
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                out[name] = None
            else:
                raise
    return out


def input_presence(spark: SparkSession, source_dir: str, required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> DataFrame:
    """One row per required (table, column) with whether it is present."""
    return column_presence(spark, table_columns(spark, source_dir, list(required)), required)


def check_inputs(spark: SparkSession, source_dir: str, required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS) -> None:
    """Raise one error naming every missing table and column."""
    require_columns(table_columns(spark, source_dir, list(required)), required)


def shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    frames = [table_shape(df, name) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def land_sources(
    spark: SparkSession, source_dir: str, target_dir: str, names: Sequence[str] = RAW_SOURCES
) -> dict[str, DataFrame]:
    """Read each source by its declared schema and land it as a table, overwriting the copy.

    Every source is checked before anything is written. Columns that the schema does not
    declare are kept as they are. Returns the landed tables by name.
    """
    found = table_columns(spark, source_dir, names)
    missing = [n for n in names if found[n] is None]
    if missing:
        raise FileNotFoundError("missing sources: " + ", ".join(missing))
    sources = {name: spark.read.parquet(table_path(source_dir, name)) for name in names}
    return _landed(sources, target_dir)


def land_delimited_sources(
    spark: SparkSession, sources: Mapping[str, tuple[str, str]], target_dir: str
) -> dict[str, DataFrame]:
    """Land delimited sources (``name -> (path, separator)``) as typed tables.

    Every source must exist before anything is written (one error lists all missing
    ones). Known tables are read with their declared schema bound by header name, text
    staying text; all other columns are kept as text. Returns the landed tables by name.
    """
    missing = []
    for name, (path, _) in sources.items():
        try:
            spark.read.text(path).limit(0).collect()
        except AnalysisException:
            missing.append(f"{name} ({path})")
    if missing:
        raise FileNotFoundError("missing sources: " + ", ".join(missing))
    return _landed({name: scan_csv(spark, path, sep=sep) for name, (path, sep) in sources.items()}, target_dir)


def profile_delimited_sources(spark: SparkSession, sources: Mapping[str, tuple[str, str]], target_dir: str) -> DataFrame:
    """Land delimited sources, then profile every landed column: rows, nulls and characters of text."""
    landed = land_delimited_sources(spark, sources, target_dir)
    return functools.reduce(DataFrame.unionByName, [column_profile(df, name) for name, df in landed.items()])


def infer_delimited_schema(spark: SparkSession, sources: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Propose a type for every column of delimited sources (``name -> (path, separator)``), from all their fields."""
    texts = {name: scan_csv(spark, path, sep=sep) for name, (path, sep) in sources.items()}
    return functools.reduce(DataFrame.unionByName, [proposed_types(df, name, DEFAULT_NA_TOKENS) for name, df in texts.items()])


def _landed(sources: Mapping[str, DataFrame], target_dir: str) -> dict[str, DataFrame]:
    """Write each source with its declared columns first, in their types, then all others."""
    landed = {}
    for name, df in sources.items():
        declared = schema_of(name).fields if name in TABLE_DDL else []
        known = [F.col(f.name).cast(f.dataType).alias(f.name) for f in declared if f.name in df.columns]
        others = [c for c in df.columns if c not in {f.name for f in declared}]
        landed[name] = write_parquet(df.select(*known, *others), f"{target_dir.rstrip('/')}/{name}")
    return landed


def run_transform(spark: SparkSession, source_dir: str, target_dir: str) -> DataFrame:
    """Check inputs, then write station_reference, stations_clean, info_geo and punctuality_clean.

    Returns the row count of each table.
    """
    check_inputs(spark, source_dir)
    return shapes(write_transformed(Tables(spark, source_dir), target_dir)).select("table_name", "row_count")


def write_transformed(t: Tables, target_dir: str) -> dict[str, DataFrame]:
    """Write the station and geography tables and the fact copy; returns them by name.

    Missing values per info_geo column, before and after incomplete rows are dropped, are
    written beside the tables as info_geo_missing.
    """
    base = target_dir.rstrip("/")
    reference = write_parquet(reference_from_tables(t), f"{base}/station_reference")
    clean = write_parquet(stations_clean(reference), f"{base}/stations_clean")
    joined = write_parquet(info_geo_joined(reference, t.communes, t.departments), f"{base}/info_geo_unfiltered")
    geo = write_parquet(drop_incomplete(joined.select(*INFO_GEO_COLUMNS)), f"{base}/info_geo")
    profile = (
        missing_counts(joined.select(*INFO_GEO_COLUMNS))
        .withColumn("stage", F.lit("before_drop"))
        .unionByName(missing_counts(geo).withColumn("stage", F.lit("after_drop")))
    )
    write_parquet(profile, f"{base}/info_geo_missing")
    fact = write_parquet(t.punctuality, f"{base}/punctuality_clean")
    return {"station_reference": reference, "stations_clean": clean, "info_geo": geo, "punctuality_clean": fact}


# Jobs -----------------------------------------------------------------------------------


def check_required_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Presence of every required column; raises naming all violations when any is absent."""
    check_inputs(spark, source_dir)
    return input_presence(spark, source_dir)


def table_shapes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row and column counts of every input table."""
    t = Tables(spark, source_dir)
    return shapes({name: getattr(t, name) for name in ALL_TABLES})


def ingest_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the four raw sources as typed tables and report each one's shape."""
    return shapes(land_sources(spark, source_dir, work_path(spark, "raw")))


def transform_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transform stage: check inputs, write the station and geography tables and the fact copy, report counts."""
    return run_transform(spark, source_dir, work_path(spark, "processed"))


# Expected results as DuckDB SQL, over the input tables as views -----------------------

_COLUMN_COUNTS = {
    "punctuality": 27,
    "station_registry": 6,
    "communes": 6,
    "departments": 5,
    "station_aliases": 2,
    "excluded_stations": 1,
    "weather_daily": 12,
    "weather_responses": 18,
    "fetch_log": 10,
}

TABLE_SHAPES_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, CAST((SELECT count(*) FROM information_schema.columns "
    f"WHERE table_name = '{name}') AS INTEGER) AS column_count FROM {name}"
    for name in ALL_TABLES
)

INGEST_RAW_SOURCES_SQL = "\nUNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, {_COLUMN_COUNTS[name]} AS column_count FROM {name}"
    for name in RAW_SOURCES
)

CHECK_REQUIRED_INPUTS_SQL = (
    "SELECT r.table_name, r.column_name, EXISTS (SELECT 1 FROM information_schema.columns c "
    "WHERE c.table_name = r.table_name AND c.column_name = r.column_name) AS present FROM (VALUES "
    + ", ".join(f"('{t}', '{c}')" for t, cols in REQUIRED_COLUMNS.items() for c in cols)
    + ") AS r(table_name, column_name)"
)

TRANSFORM_ALL_SQL = f"""WITH {INFO_GEO_SQL_BODY}
SELECT 'station_reference' AS table_name, (SELECT count(*) FROM reference) AS row_count
UNION ALL SELECT 'stations_clean', (SELECT count(*) FROM stations_clean)
UNION ALL SELECT 'info_geo', (SELECT count(*) FROM info_geo)
UNION ALL SELECT 'punctuality_clean', (SELECT count(*) FROM punctuality)"""
