"""Geography: commune and department references, and the info_geo table of located stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.functions.codes import pad_code
from trackline.operators.cleaning import drop_incomplete
from trackline.operators.dedup import keep_first, keep_most_complete
from trackline.operators.joins import checked_unique
from trackline.operators.quality import duplicate_keys, missing_counts
from trackline.plans import sql_text as sql
from trackline.plans.stations import reference_from_tables
from trackline.sources.files import write_parquet
from trackline.sources.tables import Tables
from trackline.session import work_path

INFO_GEO_COLUMNS = [
    "station",
    "latitude",
    "longitude",
    "commune_code",
    "department_code",
    "department_name",
    "region_code",
    "region_name",
]


def padded_communes(communes: DataFrame) -> DataFrame:
    """Commune lines with com, dep and reg as fixed-width codes (5, 2 and 2)."""
    return communes.withColumns(
        {
            "com": pad_code(F.col("com"), 5),
            "dep": pad_code(F.col("dep"), 2),
            "reg": pad_code(F.col("reg"), 2),
        }
    )


def most_complete_communes(communes: DataFrame) -> DataFrame:
    """One line per padded commune code: fewest missing dep/reg, then earliest line."""
    padded = padded_communes(communes).select("com", "dep", "reg", "row_id").where(F.col("com").isNotNull())
    return keep_most_complete(padded, ["com"], ["dep", "reg"])


def padded_departments(departments: DataFrame) -> DataFrame:
    changes = {"department_code": pad_code(F.col("department_code"), 2)}
    if "region_code" in departments.columns:
        changes["region_code"] = pad_code(F.col("region_code"), 2)
    return departments.withColumns(changes)


def first_departments(departments: DataFrame) -> DataFrame:
    """One line per padded department code: the earliest, kept whole."""
    padded = padded_departments(departments).where(F.col("department_code").isNotNull())
    return keep_first(padded, ["department_code"])


def repeated_reference_keys(communes: DataFrame, departments: DataFrame) -> DataFrame:
    """Padded codes that occur on more than one line of their reference table."""
    com = duplicate_keys(communes.select(pad_code(F.col("com"), 5).alias("key_value")), ["key_value"])
    dep = duplicate_keys(
        departments.select(pad_code(F.col("department_code"), 2).alias("key_value")), ["key_value"]
    )
    return com.select(F.lit("communes").alias("table_name"), "key_value", "occurrences").unionByName(
        dep.select(F.lit("departments").alias("table_name"), "key_value", "occurrences")
    )


def geo_rows(reference: DataFrame) -> DataFrame:
    """Distinct located registry matches with their padded commune code."""
    return reference.select(
        "station",
        "match_name",
        "registry_name",
        "latitude",
        "longitude",
        pad_code(F.col("commune_code"), 5).alias("commune_code"),
    ).distinct()


def info_geo_joined(reference: DataFrame, communes: DataFrame, departments: DataFrame, validate: bool = True) -> DataFrame:
    """Geo rows after both left joins, before incomplete rows are dropped.

    The reference tables are deduplicated first; ``validate`` makes the job fail if a
    key still repeats, so each geo row meets at most one commune and one department.
    """
    com = most_complete_communes(communes)
    dep = first_departments(departments)
    if validate:
        com = checked_unique(com, ["com"], "communes")
        dep = checked_unique(dep, ["department_code"], "departments")
    geo = geo_rows(reference)
    com_side = com.select(F.col("com").alias("_com"), F.col("dep").alias("_dep"))
    dep_cols = [c for c in dep.columns if c != "row_id"]
    dep_side = dep.select(*dep_cols)
    joined = geo.join(com_side, geo.commune_code == com_side._com, "left")
    joined = joined.join(dep_side, joined._dep == dep_side.department_code, "left")
    for c in INFO_GEO_COLUMNS:
        if c not in joined.columns:
            joined = joined.withColumn(c, F.lit(None).cast("string"))
    extra = [c for c in dep_cols if c not in INFO_GEO_COLUMNS]
    return joined.select(*INFO_GEO_COLUMNS, *extra)


def info_geo(reference: DataFrame, communes: DataFrame, departments: DataFrame, validate: bool = True) -> DataFrame:
    """Fully known located stations with commune, department and region."""
    return drop_incomplete(info_geo_joined(reference, communes, departments, validate))


def info_geo_from_tables(t: Tables, validate: bool = True) -> DataFrame:
    return info_geo(reference_from_tables(t), t.communes, t.departments, validate)


# Jobs -----------------------------------------------------------------------------------


def commune_codes_padded(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every commune line with its commune, department and region codes as fixed-width text."""
    return padded_communes(Tables(spark, source_dir).communes).select("row_id", "com", "dep", "reg")


def communes_most_complete(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per commune code: the fewest missing department and region codes, earliest on ties."""
    return most_complete_communes(Tables(spark, source_dir).communes)


def departments_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per department code: the earliest line, kept whole."""
    return first_departments(Tables(spark, source_dir).departments).select(
        "department_code", "department_name", "region_code", "region_name", "row_id"
    )


def duplicate_join_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commune and department codes occurring on more than one line after normalisation."""
    t = Tables(spark, source_dir)
    return repeated_reference_keys(t.communes, t.departments)


def build_info_geo(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attach commune, department and region to resolved stations; write the info_geo table."""
    t = Tables(spark, source_dir)
    return write_parquet(info_geo_from_tables(t), work_path(spark, "info_geo"))


def info_geo_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing values per info_geo column before incomplete rows are dropped."""
    t = Tables(spark, source_dir)
    joined = info_geo_joined(reference_from_tables(t), t.communes, t.departments).select(*INFO_GEO_COLUMNS)
    profile = missing_counts(joined)
    rows = joined.select(F.count(F.lit(1))).scalar()
    return profile.select("column_name", "missing", rows.cast("bigint").alias("rows"))


# Expected results as DuckDB SQL, over the input tables as views -----------------------

PADDED_COMMUNES_CTE = f"""padded AS (
  SELECT row_id, {sql.pad_sql("com", 5)} AS com, {sql.pad_sql("dep", 2)} AS dep, {sql.pad_sql("reg", 2)} AS reg
  FROM communes
),
communes_best AS (
  SELECT com, dep, reg, row_id FROM (
    SELECT *, row_number() OVER (
      PARTITION BY com ORDER BY (dep IS NULL)::INT + (reg IS NULL)::INT, row_id) AS rn
    FROM padded WHERE com IS NOT NULL
  ) WHERE rn = 1
),
departments_best AS (
  SELECT department_code, department_name, region_code, region_name, row_id FROM (
    SELECT row_id, {sql.pad_sql("department_code", 2)} AS department_code, department_name,
           {sql.pad_sql("region_code", 2)} AS region_code, region_name,
           row_number() OVER (PARTITION BY {sql.pad_sql("department_code", 2)} ORDER BY row_id) AS rn
    FROM departments WHERE {sql.pad_sql("department_code", 2)} IS NOT NULL
  ) WHERE rn = 1
)"""

COMMUNE_CODES_PADDED_SQL = f"WITH {PADDED_COMMUNES_CTE}\nSELECT row_id, com, dep, reg FROM padded"

COMMUNES_MOST_COMPLETE_SQL = f"WITH {PADDED_COMMUNES_CTE}\nSELECT com, dep, reg, row_id FROM communes_best"

DEPARTMENTS_FIRST_SQL = f"WITH {PADDED_COMMUNES_CTE}\nSELECT * FROM departments_best"

DUPLICATE_JOIN_KEYS_SQL = f"""
SELECT 'communes' AS table_name, {sql.pad_sql("com", 5)} AS key_value, count(*) AS occurrences
FROM communes WHERE {sql.pad_sql("com", 5)} IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'departments', {sql.pad_sql("department_code", 2)}, count(*)
FROM departments WHERE {sql.pad_sql("department_code", 2)} IS NOT NULL GROUP BY 2 HAVING count(*) > 1"""

INFO_GEO_JOINED_CTE = f"""{sql.REFERENCE_CTE},
{PADDED_COMMUNES_CTE},
geo AS (
  SELECT DISTINCT station, match_name, registry_name, latitude, longitude,
         {sql.pad_sql("commune_code", 5)} AS commune_code
  FROM reference
),
joined AS (
  SELECT g.station, g.latitude, g.longitude, g.commune_code, d.department_code, d.department_name,
         d.region_code, d.region_name
  FROM geo g
  LEFT JOIN communes_best c ON g.commune_code = c.com
  LEFT JOIN departments_best d ON c.dep = d.department_code
)"""

INFO_GEO_SQL = f"""WITH {INFO_GEO_JOINED_CTE}
SELECT * FROM joined
WHERE station IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND commune_code IS NOT NULL
  AND department_code IS NOT NULL AND department_name IS NOT NULL AND region_code IS NOT NULL
  AND region_name IS NOT NULL"""

INFO_GEO_NULL_PROFILE_SQL = f"""WITH {INFO_GEO_JOINED_CTE}
SELECT column_name, missing, (SELECT count(*) FROM joined) AS rows FROM (
  SELECT 'station' AS column_name, count(*) FILTER (WHERE station IS NULL) AS missing FROM joined
  UNION ALL SELECT 'latitude', count(*) FILTER (WHERE latitude IS NULL OR isnan(latitude)) FROM joined
  UNION ALL SELECT 'longitude', count(*) FILTER (WHERE longitude IS NULL OR isnan(longitude)) FROM joined
  UNION ALL SELECT 'commune_code', count(*) FILTER (WHERE commune_code IS NULL) FROM joined
  UNION ALL SELECT 'department_code', count(*) FILTER (WHERE department_code IS NULL) FROM joined
  UNION ALL SELECT 'department_name', count(*) FILTER (WHERE department_name IS NULL) FROM joined
  UNION ALL SELECT 'region_code', count(*) FILTER (WHERE region_code IS NULL) FROM joined
  UNION ALL SELECT 'region_name', count(*) FILTER (WHERE region_name IS NULL) FROM joined
)"""
