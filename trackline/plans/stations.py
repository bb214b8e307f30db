"""Station resolution: departure labels of the punctuality export matched to the registry.

Labels are deduplicated before folding, so the name key is computed once per distinct label
rather than once per export line. The registry and the label table are
small next to the export; the optimizer broadcasts them when their size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.functions.codes import latitude_of, longitude_of, pad_code
from trackline.functions.text import name_key
from trackline.operators.cleaning import exclude_labels, reject_numeric_labels
from trackline.operators.dedup import distinct_labels
from trackline.operators.graph import connected_components
from trackline.operators.joins import apply_aliases
from trackline.plans import sql_text as sql
from trackline.sources.files import write_parquet
from trackline.sources.tables import Tables
from trackline.session import work_path

REFERENCE_COLUMNS = [
    "station",
    "match_name",
    "name_key",
    "registry_name",
    "position_text",
    "commune_code",
    "latitude",
    "longitude",
]


def kept_labels(punctuality: DataFrame, excluded: DataFrame) -> DataFrame:
    """Distinct non-null departure labels, minus all-digit labels and excluded labels."""
    labels = distinct_labels(punctuality, "departure_station", "station")
    labels = reject_numeric_labels(labels, "station")
    return exclude_labels(labels, "station", excluded)


def aliased_labels(labels: DataFrame, aliases: DataFrame) -> DataFrame:
    """Each label with its corrected match name and that name's key."""
    out = apply_aliases(labels, "station", aliases, "match_name")
    return out.select("station", "match_name", name_key(F.col("match_name")).alias("name_key"))


def registry_with_keys(registry: DataFrame) -> DataFrame:
    """Registry rows with the key of their name and their parsed coordinates."""
    return registry.select(
        "*",
        name_key(F.col("registry_name")).alias("name_key"),
        latitude_of(F.col("position_text")).alias("latitude"),
        longitude_of(F.col("position_text")).alias("longitude"),
    )


def match_by_name(labels: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join of keyed labels to keyed registry rows on the name key.

    Misses stay with null registry columns; a key shared by several registry rows fans
    the label out to each of them (the join is not validated, by design).
    """
    reg = registry.select(
        F.col("name_key").alias("_key"), "registry_name", "position_text", "commune_code", "latitude", "longitude"
    )
    return labels.join(reg, labels.name_key == reg._key, "left").drop("_key")


def station_reference(
    punctuality: DataFrame, registry: DataFrame, aliases: DataFrame, excluded: DataFrame
) -> DataFrame:
    """One row per kept label and registry row with the same key; unmatched labels once, with nulls."""
    labels = aliased_labels(kept_labels(punctuality, excluded), aliases)
    return match_by_name(labels, registry_with_keys(registry)).select(*REFERENCE_COLUMNS)


def stations_clean(reference: DataFrame) -> DataFrame:
    """Distinct (station, latitude, longitude) with both coordinates known."""
    return (
        reference.select("station", "latitude", "longitude")
        .where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
        .distinct()
    )


def reference_from_tables(t: Tables) -> DataFrame:
    return station_reference(t.punctuality, t.station_registry, t.station_aliases, t.excluded_stations)


def stations_from_tables(t: Tables) -> DataFrame:
    return stations_clean(reference_from_tables(t))


def unmatched_labels(reference: DataFrame, punctuality: DataFrame) -> DataFrame:
    """Labels with no registry match and how many export lines carry each."""
    lines = punctuality.groupBy(F.col("departure_station").alias("station")).agg(
        F.count(F.lit(1)).alias("lines")
    )
    unmatched = reference.where(F.col("registry_name").isNull()).select("station", "match_name", "name_key")
    return unmatched.join(lines, "station", "left").select(
        "station", "match_name", "name_key", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines")
    )


def ambiguous_positions(stations: DataFrame) -> DataFrame:
    """Labels resolved to two or more distinct positions, with the largest coordinate gap."""
    return (
        stations.groupBy("station")
        .agg(
            F.count(F.lit(1)).alias("positions"),
            F.greatest(
                F.max("latitude") - F.min("latitude"), F.max("longitude") - F.min("longitude")
            ).alias("max_gap_deg"),
        )
        .where(F.col("positions") >= 2)
        .select("station", F.col("positions").cast("bigint"), "max_gap_deg")
    )


def name_keys_of_texts(punctuality: DataFrame, registry: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every distinct station text in the data with its matching key."""
    texts = (
        punctuality.select(F.col("departure_station").alias("raw_text"))
        .unionByName(punctuality.select(F.col("arrival_station").alias("raw_text")))
        .unionByName(registry.select(F.col("registry_name").alias("raw_text")))
        .unionByName(aliases.select(F.col("match_name").alias("raw_text")))
        .where(F.col("raw_text").isNotNull())
        .distinct()
    )
    return texts.select("raw_text", name_key(F.col("raw_text")).alias("name_key"))


def commune_orphans(registry: DataFrame, communes: DataFrame) -> DataFrame:
    """Registry rows whose padded commune code is missing or names no commune."""
    known = communes.select(pad_code(F.col("com"), 5).alias("_com")).where(F.col("_com").isNotNull()).distinct()
    reg = registry.select("station_id", "registry_name", "commune_code", pad_code(F.col("commune_code"), 5).alias("_code"))
    joined = reg.join(known, reg._code == known._com, "left")
    reason = F.when(F.col("_code").isNull(), "missing").when(F.col("_com").isNull(), "unknown")
    return joined.select("station_id", "registry_name", "commune_code", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def duplicate_groups(registry: DataFrame) -> DataFrame:
    """Connected groups of registry rows linked by equal name keys or equal parsed positions.

    Rows sharing a key are linked to the smallest station id of that key (a star, not all
    pairs), which has the same components with one edge per row.
    """
    reg = registry_with_keys(registry).select("station_id", "name_key", "latitude", "longitude")
    by_name = reg.where(F.col("name_key").isNotNull()).groupBy("name_key").agg(F.min("station_id").alias("_hub"))
    name_edges = reg.join(by_name, "name_key").select(F.col("station_id").alias("src"), F.col("_hub").alias("dst"))
    located = reg.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    by_pos = located.groupBy("latitude", "longitude").agg(F.min("station_id").alias("_hub"))
    pos_edges = located.join(by_pos, ["latitude", "longitude"]).select(
        F.col("station_id").alias("src"), F.col("_hub").alias("dst")
    )
    nodes = reg.select(F.col("station_id").alias("node"))
    comps = connected_components(name_edges.unionByName(pos_edges), nodes)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("station_id"), F.col("component").alias("group_id"), F.col("group_size").cast("bigint")
    )


# Jobs -----------------------------------------------------------------------------------


def build_station_reference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve departure labels to registry stations and persist the station_reference table."""
    t = Tables(spark, source_dir)
    return write_parquet(reference_from_tables(t), work_path(spark, "station_reference"))


def build_stations_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct located stations, written as the stations_clean table."""
    t = Tables(spark, source_dir)
    return write_parquet(stations_from_tables(t), work_path(spark, "stations_clean"))


def kept_departure_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departure labels the station resolution works on: numeric and foreign labels removed."""
    t = Tables(spark, source_dir)
    return kept_labels(t.punctuality, t.excluded_stations)


def label_aliases_applied(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each kept label with its hand-written correction applied once and its matching key."""
    t = Tables(spark, source_dir)
    return aliased_labels(kept_labels(t.punctuality, t.excluded_stations), t.station_aliases)


def station_name_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct station name and label in the data with its matching key."""
    t = Tables(spark, source_dir)
    return name_keys_of_texts(t.punctuality, t.station_registry, t.station_aliases)


def registry_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latitude and longitude parsed from each registry station's position text."""
    t = Tables(spark, source_dir)
    return t.station_registry.select(
        "station_id",
        latitude_of(F.col("position_text")).alias("latitude"),
        longitude_of(F.col("position_text")).alias("longitude"),
    )


def unmatched_departure_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept labels that match no registry station, with their number of export lines."""
    t = Tables(spark, source_dir)
    return unmatched_labels(reference_from_tables(t), t.punctuality)


def ambiguous_station_positions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Departure labels resolved to two or more distinct registry positions, with the largest coordinate gap."""
    return ambiguous_positions(stations_from_tables(Tables(spark, source_dir)))


def registry_commune_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry stations whose commune code is missing or names no commune."""
    t = Tables(spark, source_dir)
    return commune_orphans(t.station_registry, t.communes)


def registry_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of registry rows linked by equal name keys or equal positions, transitively."""
    return duplicate_groups(Tables(spark, source_dir).station_registry)


# Expected results as DuckDB SQL, over the input tables as views -----------------------

KEPT_DEPARTURE_LABELS_SQL = f"WITH {sql.KEPT_LABELS_CTE}\nSELECT station FROM kept"

LABEL_ALIASES_APPLIED_SQL = f"WITH {sql.KEPT_LABELS_CTE}\nSELECT station, match_name, name_key FROM aliased"

STATION_REFERENCE_SQL = f"WITH {sql.REFERENCE_CTE}\nSELECT * FROM reference"

STATIONS_CLEAN_SQL = f"WITH {sql.REFERENCE_CTE}\nSELECT * FROM stations_clean"

STATION_NAME_KEYS_SQL = f"""
SELECT raw_text, {sql.name_key_sql("raw_text")} AS name_key FROM (
  SELECT departure_station AS raw_text FROM punctuality
  UNION SELECT arrival_station FROM punctuality
  UNION SELECT registry_name FROM station_registry
  UNION SELECT match_name FROM station_aliases
) WHERE raw_text IS NOT NULL"""

REGISTRY_POSITIONS_SQL = f"""
SELECT station_id, {sql.number_sql(sql.part_sql("position_text", 0))} AS latitude,
       {sql.number_sql(sql.part_sql("position_text", 1))} AS longitude
FROM station_registry"""

UNMATCHED_DEPARTURE_LABELS_SQL = f"""WITH {sql.REFERENCE_CTE}
SELECT r.station, r.match_name, r.name_key,
       (SELECT count(*) FROM punctuality p WHERE p.departure_station = r.station) AS lines
FROM reference r WHERE r.registry_name IS NULL"""

AMBIGUOUS_STATION_POSITIONS_SQL = f"""WITH {sql.REFERENCE_CTE}
SELECT station, count(*) AS positions,
       greatest(max(latitude) - min(latitude), max(longitude) - min(longitude)) AS max_gap_deg
FROM stations_clean GROUP BY station HAVING count(*) >= 2"""

REGISTRY_COMMUNE_ORPHANS_SQL = f"""
WITH codes AS (SELECT DISTINCT {sql.pad_sql("com", 5)} AS com FROM communes),
reg AS (SELECT station_id, registry_name, commune_code, {sql.pad_sql("commune_code", 5)} AS code FROM station_registry)
SELECT station_id, registry_name, commune_code,
       CASE WHEN code IS NULL THEN 'missing' ELSE 'unknown' END AS reason
FROM reg WHERE code IS NULL OR code NOT IN (SELECT com FROM codes WHERE com IS NOT NULL)"""

REGISTRY_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE reg AS (
  SELECT station_id, {sql.name_key_sql("registry_name")} AS k,
         {sql.number_sql(sql.part_sql("position_text", 0))} AS lat,
         {sql.number_sql(sql.part_sql("position_text", 1))} AS lon
  FROM station_registry
),
links AS (
  SELECT a.station_id AS src, b.station_id AS dst FROM reg a JOIN reg b ON a.k = b.k
  UNION
  SELECT a.station_id, b.station_id FROM reg a JOIN reg b
    ON a.lat = b.lat AND a.lon = b.lon
),
walk(node, comp) AS (
  SELECT station_id, station_id FROM reg
  UNION
  SELECT l.dst, w.comp FROM walk w JOIN links l ON w.node = l.src
),
groups AS (SELECT node, min(comp) AS group_id FROM walk GROUP BY node)
SELECT node AS station_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups"""
