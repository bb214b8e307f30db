"""Station resolution kept current while registry rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.plans.stations import REFERENCE_COLUMNS, registry_with_keys
from trackline.schemas import ddl_schema, schema_of

RESOLVED_DDL = (
    "station string, match_name string, name_key string, registry_name string, position_text string, "
    "commune_code string, latitude double, longitude double, station_id bigint"
)


def unmatched_rows(labels: DataFrame) -> DataFrame:
    """Every label as not yet matched: registry columns null."""
    return labels.select(
        "station",
        "match_name",
        "name_key",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in ddl_schema(RESOLVED_DDL).fields[3:]],
    )


def resolve_batch(resolved: DataFrame, labels: DataFrame, registry_rows: DataFrame) -> DataFrame:
    """Add the matches a micro-batch of registry rows brings, retracting placeholder rows.

    Only labels whose key gains a match change. A registry row seen twice (a replayed
    micro-batch) is kept once per label, by station_id.
    """
    reg = registry_with_keys(registry_rows).select(
        F.col("name_key").alias("_key"), "registry_name", "position_text", "commune_code", "latitude", "longitude", "station_id"
    )
    matches = labels.join(reg, labels.name_key == reg._key).drop("_key").select(*ddl_schema(RESOLVED_DDL).fieldNames())
    gained = matches.select("station").distinct()
    placeholders = resolved.where(F.col("station_id").isNull()).join(gained, "station", "left_anti")
    kept_matches = resolved.where(F.col("station_id").isNotNull())
    return placeholders.unionByName(kept_matches).unionByName(matches).dropDuplicates(["station", "station_id"])
