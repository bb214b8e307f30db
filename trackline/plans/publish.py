"""Publishing the processed tables to the target database, in chunks of 500 rows."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.plans.geography import info_geo_from_tables
from trackline.plans.stages import REQUIRED_COLUMNS, check_inputs, land_sources, write_transformed
from trackline.plans.stations import stations_from_tables
from trackline.plans.weather import monthly_for_stations, monthly_from_daily, observations_in_window, window_bounds
from trackline.schemas import EXPORT_RENAMES
from trackline.session import work_path
from trackline.sources.changes import send_differences
from trackline.sources.chunked import TargetFolder, append_in_chunks, loaded_chunks
from trackline.sources.files import write_sorted_parquet
from trackline.sources.sinks import prepare_for_load, send_json_chunks, write_json_chunks
from trackline.sources.tables import Tables

# Target table names, in load order.
TARGET_TABLES = ["regularite_liaisons", "weather_monthly", "info_geo", "stations_clean"]

# What a refresh needs besides the columns of the transform stage.
REFRESH_COLUMNS = REQUIRED_COLUMNS | {
    "station_aliases": ["station", "match_name"],
    "excluded_stations": ["station"],
    "weather_daily": ["latitude", "longitude", "obs_date"],
}


def publish(tables: Mapping[str, DataFrame], send: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Append each table in order through ``send``; returns rows and chunks sent per table."""
    sent = []
    for name, df in tables.items():
        ready = prepare_for_load(df, EXPORT_RENAMES)
        stats = send(ready, name)
        sent.append(
            stats.groupBy("table_name").agg(
                F.sum("rows").cast("bigint").alias("rows"),
                F.sum("chunks").cast("bigint").alias("chunks"),
                F.max("rows").cast("bigint").alias("largest_partition_rows"),
            )
        )
    out = sent[0]
    for s in sent[1:]:
        out = out.unionByName(s)
    return out


def tables_to_publish(t: Tables) -> dict[str, DataFrame]:
    return {
        "regularite_liaisons": t.punctuality,
        "weather_monthly": monthly_from_daily(t),
        "info_geo": info_geo_from_tables(t),
        "stations_clean": stations_from_tables(t),
    }


def publish_tables(spark: SparkSession, source_dir: str, transport=None) -> DataFrame:
    """Load the fact table, monthly weather, info_geo and stations_clean in chunks of 500 rows.

    Without a transport, chunks go to a new drop folder below the run's work folder.
    """
    if transport:
        send = partial(send_json_chunks, transport=transport)
    else:
        send = partial(write_json_chunks, folder=work_path(spark, "published", uuid.uuid4().hex))
    return publish(tables_to_publish(Tables(spark, source_dir)), send)


def loaded_figures(spark: SparkSession, target: TargetFolder, name: str, df: DataFrame) -> DataFrame:
    """What a target table holds: its rows, their nulls over all columns, and the chunks they came in."""
    ready = prepare_for_load(df, EXPORT_RENAMES)
    schema = ", ".join(f"`{column}` {kind}" for column, kind in ready.dtypes)
    chunks = loaded_chunks(spark, target, name).select(F.from_json("records", f"array<struct<{schema}>>").alias("rows"))

    def missing(row):
        return sum((row[c].isNull().cast("bigint") for c in ready.columns), F.lit(0).cast("bigint"))

    nulls = F.aggregate("rows", F.lit(0).cast("bigint"), lambda total, row: total + missing(row))
    figures = {"row_count": F.sum(F.size("rows")), "missing_values": F.sum(nulls), "chunks": F.count(F.lit(1))}
    return chunks.agg(*[F.coalesce(v, F.lit(0)).cast("bigint").alias(c) for c, v in figures.items()])


def published_tables(t: Tables, folder: str) -> dict[str, tuple[DataFrame, list[str]]]:
    """Build the published tables below ``folder``: each by its target's name, in load order, with its sort columns."""
    made = write_transformed(t, folder)
    daily = observations_in_window(t.weather_daily, *window_bounds(made["punctuality_clean"]))
    by_month = ["station", "month"]
    monthly = write_sorted_parquet(monthly_for_stations(daily, made["stations_clean"]), f"{folder}/weather_monthly", by_month)
    place = ["station", "latitude", "longitude"]
    tables = [(made["punctuality_clean"], ["row_id"]), (monthly, by_month), (made["info_geo"], place), (made["stations_clean"], place)]
    return dict(zip(TARGET_TABLES, tables, strict=True))


def refresh_all_tables(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages, each on what the one before wrote, and load the four published tables.

    Inputs are checked before any work. Returns what each target table holds, read back from it.
    """
    check_inputs(spark, source_dir, REFRESH_COLUMNS)
    folder = folder or work_path(spark, "refresh", uuid.uuid4().hex)
    t = Tables(spark, source_dir, **land_sources(spark, source_dir, f"{folder}/raw"))
    tables = published_tables(t, f"{folder}/processed")
    target = TargetFolder(f"{folder}/published")
    reports = []
    for load_order, (name, (df, order)) in enumerate(tables.items(), 1):
        append_in_chunks(df, target, name, order, EXPORT_RENAMES)
        figures = loaded_figures(spark, target, name, df)
        reports.append(figures.select(F.lit(load_order).alias("load_order"), F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def publish_differences(t: Tables, target: TargetFolder, folder: str) -> DataFrame:
    """Bring the published tables in ``target`` to the state of ``t``, sending only the rows that differ.

    A run that stopped is simply started again: each table is compared with what its target really
    holds. ``folder`` is a new one for the run's own tables. Returns each target's rows before and after,
    and the rows inserted and deleted.
    """
    figures = [
        (name, *send_differences(df, target, name, order, f"{folder}/changes/{name}", EXPORT_RENAMES))
        for name, (df, order) in published_tables(t, f"{folder}/processed").items()
    ]
    columns = ["rows_before", "inserted", "deleted", "rows_after"]
    return t.spark.createDataFrame(figures, ", ".join(["table_name string", *[f"{c} bigint" for c in columns]]))
