"""Landed input tables, one Parquet dataset per table below a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackline.schemas import TABLE_DDL, schema_of


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a landed table; known tables are bound to their declared columns by name."""
    df = spark.read.parquet(table_path(source_dir, name))
    if name in TABLE_DDL:
        declared = schema_of(name).fieldNames()
        known = [c for c in declared if c in df.columns]
        extra = [c for c in df.columns if c not in declared]
        df = df.select(*known, *extra)
    return df


class Tables:
    """Lazy accessors for the input tables below ``source_dir``; those given as ``landed`` replace them."""

    def __init__(self, spark: SparkSession, source_dir: str, **landed: DataFrame):
        self.spark = spark
        self.source_dir = source_dir
        self.__dict__.update(landed)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.source_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.source_dir, name)
