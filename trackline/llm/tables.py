"""Reading corpus tables and saving intermediate ones in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.session import work_path
from trackline.sources.tables import read_table


def read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """``doc_id`` and whole ``text`` of every document; a null text reads as empty."""
    return texts_of(read_table(spark, source_dir, "documents"))


def texts_of(docs: DataFrame) -> DataFrame:
    """Only the columns the operators judge by, so other columns of any name do no harm."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table below the shared checkpoint folder and read it back.

    Cuts the lineage: later steps survive the loss of an executor without recomputing it.
    """
    path = work_path(df.sparkSession, "llm", f"{label}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(rows: DataFrame, most_rows: int = 500_000) -> DataFrame:
    """Mark narrow ``rows`` to be sent whole to all tasks, if there are ``most_rows`` at most.

    Joining them to texts then moves no text. Beyond that both sides are shuffled.
    """
    return F.broadcast(rows) if rows.count() <= most_rows else rows
