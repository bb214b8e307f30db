"""Preparing a corpus for training: filter, deduplicate, decontaminate, mix, write token files.

Each stage takes the documents that the one before it kept and returns documents with the
same columns; the last one returns the index of the token files it wrote. Documents without an
id are judged like all others; those of equal text share their fate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm.decontamination import contaminated
from trackline.llm.near_duplicates import document_components
from trackline.llm.quality import resample_by_labels
from trackline.llm.source_mix import mix_sources
from trackline.llm.tables import save, sent_if_small
from trackline.llm.token_files import index_of_new_files
from trackline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that resampling towards good text rejects."""
    judged = resample_by_labels(_identified(docs), read_table(spark, sf_dir, "labels"))
    return _without(docs, judged.where(~F.col("kept")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates.

    Of several rows with one id, the one with the smallest text stays. A document without an id stays only
    where no other of its group has one.
    """
    kept = _without(docs, document_components(_identified(docs)).where(~F.col("kept")))
    keyed = kept.withColumn("_key", _key())
    repeated = save(keyed.groupBy("_key").count().where("count > 1").select("_key"), "repeated-ids")
    if repeated.isEmpty():
        return kept
    several = keyed.join(repeated, "_key", "left_semi")
    first = several.groupBy("_key").agg(F.min(F.struct("text", *[c for c in docs.columns if c != "text"])).alias("_row"))
    single = keyed.join(sent_if_small(repeated), "_key", "left_anti")
    return single.select(docs.columns).unionByName(first.select("_row.*").select(docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return _without(docs, contaminated(_identified(docs), read_table(spark, sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that each source meets its share of words."""
    copies = save(mix_sources(docs).groupBy("doc_id").agg(F.max("copies").alias("_copies")), "copies")
    copies = sent_if_small(copies)
    placed = docs.join(copies, docs["doc_id"].eqNullSafe(copies["doc_id"])).drop(copies["doc_id"])
    repeated = placed.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies"))))
    return repeated.select(docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files; their index."""
    return index_of_new_files(docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("source mix", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the saved result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs


def _key() -> Column:
    """The document's id; without one, a number above all real ids that depends on the text."""
    return F.coalesce(F.col("doc_id"), F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 2).bitwiseOR(F.lit(1 << 62)))


def _identified(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _key())


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id, or stand-in for it, is not among the rejected."""
    ids = save(rejected.select(F.col("doc_id").alias("_key")).distinct(), "rejected-ids")
    return docs.withColumn("_key", _key()).join(sent_if_small(ids), "_key", "left_anti").select(docs.columns)
