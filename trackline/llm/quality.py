"""Selecting documents that resemble good text, by importance resampling.

Two generative models draw hashed n-grams independently: one fitted to documents labelled
good, one to all raw text. A document's importance weight is the ratio of its likelihoods, for
long texts that of a fixed number of average draws, so that length alone wins nothing.
Documents are drawn without replacement in proportion to their weights: Gumbel noise is added
to each log-weight and the largest sums are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm.tables import read_texts, save, sent_if_small, texts_of
from trackline.llm.word_hashes import hash_words, text_slices
from trackline.sources.tables import read_table

BUCKETS = 1 << 16
# Further buckets: whether a word repeats the one before it, and places where no draw is made.
REPEATED, CHANGED, NO_DRAW = BUCKETS, BUCKETS + 1, BUCKETS + 2
# The most documents labelled good that the target model is fitted to, by smallest hash.
TARGET_DOCUMENTS = 20_000
# Pseudo-counts spread over the buckets in the proportions of raw text.
SMOOTHING = 1_000.0
# A longer text weighs as much as so many of its average draws.
DRAWS = 200
# Log-likelihood per draw that a text may fall short by: subjects and languages that good
# examples hold a little less often than raw text are not a sign of bad text.
ALLOWANCE = 0.25


def resampled(docs: DataFrame, good: DataFrame, count: int | None = None, seed: int = 0) -> DataFrame:
    """Draw ``count`` documents by their weights; by default as many as their weights, of 1 at most, add up to.

    Takes ``doc_id`` and ``text`` of ``docs`` and of examples of ``good`` text; other columns
    are ignored. Returns one row per row of ``docs``: ``doc_id``, ``log_weight``, ``priority`` (with noise, which
    depends on the id and ``seed`` only) and ``kept``. A weight depends on the text and the two models, not on the
    order or partitions of the rows. Null and empty texts have weight 1. Without examples all
    documents are kept. Rows sharing an id share their noise; equal priorities are kept together.
    """
    texts = texts_of(docs)
    raw, target = _gram_counts(texts), _gram_counts(texts_of(good))
    if target.sum() == 0:
        return texts.select("doc_id", F.lit(0.0).alias("log_weight"), F.lit(0.0).alias("priority"), F.lit(True).alias("kept"))
    weighed = texts.mapInArrow(_weigher(log_ratios(raw, target)), "doc_id long, log_weight double")
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = save(weighed.withColumn("priority", F.col("log_weight") - F.log(-F.log(uniform))), "document-weights")
    if count is None:
        count = round(weighed.agg(F.sum(F.exp(F.least("log_weight", F.lit(0.0))))).first()[0] or 0)
    return weighed.withColumn("kept", F.col("priority") >= largest_bound(weighed, "priority", count))


def log_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log-likelihood ratio of a draw from each bucket, good text to raw text."""
    shares = (raw + 0.1) / (raw + 0.1).sum()
    return np.append(np.log((target + SMOOTHING * shares) / (target.sum() + SMOOTHING) / shares), 0.0)


def good_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resample ``documents`` towards those that ``labels`` calls good; all rows, with ``kept``."""
    return resample_by_labels(read_texts(spark, source_dir), read_table(spark, source_dir, "labels"))


def resample_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``resampled`` with up to ``TARGET_DOCUMENTS`` of ``docs`` labelled with quality 1 as the target."""
    ids = labels.where("quality = 1").select("doc_id").distinct()
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS)
    texts = texts_of(docs)
    return resampled(texts, texts.join(sent_if_small(save(ids, "good-ids")), "doc_id"))


def largest_bound(df: DataFrame, column: str, count: int, parts: int = 1000) -> float:
    """The value that the ``count`` largest values of ``column`` reach, found by narrowing a range.

    Each pass counts the values in ``parts`` equal parts of the range that holds the bound.
    Values within a 1e-12 of the bound count as equal to it.
    """
    low, high = df.agg(F.min(column), F.max(column)).first()
    if low is None or count <= 0:
        return float("inf")
    above = 0
    while high - low > 1e-12 * max(1.0, abs(low), abs(high)):
        width = (high - low) / parts
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(parts - 1))
        inside = df.where(F.col(column).between(low, high)).groupBy(part.alias("part")).count()
        for row in inside.orderBy(F.desc("part")).collect():
            if above + row["count"] >= count:
                low, high = low + row["part"] * width, low + (row["part"] + 1) * width
                break
            above += row["count"]
        else:
            return low
        if row["count"] == 1:
            return low
    return low


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of runs of three bytes with the bounds per text; and word repeats with theirs.

    Whether each word repeats the one before is one more draw of the model. Neither looks beyond its text.
    """
    code = data.astype(np.uint32)
    mixed = np.full(len(code), NO_DRAW, np.uint32)
    mixed[:-2] = (code[:-2] << 16 | code[1:-1] << 8 | code[2:]) * np.uint32(0x9E3779B1) >> np.uint32(16)
    lengths = np.diff(offsets)
    for back in (1, 2):
        mixed[(offsets[1:] - back)[lengths >= back]] = NO_DRAW
    words, bounds = hash_words(data, offsets)
    repeats = np.full(len(words), CHANGED)
    repeats[1:][words[1:] == words[:-1]] = REPEATED
    repeats[bounds[:-1][np.diff(bounds) > 0]] = NO_DRAW
    return mixed, offsets, repeats, bounds


def _gram_counts(texts: DataFrame) -> np.ndarray:
    """Draws per bucket over all texts; each task adds up its own first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(NO_DRAW + 1, np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                grams, _, repeats, _ = _grams(data, offsets)
                counts += np.bincount(grams, minlength=NO_DRAW + 1) + np.bincount(repeats, minlength=NO_DRAW + 1)
        seen = np.flatnonzero(counts[:NO_DRAW])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "n"])

    total = np.zeros(NO_DRAW)
    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy()
    return total


def _evidence(values: np.ndarray, bounds: np.ndarray, skipped: int) -> np.ndarray:
    """The log-weight of each text from its draws' values, of which the ``skipped`` places are none."""
    draws = np.maximum(np.diff(bounds) - skipped, 0)
    sums = np.zeros(len(draws))
    filled = np.flatnonzero(np.diff(bounds))
    if len(filled):
        # Each text is added up on its own, so its sum is the same beside any others.
        sums[filled] = np.add.reduceat(values, bounds[filled])
    return (sums / np.maximum(draws, 1) + ALLOWANCE) * np.minimum(draws, DRAWS)


def _weigher(ratios: np.ndarray):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                grams, ends, repeats, bounds = _grams(data, offsets)
                # Letters in good order do not make up for words repeated over and over.
                weight = np.minimum(_evidence(ratios[grams], ends, 2), _evidence(ratios[repeats], bounds, 1))
                ids = batch.column("doc_id").slice(row, len(weight))
                yield pa.RecordBatch.from_arrays([ids, pa.array(weight)], ["doc_id", "log_weight"])

    return weigh
