"""Toxicity of documents from class-conditional Kneser-Ney language models.

Two models, of toxic and of ordinary text, give each word a probability. As in Kneser-Ney
smoothing, words count by the different words they follow rather than by how often copies
repeat them, a discount is taken from each count, and the freed mass goes to a backoff
distribution, here shared by both classes. Words whose uses differ between the classes by
no more than chance are left to the backoff, where they say nothing about the class. A word
too rare to be known counts as its first letters, which related words share. The score
compares the two log-likelihoods per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm.tables import read_texts, save, sent_if_small, texts_of
from trackline.llm.word_hashes import hash_words_and_stems, text_slices
from trackline.sources.tables import read_table

SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
# Bytes of the word beginnings that stand in for unknown words, longest first.
STEMS = (8, 6)
LEVELS = ["word", *[f"stem_{size}" for size in STEMS]]
DISCOUNT = 0.75
# Word uses held back in a task before they are sent, about 60 bytes each.
HELD_ROWS = 1 << 21
# A model of up to so many words (16 bytes each) is sent to the tasks; a larger one is joined to the texts' words.
SENT_WORDS = 1 << 21


def toxicity_scores(docs: DataFrame, labelled: DataFrame, sent_words: int = SENT_WORDS) -> DataFrame:
    """Score every document's whole text with models learned from ``labelled``.

    ``docs`` has ``doc_id`` and ``text``, ``labelled`` has ``text`` and ``toxic`` (0 or 1; other
    values are ignored); further columns are ignored. Returns one row per row of ``docs``:
    ``doc_id``, ``score`` (0 to 1, higher when toxic is likelier) and ``predicted`` (1 from a
    score of 0.5). Null and empty texts, and all texts when a class has no examples, get the
    score of a text without class-dependent words, which is below 0.5.
    """
    examples = labelled.where(F.col("toxic").isin(0, 1)).select(
        F.col("toxic").cast("int").alias("toxic"), F.coalesce("text", F.lit("")).alias("text")
    )
    weights = save(_class_weights(save(word_counts(examples), "word-counts")), "word-weights")
    with_evidence = _sent_model(weights) if weights.count() <= sent_words else _joined_model(weights)
    threshold, slope = _calibrated(with_evidence(examples))
    score = 1 / (1 + F.exp(-slope * (F.col("evidence") - threshold)))
    rated = with_evidence(texts_of(docs)).select("doc_id", score.alias("score"))
    return rated.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document in ``documents``, with a fifth of the labels held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    texts = read_texts(spark, source_dir)
    labels = read_table(spark, source_dir, "labels").select("doc_id", "toxic").where(~held_out).distinct()
    scores = toxicity_scores(texts, texts.join(sent_if_small(save(labels, "labels")), "doc_id"))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")


def word_counts(examples: DataFrame) -> DataFrame:
    """``uses`` of each word, and ``contexts``: the different words it follows; ``_0`` and ``_1`` by class.

    Words that come before are told apart by 32 bits of their hashes.
    """
    found = examples.mapInArrow(_words_after, "word long, toxic int, uses long, previous array<int>").repartition("word")
    pairs = found.select("word", "toxic", "uses", F.posexplode("previous").alias("place", "previous"))
    # A row's uses count once, with the first of its words before.
    uses = [F.sum(F.when((F.col("toxic") == c) & (F.col("place") == 0), F.col("uses")).otherwise(0)).alias(f"uses_{c}") for c in (0, 1)]
    seen = [F.max((F.col("toxic") == c).cast("long")).alias(f"seen_{c}") for c in (0, 1)]
    # Dealt by word once, the rows need no further shuffle for either step.
    return pairs.groupBy("word", "previous").agg(*uses, *seen).groupBy("word").agg(
        *[F.sum(f"uses_{c}").alias(f"uses_{c}") for c in (0, 1)], *[F.sum(f"seen_{c}").alias(f"contexts_{c}") for c in (0, 1)]
    )


def _words_after(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word and class with its uses and the different words before it, over many texts at a time."""
    waiting, rows = [], 0
    for batch in batches:
        toxic = batch.column("toxic").to_numpy()
        for row, data, offsets in text_slices(batch.column("text")):
            (words, *stems), bounds = hash_words_and_stems(data, offsets, SEPARATORS, STEMS)
            if not len(words):
                continue
            previous = np.concatenate([np.zeros(1, np.uint64), words[:-1]])
            previous[bounds[:-1][bounds[:-1] < len(words)]] = 0
            previous = previous.astype(np.uint32).view(np.int32)
            classes = np.repeat(toxic[row : row + len(bounds) - 1], np.diff(bounds)).astype(np.int32)
            for expressions in (words, *stems):
                used = expressions != 0
                waiting.append((expressions[used].view(np.int64), classes[used], previous[used]))
                rows += len(waiting[-1][0])
            if rows >= HELD_ROWS:
                yield _grouped(waiting)
                waiting, rows = [], 0
    if rows:
        yield _grouped(waiting)


def _grouped(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    word, toxic, previous = (np.concatenate([p[k] for p in parts]) for k in range(3))
    order = np.lexsort((previous, toxic, word))
    word, toxic, previous = word[order], toxic[order], previous[order]
    first = np.ones(len(word), bool)
    first[1:] = (word[1:] != word[:-1]) | (toxic[1:] != toxic[:-1])
    starts = np.flatnonzero(first)
    first[1:] |= previous[1:] != previous[:-1]
    different = np.concatenate([[0], np.cumsum(first)])
    lists = pa.ListArray.from_arrays(pa.array(different[np.append(starts, len(word))].astype(np.int32)), pa.array(previous[first]))
    columns = [pa.array(word[starts]), pa.array(toxic[starts]), pa.array(np.diff(np.append(starts, len(word)))), lists]
    return pa.RecordBatch.from_arrays(columns, ["word", "toxic", "uses", "previous"])


def _class_weights(words: DataFrame) -> DataFrame:
    """Class-dependent words and their log-likelihood ratios, toxic to ordinary: ``word``, ``ratio``."""
    counted = words.select("word", *[F.col(c).cast("double").alias(c) for c in words.columns if c != "word"])
    ordinary, toxic = F.col("contexts_0"), F.col("contexts_1")
    totals = counted.agg(
        F.sum(ordinary), F.sum(toxic), F.count_if(ordinary > 0), F.count_if(toxic > 0), F.count("*"), F.sum("uses_0"), F.sum("uses_1")
    ).first()
    if not totals[0] or not totals[1]:
        return words.limit(0).select("word", F.lit(0.0).alias("ratio"))
    n_ordinary, n_toxic, kinds_ordinary, kinds_toxic, kinds, uses_ordinary, uses_toxic = map(float, totals)
    uses = F.col("uses_0") + F.col("uses_1")
    expected = uses * uses_toxic / (uses_toxic + uses_ordinary)

    def surprise(seen, due):
        return F.when(seen > 0, seen * F.log(seen / due)).otherwise(0.0)

    # Likelihood-ratio statistic; by chance, about one word of all passes the first level.
    evidence = 2 * (surprise(F.col("uses_1"), expected) + surprise(F.col("uses_0"), uses - expected))
    backoff = (ordinary + toxic) / (n_toxic + n_ordinary)

    def probability(count, total, kinds_of_class):
        return (F.greatest(count - DISCOUNT, F.lit(0.0)) + DISCOUNT * kinds_of_class * backoff) / total

    ratio = F.log(probability(toxic, n_toxic, kinds_toxic) / probability(ordinary, n_ordinary, kinds_ordinary))
    return counted.where(evidence > 2 * np.log(kinds + 1)).select("word", ratio.alias("ratio"))


def _sent_model(weights: DataFrame):
    """Adds to each text its ``evidence``, the mean log-likelihood ratio per word; the model goes to every task."""
    model = weights.orderBy("word").toPandas()
    known, ratios = model["word"].to_numpy(), model["ratio"].to_numpy()

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                expressions, bounds = hash_words_and_stems(data, offsets, SEPARATORS, STEMS)
                values = np.zeros(len(expressions[0]))
                for hashes in reversed(expressions if len(known) else []):
                    hashes = hashes.view(np.int64)
                    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    values = np.where(known[at] == hashes, ratios[at], values)
                sums = np.concatenate([[0.0], np.cumsum(values)])
                evidence = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)
                own = batch.column(0).slice(row, len(evidence))
                yield pa.RecordBatch.from_arrays([own, pa.array(evidence)], [batch.schema.names[0], "evidence"])

    return lambda texts: texts.mapInArrow(rate, f"{texts.columns[0]} {texts.dtypes[0][1]}, evidence double")


def _joined_model(weights: DataFrame):
    """As ``_sent_model``, for a model of any size: the words of each text meet their weights in joins."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_slices(batch.column("text")):
                expressions, bounds = hash_words_and_stems(data, offsets, SEPARATORS, STEMS)
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) + row
                texts = batch.column("text_hash").take(pa.array(owner))
                yield pa.RecordBatch.from_arrays([texts, *[pa.array(e.view(np.int64)) for e in expressions]], ["text_hash", *LEVELS])

    def rate(texts: DataFrame) -> DataFrame:
        own = texts.columns[0]
        hashed = texts.withColumn("text_hash", F.xxhash64("text"))
        # Equal texts have equal means, however many of them there are.
        words = hashed.select("text_hash", "text").mapInArrow(spread, ", ".join(f"{c} long" for c in ["text_hash", *LEVELS]))
        words = words.groupBy("text_hash", *LEVELS).agg(F.count("*").alias("uses"))
        for level in LEVELS:
            words = words.join(weights.select(F.col("word").alias(level), F.col("ratio").alias(f"{level}_ratio")), level, "left")
        ratio = F.coalesce(*[f"{level}_ratio" for level in LEVELS], F.lit(0.0))
        means = words.groupBy("text_hash").agg((F.sum(ratio * F.col("uses")) / F.sum("uses")).alias("mean"))
        return hashed.join(means, "text_hash", "left").select(own, F.coalesce("mean", F.lit(0.0)).alias("evidence"))

    return rate


def _calibrated(rated: DataFrame) -> tuple[float, float]:
    """The evidence that separates the labelled classes with fewest errors, and the slope there."""
    # At most a few ten thousand rows: one per thousandth of a bounded log-likelihood ratio.
    bins = (
        rated.groupBy(F.round("evidence", 3).alias("evidence"))
        .agg(F.count_if(F.col("toxic") == 1).alias("toxic"), F.count_if(F.col("toxic") == 0).alias("ordinary"))
        .orderBy("evidence")
        .toPandas()
    )
    if bins.empty or not bins["evidence"].any():
        return 1.0, 4.0
    missed = bins["toxic"].cumsum().shift(fill_value=0)
    alarms = bins["ordinary"][::-1].cumsum()[::-1]
    errors = missed + alarms
    best = int(errors.to_numpy().argmin())
    evidence = bins["evidence"].to_numpy()
    below = evidence[best - 1] if best else evidence[best] - 0.01
    threshold = max(0.001, (evidence[best] + below) / 2)
    return float(threshold), float(4 / threshold)
