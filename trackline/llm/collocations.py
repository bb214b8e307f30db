"""Phrases that occur more often than their parts suggest, mined through a partitioned suffix tree.

The tree of all word sequences of a language is never built whole. A first pass counts its
prefixes of two words. Prefixes are then dealt to groups within a memory budget; one that is
too large for that is dealt out further by the words after it. A second pass sends every suffix, cut to
the longest phrase and where a rare pair of words ends it, to the group of its prefix. Each group
sorts its suffixes into a subtree of its own, whose leaves hold the counts and give the
totals of all phrases above them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from trackline.llm.counting import combined
from trackline.llm.tables import save
from trackline.llm.word_hashes import hash_words, keys, mix, text_slices
from trackline.sources.tables import read_table

BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
SEPARATORS = b" \t" + BREAKS
LONGEST = 5
# Suffixes a group holds at most on average, and those of one prefix from which it is dealt out further.
GROUP_SUFFIXES, LARGE_PREFIX = 1 << 17, 1 << 14
# Marked prefixes are told to the tasks as bits of their hashes: 16 MB whatever the corpus. Two
# prefixes that share a bit cost some more suffixes, never a count.
MARK_BITS = 27
SLICE_BYTES = 1 << 20


def collocations(docs: DataFrame, least_count: int = 100, top: int = 2000) -> DataFrame:
    """The phrases of two to five words that stand out most in each language.

    Takes ``text`` and ``lang``; other columns are ignored. A null text is empty, a null language
    ``und``. Letters A-Z count as a-z; words end at spaces and tabs, phrases also at line breaks and
    ``.,;:!?``. A phrase needs ``least_count`` occurrences, overlapping ones included. Cut after any
    word into parts with ``l`` and ``r`` occurrences, it scores ``1000 * a * n / (l * r)``, rounded
    down, for ``a`` occurrences among ``n`` words; the lowest-scoring cut counts, the earliest on ties.
    Phrases that only occur within one longer phrase are left out. Returns the first ``top`` of each
    language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``. Equal scores rank by
    ``a`` descending, then by phrase.
    """
    nodes = save(phrase_counts(docs, least_count), "phrase-counts")
    words = nodes.where("depth = 1").groupBy("lang").agg(F.sum("a").alias("n"))
    counts = save(nodes.where(F.col("a") >= least_count).select("lang", "phrase", "depth", "a"), "frequent-phrases")
    scored = _scored(counts, words)
    return _best_per_language(_without_parts(scored, counts), top)


def common_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The collocations of each language in ``documents``."""
    return collocations(read_table(spark, source_dir, "documents"))


def phrase_counts(docs: DataFrame, least_count: int) -> DataFrame:
    """Occurrences ``a`` of all words and of at least all phrases of ``least_count`` or more, per ``lang``."""
    # The line break keeps the last word of a text apart from the first of the next.
    texts = docs.select(
        F.coalesce("lang", F.lit("und")).alias("lang"), F.concat(F.coalesce("text", F.lit("")), F.lit("\n")).alias("text")
    )
    pairs = texts.mapInArrow(_count_pairs, "prefix long, uses long").groupBy("prefix").agg(F.sum("uses").alias("uses"))
    size = Observation()
    frequent = save(pairs.observe(size, F.sum("uses").alias("suffixes")).where(F.col("uses") >= least_count), "frequent-prefixes")
    marks = docs.sparkSession.sparkContext.broadcast((_marks(frequent), _marks(frequent.where(F.col("uses") >= LARGE_PREFIX))))
    groups = 1 + (size.get["suffixes"] or 0) // GROUP_SUFFIXES
    suffixes = texts.mapInArrow(_suffixes(marks, groups), "lang string, part long, split boolean, suffix string, uses long")
    subtrees = suffixes.groupBy("lang", "part").applyInArrow(
        _subtree(least_count), "lang string, phrase string, depth int, a long"
    )
    # Words, and phrases whose prefix was dealt out further, have a share in several groups.
    return subtrees.groupBy("lang", "phrase", "depth").agg(F.sum("a").alias("a"))


def _marks(prefixes: DataFrame) -> np.ndarray:
    """A bit for each prefix at the last ``MARK_BITS`` bits of its hash, as bytes."""
    place = F.col("prefix").bitwiseAND(F.lit((1 << MARK_BITS) - 1)) + 1
    maps = prefixes.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    out = np.zeros((1 << MARK_BITS >> 15, 1 << 12), np.uint8)
    for row in maps.toLocalIterator():
        out[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return out.ravel()


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64((1 << MARK_BITS) - 1)
    return (marks[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For the texts of each language: bytes, offsets, word hashes, prefix hashes, and whether a word continues a phrase.

    The prefix at a word is it and the next one; its hash depends on the language.
    """
    for lang in pc.unique(batch.column("lang")).to_pylist():
        texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
        seed = np.uint64(zlib.crc32(lang.encode()))
        for _, data, offsets in text_slices(texts, SLICE_BYTES):
            words, _ = hash_words(data, offsets, SEPARATORS)
            if not len(words):
                continue
            inside = _IS_WORD[data]
            starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
            piece = np.cumsum(_IS_BREAK[data], dtype=np.int32)[starts]
            joined = np.append(piece[1:] == piece[:-1], False)
            with np.errstate(over="ignore"):
                prefixes = mix(words * _PLACES[0] + np.append(words[1:], np.uint64(0)) * _PLACES[1] + seed)
            yield lang, data, starts, words, prefixes, joined


_IS_WORD = np.ones(256, bool)
_IS_WORD[list(SEPARATORS)] = False
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(BREAKS)] = True
_PLACES = keys(LONGEST, 41)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each prefix of two words occurs."""

    def parts():
        for batch in batches:
            for *_, prefixes, joined in _by_language(batch):
                found = prefixes[joined]
                yield found, np.ones(len(found), np.int64), pa.table({"prefix": found.view(np.int64)})

    return combined(parts())


def _suffixes(marks, groups: int):
    """Every suffix up to the first rare prefix, ``LONGEST`` words at most, with the group it belongs to."""

    def parts(batches: Iterator[pa.RecordBatch]):
        frequent, large = marks.value
        for batch in batches:
            for lang, data, starts, words, prefixes, joined in _by_language(batch):
                n = len(words)
                goes_on = np.append(joined & _marked(frequent, prefixes), np.zeros(LONGEST, bool))
                following = np.append(words, np.zeros(LONGEST, np.uint64))
                still, length = np.ones(n, bool), np.ones(n, np.int64)
                with np.errstate(over="ignore"):
                    suffix = words * _PLACES[0] + np.uint64(zlib.crc32(lang.encode()))
                    for k in range(1, LONGEST):
                        still &= goes_on[k - 1 : k - 1 + n]
                        length += still
                        suffix += np.where(still, following[k : k + n] * _PLACES[k], np.uint64(0))
                    suffix = mix(suffix + length.astype(np.uint64))
                distinct, at, uses = np.unique(suffix, return_index=True, return_counts=True)
                split = (length[at] > 1) & _marked(large, prefixes[at])
                dealt_by = np.where(split | (length[at] == 1), distinct, prefixes[at])
                columns = {
                    "lang": pa.array([lang]).take(pa.array(np.zeros(len(at), np.int8))),
                    "part": (mix(dealt_by) % np.uint64(groups)).astype(np.int64),
                    "split": split,
                    "suffix": _phrases(data, starts, at, length[at]),
                }
                yield distinct, uses, pa.table(columns)

    return lambda batches: combined(parts(batches))


def _phrases(data: np.ndarray, starts: np.ndarray, first: np.ndarray, length: np.ndarray) -> pa.Array:
    """The texts of runs of words: lower case, one space between words."""
    inside = _IS_WORD[data]
    # Of each run of separators only the first byte stays, as a space.
    kept = inside | np.concatenate([[False], inside[:-1]])
    clean = np.where(inside, _LOWER[data], np.uint8(0x20))[kept]
    place = (np.cumsum(kept) - 1)[starts]
    place = np.append(place, len(clean))
    begins, sizes = place[first], place[first + length] - place[first] - 1
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    gathered = clean[np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], sizes)]
    return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(gathered))


def _subtree(least_count: int):
    """Sort a group's suffixes, then read the total of every phrase from the leaves below it."""

    def build(suffixes: pa.Table) -> pa.Table:
        words = pc.split_pattern(suffixes["suffix"].combine_chunks(), " ")
        spelled = words.flatten().dictionary_encode()
        lengths = np.diff(words.offsets.to_numpy())
        branch = np.full((len(lengths), LONGEST), -1, np.int32)
        branch[np.arange(LONGEST) < lengths[:, None]] = spelled.indices.to_numpy()
        order = np.lexsort(branch.T[::-1])
        branch, lengths = branch[order], lengths[order]
        uses = suffixes["uses"].to_numpy()[order]
        split = suffixes["split"].to_numpy()[order]
        found, differs = [], np.zeros(len(order), bool)
        differs[0] = True
        for depth in range(1, LONGEST + 1):
            differs[1:] |= branch[1:, depth - 1] != branch[:-1, depth - 1]
            starts = np.flatnonzero(differs)
            totals = np.add.reduceat(uses, starts)
            # Totals of whole subtrees are final; only words and split prefixes go on in other groups.
            chosen = (lengths[starts] >= depth) & ((depth == 1) | split[starts] | (totals >= least_count))
            at = starts[chosen]
            parts = [spelled.dictionary.take(pa.array(branch[at, k])) for k in range(depth)]
            found.append((pc.binary_join_element_wise(*parts, " "), np.full(len(at), depth, np.int32), totals[chosen]))
        phrases = pa.concat_arrays([f[0] for f in found])
        lang = suffixes["lang"].combine_chunks()[:1].take(pa.array(np.zeros(len(phrases), np.int8)))
        depths, totals = (np.concatenate([f[k] for f in found]) for k in (1, 2))
        return pa.table({"lang": lang, "phrase": phrases, "depth": depths, "a": totals})

    return build


def _scored(counts: DataFrame, words: DataFrame) -> DataFrame:
    """Each phrase with its lowest-scoring cut."""
    cuts = counts.where("depth > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("depth") - 1)))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("rest", F.expr("substring_index(phrase, ' ', k - depth)"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r"))
    rated = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(F.broadcast(words), "lang")
    # Products of two longs: exact as decimals of 38 digits.
    score = F.expr("(cast(1000 * a as decimal(19)) * cast(n as decimal(19))) div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return rated.groupBy("lang", "phrase", "depth", "a", "n").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _without_parts(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Leave out phrases that a longer one holds each time they occur."""
    inner = F.explode(
        F.filter(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.col("depth") - 1),
                    lambda start: F.transform(
                        F.sequence(F.lit(2), F.col("depth")),
                        lambda size: F.when(
                            (size < F.col("depth")) & (start + size <= F.col("depth") + 1),
                            F.array_join(F.slice(F.split("phrase", " "), start, size), " "),
                        ),
                    ),
                )
            ),
            lambda part: part.isNotNull(),
        )
    )
    parts = counts.where("depth > 2").select("lang", inner.alias("phrase"), "a").distinct()
    return scored.join(parts, ["lang", "phrase", "a"], "left_anti")


def _best_per_language(scored: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
