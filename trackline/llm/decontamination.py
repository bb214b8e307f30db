"""Benchmark passages in documents, found by SimHash over item-sized windows.

Documents are cut into overlapping windows whose sizes follow those of the benchmark items,
and those of the longest runs of words that stay whole in every passage similar enough.
The 64-bit SimHash of a window's words is looked up among the fingerprints of the items'
windows: of four 16-bit blocks, one at least is equal whenever two fingerprints differ in
``RADIUS`` = 3 bits or fewer, so no fingerprint within the radius is missed. Where a window
meets an item, the passage around it is compared with the whole item on weighted runs of
five words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm.tables import read_texts, texts_of
from trackline.llm.word_hashes import hash_words, text_slices, window_hashes
from trackline.sources.tables import read_table

RADIUS = 3
SHINGLE_WORDS = 5
# Window sizes in words. An item uses the largest that fits into it at every alignment, and the
# largest that fits into what changes leave of it.
SIZES = (4, 8, 16, 32, 64)
# Items looked up in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000
# Pairs of fingerprints compared at once, which bounds a task's memory.
PAIRS_AT_ONCE = 1 << 21


def contaminated(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Benchmark items that documents contain, whole or nearly so.

    Takes ``doc_id`` and ``text`` of ``docs``, ``item_id`` and ``text`` of ``benchmark``; other
    columns are ignored. Words are runs of anything but white space, with A-Z as a-z. Returns
    one row per document and item found: ``doc_id``, ``item_id`` and the best ``similarity``:
    the weighted Jaccard similarity of the item's and a passage's runs of five words, where
    runs that repeat weigh more. Null and empty texts match nothing; items under five words
    are too common inside other texts, so they match only documents that consist of them.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    items = items.withColumn("slot", F.pmod(F.xxhash64("item_id"), F.ceil(F.lit(max(1, items.count()) / ITEMS_PER_PASS))))
    found = None
    for slot in range(-(-max(1, items.count()) // ITEMS_PER_PASS)):
        part = items.where(F.col("slot") == slot).select("item_id", "text").orderBy("item_id").toPandas()
        index = ItemIndex(part["item_id"].tolist(), part["text"].tolist(), min_similarity)
        rows = texts_of(docs).mapInArrow(_searcher(index, min_similarity), "doc_id long, item_id long, similarity double")
        found = rows if found is None else found.unionByName(rows)
    return found.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items of ``benchmark`` that occur in ``documents``, with the documents' ids."""
    return contaminated(read_texts(spark, source_dir), read_table(spark, source_dir, "benchmark"))


def stride(size: int) -> int:
    return max(1, size // 4)


def fitting_size(n_words: int) -> int:
    """The largest window that lies within every run of ``n_words`` words, however it is aligned."""
    return max((s for s in SIZES if s + stride(s) - 1 <= n_words), default=1)


def untouched_words(n_words: int, min_similarity: float) -> int:
    """Words in a row that a passage shares at least with an item of ``n_words`` it is similar to.

    A changed word inside the item costs ``SHINGLE_WORDS`` runs and parts the others in two;
    near an end it costs fewer and parts nothing.
    """
    runs = n_words - SHINGLE_WORDS + 1
    if runs < 1:
        return n_words
    lost = int(runs * (1 - min_similarity) / (1 + min_similarity) + 1e-9)
    return -(-(runs - lost) // (lost // SHINGLE_WORDS + 1)) + SHINGLE_WORDS - 1


def fingerprints(words: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` words from each start: bit by bit, the majority of their hashes."""
    step = stride(size)
    if len(starts) == 0:
        return np.empty(0, np.uint64)
    # Bits are summed over runs of `step` words first; a window is a few of those.
    whole = len(words) // step * step
    bits = np.unpackbits(words[:whole].view(np.uint8).reshape(-1, step, 8), axis=2)
    sums = bits.sum(axis=1, dtype=np.int16)
    total = sum(sums[starts // step + k] for k in range(size // step))
    return np.packbits(2 * total > size, axis=1).view(np.uint64).ravel()


def all_fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every run of ``size`` words."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)
    sums = np.concatenate([np.zeros((1, 64), np.int32), bits.cumsum(axis=0, dtype=np.int32)])
    return np.packbits(2 * (sums[size:] - sums[:-size]) > size, axis=1).view(np.uint64).ravel()


class ItemIndex:
    """Fingerprints of the benchmark items' windows in four tables, and the items' word runs."""

    def __init__(self, ids: list[int], texts: list[str], min_similarity: float):
        self.ids, self.items, prints, owners, places, sizes = [], [], [], [], [], []
        for number, text in zip(ids, texts, strict=True):
            data = np.frombuffer(text.encode(), np.uint8)
            words, _ = hash_words(data, np.array([0, len(data)]))
            if not len(words):
                continue
            for size in {fitting_size(len(words)), fitting_size(untouched_words(len(words), min_similarity))}:
                # Every alignment of the item with the documents' windows is covered by its own start.
                prints.append(all_fingerprints(words, size))
                owners.append(np.full(len(prints[-1]), len(self.items), np.int32))
                places.append(np.arange(len(prints[-1]), dtype=np.int32))
                sizes.append(np.full(len(prints[-1]), size, np.int32))
            self.ids.append(number)
            self.items.append(words)
        self.prints = np.concatenate([np.empty(0, np.uint64), *prints])
        self.owners, self.places, sizes = (np.concatenate([np.empty(0, np.int32), *c]) for c in (owners, places, sizes))
        self.tables, self.sizes = {}, np.unique(sizes).tolist()
        for size in self.sizes:
            own = np.flatnonzero(sizes == size).astype(np.int32)
            for block in range(RADIUS + 1):
                value = self._block(self.prints[own], block)
                order = np.argsort(value, kind="stable")
                first = np.searchsorted(value[order], np.arange((1 << 16) + 1))
                self.tables[size, block] = own[order], first
        self.shingles = [_weighted_runs(words) for words in self.items]

    @staticmethod
    def _block(prints: np.ndarray, block: int) -> np.ndarray:
        return (prints >> np.uint64(16 * block) & np.uint64(0xFFFF)).astype(np.int64)

    def near(self, prints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a given fingerprint and an indexed one within the radius."""
        mine, theirs = [], []
        for block in range(RADIUS + 1):
            entries, first = self.tables[size, block]
            value = self._block(prints, block)
            counts = first[value + 1] - first[value]
            ends = np.cumsum(counts)
            cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, PAIRS_AT_ONCE), side="right")
            for low, high in pairwise([*cuts.tolist(), len(prints)]):
                part = counts[low:high]
                who = np.repeat(np.arange(low, high), part)
                within = np.arange(len(who)) - np.repeat(np.cumsum(part) - part, part)
                entry = entries[first[value[who]] + within]
                close = np.bitwise_count(prints[who] ^ self.prints[entry]) <= RADIUS
                mine.append(who[close])
                theirs.append(entry[close])
        if not mine:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate(mine), np.concatenate(theirs)


def _weighted_runs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    runs, _ = window_hashes(words, np.array([0, len(words)]), SHINGLE_WORDS)
    return np.unique(runs, return_counts=True)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags of runs."""
    _, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = np.minimum(a[1][at_a], b[1][at_b]).sum()
    return float(common / (a[1].sum() + b[1].sum() - common))


def _searcher(index: ItemIndex, min_similarity: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            found = []
            for row, data, offsets in text_slices(batch.column("text")):
                words, bounds = hash_words(data, offsets)
                candidates = set()
                for size in index.sizes:
                    step = stride(size)
                    starts = np.arange(0, len(words) - size + 1, step)
                    mine, theirs = index.near(fingerprints(words, starts, size), size)
                    begins = starts[mine] - index.places[theirs]
                    candidates |= set(zip(begins.tolist(), index.owners[theirs].tolist(), starts[mine].tolist(), strict=True))
                found += [
                    (ids[row + document], index.ids[item], score)
                    for document, item, score in _verified(words, bounds, candidates, index)
                    if score >= min_similarity
                ]
            if found:
                columns = list(zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                    ["doc_id", "item_id", "similarity"],
                )

    return search


def _verified(words: np.ndarray, bounds: np.ndarray, candidates: set, index: ItemIndex) -> Iterator[tuple[int, int, float]]:
    """Similarity of each item to the passage of its length where a window met it."""
    seen = set()
    for begin, item, met in candidates:
        document = int(np.searchsorted(bounds, met, side="right")) - 1
        low, high = bounds[document], bounds[document + 1]
        begin, length = max(begin, low), len(index.items[item])
        if length < SHINGLE_WORDS and high - low != length:
            continue
        if (begin, item) in seen:
            continue
        seen.add((begin, item))
        passage = words[begin : min(begin + length, high)]
        if len(passage):
            yield document, item, similarity(_weighted_runs(passage), index.shingles[item])
