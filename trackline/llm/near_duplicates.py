"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct runs of five words. Documents with equal sets are one
class. The smallest document of each class then descends ``TREES`` independent trees: at
each node it follows the branch named by one of its min-hashes, which two documents share
with the probability of their Jaccard similarity. Nodes with few classes are compared
exhaustively on the full sets; larger nodes branch further, and those still large at the
last level are compared block by block. Linked classes form components.

With ten trees a pair at similarity 0.8 is missed with probability below 1e-4, at 0.85
below 1e-5, at 0.95 below 1e-9.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm.blocks import pair_blocks
from trackline.llm.tables import read_texts, save, sent_if_small, texts_of
from trackline.llm.word_hashes import hash_words, keys, mix, text_slices, window_hashes
from trackline.operators.graph import connected_components

SHINGLE_WORDS = 5
TREES = 10
EXTRA_HASHES = 12
LEVELS = 3
# The most classes compared at once in a block; one with many shingles counts for several.
NODE_LIMIT = 1000
SHINGLES_PER_UNIT = 2000

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, minhashes array<long>"


def document_components(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Component of every document under the links of at least ``percent`` % Jaccard similarity.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (the id is its component's).

    A text of one to four words is one shingle. Empty, blank and null texts have no shingles
    and link with nothing. Rows that share an id count as one document. A row without an id
    is its own component (null) and is kept.
    """
    texts = texts_of(docs)
    sets = save(texts.mapInArrow(_signatures, _SIGNATURE_SCHEMA), "shingle-sets")
    classes = save(
        sets.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy("set_a", "set_b")
        .agg(
            F.min("doc_id").alias("representative"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("minhashes").alias("minhashes"),
        ),
        "shingle-classes",
    )
    groups = save(_comparison_groups(classes), "comparison-groups")
    links = save(
        texts.join(sent_if_small(groups), F.col("representative") == F.col("doc_id"))
        .select("node", "block_a", "block_b", "doc_id", "text")
        .groupBy("node", "block_a", "block_b")
        .applyInArrow(_linker(percent), "src long, dst long"),
        "near-duplicate-links",
    )
    components = connected_components(links)
    placed = classes.join(components, F.col("representative") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "representative").alias("component")
    )
    judged = sets.drop("minhashes").join(placed, ["set_a", "set_b"], "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return judged.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"),
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate component of every document in ``documents``, linking from 85 % similarity."""
    return document_components(read_texts(spark, source_dir), percent=85)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    multipliers = keys(2 * TREES + EXTRA_HASHES, 53)
    for batch in batches:
        ids = batch.column("doc_id")
        for row, data, offsets in text_slices(batch.column("text")):
            shingles, bounds = window_hashes(*hash_words(data, offsets), SHINGLE_WORDS)
            n = len(offsets) - 1
            counts, sums = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
            with np.errstate(over="ignore"):
                for i in np.flatnonzero(np.diff(bounds)):
                    own = np.unique(shingles[bounds[i] : bounds[i + 1]])
                    counts[i] = len(own)
                    sums[0, i] = own.sum()
                    sums[1, i] = mix(own).sum()
                minima = np.zeros((n, len(multipliers)), np.uint64)
                filled = np.flatnonzero(np.diff(bounds))
                if len(filled):
                    for k, multiplier in enumerate(multipliers):
                        minima[filled, k] = np.minimum.reduceat(shingles * multiplier, bounds[filled])
            per_row = pa.array(np.arange(0, minima.size + 1, minima.shape[1], dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    ids.slice(row, n),
                    pa.array(counts),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.ListArray.from_arrays(per_row, pa.array(minima.view(np.int64).ravel())),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "minhashes"],
            )


def _comparison_groups(classes: DataFrame) -> DataFrame:
    """Classes to compare with each other: ``representative`` by ``node``, ``block_a``, ``block_b``.

    Trees often gather the same classes; such nodes are named by their members and kept once.
    """
    minhash = lambda at: F.element_at("minhashes", at)
    starts = [
        F.xxhash64(F.lit(tree), minhash(F.lit(2 * tree + 1)), minhash(F.lit(2 * tree + 2))) for tree in range(TREES)
    ]
    units = F.greatest(F.lit(1.0), F.col("n_shingles") / SHINGLES_PER_UNIT).alias("units")
    # Only ids descend the trees; the few that must branch further fetch their min-hashes again.
    members = classes.select("representative", units, F.explode(F.array(*starts)).alias("node"))
    finished = []
    for level in range(LEVELS + 1):
        sizes = save(
            members.groupBy("node")
            .agg(F.sum("units").alias("size"), F.bit_xor(F.xxhash64("representative")).alias("same"), F.count("*").alias("n"))
            .where("n > 1")
            .drop("n"),
            "node-sizes",
        )
        placed = members.join(sizes, "node")
        last = level == LEVELS or sizes.where(F.col("size") > NODE_LIMIT).isEmpty()
        done = placed if last else placed.where(F.col("size") <= NODE_LIMIT)
        finished.append(done.select(F.col("same").alias("node"), "size", "representative"))
        if last:
            break
        branches = [
            F.xxhash64("node", F.lit(way), minhash(2 * TREES + 1 + F.pmod(F.xxhash64("node", F.lit(way)), F.lit(EXTRA_HASHES)).cast("int")))
            for way in range(2)
        ]
        large = placed.where(F.col("size") > NODE_LIMIT).join(classes.select("representative", "minhashes"), "representative")
        members = save(large.select("representative", "units", F.explode(F.array(*branches)).alias("node")), "branches")
    together = finished[0]
    for more in finished[1:]:
        together = together.unionByName(more)
    return pair_blocks(together.distinct(), "node", "representative", F.col("size"), NODE_LIMIT)


def _linker(percent: int):
    def link(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        labels = ids[similar_components(_shingle_sets(group.column("text")), percent)] if len(ids) > 1 else ids
        tied = labels != ids
        return pa.table({"src": ids[tied], "dst": labels[tied]})

    return link


def _shingle_sets(texts: pa.ChunkedArray) -> list[np.ndarray]:
    sets = []
    for _, data, offsets in text_slices(texts):
        shingles, bounds = window_hashes(*hash_words(data, offsets), SHINGLE_WORDS)
        sets += [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    return sets


def similar_components(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Index of the first set of each set's component, comparing all pairs exactly."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    elements, owners = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    _, element, frequency = np.unique(elements, return_inverse=True, return_counts=True)
    shared = frequency > 1
    number = np.cumsum(shared) - 1
    of_shared = shared[element]
    element, owners = number[element[of_shared]], owners[of_shared]
    order = np.argsort(element, kind="stable")
    element, owners = element[order], owners[order]
    common = np.zeros((n, n), np.float64)
    step = max(256, (1 << 22) // n)
    for low in range(0, int(shared.sum()), step):
        a, b = np.searchsorted(element, [low, low + step])
        holds = np.zeros((step, n), np.float32)
        holds[element[a:b] - low, owners[a:b]] = 1
        common += holds.T @ holds
    union = sizes[:, None] + sizes[None, :] - common
    linked = (100 * common >= percent * union) & (common > 0)
    np.fill_diagonal(linked, True)
    labels = np.arange(n)
    while True:
        smaller = np.where(linked, labels[None, :], n).min(axis=1)
        if (smaller == labels).all():
            return labels
        labels = smaller
