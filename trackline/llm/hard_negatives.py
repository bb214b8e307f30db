"""Hard negatives for contrastive training, by a secondary-sort shuffle of scored pairs.

Each anchor meets all rows in blocks of a grid; a block keeps only the pairs that can reach the
result. The pairs are dealt by anchor and sorted within partitions by anchor, descending score
and id, so that one pass over each partition opens a window at every positive and gives it the
negatives that follow. No anchor's pairs are ever held together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackline.llm.tables import save
from trackline.sources.tables import read_table

# Rows and anchors that meet in one task: a few dozen MB of vectors and scores.
ROW_BLOCK, ANCHOR_BLOCK, SCORE_CELLS = 1 << 13, 1 << 15, 1 << 21
POSITIVES, NEGATIVES = 5, 5
# A negative scores at least this many percent of its positive.
LEAST_PERCENT = 80

_PAIR = pa.schema([("anchor_id", pa.int64()), ("score", pa.int64()), ("is_negative", pa.bool_()), ("id", pa.int64())])


def hard_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256) -> DataFrame:
    """The nearest rows of other labels that score close to, but not above, each anchor's positives.

    ``vectors`` has a unique ``vec_id``, ``label`` and ``embedding``; other columns are ignored, as
    are rows with a null id, label or vector or a null or non-finite component. Components become
    ``floor(scale * x)``, so scores are exact inner products of integers, the same on every run (they
    must fit a long). A shorter vector counts as padded with zeros. An anchor's positives are
    its ``POSITIVES`` best rows of the same label; each is given its ``NEGATIVES`` best rows of other
    labels with a score from ``LEAST_PERCENT`` percent of the positive's up to it. Ties go to the
    smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``; anchors without a positive or negative have no row.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(usable, F.lit(False))).select(
        F.col("vec_id").cast("long").alias("id"),
        "label",
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    rows = save(rows, "vectors")
    anchors = save(rows.where("is_anchor").drop("is_anchor"), "anchors")
    n_rows, n_anchors = rows.count(), anchors.count()
    grid = max(1, -(-n_rows // ROW_BLOCK)), max(1, -(-n_anchors // ANCHOR_BLOCK))
    rows = rows.drop("is_anchor")

    best = _in_grid(rows, anchors.withColumn("positive_scores", F.lit(None).cast("array<long>")), grid, _best_positives)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    positives = save(best.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= POSITIVES).drop("_place"), "positives")

    scores = positives.groupBy("anchor_id").agg(F.collect_list("score").alias("positive_scores"))
    opened = anchors.join(scores, anchors["id"] == scores["anchor_id"]).drop("anchor_id")
    negatives = _in_grid(rows, opened, grid, _negatives_in_reach)
    # The key (anchor, descending score, positives first, id) makes each partition one ordered stream.
    stream = positives.unionByName(negatives).repartition("anchor_id")
    ordered = stream.sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "id")
    return ordered.mapInArrow(
        _emit_windows,
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
    )


def mined_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives in ``embeddings`` for every hundredth id, a seventh of the labels moved on by one."""
    vectors = read_table(spark, source_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.select("vec_id", label.alias("label"), "embedding"), F.col("vec_id") % 100 == 0)


def _in_grid(rows: DataFrame, anchors: DataFrame, grid: tuple[int, int], compare) -> DataFrame:
    """Bring every block of rows together with every block of anchors, and ``compare`` them there."""
    row_blocks, anchor_blocks = grid

    def cells(table: DataFrame, own: str, blocks: int, other: str, other_blocks: int) -> DataFrame:
        dealt = table.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)).cast("array<long>")))

    left = cells(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy("row_block", "anchor_block")
    right = cells(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy("row_block", "anchor_block")
    return left.cogroup(right).applyInArrow(_comparing(compare), "anchor_id long, score long, is_negative boolean, id long")


def _comparing(compare):
    def block(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            width = max(_longest(rows), _longest(anchors))
            matrix, own = _matrix(rows, width), _matrix(anchors, width)
            anchor_ids, anchor_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
            windows = anchors["positive_scores"].to_pylist()
            step = max(1, SCORE_CELLS // len(ids))
            for at in range(0, len(anchor_ids), step):
                for i, scores in enumerate(_products(own[at : at + step], matrix), at):
                    alike = labels == anchor_labels[i]
                    for k, negative in compare(ids, scores, alike, anchor_ids[i], windows[i]):
                        found.append((anchor_ids[i], scores[k], negative, ids[k]))
        columns = zip(*found, strict=True) if found else [[]] * 4
        return pa.table([pa.array(list(c), f.type) for c, f in zip(columns, _PAIR, strict=True)], schema=_PAIR)

    return block


def _longest(table: pa.Table) -> int:
    return pc.max(pc.list_value_length(table["vector"])).as_py() or 0


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    vectors = table["vector"].combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products; through floating point, which is faster, where it holds all of them exactly."""
    largest = [float(np.abs(m).max(initial=0)) for m in (anchors, rows)]
    if largest[0] * largest[1] * max(1, rows.shape[1]) < 2**53:
        return (anchors.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return anchors @ rows.T


def _first(ids: np.ndarray, scores: np.ndarray, chosen: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` of the ``chosen`` places by descending score, then id."""
    if len(chosen) > count:
        values = scores[chosen]
        chosen = chosen[values >= np.partition(values, len(values) - count)[len(values) - count]]
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))[:count]]


def _best_positives(ids, scores, alike, anchor_id, _) -> list[tuple[int, bool]]:
    return [(k, False) for k in _first(ids, scores, np.flatnonzero(alike & (ids != anchor_id)), POSITIVES)]


def _negatives_in_reach(ids, scores, alike, _, positive_scores) -> list[tuple[int, bool]]:
    """For each of the anchor's positives, the block's best negatives in its window."""
    reached: set[int] = set()
    for top in set(positive_scores):
        if top >= 0:
            least = -(-top * LEAST_PERCENT // 100)
            inside = np.flatnonzero(~alike & (scores <= top) & (scores >= least))
            reached.update(_first(ids, scores, inside, NEGATIVES).tolist())
    return [(k, True) for k in reached]


def _emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read ordered pairs once; each positive takes the negatives after it until its window is full or left."""
    anchor, windows = None, []
    for batch in batches:
        out = []
        for anchor_id, score, is_negative, other in zip(*(batch.column(c).to_pylist() for c in _PAIR.names), strict=True):
            if anchor_id != anchor:
                anchor, windows = anchor_id, []
            if not is_negative:
                windows.append([other, score, 0])
                continue
            windows = [w for w in windows if w[2] < NEGATIVES and LEAST_PERCENT * w[1] <= 100 * score]
            for window in windows:
                window[2] += 1
                out.append((anchor_id, window[0], window[2], other, window[1], score))
        columns = list(zip(*out, strict=True)) or [[]] * 6
        types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)
