"""Deduplication and ranking: the surviving row of each key is chosen explicitly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackline.session import checkpoint_root


def distinct_labels(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """Distinct non-null values of one column."""
    return df.select(F.col(col).alias(alias or col)).where(F.col(alias or col).isNotNull()).distinct()


def keep_top(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Per key, keep the whole first row in ``order``.

    ``order`` must be total within a key (end it with a unique column) so the survivor
    never depends on partitioning. Spark plans ``row_number() == 1`` with a partial
    per-partition top-1 before the shuffle, so duplicates are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def keep_first(df: DataFrame, keys: Sequence[str], order_col: str = "row_id") -> DataFrame:
    """Per key, keep the row that comes first in file order."""
    return keep_top(df, keys, [F.col(order_col).asc()])


def keep_last(df: DataFrame, keys: Sequence[str], order_col: str = "row_id") -> DataFrame:
    """Per key, keep the row that comes last in file order (the latest revision)."""
    return keep_top(df, keys, [F.col(order_col).desc()])


def keep_most_complete(
    df: DataFrame, keys: Sequence[str], completeness_cols: Sequence[str], order_col: str = "row_id"
) -> DataFrame:
    """Per key, keep the row with the fewest nulls in ``completeness_cols``; ties go to file order."""
    missing = F.lit(0)
    for c in completeness_cols:
        missing = missing + F.col(c).isNull().cast("int")
    return keep_top(df, keys, [missing.asc(), F.col(order_col).asc()])


def rank_by_range(df: DataFrame, order: Sequence[str], col: str = "rank") -> DataFrame:
    """1-based rank of each row in ascending ``order`` (total within the data), computed in parallel."""
    return _placed(df, order, col).drop("_first", "_last")


def _placed(df: DataFrame, order: Sequence[str], col: str) -> DataFrame:
    """Each row with its rank and the ranks of its partition's ``_first`` and ``_last`` row.

    Rows are range-partitioned on ``order``, sorted and materialised in the checkpoint folder with their
    place, so each partition holds one contiguous range in order. Rows per partition are counted (one row
    per partition) and a running offset is taken over that small table. Whole rows are shuffled once.
    """
    checkpoint_root(df.sparkSession)
    # The id holds the partition in its upper bits and the place inside it in the lower 33.
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = ranged.withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", 33)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    last = F.sum("_n").over(Window.orderBy("_part"))
    offsets = counts.select("_part", (last - F.col("_n") + 1).alias("_first"), last.alias("_last"))
    place = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    ranked = placed.join(F.broadcast(offsets), part == F.col("_part"))
    return ranked.withColumn(col, F.col("_first") + place).drop("_part", "_place")


def whole_chunks(df: DataFrame, order: Sequence[str], size: int, col: str = "chunk_no") -> DataFrame:
    """Rows in chunks of ``size`` by ascending ``order``, each chunk in one piece inside one partition.

    Only the rows of chunks that lie across two partitions are moved.
    """
    ranked = _placed(df, order, "_rank").withColumn(col, F.ceil(F.col("_rank") / size).cast("bigint"))
    inside = ((F.col(col) - 1) * size + 1 >= F.col("_first")) & (F.col(col) * size <= F.col("_last"))
    across = ranked.where(~inside).repartition(col).sortWithinPartitions("_rank")
    return ranked.where(inside).unionByName(across).drop("_rank", "_first", "_last")


def assign_batches(df: DataFrame, order: Sequence[str], size: int, col: str = "batch_no") -> DataFrame:
    """Number rows in ascending ``order`` and cut them into consecutive batches of ``size`` from 1."""
    ranked = rank_by_range(df, order, "_rank")
    return ranked.withColumn(col, F.floor((F.col("_rank") - 1) / size).cast("bigint") + 1).drop("_rank")


def dense_rank_unique(df: DataFrame, order_col: str, col: str = "rank", block_size: int = 1 << 20) -> DataFrame:
    """1-based rank of each row by a unique integer column, without a one-partition window.

    Rows are grouped into value blocks of ``block_size`` consecutive ``order_col`` values,
    so no block holds more than ``block_size`` rows. Rows per block are counted from the
    order column alone (a narrow read with partial aggregation, one row per block), a
    running offset is taken over that small table, and each row's rank is its block's
    offset plus its rank inside the block.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order_col) / block_size))
    counts = blocked.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_block",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    local = F.row_number().over(Window.partitionBy("_block").orderBy(order_col))
    ranked = blocked.withColumn("_local", local).join(offsets, "_block")
    return ranked.withColumn(col, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_block", "_offset", "_local"
    )


# Blocks of ids up to which their chunks are sent to every task instead of shuffling the rows.
MAX_SENT_BLOCKS = 4_000_000


def chunk_by_order(df: DataFrame, order_col: str, size: int, col: str = "chunk_no") -> DataFrame:
    """Chunk number ``floor((rank - 1) / size) + 1`` of each row, rank by ascending unique ``order_col``.

    Only the ids are shuffled. They give for each block of ``size`` consecutive values its last chunk and the
    ids at which chunks start, from which every row finds its chunk where it stands.
    """
    checkpoint_root(df.sparkSession)
    block = F.floor(F.col(order_col) / size)
    ranked = dense_rank_unique(df.select(order_col), order_col, "_rank")
    starts = F.collect_list(F.when((F.col("_rank") - 1) % size == 0, F.col(order_col)))
    last = F.floor((F.max("_rank") - 1) / size).cast("bigint") + 1
    blocks = ranked.groupBy(block.alias("_block")).agg(last.alias("_last"), starts.alias("_starts")).checkpoint()
    if blocks.count() <= MAX_SENT_BLOCKS:
        blocks = F.broadcast(blocks)
    later = F.size(F.filter("_starts", lambda start: start > F.col(order_col)))
    numbered = df.withColumn("_block", block).join(blocks, "_block")
    return numbered.withColumn(col, F.col("_last") - later).drop("_block", "_last", "_starts")
