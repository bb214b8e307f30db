"""Keeping target tables up to date by sending only the rows that differ.

A target table is the sum of its loads: each record adds a row or, where ``row_change`` is -1,
takes one away. A load counts as a whole or not at all, so a table is never half changed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackline.sources.chunked import TargetFolder, append_in_chunks, loaded_chunks
from trackline.sources.files import read_or_empty, write_parquet
from trackline.sources.sinks import prepare_for_load

CHANGE = "row_change"


# Differing rows up to which their digests are sent to every task instead of shuffling the tables.
MAX_SENT_DIGESTS = 4_000_000


def row_digest(df: DataFrame) -> Column:
    """128 bits, equal for rows that are equal in all columns, null being a value and doubles counting to 12 digits."""
    fields = [f for f in df.schema.fields if f.name != CHANGE]
    parts = [_rounded(F.col(f.name)) if isinstance(f.dataType, T.DoubleType) else F.col(f.name) for f in fields]
    # The hash passes over nulls, so their places are hashed too.
    nulls = F.concat(*[F.when(F.col(f.name).isNull(), "1").otherwise("0") for f in fields])
    return F.struct(*[F.xxhash64(F.lit(seed), nulls, *parts).alias(f"h{seed}") for seed in (1, 2)])


def _rounded(value: Column) -> Column:
    """A double to 40 of its 53 binary digits: what adding and taking away a multiple of it leaves."""
    large = value * float(2**13 + 1)
    short = large - (large - value)
    return F.when(F.abs(value) < 1e300, short).otherwise(value) + F.lit(0.0)


def held_changes(spark: SparkSession, target: TargetFolder, table: str, schema: T.StructType) -> DataFrame:
    """All records that a target table was sent, with ``row_change``; a table never loaded has none."""
    fields = T.StructType([*schema.fields, T.StructField(CHANGE, T.IntegerType())])
    chunks = read_or_empty(spark, lambda: loaded_chunks(spark, target, table), T.StructType([T.StructField("records", T.StringType())]))
    rows = chunks.select(F.inline(F.from_json("records", T.ArrayType(fields))))
    return rows.withColumn(CHANGE, F.coalesce(CHANGE, F.lit(1)))


def differences(held: DataFrame, wanted: DataFrame, work_path: str) -> DataFrame:
    """The rows to add (``row_change`` 1) and to take away (-1), repeated rows as often as they are needed.

    Only digests are shuffled to find what differs, and kept in ``work_path``; whole rows follow for those alone.
    """
    goal = wanted.withColumn(CHANGE, F.lit(1))
    sides = held.withColumn("_step", -F.col(CHANGE)).unionByName(goal.withColumn("_step", F.lit(1)))
    marked = sides.drop(CHANGE).withColumn("_row", row_digest(wanted))
    steps = marked.groupBy("_row").agg(F.sum("_step").alias("_copies")).where("_copies != 0")
    steps = write_parquet(steps, work_path)
    if steps.count() <= MAX_SENT_DIGESTS:
        steps = F.broadcast(steps)
    texts = F.struct(*wanted.columns)
    whole = marked.join(steps, "_row").groupBy("_row", "_copies").agg(F.first(texts).alias("_whole"))
    repeated = whole.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("_copies"))))
    return repeated.select("_whole.*", F.signum("_copies").cast("int").alias(CHANGE))


def send_differences(
    df: DataFrame, target: TargetFolder, table: str, order: Sequence[str], work_path: str, renames: Mapping[str, str] | None = None
) -> tuple[int, int, int, int]:
    """Make ``table`` hold exactly the rows of ``df``; returns its rows before, inserted, deleted and after.

    Changes are sent in chunks by ``order``; without any, nothing is sent. They are first written below
    ``work_path``, so that a repeated task sends the same rows. A table without rows is simply loaded.
    """
    spark = df.sparkSession
    wanted = prepare_for_load(df, renames)

    def size() -> int:
        # Only the one field is parsed.
        return held_changes(spark, target, table, T.StructType([])).agg(F.coalesce(F.sum(CHANGE), F.lit(0))).first()[0]

    before = size()
    if not before:
        inserted = wanted.count()
        if inserted:
            append_in_chunks(df, target, table, order, renames)
        return 0, inserted, 0, size()
    held = held_changes(spark, target, table, wanted.schema)
    changes = write_parquet(differences(held, wanted, f"{work_path}/digests"), f"{work_path}/rows")
    inserted, deleted = changes.agg(F.count_if(F.col(CHANGE) > 0), F.count_if(F.col(CHANGE) < 0)).first()
    if inserted or deleted:
        # Ordered by every column, rows that tie are equal and may change places.
        append_in_chunks(changes, target, table, [*order, *[c for c in changes.columns if c not in order]])
    return before, inserted, deleted, size()
