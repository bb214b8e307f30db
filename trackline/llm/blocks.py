"""Comparing all members of a group pairwise without gathering the group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pair_blocks(members: DataFrame, group: str, member: str, size: Column, limit: int) -> DataFrame:
    """Deal each group's members into blocks and give every pair of blocks a group of its own.

    ``size`` is the number of its members, or more where some need more room. The result repeats each member once per block of
    its group and adds ``block_a`` <= ``block_b``: members with equal ``group``, ``block_a``
    and ``block_b`` are to be compared. About ``2 * limit`` members meet at once at most,
    every pair of the group meets somewhere, and ``own_block`` tells which side a member is on.
    """
    blocks = F.ceil(size / F.lit(limit)).cast("int")
    dealt = members.withColumn("own_block", F.pmod(F.xxhash64(member, F.lit("block")), blocks).cast("int"))
    dealt = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return dealt.select(
        *[c for c in dealt.columns if c != "_other"],
        F.least("own_block", "_other").alias("block_a"),
        F.greatest("own_block", "_other").alias("block_b"),
    )
