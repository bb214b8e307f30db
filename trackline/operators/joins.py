"""Lookups and dimension joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackline.operators.quality import duplicate_keys


class CardinalityError(ValueError):
    """A dimension that must have unique keys has repeated ones."""


def apply_aliases(
    df: DataFrame,
    col: str,
    aliases: DataFrame,
    out_col: str,
    alias_from: str = "station",
    alias_to: str = "match_name",
) -> DataFrame:
    """``out_col`` is the alias of ``col`` when one matches exactly, else ``col`` itself.

    Corrections apply once and never chain. When a label has several corrections the
    alphabetically first target wins, so the result does not depend on input order.
    """
    corrections = (
        aliases.where(F.col(alias_from).isNotNull())
        .groupBy(F.col(alias_from).alias("_alias_from"))
        .agg(F.min(alias_to).alias("_alias_to"))
    )
    joined = df.join(corrections, F.col(col) == F.col("_alias_from"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_alias_to"), F.col(col))).drop("_alias_from", "_alias_to")


def assert_unique_keys(dim: DataFrame, keys: Sequence[str], name: str = "dimension") -> None:
    """Fail when any non-null key of ``dim`` occurs on more than one row (an eager check)."""
    dup = duplicate_keys(dim, keys).limit(5).collect()
    if dup:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in dup)
        raise CardinalityError(f"{name} keys {list(keys)} repeat: {shown}")


def checked_unique(dim: DataFrame, keys: Sequence[str], name: str = "dimension") -> DataFrame:
    """``dim`` unchanged, failing when it runs if any non-null key occurs on two rows.

    The check is part of the consuming job: the number of repeated keys is a scalar
    subquery evaluated once, before the dimension is read for the join, so no separate
    action is needed and the deduplicated dimension's shuffle can be reused.
    """
    repeated = duplicate_keys(dim, keys).select(F.count(F.lit(1))).scalar()
    message = F.lit(f"{name} keys {list(keys)} repeat after deduplication")
    return dim.where(F.when(repeated > 0, F.raise_error(message)).otherwise(F.lit(True)))


def join_many_to_one(
    left: DataFrame,
    dim: DataFrame,
    left_on: Sequence[str],
    right_on: Sequence[str],
    how: str = "left",
    validate: bool = True,
    name: str = "dimension",
) -> DataFrame:
    """Join each left row to at most one dimension row, failing if a dimension key repeats.

    The check covers the whole dimension, matched or not, and runs inside the join's own
    job. The join itself is left to the optimizer: small dimensions are broadcast by size,
    larger ones sort-merge joined.
    """
    if validate:
        dim = checked_unique(dim, right_on, name)
    cond: Column = F.lit(True)
    for lk, rk in zip(left_on, right_on):
        cond = cond & (left[lk] == dim[rk])
    return left.join(dim, cond, how)


def anti_join_null_safe(df: DataFrame, other: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``df`` with no row of ``other`` equal on ``cols``, nulls equal to nulls."""
    renamed = other.select(*[F.col(c).alias(f"_o_{c}") for c in cols])
    cond: Column = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    return df.join(renamed, cond, "left_anti")
