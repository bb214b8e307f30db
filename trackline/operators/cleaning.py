"""Projections, filters and column conformance."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trackline.functions.codes import pad_code, to_number
from trackline.functions.text import is_all_digits


def drop_null_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows missing any of the listed columns."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null, or a NaN in a floating column, anywhere.

    Written as explicit ``isNotNull`` predicates rather than ``na.drop`` so that the
    optimizer can turn outer joins below it into inner joins.
    """
    cond = F.lit(True)
    for f in df.schema.fields:
        c = F.col(f.name)
        cond = cond & c.isNotNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(c)
    return df.where(cond)


def reject_numeric_labels(df: DataFrame, col: str) -> DataFrame:
    """Drop labels made only of digits; '1.5', '-3' or '87 12' are kept."""
    return df.where(~is_all_digits(F.col(col)))


def exclude_labels(df: DataFrame, col: str, excluded: DataFrame, excluded_col: str = "station") -> DataFrame:
    """Drop rows whose label equals an excluded label exactly (case and spaces matter)."""
    ex = excluded.select(F.col(excluded_col).alias("_excluded")).where(F.col("_excluded").isNotNull())
    return df.join(ex, F.col(col) == F.col("_excluded"), "left_anti")


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename the columns that exist; absent names are ignored."""
    present = {k: v for k, v in mapping.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def conform_columns(
    df: DataFrame,
    code_widths: Mapping[str, int] | None = None,
    numeric: Iterable[str] = (),
) -> DataFrame:
    """Pad each listed code column and coerce each listed numeric column that exists."""
    changes = {}
    for c, width in (code_widths or {}).items():
        if c in df.columns:
            changes[c] = pad_code(F.col(c), width)
    for c in numeric:
        if c in df.columns:
            changes[c] = to_number(F.col(c).cast("string")) if not _is_numeric(df, c) else F.col(c).cast("double")
    return df.withColumns(changes) if changes else df


def _is_numeric(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, T.NumericType)


def nan_to_null_all(df: DataFrame) -> DataFrame:
    """Turn NaN into null in every floating column, so aggregates skip it."""
    changes = {
        f.name: F.when(~F.isnan(F.col(f.name)), F.col(f.name))
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    return df.withColumns(changes) if changes else df
