"""Table profiles and input checks: shapes, missing values, repeated keys, required columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def missing_counts(df: DataFrame, count_nan: bool = True) -> DataFrame:
    """One row per column: how many rows hold null (or NaN for floating columns).

    A single aggregation pass computes every count; the wide result is then unpivoted.
    """
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        cond = c.isNull()
        if count_nan and isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(c)
        aggs.append(F.count_if(cond).alias(f.name))
    wide = df.agg(*aggs)
    return wide.unpivot([], df.columns, "column_name", "missing").select(
        F.col("column_name"), F.col("missing").cast("bigint")
    )


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: the table's rows, the column's nulls, and the characters of its texts.

    ``characters`` counts Unicode code points, 0 where a text column has none; it is null for other types. A single
    aggregation pass covers all columns.
    """
    figures = []
    for f in df.schema.fields:
        text = isinstance(f.dataType, T.StringType)
        characters = F.coalesce(F.sum(F.char_length(F.col(f.name))), F.lit(0)) if text else F.lit(None)
        figures.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.count_if(F.col(f.name).isNull()).alias("missing"),
                characters.cast("bigint").alias("characters"),
            )
        )
    wide = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(*figures).alias("_columns"))
    return wide.select(F.lit(table_name).alias("table_name"), "row_count", F.inline("_columns")).select(
        "table_name", "column_name", "row_count", "missing", "characters"
    )


# Whole and decimal numbers without a needless leading zero, which only codes have.
WHOLE_NUMBER = r"\A[+-]?(0|[1-9][0-9]*)\z"
DECIMAL_NUMBER = r"\A[+-]?((0|[1-9][0-9]*)(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def proposed_types(df: DataFrame, table_name: str, na_tokens: Sequence[str]) -> DataFrame:
    """One row per column of a table of texts: the first of bigint, double and string that fits all its fields.

    Fields that are null or one of ``na_tokens`` are missing and decide nothing; a column without
    others has no type. Numbers written as codes (``01``) and fields with outer white space stay
    text. One pass adds up, per task, how many fields fit each type.
    """
    figures = []
    for name in df.columns:
        text = F.col(f"`{name}`")
        field = F.when(~text.isin(*na_tokens), text)
        whole = field.rlike(WHOLE_NUMBER) & field.try_cast("bigint").isNotNull()
        fits = {"_fields": field.isNotNull(), "_whole": whole, "_decimal": field.rlike(DECIMAL_NUMBER)}
        figures.append(F.struct(F.lit(name).alias("column_name"), *[F.count_if(v).alias(k) for k, v in fits.items()]))
    wide = df.agg(F.count(F.lit(1)).alias("_rows"), F.array(*figures).alias("_columns"))
    all_fit = {"bigint": F.col("_whole") == F.col("_fields"), "double": F.col("_decimal") == F.col("_fields")}
    kind = F.when(F.col("_fields") == 0, F.lit(None)).when(all_fit["bigint"], "bigint").when(all_fit["double"], "double")
    return wide.select("_rows", F.inline("_columns")).select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        kind.otherwise("string").alias("inferred_type"),
        (F.col("_rows") - F.col("_fields")).alias("missing"),
    )


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row: table_name, row_count and column_count."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table_name).alias("table_name"),
        F.col("row_count").cast("bigint"),
        F.lit(len(df.columns)).cast("int").alias("column_count"),
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys (non-null) that occur on more than one row, with their number of rows."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (
        df.where(cond)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


class MissingInputError(FileNotFoundError):
    """Required tables or columns are absent."""


def column_presence(
    spark: SparkSession, schemas: Mapping[str, Sequence[str] | None], required: Mapping[str, Sequence[str]]
) -> DataFrame:
    """One row per required (table_name, column_name) with whether it is present.

    ``schemas`` maps each table to its column names, or None when the table is absent.
    """
    rows = []
    for table, cols in required.items():
        have = schemas.get(table)
        for c in cols:
            rows.append((table, c, have is not None and c in have))
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def require_columns(schemas: Mapping[str, Sequence[str] | None], required: Mapping[str, Sequence[str]]) -> None:
    """Raise one error listing every missing table and every missing column."""
    problems = []
    for table, cols in required.items():
        have = schemas.get(table)
        if have is None:
            problems.append(f"missing table {table}")
            continue
        for c in cols:
            if c not in have:
                problems.append(f"missing column {table}.{c}")
    if problems:
        raise MissingInputError("; ".join(problems))
