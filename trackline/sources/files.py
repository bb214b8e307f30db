"""File scans and writers: Parquet tables between stages, delimited text at the edges."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from trackline.session import checkpoint_root

# Writer options under which delimited text reads back byte for byte: quotes doubled,
# empty strings quoted, and no trimming of leading or trailing spaces.
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "emptyValue": '""',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# A file with line breaks inside fields is read by one task, so long tables are written in several.
CSV_FILE_RECORDS = 500_000

BYTE_ORDER_MARK = "\ufeff"


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_within: Sequence[str] = (),
    mode: str = "overwrite",
) -> DataFrame:
    """Write a table and return it read back with the same column order."""
    columns = df.columns
    out = df.sortWithinPartitions(*sort_within) if sort_within else df
    writer = out.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(path).select(*columns)


def write_sorted_parquet(df: DataFrame, path: str, order: Sequence[str]) -> DataFrame:
    """Write a table globally ordered by ``order`` (range partitioned, then sorted)."""
    columns = df.columns
    df.orderBy(*order).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*columns)


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None, sep: str = ",") -> DataFrame:
    """Read delimited text with a header; columns are strings unless a schema is given.

    A missing input raises at once.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("header", "true").option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Overwrite a folder of UTF-8 delimited text files, each with a header line and at most ``CSV_FILE_RECORDS`` records."""
    writer = df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).option("maxRecordsPerFile", CSV_FILE_RECORDS)
    writer.option("header", "true").option("sep", sep).csv(path)


def write_export_csv(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write a table in the portal export form: byte-order mark, header, ';' separators.

    NaN is written as an empty field, like a missing value. The mark is carried by the first
    header name, so every file of the folder starts with it.
    """
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    cols = [F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) if c in floats else F.col(c) for c in df.columns]
    out = df.select(*cols)
    out = out.withColumnRenamed(out.columns[0], BYTE_ORDER_MARK + out.columns[0])
    write_csv(out, path, sep=sep)


class HeaderMismatchError(ValueError):
    """The header line of a delimited file does not name the declared columns."""


# Read-side stand-in for a quoted empty field, so that '""' stays an empty string while an
# unquoted empty field reads as null.
_EMPTY_SENTINEL = "\u0000"


def scan_export(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = ";"
) -> tuple[DataFrame, DataFrame]:
    """Read a portal export with a declared schema; return (records, rejected).

    Every file's header must name exactly the declared columns, in order (a leading
    byte-order mark is ignored), else HeaderMismatchError. Records that do not parse are
    set aside with their raw text in ``rejected``. The scan is materialised once in the
    checkpoint folder, so both outputs come from a single read.
    """
    checkpoint_root(spark)
    corrupt = "_corrupt_record"
    with_corrupt = T.StructType(schema.fields + [T.StructField(corrupt, T.StringType(), True)])
    raw = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("emptyValue", _EMPTY_SENTINEL)
        .option("columnNameOfCorruptRecord", corrupt)
        .schema(with_corrupt)
        .csv(path)
    )
    strings = {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}
    raw = raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_SENTINEL, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if f.name in strings
            else F.col(f.name)
            for f in schema.fields
        ],
        F.col(corrupt),
    )
    try:
        raw = raw.checkpoint()
    except Exception as exc:
        if "CSV header does not conform" in str(exc):
            raise HeaderMismatchError(str(exc).split("\n")[0]) from exc
        raise
    good = raw.where(F.col(corrupt).isNull()).drop(corrupt)
    bad = raw.where(F.col(corrupt).isNotNull()).select(F.col(corrupt).alias("record_text"))
    return good, bad


def scan_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read every saved batch below ``path``; no saved batch gives an empty table.

    Files that can't be read, as after a crash or a damaged disk, are left out.
    """
    return read_or_empty(spark, lambda: spark.read.schema(schema).option("ignoreCorruptFiles", "true").parquet(path), schema)


def unreadable_files(spark: SparkSession, path: str) -> DataFrame:
    """The Parquet files below ``path`` that ``scan_batches`` leaves out, as ``file_path``."""
    name = F.col("_metadata.file_path").alias("file_path")

    def listed() -> DataFrame:
        below = spark.read.option("recursiveFileLookup", "true").option("ignoreCorruptFiles", "true")
        every = below.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select(name)
        return every.join(below.schema("_any int").parquet(path).select(name).distinct(), "file_path", "left_anti")

    return read_or_empty(spark, listed, T.StructType([T.StructField("file_path", T.StringType())]))


def read_or_empty(spark: SparkSession, read: Callable[[], DataFrame], schema: T.StructType) -> DataFrame:
    """What ``read`` returns, or an empty table where its path does not exist."""
    try:
        return read()
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


# Text that pandas-style readers take as missing, in the order such readers list them.
DEFAULT_NA_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]


def scan_csv_inferred(spark: SparkSession, path: str, sep: str = ",", na_tokens=DEFAULT_NA_TOKENS) -> DataFrame:
    """Read delimited text, null the missing-value tokens, then give each column a type.

    Every column is read as text; one aggregation pass counts, per column, the values that
    do not cast to bigint, to double and to boolean, and each column takes the narrowest
    type all its values fit (text otherwise). A numeric column holding 'NA' stays numeric.
    """
    raw = scan_csv(spark, path, sep=sep)
    cleaned = raw.select(*[F.when(~F.col(c).isin(*na_tokens), F.col(c)).alias(c) for c in raw.columns])
    checks = []
    for c in cleaned.columns:
        v = F.col(c)
        checks += [
            F.count_if(v.isNotNull() & v.try_cast("bigint").isNull()).alias(f"{c}\u0000bigint"),
            # The cast takes a type suffix as in "1d"; in a file that is a code, not a number.
            F.count_if(v.isNotNull() & (v.try_cast("double").isNull() | v.rlike(r"[0-9.][dDfF]\s*$"))).alias(f"{c}\u0000double"),
            F.count_if(v.isNotNull() & ~F.lower(v).isin("true", "false")).alias(f"{c}\u0000boolean"),
        ]
    misses = cleaned.agg(*checks).first().asDict()
    typed = []
    for c in cleaned.columns:
        kind = next((k for k in ("bigint", "double", "boolean") if misses[f"{c}\u0000{k}"] == 0), "string")
        typed.append(F.col(c).cast(kind).alias(c) if kind != "string" else F.col(c))
    return cleaned.select(*typed)


def write_batches(df: DataFrame, path: str, batch_col: str) -> None:
    """Save each batch as its own partition; rewriting a batch replaces only that batch.

    A rerun that finds a batch saved can skip it; use a run or bucket key, not tiny batches.
    """
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(batch_col).parquet(path)
