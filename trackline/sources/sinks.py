"""Loading tables into databases and REST endpoints, in chunks, from the executors.

Rows are never collected to the driver: each partition renders its rows as JSON records
and sends them in chunks of at most ``chunk_size``. Delivery is at least once: a retried
task sends its chunks again, so targets should tolerate repeats or be cleared first.
"""

from __future__ import annotations

import sys

import os
import urllib.error
import urllib.request
import uuid
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackline.functions.records import json_record, null_nans

# Executor-side code of this package is shipped with each task (pickled by value), so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules["trackline"])
from trackline.operators.cleaning import rename_columns
from trackline.schemas import MAX_IDENTIFIER_BYTES, UPLOAD_CHUNK_SIZE
from trackline.session import checkpoint_root


class LoadError(RuntimeError):
    """A chunk was refused by the target."""


class RestTransport:
    """POST a JSON array of records to ``{base_url}/rest/v1/{table}`` with key headers."""

    def __init__(self, base_url: str, api_key: str, timeout: float = 120.0):
        self.base_url = base_url.rstrip("/")
        self.api_key = api_key
        self.timeout = timeout

    def send(self, table: str, chunk_no: int, records: list[str]) -> None:
        body = ("[" + ",".join(records) + "]").encode("utf-8")
        request = urllib.request.Request(
            f"{self.base_url}/rest/v1/{table}",
            data=body,
            method="POST",
            headers={
                "apikey": self.api_key,
                "Authorization": f"Bearer {self.api_key}",
                "Content-Type": "application/json",
                "Prefer": "return=minimal",
            },
        )
        try:
            with urllib.request.urlopen(request, timeout=self.timeout) as response:
                response.read()
        except urllib.error.HTTPError as exc:
            raise LoadError(f"{table} chunk {chunk_no}: {exc.code} {exc.read().decode('utf-8', 'replace')}") from exc


class FolderTransport:
    """Write each chunk as one JSON array file below ``folder/table``.

    An offline drop folder: the folder must be a file system path every executor sees
    (a local folder in local mode, a shared mount on a cluster).
    """

    def __init__(self, folder: str):
        folder = folder.rstrip("/")
        if folder.startswith("file://"):
            folder = folder[len("file://"):]
        elif folder.startswith("file:"):
            folder = folder[len("file:"):]
        self.folder = folder

    def send(self, table: str, chunk_no: int, records: list[str]) -> None:
        target = f"{self.folder}/{table}"
        os.makedirs(target, exist_ok=True)
        path = f"{target}/chunk-{chunk_no}-{uuid.uuid4().hex}.json"
        with open(path, "w", encoding="utf-8") as handle:
            handle.write("[" + ",".join(records) + "]")


def prepare_for_load(df: DataFrame, renames: Mapping[str, str] | None = None, limit: int = MAX_IDENTIFIER_BYTES) -> DataFrame:
    """Rename columns to the target's names, turn NaN into null, and reject over-long names."""
    out = null_nans(rename_columns(df, renames or {}))
    too_long = [c for c in out.columns if len(c.encode("utf-8")) > limit]
    if too_long:
        raise ValueError(f"column names longer than {limit} bytes: {too_long}")
    return out


def send_json_chunks(df: DataFrame, table: str, transport, chunk_size: int = UPLOAD_CHUNK_SIZE) -> DataFrame:
    """Send every row as a JSON record, in chunks of at most ``chunk_size`` per partition.

    Returns one row per partition with the rows and chunks it sent. The send runs once,
    here; the returned statistics are materialised in the checkpoint folder.
    """
    checkpoint_root(df.sparkSession)
    records = df.select(json_record(df).alias("record"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        pending: list[str] = []
        rows = chunks = 0
        for batch in batches:
            for record in batch.column(0).to_pylist():
                pending.append(record)
                if len(pending) == chunk_size:
                    chunks += 1
                    transport.send(table, part * 1_000_000 + chunks, pending)
                    rows += len(pending)
                    pending = []
        if pending:
            chunks += 1
            transport.send(table, part * 1_000_000 + chunks, pending)
            rows += len(pending)
        yield pa.RecordBatch.from_pylist(
            [{"table_name": table, "partition": part, "rows": rows, "chunks": chunks}],
            schema=pa.schema([("table_name", pa.string()), ("partition", pa.int32()), ("rows", pa.int64()), ("chunks", pa.int64())]),
        )

    stats = records.mapInArrow(send, "table_name string, partition int, rows bigint, chunks bigint")
    return stats.checkpoint()


def write_json_chunks(df: DataFrame, table: str, folder: str, chunk_size: int = UPLOAD_CHUNK_SIZE) -> DataFrame:
    """Write every row as a JSON record to ``folder/table``, numbered by the chunk it belongs to.

    A drop folder for a later load: columns ``partition``, ``chunk`` and ``record``, with at most
    ``chunk_size`` records to a chunk and many chunks to a file. ``folder`` may be in any
    store Spark writes to. Returns the same statistics as ``send_json_chunks``.
    """
    # The id's upper bits number the partition, its lower 33 bits the row within it.
    numbered = df.select(json_record(df).alias("record"), F.monotonically_increasing_id().alias("_place"))
    row = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    chunks = numbered.select(
        F.shiftright("_place", 33).cast("int").alias("partition"), F.floor(row / chunk_size).alias("chunk"), "record"
    )
    chunks.write.parquet(f"{folder}/{table}")
    written = df.sparkSession.read.schema(chunks.schema).parquet(f"{folder}/{table}")
    return written.groupBy(F.lit(table).alias("table_name"), "partition").agg(
        F.count("*").alias("rows"), (F.max("chunk") + 1).alias("chunks")
    )


def write_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None, batch_size: int = UPLOAD_CHUNK_SIZE) -> None:
    """Append rows to a database table over JDBC, ``batch_size`` rows per insert batch."""
    df.write.option("batchsize", str(batch_size)).jdbc(url, table, mode="append", properties=dict(properties or {}))


def read_loaded(spark, folder: str, table: str, schema: str) -> DataFrame:
    """Rows written by FolderTransport for ``table``, parsed with ``schema`` ("name type, ...")."""
    raw = spark.read.text(f"{folder.rstrip('/')}/{table}", wholetext=True)
    return raw.select(F.explode(F.from_json("value", f"array<struct<{schema}>>")).alias("r")).select("r.*")


__all__ = [
    "FolderTransport",
    "LoadError",
    "RestTransport",
    "prepare_for_load",
    "read_loaded",
    "send_json_chunks",
    "write_jdbc",
    "write_json_chunks",
]
