"""Loading tables in numbered chunks, so that a repeated task or a failed load adds nothing twice."""

from __future__ import annotations

import gzip
import itertools
import json
import sys
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

from trackline.functions.records import json_record
from trackline.operators.dedup import whole_chunks
from trackline.schemas import UPLOAD_CHUNK_SIZE
from trackline.sources.sinks import LoadError, prepare_for_load

# Executor-side code of this package is shipped with each task (pickled by value), so
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules["trackline"])


class TargetFolder:
    """Target tables below a shared folder, loaded chunk by chunk.

    Each task writes its chunks to a compressed file of its own in ``table/parts``, one JSON array a line. The rows
    count once the load's list of files stands in ``table/loads``, which is written last and at once.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    @contextmanager
    def open(self, table: str, kind: str, name: str):
        system, base = fs.FileSystem.from_uri(self.folder)
        system.create_dir(f"{base}/{table}/{kind}", recursive=True)
        with system.open_output_stream(f"{base}/{table}/{kind}/{name}", compression=None) as out:
            if not name.endswith(".gz"):
                yield out
                return
            # Every record repeats the column names, so the fastest level already saves most of the space.
            with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1) as packed:
                yield packed

    def send(self, out, chunk_no: int, records: list[str]) -> None:
        """Append one chunk of JSON records to a task's file."""
        out.write(("[" + ",".join(records) + "]\n").encode())

    def discard(self, table: str, load: str) -> None:
        """Remove the files that the load ``load`` has written."""
        system, base = fs.FileSystem.from_uri(self.folder)
        for file in system.get_file_info(fs.FileSelector(f"{base}/{table}/parts", allow_not_found=True)):
            if file.base_name.startswith(load):
                system.delete_file(file.path)


@dataclass
class SentChunks(WriterCommitMessage):
    """A task's file."""

    name: str


class ChunkWriter(DataSourceArrowWriter):
    """Sends the rows of each task, which come ordered by chunk; only the last attempt of a task counts."""

    def __init__(self, target: TargetFolder, table: str):
        self.target, self.table, self.load = target, table, uuid.uuid4().hex

    def write(self, batches: Iterator[pa.RecordBatch]) -> SentChunks:
        name = f"{self.load}-{uuid.uuid4().hex}.jsonl.gz"
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True))
        with self.target.open(self.table, "parts", name) as out:
            for chunk_no, members in itertools.groupby(rows, key=lambda row: row[0]):
                try:
                    self.target.send(out, chunk_no, [record for _, record in members])
                except Exception as fault:
                    raise LoadError(f"{self.table} chunk {chunk_no}: {fault}") from fault
        return SentChunks(name)

    def commit(self, messages: list[SentChunks | None]) -> None:
        if not any(messages):
            # A load without tasks still leaves a file, so the table can be read.
            messages = [self.write(iter(()))]
        listed = "".join(json.dumps({"name": m.name}) + "\n" for m in messages if m)
        with self.target.open(self.table, "loads", f"{self.load}.jsonl") as out:
            out.write(listed.encode())

    def abort(self, messages: list[SentChunks | None]) -> None:
        self.target.discard(self.table, self.load)


def append_in_chunks(
    df: DataFrame,
    target: TargetFolder,
    table: str,
    order: Sequence[str],
    renames: Mapping[str, str] | None = None,
    chunk_size: int = UPLOAD_CHUNK_SIZE,
) -> None:
    """Append every row of ``df`` to ``table``, in chunks of ``chunk_size`` rows by ``order``; only the last is smaller.

    NaN is loaded as null. If a chunk fails, the error names the table and the chunk, and the
    target stays as it was.
    """
    numbered = whole_chunks(prepare_for_load(df, renames), order, chunk_size)
    chunks = numbered.select("chunk_no", json_record(numbered.drop("chunk_no")).alias("record"))

    class ChunkedLoad(DataSource):
        @classmethod
        def name(cls) -> str:
            return "chunked_load"

        def writer(self, schema, overwrite) -> ChunkWriter:
            return ChunkWriter(target, table)

    df.sparkSession.dataSource.register(ChunkedLoad)
    chunks.write.format("chunked_load").mode("append").save()


def loaded_chunks(spark: SparkSession, target: TargetFolder, table: str) -> DataFrame:
    """The chunks of all finished loads of a table, each a JSON array in ``records``."""
    base = f"{target.folder}/{table}"
    loads = spark.read.schema("name string").json(f"{base}/loads")
    parts = spark.read.schema("value string").text(f"{base}/parts").select(F.col("value").alias("records"), F.col("_metadata.file_name").alias("name"))
    return parts.join(loads, "name", "left_semi").select("records")
