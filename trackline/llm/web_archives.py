"""Web pages as Zstandard-compressed WARC archives: writing, and reading them back checked.

An archive (``.warc.zst``) starts with a skippable frame that holds a compression dictionary,
followed by one Zstandard frame per WARC record, so that any record can be decoded on its own.
Pages with a payload seen before are stored as ``revisit`` records without the payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackline.llm.tables import save, sent_if_small
from trackline.session import work_path
from trackline.sources.tables import read_table

DICTIONARY_FRAME = 0x184D2A5D
COMPRESSED_DICTIONARY = b"\x28\xb5\x2f\xfd"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The dictionary is trained on so many pages, each of at most so many bytes.
SAMPLE_PAGES, SAMPLE_PAGE_BYTES, DICTIONARY_BYTES = 400, 1 << 15, 1 << 16
READ_BYTES = 1 << 17

RECORD_COLUMNS = (
    "archive string, record_type string, page_id long, target_uri string, refers_to long, "
    "payload_bytes long, payload_digest string, payload binary, error string"
)


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0) -> None:
    """Write every page as a WARC record to archives in the new folder ``folder``, one per task.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored. Of pages with equal
    payloads of at least ``least_revisit_bytes``, those with the smallest id are stored whole
    and the others refer to it. A null ``html`` is an empty payload, a null ``url`` leaves the
    target out, and control characters in it are percent-encoded. Rows without an id never serve as
    the original of others. An empty table gives no archive. ``folder`` must be reachable from
    all executors; an archive gets its name when it is whole, so a repeated task leaves one copy.
    """
    payload = F.coalesce("html", F.lit(""))
    records = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("html"), F.sha1(payload).alias("sha1"))
    originals = (
        records.where(F.octet_length("html") >= least_revisit_bytes)
        .groupBy(F.col("sha1").alias("original_sha1"))
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1 and original is not null")
        .select("original_sha1", "original")
    )
    originals = sent_if_small(save(originals, "page-originals"))
    linked = records.join(originals, F.col("sha1") == F.col("original_sha1"), "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("original")), F.col("original"))
    written_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    writer = _writer(folder, _dictionary_for(records), written_at)
    written = linked.select("page_id", "url", "html", "sha1", refers_to.alias("refers_to")).mapInArrow(writer, "archive string, records long")
    written.write.parquet(f"{folder}/written")


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the ``.warc.zst`` archives in ``folder``, with headers and lengths checked.

    Returns ``RECORD_COLUMNS``; ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) describe
    the full payload, also of revisits, which store none. ``page_id`` and ``refers_to`` are null
    where a record id was not made from a page id. A record that breaks the format has its fault in ``error``
    and nothing else; a frame that can't be decoded ends its archive with such a row. Memory is
    bounded by the longest record.
    """
    found = spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(folder).select("path")
    paths = save(found, "archive-paths")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                yield from _in_batches(_read_archive(path, with_payload))

    return paths.repartitionByRange(max(1, paths.count()), "path").mapInArrow(read, RECORD_COLUMNS)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write ``pages`` as archives and return one row per page as read back from them.

    Fails if any record does not read back whole.
    """
    folder = work_path(spark, "llm", f"archives-{uuid.uuid4().hex[:12]}")
    write_archives(read_table(spark, source_dir, "pages"), folder)
    records = read_archives(spark, folder, with_payload=False)
    sound = F.when(F.col("error").isNull(), True).otherwise(F.raise_error(F.concat_ws(": ", "archive", "error")).cast("boolean"))
    return records.where(sound).where("record_type <> 'warcinfo'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def record_id(page_id: int | None) -> str:
    """A UUID of the free-form version 8 that carries the page id; a random one without an id."""
    if page_id is None:
        return f"<urn:uuid:{uuid.uuid4()}>"
    digits = f"{page_id & (1 << 64) - 1:016x}"
    return f"<urn:uuid:00000000-{digits[:4]}-8000-8000-{digits[4:]}>"


def page_of(record: str | None) -> int | None:
    """The page id that ``record_id`` put into a record id, else null."""
    match = re.fullmatch(r"<urn:uuid:0{8}-([0-9a-f]{4})-8000-8000-([0-9a-f]{12})>", record or "")
    if not match:
        return None
    value = int(match[1] + match[2], 16)
    return value - (1 << 64) if value >> 63 else value


def _dictionary_for(records: DataFrame) -> bytes:
    """A dictionary trained on a bounded sample of pages, the same on every run; empty if they are too few."""
    short = records.where(F.octet_length("html").between(1, SAMPLE_PAGE_BYTES))
    sample = short.orderBy(F.xxhash64("page_id"), "sha1").limit(SAMPLE_PAGES).select("html").collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [row["html"].encode() for row in sample]).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(kind: str, record: str, date: str, headers: dict[str, str | None], block: bytes) -> bytes:
    fields = {"WARC-Type": kind, "WARC-Record-ID": record, "WARC-Date": date, **headers, "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _page_record(date: str, page_id: int | None, url: str | None, html: str, sha1: str, refers_to: int | None) -> bytes:
    payload = html.encode()
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = {
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is None:
        return _record("response", record_id(page_id), date, headers, head + payload)
    headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to)}
    return _record("revisit", record_id(page_id), date, headers, head)


def _writer(folder: str, dictionary: bytes, date: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        system, base = fs.FileSystem.from_uri(folder)
        system.create_dir(base, recursive=True)
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
        name = f"{base}/pages-{TaskContext.get().partitionId():06d}.warc.zst"
        attempt = f"{name}.{uuid.uuid4().hex}"
        count = 0
        with system.open_output_stream(attempt, compression=None) as out:
            if dictionary:
                packed = zstandard.compress(dictionary)
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
            about = b"format: WARC File Format 1.1\r\n"
            out.write(compressor.compress(_record("warcinfo", record_id(None), date, {"Content-Type": "application/warc-fields"}, about)))
            while first is not None:
                for row in zip(*(first.column(c).to_pylist() for c in ("page_id", "url", "html", "sha1", "refers_to")), strict=True):
                    out.write(compressor.compress(_page_record(date, *row)))
                    count += 1
                first = next(batches, None)
        system.move(attempt, name)
        yield pa.RecordBatch.from_pydict({"archive": [name], "records": [count]})

    return write


def _frames(file) -> Iterator[bytes]:
    """The content of each frame of an archive, decoded with the dictionary of its leading frame."""
    rest = file.read(8)
    trained = None
    if len(rest) == 8 and struct.unpack("<I", rest[:4])[0] == DICTIONARY_FRAME:
        (size,) = struct.unpack("<I", rest[4:])
        dictionary, rest = file.read(size), b""
        if len(dictionary) < size:
            raise ValueError("the dictionary is cut off")
        if dictionary.startswith(COMPRESSED_DICTIONARY):
            dictionary = zstandard.decompress(dictionary)
        trained = zstandard.ZstdCompressionDict(dictionary)
    decompressor = zstandard.ZstdDecompressor(dict_data=trained)
    while rest or (rest := file.read(READ_BYTES)):
        frame, parts = decompressor.decompressobj(), []
        while True:
            parts.append(frame.decompress(rest))
            if frame.eof:
                break
            if not (rest := file.read(READ_BYTES)):
                raise ValueError("the last frame is cut off")
        rest = frame.unused_data
        yield b"".join(parts)


def _read_archive(path: str, with_payload: bool) -> Iterator[dict]:
    system, name = fs.FileSystem.from_uri(path)
    with system.open_input_stream(name, compression=None) as file:
        frames = _frames(file)
        while True:
            try:
                record = next(frames, None)
            except (ValueError, zstandard.ZstdError) as fault:
                yield {"archive": path, "error": f"undecodable frame: {fault}"}
                return
            if record is None:
                return
            try:
                row = parse_record(record)
            except ValueError as fault:
                row = {"error": str(fault)}
            if not with_payload:
                row.pop("payload", None)
            yield {"archive": path, **row}


def parse_record(record: bytes) -> dict:
    """The columns of one WARC record; a ``ValueError`` names what breaks the format."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not found or not version.startswith("WARC/1."):
        raise ValueError("no WARC header")
    fields = {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
    absent = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(fields)
    if absent:
        raise ValueError(f"missing header fields: {', '.join(sorted(absent))}")
    if not fields["content-length"].isdecimal() or len(rest) != int(fields["content-length"]) + 4 or not rest.endswith(b"\r\n\r\n"):
        raise ValueError(f"a block of {len(rest) - 4} bytes, not {fields['content-length']} as announced")
    kind, payload = fields["warc-type"], rest[:-4]
    size, digest = len(payload), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        announced = re.search(rb"(?i)\r\ncontent-length:[ \t]*([0-9]+)", http)
        size = len(payload) if announced is None else int(announced[1])
        if kind != "revisit" and size != len(payload):
            raise ValueError(f"a payload of {len(payload)} bytes, not {size} as announced")
    if kind != "revisit":
        actual = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if digest not in (None, actual):
            raise ValueError(f"a payload with digest {actual}, not {digest} as announced")
        digest = actual
    return {
        "record_type": kind,
        "page_id": page_of(fields["warc-record-id"]),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": page_of(fields.get("warc-refers-to")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": None if kind == "revisit" else payload,
    }


_ARROW = pa.schema(
    [
        ("archive", pa.string()),
        ("record_type", pa.string()),
        ("page_id", pa.int64()),
        ("target_uri", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
        ("error", pa.string()),
    ]
)


def _in_batches(rows: Iterator[dict], most_bytes: int = 1 << 24, most_rows: int = 4096) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for row in rows:
        waiting.append(row)
        size += len(row.get("payload") or b"")
        if size >= most_bytes or len(waiting) >= most_rows:
            yield pa.RecordBatch.from_pylist(waiting, schema=_ARROW)
            waiting, size = [], 0
    if waiting:
        yield pa.RecordBatch.from_pylist(waiting, schema=_ARROW)
