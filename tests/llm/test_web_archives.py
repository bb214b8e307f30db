"""Web archives: exact round trips, revisits, and what a damaged archive gives. All pages are made up."""

from __future__ import annotations

import base64
import glob
import hashlib
import struct

import pytest
import zstandard

from trackline.llm.web_archives import page_of, parse_record, read_archives, record_id, write_archives

PAGES = "page_id long, url string, html string, digest string, archive string"


def page(i, url, html):
    # Two further columns, whose names also occur in the result.
    return i, url, html, "x", "y"


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    long = "<p>é\r\n\r\nWARC/1.1</p>" * 100_000
    rows = [page(i, f"https://site.example/{i}", f"<html><body>page {i} {'text ' * (i % 50)}</body></html>") for i in range(300)]
    rows += [page(1000, "https://site.example/a b\r\nWARC-Type: fake", long), page(1001, None, long), page(-5, "u", None), page(1003, "u", "")]
    rows += [page(1004, "", "once"), page(1004, "", "once"), page(1005, "u", "once"), page(None, "u", "once"), page(None, "u", "no id")]
    folder = "file://" + str(tmp_path_factory.mktemp("archives") / "all")
    write_archives(spark.createDataFrame(rows, PAGES).repartition(3), folder)
    return rows, folder


def test_pages_read_back_whole(spark, archived):
    rows, folder = archived
    records = [r for r in read_archives(spark, folder).collect() if r.record_type != "warcinfo"]
    assert len(records) == len(rows) and not any(r.error for r in records)
    full = {(r.page_id, r.payload_digest, r.payload_bytes) for r in records}
    expected = {(i, base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(), len((h or "").encode())) for i, _, h, *_ in rows}
    assert full == expected
    stored = {r.page_id: bytes(r.payload).decode() for r in records if r.record_type == "response"}
    assert all(stored[i] == (h or "") for i, _, h, *_ in rows if i in stored and i is not None)
    revisits = sorted((r.page_id or 0, r.refers_to) for r in records if r.record_type == "revisit")
    # The smallest id keeps the payload; both rows that share it do.
    assert revisits == [(0, 1004), (1001, 1000), (1003, -5), (1005, 1004)]
    urls = {r.page_id: r.target_uri for r in records}
    assert urls[7] == "https://site.example/7" and urls[1001] is None
    assert urls[1000] == "https://site.example/a%20b%0D%0AWARC-Type:%20fake"


def test_archives_start_with_their_dictionary_and_hold_a_frame_per_record(archived):
    rows, folder = archived
    frames = 0
    for path in glob.glob(folder.removeprefix("file://") + "/*.warc.zst"):
        data = open(path, "rb").read()
        magic, size = struct.unpack("<II", data[:8])
        assert magic == 0x184D2A5D
        trained = zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
        data = data[8 + size :]
        while data:
            frame = zstandard.ZstdDecompressor(dict_data=trained).decompressobj()
            assert frame.decompress(data).startswith(b"WARC/1.1\r\n")
            data, frames = frame.unused_data, frames + 1
    assert frames == len(rows) + len(glob.glob(folder.removeprefix("file://") + "/*.warc.zst"))


def test_short_payloads_are_never_revisits(spark, tmp_path):
    rows = [page(i, "u", "x" * (i // 2)) for i in range(20)]
    write_archives(spark.createDataFrame(rows, PAGES), f"file://{tmp_path}/a", least_revisit_bytes=5)
    kinds = {r.page_id: r.record_type for r in read_archives(spark, f"file://{tmp_path}/a", with_payload=False).collect()}
    assert {i for i, kind in kinds.items() if kind == "revisit"} == {11, 13, 15, 17, 19}


def test_damaged_archives_name_their_fault(spark, tmp_path):
    write_archives(spark.createDataFrame([page(i, "u", f"page {i}") for i in range(50)], PAGES).coalesce(1), f"file://{tmp_path}/a")
    (path,) = glob.glob(f"{tmp_path}/a/*.warc.zst")
    data = open(path, "rb").read()
    (tmp_path / "b").mkdir()
    wrong = zstandard.compress(b"WARC/1.1\r\nWARC-Type: response\r\n\r\n\r\n\r\n")
    (tmp_path / "b" / "cut.warc.zst").write_bytes(data[:-10])
    (tmp_path / "b" / "plain.warc.zst").write_bytes(wrong + zstandard.compress(b"hello"))
    (tmp_path / "b" / "empty.warc.zst").write_bytes(b"")
    found = read_archives(spark, f"file://{tmp_path}/b").collect()
    errors = [(r.archive.rsplit("/")[-1], r.error) for r in found if r.error]
    assert [e for a, e in errors if a.startswith("plain")] == ["missing header fields: content-length, warc-date, warc-record-id", "no WARC header"]
    assert [e for a, e in errors if a.startswith("cut")] == ["undecodable frame: the last frame is cut off"]
    assert len(found) == 50 + 3


def test_records_are_checked_against_their_headers():
    head = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2024-01-01T00:00:00Z\r\n"
    assert parse_record(head + b"Content-Length: 3\r\n\r\nabc\r\n\r\n")["payload_bytes"] == 3
    for fields, fault in {b"Content-Length: 4": "3 bytes, not 4", b"Content-Length: 3\r\nWARC-Payload-Digest: sha1:AAAA": "not AAAA"}.items():
        with pytest.raises(ValueError, match=fault):
            parse_record(head + fields + b"\r\n\r\nabc\r\n\r\n")


def test_record_ids_carry_page_ids():
    for i in (0, 1, -1, 2**63 - 1, -(2**63)):
        assert page_of(record_id(i)) == i
    assert page_of(record_id(None)) is None and page_of("<urn:uuid:8f8f0f8e-0000-4000-8000-000000000001>") is None
