"""Tests for chunked reading and writing of WARC archives."""

import base64
import gzip
import hashlib
import tracemalloc
from itertools import repeat

import pytest

from riskloom.llm import warc, warc_files
from tests.llm.samples import generate_text, add_conflicting_columns
from tests.support import assert_same_rows

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_DATE = "2024-07-01T00:00:00Z"


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_pages_round_trip_with_duplicate_payloads_as_revisits(spark, table, tmp_path):
    long_html = generate_text(5000, 1)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"
    pages = [
        (7, "http://a.example/7", long_html),
        (3, "http://a.example/3", long_html),
        (3, "http://a.example/3", long_html),
        (4, "http://a.example/ 4\r\nWARC-Type: x", warc_like_html),
        (5, None, None),
        (6, "http://a.example/6", ""),
        (6, "http://a.example/é", "x" * 1000),
        (None, "http://a.example/", "😀"),
    ]
    archive_dir = tmp_path / "a folder"
    page_chunks_df = warc.chunk_pages(
        add_conflicting_columns(table(pages, PAGES_SCHEMA)), WARC_DATE, chunk_bytes=777
    )
    written_files = warc.write_archives(
        page_chunks_df, str(archive_dir), archive_bytes=1
    ).collect()
    assert [file.records for file in written_files] == [1] * 7
    assert {
        gzip.decompress(file.read_bytes())[:8] for file in archive_dir.iterdir()
    } == {b"WARC/1.1"}

    chunks_df = warc.read_archives(spark, str(archive_dir), chunk_bytes=1000)
    records_df = warc.resolve_records(chunks_df)
    columns = [
        "page_id",
        "record_type",
        "original_page_id",
        "payload_bytes",
        "payload_digest",
    ]
    expected = [
        (7, "revisit", 3, long_html),
        (3, "response", None, long_html),
        (4, "response", None, warc_like_html),
        (5, "response", None, ""),
        (6, "revisit", 5, ""),
        (6, "response", None, "x" * 1000),
        (None, "response", None, "😀"),
    ]
    assert_same_rows(
        records_df.select(*columns, "intact"),
        [
            (*row, len(html.encode()), sha1_base32(html.encode()), True)
            for *row, html in expected
        ],
    )

    payload = b""
    for chunk in chunks_df.filter("page_id = 3").orderBy("chunk_no").collect():
        payload += chunk.data
        assert len(chunk.data) <= 1000
        assert (chunk.payload_bytes, chunk.payload_digest) == (
            len(payload),
            sha1_base32(payload),
        )
    assert payload == long_html.encode()

    warc.write_archives(chunks_df, str(tmp_path / "copy"))
    copied_rows = (
        warc.read_archives(spark, str(tmp_path / "copy")).filter("is_last").collect()
    )
    assert len(copied_rows) == 5 and all(
        row.payload_digest == row.declared_digest for row in copied_rows
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(page_chunks_df, str(archive_dir))


def test_empty_input_produces_no_files_or_records(spark, table, tmp_path):
    assert warc.write_archives(
        warc.chunk_pages(table([], PAGES_SCHEMA), WARC_DATE), str(tmp_path)
    ).isEmpty()
    assert warc.resolve_records(warc.read_archives(spark, str(tmp_path))).isEmpty()


def test_oversized_record_is_streamed_with_bounded_memory(tmp_path):
    chunk_data, num_chunks = bytes(1 << 16), 1024
    record = dict.fromkeys(["http_head", "url", "page_id", "payload_digest"])
    record |= {
        "record_id": "<urn:x:1>",
        "captured_at": WARC_DATE,
        "payload_bytes": len(chunk_data) * num_chunks,
    }
    tracemalloc.start()
    writer = warc_files.ArchiveWriter(f"file:{tmp_path}/big", 0, 1)
    writer.add(
        warc_files.build_record_header(record),
        repeat(chunk_data, num_chunks),
        record["payload_bytes"],
    )
    chunks = warc_files.read_records(next(iter(writer.written)), len(chunk_data))
    last_chunk = next(chunk for chunk in chunks if chunk["is_last"])
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert last_chunk["payload_digest"] == sha1_base32(chunk_data * num_chunks)
    assert peak_bytes < record["payload_bytes"] / 10


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def run_attempt(attempt_number: int, records: int) -> warc_files.ArchiveWriter:
        writer = warc_files.ArchiveWriter(
            f"file:{tmp_path}/part", attempt_number, archive_bytes=1500
        )
        for page_id in range(records):
            payload = generate_text(60, page_id).encode()
            record = dict.fromkeys(["http_head", "url"]) | {
                "page_id": page_id,
                "captured_at": WARC_DATE,
            }
            record |= {
                "payload_digest": sha1_base32(payload),
                "payload_bytes": len(payload),
            }
            header = warc_files.build_record_header(
                record | {"record_id": f"<urn:x:{page_id}>"}
            )
            writer.add(header, [payload], len(payload))
        return writer

    assert 0 < sum(run_attempt(0, records=7).written.values()) < 7
    run_attempt(1, records=12).finish_file()
    valid_df = warc.read_archives(spark, str(tmp_path)).filter(
        "payload_digest = declared_digest"
    )
    assert_same_rows(valid_df.select("page_id"), [(page_id,) for page_id in range(12)])


def test_reads_uncompressed_third_party_archives_and_rejects_truncated_files(tmp_path):
    # A synthetic record, deliberately truncated in the second file.
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x:1>\r\n"
        b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
    )
    (tmp_path / "whole.warc").write_bytes(record * 2)
    (tmp_path / "cut.warc").write_bytes(record[:-6])
    chunks = warc_files.read_records(f"file:{tmp_path}/whole.warc", 3)
    assert [chunk["data"] for chunk in chunks] == [b"hel", b"lo"] * 2
    with pytest.raises(ValueError, match="cut.warc"):
        list(warc_files.read_records(f"file:{tmp_path}/cut.warc", 3))
