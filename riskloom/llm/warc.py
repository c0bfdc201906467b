"""Read and write web archives (WARC 1.1) as chunk tables, to avoid loading whole records in memory.

A chunk table has one row per ``record_id`` and ``chunk_no``. Each row holds a slice of the payload
in ``data``. ``payload_bytes`` and ``payload_digest`` (base32 SHA-1) are cumulative, so the row with
``is_last`` set describes the full payload. An empty payload is stored as one empty chunk.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    md5,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.shuffles import salted_left_join, store
from riskloom.llm.text import null_to_empty
from riskloom.llm.warc_files import (
    ArchiveWriter,
    read_chunks,
    read_records,
    build_record_header,
)
from riskloom.sources.storage import join_path, find_first_data_file, ensure_folder

CHUNK_BYTES = 1 << 16
ARCHIVE_BYTES = 1 << 30

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "captured_at": pa.string(),
        "refers_to": pa.string(),
        "http_head": pa.binary(),
        "declared_digest": pa.string(),
        "chunk_no": pa.int64(),
        "is_last": pa.bool_(),
        "data": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)

_BATCH_BYTES = 1 << 22
_ROW_OVERHEAD_BYTES = 1 << 10
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def chunk_pages(
    pages: DataFrame, captured_at: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Convert ``pages (page_id, url, html)`` to a chunk table of response records.

    ``captured_at`` is an ISO timestamp. The payload is the UTF-8 encoded HTML, or empty if null.
    Record ids are derived from all three columns, so duplicate rows map to one record, while rows
    that share only a page id (including null) map to separate records.
    """
    payload = null_to_empty("html").cast("binary")
    row_hash = md5(to_json(struct("page_id", "url", xxhash64(payload))))
    uuid = regexp_replace(
        row_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-3$3-8$4-$5"
    )
    http_header = concat(
        lit(_HTTP_HEADER_PREFIX), length(payload).cast("string"), lit("\r\n\r\n")
    )
    responses = pages.select(
        concat(lit("<urn:uuid:"), uuid, lit(">")).alias("record_id"),
        lit("response").alias("record_type"),
        col("page_id").cast("long"),
        col("url").cast("string"),
        lit(captured_at).alias("captured_at"),
        http_header.cast("binary").alias("http_head"),
        payload.alias("payload"),
    )

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for fields, scalar in zip(
                batch.drop_columns("payload").to_pylist(), batch["payload"]
            ):
                buffer = scalar.as_buffer()
                for chunk in read_chunks(
                    pa.BufferReader(buffer), buffer.size, chunk_bytes
                ):
                    yield fields | chunk

    return responses.mapInArrow(
        lambda batches: _to_record_batches(iter_chunks(batches)),
        from_arrow_schema(CHUNK_SCHEMA),
    )


def write_archives(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write a chunk table's responses to an empty folder and return ``archive`` and ``records``.

    Payloads are deduplicated: the record with the smallest page id (nulls first, ties broken by
    record id) is written as a response, and its duplicates as revisits of it. A null URL is written
    as ``about:blank``, and whitespace in URLs is percent-encoded. Each record is a separate gzip
    member. Files are renamed to their final paths only when complete, so a retried task overwrites
    its own output instead of duplicating it.
    """
    spark = chunks.sparkSession
    folder = ensure_folder(spark, folder)
    if find_first_data_file(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    responses = chunks.where(col("record_type") == "response")
    records = store(responses.where("is_last").drop("data"))
    capture = struct("page_id", "record_id", "url", "captured_at")
    originals = records.groupBy("payload_digest").agg(F.min(capture).alias("original"))
    headers = salted_left_join(records, originals, "payload_digest").select(
        "record_id", lit(-1).cast("long").alias("chunk_no"), struct("*").alias("head")
    )
    parts = headers.unionByName(responses.select("record_id", "chunk_no", "data"), True)
    sorted_parts = parts.repartition("record_id").sortWithinPartitions(
        "record_id", "chunk_no"
    )
    write = partial(_write_partition, folder, archive_bytes)
    return store(sorted_parts.mapInArrow(write, "archive string, records long"))


def read_archives(
    spark: SparkSession, location: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all records in the ``.warc`` and ``.warc.gz`` files at ``location`` into a chunk table.

    Each file is streamed by one task. The payload of an HTTP record is the raw, undecoded body
    after its header. A truncated or invalid file fails the job with an error naming the file.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )

    def iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield from read_records(path, chunk_bytes)

    files = reader.load(location).select("path")
    return files.mapInArrow(
        lambda batches: _to_record_batches(iter_chunks(batches)),
        from_arrow_schema(CHUNK_SCHEMA),
    )


def resolve_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record, resolving revisits to the original payload's size and digest.

    ``original_page_id`` is the page id of that original. ``intact`` is whether the computed digest
    matches the declared digest; it is null if none is declared or the original is missing.
    """
    records = store(chunks.where("is_last").drop("data", "http_head", "is_last"))
    payload = struct("page_id", "payload_bytes", "payload_digest")
    non_revisits = records.where(col("record_type") != "revisit")
    originals = non_revisits.groupBy(col("record_id").alias("refers_to")).agg(
        F.min(payload).alias("original")
    )
    is_revisit = col("record_type") == "revisit"
    revisits = salted_left_join(records.where(is_revisit), originals, "refers_to")
    resolved = when(is_revisit, col("original")).otherwise(payload)
    return non_revisits.unionByName(revisits, True).select(
        "record_id",
        "record_type",
        "page_id",
        "url",
        "captured_at",
        resolved.payload_bytes.alias("payload_bytes"),
        resolved.payload_digest.alias("payload_digest"),
        col("original.page_id").alias("original_page_id"),
        (col("chunk_no") + 1).alias("n_chunks"),
        (resolved.payload_digest == col("declared_digest")).alias("intact"),
    )


def _write_partition(
    folder: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task_context = TaskContext.get()
    prefix = join_path(folder, f"part-{task_context.partitionId():05d}")
    slices = (
        batch.slice(offset, 64)
        for batch in batches
        for offset in range(0, len(batch), 64)
    )
    rows = (row for batch_slice in slices for row in batch_slice.to_pylist())
    unique_rows = (
        next(group) for _, group in groupby(rows, itemgetter("record_id", "chunk_no"))
    )
    writer = ArchiveWriter(prefix, task_context.taskAttemptId(), archive_bytes)
    for record_id, parts in groupby(unique_rows, itemgetter("record_id")):
        record = next(parts)["head"]
        if record is None:
            raise ValueError(f"record {record_id} has no last chunk")
        if record["original"]["record_id"] == record_id:
            data = (part["data"] for part in parts)
            writer.add(build_record_header(record), data, record["payload_bytes"])
        else:
            writer.add(build_record_header(record, record["original"]), [], 0)
    writer.finish_file()
    manifest = {
        "archive": list(writer.written),
        "records": list(writer.written.values()),
    }
    yield pa.record_batch(
        manifest, pa.schema({"archive": pa.string(), "records": pa.int64()})
    )


def _to_record_batches(rows: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row["data"]) + _ROW_OVERHEAD_BYTES
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, CHUNK_SCHEMA)
