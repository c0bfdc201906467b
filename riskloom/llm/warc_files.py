"""Executor-side streaming I/O for WARC files on any filesystem that PyArrow supports."""

import base64
import gzip
import hashlib
import io
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_HEADER_BYTES = 1 << 24
_GZIP_LEVEL = 3


class ArchiveWriter:
    """Append records to numbered files, rolling over when a file reaches ``archive_bytes``."""

    def __init__(self, prefix: str, attempt_id: int, archive_bytes: int):
        self.written: dict[str, int] = {}
        self._prefix = prefix
        self._archive_bytes = archive_bytes
        self._store, self._path = _resolve_filesystem(prefix)
        folder, name = posixpath.split(self._path)
        self._unfinished = posixpath.join(folder, f".{name}-attempt-{attempt_id}")
        self._file, self._records = None, 0

    def add(self, header: bytes, payload: Iterable[bytes], payload_bytes: int) -> None:
        """Write one record as a gzip member, a chunk at a time."""
        if self._file is None:
            self._file = self._store.open_output_stream(self._unfinished, None, 1 << 20)
        compressor = zlib.compressobj(_GZIP_LEVEL, wbits=16 + zlib.MAX_WBITS)
        self._file.write(compressor.compress(header))
        for chunk in payload:
            self._file.write(compressor.compress(chunk))
            payload_bytes -= len(chunk)
        if payload_bytes:
            raise ValueError(f"chunks are missing from the record {header[:200]!r}")
        self._file.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
        self._records += 1
        if self._file.tell() >= self._archive_bytes:
            self.finish_file()

    def finish_file(self) -> None:
        """Close the open file, if any, and move it to its final path."""
        if self._file is not None:
            self._file.close()
            suffix = f"-{len(self.written):05d}.warc.gz"
            self._store.move(self._unfinished, self._path + suffix)
            self.written[self._prefix + suffix] = self._records
            self._file, self._records = None, 0


def build_record_header(record: dict, original: dict | None = None) -> bytes:
    """Serialize the WARC and HTTP headers of a response, or of a revisit if ``original`` is given.

    A revisit has no payload, so its headers make up the entire record.
    """
    http_header = record["http_head"] or b""
    media_type = (
        "application/http; msgtype=response"
        if http_header
        else "application/octet-stream"
    )
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record["record_id"],
        "WARC-Date": record["captured_at"],
        "WARC-Target-URI": _escape_uri(record["url"]),
        "WARC-Payload-Digest": f"sha1:{record['payload_digest']}",
        "WARC-Page-ID": record["page_id"],
        "Content-Type": media_type,
        "Content-Length": len(http_header)
        + (0 if original else record["payload_bytes"]),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _escape_uri(original["url"]),
            "WARC-Refers-To-Date": original["captured_at"],
        }
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return "".join(["WARC/1.1\r\n", *lines, "\r\n"]).encode() + http_header


def read_records(location: str, chunk_bytes: int) -> Iterator[dict]:
    """Yield the chunk rows of every record in a WARC file."""
    filesystem, path = _resolve_filesystem(location)
    with io.BufferedReader(filesystem.open_input_stream(path, None), 1 << 20) as raw:
        stream = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
        try:
            while line := stream.readline(_MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record(stream, chunk_bytes)
                elif line.strip():
                    raise ValueError(f"a record starts with {line[:40]!r}")
        except (ValueError, KeyError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(
                f"{location} is not a whole WARC file: {error!r}"
            ) from error


def read_chunks(stream: BinaryIO, length: int, chunk_bytes: int) -> Iterator[dict]:
    """Yield the next ``length`` bytes as numbered chunks with a cumulative size and digest."""
    digest = hashlib.sha1(usedforsecurity=False)
    for chunk_no, start in enumerate(range(0, max(length, 1), chunk_bytes)):
        end = min(start + chunk_bytes, length)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise EOFError("a payload is cut short")
        digest.update(data)
        yield {
            "chunk_no": chunk_no,
            "is_last": end == length,
            "data": data,
            "payload_bytes": end,
            "payload_digest": base64.b32encode(digest.digest()).decode(),
        }


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    unfolded = re.sub(rb"\r?\n[ \t]+", b" ", _read_header(stream, _MAX_HEADER_BYTES))
    pairs = (
        line.partition(":") for line in unfolded.decode(errors="replace").split("\n")
    )
    fields = {name.lower(): value.strip(" \t\r") for name, _, value in pairs}
    length = int(fields["content-length"])
    if length < 0:
        raise ValueError("a record has a negative length")
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_header = (
        _read_header(stream, min(length, _MAX_HEADER_BYTES)) if is_http else b""
    )
    algorithm, _, declared_digest = (
        fields.get("warc-payload-digest", "").upper().partition(":")
    )
    page_id = fields.get("warc-page-id", "")
    record = {
        "record_id": fields["warc-record-id"],
        "record_type": fields["warc-type"],
        "page_id": int(page_id) if re.fullmatch(r"-?\d+", page_id) else None,
        "url": fields.get("warc-target-uri"),
        "captured_at": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
        "http_head": http_header,
        "declared_digest": declared_digest if algorithm == "SHA1" else None,
    }
    return (
        record | chunk
        for chunk in read_chunks(stream, length - len(http_header), chunk_bytes)
    )


def _read_header(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, limited to ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(max_bytes - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header)


def _escape_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not percent-encoded, to a filesystem and path."""
    scheme, host, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", location, re.DOTALL
    ).groups()
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host or ''}{quote(path)}"
    )
