"""Read and write records and files in the WARC web archive format (ISO 28500)."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.batches import SLICE_BYTES, map_batches

RECORD_END = b"\r\n\r\n"

_HEADER_END = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")
_LINE_BREAK = re.compile(r"[\r\n]")
_GZIP_MAGIC = b"\x1f\x8b"
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class Message(NamedTuple):
    """A WARC record or HTTP message, consisting of a start line, headers and a body."""

    first_line: str
    headers: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        """Parse a message, unfolding headers and preserving their order, case and duplicates."""
        header_bytes, *body = _HEADER_END.split(data, maxsplit=1)
        first_line, *lines = _HEADER_FOLD.sub(
            " ", header_bytes.decode("utf-8", "replace")
        ).split("\n")
        fields = (line.partition(":") for line in lines)
        headers = [
            (name.strip(), value.strip()) for name, colon, value in fields if colon
        ]
        return cls(first_line.strip(), headers, body[0] if body else b"")

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self.headers)}


def parse_record(record: bytes) -> Message | None:
    """Parse a WARC record with its content block as the body; return None if it is malformed."""
    message = Message.parse(record)
    content_length = _parse_content_length(message)
    if content_length is None or len(message.body) < content_length:
        return None
    return message._replace(body=message.body[:content_length])


def serialize_record(headers: Iterable[tuple[str, str | None]], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's digest and length and omitting empty headers."""
    fields = [
        *headers,
        ("WARC-Block-Digest", digest(block)),
        ("Content-Length", str(len(block))),
    ]
    lines = (
        _LINE_BREAK.sub(" ", f"{name}: {value}") for name, value in fields if value
    )
    return b"".join(
        ("\r\n".join(("WARC/1.1", *lines)).encode(), b"\r\n\r\n", block, RECORD_END)
    )


def digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def digest_matches(expected_digest: str | None, data: bytes) -> bool | None:
    """Verify ``data`` against an ``algorithm:value`` digest in Base32 or hex.

    Return None if the digest is missing or its algorithm is unsupported.
    """
    algorithm, _, expected = (expected_digest or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, data).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files as ``file``, ``number`` (index in the file) and ``record``.

    A task loads each raw file into memory, up to Spark's 2 GB limit, and decompresses it one record
    at a time. Unexpected lines between records are skipped. A truncated or corrupt file ends with
    a row whose record is null.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files, _split_files, "file string, number long, record binary")


def write_warc(df: DataFrame, record_column: str, path: str) -> None:
    """Write non-null records as gzipped WARC files, one per partition."""
    record = F.col(record_column)
    without_terminator = F.substring(record, 1, F.length(record) - len(RECORD_END))
    lines = df.filter(record.isNotNull()).select(without_terminator.cast("string"))
    lines.write.text(path, compression="gzip", lineSep=RECORD_END.decode())


def _parse_content_length(message: Message) -> int | None:
    length = message.by_name().get("content-length", "")
    is_valid = (
        message.first_line.startswith("WARC/")
        and length.isdecimal()
        and len(length) < 11
    )
    return int(length) if is_valid else None


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"file": pa.string(), "number": pa.int64(), "record": pa.binary()}
    )
    rows, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            for index, record in enumerate(_split_file(content.as_buffer())):
                rows.append({"file": path.as_py(), "number": index, "record": record})
                buffered_bytes += len(record or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _split_file(content: pa.Buffer) -> Iterator[bytes | None]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek().startswith(_GZIP_MAGIC):
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    try:
        for line in stream:
            if line.startswith(b"WARC/"):
                yield _read_record(line, stream)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def _read_record(first_line: bytes, stream: BinaryIO) -> bytes | None:
    header_lines = [first_line]
    while header_lines[-1].strip():
        header_lines.append(stream.readline())
    header_bytes = b"".join(header_lines)
    content_length = _parse_content_length(Message.parse(header_bytes))
    block = b"".join(_read_chunks(stream, content_length or 0))
    return header_bytes + block + RECORD_END if len(block) == content_length else None


def _read_chunks(stream: BinaryIO, length: int) -> Iterator[bytes]:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot force a huge allocation."""
    while chunk := stream.read(min(length, SLICE_BYTES)):
        yield chunk
        length -= len(chunk)
