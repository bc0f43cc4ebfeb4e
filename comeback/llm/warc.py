"""Read and write web archive (WARC 1.1) files, with records held in a binary ``record`` column.

A record consists of a version line, header fields, a blank line, a block of Content-Length bytes and two CRLFs.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from comeback.llm.batches import make_arrow_mapper

LINE_END = "\r\n"
RECORD_END = LINE_END * 2

_GZIP_MAGIC = b"\x1f\x8b"
_READ_BYTES = 16 << 20
_FILE_RECORDS_SCHEMA = "path string, number long, record binary, error string"


class Message(NamedTuple):
    """A WARC record or HTTP message, split into its first line, ordered header fields and body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> Message:
        header, *body = re.split(rb"\r?\n\r?\n", data, maxsplit=1)
        unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="backslashreplace"))
        first_line, *lines = unfolded.split("\n")
        fields = [
            (name.strip(), value.strip())
            for name, _, value in (line.partition(":") for line in lines)
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    def get(self, name: str) -> str | None:
        """Return the first value of a header field, matching its name case-insensitively."""
        lower_name = name.lower()
        return next(
            (value for field, value in self.fields if field.lower() == lower_name), None
        )


def parse_record(data: bytes) -> Message:
    """Parse a WARC record and trim its body to Content-Length. Raise ValueError if it is malformed or truncated."""
    record = Message.parse(data)
    length = _parse_content_length(record)
    if len(record.body) < length:
        raise ValueError("the block is cut short")
    return record._replace(body=record.body[:length])


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a record with its non-empty fields and Content-Length. Line breaks in field values become spaces."""
    lines = (
        f"{name}: {value}".replace("\r", " ").replace("\n", " ")
        for name, value in fields.items()
        if value
    )
    header = LINE_END.join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return (header + RECORD_END).encode() + block + RECORD_END.encode()


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(declared: str | None, data: bytes) -> bool | None:
    """Check a base32 or hex ``algorithm:value`` digest against ``data``. Return None if missing or unsupported."""
    algorithm, _, expected = (declared or "").lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC files, optionally gzipped per file or per record, into ``path``, ``number`` and ``record`` columns.

    Each task loads a whole raw file into memory, so files must be under 2 GB; records are decompressed one at a
    time. The last row of a corrupt file has an ``error`` instead of a record.
    """

    def split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                raw = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                stream = (
                    gzip.GzipFile(fileobj=raw)
                    if raw.peek().startswith(_GZIP_MAGIC)
                    else raw
                )
                yield from (
                    (file_path, index, *result)
                    for index, result in enumerate(_split_records(stream))
                )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(*make_arrow_mapper(split_files, _FILE_RECORDS_SCHEMA))


def write_records(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write non-null ``record`` values as WARC files, one per partition. ``path`` must not already exist."""
    # Spark's text writer preserves raw bytes, and its commit protocol makes task retries safe.
    record = col("record")
    unterminated = record.substr(lit(1), F.length(record) - len(RECORD_END)).cast(
        "string"
    )
    records.filter(record.isNotNull()).select(unterminated).write.text(
        path, compression, lineSep=RECORD_END
    )


def _parse_content_length(header: Message) -> int:
    length = header.get("Content-Length") or ""
    if not header.first_line.startswith("WARC/") or not re.fullmatch(
        "[0-9]{1,18}", length
    ):
        raise ValueError("not a WARC record")
    return int(length)


def _split_records(stream: BinaryIO) -> Iterator[tuple[bytes | None, str | None]]:
    """Yield ``(record, error)`` pairs, splitting by Content-Length since version lines can also occur in blocks."""
    try:
        for line in filter(bytes.strip, stream):
            parts = [line]
            while parts[-1].strip():
                parts.append(stream.readline())
            remaining_bytes = _parse_content_length(Message.parse(b"".join(parts)))
            while remaining_bytes:
                parts.append(stream.read(min(remaining_bytes, _READ_BYTES)))
                if not parts[-1]:
                    raise ValueError("the block is cut short")
                remaining_bytes -= len(parts[-1])
            yield b"".join([*parts, RECORD_END.encode()]), None
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
        yield None, str(exc)
