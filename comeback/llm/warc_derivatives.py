"""Derive metadata (WAT) and plain-text (WET) records from WARC response records.

Each derived record references its response in WARC-Refers-To and keeps its target URI and date. The metadata record
holds all of the response's WARC and HTTP headers, its digests, and the page title and links; the conversion record
holds the text. Record ids are deterministic given the response id, so task retries are idempotent. No shuffle is needed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, struct, when

from comeback.functions.shapes import named
from comeback.llm.batches import make_arrow_mapper
from comeback.llm.frames import stored
from comeback.llm.warc import (
    Message,
    digest,
    digest_matches,
    format_record,
    parse_record,
    read_records,
    write_records,
)
from comeback.llm.web_pages import read_page, dechunk_body

_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_DERIVATIVE_SCHEMA = (
    "warc_type string, record_id string, refers_to string, target_uri string, block_digest string, "
    "source_payload_digest string, source_digests_ok boolean, record binary, error string"
)


def build_derivatives(
    records: DataFrame, key_column: str, record_column: str = "record"
) -> DataFrame:
    """Return a ``metadata`` row for each response, plus a ``conversion`` row for HTML and plain-text responses.

    Each row has the input ``key``, the new ``record`` and its main fields, ``source_payload_digest`` (computed if not
    declared), and ``source_digests_ok`` (whether all declared digests match; null if none can be verified).

    Other record types are skipped. A null, empty or malformed record produces one row with only its key and an
    ``error``; a body that cannot be decompressed produces the metadata row with an error. Empty pages convert to empty
    text, and long pages are not truncated. Duplicate records produce identical rows. Empty input returns an empty
    DataFrame. Other columns are ignored.
    """

    def derive_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for key, record in zip(batch["key"].to_pylist(), batch["record"]):
                yield from (
                    (key, *row) for row in _derive_records(record.as_py() or b"")
                )

    keyed = records.select(
        named(key_column).alias("key"),
        named(record_column).cast("binary").alias("record"),
    )
    key_type = keyed.schema["key"].dataType.simpleString()
    return keyed.mapInArrow(
        *make_arrow_mapper(derive_partition, f"key {key_type}, {_DERIVATIVE_SCHEMA}")
    )


def derive_archive(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Convert the WARC files at ``input_path`` into ``wat`` and ``wet`` directories under ``output_path``.

    Return the ``path``, ``number`` and ``error`` of each record that failed processing or digest verification.
    """
    records = read_records(spark, input_path).withColumn(
        "place", struct("path", "number", "error")
    )
    derived = stored(build_derivatives(records, "place"))
    for subdir, warc_type in (("wat", "metadata"), ("wet", "conversion")):
        write_records(
            derived.filter(col("warc_type") == warc_type), f"{output_path}/{subdir}"
        )
    error = coalesce(
        "key.error", "error", when(~col("source_digests_ok"), "a digest does not hold")
    )
    per_source_record = derived.filter(~col("warc_type").eqNullSafe("conversion"))
    return per_source_record.select(
        "key.path", "key.number", error.alias("error")
    ).dropna()


def _derive_records(data: bytes) -> Iterator[tuple]:
    try:
        source = parse_record(data)
    except ValueError as exc:
        yield *[None] * 8, str(exc)
        return
    if (source.get("WARC-Type") or "").lower() != "response":
        return
    is_http = source.body.startswith(b"HTTP/")
    response = Message.parse(source.body) if is_http else Message("", [], source.body)
    try:
        page, error = read_page(response) if is_http else None, None
    except ValueError as exc:
        page, error = None, str(exc)

    source_id = source.get("WARC-Record-ID") or _make_record_id(
        "response", digest(data)
    )
    target_uri = source.get("WARC-Target-URI")
    date = source.get("WARC-Date")
    payload_digest = source.get("WARC-Payload-Digest") or digest(dechunk_body(response))
    digests_ok = _verify_digests(source, response)
    metadata = {
        "warc": {"version": source.first_line, "fields": source.fields},
        "http": (
            {"status_line": response.first_line, "fields": response.fields}
            if is_http
            else None
        ),
        "block_digest": source.get("WARC-Block-Digest") or digest(source.body),
        "payload_digest": payload_digest,
        "digests_ok": digests_ok,
        "page": page
        and {
            "title": page.title,
            "links": page.links,
            "text_record": _make_record_id("conversion", source_id),
        },
    }
    blocks = {"metadata": json.dumps(metadata, ensure_ascii=False)} | (
        {"conversion": page.text} if page else {}
    )
    for warc_type, content in blocks.items():
        block = content.encode()
        record_id = _make_record_id(warc_type, source_id)
        block_digest = digest(block)
        fields = {
            "WARC-Type": warc_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": target_uri,
            "WARC-Refers-To": source_id,
            "WARC-Block-Digest": block_digest,
            "Content-Type": _CONTENT_TYPES[warc_type],
        }
        record = format_record(fields, block)
        yield warc_type, record_id, source_id, target_uri, block_digest, payload_digest, digests_ok, record, error


def _verify_digests(source: Message, response: Message) -> bool | None:
    """Verify the block and payload digests. Crawlers hash either the chunked or the dechunked body, so accept both."""
    declared = source.get("WARC-Payload-Digest")
    payload_matches = digest_matches(declared, response.body) or digest_matches(
        declared, dechunk_body(response)
    )
    results = {
        digest_matches(source.get("WARC-Block-Digest"), source.body),
        payload_matches,
    } - {None}
    return all(results) if results else None


def _make_record_id(warc_type: str, source_id: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}')}>"
