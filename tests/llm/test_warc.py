"""Test WARC derivative records and archive files. All pages and addresses are synthetic; some are deliberately corrupted."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json

import pytest

from comeback.llm import web_pages
from comeback.llm.warc import Message, parse_record, read_records, write_records
from comeback.llm.warc_derivatives import build_derivatives, derive_archive
from comeback.session import create_small_df
from tests.compare import collect_records, collect_tuples
from tests.llm.corpora import with_conflicting_columns

SAMPLE_HTML = (
    '<!DOCTYPE html><TITLE>A &amp; B</TITLE><style>p{}</style><script>var t="</p>";</script><!-- <p>hidden -->'
    "<h1>Caf&eacute;</h1><p>One <b>bo</b>ld\n  word, 1 < 2<br>"
    """<a title="a > b" data-href=no HREF='/x?a=1&amp;copy=2'>next</a>"""
).encode()


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def http(body: bytes, *fields: str) -> bytes:
    return "\r\n".join(["HTTP/1.1 200 OK", *fields, "", ""]).encode() + body


def record(record_id: int, block: bytes, *fields: str, kind: str = "response") -> bytes:
    base_fields = [
        f"WARC-Type: {kind}",
        f"WARC-Record-ID: <urn:test:{record_id}>",
        "WARC-Date: 2020-01-02T03:04:05Z",
    ]
    header_lines = [
        "WARC/1.0",
        *base_fields,
        f"WARC-Target-URI: http://example.org/{record_id}",
        *fields,
        f"content-length: {len(block)}",
    ]
    return "\r\n".join([*header_lines, "", ""]).encode() + block + b"\r\n\r\n"


def collect_derivatives(spark, *sources: bytes | None) -> list[dict]:
    records_df = with_conflicting_columns(
        create_small_df(spark, enumerate(sources), "place long, record binary")
    )
    return collect_records(
        build_derivatives(records_df, "place").orderBy("key", "warc_type")
    )


def test_derivatives_reference_source_response_and_preserve_headers_and_digests(spark):
    block = http(
        SAMPLE_HTML,
        "Content-Type: text/html",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2;",
        "\tfolded",
    )
    source = record(
        7,
        block,
        f"WARC-Block-Digest: {sha1(block)}",
        f"WARC-Payload-Digest: {sha1(SAMPLE_HTML)}",
    )
    text_row, metadata_row = collect_derivatives(spark, source)
    for row in (text_row, metadata_row):
        parsed = parse_record(row["record"])
        assert row["record"].endswith(parsed.body + b"\r\n\r\n")
        assert parsed.get("WARC-Type") == row["warc_type"]
        assert parsed.get("WARC-Refers-To") == row["refers_to"] == "<urn:test:7>"
        assert (
            parsed.get("WARC-Target-URI") == row["target_uri"] == "http://example.org/7"
        )
        assert (
            parsed.get("WARC-Block-Digest") == row["block_digest"] == sha1(parsed.body)
        )
        assert parsed.get("WARC-Date") == "2020-01-02T03:04:05Z"
        assert (
            row["source_payload_digest"],
            row["source_digests_ok"],
            row["error"],
        ) == (sha1(SAMPLE_HTML), True, None)
    assert (
        parse_record(text_row["record"]).body.decode()
        == "Café\nOne bold word, 1 < 2\nnext"
    )
    metadata = json.loads(parse_record(metadata_row["record"]).body)
    assert metadata["warc"]["fields"] == list(map(list, parse_record(source).fields))
    assert metadata["http"]["fields"][1:] == [
        ["Set-Cookie", "a=1"],
        ["Set-Cookie", "b=2; folded"],
    ]
    assert metadata["page"] == {
        "title": "A & B",
        "links": ["/x?a=1&copy=2"],
        "text_record": text_row["record_id"],
    }
    assert text_row["record_id"] != metadata_row["record_id"]


def test_handles_malformed_and_edge_case_records(spark):
    large_record = record(1, http(b"<p>" + b"word " * 400_000))
    rows = collect_derivatives(
        spark,
        None,
        b"",
        large_record[:-10],
        record(2, b"GET / HTTP/1.1", kind="request"),
        record(3, http(b"\x89PNG", "Content-Type: image/png")),
        record(4, b"example.org. 60 IN A 192.0.2.1"),
        record(5, http(b"not gzip", "Content-Encoding: gzip")),
        record(6, http(b""), f"WARC-Payload-Digest: {sha1(b'other')}"),
        large_record,
        large_record,
    )
    assert [
        (row["key"], row["warc_type"], row["source_digests_ok"], row["error"])
        for row in rows[:-4]
    ] == [
        (0, None, None, "not a WARC record"),
        (1, None, None, "not a WARC record"),
        (2, None, None, "the block is cut short"),
        (4, "metadata", None, None),
        (5, "metadata", None, None),
        (6, "metadata", None, "the compressed body is damaged"),
        (7, "conversion", False, None),
        (7, "metadata", False, None),
    ]
    assert [row["record"] for row in rows[-4:-2]] == [
        row["record"] for row in rows[-2:]
    ]
    assert parse_record(rows[-2]["record"]).body.split() == [b"word"] * 400_000
    assert collect_derivatives(spark) == []


@pytest.mark.parametrize(
    "response",
    [
        http(b"caf\xe9", "Content-Type: text/plain; charset=ISO-8859-1"),
        http(
            b"<meta charset='cp1252'>caf\xe9",
            "Content-Type: text/html; charset=nonsense",
        ),
        http("café".encode("utf-16"), "Content-Type: text/html; charset=utf-8"),
        http(gzip.compress("café".encode()), "Content-Encoding: gzip"),
        http(
            b"2\r\nca\r\n3;note\r\nf\xc3\xa9\r\n0\r\n\r\n", "Transfer-Encoding: chunked"
        ),
        http("café\n".encode(), "Transfer-Encoding: chunked"),
        http(b"caf&#" + b"0" * 5000 + b"233;"),
    ],
    ids=range(7),
)
def test_bodies_are_decompressed_and_decoded(response):
    assert web_pages.read_page(Message.parse(response)).text == "café"


def test_oversized_decompressed_body_raises_instead_of_truncating(monkeypatch):
    monkeypatch.setattr(web_pages, "MAX_UNPACKED_BYTES", 100)
    with pytest.raises(ValueError, match="too many bytes"):
        web_pages.read_page(
            Message.parse(http(gzip.compress(b"a" * 1000), "Content-Encoding: gzip"))
        )


@pytest.mark.parametrize("opening", ["<a ", "<!--", "<script>", "<a b='", "<title "])
def test_unclosed_markup_parses_in_linear_time(opening):
    assert web_pages.parse_html("seen" + opening * 200_000).text == "seen"


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_records_round_trip_through_files(spark, tmp_path, compression):
    sources = [
        record(1, bytes(range(256))),
        record(2, record(3, b"nested")),
        record(4, b""),
    ]
    records_df = create_small_df(
        spark, zip([*sources, None]), "record binary"
    ).coalesce(2)
    write_records(records_df, f"{tmp_path}/out", compression)
    assert collect_tuples(
        read_records(spark, f"{tmp_path}/out").select("record", "error")
    ) == [(source, None) for source in sources]


def test_derive_archive_writes_wat_and_wet_files_and_reports_errors(spark, tmp_path):
    (tmp_path / "in").mkdir()
    sources = [record(1, b"", kind="warcinfo"), record(2, http(b"<p>a"))]
    sources.append(record(3, http(b"b"), "WARC-Block-Digest: md5:0"))
    (tmp_path / "in/by_record.warc.gz").write_bytes(
        b"".join(map(gzip.compress, sources))
    )
    (tmp_path / "in/cut.warc").write_bytes(
        record(4, http(b"c")) + record(5, http(b"lost"))[:-6]
    )
    errors_df = derive_archive(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert collect_tuples(errors_df.drop("path")) == [
        (1, "the block is cut short"),
        (2, "a digest does not hold"),
    ]
    wet_records = [
        parse_record(raw)
        for (raw,) in collect_tuples(
            read_records(spark, f"{tmp_path}/out/wet").select("record")
        )
    ]
    assert sorted(wet_record.body for wet_record in wet_records) == [b"a", b"b", b"c"]
    assert read_records(spark, f"{tmp_path}/out/wat").count() == 3
