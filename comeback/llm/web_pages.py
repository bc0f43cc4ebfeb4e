"""Extract page text, title and links from HTTP responses."""

from __future__ import annotations

import codecs
import html
import re
import zlib
from typing import NamedTuple

from comeback.llm.warc import Message

# Guard against decompression bombs: a response that expands beyond this limit is reported as an error.
MAX_UNPACKED_BYTES = 64 << 20

# Elements that start a new line of text.
_BLOCKS = frozenset(
    "address article aside blockquote br dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header "
    "hr li main nav ol option p pre section table td th tr ul".split()
)
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
# Unclosed constructs match to the end of the input, so malformed pages cannot cause excessive backtracking.
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
        | (script|style|template|noscript|title)(?![^\s/>]){_ATTRIBUTES}>?(.*?)(?:</\1[^>]*+>?|\Z)
        | (/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?
        | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_HREF = re.compile(
    r"""(?<![\w-])href\s*+=\s*+(?:"([^"]*)|'([^']*)|(\S*))""", re.IGNORECASE
)
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE | re.ASCII)
_CHUNK_HEAD = re.compile(rb"\s*+([0-9a-fA-F]++)[^\n]*+\n")
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}


class Page(NamedTuple):
    text: str
    title: str | None = None
    links: tuple[str, ...] = ()


def read_page(response: Message) -> Page | None:
    """Parse an HTML or plain-text response; return None for other types. Raise ValueError if decompression fails."""
    content_type = response.get("Content-Type") or "text/html"
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("text/html", "application/xhtml+xml", "text/plain"):
        return None
    content = _decode(
        _decompress(dechunk_body(response), response.get("Content-Encoding")),
        content_type,
    )
    return Page(content) if media_type == "text/plain" else parse_html(content)


def parse_html(markup: str) -> Page:
    """Extract the visible text (one line per block element, whitespace collapsed), first title and all link targets."""
    lines, title, links, offset = [[]], None, [], 0
    for tag in _MARKUP.finditer(markup):
        lines[-1].append(markup[offset : tag.start()])
        offset = tag.end()
        hidden_tag, content, tag_name, attributes = tag.groups("")
        tag_name = tag_name.lower()
        if tag_name.removeprefix("/") in _BLOCKS:
            lines.append([])
        elif tag_name == "a" and (href := _HREF.search(attributes)):
            links.append(href[href.lastindex].strip().replace("&amp;", "&"))
        elif title is None and hidden_tag.lower() == "title":
            title = _normalize_text(content)
    lines[-1].append(markup[offset:])
    return Page(
        "\n".join(filter(None, (_normalize_text("".join(line)) for line in lines))),
        title,
        tuple(links),
    )


def dechunk_body(response: Message) -> bytes:
    """Decode a chunked body. Some crawlers dechunk but keep the header, so unchunked bodies are returned unchanged."""
    body, chunks, offset = response.body, [], 0
    if "chunked" in (response.get("Transfer-Encoding") or "").lower():
        while chunk_header := _CHUNK_HEAD.match(body, offset):
            if not (size := int(chunk_header[1], 16)):
                return b"".join(chunks)
            offset = min(chunk_header.end() + size, len(body))
            chunks.append(body[chunk_header.end() : offset])
    return body


def _decompress(payload: bytes, encoding: str | None) -> bytes:
    encoding = (encoding or "identity").lower()
    if encoding == "identity" or not payload:
        return payload
    if encoding not in ("gzip", "x-gzip", "deflate"):
        raise ValueError(f"the content encoding {encoding} is not supported")
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 32)
    try:
        content = decompressor.decompress(payload, MAX_UNPACKED_BYTES)
    except zlib.error as exc:
        raise ValueError("the compressed body is damaged") from exc
    if not decompressor.eof:
        raise ValueError(
            "the compressed body is cut short or unpacks to too many bytes"
        )
    return content


def _decode(content: bytes, content_type: str) -> str:
    """Decode with the first usable charset from the BOM, the Content-Type header or the page, defaulting to UTF-8."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    for charset in (
        *bom_charsets,
        *_CHARSET.findall(content_type),
        *_CHARSET.findall(content[:1024].decode("latin-1")),
    ):
        try:
            return content.decode(charset, "replace").encode(errors="replace").decode()
        except (LookupError, UnicodeError):
            continue
    return content.decode(errors="replace")


def _normalize_text(fragment: str) -> str:
    # Truncate character references to eight digits (already outside Unicode), as int() rejects thousands of digits.
    return (
        " ".join(
            html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", fragment)).split()
        )
        if fragment
        else ""
    )
