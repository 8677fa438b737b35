"""Metadata (WAT) and plain-text (WET) records derived from WARC response records.

Both reference the source response in ``WARC-Refers-To``. Their record IDs are derived
deterministically from that response, so reruns produce byte-identical output.
"""

from __future__ import annotations

import codecs
import json
import re
import uuid
import zlib
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import to_batch_function, with_computed_columns
from reelhouse.llm.markup import BLOCK_TAGS, BREAK_TAGS, parse_attributes, plain, tags
from reelhouse.llm.warc import (
    Message,
    digest,
    digest_matches,
    parse_record,
    serialize_record,
)

_DERIVATIVES_SCHEMA_DDL = (
    "problem string, refers_to string, target_uri string, http_status int, payload_digest string,"
    " digests_match boolean, metadata_id string, metadata binary, conversion_id string,"
    " conversion binary"
)

_STATUS_LINE = re.compile(r"(HTTP/\S+) +([0-9]{3})\b *(.*)")
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]{1,15})[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_HTML_TYPES = ("text/html", "application/xhtml+xml")
_LINE_TAGS = BREAK_TAGS | BLOCK_TAGS | {f"/{tag}" for tag in BLOCK_TAGS}

# Maps each HTML tag to the attribute that holds its URL.
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}


class Derivatives(NamedTuple):
    problem: str | None
    refers_to: str | None = None
    target_uri: str | None = None
    http_status: int | None = None
    payload_digest: str | None = None
    digests_match: bool | None = None
    metadata_id: str | None = None
    metadata: bytes | None = None
    conversion_id: str | None = None
    conversion: bytes | None = None


def build_derivatives(
    records_df: DataFrame,
    *,
    record_column: str = "record",
    max_unpacked_bytes: int = 1 << 28,
) -> DataFrame:
    """Add ``metadata`` and ``conversion`` records for each response, plus columns to index them by.

    The metadata record holds JSON with all WARC and HTTP headers, the digests, and the title, meta
    tags and links of an HTML page. The conversion record holds all visible text as UTF-8, one line
    per block. ``digests_match`` indicates whether the response's declared digests are valid, and
    is null if it declares none. See :class:`Derivatives` for the full list of added columns.

    No rows are dropped; ``problem`` explains why a derived record is missing. Both records are
    null for ``malformed`` (null, empty or truncated input) and ``not_a_response`` (other record
    types). Only metadata is produced for ``not_http``, ``not_text`` and ``undecodable``; the last
    includes bodies that decompress to more than ``max_unpacked_bytes``.

    An empty body yields empty text, and duplicate rows yield identical records. Input columns are
    preserved unless their names collide with the added ones. Empty input yields empty output.
    """
    batch_fn = to_batch_function(
        partial(derive_records, max_unpacked_bytes=max_unpacked_bytes)
    )
    return with_computed_columns(
        records_df,
        F.col(record_column).cast("binary"),
        _DERIVATIVES_SCHEMA_DDL,
        lambda: batch_fn,
    )


def derive_records(
    record: bytes | None, max_unpacked_bytes: int = 1 << 28
) -> Derivatives:
    source = parse_record(record or b"")
    warc_headers = source.by_name() if source else {}
    source_id = warc_headers.get("warc-record-id")
    target_uri = warc_headers.get("warc-target-uri")
    if not source_id:
        return Derivatives("malformed")
    if warc_headers.get("warc-type", "").lower() != "response":
        return Derivatives("not_a_response", source_id, target_uri)

    response = _HttpResponse.read(source.body, max_unpacked_bytes)
    digest_checks = (
        digest_matches(warc_headers.get("warc-block-digest"), source.body),
        response.matches(warc_headers.get("warc-payload-digest")),
    )
    digests_valid = (
        None if digest_checks == (None, None) else False not in digest_checks
    )
    payload_digest = warc_headers.get("warc-payload-digest") or digest(response.payload)
    metadata_id = _derived_id(source_id, "metadata")
    conversion_id = (
        None if response.text is None else _derived_id(source_id, "conversion")
    )
    envelope = {
        "Format": source.first_line,
        "WARC-Header-Metadata": _headers_to_dict(source.headers),
        "Payload-Metadata": {
            "Actual-Content-Length": len(source.body),
            "Block-Digest": warc_headers.get("warc-block-digest")
            or digest(source.body),
            "Entity-Digest": payload_digest,
            "Digests-Match": digests_valid,
            "HTTP-Response-Metadata": response.description,
        },
    }

    def build_record(
        warc_type: str,
        record_id: str,
        concurrent_id: str | None,
        content_type: str,
        block: str,
    ) -> bytes:
        headers = [
            ("WARC-Type", warc_type),
            ("WARC-Record-ID", record_id),
            ("WARC-Refers-To", source_id),
            ("WARC-Concurrent-To", concurrent_id),
            ("WARC-Target-URI", target_uri),
            ("WARC-Date", warc_headers.get("warc-date")),
            ("WARC-Truncated", warc_headers.get("warc-truncated")),
            ("WARC-Refers-To-Payload-Digest", payload_digest),
            ("Content-Type", content_type),
        ]
        return serialize_record(headers, block.encode("utf-8", "replace"))

    metadata_json = json.dumps({"Envelope": envelope})
    metadata = build_record(
        "metadata", metadata_id, conversion_id, "application/json", metadata_json
    )
    conversion = conversion_id and build_record(
        "conversion", conversion_id, None, "text/plain; charset=utf-8", response.text
    )
    index_fields = (
        response.problem,
        source_id,
        target_uri,
        response.status,
        payload_digest,
        digests_valid,
    )
    return Derivatives(*index_fields, metadata_id, metadata, conversion_id, conversion)


class _HttpResponse(NamedTuple):
    """A parsed HTTP response with its raw body (``sent``), dechunked ``payload`` and text."""

    sent: bytes
    payload: bytes
    problem: str | None
    status: int | None = None
    description: dict[str, Any] | None = None
    text: str | None = None

    @classmethod
    def read(cls, block: bytes, max_unpacked_bytes: int) -> _HttpResponse:
        message = Message.parse(block)
        if not (status_line := _STATUS_LINE.match(message.first_line)):
            return cls(block, block, "not_http")
        version, status, reason = status_line.groups()
        headers = message.by_name()
        is_chunked = "chunked" in headers.get("transfer-encoding", "").lower()
        payload = _decode_chunked_body(message.body) if is_chunked else message.body
        http_metadata = {
            "Response-Message": {
                "Version": version,
                "Status": status,
                "Reason": reason,
            },
            "Headers": _headers_to_dict(message.headers),
            "Entity-Length": len(payload),
        }
        response = cls(message.body, payload, None, int(status), http_metadata)

        content_type = headers.get("content-type", "text/html").lower()
        if not content_type.startswith(("text/", *_HTML_TYPES)):
            return response._replace(problem="not_text")
        content = _decompress_payload(
            payload, headers.get("content-encoding", ""), max_unpacked_bytes
        )
        if content is None:
            return response._replace(problem="undecodable")
        text = _decode_text(content, content_type)
        if content_type.startswith(_HTML_TYPES):
            http_metadata["HTML-Metadata"], text = _parse_html(text)
        return response._replace(text=text)

    def matches(self, payload_digest: str | None) -> bool | None:
        """Check whether the digest matches either the dechunked payload or the raw body.

        Crawlers differ on whether the digest of a chunked body covers the chunk sizes.
        """
        return digest_matches(payload_digest, self.payload) or digest_matches(
            payload_digest, self.sent
        )


def _derived_id(source_id: str, warc_type: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id}#{warc_type}').urn}>"


def _headers_to_dict(headers: list[tuple[str, str]]) -> dict[str, str | list[str]]:
    """Convert headers to a JSON-serializable dict, collecting repeated headers into lists."""
    values_by_name: dict[str, list[str]] = {}
    for name, value in headers:
        values_by_name.setdefault(name, []).append(value)
    return {
        name: values[0] if len(values) == 1 else values
        for name, values in values_by_name.items()
    }


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, tolerating truncated input.

    If no chunks are found, the body is returned unchanged: some crawlers keep the
    ``Transfer-Encoding`` header but store the body already dechunked.
    """
    chunks, position = [], 0
    while size_line := _CHUNK_SIZE.match(body, position):
        position = size_line.end() + int(size_line[1], 16)
        chunks.append(body[size_line.end() : position])
        if position == size_line.end():
            break
    return b"".join(chunks) if chunks else body


def _decompress_payload(payload: bytes, encoding: str, max_bytes: int) -> bytes | None:
    if encoding.lower() in ("", "identity") or not payload:
        return payload
    if encoding.lower() in ("gzip", "x-gzip", "deflate"):
        # Auto-detect a gzip or zlib header first, then fall back to raw deflate.
        for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
            try:
                content = zlib.decompressobj(window_bits).decompress(
                    payload, max_bytes + 1
                )
            except zlib.error:
                continue
            return content if len(content) <= max_bytes else None
    return None


def _decode_text(content: bytes, content_type: str) -> str:
    """Decode using the first charset found in the BOM, header or page, falling back to UTF-8."""
    bom_charsets = [
        name for bom, name in _BYTE_ORDER_MARKS.items() if content.startswith(bom)
    ]
    charset_match = _CHARSET.search(content_type.encode()) or _CHARSET.search(
        content, 0, 1024
    )
    charset = (
        bom_charsets[0]
        if bom_charsets
        else charset_match[1].decode() if charset_match else "utf-8"
    )
    try:
        return content.decode(charset, "replace")
    except (LookupError, UnicodeError):
        return content.decode("utf-8", "replace")


def _parse_html(html: str) -> tuple[dict[str, Any], str]:
    """Extract a page's metadata (title, meta tags, links) and its visible text, title first.

    Anchor text ends at the closing tag or, if that is missing, at the next anchor or end of page.
    """
    title, metas, links, lines = "", [], [], [[]]
    anchors: list[tuple[dict[str, str], list[str]]] = []
    anchor_parts: list[str] | None = None
    for tag, attribute_text, raw_content, text in tags(html):
        if tag in ("a", "/a"):
            anchor_parts = None
        if tag in _LINE_TAGS:
            if anchor_parts:
                anchor_parts.append(" ")
            if lines[-1]:
                lines.append([])
        elif tag in _LINK_ATTRIBUTES:
            attribute = _LINK_ATTRIBUTES[tag]
            if attribute_text and (
                url := parse_attributes(attribute_text).get(attribute)
            ):
                links.append({"path": f"{tag.upper()}@/{attribute}", "url": url})
                if tag == "a":
                    anchor_parts = []
                    anchors.append((links[-1], anchor_parts))
        elif tag == "meta":
            metas.append(parse_attributes(attribute_text))
        elif tag == "title" and not title:
            title = plain(raw_content or "")
        if text:
            lines[-1].append(text)
            if anchor_parts is not None:
                anchor_parts.append(text)
    for link, text_parts in anchors:
        if text := plain("".join(text_parts)):
            link["text"] = text
    visible_lines = filter(None, [title, *(plain("".join(line)) for line in lines)])
    return {"Head": {"Title": title, "Metas": metas}, "Links": links}, "\n".join(
        visible_lines
    )
