"""WARC tests using synthetic records, some of which are intentionally corrupted."""

from __future__ import annotations

import gzip
import hashlib
import json

import pytest

from reelhouse.llm.warc import (
    digest,
    digest_matches,
    parse_record,
    read_warc,
    serialize_record,
    write_warc,
)
from reelhouse.llm.warc_derivatives import build_derivatives, derive_records
from tests.llm.support import create_df
from tests.support import assert_rows, collect_sorted_rows

SOURCE_ID = "<urn:uuid:00000000-0000-4000-8000-000000000001>"
PAGE = (
    "<title>Caf&eacute;</title><meta name=robots content=all><script src=/a.js>x='<p>'</script>"
    "<h1>Menu</h1><p>Tea &amp; <a href='/cake?a=1&amp;b=2'>crème</a><br>Open</p>"
)
TEXT = "Café\nMenu\nTea & crème\nOpen"


def response(body=PAGE.encode(), *http_headers, **warc_headers):
    lines = ["HTTP/1.1 200 OK", *(http_headers or ["Content-Type: text/html"]), "", ""]
    headers = {
        "Type": "response",
        "Record_ID": SOURCE_ID,
        "Date": "2026-01-02T03:04:05Z",
    }
    headers |= {"Target_URI": "https://example.org/", **warc_headers}
    header_pairs = [
        (f"WARC-{name.replace('_', '-')}", value) for name, value in headers.items()
    ]
    return serialize_record(header_pairs, "\r\n".join(lines).encode() + body)


def chunked(body):
    return b"5;note\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        body[:5],
        len(body) - 5,
        body[5:],
    )


def test_derived_records_reference_source_and_have_valid_block_digests():
    payload_digest = "sha256:" + hashlib.sha256(PAGE.encode()).hexdigest()
    derived = derive_records(response(Payload_Digest=payload_digest))
    metadata = parse_record(derived.metadata)
    conversion = parse_record(derived.conversion)
    assert derived[:6] == (
        None,
        SOURCE_ID,
        "https://example.org/",
        200,
        payload_digest,
        True,
    )
    assert conversion.body.decode() == TEXT
    assert (
        metadata.by_name()["warc-concurrent-to"]
        == derived.conversion_id
        != derived.metadata_id
    )
    for record_type, record in {"metadata": metadata, "conversion": conversion}.items():
        headers = record.by_name()
        assert (headers["warc-type"], headers["warc-refers-to"]) == (
            record_type,
            SOURCE_ID,
        )
        assert headers["warc-record-id"] == getattr(derived, f"{record_type}_id")
        assert headers["warc-date"] == "2026-01-02T03:04:05Z"
        assert headers["warc-refers-to-payload-digest"] == payload_digest
        assert digest_matches(headers["warc-block-digest"], record.body)


def test_metadata_preserves_source_headers_and_links():
    source = response(
        PAGE.encode(), "X-Tag: a", "X-Tag: b,", "\tfolded", IP_Address="192.0.2.1"
    )
    envelope = json.loads(parse_record(derive_records(source).metadata).body)[
        "Envelope"
    ]
    assert envelope["WARC-Header-Metadata"] == dict(parse_record(source).headers)
    http_metadata = envelope["Payload-Metadata"]["HTTP-Response-Metadata"]
    assert http_metadata["Headers"] == {"X-Tag": ["a", "b, folded"]}
    assert http_metadata["HTML-Metadata"] == {
        "Head": {"Title": "Café", "Metas": [{"name": "robots", "content": "all"}]},
        "Links": [
            {"path": "SCRIPT@/src", "url": "/a.js"},
            {"path": "A@/href", "url": "/cake?a=1&b=2", "text": "crème"},
        ],
    }


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<a href=x>Read <b>the report</b></a> today", ["Read the report"]),
        (
            "<a href=x>un<b>bro</b><!-- no -->ken &amp;lt;<script>no</script></a>",
            ["unbroken &lt;"],
        ),
        ("<a href=x><h2>Tea</h2><p>hot<br>cold</p></a>", ["Tea hot cold"]),
        (
            "<a href=x>See <img src=y> this</a><a href=z> </a>no",
            ["See this", None, None],
        ),
        (
            "<a href=x>one <i>two<a name=y>no<a href=z>three <i>four",
            ["one two", "three four"],
        ),
    ],
    ids=["inline", "inside a word", "blocks", "image", "unclosed"],
)
def test_extracts_full_anchor_text(page, texts):
    metadata = parse_record(derive_records(response(page.encode())).metadata)
    http_metadata = json.loads(metadata.body)["Envelope"]["Payload-Metadata"][
        "HTTP-Response-Metadata"
    ]
    assert [
        link.get("text") for link in http_metadata["HTML-Metadata"]["Links"]
    ] == texts


@pytest.mark.parametrize(
    ("body", "headers"),
    [
        (chunked(PAGE.encode()), ["Transfer-Encoding: chunked"]),
        (PAGE.encode(), ["Transfer-Encoding: chunked"]),
        (
            chunked(gzip.compress(PAGE.encode(), mtime=0)),
            ["transfer-encoding: Chunked", "Content-Encoding: gzip"],
        ),
        (PAGE.encode("latin-1"), ['Content-Type: text/html; charset="ISO-8859-1"']),
        (b"<meta charset=cp1252>" + PAGE.encode("cp1252"), []),
        (PAGE.encode("utf-16"), []),
        (PAGE.encode(), ["Content-Type: text/html; charset=hex"]),
    ],
    ids=["chunked", "unchunked", "gzip", "header", "meta", "mark", "no charset"],
)
def test_decodes_transfer_and_character_encodings(body, headers):
    assert (
        parse_record(derive_records(response(body, *headers)).conversion).body.decode()
        == TEXT
    )


def test_flags_digest_mismatch_in_corrupted_response():
    assert derive_records(response().replace(b"Tea", b"Sea")).digests_match is False
    assert (
        derive_records(response(Payload_Digest=digest(b"other"))).digests_match is False
    )


@pytest.mark.parametrize(
    ("record", "problem", "has_metadata"),
    [
        (b"", "malformed", False),
        (response()[:-30], "malformed", False),
        (response(Record_ID=None), "malformed", False),
        (response(Type="request"), "not_a_response", False),
        (response().replace(b"HTTP/1.1", b"DNS reply"), "not_http", True),
        (response(b"\x89PNG", "Content-Type: image/png"), "not_text", True),
        (response(b"\xff\xff", "Content-Encoding: gzip"), "undecodable", True),
        (
            response(gzip.compress(b" " * 5000), "Content-Encoding: gzip"),
            "undecodable",
            True,
        ),
    ],
    ids=[
        "empty",
        "cut off",
        "no id",
        "request",
        "not http",
        "image",
        "corrupt",
        "bomb",
    ],
)
def test_unconvertible_record_reports_failure_reason(record, problem, has_metadata):
    derived = derive_records(record, max_unpacked_bytes=1000)
    assert (derived.problem, derived.conversion) == (problem, None)
    assert (derived.metadata is not None) == has_metadata


def test_build_derivatives_preserves_edge_case_rows(spark):
    sources = [
        None,
        response(b""),
        response(),
        response(),
        response(b"<p>word" * 300_000),
    ]
    records_df = create_df(
        spark, "record binary, problem int", [(record, 1) for record in sources]
    )
    assert_rows(
        build_derivatives(records_df),
        [(record, *derive_records(record)) for record in sources],
    )
    assert parse_record(derive_records(sources[1]).conversion).body == b""
    assert (
        parse_record(derive_records(sources[-1]).conversion).body.count(b"word")
        == 300_000
    )
    assert_rows(build_derivatives(records_df.limit(0)), [])


def test_files_round_trip_from_responses_to_conversions(spark, tmp_path):
    nested = response(
        response(), "Content-Type: text/plain", Record_ID="<urn:example:2>"
    )
    sources = [response(), nested]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/whole.warc.gz").write_bytes(b"".join(map(gzip.compress, sources)))
    (tmp_path / "in/cut.warc").write_bytes(b"stray\n" + sources[0] + nested[:-40])
    records_df = read_warc(spark, str(tmp_path / "in"))
    assert_rows(
        records_df.drop("file"),
        [(0, sources[0]), (1, nested), (0, sources[0]), (1, None)],
    )

    derived_df = build_derivatives(records_df)
    write_warc(derived_df, "conversion", str(tmp_path / "out"))
    written_df = read_warc(spark, str(tmp_path / "out")).select("record")
    assert collect_sorted_rows(written_df) == collect_sorted_rows(
        derived_df.select("conversion").dropna()
    )
