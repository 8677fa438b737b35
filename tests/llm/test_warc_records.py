"""Tests for individual WARC records with malicious headers. All records are synthetic."""

from __future__ import annotations

import gzip
import tracemalloc

import pyarrow as pa
import pytest

from reelhouse.llm import warc


@pytest.mark.parametrize("line_break", ["\n", "\r", "\r\n", "\n\n"])
def test_serialization_prevents_header_injection(line_break):
    target_uri = f"https://example.com/{line_break}Content-Length: 1"
    record = warc.parse_record(
        warc.serialize_record([("WARC-Target-URI", target_uri)], b"whole")
    )
    assert record.body == b"whole"
    assert record.by_name()["warc-target-uri"].split() == target_uri.split()


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_corrupt_content_length_stops_parsing_without_large_allocation(pack):
    valid_record = warc.serialize_record([("WARC-Type", "resource")], b"whole")
    content = pa.py_buffer(
        pack(valid_record + b"WARC/1.1\r\nContent-Length: 9999999999\r\n\r\nshort")
    )
    tracemalloc.start()
    try:
        assert list(warc._split_file(content)) == [valid_record, None]
        assert tracemalloc.get_traced_memory()[1] < 50_000_000
    finally:
        tracemalloc.stop()
