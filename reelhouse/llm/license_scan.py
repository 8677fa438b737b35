"""Detect license statements in documents and report their coverage and spans.

Texts and templates are reduced to winnowed fingerprints of word bigrams (Schleimer et al., 2003).
An inverted index of template fingerprints identifies candidate regions in each text, and only those
regions are aligned word by word against the template. Case, punctuation, line breaks and comment
markers are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelhouse.llm.alignment import banded_alignment
from reelhouse.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    sanitize_text,
    with_computed_columns,
)
from reelhouse.llm.license_templates import Template, standard_templates
from reelhouse.llm.words import EncodedWords

# Texts are winnowed so that any shared run of three words yields a shared fingerprint. Long
# templates use wider windows, which select a subset of the same fingerprints.
_NGRAM_SIZE = 2
_TEXT_WINDOW = 2
_MAX_WINDOW = 6
_MIN_TEMPLATE_WORDS = _NGRAM_SIZE + _TEXT_WINDOW - 1

_MAX_BAND_WIDTH = 40
_WORD = re.compile(r"[^\W_]+")
_MATCH_SCHEMA = (
    "struct<license: string, kind: string, coverage: double, matched_words: long,"
    " span_start: long, span_end: long, matched_text: string>"
)


class Match(NamedTuple):
    license: str
    kind: str
    coverage: float
    matched_words: int
    span_start: int
    span_end: int
    matched_text: str


def scan_licenses(
    documents: DataFrame,
    *,
    text_column: str = "text",
    templates: Sequence[Template] | None = None,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Add a ``licenses`` column with a :class:`Match` per statement in the full text, in order.

    ``coverage`` is the fraction of a template's words that matched. Spans are zero-based code point
    offsets from ``span_start`` to ``span_end`` (exclusive). When matches overlap, the one with the
    best alignment score is kept; ties are broken by higher coverage, then by template order.

    A null or empty text has no matches. Rows are processed independently. An existing ``licenses``
    column is replaced and all others are preserved. Empty input returns no rows. The index is
    serialised with the tasks, and its size depends only on the templates.
    """
    index = TemplateIndex(
        standard_templates() if templates is None else templates, min_coverage
    )
    fields = f"licenses array<{_MATCH_SCHEMA}>"

    def scan_batch(texts: pa.Array) -> list[list[list[Match]]]:
        return [index.scan(texts)]

    return with_computed_columns(
        documents, sanitize_text(text_column), fields, lambda: scan_batch
    )


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct positions of the sliding-window minima, taking the rightmost on ties."""
    n_windows = max(len(hashes) - window + 1, 0)
    min_hashes = hashes[:n_windows]
    positions = np.arange(n_windows)
    for shift in range(1, window):
        shifted = hashes[shift : shift + n_windows]
        positions = np.where(
            shifted <= min_hashes, np.arange(shift, shift + n_windows), positions
        )
        min_hashes = np.minimum(min_hashes, shifted)
    return positions[run_offsets(positions)[:-1]]


class TemplateIndex:
    """An inverted index from each fingerprint to the templates and positions where it occurs."""

    def __init__(self, templates: Sequence[Template], min_coverage: float) -> None:
        self._templates = list(templates)
        self._min_coverage = min_coverage
        self._words = [_words(template.text) for template in templates]
        self._essential = [set(_words(template.essential)) for template in templates]
        if min(map(len, self._words), default=0) < _MIN_TEMPLATE_WORDS:
            raise ValueError(
                f"need templates of at least {_MIN_TEMPLATE_WORDS} words each"
            )

        texts = pa.array([template.text for template in templates])
        hashes, offsets = EncodedWords.alphanumeric(texts).gram_hashes(_NGRAM_SIZE)
        winnowed = []
        for start, stop in pairwise(offsets):
            window = np.clip((stop - start) // 8, _TEXT_WINDOW, _MAX_WINDOW)
            winnowed.append(start + winnow(hashes[start:stop], window))
        entries = np.concatenate(winnowed)
        entries = entries[np.argsort(hashes[entries], kind="stable")]
        self._offsets = run_offsets(hashes[entries])
        self._fingerprints = hashes[entries[self._offsets[:-1]]]
        self._holders = offsets_to_parent_indices(offsets)[entries]
        self._places = entries - offsets[self._holders]
        # A fingerprint matches only if all of its words do. Require half of the expected hits.
        expected_hits = min_coverage**_NGRAM_SIZE * np.array(
            [len(positions) for positions in winnowed]
        )
        self._needed = np.ceil(expected_hits / 2)

    def scan(self, texts: pa.Array) -> list[list[Match]]:
        matches: list[list[Match]] = [[] for _ in range(len(texts))]
        for row, candidates in groupby(self._candidates(texts), key=itemgetter(0)):
            text = texts[row].as_py()
            words = _words(text)
            alignments = [
                self._align(words, *candidate[1:]) for candidate in candidates
            ]
            matches[row] = self._best_matches(text, list(filter(None, alignments)))
        return matches

    def _candidates(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """Yield the row, template id and diagonal bounds of bands with enough fingerprint hits."""
        hashes, offsets = EncodedWords.alphanumeric(texts).gram_hashes(_NGRAM_SIZE)
        positions = winnow(hashes, _TEXT_WINDOW)
        list_ids = (
            pc.index_in(hashes[positions], pa.array(self._fingerprints))
            .fill_null(-1)
            .to_numpy()
        )
        positions = positions[list_ids >= 0]
        list_ids = list_ids[list_ids >= 0]
        hit_offsets = lengths_to_offsets(np.diff(self._offsets)[list_ids])
        hits = offsets_to_parent_indices(hit_offsets)
        entries = (
            self._offsets[list_ids[hits]] + np.arange(len(hits)) - hit_offsets[hits]
        )
        rows = np.searchsorted(offsets, positions[hits], side="right") - 1
        template_ids = self._holders[entries]
        diagonals = positions[hits] - offsets[rows] - self._places[entries]

        order = np.lexsort((diagonals, template_ids, rows))
        rows = rows[order]
        template_ids = template_ids[order]
        diagonals = diagonals[order]
        runs = run_offsets(rows, template_ids)
        for run in np.flatnonzero(
            np.diff(runs) >= self._needed[template_ids[runs[:-1]]]
        ):
            row = int(rows[runs[run]])
            template_id = int(template_ids[runs[run]])
            for band in self._bands(
                template_id, diagonals[runs[run] : runs[run + 1]].tolist()
            ):
                yield row, template_id, *band

    def _bands(
        self, template_id: int, diagonals: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield a band around each group of nearby diagonals with enough fingerprint hits."""
        slack = min(len(self._words[template_id]) // 4 + 1, _MAX_BAND_WIDTH)
        start = end = 0
        while start < len(diagonals):
            while end < len(diagonals) and diagonals[end] <= diagonals[start] + slack:
                end += 1
            if end - start >= self._needed[template_id]:
                yield diagonals[start] - slack, diagonals[end - 1] + slack
                start = end
            else:
                start += 1

    def _align(
        self, words: list[str], template_id: int, min_diagonal: int, max_diagonal: int
    ) -> tuple | None:
        """Align a template against ``words`` within a diagonal band.

        Return the sort key, template id, matched word count and first and last matched positions,
        or None if coverage is too low or a required word is missing.
        """
        pattern = self._words[template_id]
        required_words = self._essential[template_id]
        if not required_words.issubset(
            words[max(min_diagonal, 0) : max_diagonal + len(pattern)]
        ):
            return None
        score, matched = banded_alignment(pattern, words, min_diagonal, max_diagonal)
        coverage = len(matched) / len(pattern)
        if coverage < self._min_coverage or required_words - {
            pattern[i] for i, _ in matched
        }:
            return None
        return (
            (-score, -coverage),
            template_id,
            len(matched),
            matched[0][1],
            matched[-1][1],
        )

    def _best_matches(self, text: str, alignments: list[tuple]) -> list[Match]:
        spans = [word.span() for word in _WORD.finditer(text)] if alignments else []
        is_covered = np.zeros(len(spans), bool)
        matches = []
        for _, template_id, count, first, last in sorted(alignments):
            if not is_covered[first : last + 1].any():
                is_covered[first : last + 1] = True
                license, kind, *_ = self._templates[template_id]
                start, end = spans[first][0], spans[last][1]
                coverage = count / len(self._words[template_id])
                matches.append(
                    Match(license, kind, coverage, count, start, end, text[start:end])
                )
        return sorted(matches, key=lambda match: match.span_start)


def _words(text: str) -> list[str]:
    return [word.lower() for word in _WORD.findall(text)]
