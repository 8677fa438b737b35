"""Banded Smith-Waterman local alignment of two word sequences."""

from __future__ import annotations

from collections.abc import Sequence

MATCH, MISMATCH, GAP = 2, -1, -1


def banded_alignment(
    pattern: Sequence[str], text: Sequence[str], min_diagonal: int, max_diagonal: int
) -> tuple[int, list[tuple[int, int]]]:
    """Return the best score and the (``pattern``, ``text``) index pairs of the matched words.

    Only pairs whose diagonal (text index minus pattern index) is between ``min_diagonal`` and
    ``max_diagonal`` inclusive are aligned, so the cost is O(pattern length * band width).
    """
    band_width = max_diagonal - min_diagonal + 1
    # scores[i][k] corresponds to pattern[i - 1] and text[i - 1 + min_diagonal + k]. Each row ends
    # with a sentinel zero, which serves as the out-of-band neighbour on both sides.
    scores = [[0] * (band_width + 1)]
    best_score, best_cell = 0, (0, 0)
    for position, word in enumerate(pattern):
        prev_row = scores[-1]
        row = [0] * (band_width + 1)
        offset = position + min_diagonal
        for k in range(max(-offset, 0), min(len(text) - offset, band_width)):
            diagonal_score = prev_row[k] + (
                MATCH if text[offset + k] == word else MISMATCH
            )
            row[k] = score = max(
                diagonal_score, prev_row[k + 1] + GAP, row[k - 1] + GAP, 0
            )
            if score > best_score:
                best_score, best_cell = score, (position + 1, k)
        scores.append(row)

    (i, k), matches = best_cell, []
    while score := scores[i][k]:
        is_match = pattern[i - 1] == text[i - 1 + min_diagonal + k]
        if score == scores[i - 1][k] + (MATCH if is_match else MISMATCH):
            i -= 1
            if is_match:
                matches.append((i, i + min_diagonal + k))
        elif score == scores[i - 1][k + 1] + GAP:
            i, k = i - 1, k + 1
        else:
            k -= 1
    return best_score, matches[::-1]
