"""Extract the main text of web pages using tag-path ratios (based on Wu et al., CIKM 2013).

The blocks of an article share a tag path from the root, and that path has high text and
punctuation density. Both ratios are aggregated per path, smoothed over the DOM tree so that
headings, lists and tables inherit the scores of the surrounding paragraphs, and combined. Paths
that score close to the best one are classified as content.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame

from reelhouse.llm.batches import (
    to_batch_function,
    sanitize_text,
    with_computed_columns,
)
from reelhouse.llm.page_parts import (
    ARTICLE_WORDS,
    PageParts,
    is_article,
    is_named_furniture,
    extract_name_words,
)
from reelhouse.llm.page_tree import HEADINGS, Block, Element, PageTree

_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")
_DIGITS = re.compile(r"\d+")

# Tags used for page layout rather than text structure.
_CONTAINER_TAGS = frozenset(("article", "body", "div", "form", "main", "section"))

# Add one punctuation mark per this many characters, so unpunctuated paths do not score zero.
_CHARS_PER_ASSUMED_PUNCTUATION = 100

# Multipliers for a ratio that crosses a container boundary, and for one outside the likely article.
_BOUNDARY_DECAY = 0.1
_OUTSIDE_ARTICLE_WEIGHT = 0.2

_MIN_UNLINKED_RATIO = 0.4


def extract_main_text(
    pages: DataFrame, *, html_column: str = "html", threshold: float = 0.6
) -> DataFrame:
    """Add each page's main ``text`` and the text block counts ``n_blocks`` and ``n_kept_blocks``.

    A path is content if its combined ratio is at least ``threshold`` times the page's highest.
    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. Character references are decoded, whitespace is collapsed, and blocks are joined with
    a space.

    A null or empty page, or one without content, yields an empty string. Malformed markup is parsed
    on a best-effort basis, with no limit on page length or depth. Rows are processed independently.
    Existing columns with the output names are replaced and all others are preserved. Empty input
    returns no rows.
    """
    extract = to_batch_function(partial(main_text, threshold=threshold))
    fields = "text string, n_blocks long, n_kept_blocks long"
    return with_computed_columns(
        pages, sanitize_text(html_column), fields, lambda: extract
    )


def main_text(html: str, threshold: float = 0.6) -> tuple[str, int, int]:
    """Return a page's main text, total block count and kept block count."""
    page = PageTree(html, is_named_furniture)
    scores = _score_blocks(page, PageParts(page))
    min_score = threshold * max(scores, default=0)
    content = [
        block.text
        for block, score in zip(page.blocks, scores)
        if score >= min_score and score > 0
    ]
    return " ".join(content), len(page.blocks), len(content)


def _score_blocks(page: PageTree, parts: PageParts) -> list[float]:
    """Score each block by the combined ratio of its tag path.

    A heading with a non-zero score inherits the next block's score if that is higher.
    """
    containers = _find_containers(page)
    paths = [
        path
        for path in _group_blocks_by_tag_path(page, parts, containers)
        if not _is_link_list(page, path)
    ]
    path_containers = _find_path_containers(page, paths, containers)
    edge_weights = {
        e: _boundary_weight(e, parts) if e in containers else 1.0
        for e in page.elements[1:]
    }
    ratios = zip(*(_compute_path_ratios(page, parts, path) for path in paths))
    smoothed = [
        _smooth_ratios(values, path_containers, edge_weights, parts.story)
        for values in ratios
    ]

    scores = [0.0] * len(page.blocks)
    for path, text_ratio, punctuation_ratio in zip(paths, *smoothed):
        for index in path:
            scores[index] = math.sqrt(text_ratio * punctuation_ratio)
    for index in reversed(range(len(scores) - 1)):
        if scores[index] and page.blocks[index].element.tag in HEADINGS:
            scores[index] = max(scores[index], scores[index + 1])
    return scores


def _find_containers(page: PageTree) -> set[Element]:
    """Find layout containers, including all cells of any table that has a multi-block cell."""
    enclosing_table: dict[Element | None, Element | None] = {None: None}
    for element in page.elements:
        enclosing_table[element] = (
            element if element.tag == "table" else enclosing_table[element.parent]
        )
    cells = [element for element in page.elements if element.tag == "td"]
    layout_tables = {
        enclosing_table[cell] for cell in cells if cell.end - cell.first > 1
    }
    containers = {
        element for element in page.elements if element.tag in _CONTAINER_TAGS
    }
    return containers | {
        cell for cell in cells if enclosing_table[cell] in layout_tables
    }


def _group_blocks_by_tag_path(
    page: PageTree, parts: PageParts, containers: set[Element]
) -> list[list[int]]:
    """Group the indices of non-boilerplate blocks by tag path.

    A path segment is a tag plus its names, and link lists get different segments from prose lists.
    Outside the article, each multi-block container gets its own segment. Otherwise unnamed columns
    would merge, and a row of teasers would be scored as one long text.
    """
    cumulative_surplus = [0, *accumulate(map(_unlinked_surplus, page.blocks))]
    path_ids: dict[tuple, int] = {}
    path_by_element: dict[Element | None, int] = {None: -1}
    for element in page.elements:
        path_key = (
            path_by_element[element.parent],
            element.tag,
            _DIGITS.sub("", element.names),
        )
        if element.end - element.first > 1:
            is_column = element in containers and not _is_in_article(element, parts)
            is_link_list = (
                cumulative_surplus[element.end] < cumulative_surplus[element.first]
            )
            path_key += (element.first if is_column else None, is_link_list)
        path_by_element[element] = path_ids.setdefault(path_key, len(path_ids))
    blocks_by_path = defaultdict(list)
    for index, block in enumerate(page.blocks):
        if block.element not in parts.furniture:
            blocks_by_path[path_by_element[block.element]].append(index)
    return list(blocks_by_path.values())


def _is_link_list(page: PageTree, path: list[int]) -> bool:
    blocks = [page.blocks[index] for index in path]
    return sum(map(_unlinked_surplus, blocks)) < 0 and blocks[0].element.tag != "h1"


def _unlinked_surplus(block: Block) -> float:
    return block.unlinked - _MIN_UNLINKED_RATIO * len(block.text)


def _compute_path_ratios(
    page: PageTree, parts: PageParts, path: list[int]
) -> tuple[float, float]:
    """Compute a path's text and punctuation ratios.

    Each is the geometric mean of the total and the per-block average, scaled by the prior weight.
    """
    blocks = [page.blocks[index] for index in path]
    n_chars = sum(block.unlinked for block in blocks)
    n_punctuation = sum(len(_PUNCTUATION.findall(block.text)) for block in blocks)
    weight = _prior_weight(page, parts, path[0]) / math.sqrt(len(blocks))
    return weight * n_chars, weight * (
        n_punctuation + n_chars / _CHARS_PER_ASSUMED_PUNCTUATION
    )


def _prior_weight(page: PageTree, parts: PageParts, block: int) -> float:
    """Down-weight text outside the article and its continuation, so only dominant ratios pass."""
    if parts.story is None or parts.story.holds(block):
        return 1.0
    return (
        1.0 if page.blocks[block].element in parts.sequel else _OUTSIDE_ARTICLE_WEIGHT
    )


def _find_path_containers(
    page: PageTree, paths: list[list[int]], containers: set[Element]
) -> list[Element]:
    """Find the innermost container that encloses all blocks of each path."""
    nearest_container: dict[Element, Element] = {}
    for element in page.elements:
        nearest_container[element] = (
            element if element in containers else nearest_container[element.parent]
        )
    path_containers = []
    for path in paths:
        container = nearest_container[page.blocks[path[0]].element]
        while not container.holds(path[-1]):
            container = nearest_container[container.parent]
        path_containers.append(container)
    return path_containers


def _boundary_weight(element: Element, parts: PageParts) -> float:
    """Return the fraction of a ratio that propagates between a container and its parent."""
    has_article_name = not ARTICLE_WORDS.isdisjoint(extract_name_words(element))
    if _is_in_article(element, parts):
        is_inset = element.tag == "div" and element.names and not has_article_name
        return _BOUNDARY_DECAY if is_inset and not is_article(parts.story) else 1.0
    is_article_part = (
        has_article_name and parts.story is None and element.parent.tag != "body"
    )
    return 1.0 if is_article_part else _BOUNDARY_DECAY


def _is_in_article(element: Element, parts: PageParts) -> bool:
    article = parts.story
    return (
        article is not None
        and article.first <= element.first
        and element.end <= article.end
        and element.end - element.first < article.end - article.first
    )


def _smooth_ratios(
    ratios: tuple[float, ...],
    path_containers: list[Element],
    edge_weights: dict[Element, float],
    article: Element | None,
) -> list[float]:
    """Propagate ratios up and then down the tree, returning the maximum at each path container."""
    scores: dict[Element, float] = defaultdict(float)
    for ratio, container in zip(ratios, path_containers):
        scores[container] = max(scores[container], ratio)
    for element, weight in reversed(edge_weights.items()):
        scores[element.parent] = max(scores[element.parent], weight * scores[element])
    if article is not None:
        scores[article] = max(ratios)
    for element, weight in edge_weights.items():
        scores[element] = max(scores[element], weight * scores[element.parent])
    return [scores[container] for container in path_containers]
