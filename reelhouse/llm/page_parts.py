"""Identify a page's boilerplate and main content from its markup.

Reader comments and notices are prose like the article, so text density cannot distinguish them.
"""

from __future__ import annotations

import re
from itertools import accumulate

from reelhouse.llm.page_tree import CONTROL_TAGS, HEADINGS, Element, PageTree

# Tags, roles, and words in class names and ids that indicate boilerplate.
BOILERPLATE_TAGS = CONTROL_TAGS | {"aside", "dialog", "footer", "menu", "nav"}
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner comment complementary contentinfo dialog menu menubar navigation"
    " search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs"
    " byline comment commentlist comments consent cookie cookies copyright dateline discussion"
    " disqus foot footer gdpr login masthead menu meta modal nav navbar navigation newsletter"
    " notice pager pagination popup promo recommended related replies reply respond share sharing"
    " side sidebar signup social sponsor sponsored subscribe tags toolbar topbar widget".split()
)

# Words in class names and ids that indicate article content.
ARTICLE_WORDS = frozenset(
    "article body chapter code content entry headline intro lead para paragraph post prose quote"
    " section story summary table text title".split()
)

# Modifier classes such as "has-sidebar" or "tag-social" do not identify an element's purpose.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:category|has|is|no|tag|with|without)[-_]\S*"
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

_BLOCKS_ABOVE_HEADLINE = 2
_MIN_ARTICLE_CHARS = 80


def extract_name_words(element: Element) -> set[str]:
    if not element.names:
        return set()
    return {
        word.lower()
        for word in _NAME_WORD.findall(_MODIFIER_CLASS_PATTERN.sub("", element.names))
    }


def is_named_furniture(element: Element) -> bool:
    return not BOILERPLATE_WORDS.isdisjoint(extract_name_words(element))


def is_article(element: Element) -> bool:
    return element.tag == "article" or element.role in ("article", "articlebody")


def is_landmark(element: Element) -> bool:
    return is_article(element) or "main" in (element.tag, element.role)


def _is_article_body(element: Element) -> bool:
    words = extract_name_words(element)
    has_body_name = words & {"article", "entry", "post", "story"} and words & {
        "body",
        "content",
        "text",
    }
    return element.role == "articlebody" or bool(has_body_name)


class PageParts:
    """A page's boilerplate (``furniture``), ``headline`` and main content element (``story``).

    ``sequel`` holds the following siblings of ``story`` that are marked as article body. Both
    ``furniture`` and ``sequel`` include all descendants.
    """

    def __init__(self, page: PageTree) -> None:
        self._page = page
        self.furniture = self._find_furniture()
        prose_lengths = (
            (
                0
                if element in self.furniture or element.tag in HEADINGS
                else unlinked_chars
            )
            for _, unlinked_chars, element in page.blocks
        )
        self._prose_before = [0, *accumulate(prose_lengths)]
        candidates = [
            e for e in page.elements if e not in self.furniture and e.end > e.first
        ]
        landmarks = [e for e in candidates if is_landmark(e) and self._prose(e)]
        self.headline = self._find_headline(
            [e for e in candidates if e.tag == "h1"], landmarks
        )
        self.story = self._around_headline() or max(
            landmarks,
            key=lambda element: (is_article(element), self._prose(element)),
            default=None,
        )
        self.sequel = self._find_sequel(self.story) if self.story else set()

    def _prose(self, element: Element) -> int:
        return self._prose_before[element.end] - self._prose_before[element.first]

    def _find_furniture(self) -> set[Element]:
        """Find boilerplate, exempting forms and name matches that wrap the page or main content."""
        elements = self._page.elements
        char_offsets = [0, *accumulate(block.unlinked for block in self._page.blocks)]
        content_ancestors = set()
        for element in reversed(elements):
            if element in content_ancestors or element.tag in ("h1", "main"):
                content_ancestors.update((element, element.parent))
        has_landmark = bool(content_ancestors) or any(map(is_landmark, elements))

        def is_page_wrapper(element: Element) -> bool:
            text_ratio = (
                char_offsets[element.end] - char_offsets[element.first]
            ) / max(char_offsets[-1], 1)
            if element in content_ancestors:
                has_article_hint = is_landmark(element) or not ARTICLE_WORDS.isdisjoint(
                    extract_name_words(element)
                )
                return (
                    has_article_hint or text_ratio > 0.5
                ) and element.end - element.first > 1
            return (
                text_ratio > (0.999 if has_landmark else 0.9)
                and element.end - element.first > 2
            )

        boilerplate, in_landmark = set(), set()
        for element in elements[1:]:
            words = extract_name_words(element)
            if element.parent in in_landmark or is_landmark(element):
                in_landmark.add(element)
            is_header = element.tag == "header" or "header" in words
            is_site_header = (
                is_header
                and element not in in_landmark
                and words.isdisjoint(ARTICLE_WORDS)
            )
            has_boilerplate_hint = (
                is_site_header or element.tag == "form" or is_named_furniture(element)
            )
            if (
                element.parent in boilerplate
                or element.hidden
                or element.tag in BOILERPLATE_TAGS
                or element.role in BOILERPLATE_ROLES
                or (has_boilerplate_hint and not is_page_wrapper(element))
            ):
                boilerplate.add(element)
        return boilerplate

    def _find_sequel(self, article: Element) -> set[Element]:
        continuation = set()
        for element in self._page.elements:
            is_later_sibling = (
                element.parent is article.parent and element.first >= article.end
            )
            if element.parent in continuation or (
                is_later_sibling and _is_article_body(element)
            ):
                continuation.add(element)
        return continuation

    def _find_headline(
        self, headlines: list[Element], landmarks: list[Element]
    ) -> Element | None:
        """Return the main landmark's first ``h1``, or else the one followed by the most prose."""
        main = max(landmarks, key=self._prose, default=None)
        main_headlines = [
            heading for heading in headlines if main and main.holds(heading.first)
        ]
        if main_headlines or not headlines:
            return main_headlines[0] if main_headlines else None
        starts = [self._prose_before[heading.first] for heading in headlines]
        prose_lengths = [
            end - start
            for start, end in zip(starts, [*starts[1:], self._prose_before[-1]])
        ]
        return headlines[prose_lengths.index(max(prose_lengths))]

    def _around_headline(self) -> Element | None:
        """Return the headline's article, or else the nearest prose container starting with it."""
        ancestors, element = [], self.headline
        while element is not None and element.parent is not None:
            if self._prose(element):
                ancestors.append(element)
            element = element.parent
        headline_containers = [
            e
            for e in ancestors
            if self.headline.first - e.first <= _BLOCKS_ABOVE_HEADLINE
        ]
        candidates = [
            *filter(is_article, ancestors),
            *(
                e
                for e in headline_containers
                if is_landmark(e) or self._prose(e) >= _MIN_ARTICLE_CHARS
            ),
            *headline_containers,
            *filter(is_landmark, ancestors),
        ]
        return candidates[0] if candidates else None
