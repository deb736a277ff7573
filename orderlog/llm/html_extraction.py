"""Extract the main text of a web page by scoring its element tree.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors
with a weight that decays at each level. A container's score is discounted by its link density.
The top-scoring container is kept, along with any siblings that appear to continue the article.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column

from orderlog.llm.frames import map_texts

# Tags grouped by layout role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | frozenset(
    "address caption dd dt figcaption li p pre summary".split()
)
EMBEDDED_BLOCK_TAGS = frozenset(
    "blockquote dl figure hgroup ol table tbody tfoot thead tr ul".split()
)
CONTAINER_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header hr html main menu "
    "nav section td th".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | EMBEDDED_BLOCK_TAGS | CONTAINER_TAGS
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Maps a start tag to the tags it implicitly closes and the ancestor tags that stop the search.
IMPLIED_END_TAGS = {
    "a": ({"a"}, BLOCK_TAGS),
    "li": ({"li"}, {"ol", "ul", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Tags, ARIA roles and class or id tokens that identify boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select "
    "style svg template textarea title video".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation "
    "search".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment commentlist comments consent cookie cookies copyright disqus foot footer form gdpr "
    "header masthead menu modal nav navbar navigation newsletter notice pager pagination paywall "
    "popup promo related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Boilerplate names that some layouts also use for a wrapper around the whole page.
WRAPPER_NAMES = frozenset("form header sidebar".split())
# Tokens after these qualifiers describe a state or topic, as in "has-comments" or "tag-social".
QUALIFIERS = frozenset("category has no tag with without".split())
ARTICLE_NAMES = frozenset("article body content entry main post story text".split())

NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
UNFINISHED_TAG = re.compile(r"<(?:[/!a-zA-Z][^<>]*)?\Z")
OVERSIZED_REFERENCE = re.compile(r"&#[0-9]{100,};?")

ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
ARTICLE_BONUS = 25
SIBLING_SCORE_RATIO = 0.2
MAX_LINK_DENSITY = 0.25
MENU_LINK_DENSITY = 0.7


def extract_main_text(html: Column) -> Column:
    """Extract the article text of each page, one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages return an empty string. Pages are parsed in full regardless of length
    or nesting depth; a truncated page returns the text available. The result does not depend on
    any other row or column.
    """
    return map_texts(
        html,
        lambda pages: pa.array(map(extract_article, pages.to_pylist()), pa.string()),
        "string",
    )


def _extract_name_tokens(tag: str, attributes: dict[str, str | None]) -> set[str]:
    """Tokenize class, itemprop and id. A heading's id is skipped as it only repeats its text."""
    attribute_names = (
        ("class", "itemprop") if tag in HEADING_TAGS else ("class", "itemprop", "id")
    )
    tokens: set[str] = set()
    for value in " ".join(
        attributes.get(name) or "" for name in attribute_names
    ).split():
        words = map(str.lower, NAME_WORD.findall(value))
        tokens.update(takewhile(lambda word: word not in QUALIFIERS, words))
    return tokens


class Element:
    """A DOM node with the character count, link character count and score of its subtree."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: Element | None
    ):
        self.tag, self.parent = tag, parent
        self.block = self if tag in BLOCK_TAGS or parent is None else parent.block
        self.in_link = (
            tag == "a" and "href" in attributes or bool(parent and parent.in_link)
        )
        self.characters = self.link_characters = 0
        self.points = 0.0

        # Ignore name tokens inside code: syntax highlighters use classes such as "comment".
        self.in_code = tag in ("pre", "code") or bool(parent and parent.in_code)
        tokens = (
            _extract_name_tokens(tag, attributes)
            if attributes and not self.in_code
            else set()
        )
        self.is_main = tag == "main" or attributes.get("role") == "main"
        is_explicit_article = self.is_main or tag == "article"
        self.is_article = is_explicit_article or not tokens.isdisjoint(ARTICLE_NAMES)
        self.in_article = is_explicit_article or bool(parent and parent.in_article)
        self.removed = (
            bool(parent and parent.removed)
            or tag in BOILERPLATE_TAGS
            or attributes.get("role") in BOILERPLATE_ROLES
            or "hidden" in attributes
            or attributes.get("aria-hidden") == "true"
            or bool(INVISIBLE.search(attributes.get("style") or ""))
        )
        # An article's own header contains its title, so it is not boilerplate.
        markers = (tokens | {tag}) - (
            {"header"} if self.in_article or self.is_article else set()
        )
        is_page = self.is_main or tag in ("html", "body")
        markers = set() if is_page else markers & BOILERPLATE_NAMES
        self.suspect = bool(markers)
        self.in_furniture = not markers <= WRAPPER_NAMES or bool(
            parent and parent.in_furniture
        )

    @property
    def link_density(self) -> float:
        return self.link_characters / max(self.characters, 1)

    @property
    def score(self) -> float:
        return self.points * (1 - self.link_density)


class Page(HTMLParser):
    """A page parsed into ``elements`` and text ``runs``, both in document order.

    A run is the text between two block boundaries, stored as ``(element, text)`` fragments.
    """

    def __init__(self, html: str):
        super().__init__()
        self.elements = [Element("html", {}, None)]
        self.runs: list[list[tuple[Element, str]]] = [[]]
        self._open = self.elements[:]
        self._open_tags = Counter()
        # The parser raises on oversized references and marked sections, which browsers tolerate.
        html = OVERSIZED_REFERENCE.sub("\ufffd", html).replace("<![", "<!-[")
        self.feed(UNFINISHED_TAG.sub("", html))
        self.close()

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
        if tag in IMPLIED_END_TAGS:
            self._close(*IMPLIED_END_TAGS[tag])
        if tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self.elements.append(Element(tag, dict(attributes), self._open[-1]))
            self._open.append(self.elements[-1])
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS and self.runs[-1]:
            self.runs.append([])
        self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, set())

    def handle_data(self, data: str) -> None:
        if not self._open[-1].removed:
            self.runs[-1].append((self._open[-1], data))

    def _close(self, tags: set[str], stop_tags: set[str]) -> None:
        """Close the innermost open element matching ``tags``, along with its open descendants."""
        if not any(map(self._open_tags.get, tags)):
            return
        for depth in range(len(self._open) - 1, 0, -1):
            if self._open[depth].tag in tags:
                while len(self._open) > depth:
                    self._open_tags[self._open.pop().tag] -= 1
                return
            if self._open[depth].tag in stop_tags:
                return


def extract_article(html: str) -> str:
    page = Page(html)
    _remove_likely_boilerplate(page.elements)
    blocks = _score_blocks(page)
    candidates = (element for element in page.elements if element.points)
    best = max(candidates, key=_content_score, default=None)
    if best is None:
        return ""
    while (
        best.parent
        and best.parent.characters == best.characters
        and best.tag != "article"
    ):
        best = best.parent

    selected = set()
    for element in page.elements:
        is_continuation = element.parent is best.parent and _is_article_continuation(
            element, best
        )
        if (
            element is best
            or is_continuation
            or element.parent in selected
            and not _is_menu(element, best)
        ):
            selected.add(element)
    return "\n".join(text for block, text in blocks if block in selected)


def _remove_likely_boilerplate(elements: list[Element]) -> None:
    """Remove forms, headers and elements with boilerplate names, unless they wrap the article.

    Some layouts wrap the whole page in a form or a "sidebar-left" class. The article is located
    by ``main``, or else by the first ``h1`` inside an ``article`` or next to a paragraph. If
    neither exists, the wrapped paragraphs are searched instead.
    """
    remaining = [element for element in elements if not element.removed]
    paragraph_parents = {element.parent for element in remaining if element.tag == "p"}
    titles = [
        element
        for element in remaining
        if element.tag == "h1"
        and not element.parent.suspect
        and (
            element.parent in paragraph_parents
            or element.in_article
            and not element.in_furniture
        )
    ]
    titles.sort(key=lambda title: title.in_furniture)
    landmarks = [element for element in remaining if element.is_main] or titles
    wrapper = landmarks[0] if landmarks else _find_wrapped_article(remaining)
    while wrapper:
        wrapper.suspect, wrapper = False, wrapper.parent
    for element in remaining[1:]:
        element.removed = element.suspect or element.parent.removed


def _find_wrapped_article(elements: list[Element]) -> Element | None:
    """Return the article-like element with the most paragraphs, if all are in likely boilerplate."""
    likely_boilerplate = set()
    paragraph_counts = Counter()
    for element in elements:
        if element.suspect or element.parent in likely_boilerplate:
            likely_boilerplate.add(element)
        if element.tag == "p":
            if element not in likely_boilerplate:
                return None
            if element.parent.is_article and not (
                element.parent.suspect or element.in_furniture
            ):
                paragraph_counts[element.parent] += 1
    return max(paragraph_counts, key=paragraph_counts.get, default=None)


def _score_blocks(page: Page) -> list[tuple[Element, str]]:
    """Propagate each block's score to its ancestors and return the ``(block, text)`` pairs."""
    blocks = []
    for run in page.runs:
        fragments = [(element, data) for element, data in run if not element.removed]
        text = " ".join("".join(data for _, data in fragments).split())
        if not text:
            continue
        block = fragments[0][0].block
        blocks.append((block, text))
        link_chars = sum(
            len(" ".join(data.split()))
            for element, data in fragments
            if element.in_link
        )
        block.characters += len(text)
        block.link_characters += link_chars

        points = 1 + sum(map(text.count, ",，、،")) + min(len(text) / 100, 3)
        points = points * (1 - link_chars / len(text))
        ancestor = block
        for weight in ANCESTOR_WEIGHTS:
            while ancestor.tag in PARAGRAPH_TAGS or ancestor.tag in EMBEDDED_BLOCK_TAGS:
                ancestor = ancestor.parent.block
            ancestor.points += points * weight
            if ancestor.parent is None:
                break
            ancestor = ancestor.parent.block
    for element in reversed(page.elements[1:]):
        element.parent.characters += element.characters
        element.parent.link_characters += element.link_characters
    return blocks


def _content_score(container: Element) -> float:
    return container.score + ARTICLE_BONUS * container.is_article * (
        1 - container.link_density
    )


def _is_menu(element: Element, best: Element) -> bool:
    """Check for a link-heavy group shorter than ``best`` and outside ``article`` or ``main``."""
    is_group = element.tag in ("div", "ol", "section", "ul")
    is_secondary = element.characters < best.characters and not element.in_article
    return is_group and is_secondary and element.link_density > MENU_LINK_DENSITY


def _is_article_continuation(sibling: Element, best: Element) -> bool:
    """Check whether a sibling of the top-scoring container belongs to the same article."""
    if sibling.link_density > MAX_LINK_DENSITY:
        return False
    if best.tag in ("article", "main") and sibling.tag != best.tag:
        return sibling.tag == "h1"
    is_prose = sibling.tag in PARAGRAPH_TAGS or sibling.tag in EMBEDDED_BLOCK_TAGS
    return is_prose or _content_score(sibling) >= SIBLING_SCORE_RATIO * _content_score(
        best
    )
