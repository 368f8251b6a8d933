"""Parse an HTML page into text blocks, grouped by their tag path from the root."""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# Tag categories. Unlisted tags are treated as inline.
_VOID_TAGS = {
    *"area base br col embed hr img input link meta param source track wbr".split()
}
_IGNORED_TAGS = {
    *"audio button canvas iframe noscript object script select style svg template textarea".split(),
    *"title video".split(),
}
_BOILERPLATE_TAGS = {*"aside dialog footer menu nav".split()}
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_CONTAINER_TAGS = {*"article body center div form header html main section td".split()}
_PARAGRAPH_TAGS = {
    *"address blockquote caption dd details dl dt fieldset figcaption figure li ol p pre".split(),
    *"summary table th tr ul".split(),
}
_BLOCK_TAGS = _BOILERPLATE_TAGS | _HEADING_TAGS | _CONTAINER_TAGS | _PARAGRAPH_TAGS

# Open block elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_PATTERN = re.compile(
    r"\b(ads?|adverts?|advertisements?|advertising|banner|breadcrumbs?|comments?|complementary"
    r"|consent|contentinfo|cookies?|dialog|footer|masthead|menus?|modal|nav|navbar|navigation"
    r"|newsletter|notices?|pagination|popup|promo|related|replies|reply|share|sharing|sidebar"
    r"|social|sponsored|subscribe|widgets?)\b"
)
_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Weight of text outside the main content region when that region is only a best guess.
_OUTSIDE_WEIGHT = 0.05

_PROSE_CHARS = 100


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element spanning the blocks from ``start`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: "_Element | None" = field(repr=False)
    path: int
    start: int
    end: int = 0
    n_chars: int = 0
    has_headline: bool = False
    is_furniture: bool = False
    is_suspect: bool = False
    is_unseen: bool = False


class _Block(NamedTuple):
    """The text between two block-level element boundaries."""

    element: _Element
    position: int
    text: str
    link_chars: int

    def is_prose(self) -> bool:
        """Return whether the block looks like article text rather than a byline or date."""
        is_body_text = not (
            self.element.is_furniture or self.element.tag in _HEADING_TAGS
        )
        return is_body_text and (
            self.text[-1] in ".!?。" or len(self.text) >= _PROSE_CHARS
        )


def extract_tag_paths(html: str) -> list[dict]:
    """Return the page's tag paths and their ``blocks``, excluding boilerplate identified by markup.

    ``start`` and ``end`` are the block positions spanned by the containers of a path's blocks.
    ``weight`` is 1 in the region of the headline or the main landmark, and lower elsewhere.
    """
    page = _PageParser(html)
    blocks = [block for block in page.blocks if not block.element.is_furniture]
    region, outside_weight = page.main_region()
    groups = defaultdict(list)
    for element, position, text, link_chars in blocks:
        weight = 1.0 if region.start <= position < region.end else outside_weight
        block = {"position": position, "text": text, "link_chars": link_chars}
        groups[element.path, weight].append((page.containers[element], block))
    return [
        {
            "weight": weight,
            "start": min(container.start for container, _ in members),
            "end": max(container.end for container, _ in members),
            "is_headline": page.headline is not None and path == page.headline.path,
            "blocks": [block for _, block in members],
        }
        for (path, weight), members in groups.items()
    ]


class _PageParser(HTMLParser):
    """Parse a page into elements and text blocks, tolerating missing and unmatched end tags."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.root = _Element("html", None, 0, 0)
        self.blocks: list[_Block] = []
        self._elements: list[_Element] = []
        self._open, self._open_blocks, self._depths = (
            [self.root],
            [self.root],
            Counter(),
        )
        self._paths: dict[tuple[int, str, str], int] = {}
        self._pending: list[str] = []
        self._link_chars = 0
        self._title = ""
        # Turn marked sections into comments, as some HTMLParser versions fail on malformed ones.
        self.feed(html.replace("<![", "<!"))
        self.close()
        while self._open:
            self._end_innermost()

        self.containers = {self.root: self.root}
        for element in self._elements:
            self._settle(element)
        self._content = [
            e for e in self._elements if not e.is_furniture and e.start < e.end
        ]
        self.headline = self._find_headline()

    def main_region(self) -> tuple[_Element, float]:
        """Return the element likely to contain the article and the weight of text outside it."""
        if self.headline and self.containers[self.headline].tag == "article":
            return self.containers[self.headline], 0.0
        if landmarks := [e for e in self._content if e.tag in ("main", "article")]:
            largest = max(landmarks, key=lambda element: element.n_chars)
            if largest.has_headline or not self.headline:
                return largest, _OUTSIDE_WEIGHT
        region = self.headline or self.root
        prose_positions = (
            block.position for block in self.blocks[region.end :] if block.is_prose()
        )
        first_prose_position = next(prose_positions, len(self.blocks))
        while region.parent and region.end <= first_prose_position:
            region = region.parent
        return region, _OUTSIDE_WEIGHT

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self._end_block()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        while tag in _BLOCK_TAGS and self._open_blocks[-1].tag in {
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        }:
            self._end_innermost()

        attributes = {name: value or "" for name, value in attrs}
        identifiers = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        keywords = " ".join(_NAME_PARTS.findall(identifiers)).lower()
        parent = self._open[-1]
        in_article = self._depths["article"] > 0
        path_id = self._paths.setdefault(
            (parent.path, tag, keywords), len(self._paths) + 1
        )
        element = _Element(
            tag, parent, path_id, len(self.blocks), has_headline=tag in ("h1", "main")
        )
        is_site_header = "header" in (tag, *keywords.split()) and not (
            in_article or self._depths["main"]
        )
        is_comment = tag == "article" and in_article
        has_boilerplate_hint = tag != "h1" and bool(
            _BOILERPLATE_PATTERN.search(keywords)
        )
        element.is_furniture = (
            tag in _BOILERPLATE_TAGS
            or is_comment
            or (is_site_header and tag == "header")
        )
        element.is_suspect = (
            tag == "form"
            or has_boilerplate_hint
            or (is_site_header and tag not in _HEADING_TAGS)
        )
        element.is_unseen = (
            parent.is_unseen
            or tag in _IGNORED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
            or (has_boilerplate_hint and tag in ("a", "span"))
        )
        self._elements.append(element)
        self._open.append(element)
        self._depths[tag] += 1
        if tag in _BLOCK_TAGS:
            self._open_blocks.append(element)

    def handle_endtag(self, tag: str) -> None:
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            self._end_innermost()

    def handle_data(self, data: str) -> None:
        if self._open[-1].tag == "title":
            self._title += data
        elif not self._open[-1].is_unseen:
            self._pending.append(data)
            self._link_chars += len(data.strip()) if self._depths["a"] else 0

    def _settle(self, element: _Element) -> None:
        """Resolve an element's boilerplate flag and container. Parents must be resolved first."""
        is_dominant = (
            element.tag in ("article", "main")
            or 2 * element.n_chars > self.root.n_chars
        )
        contains_article = element.has_headline and is_dominant
        if element.parent.is_furniture or (element.is_suspect and not contains_article):
            element.is_furniture = True
        parent_container = self.containers[element.parent]
        is_container = (
            element.tag in _CONTAINER_TAGS and parent_container.tag != "article"
        )
        self.containers[element] = element if is_container else parent_container

    def _find_headline(self) -> _Element | None:
        """Return the largest article's ``h1``, else a heading in the title, else the first ``h1``."""
        headlines = [element for element in self._content if element.tag == "h1"]
        if article_headlines := [
            h for h in headlines if self.containers[h].tag == "article"
        ]:
            return max(
                article_headlines,
                key=lambda headline: self.containers[headline].n_chars,
            )
        title = " ".join(self._title.split())
        headings = [
            element for element in self._content if element.tag in _HEADING_TAGS
        ]
        title_matches = [h for h in headings if self.blocks[h.start].text in title]
        candidates = [h for h in title_matches if 3 * h.n_chars > len(title)]
        return max(
            candidates, key=lambda h: h.n_chars, default=next(iter(headlines), None)
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            element = self._open_blocks[-1]
            element.n_chars += len(text)
            link_chars = min(self._link_chars, len(text))
            self.blocks.append(_Block(element, len(self.blocks), text, link_chars))
        self._pending, self._link_chars = [], 0

    def _end_innermost(self) -> None:
        element = self._open.pop()
        self._depths[element.tag] -= 1
        if element is self._open_blocks[-1]:
            self._end_block()
            self._open_blocks.pop()
        element.end = len(self.blocks)
        if element.parent:
            element.parent.n_chars += element.n_chars
            element.parent.has_headline |= element.has_headline
