"""Parse an HTML page into a tree of layout boxes and their text blocks.

Only layout elements become boxes. Plain paragraphs, headings and inline markup are treated as
content of the enclosing box. The parser accepts any input and closes open tags as needed.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from string import digits
from typing import NamedTuple

import xxhash

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_WORD_BREAK = re.compile("[^A-Za-z0-9]+|(?<=[a-z])(?=[A-Z][a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Elements whose content is neither parsed as markup nor rendered as text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
_IGNORED_TAGS = set(
    "area base body col embed head html img input link meta source track wbr".split()
)
_HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCKS = _HEADINGS | set(
    """address blockquote caption dd dt figcaption figure hgroup legend li p pre summary tbody tfoot
    thead""".split()
)
# Treated as content inside an article and as layout elsewhere.
_LISTS_AND_TABLES = set("dl ol table td th tr ul".split())
_BOILERPLATE_TAGS = set(
    """aside audio button canvas datalist dialog footer header menu nav object select svg template
    video""".split()
)
_LAYOUT_TAGS = {
    *"article center details div fieldset form main section".split(),
    *_BOILERPLATE_TAGS,
}
_BLOCK_TAGS = _TEXT_BLOCKS | _LISTS_AND_TABLES | _LAYOUT_TAGS
# The open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Words in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright dialog
    foot footer gdpr header login masthead menu menubar modal nav navbar navigation newsletter
    notice pager pagination popup promo recommended related replies reply search share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)


@dataclass(eq=False)
class Box:
    """A layout element in the page tree.

    Attributes:
        label: the tag with its class and id, minus trailing digits, which are often page-specific.
        classes: the raw class attribute.
        key: a hash of the box's path in the layout, stable across the pages of a site.
        furniture: whether the markup identifies this box or an ancestor as boilerplate.
        article: the enclosing box marked up as the article or main content, if any.
        chars: the length of the non-link text in this box and its descendants.
        has_title: whether that text includes a top-level heading.
    """

    parent: Box | None
    tag: str
    label: str
    classes: str = ""
    depth: int = 0
    key: int = 0
    furniture: bool = False
    named_furniture: bool = False
    article: Box | None = None
    chars: int = 0
    has_title: bool = False
    children: list[Box] = field(default_factory=list)


class Block(NamedTuple):
    """A run of text between two block boundaries, with whitespace collapsed and trimmed."""

    box: Box
    text: str
    link_chars: int
    is_title: bool


class Page:
    """A parsed page, with ``boxes`` in pre-order and ``blocks`` in reading order."""

    def __init__(self, site: str, html: str):
        self.boxes = [Box(None, "", "", key=signed_hash(site))]
        self.blocks: list[Block] = []
        self._open = [("", self.boxes[0])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        self._read(html.removeprefix("\ufeff"))
        self._finish()

    def _read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            if markup.start() > position:
                self._text(html[position : markup.start()])
            position = markup.end()
            closing, tag, attributes = markup.groups("")
            tag = tag.lower()
            if tag in _RAW_TEXT_END_PATTERNS and not closing:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag in ("br", "hr"):
                self._pieces.append(" ")
            elif closing:
                self._end(tag)
            elif tag and tag not in _IGNORED_TAGS:
                self._start(tag, attributes)
        self._text(html[position:])
        self._end_block()

    def _text(self, raw_text: str) -> None:
        self._pieces.append(text := unescape(raw_text))
        if self._in_link:
            self._link_chars += len(text)

    def _start(self, tag: str, raw_attributes: str) -> None:
        matches = _ATTRIBUTE.findall(raw_attributes)
        attributes = {name.lower(): "".join(values) for name, *values in matches}
        self._in_link |= tag == "a" and "href" in attributes
        if tag == "svg" and raw_attributes.endswith("/"):
            return
        if tag in _BLOCK_TAGS:
            self._end_block()
            while (top := self._open[-1][0]) == "p" or top in _IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._pop()
        parent = self._open[-1][1]
        box = _new_box(parent, tag, attributes)
        if box:
            self._end_block()
            self.boxes.append(box)
            parent.children.append(box)
        if box or tag in _BLOCK_TAGS or self._open_tags[tag]:
            self._open.append((tag, box or parent))
            self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or self._open_tags[tag]:
            self._end_block()
        if tag == "a" or tag in _BLOCK_TAGS:
            self._in_link = False
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            link_chars = min(self._link_chars, len(text))
            is_title = self._open_tags["h1"] > 0
            self.blocks.append(Block(self._open[-1][1], text, link_chars, is_title))
        self._pieces, self._link_chars = [], 0

    def _finish(self) -> None:
        for block in self.blocks:
            block.box.chars += len(block.text) - block.link_chars
            block.box.has_title |= block.is_title
        for box in self.boxes[:0:-1]:
            box.parent.chars += box.chars
            box.parent.has_title |= box.has_title
        for box in filter(lambda box: box.children, self.boxes):
            label_counts = Counter(child.label for child in box.children)
            seen = Counter()
            for child in box.children:
                seen[child.label] += 1
                path = f"{box.key} {child.label} {seen[child.label]}/{label_counts[child.label]}"
                child.key = signed_hash(
                    f"{box.key} {child.label}" if child.tag == "p" else path
                )
                # A form, or an element with a class like "has-sidebar", may wrap the article.
                wraps_article = (
                    child.has_title and 3 * child.chars > self.boxes[0].chars
                )
                child.furniture |= (
                    box.furniture or child.named_furniture and not wraps_article
                )


def signed_hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) - (1 << 63)


def _new_box(parent: Box, tag: str, attributes: dict[str, str]) -> Box | None:
    """Create a box for an element, or return None if it only adds content to ``parent``."""
    is_layout = tag in _LAYOUT_TAGS or tag in _LISTS_AND_TABLES and not parent.article
    if not attributes and not is_layout:
        return None
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    words = [word.lower().rstrip(digits) for word in _WORD_BREAK.split(names) if word]
    hints = _BOILERPLATE_WORDS.intersection(words)
    is_boilerplate = tag in _BOILERPLATE_TAGS
    if parent.article:
        # A header inside an article contains its title, so it isn't boilerplate.
        hints.discard("header")
        is_boilerplate &= tag != "header"
    is_boilerplate |= "hidden" in attributes or bool(
        _INVISIBLE.search(attributes.get("style", ""))
    )
    styled = tag in _BLOCK_TAGS and (
        "class" in attributes or bool(hints) and tag not in _HEADINGS
    )
    if not (is_layout or is_boilerplate or styled):
        return None
    box = Box(
        parent,
        tag,
        ".".join([tag, *words]),
        attributes.get("class", ""),
        parent.depth + 1,
    )
    box.furniture, box.named_furniture = is_boilerplate, bool(hints) or tag == "form"
    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
    within_article = parent.article and parent.article.tag == "article"
    box.article = (
        box if (is_main or is_article) and not within_article else parent.article
    )
    return box
