"""Parse an HTML page into text blocks and their ancestor elements. Malformed markup is repaired, never rejected."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Words in a class, id or role that mark an element as boilerplate rather than main content.
ASIDE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies copyright dialog footer gdpr login masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)

# Block-level elements, which delimit text blocks. All other elements are treated as inline.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not readable text, mapped to the pattern that matches their end tag.
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?:[\s/][^>]*+)?>", re.IGNORECASE)
    for name in "iframe noscript script select style svg template textarea title".split()
}
# Form controls, and media elements that contain only fallback content.
_SKIPPED_TAGS = frozenset("audio button canvas datalist object video".split())
# Maps a start tag to the open elements it implicitly closes and the scope boundaries that stop the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Modifier classes such as ``has-sidebar`` describe an element's contents or topic rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|without|no|and|tag|category)[-_]\S*"
)


class Element(NamedTuple):
    """A block-level element: its parent's index, its tag, and the words in its class, id and role.

    ``only_id`` is true if the element has neither a class nor a role attribute.
    """

    parent: int
    tag: str
    words: tuple[str, ...]
    only_id: bool = False


class TextBlock(NamedTuple):
    """A block of text, the index of its enclosing element, and the number of characters inside links.

    Excludes form labels and non-link inline elements that match ``ASIDE_WORDS``.
    """

    element: int
    text: str
    linked: int


class _OpenTag(NamedTuple):
    """An open tag, the index of its nearest block element (possibly itself), and flags that exclude its text."""

    tag: str
    element: int
    hidden: bool = False
    aside: bool = False


class Page:
    """A parsed page with its ``elements`` and visible ``blocks`` in document order. Element 0 is the root."""

    def __init__(self, html: str):
        self.elements = [Element(0, "html", ())]
        self.blocks = []
        self._open = [_OpenTag("html", 0)]
        self._open_tags = Counter()
        self._parts = []
        self._linked = 0
        self._in_link = False
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            if markup.start() > pos:
                self._text(html[pos : markup.start()])
            pos, (closing_slash, tag, raw_attributes) = markup.end(), markup.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not raw_attributes.endswith("/"):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
                pos = end_match.end() if end_match else len(html)
            elif tag:
                self._start(tag, raw_attributes)
        self._text(html[pos:])
        self._end_block()

    def _text(self, text: str) -> None:
        if not self._open[-1].hidden and not self._open[-1].aside:
            self._parts.append(_safe_unescape(text) if "&" in text else text)
            self._linked += len(self._parts[-1].strip()) if self._in_link else 0

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "hr":
            self._end_block()
            self._close({"p"}, {"button"})
            self._close(
                *_IMPLIED_END_TAGS.get(
                    tag, (HEADING_TAGS if tag == "p" or tag in HEADING_TAGS else (), ())
                )
            )
        if tag == "br":
            self._parts.append(" ")
        if (
            tag in _VOID_TAGS
            or tag in _RAW_TEXT_END_PATTERNS
            or tag in ("html", "head", "body")
        ):
            return
        attributes = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        (_, element_index, is_hidden, is_aside), words = self._open[
            -1
        ], _extract_name_words(tag, attributes)
        if tag in _BLOCK_TAGS:
            semantic_tag = (
                attributes["role"]
                if attributes.get("role") in ("article", "main")
                else tag
            )
            self.elements.append(
                Element(
                    element_index,
                    semantic_tag,
                    words,
                    attributes.keys().isdisjoint(("class", "role")),
                )
            )
            element_index = len(self.elements) - 1
            is_aside = False
        elif not self._open_tags["pre"] and not self._open_tags["code"]:
            is_aside = (
                is_aside
                or tag == "label"
                or (tag != "a" and not ASIDE_WORDS.isdisjoint(words))
            )
        if tag == "a":
            is_heading_anchor = self.elements[
                element_index
            ].tag in HEADING_TAGS and attributes.get("href", "").startswith("#")
            self._in_link = "href" in attributes and not is_heading_anchor
        is_hidden = (
            is_hidden
            or tag in _SKIPPED_TAGS
            or "hidden" in attributes
            or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
        )
        self._open.append(_OpenTag(tag, element_index, is_hidden, is_aside))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, ())
        elif tag == "br":
            self._parts.append(" ")
        else:
            self._in_link &= tag != "a"
            self._close({tag}, () if tag in _SKIPPED_TAGS else _BLOCK_TAGS)

    def _close(self, tags: Collection[str], boundary_tags: Collection[str]) -> None:
        """Close the innermost open tag in ``tags`` and its descendants, unless a boundary tag is reached first."""
        if any(map(self._open_tags.get, tags)):
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth].tag in tags:
                    for tag, *_ in self._open[depth:]:
                        self._open_tags[tag] -= 1
                        self._in_link &= tag != "a"
                    del self._open[depth:]
                    return
                if self._open[depth].tag in boundary_tags:
                    return

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.blocks.append(
                    TextBlock(
                        self._open[-1].element, text, min(self._linked, len(text))
                    )
                )
            self._parts, self._linked = [], 0


def _extract_name_words(tag: str, attributes: dict[str, str]) -> tuple[str, ...]:
    """Return the lowercase words in the class, id and role. A heading's id is skipped, as it only repeats the text."""
    attribute_names = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    )
    if not (
        values := " ".join(
            attributes[name] for name in attribute_names if name in attributes
        )
    ):
        return ()
    return tuple(
        re.findall(
            r"[a-z]+",
            _MODIFIER_CLASS_PATTERN.sub(
                "", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", values).lower()
            ),
        )
    )


def _safe_unescape(text: str) -> str:
    """Unescape HTML entities, first truncating numeric references because ``unescape`` fails on thousands of digits."""
    return unescape(re.sub(r"&#0*+([0-9]{1,8})[0-9]*", r"&#\1", text))
