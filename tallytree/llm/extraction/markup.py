"""Fault-tolerant HTML parsing into elements, text blocks and a token sequence.

A token is a start tag, an end tag or a block's text, hashed with its DOM path of tags and class
names. The same tag therefore produces different tokens in a menu and in an article.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Tags grouped by how they affect text extraction.
INLINE_TAGS = frozenset(
    """a abbr b bdi bdo big cite code data del dfn em font i img input ins kbd link mark meta nobr
    picture q s samp small source span strike strong sub sup time tt u var wbr""".split()
)
VOID_TAGS = frozenset("area base col embed hr param track".split())
UNRENDERED_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer head menu nav object select svg template video".split()
)
# Open elements that each start tag implicitly closes, in addition to <p> and <head>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"td", "th", "tr"},
}
IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
# Keywords in class names, ids and ARIA roles that indicate boilerplate.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog discussion footer
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo
    related replies reply share sharing sidebar signup social sponsor sponsored subscribe toolbar
    topbar""".split()
)
# Keywords that mark a header as part of the article.
ARTICLE_WORDS = frozenset("article entry post story".split())
# Class name prefixes that describe the page rather than the element, e.g. "has-sidebar".
QUALIFIERS = frozenset("category has no tag with without".split())

_TAG_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?"""
    r"|!--.*?(?:-->|\Z)|[!?][^>]*>?)",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning the page's text blocks from `start` to `stop` (exclusive).

    `role` is the token of its start tag. `hint` is the content type inferred from the markup:
    "furniture" (boilerplate), "suspect" (likely boilerplate, but may wrap the whole page),
    "header", "title" (the article header), "main", or an empty string.
    """

    tag: str
    parent: "Element | None"
    role: int
    hint: str
    start: int
    stop: int = 0


@dataclass(slots=True)
class TextBlock:
    """Text between block-level tags, with entities decoded and whitespace normalized."""

    text: str
    element: Element
    token: int
    unlinked: int


@dataclass
class Page:
    """A parsed page. Elements are in document order, starting with the root."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)
    tokens: list[int] = field(default_factory=list)


def parse_html(html: str) -> Page:
    """Parse HTML in a single pass, inferring missing end tags and ignoring unmatched ones."""
    parser, position = _PageParser(), 0
    while match := _TAG_PATTERN.search(html, position):
        parser.text(html[position : match.start()])
        closing_slash, tag, attributes = match.groups()
        position = match.end()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.end(tag)
        elif tag not in UNRENDERED_TAGS:
            parser.start(tag, attributes)
        elif not attributes.endswith("/"):
            end_tag = re.compile(rf"</{tag}(?=[\s/>])[^>]*>?", re.IGNORECASE).search(
                html, position
            )
            position = end_tag.end() if end_tag else len(html)
    parser.text(html[position:])
    return parser.finish()


class _PageParser:
    def __init__(self):
        self._open = Element("", None, 0, "", 0)
        self._page = Page([self._open])
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._unlinked = 0
        self._in_link = False
        # Tracks whether each open inline tag was promoted to an element because it is boilerplate.
        self._inline: dict[str, list[bool]] = {}

    def text(self, raw_text: str) -> None:
        if raw_text:
            self._pieces.append(unescape(raw_text))
            self._unlinked += 0 if self._in_link else len(raw_text.strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br" or tag in VOID_TAGS:
            return self._pieces.append(" ")
        signature, hint = _describe_element(tag, attributes)
        if tag in INLINE_TAGS:
            self._in_link |= tag == "a" and "href" in attributes.lower()
            is_element = hint in ("furniture", "suspect") and tag in (
                "a",
                "ins",
                "small",
                "span",
            )
            self._inline.setdefault(tag, []).append(is_element)
            if not is_element:
                return
        self._end_block()
        if tag not in INLINE_TAGS and tag not in ("button", "select", "svg"):
            while self._open.tag in (
                "p",
                "head",
            ) or self._open.tag in IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        role = _hash_token(f"<{tag} {signature}", self._open.role)
        self._open = Element(tag, self._open, role, hint, len(self._page.blocks))
        self._open_tags[tag] += 1
        self._page.elements.append(self._open)
        self._page.tokens.append(role)
        if attributes[-2:].lstrip(" \"'") == "/":
            self._close()

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if tag in INLINE_TAGS and not (
            self._inline.get(tag) and self._inline[tag].pop()
        ):
            return
        self._end_block()
        if self._open_tags[tag]:
            self._in_link = False
            while self._close() != tag:
                pass

    def finish(self) -> Page:
        self._end_block()
        while self._open.parent:
            self._close()
        self._open.stop = len(self._page.blocks)
        return self._page

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            token = _hash_token(text, self._open.role + 1)
            self._page.blocks.append(TextBlock(text, self._open, token, self._unlinked))
            self._page.tokens.append(token)
        self._pieces, self._unlinked = [], 0

    def _close(self) -> str:
        element, self._open = self._open, self._open.parent
        element.stop = len(self._page.blocks)
        self._open_tags[element.tag] -= 1
        self._page.tokens.append(-element.role)
        return element.tag


def _describe_element(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's signature (class, id and role words, without digits) and content hint."""
    if not attributes:
        return "", _infer_content_hint(tag, {}, [])
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    if tag in ("html", "body"):
        attrs = {}
    words = []
    for name in " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split():
        parts = [part.lower() for part in _NAME_PART_PATTERN.findall(name)]
        words += [] if parts and parts[0] in QUALIFIERS else parts
    return " ".join(words), _infer_content_hint(tag, attrs, words)


def _infer_content_hint(tag: str, attrs: dict[str, str], words: list[str]) -> str:
    is_hidden = (
        "hidden" in attrs
        or "style" in attrs
        and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
    )
    if tag in BOILERPLATE_TAGS or is_hidden:
        return "furniture"
    if tag == "main" or attrs.get("role") == "main":
        return "main"
    if tag == "header" or "header" in words:
        return "header" if ARTICLE_WORDS.isdisjoint(words) else "title"
    has_boilerplate_word = tag not in HEADING_TAGS and not BOILERPLATE_WORDS.isdisjoint(
        words
    )
    return "suspect" if tag == "form" or has_boilerplate_word else ""


def _hash_token(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1
