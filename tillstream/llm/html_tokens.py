"""Parse HTML into a well-nested tree of block elements and text nodes, stripping inline markup."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags for prose content and for page layout.
PROSE_TAGS = HEADINGS | frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption".split()
)
_LAYOUT_TAGS = frozenset(
    "address article aside caption center details dialog div fieldset footer form header hgroup "
    "main menu nav section summary table tbody td tfoot th thead tr".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
_HEADER_WORDS = frozenset("banner header masthead menu nav navbar navigation".split())
_BOILERPLATE_WORDS = _HEADER_WORDS | frozenset(
    "ad adbox ads adslot advert advertisement advertising adverts alert aside breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disclaimer foot footer gdpr legal login modal newsletter notice pager pagination popup "
    "promo recommended related replies reply share side sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar trending widget".split()
)
# Modifier classes that describe an element's features or topic rather than its role.
_QUALIFIER = re.compile(
    r"\b(?:category|has|no|tag|with|without)[-_][\w-]+"
    r"|(?<=\s)(?:sidebar[-_](?:left|right)|(?:left|right)[-_]sidebar)"
)
# Deeper elements still split text nodes, but are flattened into their ancestor.
_MAX_DEPTH = 100

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])"
    rf"{_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.ASCII | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(eq=False)
class Text:
    """Decoded text between two block boundaries. `linked` counts the characters inside links."""

    value: str
    linked: int

    @property
    def key(self) -> str:
        return "#links" if 2 * self.linked > len(self.value) else "#text"


@dataclass(eq=False)
class Element:
    """A block element and its children. `label` holds the words of its class, id and role."""

    tag: str
    label: str = ""
    is_furniture: bool = False
    children: list[Element | Text] = field(default_factory=list)

    @property
    def key(self) -> str:
        """The alignment key. An unlabelled container is identified by its tag and first child."""
        if self.label or self.tag not in ("div", "td", "tr") or not self.children:
            return f"{self.tag} {self.label}".rstrip()
        return f"{self.tag}>{self.children[0].key}"


def parse_page(html: str) -> Element:
    """Parse a page and return its root. Missing end tags are inferred, unmatched ones ignored."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(html)
    builder.add_text(parts[0])
    for is_end, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if is_end:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.close_to(1)
    return builder.open[0]


class _TreeBuilder:
    def __init__(self):
        self.open = [Element("body")]
        self._pieces: list[str] = []
        self._linked = 0
        # Stack depths at which the current link and the current skipped inline element opened.
        self._link_depth = self._skip_depth = 0
        self._skipped_tags: list[str] = []

    def add_text(self, raw: str) -> None:
        if not self._skipped_tags:
            self._pieces.append(_unescape_html(raw))
            self._linked += len(self._pieces[-1].strip()) if self._link_depth else 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BREAK_TAGS:
            self.close_to(len(self.open))
        elif tag in PROSE_TAGS or tag in _LAYOUT_TAGS:
            self._start_block(Element(tag, *_classify_element(tag, attributes)))
        elif self._skipped_tags:
            self._skipped_tags += [tag] * (tag == self._skipped_tags[0])
        elif (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or attributes.endswith("/")
        ):
            return
        elif _classify_element(tag, attributes)[1]:
            self._skipped_tags, self._skip_depth = [tag], len(self.open)
        elif tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self.open)

    def end(self, tag: str) -> None:
        if tag in PROSE_TAGS or tag in _LAYOUT_TAGS:
            depths = (
                i for i in range(len(self.open) - 1, 0, -1) if self.open[i].tag == tag
            )
            self.close_to(next(depths, len(self.open)))
        elif tag in self._skipped_tags[:1]:
            self._skipped_tags.pop()
        elif tag == "a":
            self._link_depth = 0

    def close_to(self, depth: int) -> None:
        """Flush buffered text and close all but the outermost `depth` elements."""
        if self._pieces:
            if value := " ".join("".join(self._pieces).split()):
                self.open[-1].children.append(
                    Text(value, min(self._linked, len(value)))
                )
            self._pieces, self._linked = [], 0
        del self.open[depth:]
        if depth < self._link_depth:
            self._link_depth = 0
        if depth < self._skip_depth:
            self._skipped_tags = []

    def _start_block(self, element: Element) -> None:
        depth = len(self.open)
        implied_ends = _IMPLIED_ENDS.get(element.tag, ())
        while (
            (tag := self.open[depth - 1].tag) == "p"
            or tag in HEADINGS
            or tag in implied_ends
        ):
            depth -= 1
        self.close_to(depth)
        if depth < _MAX_DEPTH:
            self.open[-1].children.append(element)
            self.open.append(element)
            if element.tag in ("main", "h1"):
                self._vouch_for_ancestors()

    def _vouch_for_ancestors(self) -> None:
        """Clear the boilerplate flag on main content wrappers, even a form or a "sidebar-left"."""
        tags = [element.tag for element in self.open]
        article_depth = max(
            (i for i, tag in enumerate(tags) if tag in ("article", "main")), default=0
        )
        for depth, element in enumerate(self.open):
            may_be_header = depth > article_depth and not _HEADER_WORDS.isdisjoint(
                element.label.split()
            )
            if element.tag == "form" or not (
                element.tag in _BOILERPLATE_TAGS or may_be_header
            ):
                element.is_furniture = False


def _unescape_html(raw: str) -> str:
    """Decode HTML entities, truncating long numeric ones to avoid Python's integer digit limit."""
    return unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's label and whether it is boilerplate or hidden."""
    words = []
    is_boilerplate = tag in _BOILERPLATE_TAGS
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "role") or name == "id" and tag not in HEADINGS:
            words += map(str.lower, _NAME_WORD.findall(_QUALIFIER.sub("", value)))
        elif name == "hidden" or name == "style" and _HIDDEN_STYLE.search(value):
            is_boilerplate = True
    return " ".join(words), is_boilerplate or not _BOILERPLATE_WORDS.isdisjoint(words)
