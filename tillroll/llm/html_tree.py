"""Parse HTML into an element tree, implicitly closing elements with optional end tags."""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that begin and end a block of text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split()
)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())

# Elements that contain code, metadata or UI controls rather than readable text.
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Maps a start tag to (tags it implicitly closes, scope boundary tags that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}


@dataclass(eq=False, slots=True, repr=False)
class Element:
    """An HTML element with fields for its subtree statistics."""

    tag: str
    parent: "Element | None"
    attributes: dict[str, str | None]
    is_silent: bool = False
    children: "list[Element | str]" = field(default_factory=list)
    labels: frozenset[str] = frozenset()
    chars: int = 0
    link_chars: int = 0
    furniture_chars: int = 0
    tags: int = 0
    links: int = 0
    has_headline: bool = False
    is_furniture: bool = False
    density: float = 0.0
    density_sum: float = 0.0


def parse_html(html: str) -> list[Element]:
    """Return the visible elements in document order, starting with the body. Character references are decoded."""
    builder = _TreeBuilder()
    builder.feed(_preprocess_html(html))
    builder.close()
    return builder.elements


def _preprocess_html(html: str) -> str:
    """Replace overlong numeric references and marked sections, which make ``HTMLParser`` raise, with equivalents."""
    html = re.sub(r"&#(?=\d{12})0*(\d{1,8})\d*", r"&#\1", html.removeprefix("\ufeff"))
    return html.replace("<![", "<!_[")


class _TreeBuilder(HTMLParser):
    """Build the element tree, indexing open element depths by tag to avoid scanning a deep stack."""

    def __init__(self):
        super().__init__()
        self.elements = [Element("body", None, {})]
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _IMPLIED_TAGS:
            return
        if tag in BLOCK_TAGS and tag != "br":
            self._end_paragraph()
        if tag in _IMPLICIT_CLOSE_RULES:
            self._end(*_IMPLICIT_CLOSE_RULES[tag])

        parent, attributes = self._open[-1], dict(attrs)
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
        )
        element = Element(
            tag,
            parent,
            attributes,
            parent.is_silent or is_hidden or tag in _NON_CONTENT_TAGS,
        )
        if not element.is_silent:
            parent.children.append(element)
            self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._depths[tag]):
            self.handle_starttag(tag, [])
        self._end(HEADING_TAGS if tag in HEADING_TAGS else (tag,))

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)

    def _end_paragraph(self) -> None:
        """Close the open paragraph, unless the new block is in a hidden or non-content element inside it."""
        depth = self._deepest(("p",))
        if depth and self._open[depth].is_silent == self._open[-1].is_silent:
            self._end(("p",))

    def _end(self, tags, scope_tags=()) -> None:
        depth = self._deepest(tags)
        if depth > self._deepest(scope_tags):
            while len(self._open) > depth:
                self._depths[self._open.pop().tag].pop()

    def _deepest(self, tags) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )
