"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

Prose has many characters per tag and little link text, while boilerplate has the opposite. Each element gets a
link-adjusted density, and the element with the highest sum of child densities is selected as the article. The
minimum density on the path from the body to that element is the threshold for including additional content.

Density alone cannot distinguish a long advert from a short article, so elements marked as boilerplate by their
tag, role, class, id or caption are counted as link text and excluded from the output.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element, parse_html
from tillroll.llm.text_batches import map_text_batches

# Multiplier applied to the density sum for each content signal: a semantic tag or role, and a headline.
CONTENT_LABEL_WEIGHT = 3

# Additional content must have the main element's tag and this fraction of its score, unless the class also matches.
MIN_EXTRA_CONTENT_RATIO = 0.5

# A container or list with multiple links is a menu if its link density exceeds this threshold.
MENU_LINK_DENSITY_THRESHOLD = 0.7

_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_MENU_CONTAINER_TAGS = frozenset("div dl ol section table ul".split())

# Tags, ARIA roles, and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies copyright disclaimer disqus footer gdpr header login masthead menu modal nav navbar
    navigation newsletter notice pager pagination popup promo related replies reply share sharing sidebar signup
    social sponsor sponsored subscribe toolbar topbar widget""".split()
)

# Matches the full caption of a comment, advert or related-content section.
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies|comentarios|commentaires|kommentare)(?: \(\d+\))?:?"
    r"|leave a (?:comment|reply)|advertisement|sponsored|related (?:articles|posts|stories)",
    re.IGNORECASE,
)

# Layout labels can also appear on full-page wrappers. An article contains at least one landmark tag.
_LAYOUT_LABELS = frozenset(["form", "sidebar"])
_LANDMARK_TAGS = HEADING_TAGS | {"article", "main"}

# Class names excluded from keyword matching: those describing an element's context, topic or state rather than
# its purpose ("has-sidebar", "tag-cookies", "comments-open"), and those marking the article's own header.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|no|with|without|tag|category)[-_]\S*|(?:ads?|comments|sharing)[-_](?:open|closed|enabled|free)"
    r"|(?:article|entry|post|story)[-_]+header)(?!\S)"
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the result of :func:`extract_main_text`, and ``n_chars``, its length in code points.

    Existing columns with those names are replaced. Null, empty and boilerplate-only pages produce empty text.
    Rows are processed independently, so duplicate rows and nulls in other columns are preserved.
    """
    text = map_text_batches(lambda: _extract_main_text_batch, "string", text=html)
    return pages.withColumns({"text": text, "n_chars": F.length(text).cast("bigint")})


def extract_main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, with whitespace normalised.

    If candidate elements have the same score, the first is selected as the main element.
    """
    elements = parse_html(html)
    _label_elements(elements)
    _compute_element_stats(elements)
    _compute_densities(elements)
    return "\n".join(_iter_text_blocks(elements[0], _select_content_elements(elements)))


def composite_density(
    chars: int, tags: int, link_chars: int, links: int, page_link_density: float
) -> float:
    """Return characters per tag, weighted to penalise link text and link tags."""
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_density * chars + math.e
    )
    return (
        chars
        / tags
        * math.log(1 + chars / max(link_chars, 1) * tags / max(links, 1), base)
    )


def _extract_main_text_batch(pages: pa.Array) -> pa.Array:
    return pa.array(
        [extract_main_text(html) for html in pages.to_pylist()], pa.string()
    )


def _count_direct_text_chars(element: Element) -> int:
    return sum(
        len(child.strip()) for child in element.children if isinstance(child, str)
    )


def _label_elements(elements: list[Element]) -> None:
    """Assign boilerplate labels to elements, excluding layout wrappers around the article."""
    container_by_element = {elements[0]: None}
    for element in elements[1:]:
        element.labels = _labels(element)
        container_by_element[element] = (
            element if element.labels else container_by_element[element.parent]
        )
    for wrapper in _find_layout_wrappers(container_by_element):
        wrapper.labels = frozenset()


def _labels(element: Element) -> frozenset[str]:
    labels = _BOILERPLATE_TAGS & {element.tag}
    if attributes := element.attributes:
        labels |= _BOILERPLATE_ROLES & {attributes.get("role")}
        if element.tag != "main" and element.parent.tag not in ("code", "pre"):
            # Skip heading ids: they are generated from the heading text and can contain any keyword.
            attribute_names = (
                ("class", "itemprop")
                if element.tag in HEADING_TAGS
                else ("class", "itemprop", "id")
            )
            identifiers = " ".join(
                attributes.get(name) or "" for name in attribute_names
            )
            words = _IDENTIFIER_WORD_PATTERN.findall(
                _DESCRIPTIVE_CLASS_PATTERN.sub("", identifiers)
            )
            labels |= _BOILERPLATE_KEYWORDS.intersection(map(str.lower, words))
    if element.tag in ("div", "section") and _BOILERPLATE_CAPTION_PATTERN.fullmatch(
        " ".join(_get_caption(element).split())
    ):
        labels |= {"caption"}
    return labels


def _get_caption(container: Element) -> str:
    """Return the container's leading subheading, falling back to its ARIA label."""
    first_child = next(
        (
            child
            for child in container.children
            if isinstance(child, Element) or child.strip()
        ),
        None,
    )
    if (
        isinstance(first_child, Element)
        and first_child.tag in HEADING_TAGS
        and first_child.tag != "h1"
    ):
        return "".join(
            child for child in first_child.children if isinstance(child, str)
        )
    return container.attributes.get("aria-label") or ""


def _find_layout_wrappers(
    container_by_element: dict[Element, Element | None],
) -> list[Element]:
    """Find containers that are labelled as boilerplate but wrap the article.

    Some sites wrap the whole page in a form, or name a wrapper after a sidebar it contains. In that case all
    landmarks are inside labelled containers, and the wrapper has a landmark, nested boilerplate and the most
    prose. ``container_by_element`` maps each element, in document order, to its innermost labelled container.
    """
    with_landmark = {
        container
        for element, container in container_by_element.items()
        if element.tag in _LANDMARK_TAGS
    }
    if None in with_landmark:
        return []
    prose_chars = Counter()
    with_boilerplate = set()
    is_layout = {None: True}
    for element, container in container_by_element.items():
        prose_chars[container] += _count_direct_text_chars(element) * (
            element.tag != "a"
        )
        if element.labels:
            with_boilerplate.add(container_by_element[element.parent])
            is_layout[element] = (
                element.labels <= _LAYOUT_LABELS
                and is_layout[container_by_element[element.parent]]
            )

    candidates = (
        container
        for container in is_layout
        if is_layout[container]
        and container in with_landmark
        and container in with_boilerplate
    )
    container, wrappers = max([None, *candidates], key=prose_chars.__getitem__), []
    while container:
        wrappers.append(container)
        container = container_by_element[container.parent]
    return wrappers


def _compute_element_stats(elements: list[Element]) -> None:
    """Aggregate character, tag and link counts bottom-up, and flag boilerplate elements."""
    page_chars = sum(map(_count_direct_text_chars, elements))
    for element in reversed(elements):
        element.chars += _count_direct_text_chars(element)
        element.has_headline |= element.tag in ("h1", "main")
        # A container with the headline and most of the page's text wraps the article, regardless of its labels.
        wraps_article = (
            element.has_headline
            and 2 * (element.chars - element.link_chars) > page_chars
        )
        element.is_furniture = _is_menu(element) or (
            _is_labelled_boilerplate(element) and not wraps_article
        )
        if element.is_furniture or (
            element.tag == "a" and "href" in element.attributes
        ):
            element.link_chars = element.chars
        if parent := element.parent:
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.furniture_chars += (
                element.chars if element.is_furniture else element.furniture_chars
            )
            parent.tags += element.tags + 1
            parent.links += element.links + (element.tag == "a")
            parent.has_headline |= element.has_headline and not element.is_furniture
    for element in elements[1:]:
        element.is_furniture |= element.parent.is_furniture


def _is_menu(element: Element) -> bool:
    if element.tag not in _MENU_CONTAINER_TAGS or element.links < 2:
        return False
    return (
        element.link_chars - element.furniture_chars
        > MENU_LINK_DENSITY_THRESHOLD * (element.chars - element.furniture_chars)
    )


def _is_labelled_boilerplate(element: Element) -> bool:
    if element.labels != {"header"} or element.parent.tag not in ("article", "main"):
        return bool(element.labels)
    has_heading = any(
        isinstance(child, Element) and child.tag in HEADING_TAGS
        for child in element.children
    )
    return not (
        element.has_headline or (has_heading and element.parent.tag == "article")
    )


def _compute_densities(elements: list[Element]) -> None:
    """Compute each element's density and the sum of its child densities, counting direct text as one child."""
    page_link_density = max(elements[0].link_chars, 1) / max(elements[0].chars, 1)
    for element in elements:
        element.density = composite_density(
            element.chars,
            element.tags,
            element.link_chars,
            element.links,
            page_link_density,
        )
        element.density_sum += composite_density(
            _count_direct_text_chars(element), 1, 0, 0, page_link_density
        )
        if element.parent:
            element.parent.density_sum += element.density


def _select_content_elements(elements: list[Element]) -> set[Element]:
    """Select the highest-scoring subtree, similar subtrees that meet the density threshold, and related siblings."""
    body = elements[0]
    best_in_subtree = {
        element: (_content_score(element), element) for element in elements
    }
    for element in reversed(elements[1:]):
        if best_in_subtree[element][0] >= best_in_subtree[element.parent][0]:
            best_in_subtree[element.parent] = best_in_subtree[element]
    best_score, main = best_in_subtree[body]
    if not best_score:
        return set()

    path = [main]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(element.density for element in path)
    on_path = set(path)
    main = next((element for element in path if element.tag == "article"), main)

    content, visited = {main}, {body}
    for element in elements[1:]:
        if element.parent in visited and element.density >= threshold:
            visited.add(element)
            score, candidate = best_in_subtree[element]
            if (
                element not in on_path
                and candidate.tag == main.tag
                and score >= MIN_EXTRA_CONTENT_RATIO * best_score
            ):
                content.add(candidate)
    return content.union(_find_related_content(main))


def _content_score(element: Element) -> float:
    if element.is_furniture or element.tag not in _CONTAINER_TAGS:
        return 0.0
    has_content_label = (
        element.tag in ("article", "main") or element.attributes.get("role") == "main"
    )
    headers = (
        child
        for child in element.children
        if isinstance(child, Element) and child.tag in ("h1", "header")
    )
    has_headline = element.parent is not None and any(
        child.has_headline and not child.is_furniture for child in headers
    )
    return element.density_sum * CONTENT_LABEL_WEIGHT ** (
        has_content_label + has_headline
    )


def _find_related_content(main: Element) -> Iterator[Element]:
    """Yield siblings with matching markup and any preceding headline when ``main`` is only part of an article."""
    if main.parent and main.tag != "article":
        is_before = True
        css_class = main.attributes.get("class")
        for sibling in (
            child for child in main.parent.children if isinstance(child, Element)
        ):
            is_before &= sibling is not main
            has_same_markup = (
                sibling.tag == main.tag and sibling.attributes.get("class") == css_class
            )
            is_headline = is_before and not main.has_headline and sibling.has_headline
            if (
                has_same_markup and (css_class or main.tag == "section")
            ) or is_headline:
                yield sibling


def _iter_text_blocks(body: Element, content: set[Element]) -> Iterator[str]:
    """Yield text blocks using iterative depth-first traversal. ``None`` marks a block boundary on the stack."""
    stack, text_parts = [(body, False)], []
    while stack:
        node, is_content = stack.pop()
        if node is None:
            if text_parts and (block := " ".join("".join(text_parts).split())):
                yield block
            text_parts.clear()
        elif isinstance(node, str):
            if is_content:
                text_parts.append(node)
        else:
            boundary = [None] if node.tag in BLOCK_TAGS else []
            children = [] if node.is_furniture else node.children[::-1]
            is_content = is_content or node in content
            stack += [(child, is_content) for child in boundary + children + boundary]
