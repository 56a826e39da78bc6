"""Extract text lines from an HTML page, removing boilerplate identified by its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# HTML tags by their effect on text: block tags split lines, void tags have no content, and
# boilerplate tags never contain article text.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu "
    "nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav object select svg "
    "template video".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# ARIA roles and class/id keywords that commonly indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar "
    "navigation search".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adv advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_TEASER_NAMES = frozenset("teaser teasers".split())
_ARTICLE_NAMES = frozenset("article content entry post story".split())

_MARKUP_RE = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Matches numeric character references that could exceed Python's int conversion digit limit.
_OVERLONG_CHARREF_RE = re.compile(r"&#[0-9]{600,};?")

_MAX_LINK_DENSITY = 0.7
_MIN_ARTICLE_FRACTION = 0.2


class PageLines(NamedTuple):
    """Extracted page text. ``is_marked`` means ``lines`` come from ``<article>`` or ``<main>``."""

    lines: list[str]
    headline: str
    is_marked: bool

    def article_without(self, template_indices: set[int]) -> list[str]:
        """Return all lines except those at ``template_indices``."""
        return [line for i, line in enumerate(self.lines) if i not in template_indices]


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    kind: str
    parent: "_Element | None"
    chars: int = 0
    has_headline: bool = False
    has_main: bool = False
    is_dropped: bool = False
    is_link: bool = False


_Line = list[tuple[str, _Element]]


def extract_page_lines(html: str | None) -> PageLines:
    """Return a page's text blocks in order, with entities decoded and whitespace collapsed."""
    elements, lines = _parse(
        _OVERLONG_CHARREF_RE.sub("\N{REPLACEMENT CHARACTER}", html or "")
    )
    _mark_dropped_elements(elements)
    lines = [[node for node in line if not node[1].is_dropped] for line in lines]
    lines = [line for line in lines if any(text.strip() for text, _ in line)]
    headline_elements = _collect_subtrees(
        elements, {e for e in elements if e.tag == "h1"}
    )
    headlines = [line for line in lines if line[0][1] in headline_elements]

    if article_roots := _find_article_elements(elements, sum(map(_count_chars, lines))):
        article_elements = _collect_subtrees(elements, article_roots)
        fallback_headline = (
            headlines[-1]
            if headlines and not any(e.has_headline for e in article_roots)
            else None
        )
        lines = [
            line
            for line in lines
            if line[0][1] in article_elements or line is fallback_headline
        ]
    else:
        lines = [
            line
            for line in lines
            if line[0][1] in headline_elements or not _is_mostly_links(line)
        ]
    headline = " ".join(map(_line_text, headlines))
    return PageLines(list(map(_line_text, lines)), headline, bool(article_roots))


def _parse(html: str) -> tuple[list[_Element], list[_Line]]:
    """Parse HTML into elements (parents first) and text nodes per line. Tags may be unbalanced."""
    root = _Element("", "", None)
    elements = [root]
    stack = [root]
    open_blocks = [root]
    open_tags = Counter()
    lines: list[_Line] = [[]]

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed = stack.pop()
            open_tags[closed.tag] -= 1
            if closed is open_blocks[-1]:
                open_blocks.pop()
            if closed.tag == tag:
                return

    parts = [*_MARKUP_RE.split(html), None, None, None, None]
    after_break = False
    for text, is_end_tag, tag, attributes in zip(
        parts[::5], parts[2::5], parts[3::5], parts[4::5]
    ):
        if text:
            lines[-1].append((unescape(text), stack[-1]))
            stack[-1].chars += len(text.strip())
            after_break = after_break and text.isspace()
        if not tag:
            continue
        tag = tag.lower()
        if tag in _BLOCK_TAGS or (tag == "br" and after_break):
            if lines[-1]:
                lines.append([])
        elif tag == "br":
            lines[-1].append((" ", stack[-1]))
        after_break = tag == "br"
        if is_end_tag:
            close_tag(tag)
        elif tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            enclosing_tag = open_blocks[-1].tag
            if (
                enclosing_tag == "p" and tag in _BLOCK_TAGS
            ) or enclosing_tag == tag in _SIBLING_CLOSED_TAGS:
                close_tag(enclosing_tag)
            in_code = open_tags["code"] or open_tags["pre"]
            kind = _classify_element(tag, "" if in_code else attributes)
            stack.append(_Element(tag, kind, stack[-1]))
            elements.append(stack[-1])
            open_tags[tag] += 1
            if tag in _BLOCK_TAGS:
                open_blocks.append(stack[-1])
    return elements, lines


@lru_cache(4096)
def _classify_element(tag: str, attributes: str) -> str:
    """Classify an element by its tag and attributes.

    Return ``furniture`` (boilerplate), ``suspect`` (boilerplate unless it wraps the main content),
    ``teaser``, ``header``, ``article``, ``main``, or an empty string if none applies.
    """
    attr_map = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_RE.findall(attributes)
    }
    role = attr_map.get("role", "").lower()
    is_hidden = "hidden" in attr_map or attr_map.get("aria-hidden") == "true"
    is_hidden = is_hidden or _HIDDEN_STYLE_RE.search(attr_map.get("style", ""))
    if tag in ("html", "body"):
        return ""
    if tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or is_hidden:
        return "furniture"
    if "main" in (tag, role):
        return "main"
    # Ignore heading ids, which repeat the heading text and don't indicate a role.
    attr_names = ["class"] if re.fullmatch("h[1-6]", tag) else ["class", "id"]
    keywords = {
        word.lower()
        for attr in attr_names
        for word in _NAME_WORD_RE.findall(attr_map.get(attr, ""))
    }
    if tag == "form" or keywords & _BOILERPLATE_NAMES:
        return "suspect"
    if keywords & _TEASER_NAMES and not keywords & _ARTICLE_NAMES:
        return "teaser"
    if (tag == "header" or "header" in keywords) and not keywords & _ARTICLE_NAMES:
        return "header"
    return (
        "article"
        if "article" in (tag, role) or attr_map.get("itemprop") == "articleBody"
        else ""
    )


def _mark_dropped_elements(elements: list[_Element]) -> None:
    """Aggregate subtree statistics bottom-up, then mark the elements to drop top-down."""
    root, descendants = elements[0], elements[1:]
    for element in reversed(descendants):
        element.has_headline |= element.tag == "h1"
        element.has_main |= element.kind == "main"
        if element.kind != "furniture":
            element.parent.chars += element.chars
            element.parent.has_headline |= element.has_headline
            is_article = element.tag == "article" and element.has_headline
            element.parent.has_main |= element.has_main or is_article
            element.kind = "article" if is_article else element.kind
    content_elements = _collect_subtrees(
        elements, {e for e in descendants if e.kind in ("article", "main")}
    )
    article_elements = _collect_subtrees(
        elements, {e for e in descendants if e.kind == "article"}
    )
    for element in descendants:
        if element.kind == "suspect":
            should_keep = element.has_main or (
                element.has_headline and 2 * element.chars > root.chars
            )
        elif element.kind == "teaser":
            # A teaser that is inside an article or is a single paragraph is the page's own intro.
            is_intro = element in article_elements or element.tag == "p"
            should_keep = element.has_main or element.has_headline or is_intro
        elif element.kind == "header":
            is_section_header = element.has_headline and element.parent.tag not in (
                "",
                "html",
                "body",
            )
            should_keep = (
                element.has_main or element in content_elements or is_section_header
            )
        else:
            should_keep = element.kind != "furniture"
        element.is_dropped = element.parent.is_dropped or not should_keep
        element.is_link = element.parent.is_link or element.tag == "a"


def _find_article_elements(elements: list[_Element], page_chars: int) -> set[_Element]:
    """Return the elements marked up as article or main content, unless they are only teasers."""
    for kind in ("article", "main"):
        candidates = {
            e for e in elements if e.kind == kind and e.chars and not e.is_dropped
        }
        if with_headline := {e for e in candidates if e.has_headline}:
            return with_headline
        if (
            candidates
            and sum(e.chars for e in candidates) >= _MIN_ARTICLE_FRACTION * page_chars
        ):
            return candidates
    return set()


def _collect_subtrees(elements: list[_Element], roots: set[_Element]) -> set[_Element]:
    subtree_elements = set(roots)
    for element in elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _is_mostly_links(line: _Line) -> bool:
    return _count_chars(
        [node for node in line if node[1].is_link]
    ) > _MAX_LINK_DENSITY * _count_chars(line)


def _count_chars(line: _Line) -> int:
    return sum(len(text.strip()) for text, _ in line)


def _line_text(line: _Line) -> str:
    return " ".join("".join(text for text, _ in line).split())
