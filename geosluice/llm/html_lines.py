"""Parse HTML into lines of visible text, each annotated with the context of its enclosing elements."""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from typing import NamedTuple
from zlib import crc32

# HTML tags, grouped by their effect on text layout and visibility.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup html legend li main menu nav ol
    p pre search section summary table tbody td tfoot th thead tr ul""".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside center details div footer form header main nav section td".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
_HIDDEN_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAG_PATTERN = "iframe|noembed|noframes|noscript|script|style|textarea|title"
# Tags and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav search".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe""".split()
)

_MARKUP_PATTERN = re.compile(
    rf"""<!--(?:-?>|.*?(?:-->|\Z))
    | <({_RAW_TEXT_TAG_PATTERN})(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Skip classes such as "has-sidebar", which describe the surrounding layout, and long numbers, which are post IDs.
_NAME_TOKEN_PATTERN = re.compile(
    r"\b(?:has|no|with|without|category|tag)[-_]\S*|([a-z]+|(?<!\d)\d\d?(?!\d))"
)
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")


class ElementContext(NamedTuple):
    """The context that text inherits from its enclosing elements.

    ``path`` is a hash of the tags, ids and classes of the enclosing containers. ``box``, ``main`` and
    ``article`` identify the nearest container, main element and article, or are 0 if there is none.
    ``furniture`` counts the enclosing blocks marked as boilerplate, such as menus and ads.
    """

    tag: str = ""
    block: str = ""
    path: int = 0
    box: int = 0
    main: int = 0
    article: int = 0
    furniture: int = 0
    unseen: bool = False
    link: bool = False


class Line(NamedTuple):
    """The text between two block boundaries. ``prose`` is true if it has alphanumeric text outside links."""

    text: str
    place: ElementContext
    prose: bool


def parse_html_lines(html: str) -> list[Line]:
    """Return lines in document order, with character references decoded and whitespace collapsed. Never raises."""
    lines, fragments, has_prose = [], [], False
    stack, open_tags, offset = [ElementContext()], Counter(), 0

    def close_tag(tag: str) -> None:
        while open_tags[tag]:
            closed_tag = stack.pop().tag
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break

    def flush_line() -> None:
        nonlocal has_prose
        if text := " ".join("".join(fragments).split()):
            lines.append(Line(text, stack[-1], has_prose))
        fragments.clear()
        has_prose = False

    for markup in [*_MARKUP_PATTERN.finditer(html), None]:
        text = html[offset : markup and markup.start()]
        if text and not stack[-1].unseen:
            fragments.append(
                unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            has_prose = (
                has_prose or not stack[-1].link and any(map(str.isalnum, fragments[-1]))
            )
        if not markup:
            break
        offset, tag = markup.end(), (markup[3] or "").lower()
        if fragments and (tag in _BLOCK_TAGS or tag in ("br", "hr")):
            flush_line()
        if markup[2]:
            close_tag(tag)
        elif (
            tag
            and tag not in _VOID_TAGS
            and not (tag in _HIDDEN_TAGS and markup[4].endswith("/"))
        ):
            if tag in _BLOCK_TAGS:
                close_tag("p")
            if tag in _SIBLING_CLOSED_TAGS and stack[-1].block == tag:
                close_tag(tag)
            stack.append(
                _build_child_context(stack[-1], tag, markup[4].lower(), offset)
            )
            open_tags[tag] += 1
    flush_line()
    return lines


def _build_child_context(
    parent: ElementContext, tag: str, attribute_text: str, element_id: int
) -> ElementContext:
    _, block, path, container, main, article, boilerplate_depth, is_hidden, in_link = (
        parent
    )
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }
    role = attributes.get("role", "")
    tokens = _NAME_TOKEN_PATTERN.findall(
        f"{attributes.get('class', '')} {attributes.get('id', '')} {role}"
    )
    is_boilerplate = (
        not _BOILERPLATE_KEYWORDS.isdisjoint(tokens)
        or not (main or article)
        and (tag == "header" or "header" in tokens)
    )
    hidden_by_attr = (
        "hidden" in attributes
        or "style" in attributes
        and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )
    is_hidden = is_hidden or tag in _HIDDEN_TAGS or bool(hidden_by_attr)
    if tag not in _BLOCK_TAGS:
        return ElementContext(
            tag,
            block,
            path,
            container,
            main,
            article,
            boilerplate_depth,
            is_hidden or is_boilerplate,
            in_link or tag == "a",
        )
    if tag in ("html", "body"):
        return ElementContext(tag)
    if "main" in (tag, role):
        main, boilerplate_depth = element_id, 0
    else:
        boilerplate_depth += is_boilerplate or tag in _BOILERPLATE_TAGS
    if "article" in (tag, role) or attributes.get("itemprop") == "articlebody":
        article = element_id
    if tag in _CONTAINER_TAGS and (any(tokens) or article in (0, element_id)):
        container = element_id
        path = crc32(" ".join([tag, *tokens]).encode(), path)
    return ElementContext(
        tag, tag, path, container, main, article, boilerplate_depth, is_hidden, in_link
    )
