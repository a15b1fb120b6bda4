"""Parse HTML into lines of text, annotated with features derived from the markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Groups of element names from the HTML standard.
RAW_TEXT_TAGS = "script style title textarea iframe noscript noembed noframes".split()
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p li dt dd td th pre blockquote caption figcaption".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    """address article aside body center details dialog div dl fieldset figure footer form header
    hgroup hr html main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
# Elements with optional end tags, mapped to the start tags that implicitly close them.
IMPLIED_END_TAGS = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Elements, ARIA roles, and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer menu nav select svg template".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget""".split()
)
# Classes such as "has-sidebar" or "tag-social" describe content and do not indicate boilerplate.
QUALIFIERS = frozenset("category has no tag with without".split())

_ATTRIBUTES_PATTERN = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP_RE = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({'|'.join(RAW_TEXT_TAGS)})(?=[\s>]).*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES_PATTERN})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")

# Bit flags that classify the text inside an element.
_FURNITURE, _NAMED_FURNITURE, _HEADER, _MAIN, _ARTICLE, _PROSE, _HEADING, _LINK = (
    1 << bit for bit in range(8)
)


class Line(NamedTuple):
    """A block of text. ``depth`` is 2 inside an article, 1 in the main region, and 0 otherwise."""

    text: str
    is_furniture: bool
    is_prose: bool
    is_links: bool
    depth: int


@lru_cache(maxsize=4096)
def _get_element_flags(tag: str, attributes: str) -> int:
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_RE.findall(attributes.lower())
    }
    role = attrs.get("role")
    flags = _PROSE * (tag in PROSE_TAGS or tag == "article") | _HEADING * (
        tag in HEADING_TAGS
    )
    flags |= _LINK * (tag == "a" and "href" in attrs) | _MAIN * ("main" in (tag, role))
    flags |= _ARTICLE * (
        "article" in (tag, role) or attrs.get("itemprop") == "articlebody"
    )
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if tag in BOILERPLATE_TAGS or role in BOILERPLATE_ROLES or is_hidden:
        return flags | _FURNITURE
    if tag in ("html", "body", "main"):
        return flags
    # Ignore heading ids: they are generated from the heading text and do not indicate its role.
    names = [
        *attrs.get("class", "").split(),
        "" if tag in HEADING_TAGS else attrs.get("id", ""),
    ]
    token_sets = (set(re.findall("[a-z]+", name)) for name in names)
    keywords = {tag}.union(
        *(tokens for tokens in token_sets if tokens.isdisjoint(QUALIFIERS))
    )
    is_boilerplate = tag == "form" or not keywords.isdisjoint(BOILERPLATE_KEYWORDS)
    return (
        flags
        | _NAMED_FURNITURE * is_boilerplate
        | _HEADER * ("header" in keywords and tag not in PROSE_TAGS)
    )


class _OpenElementStack:
    """Stack of currently open elements. Tolerates missing and unmatched end tags."""

    def __init__(self) -> None:
        # Each entry is (tag, flags in effect inside it, innermost block tag).
        self._stack = [("", 0, "")]
        self._counts: Counter[str] = Counter()

    @property
    def traits(self) -> int:
        return self._stack[-1][1]

    def open(self, tag: str, attributes: str) -> None:
        while tag in IMPLIED_END_TAGS.get(self._stack[-1][2], ()):
            self.close(self._stack[-1][2])
        if tag in VOID_TAGS or (tag == "svg" and attributes.endswith("/")):
            return
        _, flags, block_tag = self._stack[-1]
        element_flags = _get_element_flags(tag, attributes)
        if tag in BLOCK_TAGS:
            flags = flags & ~(_PROSE | _HEADING)
            block_tag = tag
        if element_flags & _MAIN:
            # Some sites wrap the whole page in a form, or in a layout named after its sidebar.
            flags &= ~(_NAMED_FURNITURE | _HEADER)
        self._stack.append((tag, flags | element_flags, block_tag))
        self._counts[tag] += 1

    def close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._counts[tag]:
            closed_tag = self._stack.pop()[0]
            self._counts[closed_tag] -= 1


def _build_line(fragments: list[tuple[str, int]]) -> Iterator[Line]:
    """Yield at most one line from the text fragments between two block boundaries."""
    content = [
        fragment
        for fragment in fragments
        if not fragment[1] & (_FURNITURE | _NAMED_FURNITURE)
    ]
    for selected in (content, fragments):
        if text := " ".join("".join(text for text, _ in selected).split()):
            flags = selected[0][1]
            link_chars = sum(len(text) for text, flags in selected if flags & _LINK)
            yield Line(
                text,
                is_furniture=selected is fragments or _is_page_header(flags),
                is_prose=bool(flags & _PROSE),
                is_links=link_chars >= 0.7 * len(text),
                depth=2 if flags & _ARTICLE else int(bool(flags & _MAIN)),
            )
            return


def _is_page_header(flags: int) -> bool:
    """Return whether text is in a header, excluding headings in an article or the main region."""
    return bool(flags & _HEADER) and not (
        flags & _HEADING and flags & (_ARTICLE | _MAIN)
    )


def parse_lines(html: str) -> list[Line]:
    """Return a page's text blocks in order, with entities decoded and whitespace collapsed."""
    lines: list[Line] = []
    fragments: list[tuple[str, int]] = []
    elements = _OpenElementStack()
    parts = _MARKUP_RE.split(f"<html>{html}")
    for slash, tag, attributes, text in zip(
        *(parts[i::5] for i in range(2, 6)), strict=True
    ):
        if tag:
            tag = tag.lower()
            if fragments and tag in BLOCK_TAGS:
                lines += _build_line(fragments)
                fragments = []
            if slash:
                elements.close(tag)
            else:
                elements.open(tag, attributes)
        if tag == "br":
            text = f" {text}"
        if text:
            fragments.append((_decode_entities(text), elements.traits))
    return [*lines, *_build_line(fragments)]


def _decode_entities(text: str) -> str:
    # Python rejects integers with thousands of digits. Truncate to eight, already out of range.
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )
