"""Extract the visible lines of an HTML page and classify each one from its markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Element names and ARIA roles from the HTML standard.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_CONTAINER_TAGS = frozenset(
    "address article body center details div dl fieldset figure hgroup hr html main ol section summary table "
    "tr ul".split()
)
_BLOCK_TAGS = _PROSE_TAGS | _BOILERPLATE_TAGS | _CONTAINER_TAGS
_CLOSED_BY_SIBLING = frozenset("dd dt li td th".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
# Class and id tokens that commonly identify boilerplate around an article.
_COMMENT_NAMES = frozenset("comment comments replies reply".split())
_BOILERPLATE_NAMES = _COMMENT_NAMES | frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs consent cookie cookies copyright footer "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related share "
    "sidebar social sponsor sponsored subscribe".split()
)
# Classes such as "has-sidebar" or "tag-social" describe the page, not the element.
_PAGE_MODIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|category|tag)-\S*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,}")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Role(IntEnum):
    FURNITURE = 0
    UNMARKED = 1
    ARTICLE = 2


class Line(NamedTuple):
    text: str
    role: Role


class _Scope(IntEnum):
    PAGE = 0
    MAIN = 1
    ARTICLE = 2


class _Element(NamedTuple):
    """An open element and the state its descendants inherit."""

    tag: str
    invisible: bool = False
    furniture: bool = False
    prose: bool = False
    scope: _Scope = _Scope.PAGE


def extract_lines(html: str) -> list[Line]:
    """Return one line per block or line break, with character references decoded and whitespace collapsed.

    A line is boilerplate (``FURNITURE``) if its tag, role, class or id marks it as such, it is outside the page's
    article or main element, or it contains only links. Paragraphs and headings inside those elements are ``ARTICLE``.
    """
    parser = _LineParser()
    # HTMLParser raises on unknown marked sections and overlong numeric character references, which browsers tolerate.
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("&#0", html.replace("<![", "<!-[")))
    # If the page ends in a truncated tag or comment, close() would emit it as text.
    if not parser.rawdata.startswith("<"):
        parser.close()
    parser.end_line()
    content_scope = max(
        (element.scope for _, element, _ in parser.lines if not element.furniture),
        default=_Scope.PAGE,
    )

    def classify_line(element: _Element, only_links: bool) -> Role:
        if element.furniture or element.scope < content_scope:
            return Role.FURNITURE
        if element.prose and element.scope > _Scope.PAGE:
            return Role.ARTICLE
        return (
            Role.FURNITURE
            if only_links and element.tag not in _HEADING_TAGS
            else Role.UNMARKED
        )

    return [
        Line(text, classify_line(element, only_links))
        for text, element, only_links in parser.lines
    ]


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.lines: list[tuple[str, _Element, bool]] = []
        self._stack = [_Element("")]
        self._open: Counter[str] = Counter()
        self._block = self._stack[0]
        self._parts: list[str] = []
        self._only_links = True

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._stack[-1].invisible:
            self._close("p")
            if tag in _CLOSED_BY_SIBLING and self._stack[-1].tag in _CLOSED_BY_SIBLING:
                self._close(self._stack[-1].tag)
        parent = self._stack[-1]
        if tag not in _VOID_TAGS:
            self._stack.append(
                self._child(parent, tag, {name: value or "" for name, value in attrs})
            )
            self._open[tag] += 1
        self._passed(tag, parent)

    def handle_endtag(self, tag: str) -> None:
        previous = self._stack[-1]
        self._close(tag)
        self._passed(tag, previous)

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].invisible:
            self._parts.append(data)
            if not self._open["a"] and not data.isspace():
                self._only_links = False

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.lines.append((text, self._block, self._only_links))
        self._block, self._parts, self._only_links = self._stack[-1], [], True

    def _passed(self, tag: str, previous: _Element) -> None:
        """End the line at a visible block boundary, or when the boilerplate flag or scope changes."""
        current = self._stack[-1]
        if previous.invisible and current.invisible:
            return
        if (
            tag in _BLOCK_TAGS
            or tag == "br"
            or (previous.furniture, previous.scope)
            != (current.furniture, current.scope)
        ):
            self.end_line()

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def _child(
        self, parent: _Element, tag: str, attributes: dict[str, str]
    ) -> _Element:
        is_hidden = "hidden" in attributes or (
            "style" in attributes and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
        )
        is_invisible = parent.invisible or tag in _INVISIBLE_TAGS or bool(is_hidden)
        role = attributes.get("role")
        name_tokens = self._names(tag, attributes)
        if tag == "main" or role == "main":
            return _Element(tag, is_invisible, scope=max(parent.scope, _Scope.MAIN))
        if tag == "article" or attributes.get("itemprop") == "articleBody":
            return _Element(
                tag,
                is_invisible,
                parent.furniture or bool(name_tokens & _COMMENT_NAMES),
                scope=_Scope.ARTICLE,
            )
        if tag == "header" or "header" in name_tokens:
            # A header inside an article holds its title, so it is not boilerplate.
            is_boilerplate_tag = parent.scope < _Scope.ARTICLE
        else:
            is_boilerplate_tag = tag in _BOILERPLATE_TAGS
        is_boilerplate = (
            parent.furniture
            or is_boilerplate_tag
            or role in _BOILERPLATE_ROLES
            or bool(name_tokens & _BOILERPLATE_NAMES)
        )
        return _Element(
            tag,
            is_invisible,
            is_boilerplate,
            parent.prose or tag in _PROSE_TAGS,
            parent.scope,
        )

    def _names(self, tag: str, attributes: dict[str, str]) -> set[str]:
        """Return class and id tokens, ignoring those that describe the page, a heading's topic or highlighted code."""
        if (
            not attributes
            or tag in ("html", "body")
            or tag in _HEADING_TAGS
            or self._open["pre"]
            or self._open["code"]
        ):
            return set()
        class_and_id = _PAGE_MODIFIER_PATTERN.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        return {token.lower() for token in _NAME_PART_PATTERN.findall(class_and_id)}
