"""Parse an HTML page into text blocks, with boilerplate and landmark hints for their elements.

Only definite non-content is dropped: scripts, styles, menus, controls and hidden elements.
"""

import re
import zlib
from collections import defaultdict
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADINGS = _name_set("h1 h2 h3 h4 h5 h6")
_VOID = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_INLINE = _name_set(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q s samp script"
    " small span strike strong style sub sup time tt u var wbr"
)
_PROSE = HEADINGS | _name_set("blockquote p pre")
_ENDED_BY_SIBLING = _name_set("dd dt li td th tr")
_NON_TEXT_TAGS = _name_set(
    "audio button canvas dialog iframe label menu nav noscript object script select style svg"
    " template textarea title video"
)
_NON_TEXT_ROLES = _name_set("alert alertdialog dialog menu menubar navigation search")
# Tags, roles, and words in class names or ids that suggest boilerplate.
_BOILERPLATE_TAGS = _name_set("aside footer header")
_BOILERPLATE_ROLES = _name_set("banner complementary contentinfo")
_COMMENT_WORDS = _name_set("comment comments replies reply")
_BOILERPLATE_WORDS = _COMMENT_WORDS | _name_set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies"
    " footer header masthead menu modal nav navbar navigation newsletter notice pagination popup"
    " promo related share sidebar social sponsor sponsored subscribe topbar"
)
# Suffixes that do not change a boilerplate word's meaning, as in `ad-slot` or `related-posts`.
_FILLER_WORDS = _name_set(
    "area articles bar block body bottom box buttons container content form icons inner item items"
    " left links list main panel posts right section signup slot stories text thread top unit"
    " widget wrap wrapper"
)
# A class such as `has-sidebar` or `tag-social` describes the content and does not mark boilerplate.
_MODIFIER_WORDS = _name_set("category has no tag with without")
_MAIN_NAME = re.compile(
    r"content|(main|article|post|entry|story)([-_]?(body|content|text))?"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Truncate to eight digits, already beyond the Unicode range: int() rejects thousands of digits.
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")

# These patterns never backtrack, and unterminated markup matches to the end of the page.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_TEXT_THEN_MARKUP = re.compile(
    rf"""(?P<text>(?:[^<]++|<(?![A-Za-z!?/]))*+) (?:
        <(?P<raw>(?i:script|style|textarea|title))(?=[\s/>]){_ATTRIBUTES}(?<!/)>
            (?:[^<]++|<(?!/(?i:(?P=raw))))*+ (?:<[^>]*+>?)?
        | <(?P<closing>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?
        | <!--(?:-?>|(?:[^-]++|-(?!-!?>))*+(?:--!?>)?)
        | <[^>]*+>?
    )?""",
    re.VERBOSE,
)


class BoilerplateHint(IntEnum):
    """Why an element may be boilerplate. `SLIGHT` is a weak name match, such as `related-work`."""

    NONE = 0
    SLIGHT = 1
    FORM = 2
    HEADER = 3
    FURNITURE = 4
    COMMENTS = 5


class Landmark(IntEnum):
    """Why an element may be the main content: a class or id like `content`, or its tag or role."""

    NONE = 0
    NAMED = 1
    ARTICLE = 2
    MAIN = 3


class Element(NamedTuple):
    """A block-level element. `kind` is a hash of its tag, class and enclosing landmark."""

    parent: int
    tag: str
    kind: int
    doubt: int = BoilerplateHint.NONE.value
    landmark: int = Landmark.NONE.value


class Block(NamedTuple):
    """A run of unescaped, whitespace-normalized text, with the index of its element.

    Within an article, `before` and `after` count the preceding and following blocks of the same
    kind. Site boilerplate repeats at a fixed paragraph position, whereas a quotation does not.
    """

    text: str
    element: int
    mostly_links: bool
    before: int = 0
    after: int = 0


class Page(NamedTuple):
    """Blocks and elements in document order. Element 0 is the root; parents precede children."""

    blocks: list[Block]
    elements: list[Element]


class _OpenElement(NamedTuple):
    tag: str
    # Index of the nearest block-level element, which may be this one.
    element: int = 0
    block_tag: str = ""
    hidden: bool = False
    inline_doubt: int = 0
    landmark: int = 0
    # Inside an article header, the element that headings are reparented to.
    heading_parent: int | None = None


def _boilerplate_hint_for_name(name: str) -> BoilerplateHint:
    words = [
        word.lower()
        for word in _NAME_WORD.findall(name)
        if word.lower() not in _FILLER_WORDS
    ]
    matched_words = _BOILERPLATE_WORDS.intersection(words)
    if not matched_words or _MODIFIER_WORDS.intersection(words):
        return BoilerplateHint.NONE
    if words[-1] not in matched_words:
        return BoilerplateHint.SLIGHT
    if matched_words & _COMMENT_WORDS:
        return BoilerplateHint.COMMENTS
    return (
        BoilerplateHint.HEADER
        if matched_words == {"header"}
        else BoilerplateHint.FURNITURE
    )


def is_comments_heading(heading: str) -> bool:
    """Return whether this is a short heading that introduces a comments section."""
    return (
        heading.count(" ") < 3
        and _boilerplate_hint_for_name(heading) == BoilerplateHint.COMMENTS
    )


def _hints(
    tag: str, classes: str, element_id: str, role: str, itemprop: str
) -> tuple[int, int]:
    """Return an element's boilerplate hint and landmark."""
    if tag in HEADINGS or tag in ("html", "body"):
        return 0, 0
    if "main" in (tag, role):
        return 0, Landmark.MAIN.value
    id_hint = _boilerplate_hint_for_name(element_id)
    # Section ids are usually generated from arbitrary heading text, so they are a weak signal.
    if tag == "section" and id_hint != BoilerplateHint.COMMENTS:
        id_hint = min(id_hint, BoilerplateHint.SLIGHT)
    tag_hint = BoilerplateHint.FURNITURE * (
        tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES
    )
    tag_hint = {"form": BoilerplateHint.FORM, "header": BoilerplateHint.HEADER}.get(
        tag, tag_hint
    )
    hint = int(
        max(id_hint, tag_hint, *map(_boilerplate_hint_for_name, classes.split()))
    )
    if tag == "article" or itemprop == "articleBody":
        return hint, Landmark.ARTICLE.value
    return hint, int(
        any(map(_MAIN_NAME.fullmatch, f"{classes} {element_id}".lower().split()))
    )


@lru_cache(maxsize=1 << 8)
def _classify_element(tag: str, written: str) -> tuple[int, int, int] | None:
    """Return (kind, boilerplate hint, landmark) for a tag and raw attributes; None if non-text."""
    pairs = reversed(_ATTRIBUTE.findall(written))
    attributes = {name.lower(): value.strip("\"'") for name, value in pairs}
    classes, element_id, role, itemprop, style = (
        attributes.get(name, "")
        for name in ("class", "id", "role", "itemprop", "style")
    )
    is_hidden = "hidden" in attributes or _INVISIBLE.search(style)
    if is_hidden or tag in _NON_TEXT_TAGS or role in _NON_TEXT_ROLES:
        return None
    kind = zlib.crc32(f"{'p' if tag in _PROSE else tag} {classes}".encode()) >> 1
    return kind, *_hints(tag, classes, element_id, role, itemprop)


class _BlockReader:
    def __init__(self) -> None:
        self.page = Page([], [Element(0, "", 0)])
        self.in_articles: defaultdict[int, list[int]] = defaultdict(list)
        self._path = [_OpenElement("")]
        self._open: defaultdict[str, int] = defaultdict(int)
        self._pieces: list[str] = []
        self._linked = 0
        self._least_doubt = len(BoilerplateHint)

    def read(self, html: str) -> None:
        """Parse a complete HTML page."""
        for text, raw_tag, closing, tag, attributes in _TEXT_THEN_MARKUP.findall(html):
            if text and not self._path[-1].hidden:
                self._text(
                    unescape(_NUMERIC_CHAR_REFERENCE.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
            if tag and not closing:
                self._start(tag.lower(), attributes)
            if closing or attributes[-2:] in ("/", " /", '"/', "'/"):
                self._end(tag.lower())
            elif raw_tag and raw_tag.lower() not in _INLINE:
                self._end_block()
        self._end_block()

    def _start(self, tag: str, written: str) -> None:
        if tag == "br":
            self._pieces.append(" ")
        elif tag not in _INLINE:
            self._end_block()
            unclosed_tag = self._path[-1].block_tag
            if unclosed_tag == "p" or (
                unclosed_tag == tag and tag in _ENDED_BY_SIBLING
            ):
                self._end(unclosed_tag)
        if tag not in _VOID:
            # Inside <pre>, class names such as `comment` are only for syntax highlighting.
            self._path.append(self._enter(tag, "" if self._open["pre"] else written))
            self._open[tag] += 1

    def _enter(self, tag: str, written: str) -> _OpenElement:
        (
            _,
            parent,
            block_tag,
            hidden,
            inline_hint,
            enclosing_landmark,
            heading_parent,
        ) = self._path[-1]
        if hidden or (classification := _classify_element(tag, written)) is None:
            return _OpenElement(tag, parent, block_tag if tag in _INLINE else tag, True)
        kind, hint, landmark = classification
        if tag in _INLINE:
            inline_hint = max(hint, inline_hint)
            return _OpenElement(
                tag,
                parent,
                block_tag,
                False,
                inline_hint,
                enclosing_landmark,
                heading_parent,
            )
        if hint == BoilerplateHint.HEADER and enclosing_landmark == Landmark.ARTICLE:
            heading_parent = parent if heading_parent is None else heading_parent
        elif hint == BoilerplateHint.HEADER and enclosing_landmark:
            hint = BoilerplateHint.SLIGHT.value
        elif hint > BoilerplateHint.SLIGHT:
            heading_parent = None
        if tag in HEADINGS and heading_parent is not None:
            parent = heading_parent
        element_index = self._add(
            Element(parent, tag, kind ^ enclosing_landmark << 28, hint, landmark)
        )
        enclosing_landmark = (
            enclosing_landmark
            if enclosing_landmark == Landmark.ARTICLE
            else landmark or enclosing_landmark
        )
        return _OpenElement(
            tag,
            element_index,
            tag,
            False,
            inline_hint,
            enclosing_landmark,
            heading_parent,
        )

    def _add(self, element: Element) -> int:
        self.page.elements.append(element)
        return len(self.page.elements) - 1

    def _end(self, tag: str) -> None:
        if tag not in _INLINE:
            self._end_block()
        target_depth = self._open[tag] - 1
        while self._open[tag] > target_depth >= 0:
            if self._path[-1].tag not in _INLINE:
                self._end_block()
            self._open[self._path.pop().tag] -= 1

    def _text(self, text: str) -> None:
        self._pieces.append(text)
        if length := len(text.strip()):
            self._linked += length if self._open["a"] else 0
            self._least_doubt = min(self._least_doubt, self._path[-1].inline_doubt)

    def _end_block(self) -> None:
        """Flush buffered text to a block. Inline hints apply only if they cover the whole block."""
        if not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            element_index = self._path[-1].element
            if self._least_doubt:
                element_index = self._add(
                    Element(element_index, "span", 0, self._least_doubt)
                )
            if self._path[-1].landmark == Landmark.ARTICLE:
                self.in_articles[self.page.elements[element_index].kind].append(
                    len(self.page.blocks)
                )
            self.page.blocks.append(
                Block(text, element_index, 2 * self._linked > len(text))
            )
        self._pieces, self._linked, self._least_doubt = [], 0, len(BoilerplateHint)


def parse_page(html: str) -> Page:
    """Parse a page into blocks and elements, tolerating malformed HTML."""
    reader = _BlockReader()
    reader.read(html)
    blocks = reader.page.blocks
    for same_kind_indices in reader.in_articles.values():
        for position, block_index in enumerate(same_kind_indices):
            blocks[block_index] = Block(
                *blocks[block_index][:3],
                position,
                len(same_kind_indices) - 1 - position,
            )
    return reader.page
