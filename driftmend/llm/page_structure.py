"""Parse a web page into text blocks within an element tree. Malformed HTML never raises an error."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple, Self

from xxhash import xxh3_64_intdigest

# HTML tags grouped by their role in text extraction. All others are inline and do not end a block.
CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset footer form header html main menu nav "
    "section td".split()
)
TEXT_BLOCKS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p "
    "pre summary table tbody tfoot th thead tr ul".split()
)
BREAK_TAGS = frozenset({"br", "hr"})
WIDGETS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)

# Maps a start tag to the tags it implicitly closes when they are the innermost open element.
IMPLIED_ENDS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate is anything the page marks as non-article content by tag, class, id or role.
BOILERPLATE_TAGS = WIDGETS | {"aside", "dialog", "footer", "form", "menu", "nav"}
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu nav navbar navigation "
    "newsletter notice promo related share sidebar social sponsor sponsored".split()
)
# Classes such as "has-sidebar" or "tag-social" are modifiers and do not indicate boilerplate.
QUALIFIERS = frozenset("category has no tag with".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|textarea|title)(?![\w-]){_ATTRIBUTES}.*?(?:</\1[^>]*+>|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_LETTERS = re.compile(r"[a-z]+")

# Python refuses to parse integers with thousands of digits, so character references are truncated
# to eight digits, which is already outside the Unicode range.
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _decode_entities(text: str) -> str:
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text) if "&#" in text else text)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``token`` hashes its path of tags and names and is stable across pages.

    ``around`` is the nearest ancestor container, regardless of any unclosed elements in between.
    ``is_furniture`` flags boilerplate.
    """

    tag: str
    token: int
    parent: Self | None = None
    around: Self | None = None
    is_furniture: bool = False
    in_article: bool = False
    nameless_children: int = 0

    @property
    def container(self) -> Self:
        """The nearest container, which may be this element itself."""
        return self if self.tag in CONTAINERS or not self.parent else self.around

    def containers(self) -> Iterator[Self]:
        """Yield the containers from this element up to and including the page root."""
        element = self.container
        while element:
            yield element
            element = element.around


class Block(NamedTuple):
    """Decoded text between two block boundaries. ``prose`` counts its characters outside links."""

    text: str
    prose: int
    element: Element

    @property
    def token(self) -> int:
        """A hash of the text and its element path, stable across pages."""
        return _hash(self.text, self.element.token + 1)


def parse_page(html: str) -> list[Element | Block]:
    """Return the page's block elements and non-boilerplate text blocks in document order."""
    builder = _PageBuilder()
    position = 0
    for markup in _MARKUP.finditer(html):
        builder.add_text(html[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if tag:
            builder.add_tag(tag.lower(), bool(closing_slash), attributes)
    builder.add_text(html[position:])
    builder.end_block()
    return builder.parts


class _PageBuilder:
    def __init__(self) -> None:
        self.parts: list[Element | Block] = []
        self._current = Element("", token=0)
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._prose = 0
        self._in_link = False

    def add_text(self, text: str) -> None:
        if text and not self._current.is_furniture:
            self._pieces.append(_decode_entities(text))
            self._prose += 0 if self._in_link else len(text.strip())

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.parts.append(Block(text, self._prose, self._current))
        self._pieces, self._prose = [], 0

    def add_tag(self, tag: str, is_end_tag: bool, attributes: str) -> None:
        if tag == "a":
            self._in_link = not is_end_tag
        elif tag in BREAK_TAGS:
            self.end_block()
        elif tag in CONTAINERS or tag in TEXT_BLOCKS or tag in WIDGETS:
            if tag not in WIDGETS:
                self.end_block()
            if is_end_tag:
                self._close(tag)
            elif tag not in WIDGETS or not attributes.endswith("/"):
                self._begin(tag, attributes)

    def _close(self, tag: str) -> None:
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            self._open[self._current.tag] -= 1
            self._current, self._in_link = self._current.parent, False

    def _begin(self, tag: str, attributes: str) -> None:
        if self._current.tag == "p" and tag not in WIDGETS:
            self._close("p")
        while self._current.tag in IMPLIED_ENDS.get(tag, ()):
            self._close(self._current.tag)
        self._current = _create_child_element(self._current, tag, attributes)
        self._open[tag] += 1
        self.parts.append(self._current)


def _create_child_element(parent: Element, tag: str, attributes: str) -> Element:
    # Ignore attributes on <html> and <body> because they are page-specific.
    names, is_hidden = _parse_attributes("" if tag in ("html", "body") else attributes)
    label = " ".join([tag, *names[0]]) if names else tag
    if label in ("div", "td"):
        parent.nameless_children += 1
        label += str(parent.nameless_children)
    is_boilerplate = tag != "main" and (
        parent.is_furniture
        or is_hidden
        or tag in BOILERPLATE_TAGS
        or (not parent.in_article and any("header" in name for name in ([tag], *names)))
        or any(
            QUALIFIERS.isdisjoint(name) and BOILERPLATE_NAMES & set(name)
            for name in names
        )
    )
    in_article = parent.in_article or tag == "article"
    path_hash = _hash(label, parent.token)
    return Element(tag, path_hash, parent, parent.container, is_boilerplate, in_article)


def _parse_attributes(attributes: str) -> tuple[list[list[str]], bool]:
    """Return the words in each class, id and role, and whether the element is hidden."""
    if not attributes:
        return [], False
    values = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    names = " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split()
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return [_LETTERS.findall(name) for name in names], is_hidden
