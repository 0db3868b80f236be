"""Tokenize HTML into a flat list of block-level tags and the text between them.

A token's role is a hash of its label or text and its ancestor path, so the same tag has different
roles in a menu and in an article.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

# Matches comments, elements whose content is never shown, declarations, and tags with attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea)(?![\w-]).*?(?:</\1\s*>|\Z)|<[!?][^>]*+>?"
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL,
)
ATTRIBUTE = re.compile(r"""([\w-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+)))?""")

# Tag names, grouped by how they affect text structure.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_ELEMENTS = HEADINGS | set(
    "blockquote caption dd dl dt figcaption figure li ol p pre ul".split()
)
BLOCK_ELEMENTS = PROSE_ELEMENTS | set(
    "address article aside body center details dialog div fieldset footer form header html main "
    "menu nav section summary table tbody td tfoot th thead tr".split()
)
VOID_ELEMENTS = frozenset(
    "area base br col embed head hr img input link meta source track wbr".split()
)
CLOSED_BY_SIBLING = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th tr",
    "th": "td th tr",
}

# Tag names, and keywords in class, id and role attributes, that mark content as boilerplate.
BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form header iframe menu nav noscript select svg template".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice popup promo related share sidebar social sponsored subscribe "
    "widget".split()
)
# Classes such as has-sidebar describe the surrounding page, not the element itself.
DESCRIPTIVE_CLASS = re.compile(r"\b(?:category|has|no|tag|with)-\S+")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the token positions ``start`` to ``end``.

    ``furniture`` holds the boilerplate markers on the element and its ancestors, and ``marker`` is
    the innermost element that has one. An inline element emits no token and shares the ``path`` of
    its enclosing block.
    """

    name: str
    label: str
    path: int
    parent: "Element | None"
    article: "Element | None"
    furniture: frozenset[str]
    in_link: bool
    start: int
    end: int = 0
    marker: "Element | None" = None


@dataclass(slots=True)
class Token:
    """A tag or a block of ``text``. ``element`` is the block element open after the token."""

    role: int
    element: Element
    text: str = ""
    link_chars: int = 0


def tokenize(html: str | None) -> list[Token]:
    """Tokenize a page, tolerating malformed HTML. Blocks marked as boilerplate are included.

    Hidden text and inline boilerplate, such as a button's label, are dropped.
    """
    parser = _ParserState()
    parts = MARKUP.split(html or "")
    parser.add_text(parts[0])
    for closing, name, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(name.lower())
        elif name:
            parser.open(name.lower(), attributes)
        if text:
            parser.add_text(text)
    return parser.finish()


@lru_cache(maxsize=4096)
def _get_label_and_markers(name: str, attributes: str) -> tuple[str, frozenset[str]]:
    """Return an element's label, stripped of page-specific numbers, and its boilerplate markers."""
    attrs = {
        key: "".join(value) for key, *value in ATTRIBUTE.findall(attributes.lower())
    }
    identifiers = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
    words = re.findall("[a-z]+", DESCRIPTIVE_CLASS.sub("", identifiers))
    if name in ("html", "body", "main"):
        return name, frozenset()
    markers = BOILERPLATE_KEYWORDS.intersection(
        words
    ) | BOILERPLATE_ELEMENTS.intersection([name])
    if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(" ", ""):
        markers |= {"hidden"}
    return " ".join([name, *words]), markers


def _hash_role(label: str, path: int) -> int:
    return xxh3_64_intdigest(label.encode(), path) >> 1


def _collapse_whitespace(text: str) -> str:
    """Trim the text and collapse consecutive whitespace to a single space."""
    text = text.strip()
    # Fast path: the plain space is the only printable whitespace, so most text needs no splitting.
    return text if text.isprintable() and "  " not in text else " ".join(text.split())


class _ParserState:
    """Tracks the stack of open elements and the buffered text while a page is parsed."""

    def __init__(self):
        self.block = Element("", "", 0, None, None, frozenset(), False, 0)
        self.stack = [self.block]
        self.open_names = defaultdict(int)
        self.tokens = []
        self.pieces = []
        self.link_chars = 0

    def add_text(self, text: str) -> None:
        top = self.stack[-1]
        if "hidden" in top.furniture:
            return
        if top.marker is not self.block.marker:
            is_headline = top.article and self.block.name in HEADINGS
            if not (is_headline and "header" in top.marker.label.split()):
                return
        self.pieces.append(unescape(text))
        if top.in_link:
            self.link_chars += len(self.pieces[-1])

    def open(self, name: str, attributes: str) -> None:
        is_block = name in BLOCK_ELEMENTS
        if is_block:
            self._end_text()
            while self._ended_by(name):
                self._pop()
        elif name in VOID_ELEMENTS or (name != "a" and attributes.endswith("/")):
            if name in ("br", "hr"):
                self._end_text()
            return
        top, (label, markers) = self.stack[-1], _get_label_and_markers(name, attributes)
        inherited_markers = markers if name == "main" else top.furniture
        all_markers = inherited_markers | markers if markers else inherited_markers
        path = _hash_role(label, self.block.path) if is_block else self.block.path
        in_link = top.in_link or name == "a"
        element = Element(
            name,
            label,
            path,
            self.block,
            top.article,
            all_markers,
            in_link,
            len(self.tokens),
        )
        if name == "article":
            # Some frameworks wrap the whole page in one form.
            element.article, element.furniture = element, all_markers - {"form"}
        if element.furniture:
            element.marker = element if markers else top.marker
        self.stack.append(element)
        self.open_names[name] += 1
        if is_block:
            self.block = element
            self.tokens.append(Token(path, element))

    def close(self, name: str) -> None:
        """Close the innermost open element with this name. An inline tag never closes a block."""
        while self.open_names[name] and (
            name in BLOCK_ELEMENTS or self.stack[-1] is not self.block
        ):
            if self._pop().name == name:
                return

    def finish(self) -> list[Token]:
        self._end_text()
        while len(self.stack) > 1:
            self._pop()
        self.block.end = len(self.tokens)
        return self.tokens

    def _ended_by(self, name: str) -> bool:
        current = self.block.name
        if current in CLOSED_BY_SIBLING:
            return name in CLOSED_BY_SIBLING[current].split()
        return current == "p" or current in HEADINGS or current == name == "tr"

    def _pop(self) -> Element:
        element = self.stack.pop()
        self.open_names[element.name] -= 1
        if element is self.block:
            self._end_text()
            element.end, self.block = len(self.tokens), element.parent
            self.tokens.append(Token(element.path ^ 1, self.block))
        else:
            element.end = len(self.tokens)
        return element

    def _end_text(self) -> None:
        if self.pieces:
            if text := _collapse_whitespace("".join(self.pieces)):
                role = _hash_role(f"={text}", self.block.path)
                self.tokens.append(
                    Token(role, self.block, text, min(self.link_chars, len(text)))
                )
            self.pieces, self.link_chars = [], 0
