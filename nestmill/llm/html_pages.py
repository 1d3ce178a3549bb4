"""Parse an HTML page into text blocks and their container elements.

Every element has a ``role``: a hash of the tags and names on its DOM path, which is stable across
pages that share a template. Unclosed and unmatched tags are repaired much as browsers do.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import xxhash

OPEN, CLOSE, TEXT = range(3)

# Tag categories: layout containers, paragraph-level text, and boilerplate (never article content).
CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form head header html main menu nav"
    " section td".split()
)
PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p"
    " pre summary table tbody tfoot th thead tr ul".split()
)
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form head header label menu nav object select svg"
    " template video".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Keywords in a class, id or ARIA role that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav"
    " navbar navigation newsletter notice pagination popup promo related replies reply share"
    " sidebar social sponsor sponsored subscribe widget".split()
)

# The open elements that each start tag implicitly closes, in addition to an open paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<!--(?:-?>|.*?(?:-->|\Z))|<[!?/][^>]*>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*>?|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}


@dataclass(eq=False, repr=False)
class Element:
    """A container or paragraph element.

    ``box`` is the nearest container, and ``prose`` counts the non-link characters in a container's
    own paragraphs. ``is_furniture`` flags boilerplate; ``in_furniture`` also flags its descendants.
    """

    tag: str
    parent: Element | None = None
    role: int = 0
    is_named: bool = False
    is_furniture: bool = False
    in_furniture: bool = False
    box: Element | None = None
    prose: int = 0
    chars: int = 0
    link_chars: int = 0


@dataclass(eq=False)
class Block:
    """The text between two container or paragraph tags; ``token`` hashes the text and DOM path."""

    element: Element
    text: str
    link_chars: int
    token: int

    @property
    def box(self) -> Element:
        """The container that owns this block. An unnamed ``div`` is treated as a paragraph."""
        is_unnamed_div = self.element.tag == "div" and not self.element.is_named
        return self.element.parent.box if is_unnamed_div else self.element.box

    @property
    def prose(self) -> int:
        """The number of characters outside links and boilerplate."""
        return 0 if self.element.in_furniture else len(self.text) - self.link_chars


class Page:
    """A parsed HTML page, with its ``elements`` and ``blocks`` in document order."""

    def __init__(self, html: str) -> None:
        root = Element("")
        root.box = root
        self.elements: list[Element] = [root]
        self.blocks: list[Block] = []
        self._events: list[tuple[int, Element | Block]] = [(OPEN, root)]
        # One entry per open tag: (tag name, its own or enclosing element, in_link, is_hidden).
        self._stack = [("", root, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._bare_children: Counter[tuple[Element, str]] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._read(html)
        self._add_up()

    def tokens(self) -> list[tuple[int, int, int, int]]:
        """Return one tuple per container tag and text block, in document order.

        Each tuple is (token, event type, container path hash, content character count).
        """
        return [
            (
                (node.token, event_type, node.box.role, node.prose)
                if event_type == TEXT
                else (
                    node.role ^ event_type,
                    event_type,
                    node.role,
                    node.prose if event_type == OPEN else 0,
                )
            )
            for event_type, node in self._events
        ]

    def _read(self, html: str) -> None:
        position = 0
        while match := _MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._text(html[position : match.start()])
            position = match.end()
            if not match[2]:
                continue
            tag = match[2].lower()
            if match[1]:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS:
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            elif tag in ("br", "hr"):
                self._text(" ")
            elif tag not in VOID_TAGS:
                self._start(tag, match[3])
        self._text(html[position:])
        self._close_from(0)

    def _text(self, raw_text: str) -> None:
        _, _, in_link, is_hidden = self._stack[-1]
        if not is_hidden:
            self._pieces.append(text := unescape(raw_text))
            self._link_chars += len(text) if in_link else 0

    def _start(self, tag: str, attributes: str) -> None:
        name, is_boilerplate = _classify_element(tag, attributes)
        if tag not in CONTAINER_TAGS and tag not in PARAGRAPH_TAGS:
            is_link = tag == "a" and "href" in attributes.lower()
            if is_link or not attributes.endswith("/"):
                _, element, in_link, is_hidden = self._stack[-1]
                self._push(
                    tag, element, in_link or is_link, is_hidden or is_boilerplate
                )
            return
        self._flush()
        while (open_tag := self._stack[-1][1].tag) in (
            "p",
            "head",
        ) or open_tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
            self._end(open_tag)
        _, parent, in_link, is_hidden = self._stack[-1]
        sibling_index = 0
        if not name and tag in ("div", "table", "td"):
            # Unnamed siblings can only be distinguished by position.
            sibling_index = self._bare_children[parent, tag] = (
                self._bare_children[parent, tag] + 1
            )
        path_hash = _hash(f"{tag} {name} {sibling_index}", parent)
        element = Element(tag, parent, path_hash, bool(name), is_boilerplate)
        element.box = element if tag in CONTAINER_TAGS else parent.box
        self.elements.append(element)
        if tag in CONTAINER_TAGS:
            self._events.append((OPEN, element))
        self._push(tag, element, in_link, is_hidden)

    def _push(self, tag: str, element: Element, in_link: bool, is_hidden: bool) -> None:
        self._stack.append((tag, element, in_link, is_hidden))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if not self._open_tags[tag]:
            self._text(" " if tag in ("p", "br") else "")
            return
        depth = len(self._stack) - 1
        while self._stack[depth][0] != tag:
            depth -= 1
        element = self._stack[depth][1]
        if element.tag == tag or element is self._stack[-1][1]:
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            tag, element, _, _ = self._stack[-1]
            if element.tag == tag:
                self._flush()
                if element.box is element:
                    self._events.append((CLOSE, element))
            self._stack.pop()
            self._open_tags[tag] -= 1

    def _flush(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            element = self._stack[-1][1]
            block = Block(
                element, text, min(self._link_chars, len(text)), _hash(text, element)
            )
            self.blocks.append(block)
            self._events.append((TEXT, block))
        self._pieces, self._link_chars = [], 0

    def _add_up(self) -> None:
        """Aggregate character counts up the tree and propagate boilerplate flags down."""
        for block in self.blocks:
            block.element.chars += len(block.text)
            block.element.link_chars += block.link_chars
        # A wrapper of <main>, or of the headline and most of the text, is not boilerplate
        # regardless of its name.
        main_ancestors, headline_ancestors = set(), set()
        half_page_chars = sum(len(block.text) for block in self.blocks) / 2
        for element in reversed(self.elements[1:]):
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            if element.tag == "main" or element in main_ancestors:
                main_ancestors.add(element.parent)
                element.is_furniture = False
            if element.tag == "h1" or element in headline_ancestors:
                headline_ancestors.add(element.parent)
                if (
                    element.tag == "form"
                    or element.tag == "div"
                    and element.chars > half_page_chars
                ):
                    element.is_furniture = False
        for element in self.elements[1:]:
            element.in_furniture = element.is_furniture or element.parent.in_furniture
        for block in self.blocks:
            block.box.prose += block.prose


def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return an element's name, without page-specific digits, and whether it is boilerplate."""
    if not attributes:
        return "", tag in BOILERPLATE_TAGS
    values = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    labels = " ".join(values.get(key, "") for key in ("class", "id", "role")).split()
    names = [words for label in labels if (words := re.findall("[a-z]+", label))]
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    is_boilerplate = (
        tag in BOILERPLATE_TAGS
        or is_hidden
        or any(_is_boilerplate_name(tag, words) for words in names)
    )
    return "-".join(names[0]) if names else "", is_boilerplate and tag not in (
        "html",
        "body",
    )


def _is_boilerplate_name(tag: str, words: list[str]) -> bool:
    """Return whether a name marks boilerplate, e.g. ``cookie-notice`` but not ``has-sidebar``."""
    if (
        tag == "article"
        and len(words) > 1
        or not {"has", "no", "with"}.isdisjoint(words)
    ):
        return False
    return not BOILERPLATE_KEYWORDS.isdisjoint(words)


def _hash(text: str, parent: Element) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), parent.role) >> 1
