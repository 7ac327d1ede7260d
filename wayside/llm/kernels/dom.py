"""A lenient HTML parser that builds a tree of block-level elements whose leaves are blocks of visible text."""

import re
from collections import defaultdict
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Block-level elements grouped by role. All other elements are treated as inline.
TAGS_BY_KIND = {
    "text": "",
    "page": "",
    "box": "div section center details summary hgroup",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr caption",
    "cell": "td th",
    "quote": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
    "header": "header",
    "form": "form fieldset",
    "margin": "nav menu aside footer address dialog",
}
KINDS = {kind: index for index, kind in enumerate(TAGS_BY_KIND)}
KIND_OF_TAG = {
    tag: KINDS[kind] for kind, tags in TAGS_BY_KIND.items() for tag in tags.split()
}

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_TAGS = frozenset("html head body".split())
SKIPPED_TAGS = frozenset(
    "button select datalist svg canvas object video audio template".split()
)
RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "script style title textarea noscript iframe noframes".split()
}
# A start tag implicitly closes an open element from the first tuple, unless one from the second was opened after it.
IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

# Keywords in class names, ids and ARIA roles that indicate, in order: main content, boilerplate, a header or comments.
HINT_WORDS = tuple(
    frozenset(words.split())
    for words in (
        "article body content entry main post story text prose",
        "ad ads advert advertisement adsbygoogle sponsor sponsored promo banner nav navbar navigation menu breadcrumb "
        "breadcrumbs crumbs pager pagination sidebar side aside rail widget complementary related recommended popular "
        "trending teaser footer foot contentinfo copyright legal cookie cookies consent gdpr notice alert dialog popup "
        "modal overlay newsletter subscribe signup login search form share sharing social tags byline meta skip",
        "header head masthead top topbar",
        "comment comments reply replies respond responses discussion disqus feedback reviews",
    )
)
BOILERPLATE_HINT_MASK = 0b1010

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.DOTALL,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node(NamedTuple):
    """An element or text block. `hints` is a bitmask of `HINT_WORDS` groups; `look` is its `tag.class` selector."""

    parent: int
    depth: int
    kind: int
    hints: int = 0
    look: str = ""
    text: str = ""
    linked_chars: int = 0


class Page(NamedTuple):
    """A parsed page: its nodes in document order (parents before children) and the text of its title element."""

    nodes: list[Node]
    title: str


class _OpenElement(NamedTuple):
    tag: str
    block: int
    hidden: bool
    linked: bool
    hints: int


def parse_pages(pages: list[str]) -> list[Page]:
    """Parse each page in full, in linear time and without recursion, even if it is malformed or deeply nested."""
    parse_attributes = lru_cache(4096)(_parse_attributes)
    return [_TreeBuilder(parse_attributes).read(html) for html in pages]


def _parse_attributes(source: str) -> tuple[bool, int, str]:
    """Return an element's hidden flag, hint bitmask and first CSS class."""
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in ATTRIBUTE_PATTERN.findall(source)
    }
    hidden_by_style = HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    hidden = (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or hidden_by_style
    )
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    tokens = {token.lower() for token in NAME_PART_PATTERN.findall(names)}
    hints = sum(
        1 << bit for bit, words in enumerate(HINT_WORDS) if not tokens.isdisjoint(words)
    )
    return bool(hidden), hints, attributes.get("class", "").partition(" ")[0]


class _TreeBuilder:
    def __init__(self, parse_attributes):
        self.read_attributes = parse_attributes
        self.nodes = [Node(-1, 0, KINDS["page"])]
        self.stack = [_OpenElement("", 0, False, False, 0)]
        self.levels = defaultdict(list)
        self.runs = []
        self.linked_chars = 0
        self.run_hints = BOILERPLATE_HINT_MASK
        self.after_break = False

    def read(self, html: str) -> Page:
        position = int(html.startswith("\N{BYTE ORDER MARK}"))
        title = ""
        while match := MARKUP_PATTERN.search(html, position):
            if match.start() > position:
                self._add_text(html[position : match.start()])
            position = match.end()
            closing, tag, attributes = match.groups()
            if tag is None or (tag := tag.lower()) in IMPLIED_TAGS:
                continue
            if closing:
                self._close(tag)
            elif tag not in RAW_TEXT_END_PATTERNS:
                self._open(tag, attributes)
            elif not attributes.endswith("/"):
                end_match = RAW_TEXT_END_PATTERNS[tag].search(html, position)
                if tag == "title" and not title:
                    title = " ".join(
                        unescape(html[position : end_match.start()]).split()
                    )
                position = end_match.end()
        self._add_text(html[position:])
        self._end_block()
        return Page(self.nodes, title)

    def _add_text(self, source: str) -> None:
        current_element = self.stack[-1]
        if current_element.hidden:
            return
        text_run = unescape(source)
        self.runs.append(text_run)
        if text_run.strip():
            self.linked_chars += current_element.linked * len(text_run)
            self.run_hints &= current_element.hints
            self.after_break = False

    def _end_block(self) -> None:
        if not self.runs:
            return
        if text := " ".join("".join(self.runs).split()):
            parent = self.stack[-1].block
            depth = self.nodes[parent].depth + 1
            linked_chars = min(self.linked_chars, len(text))
            self.nodes.append(
                Node(
                    parent, depth, KINDS["text"], self.run_hints, "", text, linked_chars
                )
            )
        self.runs, self.linked_chars, self.run_hints, self.after_break = (
            [],
            0,
            BOILERPLATE_HINT_MASK,
            False,
        )

    def _open(self, tag: str, attributes: str) -> None:
        kind = KIND_OF_TAG.get(tag)
        if tag in ("br", "hr"):
            self._break_line(ends_block=tag == "hr" or self.after_break)
        if tag in VOID_TAGS or kind is None and tag != "a" and attributes.endswith("/"):
            return
        hidden, hints, css_class = self.read_attributes(attributes)
        if kind is not None:
            self._end_implied(tag)
        parent = self.stack[-1]
        hidden = hidden or parent.hidden or tag in SKIPPED_TAGS
        block = parent.block
        if kind is not None:
            self._end_block()
            self.nodes.append(
                Node(
                    block,
                    self.nodes[block].depth + 1,
                    kind,
                    hints,
                    f"{tag}.{css_class}",
                )
            )
            block = len(self.nodes) - 1
        in_link = parent.linked or tag == "a" and "href" in attributes.lower()
        self.levels[tag].append(len(self.stack))
        self.stack.append(
            _OpenElement(
                tag, block, hidden, in_link, hints | parent.hints if kind is None else 0
            )
        )

    def _break_line(self, ends_block: bool) -> None:
        if self.stack[-1].hidden:
            return
        if ends_block:
            self._end_block()
        else:
            self.runs.append(" ")
            self.after_break = True

    def _end_implied(self, tag: str) -> None:
        if self.nodes[self.stack[-1].block].kind == KINDS["paragraph"]:
            self._unwind(self._level("p"))
        if tag in IMPLICIT_CLOSE_RULES:
            sibling_level, container_level = (
                max(map(self._level, tags)) for tags in IMPLICIT_CLOSE_RULES[tag]
            )
            if sibling_level > container_level:
                self._unwind(sibling_level)

    def _close(self, tag: str) -> None:
        level = self._level(tag)
        if level and (
            tag in KIND_OF_TAG
            or tag == "a"
            or self.stack[level].block == self.stack[-1].block
        ):
            self._unwind(level)
        elif tag in ("p", "br"):
            self._break_line(ends_block=tag == "p")

    def _level(self, tag: str) -> int:
        """Return the stack index of the innermost open element with this tag, or 0 if there is none."""
        levels = self.levels[tag]
        return levels[-1] if levels else 0

    def _unwind(self, level: int) -> None:
        if self.stack[level - 1].block != self.stack[-1].block:
            self._end_block()
        while len(self.stack) > level:
            self.levels[self.stack.pop().tag].pop()
