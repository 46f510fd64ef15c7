"""Parse HTML into text blocks, each with its enclosing element. Accepts any input, including malformed markup."""

import html
import re
from collections import Counter
from dataclasses import dataclass

# Tags grouped by their role in the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote button caption center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup legend li main menu nav ol p pre section select summary table tbody td tfoot th thead tr
    ul""".split()
)
_LINE_BREAK_TAGS = frozenset({"br", "hr"})
_SKIPPED_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe|svg"
_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
    "p": _BLOCK_TAGS - {"button", "select"},
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS | {"p"}),
}

# Every alternative can also terminate at end of input, so unclosed markup is scanned only once.
_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | (?P<unread>{_SKIPPED_TAGS_PATTERN})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</(?P=unread)\s*>|\Z))
      | (?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``label`` concatenates its class, id and role; ``names`` holds the label's tokens."""

    tag: str
    parent: "Element | None"
    label: str = ""
    names: frozenset[str] = frozenset()
    hidden: bool = False


@dataclass(slots=True)
class Block:
    element: Element
    text: str
    link_chars: int


def parse_blocks(page: str) -> tuple[list[Element], list[Block]]:
    """Return all block-level elements and text blocks in document order (body first, parents before children)."""
    parser = _BlockParser()
    position = 0
    for match in _MARKUP.finditer(page):
        if match.start() > position:
            parser.add_text(page[position : match.start()])
        position = match.end()
        if match["closing"]:
            parser.close(match["tag"].lower())
        elif match["tag"]:
            parser.open(match["tag"].lower(), match["attributes"])
    parser.add_text(page[position:])
    parser.end_block()
    return parser.elements, parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self._current = Element("body", None)
        self.elements = [self._current]
        self.blocks: list[Block] = []
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._in_link, self._link_chars = False, 0

    def add_text(self, raw: str) -> None:
        text = (
            html.unescape(_OVERLONG_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        self._parts.append(text)
        self._link_chars += len(text.strip()) if self._in_link else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag in _LINE_BREAK_TAGS:
            self.end_block()
        elif tag in _BLOCK_TAGS:
            self.end_block()
            while tag in _CLOSED_BY.get(self._current.tag, ()):
                self._leave()
            self._current = _build_element(tag, self._current, attributes)
            self._open[tag] += 1
            self.elements.append(self._current)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open[tag]:
            self.end_block()
            self._in_link = False
            while self._leave() != tag:
                pass

    def end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                Block(self._current, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0

    def _leave(self) -> str:
        closed, self._current = self._current, self._current.parent
        self._open[closed.tag] -= 1
        return closed.tag


def _build_element(tag: str, parent: Element, attributes: str) -> Element:
    if not attributes:
        return Element(tag, parent)
    values = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE.findall(attributes)
    }
    label = " ".join(values.get(name, "") for name in ("class", "id", "role")).strip()
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return Element(
        tag,
        parent,
        label,
        frozenset(map(str.lower, _NAME_PART.findall(label))),
        bool(hidden),
    )
