"""Parses real-world, possibly malformed HTML into an element tree.

Omitted tags are implied as in the HTML standard: a block closes an open paragraph, a list item or
cell closes the previous one, a cell opens its row, body content closes the head, and misplaced
content between table rows is moved before the table (foster parenting). Parsing never fails and
takes time linear in the input length, regardless of nesting depth.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape


def tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, from the parsing rules of the HTML standard.
HEADINGS = tags("h1 h2 h3 h4 h5 h6")
CELLS = tags("td th")
SECTIONS = tags("tbody tfoot thead")
BLOCKS = HEADINGS | tags(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li listing main menu nav ol p pre search section summary "
    "table ul xmp"
)
_VOID = tags("area base br col embed hr img input link meta param source track wbr")
_RAW_TEXT = tags("iframe noembed noframes noscript script style textarea title xmp")
_ESCAPABLE_RAW_TEXT = tags("textarea title")
_HEAD_CONTENT = tags("base link meta noframes noscript script style template title")
_FOREIGN = tags("math svg")
_TABLE_PARTS = CELLS | SECTIONS | tags("caption colgroup tr")
_TABLE_CONTAINERS = SECTIONS | tags("colgroup table tr")
_SCOPES = CELLS | tags("button caption object table template")
_LIST_SCOPES = _SCOPES | tags("dir dl menu ol ul")
_TABLE_SCOPES = tags("table template")

# Maps a start tag to the open elements it implicitly closes and the scopes that bound the search.
_IMPLIED_END_TAGS = {
    "li": (tags("li"), _LIST_SCOPES),
    "option": (tags("option"), tags("datalist select")),
    "optgroup": (tags("optgroup"), tags("select")),
    "button": (tags("button"), _SCOPES),
    "a": (tags("a"), _SCOPES | BLOCKS),
    **dict.fromkeys(("dd", "dt"), (tags("dd dt"), _LIST_SCOPES)),
    **dict.fromkeys(("rp", "rt"), (tags("rp rt"), tags("ruby"))),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)(?:>|\Z)
        |!--(?:-?>|.*?(?:--!?>|\Z))
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse(html: str) -> Element:
    """Parse HTML and return the root element.

    Comments and declarations are dropped, and character references are decoded.
    """
    builder, position = _TreeBuilder(), 0
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            builder.text(_unescape_references(html[position : markup.start()]))
        position = markup.end()
        is_end_tag, name, attributes = markup.groups()
        if name and is_end_tag:
            builder.end(name.lower())
        elif name:
            tag = name.lower()
            builder.start(
                tag,
                _parse_attributes(attributes),
                self_closing=attributes.endswith("/"),
            )
            if tag in _RAW_TEXT and builder.current.tag == tag:
                raw_text = html[
                    position : _RAW_TEXT_END[tag].search(html, position).start()
                ]
                builder.text(
                    _unescape_references(raw_text)
                    if tag in _ESCAPABLE_RAW_TEXT
                    else raw_text
                )
                position += len(raw_text)
    builder.text(_unescape_references(html[position:]))
    return builder.root


def _unescape_references(text: str) -> str:
    # Truncate numeric references: eight digits already exceed the Unicode range, and `int` rejects
    # strings with thousands of digits.
    return unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of a duplicate name."""
    matches = _ATTRIBUTE.findall(source) if source else ()
    return {
        name.lower(): _unescape_references("".join(value))
        for name, *value in reversed(matches)
    }


class _TreeBuilder:
    """Builds the tree, tracking the stack of open elements and each tag's depths on that stack."""

    def __init__(self) -> None:
        self.root = self.current = Element("html")
        self._stack = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._before_table: dict[Element, Element] = {}

    def text(self, text: str) -> None:
        is_blank = not text.strip(" \t\n\f")
        if self.current.tag == "head" and not is_blank:
            self._pop_to(len(self._stack) - 1)
        if text and not (is_blank and self.current.tag in _TABLE_CONTAINERS):
            self._parent_of_content().children.append(text)

    def start(
        self, tag: str, attributes: dict[str, str], self_closing: bool = False
    ) -> None:
        if self.current.tag == "head" and tag not in _HEAD_CONTENT:
            self._pop_to(len(self._stack) - 1)
        if tag in ("html", "body"):
            return
        element = Element(tag, attributes)
        if tag in _TABLE_PARTS:
            self._start_table_part(element)
            return
        self._imply_ends(tag)
        parent = self._parent_of_content()
        if tag == "table":
            self._before_table[element] = Element("span")
            parent.children.append(self._before_table[element])
        parent.children.append(element)
        is_empty = self_closing and (tag in _FOREIGN or self._nearest(_FOREIGN))
        if tag not in _VOID and not is_empty:
            self._push(element)

    def end(self, tag: str) -> None:
        if tag == self.current.tag and self.current is not self.root:
            self._pop_to(len(self._stack) - 1)
        elif tag == "br":
            self.start("br", {})
        elif tag == "p":
            if not self._close({"p"}, _SCOPES):
                self._parent_of_content().children.append(Element("p"))
        elif tag in HEADINGS:
            self._close(HEADINGS, _SCOPES)
        elif tag in _TABLE_PARTS or tag == "table":
            self._close({tag}, _TABLE_SCOPES)
        elif tag == "template":
            self._close({tag}, ())
        elif tag in BLOCKS or tag in _SCOPES:
            self._close({tag}, _LIST_SCOPES if tag == "li" else _SCOPES)
        else:
            self._close({tag}, _SCOPES | BLOCKS)

    def _imply_ends(self, tag: str) -> None:
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close(_FOREIGN, {"foreignobject"})
            self._close({"p"}, _SCOPES)
        if tag in HEADINGS and self.current.tag in HEADINGS:
            self._pop_to(len(self._stack) - 1)
        if tag == "table" and self.current.tag in _TABLE_CONTAINERS:
            self._close({"table"}, ())

    def _start_table_part(self, element: Element) -> None:
        """Open a table part, closing elements open under its parent and adding omitted parents."""
        depth = self._nearest(_TABLE_SCOPES)
        if self._stack[depth].tag != "table":
            return
        parents = [("tbody", SECTIONS), ("tr", {"tr"})]
        for implied_tag, allowed_tags in parents[
            : 2 if element.tag in CELLS else int(element.tag == "tr")
        ]:
            depth += 1
            if depth == len(self._stack) or self._stack[depth].tag not in allowed_tags:
                self._replace_from(depth, Element(implied_tag))
        self._replace_from(depth + 1, element)

    def _replace_from(self, depth: int, element: Element) -> None:
        self._pop_to(depth)
        self.current.children.append(element)
        self._push(element)

    def _parent_of_content(self) -> Element:
        if self.current.tag in _TABLE_CONTAINERS:
            return self._before_table[self._stack[self._nearest({"table"})]]
        return self.current

    def _close(self, tag_names: Iterable[str], scope_tags: Iterable[str]) -> bool:
        """Close the innermost matching element if it is in scope, and return whether it was."""
        depth = self._nearest(tag_names)
        if in_scope := depth > 0 and depth >= self._nearest(scope_tags):
            self._pop_to(depth)
        return in_scope

    def _nearest(self, tag_names: Iterable[str]) -> int:
        open_tags = self._depths.keys() & tag_names
        return max(self._depths[tag][-1] for tag in open_tags) if open_tags else 0

    def _push(self, element: Element) -> None:
        self._depths[element.tag].append(len(self._stack))
        self._stack.append(element)
        self.current = element

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            tag = self._stack.pop().tag
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]
        self.current = self._stack[-1]
