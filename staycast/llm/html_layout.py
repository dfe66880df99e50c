"""Renders an element tree as plain text, similar to a text-mode browser.

Whitespace is collapsed except in preformatted elements. Blocks start on a new line and paragraphs
are separated by a blank line. List items get markers and hanging indents, and table cells are
padded into columns.
"""

import re
import unicodedata
from collections.abc import Iterator
from itertools import zip_longest
from typing import NamedTuple

from staycast.llm.html_tree import BLOCKS, CELLS, HEADINGS, SECTIONS, Element, tags

# How elements are displayed, from the default style sheet of the HTML standard.
_HIDDEN_TAGS = tags(
    "annotation audio canvas colgroup datalist defs desc head iframe metadata noembed noframes "
    "noscript object rp script style template title video"
)
_LISTS = tags("dir menu ol ul")
_PREFORMATTED = tags("listing pre textarea xmp")
_INDENTED = tags("blockquote dd")
_BLOCK_LEVEL_TAGS = BLOCKS | CELLS | tags("caption legend optgroup option textarea")
_MARGIN_TAGS = (
    HEADINGS | _LISTS | tags("blockquote dl figure hr listing p pre table xmp")
)
_BLOCK_DISPLAYS = ("block", "flex", "grid", "list-item", "table")
_INPUTS_WITHOUT_TEXT = tags("checkbox color file hidden image password radio range")

# These limits cap padding and never truncate text: deeper lists stop indenting, wider cells overflow
# their column, and tables with too many columns or nested too deeply stack their cells vertically.
_MAX_INDENT = 40
_MAX_COLUMN_WIDTH = 60
_MAX_COLUMNS = 64
_MAX_TABLE_DEPTH = 4
_SEPARATOR = " | "

_COLLAPSIBLE = re.compile(r"  +")
_DECLARATION = re.compile(r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([a-z-]+)")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")


class _Style(NamedTuple):
    """Inherited rendering state. `numbers` holds the next number of the enclosing ordered list."""

    visible: bool = True
    preformatted: bool = False
    in_list: bool = False
    numbers: list[int] | None = None
    table_depth: int = 0


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


class _TextWriter:
    """Text buffer that defers line breaks, spaces and list markers until text follows them."""

    def __init__(self) -> None:
        self.indent = self.marker = ""
        self._parts: list[str] = []
        self._breaks, self._space = 0, False

    def __str__(self) -> str:
        return "".join(self._parts)

    def separate(self, breaks: int) -> None:
        self._breaks = max(self._breaks, breaks)

    def line_break(self) -> None:
        self._breaks += 1

    def words(self, text: str) -> None:
        text = text.replace("\n", " ").replace("\t", " ").replace("\f", " ")
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._put(_COLLAPSIBLE.sub(" ", stripped) if "  " in stripped else stripped)
            self._space = text.endswith(" ")

    def verbatim(self, text: str) -> None:
        for index, line in enumerate(text.split("\n")):
            self._breaks += index > 0
            if line:
                self._put(line)

    def _put(self, text: str) -> None:
        if self._breaks or not self._parts:
            newlines = "\n" * self._breaks if self._parts else ""
            self._parts.append(newlines + self.marker.rjust(len(self.indent)))
        elif self._space:
            self._parts.append(" ")
        self._parts.append(text.replace("\xa0", " ").replace("\xad", ""))
        self._breaks, self._space, self.marker = 0, False, ""


def render(root: Element) -> str:
    """Render all visible text under the root element."""
    page = _TextWriter()
    # Each renderer yields its children's renderers. An explicit stack avoids deep recursion.
    stack = [_render_children(root, page, _Style())]
    while stack:
        renderer = next(stack[-1], None)
        if renderer is None:
            stack.pop()
        else:
            stack.append(renderer)
    return str(page)


def _resolve_style(element: Element, parent_style: _Style) -> tuple[_Style, int] | None:
    """Return the element's style and surrounding line break count, or None if not displayed."""
    tag = element.tag
    attributes = element.attributes
    style = parent_style
    is_closed_dialog = tag == "dialog" and "open" not in attributes
    if tag in _HIDDEN_TAGS or "hidden" in attributes or is_closed_dialog:
        return None
    has_margin = tag in _MARGIN_TAGS and not (tag in _LISTS and style.in_list)
    breaks = 2 if has_margin else int(tag in _BLOCK_LEVEL_TAGS)
    if tag in _PREFORMATTED:
        style = style._replace(preformatted=True)
    if "style" in attributes:
        declarations = dict(_DECLARATION.findall(attributes["style"].lower()))
        display = declarations.get("display", "")
        if display == "none":
            return None
        breaks = (
            0
            if display.startswith("inline")
            else max(breaks, display in _BLOCK_DISPLAYS)
        )
        if declarations.get("visibility") in ("visible", "hidden", "collapse"):
            style = style._replace(visible=declarations["visibility"] == "visible")
        if "white-space" in declarations:
            style = style._replace(
                preformatted=declarations["white-space"].startswith("pre")
            )
    return style, breaks


def _render_children(
    parent: Element, page: _TextWriter, style: _Style
) -> Iterator[Iterator]:
    children = parent.children
    if parent.tag == "details" and "open" not in parent.attributes:
        children = [
            child for child, _ in _iter_displayed_children(parent, style, {"summary"})
        ][:1]
    for index, child in enumerate(children):
        if isinstance(child, str):
            if style.visible and style.preformatted:
                is_pre_start = index == 0 and parent.tag in _PREFORMATTED
                page.verbatim(child.removeprefix("\n") if is_pre_start else child)
            elif style.visible:
                page.words(child)
        elif resolved := _resolve_style(child, style):
            child_style, breaks = resolved
            page.separate(breaks)
            yield _TAG_RENDERERS.get(child.tag, _render_children)(
                child, page, child_style
            )
            page.separate(breaks)


def _iter_displayed_children(
    parent: Element, style: _Style, tag_names: set
) -> Iterator[tuple[Element, _Style]]:
    for child in parent.children:
        if (
            isinstance(child, Element)
            and child.tag in tag_names
            and (resolved := _resolve_style(child, style))
        ):
            yield child, resolved[0]


def _render_line_break(
    element: Element, page: _TextWriter, style: _Style
) -> Iterator[Iterator]:
    page.line_break()
    return iter(())


def _input(element: Element, page: _TextWriter, style: _Style) -> Iterator[Iterator]:
    if (
        style.visible
        and element.attributes.get("type", "").lower() not in _INPUTS_WITHOUT_TEXT
    ):
        page.words(f" {element.attributes.get('value', '')} ")
    return iter(())


def _render_list(
    element: Element, page: _TextWriter, style: _Style
) -> Iterator[Iterator]:
    counter = (
        [_parse_int_attribute(element, "start", 1)] if element.tag == "ol" else None
    )
    return _render_children(
        element, page, style._replace(in_list=True, numbers=counter)
    )


def _render_list_item(
    element: Element, page: _TextWriter, style: _Style
) -> Iterator[Iterator]:
    marker, pending_marker = "- ", page.marker
    if style.numbers:
        number = _parse_int_attribute(element, "value", style.numbers[0])
        marker, style.numbers[0] = f"{number}. ", number + 1
    page.marker = (pending_marker + marker)[-_MAX_INDENT:]
    yield _render_indented(element, page, style, len(marker))
    page.marker = pending_marker if page.marker else ""


def _render_indented(
    element: Element, page: _TextWriter, style: _Style, width: int = 2
) -> Iterator[Iterator]:
    outer_indent = page.indent
    page.indent = (outer_indent + " " * width)[:_MAX_INDENT]
    yield _render_children(element, page, style)
    page.indent = outer_indent


def _table(table: Element, page: _TextWriter, style: _Style) -> Iterator[Iterator]:
    if style.table_depth == _MAX_TABLE_DEPTH:
        yield _render_children(table, page, style)
        return
    style = style._replace(
        in_list=False, numbers=None, table_depth=style.table_depth + 1
    )
    for caption, caption_style in _iter_displayed_children(table, style, {"caption"}):
        yield _render_children(caption, page, caption_style)
        page.separate(1)
    grid: list[list[_Cell]] = []
    for section, section_style in _iter_displayed_children(table, style, SECTIONS):
        rowspan_ends: dict[int, int] = {}
        for row_idx, (row, row_style) in enumerate(
            _iter_displayed_children(section, section_style, {"tr"})
        ):
            cells, column = [], 0
            for cell, cell_style in _iter_displayed_children(row, row_style, CELLS):
                cell_writer = _TextWriter()
                yield _render_children(cell, cell_writer, cell_style)
                while rowspan_ends.get(column, 0) > row_idx:
                    column += 1
                colspan = min(
                    max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLUMNS
                )
                spanned_columns = range(column, min(column + colspan, _MAX_COLUMNS))
                rowspan_ends.update(
                    dict.fromkeys(
                        spanned_columns,
                        row_idx + _parse_int_attribute(cell, "rowspan", 1),
                    )
                )
                cells.append(_Cell(column, colspan, str(cell_writer).split("\n")))
                column += colspan
            if any(cell.lines != [""] for cell in cells):
                grid.append(cells)
    page.verbatim("\n".join(_format_table_rows(grid)))


def _format_table_rows(grid: list[list[_Cell]]) -> Iterator[str]:
    """Yield a table's lines. Single-column cells set the widths, then spanning cells widen them."""
    widths = [0] * max((row[-1].column + row[-1].span for row in grid), default=0)
    if len(widths) > _MAX_COLUMNS:
        yield from (line for row in grid for cell in row for line in cell.lines if line)
        return

    def get_cell_width(cell: _Cell) -> int:
        spanned_widths = widths[cell.column : cell.column + cell.span]
        return sum(spanned_widths) + len(_SEPARATOR) * (cell.span - 1)

    for cell in sorted(
        (cell for row in grid for cell in row), key=lambda cell: cell.span
    ):
        line_widths = [
            width
            for width in map(_display_width, cell.lines)
            if width <= _MAX_COLUMN_WIDTH
        ]
        widths[cell.column + cell.span - 1] += max(
            0, max(line_widths, default=0) - get_cell_width(cell)
        )
    for row in grid:
        cells: list[_Cell] = []
        for cell in row:
            gap = range(cells[-1].column + cells[-1].span if cells else 0, cell.column)
            cells += [*(_Cell(column, 1, []) for column in gap), cell]
        cell_widths = list(map(get_cell_width, cells))
        for texts in zip_longest(*(cell.lines for cell in cells), fillvalue=""):
            padded = [
                text + " " * (width - _display_width(text))
                for text, width in zip(texts, cell_widths)
            ]
            while padded and not texts[len(padded) - 1]:
                padded.pop()
            yield _SEPARATOR.join(padded).rstrip(" ")


def _display_width(text: str) -> int:
    """Return the width in terminal columns: two per wide character, zero per combining one."""
    if text.isascii() or len(text) > 2 * _MAX_COLUMN_WIDTH:
        return len(text)
    spacing_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1 for char in spacing_chars
    )


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


_TAG_RENDERERS = {
    "br": _render_line_break,
    "input": _input,
    "li": _render_list_item,
    "table": _table,
    **dict.fromkeys(_LISTS, _render_list),
    **dict.fromkeys(_INDENTED, _render_indented),
}
