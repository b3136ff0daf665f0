"""Render HTML pages as plain text while preserving their layout."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from itertools import zip_longest

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.corpus import sanitize_text
from reelwise.llm.html_tree import (
    BLOCK_TAGS,
    TABLE_CELL_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    TABLE_PART_TAGS,
    Element,
    HtmlTree,
)

# Elements that browsers hide, separate with margins, or render as preformatted text.
HIDDEN_TAGS = frozenset(
    "audio canvas datalist desc iframe metadata noembed noframes noscript rp script style template"
    " title video".split()
)
PARAGRAPH_BREAK_TAGS = (
    HEADING_TAGS | LIST_TAGS | {"blockquote", "dl", "figure", "hr", "p", "pre", "table"}
)
LINE_BREAK_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"option", "textarea"}
PREFORMATTED_TAGS = frozenset({"pre", "textarea", "xmp"})
PRESERVES_WHITE_SPACE = {
    "normal": False,
    "nowrap": False,
    "pre": True,
    "pre-wrap": True,
}
INDENTS = {"blockquote": "> ", "dd": "  "}
CELL_SEPARATOR = " | "
# Limits on padding. Wider cells are not truncated, but shift the rest of their row to the right.
MAX_COLUMN_WIDTH = 60
MAX_SPAN = 100

WHITE_SPACE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")
CSS_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)"
)
CSS_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
NUMBER = re.compile(r"\s*+(-?[0-9]{1,9})")

# Maps each cell's ``(column, span)`` to its lines of text, ordered left to right.
TableRow = dict[tuple[int, int], list[str]]


def extract_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column of ``pages`` with the extracted ``title`` and visible ``text``.

    Paragraphs are separated by a blank line and other blocks by a line break. List items are
    indented and prefixed with a bullet or number, and table cells are aligned in columns.

    Each row is rendered independently and in full, even if its markup is long or malformed. Null or
    empty markup yields empty text, and a missing title yields null. Existing ``title`` and ``text``
    columns are overwritten; other columns pass through. Empty input yields no rows.
    """
    page_type = pa.struct([("title", pa.string()), ("text", pa.string())])

    @F.arrow_udf("title string, text string")
    def render(markup: pa.Array) -> pa.Array:
        return pa.array([render_page(html.as_py()) for html in markup], page_type)

    page = render(sanitize_text("html"))
    return pages.withColumns({"title": page["title"], "text": page["text"]}).drop(
        "html"
    )


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of one page."""
    tree = HtmlTree(html)
    layout = TextLayout(StyleSheet("\n".join(tree.styles)))
    layout.add(tree.root)
    return tree.title, "\n".join(layout.lines()).strip("\n")


class StyleSheet:
    """Unconditional display, visibility and white-space rules for simple tag/class/id selectors."""

    def __init__(self, css: str):
        self.rules = defaultdict(dict)
        depth, selectors = 0, ""
        parts = re.split("([{}])", CSS_COMMENT.sub("", css))
        for order, (text, brace) in enumerate(zip(parts[::2], parts[1::2])):
            if brace == "{":
                depth, selectors = depth + 1, "" if depth else text.rpartition(";")[2]
                continue
            for name, value in _parse_declarations(text).items():
                for selector in filter(None, map(str.strip, selectors.split(","))):
                    precedence = (
                        "#" in selector,
                        "." in selector,
                        selector[0].isalpha(),
                        order,
                    )
                    self.rules[selector][name] = (precedence, name, value)
            depth, selectors = max(depth - 1, 0), ""

    def style_of(self, element: Element) -> dict[str, str]:
        """Resolve an element's style from defaults, matching rules and its inline ``style``."""
        tag = element.tag
        attributes = element.attributes
        style = {}
        if "hidden" in attributes or tag == "dialog" and "open" not in attributes:
            style["display"] = "none"
        if self.rules:
            qualifiers = [f".{name}" for name in attributes.get("class", "").split()]
            qualifiers.append(f"#{attributes.get('id', '')}")
            selectors = self.rules.keys() & {
                tag,
                *qualifiers,
                *(tag + qualifier for qualifier in qualifiers),
            }
            matched_rules = sorted(
                rule for selector in selectors for rule in self.rules[selector].values()
            )
            style |= {name: value for _, name, value in matched_rules}
        if "style" in attributes:
            style |= _parse_declarations(attributes["style"])
        return {"display": "none"} if tag in HIDDEN_TAGS else style


class TextLayout:
    """Renders elements into lines of text, left to right and top to bottom."""

    def __init__(self, sheet: StyleSheet):
        self.sheet = sheet
        self._lines: list[list[str]] = []
        self._breaks, self._space = 1, False
        # One [next-line prefix, continuation prefix] pair per enclosing item or blockquote.
        self._margins: list[list[str]] = []
        # One [next number, step] pair per enclosing list. The step is 0 for bulleted lists.
        self._counters: list[list[int]] = []

    def lines(self) -> list[str]:
        """Return the lines rendered so far."""
        return ["".join(line).rstrip(" ").replace("\xa0", " ") for line in self._lines]

    def add(
        self, element: Element, visible: bool = True, preformatted: bool = False
    ) -> None:
        """Render an element unless it is hidden."""
        tag = element.tag
        style = self.sheet.style_of(element)
        if style.get("display") == "none":
            return
        visible = _is_visible(style, visible)
        preformatted = PRESERVES_WHITE_SPACE.get(
            style.get("white-space"), preformatted or tag in PREFORMATTED_TAGS
        )
        n_breaks = self._gap(tag, style.get("display", ""))
        self._breaks = max(self._breaks, n_breaks)
        n_margins = len(self._margins)
        n_counters = len(self._counters)
        self._begin(element)
        if tag != "table" or not self._add_grid(element, visible):
            self._add_children(element, visible, preformatted)
        del self._margins[n_margins:], self._counters[n_counters:]
        self._breaks = max(self._breaks, n_breaks)

    def _gap(self, tag: str, display: str) -> int:
        if display.startswith("inline") and tag not in TABLE_CELL_TAGS and tag != "li":
            return 0
        if tag in PARAGRAPH_BREAK_TAGS and not (tag in LIST_TAGS and self._counters):
            return 2
        return int(
            tag in LINE_BREAK_TAGS or display in ("block", "flex", "grid", "list-item")
        )

    def _begin(self, element: Element) -> None:
        if element.tag == "br":
            self._breaks += 1
        elif element.tag == "ol" and "reversed" in element.attributes:
            self._counters.append(
                [
                    _get_int_attribute(
                        element, "start", len(_find_children(element, {"li"}))
                    ),
                    -1,
                ]
            )
        elif element.tag in LIST_TAGS:
            self._counters.append(
                [_get_int_attribute(element, "start", 1), int(element.tag == "ol")]
            )
        elif element.tag == "li":
            counter = self._counters[-1] if self._counters else [0, 0]
            number = _get_int_attribute(element, "value", counter[0])
            counter[0] = number + counter[1]
            marker = f"{number}. " if counter[1] else "- "
            self._margins.append([marker, " " * len(marker)])
        elif element.tag in INDENTS:
            self._margins.append([INDENTS[element.tag]] * 2)

    def _add_children(
        self, element: Element, visible: bool, preformatted: bool
    ) -> None:
        children = element.children
        if element.tag == "details" and "open" not in element.attributes:
            children = _find_children(element, {"summary"})[:1]
        for index, child in enumerate(children):
            if not isinstance(child, str):
                self.add(child, visible, preformatted)
            elif visible and preformatted:
                is_block_start = index == 0 and element.tag in PREFORMATTED_TAGS
                self._write_lines(
                    (child.removeprefix("\n") if is_block_start else child).split("\n")
                )
            elif visible:
                text = WHITE_SPACE.sub(" ", child)
                self._space |= text.startswith(" ")
                self._write(text.strip(" "))
                self._space |= text.endswith(" ")

    def _add_grid(self, table: Element, visible: bool) -> bool:
        """Render an aligned data table. Return False for layout tables of tables or paragraphs."""
        if _is_layout_container(table):
            return False
        for caption in _find_children(table, {"caption"}):
            self.add(caption, visible)
        rows = []
        for tag in ("thead", "tbody", "tfoot"):
            for section, section_visible in self._shown(table, {tag}, visible):
                rows += self._place_cells(section, section_visible)
        for line in _format_table(rows):
            self._write(line)
            self._breaks = 1
        return True

    def _place_cells(self, section: Element, visible: bool) -> Iterator[TableRow]:
        next_free_row = defaultdict(int)
        for row_index, (row, row_visible) in enumerate(
            self._shown(section, {"tr"}, visible)
        ):
            cells, column = {}, 0
            for cell, _ in self._shown(row, TABLE_CELL_TAGS, row_visible):
                while next_free_row[column] > row_index:
                    cells[column, 1], column = [""], column + 1
                colspan, rowspan = (
                    min(max(_get_int_attribute(cell, name, 1), 1), MAX_SPAN)
                    for name in ("colspan", "rowspan")
                )
                cell_layout = TextLayout(self.sheet)
                cell_layout.add(cell, row_visible)
                cells[column, colspan] = cell_layout.lines() or [""]
                next_free_row |= dict.fromkeys(
                    range(column, column + colspan), row_index + rowspan
                )
                column += colspan
            yield cells

    def _shown(
        self, parent: Element, tags: set, visible: bool
    ) -> Iterator[tuple[Element, bool]]:
        for child in _find_children(parent, tags):
            style = self.sheet.style_of(child)
            if style.get("display") != "none":
                yield child, _is_visible(style, visible)

    def _write_lines(self, lines: list[str]) -> None:
        for index, line in enumerate(lines):
            if index:
                self._breaks += 1
            self._write(line)

    def _write(self, text: str) -> None:
        if not text:
            return
        if self._breaks:
            self._lines += [[] for _ in range(self._breaks - 1 if self._lines else 0)]
            self._lines.append([margin[0] for margin in self._margins])
            for margin in self._margins:
                margin[0] = margin[1]
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks, self._space = 0, False


def _format_table(rows: list[TableRow]) -> Iterator[str]:
    """Yield the lines of a table, padding each cell to the width of the columns it spans."""
    widths = defaultdict(int)

    def span_width(column: int, span: int) -> int:
        return sum(widths[column + offset] for offset in range(span)) + len(
            CELL_SEPARATOR
        ) * (span - 1)

    cell_widths = [
        (span, col, max(map(_display_width, cell)))
        for row in rows
        for (col, span), cell in row.items()
    ]
    for span, column, width in sorted(cell_widths):
        widths[column + span - 1] += max(
            min(width, MAX_COLUMN_WIDTH) - span_width(column, span), 0
        )
    for row in rows:
        for texts in filter(any, zip_longest(*row.values(), fillvalue="")):
            padded = [
                text + " " * (span_width(*cell_key) - _display_width(text))
                for cell_key, text in zip(row, texts)
            ]
            yield CELL_SEPARATOR.join(padded)


def _is_layout_container(element: Element) -> bool:
    children = [child for child in element.children if not isinstance(child, str)]
    if any(child.tag == "table" for child in children):
        return True
    return sum(child.tag in PARAGRAPH_BREAK_TAGS for child in children) > 1 or any(
        map(_is_layout_container, children)
    )


def _find_children(element: Element, tags: set | frozenset) -> list[Element]:
    return [c for c in element.children if not isinstance(c, str) and c.tag in tags]


def _parse_declarations(css: str) -> dict[str, str]:
    return dict(CSS_DECLARATION.findall(css.lower()))


def _is_visible(style: dict[str, str], inherited: bool) -> bool:
    return {"visible": True, "hidden": False, "collapse": False}.get(
        style.get("visibility"), inherited
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = NUMBER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    base_chars = [char for char in text if not unicodedata.combining(char)]
    return len(base_chars) + sum(
        unicodedata.east_asian_width(char) in "WF" for char in base_chars
    )
