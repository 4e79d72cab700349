"""Visible text of HTML pages, laid out as a reader sees it.

A small tree builder closes elements whose end tags are implied, keeps hidden
elements out, and lays out blocks, lists and tables as they close.  Broken pages
take time in proportion to their length: a tag always ends, at the page's end if
need be, and open elements are looked up by name.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote opens a value only after an equals sign; one that is never closed is an ordinary character.
_TOKEN = re.compile(r"""<(?:!--.*?(?:-->|\Z)|(?:[!?]|/[^a-zA-Z])[^>]*+(?:>|\Z)|(/?)([a-zA-Z][^\s/>]*+)"""
                    r"""((?:=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+)|[^>=]++)*+)(>|\Z))""", re.S)
_RAW = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in ("script", "style", "textarea", "title", "noscript", "iframe")}
_HIDDEN_TAGS = {"head", "script", "style", "template", "noscript", "iframe", "object", "datalist", "title", "select", "svg"}
_ATTRIBUTE = re.compile(r"""([^\s/>=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s>]*+)))?""")
_MAY_HIDE = re.compile("hidden|style", re.I)
_LAID_OUT = ("li", "table", "td", "th")
_TABLE_PARTS = {"table", "tr", "tbody", "thead", "tfoot"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_IN_HEAD = {"base", "link", "meta", "noscript", "script", "style", "template", "title"}
_PARAGRAPHS = {"article", "blockquote", "dl", "fieldset", "figure", "form", "h1", "h2", "h3", "h4", "h5", "h6",
               "hr", "ol", "p", "pre", "section", "table", "ul"}
_LINES = {"address", "aside", "body", "caption", "dd", "details", "div", "dt", "figcaption", "footer", "header",
          "legend", "li", "main", "nav", "summary"}
#: An opening tag closes these open elements, up to the nearest of the given borders.
_CLOSES = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}),
    "thead": ({"caption"}, {"table"}), "option": ({"option"}, {"select"}),
}
#: Elements nested deeper than this become siblings, as in browsers.
DEEPEST = 512
#: Items, tables and cells nested deeper than this are shown as plain lines.
INNERMOST = 16
#: Longer cells don't widen their column, so that one of them doesn't pad every row.
WIDEST = 200
_LINE, _BLANK, _HARD_LINE, _HARD_SPACE = "\x01", "\x02", "\x03", "\x04"
_CONTROL = re.compile(r"[\x00-\x08\x0b\x0e-\x1f]")
# A single space needs no change, so it is left out.
_GAP = re.compile(r"[ \t\n\r\f\x01\x02]{2,}|[\t\n\r\f\x01\x02]")


def _fixed(text: str) -> str:
    """Text whose white space no longer collapses."""
    return text.replace("\n", _HARD_LINE).replace(" ", _HARD_SPACE)


def _attributes(text: str) -> dict[str, str]:
    """Attributes of a tag by lower-case name; of repeated ones the first counts."""
    values: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(text):
        values.setdefault(name.lower(), html.unescape("".join(value)))
    return values


def _hides(attributes: str) -> tuple[bool, str]:
    """Whether a tag's attributes take its element off the page, and its ``visibility`` if they set it."""
    if not _MAY_HIDE.search(attributes):
        return False, ""
    values = _attributes(attributes)
    style: dict[str, tuple[bool, str]] = {}
    for declaration in values.get("style", "").lower().split(";"):
        name, _, value = declaration.partition(":")
        value, _, important = value.partition("!")
        # The last declaration of a property counts, unless an earlier one is important.
        if important or not style.get(name.strip(), (False,))[0]:
            style[name.strip()] = bool(important), value.strip()
    return "hidden" in values or style.get("display", ("", ""))[1] == "none", style.get("visibility", ("", ""))[1]


def _spans(attributes: str) -> tuple[int, int]:
    """(columns, rows) that a table cell covers; a row span of 0 reaches the table's end."""
    if "span" not in attributes.lower():
        return 1, 1
    values = _attributes(attributes)
    columns, rows = (int(found[1]) if (found := re.match(r"\s*\+?([0-9]{1,9})", values.get(name, ""))) else 1
                     for name in ("colspan", "rowspan"))
    # The limits of the HTML standard.
    return min(columns, 1000) or 1, min(rows, 65534) or 65534


@dataclass
class _Element:
    tag: str
    hidden: bool
    parts: list[str]                      # shared with the parent unless laid out by itself
    kept: bool = False                    # white space as written
    unseen: bool = False                  # takes up room, but its text isn't visible
    spans: tuple[int, int] = (1, 1)       # columns and rows of a table cell
    number: int = 0                       # items so far, in an ordered list
    rows: list[list[tuple[str, int, int]]] = field(default_factory=list)


def _settle(parts: list[str]) -> str:
    """Text of finished parts; soft gaps become a space, a line end or a blank line."""
    def gap(match: re.Match) -> str:
        found = match[0]
        return "\n\n" if _BLANK in found else "\n" if _LINE in found else " "

    return _GAP.sub(gap, "".join(parts)).strip(" \n").replace(_HARD_LINE, "\n").replace(_HARD_SPACE, " ")


def _grid(rows: list[list[tuple[str, int, int]]]) -> str:
    """Rows of cells (text, columns, rows) with aligned columns; a cell that spans rows stands in its first."""
    placed: list[list[tuple[int, int, str]]] = []
    taken: dict[int, tuple[int, int]] = {}   # first column of a cell from above: the column after it, the row after it
    for number, row in enumerate(rows):
        at, cells = 0, []
        for text, columns, height in row:
            while at in taken and taken[at][1] > number:
                at = taken[at][0]
            cells.append((at, at + columns, " ".join(text.split())))
            if height > 1:
                taken[at] = at + columns, number + height
            at += columns
        placed.append(cells)
    # Only columns in which some cell starts take up room.
    starts = sorted({begin for cells in placed for begin, _, _ in cells})
    column = {begin: i for i, begin in enumerate(starts)}
    widths = [0] * len(starts)
    for cells in placed:
        for begin, end, text in cells:
            if column[begin] + 1 == len(starts) or starts[column[begin] + 1] >= end:
                widths[column[begin]] = max(widths[column[begin]], min(len(text), WIDEST))
    left = [0]
    for width in widths:
        left.append(left[-1] + width + 2)
    lines = []
    for cells in placed:
        line, length = [], 0
        for begin, _, text in cells:
            if text:
                gap = max(left[column[begin]] - length, 2 if length else 0)
                line.append(" " * gap + text)
                length += gap + len(text)
        if line:
            lines.append("".join(line))
    return "\n".join(lines)


class _Page:
    def __init__(self):
        self.stack = [_Element("", False, [])]
        self.depths: defaultdict[str, list[int]] = defaultdict(list)   # where elements of each name are open

    def text(self, text: str) -> None:
        top = self.stack[-1]
        if top.tag == "head" and text.strip():
            self.close_to(len(self.stack) - 1)
            top = self.stack[-1]
        # Between the cells of a table only white space is dropped; other text is shown before its rows.
        if not top.hidden and not top.unseen and (top.tag not in _TABLE_PARTS or text.strip(" \t\n\r\f")):
            text = _CONTROL.sub("", html.unescape(text) if "&" in text else text)
            top.parts.append(_fixed(text) if top.kept else text)

    def open(self, tag: str, attributes: str) -> None:
        if self.stack[-1].tag == "head" and tag not in _IN_HEAD:
            self.close_to(len(self.stack) - 1)
        if tag in _PARAGRAPHS or tag in _LINES:
            self.close_nearest({"p"}, {"td", "th", "table", "li"})
        if tag in _CLOSES:
            self.close_nearest(*_CLOSES[tag])
        parent = self.stack[-1]
        if tag == "br" and not parent.hidden:
            parent.parts.append(_HARD_LINE)
        elif tag == "hr" and not parent.hidden:
            parent.parts.append(_BLANK)
        if tag in _VOID:
            return
        gone, visibility = _hides(attributes)
        hidden = parent.hidden or tag in _HIDDEN_TAGS or gone
        unseen = visibility in ("hidden", "collapse") if visibility in ("hidden", "collapse", "visible") else parent.unseen
        kept = parent.kept or tag == "pre"
        if len(self.stack) > DEEPEST:
            self.close_to(len(self.stack) - 1)
            parent = self.stack[-1]
        own = tag in _LAID_OUT and sum(len(self.depths[name]) for name in _LAID_OUT) < INNERMOST
        if not hidden and not own:
            self.border(parent.parts, tag)
        self.depths[tag].append(len(self.stack))
        self.stack.append(_Element(tag, hidden, [] if own or hidden else parent.parts, kept, unseen,
                                   _spans(attributes) if tag in ("td", "th") else (1, 1)))
        if tag == "tr" and not hidden:
            self.table().rows.append([])

    @staticmethod
    def border(parts: list[str], tag: str) -> None:
        if tag in _PARAGRAPHS:
            parts.append(_BLANK)
        elif tag in _LINES or tag in ("td", "th"):
            parts.append(_LINE)

    def nearest(self, tags: set[str]) -> int:
        """Depth of the innermost open element with one of these names; 0 if there is none."""
        return max((self.depths[tag][-1] for tag in tags if self.depths[tag]), default=0)

    def table(self) -> _Element:
        return self.stack[self.nearest({"table"})]

    def close_nearest(self, tags: set[str], borders: set[str]) -> None:
        at = self.nearest(tags)
        if at and at >= self.nearest(borders):
            self.close_to(at)

    def close_to(self, at: int) -> None:
        """Close the element at depth ``at`` and all inside it."""
        while len(self.stack) > at:
            element = self.stack.pop()
            self.depths[element.tag].pop()
            parent = self.stack[-1]
            if element.hidden:
                continue
            if element.parts is parent.parts:
                self.border(parent.parts, element.tag)
            elif element.tag == "li":
                holder = self.stack[self.nearest({"ul", "ol"})]
                holder.number += 1
                mark = f"{holder.number}. " if holder.tag == "ol" else "- "
                text = _settle(element.parts).replace("\n\n", "\n").replace("\n", "\n" + " " * len(mark))
                parent.parts += [_LINE, _fixed(mark + text) if text else "", _LINE]
            elif element.tag in ("td", "th"):
                rows = self.table().rows
                if not rows:
                    rows.append([])
                rows[-1].append((_settle(element.parts), *element.spans))
            elif element.tag == "table":
                inside = [_settle(element.parts), _grid(element.rows)]
                parent.parts += [_BLANK, _fixed("\n".join(filter(None, inside))), _BLANK]


def visible_text(page: str | None) -> str:
    """Visible text of an HTML page; a null or empty page has none."""
    page = page or ""
    tree, at = _Page(), 0
    while match := _TOKEN.search(page, at):
        if match.start() > at:
            tree.text(page[at:match.start()])
        at = match.end()
        # A tag that the page's end cuts off shows nothing.
        if not match[2] or not match[4]:
            continue
        tag = match[2].lower()
        if match[1]:
            tree.close_nearest({tag}, set() if tag in ("table", "body", "html") else {"table"} - {tag})
        else:
            tree.open(tag, match[3])
            if tag in _RAW:
                end = _RAW[tag].search(page, at)
                if tag == "textarea":
                    tree.text(page[at:end.start() if end else len(page)])
                at = end.end() if end else len(page)
                tree.close_to(len(tree.stack) - 1)
    tree.text(page[at:])
    tree.close_to(1)
    # A grid left open outside any table still has its cells.
    return "\n".join(filter(None, [_settle(tree.stack[0].parts), _grid(tree.stack[0].rows)]))


def extract_text(page: Column | str) -> Column:
    """Column of visible text; a null page gives an empty text."""
    return F.arrow_udf(lambda pages: pa.array([visible_text(p) for p in pages.to_pylist()], pa.string()), "string")(page)
