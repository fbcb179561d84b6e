"""Renders web pages as plain text, laid out as a browser shows them.

A page becomes a tree, with the tags that writers leave out implied (a list item ends the one
before, a heading ends an open paragraph). The tree is then written out: all text that is
visible, with a blank line around paragraphs and headings, list items with bullets or
numbers and indented by depth, preformatted text as it is, and the columns of tables aligned.

Hidden are the page's head, scripts, styles and other content that browsers don't show, and
elements that are hidden by attribute or inline style.

Only short cells of one line are aligned; a wider one stands on lines of its own. Cells that span columns move those after
them, while ``rowspan`` is not followed. Time and output grow in proportion to the page: indents end at
``MOST_INDENT`` columns, and tables within more than ``MOST_TABLES`` others are written cell by cell.

Defined results: a null page gives a null text, an empty one an empty text; elements that are never closed end with the
page, and so does a tag that never ends; a quote that is never closed ends with its tag; repeated rows get equal texts;
other columns are kept, one named text is replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _names(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Sets of HTML element names.
VOID = _names("area base br col embed hr img input link meta param source track wbr")
RAW = _names("script style textarea title xmp iframe noembed noframes")
UNSEEN = _names("head script style title template noscript iframe noembed noframes audio video canvas object datalist")
SPACED = _names("p h1 h2 h3 h4 h5 h6 ul ol dl blockquote pre table figure hr")
BLOCKS = SPACED | _names(
    "html body div section article aside header footer nav main address form fieldset legend details summary dialog "
    "li dt dd tr caption figcaption hgroup search menu option optgroup center"
)
# Open elements that a start tag ends, and the elements beyond which it ends none.
ENDS = {
    "li": ("li", "ul ol menu"),
    "dt": ("dt dd", "dl"),
    "dd": ("dt dd", "dl"),
    "tr": ("tr td th caption", "table"),
    "td": ("td th", "tr table"),
    "th": ("td th", "tr table"),
    "option": ("option", "select datalist"),
    "body": ("head", "html"),
    **{name: ("tr td th caption thead tbody tfoot", "table") for name in ("thead", "tbody", "tfoot")},
}
ENDS = {name: (_names(a), _names(b)) for name, (a, b) in ENDS.items()}
ENDS_PARAGRAPH = BLOCKS - _names("html body tr caption li dt dd option optgroup legend summary") | {"li", "dt", "dd"}
KEEPS_PARAGRAPH = _names("td th caption button table")

WIDE = 40  # characters from which a cell isn't aligned
MOST_INDENT = 40
MOST_TABLES = 5

# Every part is read once: what a repetition took is never given back.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)>|[^<]++|<", re.DOTALL
)
_ATTRIBUTE = re.compile(r"([^\s/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"']\S*)))?")
_HIDING = re.compile(r"(?:\A|;)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)", re.I)
_SPACE = re.compile(r"[ \t\n\r\f]+")


def attributes_of(tag: str) -> dict[str, str]:
    """Names and values of the attributes in a start tag; of a repeated one, the first counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), unescape("".join(values)))
    return found


class Node:
    __slots__ = ("name", "hidden", "children", "start", "columns")

    def __init__(self, name: str, tag: str = ""):
        self.name, self.children = name, []
        attributes = attributes_of(tag) if tag else {}
        self.hidden = name in UNSEEN or "hidden" in attributes or bool(_HIDING.search(attributes.get("style", "")))
        found = re.match(r"\s*(-?\d{1,9})", attributes.get("start", "")) if name == "ol" else None
        self.start = int(found[1]) if found else 1
        span = re.match(r"\s*(\d{1,4})", attributes.get("colspan", ""))
        self.columns = min(max(int(span[1]), 1), 1000) if span else 1


def parse(html: str) -> Node:
    """The tree of a page; children are nodes and texts."""
    root = Node("#page")
    stack, at = [root], 0
    open_at: dict[str, list[int]] = {}  # places in the stack of each name

    def close(names: frozenset[str], limits: frozenset[str], again: bool = True) -> bool:
        """Ends the last open element with one of ``names``, unless one of ``limits`` was opened after it. With ``again``, also those
        of the names that directly hold it. False if there was none to end."""
        deepest = lambda some: max((open_at[n][-1] for n in some if open_at.get(n)), default=0)
        depth = deepest(names)
        if not depth or depth < deepest(limits - names):
            return False
        while again and stack[depth - 1].name in names:
            depth -= 1
        for node in reversed(stack[depth:]):
            open_at[node.name].pop()
        del stack[depth:]
        return True

    while token := _TOKEN.match(html, at):
        if token[0] == "<" and (html[at + 1 : at + 2].isalpha() or html[at + 1 : at + 2] == "/" and html[at + 2 : at + 3].isalpha()):
            break  # a tag that never ends
        at = token.end()
        name = token[2].lower() if token[2] else ""
        if not name:
            if token[0][:2] not in ("<!", "<?"):
                stack[-1].children.append(unescape(token[0]))
        elif token[1]:
            limits = KEEPS_PARAGRAPH - {name} if name not in ("table", "body", "html") else frozenset()
            if not close(frozenset((name,)), limits, again=False) and name == "p":
                stack[-1].children.append(Node("p"))  # an end tag alone is an empty paragraph
        else:
            if name in ENDS_PARAGRAPH:
                close(frozenset({"p"}), KEEPS_PARAGRAPH)
            if name in ENDS:
                close(*ENDS[name])
            node = Node(name, token[3])
            stack[-1].children.append(node)
            if name in RAW:
                end = re.compile(rf"</{re.escape(name)}\b[^>]*+>?|\Z", re.I).search(html, at)
                node.children.append(unescape(html[at : end.start()]))
                at = end.end()
            elif name not in VOID:
                open_at.setdefault(name, []).append(len(stack))
                stack.append(node)
    return root


class Writer:
    """Lines of text; spaces between words and blank lines between blocks are written once."""

    def __init__(self):
        self.lines, self.line, self.space, self.gap, self.indent, self.lead = [], [], False, 0, 0, ""

    def text(self, text: str) -> None:
        words = _SPACE.sub(" ", text)
        if words[:1] == " ":
            self.space, words = True, words[1:]
        if words:
            if not self.line:
                self._open()
            elif self.space:
                self.line.append(" ")
            self.space = words[-1] == " "
            self.line.append(words[:-1] if self.space else words)

    def _open(self) -> None:
        if self.lines:
            self.lines += [""] * self.gap
        self.gap = 0
        indent = " " * min(self.indent, MOST_INDENT)
        self.line.append(indent[: -len(self.lead)] + self.lead if self.lead and self.indent else indent)
        self.lead = ""

    def end_line(self, gap: int = 0) -> None:
        if self.line:
            self.lines.append("".join(self.line).rstrip(" "))
            self.line = []
        self.space, self.gap = False, max(self.gap, gap)

    def as_is(self, text: str) -> None:
        first, *rest = text.split("\n")
        for k, line in enumerate((first, *rest)):
            if k:
                if not self.line:
                    self._open()
                self.end_line()
            if line:
                if not self.line:
                    self._open()
                self.line.append(line)

    def done(self) -> list[str]:
        self.end_line()
        return self.lines


def aligned(rows: list[list[tuple[int, list[str]]]]) -> list[str]:
    """Lines of a table whose cells are their number of columns and their lines. Short cells stand in equally wide columns."""
    widths: dict[int, int] = {}
    for row in rows:
        column = 0
        for columns, lines in row:
            if columns == len(lines) == 1 and len(lines[0]) <= WIDE:
                widths[column] = max(widths.get(column, 0), len(lines[0]))
            column += columns
    starts, start = {}, 0
    for column in sorted(widths):
        starts[column] = start
        start += widths[column] + 2
    out = []
    for row in rows:
        column, line = 0, ""
        for columns, lines in row:
            if len(lines) > 1 or lines and len(lines[0]) > WIDE:
                out += [line, *lines] if line else lines
                line = ""
            elif lines:
                place = starts.get(column, 0)
                if line and place < len(line) + 2 or place > len(line) + 5 * WIDE:
                    # There is no room left, or so much that filling it would take more than the text.
                    out += [line] if line else []
                    line = ""
                    place = min(place, 5 * WIDE)
                line = line.ljust(place) + lines[0]
            column += columns
        out += [line] if line else []
    return out


def render(html: str | None) -> str | None:
    """The visible text of a page."""
    if html is None:
        return None
    out, preformatted = Writer(), 0
    lists: list[list] = []  # of each open list: its next number, or None for bullets
    tables: list[tuple[Writer, list]] = []  # of each open table: what it stands in, and its rows
    inner = 0  # open tables that are written cell by cell
    cells: list[Writer] = []
    todo: list[tuple[Node | str, bool]] = [(parse(html), True)]
    while todo:
        node, begins = todo.pop()
        if isinstance(node, str):
            (out.as_is if preformatted else out.text)(node)
            continue
        name, step = node.name, 1 if begins else -1
        if begins:
            if node.hidden:
                continue
            todo.append((node, False))
            todo += [(child, True) for child in reversed(node.children)]
        if name == "br" and begins:
            if not out.line:
                out._open()
            out.end_line()
        elif name in ("td", "th") and inner:
            out.end_line()
        elif name in ("td", "th") and tables:
            if begins:
                cells.append(out)
                out = Writer()
            else:
                lines, out = out.done(), cells.pop()
                tables[-1][1] or tables[-1][1].append([])
                tables[-1][1][-1].append((node.columns, lines))
        elif name == "tr" and tables and not inner:
            if begins:
                tables[-1][1].append([])
        elif name in BLOCKS:
            nested = name in ("ul", "ol") and len(lists) > (0 if begins else 1)
            out.end_line(1 if name in SPACED and not nested else 0)
            if name == "pre":
                preformatted += step
            elif name in ("ul", "ol", "menu"):
                lists.append([node.start if name == "ol" else None]) if begins else lists.pop()
            elif name == "table" and (inner or begins and len(tables) >= MOST_TABLES):
                inner += step
            elif name == "table":
                if begins:
                    tables.append((out, []))
                else:
                    for line in aligned(tables.pop()[1]):
                        out._open()
                        out.line.append(line)
                        out.end_line()
                    out.end_line(1)
            elif name == "li":
                number = lists[-1][0] if lists else None
                if begins:
                    out.lead = "- " if number is None else f"{number}. "
                    if number is not None:
                        lists[-1][0] += 1
                out.indent += step * 4
            elif name in ("dd", "blockquote"):
                out.indent += step * 4
    return "\n".join(out.done())


def rendered(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the visible text of their ``html``, in its place."""

    @F.pandas_udf("string")
    def visible(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(render)

    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("html", "text")]
    return pages.select(*kept, visible("html").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return rendered(spark.read.parquet(f"{folder}/pages.parquet"))
