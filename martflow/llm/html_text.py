"""Visible text of HTML pages, laid out as a reader would see it.

:func:`build_tree` makes a tree of the tags, with the end and start tags that HTML
lets authors leave out. :func:`render` walks it and writes all visible text: blocks
on lines of their own with blank lines where browsers leave space, list items with
their markers, and table cells aligned in columns. Navigation, adverts and other
visible parts are kept.

Defined cases: a NULL or empty page gives an empty text; broken markup is read as
far as it makes sense; one output row per input row. Nesting may be any depth, and time and
output grow in proportion to the page: indentation ends at ``MOST_INDENT`` characters, cells of
tables nested deeper than ``MOST_TABLES`` are lines of their own, and so are those of a row that
would be nearly all padding.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import count, repeat

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from martflow.llm.words import bound_batches, pieces

TOKEN = re.compile(
    r"<!--.*?(?:--!?>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*(?:\"|\Z)|'[^']*(?:'|\Z))*+)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)"
    r"|(?P<text>[^<]+|<)", re.S)
ATTRIBUTE = re.compile(r"([^\s=/\"'>]+)(?:\s*=\s*(?:\"([^\"]*)\"?|'([^']*)'?|([^\s>]+)))?")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is text up to their own end tag.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
NEVER_SHOWN = frozenset("head script style template title noscript iframe noembed noframes datalist object audio "
                        "video canvas svg math select".split())
PARAGRAPH = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre ul ol dl table figure hr fieldset".split())
BLOCK = PARAGRAPH | frozenset("address article aside body center dd details dialog dir div dt figcaption footer form "
                              "header hgroup html legend li main menu nav option search section summary caption "
                              "thead tbody tfoot tr".split())
CELL = frozenset(("td", "th"))
ROW_GROUP = frozenset(("thead", "tbody", "tfoot"))

#: Start tag -> (open elements that it ends, elements beyond which it ends none).
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir", "table"}),
    "dt": ({"dt", "dd"}, {"dl", "table"}), "dd": ({"dt", "dd"}, {"dl", "table"}),
    "td": (CELL, {"table"}), "th": (CELL, {"table"}), "tr": ({"tr"}, {"table"}),
    **{tag: (ROW_GROUP | {"tr"}, {"table"}) for tag in ROW_GROUP},
    **{tag: ({"p"}, {"table", "td", "th", "caption", "button"})
       for tag in BLOCK - ROW_GROUP - {"li", "dt", "dd", "tr", "option", "html", "body", "caption", "legend"}},
}
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse)", re.I)
SPACE = re.compile(r"[ \t\n\r\f]+")
#: Cells wider than this do not widen their column.
MOST_ALIGNED = 60
MOST_INDENT = 40
MOST_TABLES = 6
#: Places in a row of cells for each line of text in it, beyond which the cells are not laid side by side.
MOST_PADDED = 50


class Node:
    __slots__ = ("tag", "attributes", "children")

    def __init__(self, tag: str, attributes: str = ""):
        self.tag, self.attributes, self.children = tag, attributes, []

    def attribute(self, name: str) -> str | None:
        """Its value, "" if it has none, or None if the element lacks the attribute."""
        if name not in self.attributes.lower():
            return None
        for key, *values in ATTRIBUTE.findall(self.attributes):
            if key.lower() == name:
                return unescape("".join(values))
        return None

    def hidden(self) -> bool:
        if self.tag in NEVER_SHOWN or self.tag == "dialog" and self.attribute("open") is None:
            return True
        if not self.attributes:
            return False
        return self.attribute("hidden") is not None or bool(HIDING_STYLE.search(self.attribute("style") or ""))


def build_tree(html: str) -> Node:
    root = Node("html")
    stack = [root]
    opened: defaultdict[str, list[int]] = defaultdict(list)  # depths of the open elements of each tag

    def innermost(tags: frozenset | set) -> int:
        return max((opened[tag][-1] for tag in tags if opened[tag]), default=0)

    def close(depth: int) -> None:
        while len(stack) > depth:
            opened[stack.pop().tag].pop()

    def end_open(ended: frozenset | set, limits: set) -> None:
        limit = innermost(limits)
        inside = [depths[bisect(depths, limit)] for tag in ended if (depths := opened[tag]) and depths[-1] > limit]
        if inside:
            close(min(inside))

    def start(tag: str, attributes: str = "") -> None:
        node = Node(tag, attributes)
        stack[-1].children.append(node)
        if tag not in VOID:
            opened[tag].append(len(stack))
            stack.append(node)

    at, size = 0, len(html)
    while at < size:
        token = TOKEN.match(html, at)
        at = token.end()
        if text := token["text"]:
            stack[-1].children.append(text)
        elif tag := token["tag"]:
            tag = tag.lower()
            if token["end"]:
                if tag != "html" and opened[tag] and (tag in ("table", "tr") or opened[tag][-1] >= innermost(CELL)):
                    close(opened[tag][-1])
                continue
            if tag in ENDS:
                end_open(*ENDS[tag])
            if tag in CELL and opened["table"] and stack[-1].tag in ROW_GROUP | {"table"}:
                start("tr")
            start(tag, token["attributes"])
            if tag in RAW:
                end = re.compile(f"</{tag}\\b", re.I).search(html, at)
                raw_end = end.start() if end else size
                stack[-1].children.append(html[at:raw_end])
                at = raw_end
    return root


class Flow:
    """Lines of text that grow downwards: the page, or one table cell."""

    def __init__(self):
        self.lines: list[str] = []
        self.parts: list[str] = []
        self.blank_before = False
        self.indents = [""]
        self.marker = ""

    def indent(self, more: str) -> None:
        self.indents.append((self.indents[-1] + more)[:MOST_INDENT])

    def text(self, text: str) -> None:
        text = SPACE.sub(" ", text)
        if text[0] == " " and (not self.parts or self.parts[-1][-1:] in ("", " ")):
            text = text[1:]
        if text:
            self.parts.append(text)

    def line(self, text: str) -> None:
        if self.blank_before and self.lines:
            self.lines.append("")
        indent = self.indents[-1]
        if self.marker:
            indent, self.marker = indent[:len(indent) - len(self.marker)] + self.marker, ""
        self.lines.append((indent + text).rstrip())
        self.blank_before = False

    def end_line(self, blank: bool = False) -> None:
        text, self.parts = "".join(self.parts).rstrip(" "), []
        if text:
            self.line(text)
        self.blank_before |= blank


def table_lines(rows: list[list[tuple[list[str], int]]]) -> Iterator[str]:
    """Rows of (cell lines, columns spanned) as lines with aligned columns."""
    widths: Counter = Counter()
    for row in rows:
        column = 0
        for lines, span in row:
            width = max(map(len, lines), default=0)
            if span == 1 and width <= MOST_ALIGNED:
                widths[column] = max(widths[column], width)
            column += span
    for row in rows:
        height = max((len(lines) for lines, _ in row), default=0)
        if height * len(row) > MOST_PADDED * (len(row) + sum(len(lines) for lines, _ in row)):
            for lines, _ in row:
                yield from lines
            continue
        for i in range(height):
            column, out = 0, []
            for lines, span in row:
                width = sum(widths[c] for c in range(column, column + span)) + 2 * (span - 1)
                out.append((lines[i] if i < len(lines) else "").ljust(width))
                column += span
            yield "  ".join(out).rstrip()


def markers(items: Node) -> Iterator[str]:
    """What stands before each item of a list."""
    if items.tag == "ul":
        return repeat("- ")
    start = items.attribute("start") or "1"
    return (f"{n}. " for n in count(int(start) if re.fullmatch(r"\d{1,9}", start, re.A) else 1))


def render(root: Node) -> str:
    """All visible text below ``root``."""
    flows: list[Flow] = [Flow()]
    tables: list[list[list[tuple[list[str], int]]]] = []
    cells: list[Node] = []
    lists: list[Iterator[str]] = []
    fixed = 0
    todo: list[tuple[Node | str, bool]] = [(root, True)]
    while todo:
        node, entering = todo.pop()
        flow = flows[-1]
        if isinstance(node, str):
            text = unescape(node)
            if fixed:
                first, *others = text.split("\n")
                flow.parts.append(first)
                for line in others:
                    flow.line("".join(flow.parts))
                    flow.parts = [line]
            elif text:
                flow.text(text)
            continue
        tag = node.tag
        if entering:
            if node.hidden():
                continue
            if tag == "br":
                if flow.parts:
                    flow.end_line()
                continue
            if tag in BLOCK:
                flow.end_line(tag in PARAGRAPH and not (tag in ("ul", "ol") and lists))
            if tag in ("ul", "ol"):
                lists.append(markers(node))
            elif tag == "li":
                flow.marker = next(lists[-1]) if lists else "- "
                flow.indent(" " * len(flow.marker))
            elif tag == "dd" or tag == "blockquote":
                flow.indent("  ")
            elif tag == "pre":
                fixed += 1
                if node.children and isinstance(node.children[0], str):
                    node.children[0] = node.children[0].removeprefix("\n")
            elif tag == "table":
                tables.append([])
            elif tag == "tr" and tables:
                tables[-1].append([])
            elif tag in CELL and len(flows) > MOST_TABLES:
                flow.end_line()
            elif tag in CELL and tables and tables[-1]:
                flows.append(Flow())
                cells.append(node)
            elif tag == "img" and (alternative := node.attribute("alt")):
                flow.text(f" {alternative} ")
            todo.append((node, False))
            todo.extend((child, True) for child in reversed(node.children))
        else:
            if cells and cells[-1] is node:
                cells.pop()
                flows.pop().end_line()
                span = node.attribute("colspan") or "1"
                tables[-1][-1].append((flow.lines, max(int(span), 1) if re.fullmatch(r"\d{1,2}", span, re.A) else 1))
                continue
            if tag == "table":
                flow.end_line()
                for line in table_lines(tables.pop()):
                    flow.line(line)
            if tag in BLOCK or tag in CELL and len(flows) > MOST_TABLES:
                flow.end_line(tag in PARAGRAPH and not (tag in ("ul", "ol") and len(lists) > 1))
            if tag in ("ul", "ol"):
                lists.pop()
            elif tag in ("li", "dd", "blockquote"):
                flow.indents.pop()
                flow.marker = ""
            elif tag == "pre":
                fixed -= 1
    flows[0].end_line()
    return "\n".join(flows[0].lines)


def visible_text(html: str | None) -> str:
    return render(build_tree(html)) if html else ""


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the visible ``text`` of each page in place of ``html``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "html"):
            text = pa.array([visible_text(html) for html in piece.column("html").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([piece.column(n) for n in names] + [text], names=[*names, "text"])

    bound_batches(pages.sparkSession)
    pages = pages.drop("text")
    names = [c for c in pages.columns if c != "html"]
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.schema if f.name != "html")
    return pages.mapInArrow(run, schema + "text string")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every crawled page."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html"))
