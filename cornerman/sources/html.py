"""Parsing stored pages on executors.

The jobs read pages from a table, so parsing runs inside ``mapInArrow``: each
task parses its own pages with the standard library's ``html.parser`` and
returns plain arrays (selected elements, table cells). Everything after that
-- splitting, typing, pairing -- is done with Spark column expressions.

The tree builder closes tags the way a browser does for the markup these
pages use (``p``, ``li``, ``tr``, ``td``/``th``, table sections, nested
``a``); comments and script or style text never become elements. Selectors
support a tag, ``.class``, ``#id``, ``:first-child`` and the descendant
combinator (a space).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

#: Parsed pages that a task holds at a time.
PAGES = 64
VOID = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param",
    "source", "track", "wbr",
}
# Block-level start tags that close an open <p>.
CLOSES_P = {
    "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form",
    "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre",
    "section", "table", "ul", "li", "dd", "dt",
}
# Start tag -> the open element it implicitly closes (the nearest one, with
# everything opened inside it), searched no further than a scope boundary.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table", "thead", "tbody", "tfoot"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "option": ({"option"}, {"select"}),
}


TABLE_PARTS = {"table", "thead", "tbody", "tfoot", "tr", "td", "th"}


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "first", "filled")

    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        # Whether it is the first element in its parent, and has one itself.
        self.first = parent is not None and not parent.filled
        self.filled = False
        if parent is not None:
            parent.filled = True

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def elements(self) -> list[Node]:
        return [c for c in self.children if isinstance(c, Node)]

    def text(self) -> str:
        out: list[str] = []
        stack = [self]
        while stack:
            n = stack.pop()
            if isinstance(n, str):
                out.append(n)
            else:
                stack.extend(reversed(n.children))
        return "".join(out)

    def iter(self) -> Iterator[Node]:
        """Descendant elements in document order."""
        stack = list(reversed(self.elements()))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed(n.elements()))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def _close_until(self, tags: set[str], scope: set[str]) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t in tags:
                self._leave(i)
                return
            if t in scope:
                return

    def _leave(self, at: int) -> None:
        del self.stack[at:]

    def _enter(self, node: Node) -> None:
        node.parent.children.append(node)

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close_until({"p"}, {"button", "table", "td", "th", "li"})
        if tag in IMPLIED:
            closes, scope = IMPLIED[tag]
            self._close_until(closes, scope)
        if tag == "a":
            self._close_until({"a"}, {"table", "td", "th"})
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self._enter(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self._leave(len(self.stack) - 1)

    def handle_endtag(self, tag):
        # A stray end tag in a cell must not close what holds the table.
        self._close_until({tag}, set() if tag in TABLE_PARTS else {"td", "th", "table"} - {tag})

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str | None) -> Node:
    b = _TreeBuilder()
    if html:
        b.feed(html)
        b.close()
    return b.root


_COMPOUND = re.compile(r"([a-zA-Z][\w-]*)?((?:[.#][\w-]+)*)((?::first-child)?)$")


def _parse_selector(selector: str) -> list[tuple[str | None, list[str], str | None, bool]]:
    steps = []
    for part in selector.split():
        m = _COMPOUND.match(part)
        if not m:
            raise ValueError(f"unsupported selector step: {part!r}")
        tag, rest, first = m.group(1), m.group(2), bool(m.group(3))
        classes = re.findall(r"\.([\w-]+)", rest)
        ids = re.findall(r"#([\w-]+)", rest)
        steps.append((tag, classes, ids[0] if ids else None, first))
    return steps


def _matches(n: Node, step) -> bool:
    tag, classes, ident, first = step
    if tag and n.tag != tag:
        return False
    if classes:
        have = n.classes()
        if any(c not in have for c in classes):
            return False
    if ident and n.attrs.get("id") != ident:
        return False
    if first and not n.first:
        return False
    return True


def _selected(n: Node, steps: list) -> bool:
    if not _matches(n, steps[-1]):
        return False
    i, anc = len(steps) - 2, n.parent
    while i >= 0 and anc is not None:
        if _matches(anc, steps[i]):
            i -= 1
        anc = anc.parent
    return i < 0


def select(root: Node, selector: str) -> list[Node]:
    """Elements matching ``selector``, in document order, each once."""
    steps = _parse_selector(selector)
    return [n for n in root.iter() if _selected(n, steps)]


class _Picker(_TreeBuilder):
    """Collects the elements that match each selector while it reads a page,
    and forgets all that lies outside them: an index page may be very long."""

    def __init__(self, selectors: set[str]):
        super().__init__()
        self.found: dict[str, list[Node]] = {s: [] for s in selectors}
        self.steps = [(_parse_selector(s), self.found[s]) for s in selectors]
        self.root.children = None

    def _enter(self, node: Node) -> None:
        picked = False
        for steps, found in self.steps:
            if _selected(node, steps):
                found.append(node)
                picked = True
        if node.parent.children is not None:
            node.parent.children.append(node)
        elif not picked:
            node.children = None

    def _leave(self, at: int) -> None:
        for n in self.stack[at:]:
            n.parent = None
        super()._leave(at)

    def handle_data(self, data):
        if self.stack[-1].children is not None:
            super().handle_data(data)


def pick(html: str | None, selectors: set[str]) -> dict[str, list[Node]]:
    """For each selector what ``select`` finds in the whole page."""
    picker = _Picker(selectors)
    if html:
        picker.feed(html)
        picker.close()
    return picker.found


def table_rows(table: Node) -> tuple[list[list[str]], int]:
    """Body rows (rows holding a td) of one table as stripped cell texts,
    padded to the table's widest row; nested tables' rows are their own."""
    rows, width = [], 0

    def walk(n: Node):
        nonlocal width
        for c in n.elements():
            if c.tag == "table":
                continue
            if c.tag == "tr":
                cells = [x for x in c.elements() if x.tag in ("td", "th")]
                width = max(width, len(cells))
                if any(x.tag == "td" for x in cells):
                    rows.append([x.text().strip() for x in cells])
            else:
                walk(c)

    walk(table)
    return [r + [None] * (width - len(r)) for r in rows], width


def table_header(table: Node) -> list[str]:
    """Stripped texts of the first row made only of th cells; nested tables'
    rows are their own. Empty without such a row."""
    stack = table.elements()[::-1]
    while stack:
        n = stack.pop()
        if n.tag == "tr":
            cells = [x for x in n.elements() if x.tag in ("td", "th")]
            if cells and all(x.tag == "th" for x in cells):
                return [x.text().strip() for x in cells]
        elif n.tag != "table":
            stack.extend(n.elements()[::-1])
    return []


NODE = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("href", T.StringType()),
        T.StructField("classes", T.StringType()),
    ]
)
TABLE = T.StructType(
    [
        T.StructField("table_no", T.IntegerType()),
        T.StructField("header", T.ArrayType(T.StringType())),
        T.StructField("rows", T.ArrayType(T.ArrayType(T.StringType()))),
    ]
)


def _page_record(html, selectors: dict[str, str], tables: dict[str, str | None]) -> dict:
    picked = pick(html, {*selectors.values(), *(scope or "table" for scope in tables.values())})
    rec: dict = {}
    for name, sel in selectors.items():
        rec[name] = [
            {"text": n.text(), "href": n.attrs.get("href"), "classes": n.attrs.get("class")}
            for n in picked[sel]
        ]
    for name, scope in tables.items():
        if scope is None:
            found = picked["table"]
        else:
            found = [t for s in picked[scope] for t in s.iter() if t.tag == "table"]
        rec[name] = [
            {"table_no": i + 1, "header": table_header(t), "rows": table_rows(t)[0]}
            for i, t in enumerate(found)
        ]
    return rec


def _parse_batches(batches, keep, selectors, tables):
    for pdf in batches:
        # Parsed pages take far more memory than their text, so few are held at once.
        for start in range(0, len(pdf), PAGES):
            part = pdf.iloc[start : start + PAGES]
            recs = [_page_record(h, selectors, tables) for h in part["html"]]
            out = part[keep].copy()
            for name in list(selectors) + list(tables):
                out[name] = [r[name] for r in recs]
            yield out


def _parse_arrow(batches, types: pa.Schema, **how) -> Iterator[pa.RecordBatch]:
    """``_parse_batches`` from Arrow to Arrow: Arrow builds the nested arrays itself."""
    for part in _parse_batches((b.to_pandas() for b in batches), **how):
        columns = [pa.array(part[f.name].tolist(), f.type, from_pandas=True) for f in types]
        yield pa.RecordBatch.from_arrays(columns, names=types.names)


def parse_pages(
    pages: DataFrame,
    selectors: dict[str, str] | None = None,
    tables: dict[str, str | None] | None = None,
    keep: tuple[str, ...] = ("page_id", "url"),
) -> DataFrame:
    """One parse per page: for each named selector an array of matching
    elements (text, href, class) in document order, and for each named table
    scope (``None`` for the whole page) an array of its tables' headers and
    body rows.
    The ``html`` column is dropped. Parsing is the costly step and runs in as
    many tasks as ``pages`` has partitions."""
    from functools import partial

    from cornerman.session import ship_package

    selectors = dict(selectors or {})
    tables = dict(tables or {})
    ship_package(pages.sparkSession)
    fields = [pages.schema[k] for k in keep]
    fields += [T.StructField(n, T.ArrayType(NODE)) for n in selectors]
    fields += [T.StructField(n, T.ArrayType(TABLE)) for n in tables]
    schema = T.StructType(fields)
    fn = partial(_parse_arrow, types=to_arrow_schema(schema), keep=list(keep), selectors=selectors, tables=tables)
    return pages.select(*keep, "html").mapInArrow(fn, schema)
