"""Visible text of HTML pages, laid out as a browser shows it.

A tree is built from the tags, with the end tags that HTML lets authors leave out. Hidden elements are skipped. Blocks
stand on lines of their own, paragraphs and headings between blank lines, list items behind a bullet or their number,
and the cells of a table's column are aligned. All other visible text is kept, navigation included.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import per_text, table

# Elements without content, elements whose text is never shown, and elements that stand on their own lines.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
UNSEEN = set("script style head title template noscript iframe object datalist audio video canvas".split())
UNSEEN |= set("desc metadata defs symbol annotation annotation-xml".split())  # in drawings and formulas
RAW = set("script style title textarea iframe noscript".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl pre blockquote table figure".split())
BLOCKS = SPACED | set("html body div section article header footer nav main aside address form fieldset figcaption li dt dd hr tr details summary legend caption".split())
# A start tag ends an open element of these kinds, looked for up to the given enclosing ones.
IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "caption"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tbody": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot", "caption"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "optgroup": ({"optgroup", "option"}, {"select"}),
}
# Elements set apart from the words around them, and parts of a drawing whose own text is not drawn.
APART = {"td", "th", "select", "option", "textarea", "text"}
DRAWN = {"svg", "g"}
# Where a search for an open element stops, so that a stray end tag in a cell can't end what is around its table.
SCOPES = {"table", "td", "th"}
ROW_PARTS = {"td", "th", "tr", "thead", "tbody", "tfoot", "caption"}
SECTIONS = {"thead", "tbody", "tfoot"}
# In a table, a start tag of these ends all that is open below the nearest of the given elements.
TABLE_PLACES = {
    "td": {"tr", "table"} | SECTIONS,
    "th": {"tr", "table"} | SECTIONS,
    "tr": {"table"} | SECTIONS,
    **dict.fromkeys([*SECTIONS, "caption", "colgroup"], {"table"}),
}
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
_HIDDEN_STYLE = re.compile(r"(?:^|[;\s])(?:display\s*:\s*none|visibility\s*:\s*(?:hidden|collapse))", re.I)
_SPACE = re.compile("[ \t\n\r\f]+")


class Element:
    """An element of the tree; its children are elements and strings."""

    __slots__ = ("name", "hidden", "start", "children", "given")

    def __init__(self, name: str, attributes: str = ""):
        self.name, self.hidden, self.start, self.children = name, name in UNSEEN, 1, []
        self.given = {}
        if attributes.strip(" /"):
            found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _ATTRIBUTE.finditer(attributes)}
            self.hidden |= "hidden" in found or bool(_HIDDEN_STYLE.search(unescape(found.get("style", ""))))
            self.given = found if name in ("select", "option") else {}
            self.start = int(found["start"]) if re.fullmatch("-?[0-9]{1,9}", found.get("start", "")) else 1


def parse(page: str) -> Element:
    """The tree of a page. Text after an unclosed ``<`` is text; elements left open end with the page."""
    root, at = Element("html"), 0
    open_, n_open = [root], Counter()

    def close(names: set[str], within: set[str]) -> None:
        if not any(n_open[name] for name in names):
            return
        for i in range(len(open_) - 1, 0, -1):
            if open_[i].name in names:
                n_open.subtract(element.name for element in open_[i:])
                del open_[i:]
                return
            if open_[i].name in within:
                return

    def add_text(text: str) -> None:
        if open_[-1].name == "head" and text.strip():
            close({"head"}, set())
        if open_[-1].name not in DRAWN:
            open_[-1].children.append(unescape(text))

    def put(element: Element) -> None:
        open_[-1].children.append(element)
        open_.append(element)
        n_open[element.name] += 1

    while tag := _TAG.search(page, at):
        if tag.start() > at:
            add_text(page[at : tag.start()])
        at, name = tag.end(), (tag[2] or "").lower()
        if name == "body" and not tag[1]:
            close({"head"}, set())
        if not name or name in ("html", "body"):
            continue
        if tag[1]:
            close({name}, set() if name == "table" else {"table"} if name in ROW_PARTS else SCOPES)
            continue
        if name in BLOCKS:
            close({"p"}, SCOPES | {"button"})
        if name in TABLE_PLACES and n_open["table"]:
            while open_[-1].name not in TABLE_PLACES[name]:
                n_open[open_.pop().name] -= 1
            if name in ("td", "th") and open_[-1].name != "tr":
                put(Element("tr"))
        elif name in IMPLIED_ENDS:
            close(*IMPLIED_ENDS[name])
        if open_[-1].name == "head" and name not in VOID | UNSEEN:
            close({"head"}, set())
        element = Element(name, tag[3])
        if tag[3].endswith("/") and (n_open["svg"] or n_open["math"] or name in ("svg", "math")):
            continue
        if name not in VOID | RAW and not (name == "form" and open_[-1].name in {"table", "tr"} | SECTIONS):
            put(element)
            continue
        # A form between the parts of a table holds none of them.
        open_[-1].children.append(element)
        if name in RAW:
            end = re.compile(f"</{name}[\\s/>]", re.I).search(page, at)
            if name == "textarea":
                element.children.append(unescape(page[at : end.start() if end else len(page)]))
            at = page.find(">", end.start()) + 1 or len(page) if end else len(page)
    add_text(page[at:])
    return root


class Layout:
    """Text gathered as lines; asked-for breaks are made when more text follows."""

    def __init__(self):
        self.lines, self.line, self.blank, self.space = [], "", False, False

    def text(self, words: str) -> None:
        if self.space and self.line and not self.line.endswith(" "):
            self.line += " "
        self.line, self.space = self.line + words, False

    def push(self) -> None:
        if self.blank and self.lines:
            self.lines.append("")
        self.lines.append(self.line.rstrip())
        self.line, self.blank = "", False

    def end_line(self, blank: bool = False) -> None:
        if self.line.strip():
            self.push()
        self.line, self.space, self.blank = "", False, self.blank or blank

    def result(self) -> list[str]:
        self.end_line()
        return self.lines


def _rows(table_: Element) -> list[list[Element]]:
    """Rows of cells that belong to the table itself."""
    rows, todo = [], [table_]
    while todo:
        element = todo.pop()
        if element.name == "tr" and not element.hidden:
            rows.append([c for c in element.children if isinstance(c, Element) and c.name in ("td", "th") and not c.hidden])
        elif not element.hidden:
            todo += [c for c in reversed(element.children) if isinstance(c, Element) and c.name in ("tr", "thead", "tbody", "tfoot")]
    return rows


def _shown_options(select: Element) -> list[Element]:
    """All options of a list box; of a menu the chosen one, or else the first that can be chosen."""
    options, todo = [], [select]
    while todo:
        element = todo.pop()
        options += [element] if element.name == "option" else []
        todo += [c for c in reversed(element.children) if isinstance(c, Element) and not c.hidden]
    if "multiple" in select.given or re.fullmatch("0*([2-9]|[1-9][0-9]+)", select.given.get("size", "")):
        return options
    chosen = [o for o in options if "selected" in o.given]
    return chosen[-1:] or [o for o in options if "disabled" not in o.given][:1]


def _outside_cells(table_: Element) -> list[Element | str]:
    """Captions, and whatever else in a table is in none of its cells."""
    found, todo = [], [table_]
    while todo:
        node = todo.pop()
        if node is table_ or isinstance(node, Element) and node.name in {"tr", "colgroup"} | SECTIONS:
            todo += [] if node.hidden else reversed(node.children)
        elif isinstance(node, str) or node.name not in ("td", "th"):
            found.append(node)
    return found


def render(root: Element) -> list[str]:
    """Lines of visible text. Elements are visited with a stack, so depth has no limit; tables are laid out inside first."""
    tables, todo = [], [root]
    while todo:
        element = todo.pop()
        if not element.hidden:
            tables += [element] if element.name == "table" else []
            todo += [c for c in element.children if isinstance(c, Element)]
    grids = {}
    for table_ in reversed(tables):
        cells = [[" ".join(" ".join(_lines(c, grids)).split()) for c in row] for row in _rows(table_)]
        widths = [max(map(len, column)) for column in zip_longest(*cells, fillvalue="")]
        grids[id(table_)] = ["  ".join(c.ljust(w) for c, w in zip(row, widths)).rstrip() for row in cells]
    return _lines(root, grids)


def _lines(top: Element, grids: dict[int, list[str]]) -> list[str]:
    out, todo, lists, pre = Layout(), [(top, False)], [], 0
    while todo:
        node, leaving = todo.pop()
        if isinstance(node, str):
            if pre:
                first, *rest = node.replace("\r\n", "\n").split("\n")
                out.text(first)
                for line in rest:
                    out.push()
                    out.line = line
                continue
            words = _SPACE.sub(" ", node)
            out.space |= words.startswith(" ")
            if words.strip(" "):
                out.text(words.strip(" "))
                out.space = words.endswith(" ")
            continue
        name = node.name
        if leaving:
            out.end_line(name in SPACED and not (name in ("ul", "ol") and len(lists) > 1))
            if name in ("ul", "ol"):
                lists.pop()
            pre -= name == "pre"
            continue
        if node.hidden:
            continue
        if name == "br":
            if not out.line:
                out.blank = True
            out.end_line()
        elif name in BLOCKS and node is not top:
            out.end_line(name in SPACED and not (name in ("ul", "ol") and lists))
            todo.append((node, True))
        if name in ("ul", "ol") and node is not top:
            lists.append(node.start if name == "ol" else None)
        elif name == "li":
            number = lists[-1] if lists else None
            out.line = "  " * max(len(lists) - 1, 0) + (f"{number}. " if number is not None else "- ")
            if number is not None:
                lists[-1] += 1
        elif name in APART and node is not top:
            out.space = True
        pre += name == "pre" and node is not top
        if id(node) in grids and node is not top:
            # Captions and stray text of a table come before its rows.
            todo.append((_Rows(grids[id(node)]), False))
            todo += [(c, False) for c in reversed(_outside_cells(node))]
        elif isinstance(node, _Rows):
            out.end_line()
            for row in node.rows:
                out.line = row
                out.end_line()
        else:
            todo += [(" ", False)] if name in APART and node is not top else []
            todo += [(c, False) for c in reversed(_shown_options(node) if name == "select" else node.children)]
    return out.result()


class _Rows(Element):
    """The laid-out rows of a table, placed in the tree."""

    __slots__ = ("rows",)

    def __init__(self, rows: list[str]):
        super().__init__("rows")
        self.rows = rows


def page_text(page: bytes) -> str:
    """The visible text of an HTML page in UTF-8."""
    return "\n".join(render(parse(page.decode("utf-8", "replace")))).strip("\n")


def visible_text(html: Column) -> Column:
    """The visible text of each page; empty for null, empty and invisible ones."""
    return per_text(page_text, T.StringType())(html)


def page_texts(spark, root: str) -> DataFrame:
    """The visible text of every page."""
    return table(spark, root, "pages").select("page_id", visible_text(F.col("html")).alias("text"))
