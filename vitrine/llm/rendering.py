"""The visible text of web pages, laid out as a text browser would show it.

Blocks stand on lines of their own, paragraphs are set apart by an empty line, list items
carry a bullet or their number and are indented, and table cells are aligned in columns.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, functions as F

VOID = set("area base br col embed hr img input link meta source track wbr".split())
INVISIBLE = set("head script style template noscript title iframe object canvas audio video".split())
SPACED = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure hr".split())
BLOCKS = SPACED | set("html body div article section nav header footer main aside address form fieldset li dt dd tr "
                      "caption figcaption details summary center".split())
#: Form controls and the texts of drawings stand on lines of their own, but do not end a paragraph.
LINES = set("textarea select optgroup option text".split())
#: Any other start tag, and any text, ends an open head.
IN_HEAD = set("head html base basefont bgsound link meta title noscript noframes style script template".split())
#: Parts of a drawing that are not drawn where they stand.
NOT_DRAWN = set("defs desc metadata symbol".split())
#: A start tag on the left ends an open element on the right, unless an element of the last group lies between.
IMPLIED_ENDS = [
    (BLOCKS - set("li dt dd tr caption".split()), {"p"}, {"table", "td", "th", "li", "button"}),
    ({"li"}, {"li"}, {"ul", "ol"}),
    ({"dt", "dd"}, {"dt", "dd"}, {"dl"}),
    ({"td", "th"}, {"td", "th"}, {"tr", "table"}),
    ({"tr", "tbody", "thead", "tfoot"}, {"tr", "caption"}, {"table"}),
    ({"tbody", "thead", "tfoot"}, {"tbody", "thead", "tfoot"}, {"table"}),
    ({"option", "optgroup"}, {"option"}, {"select", "datalist"}),
    ({"optgroup"}, {"optgroup"}, {"select"}),
]
#: Elements nested deeper than this are taken as siblings, as browsers do.
MAX_DEPTH = 200
MAX_CELL = 80
HIDDEN_STYLE = re.compile(r"(?:^|;|\*/)\s*(?:display\s*:\s*none|visibility\s*:\s*hidden)(?![\w-])", re.I)
SPACE = re.compile(r"[ \t\n\f\r]+")
#: A comment ends here, or with the page. The first two forms are comments without content.
COMMENT_END = re.compile(r"(?<=<!--)-?>|--!?>")
NUMBER = re.compile(r"\s*([+-]?\d{1,9})")
#: The largest numbers of columns and rows that a cell may span.
MAX_SPANS = {"colspan": 1000, "rowspan": 65534}


class _Tree(HTMLParser):
    """Builds ``[tag, attributes, children]`` nodes, adding the end tags that HTML lets authors omit."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = ["body", {}, []]
        self.open = [self.root]

    def _end(self, tags: set[str], barriers: set[str]) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] in tags:
                del self.open[at:]
                return
            if self.open[at][0] in barriers:
                return

    def handle_starttag(self, tag, attrs):
        for starts, ends, barriers in IMPLIED_ENDS:
            if tag in starts:
                self._end(ends, barriers)
        if tag not in IN_HEAD:
            self._end_head()
        node = [tag, dict(attrs), []]
        if tag in NOT_DRAWN and any(tag == "svg" for tag, _, _ in self.open):
            node[1]["hidden"] = None
        self.open[-1][2].append(node)
        if tag not in VOID and len(self.open) < MAX_DEPTH:
            self.open.append(node)

    def parse_comment(self, i, report=1):
        end = COMMENT_END.search(self.rawdata, i + 4)
        return end.end() if end else len(self.rawdata)

    def handle_endtag(self, tag):
        self._end({tag}, {"table", "td", "th"} - {tag} if tag not in ("table", "tr", "tbody", "thead", "tfoot") else set())

    def _end_head(self) -> None:
        self._end({"head"}, {"title", "noscript", "noframes", "style", "script", "template"})

    def handle_data(self, data):
        if self.open[-1][0] == "head" and SPACE.sub("", data):
            self._end_head()
        self.open[-1][2].append(data)


def _visible(tag: str, attributes: dict) -> bool:
    return not (tag in INVISIBLE or "hidden" in attributes or tag == "dialog" and "open" not in attributes
                or HIDDEN_STYLE.search(attributes.get("style") or ""))


def _number(attributes: dict, name: str, default: int) -> int:
    found = NUMBER.match(attributes.get(name) or "")
    return int(found[1]) if found else default


class _Layout:
    """Lines of text; ``gap`` empty lines are due before the next text."""

    def __init__(self) -> None:
        self.lines, self.line, self.gap = [], [], 0

    def text(self, text: str) -> None:
        text = SPACE.sub(" ", text)
        if not self.line or self.line[-1].endswith(" "):
            text = text.lstrip(" ")
        if text:
            self.line.append(text)

    def end_line(self, gap: int = 0) -> None:
        text = "".join(self.line).rstrip(" ")
        self.line = []
        if text:
            self.add([text])
        self.gap = max(self.gap, gap)

    def add(self, lines: list[str]) -> None:
        self.lines += [""] * (self.gap if self.lines else 0) + lines
        self.gap = 0


def _lay_out(children: list, out: _Layout, raw: bool = False, number: int | None = None) -> None:
    """``number`` is that of the next list item, or None where items have bullets."""
    for child in children:
        if isinstance(child, str):
            if raw:
                first, *more = child.split("\n")
                out.line.append(first)
                for line in more:
                    out.add(["".join(out.line).rstrip()])
                    out.line = [line]
            else:
                out.text(child)
            continue
        tag, attributes, inner = child
        if not _visible(tag, attributes):
            continue
        if tag == "br":
            if out.line:
                out.end_line()
            else:
                out.gap = max(out.gap, 1)
        elif tag == "img":
            out.text(attributes.get("alt") or "")
        elif tag == "li":
            out.end_line()
            lines = _lines(inner)
            mark = "- "
            if number is not None:
                number = _number(attributes, "value", number)
                mark, number = f"{number}. ", number + 1
            if lines:
                out.add([mark + lines[0]] + [(" " * len(mark) + line).rstrip() for line in lines[1:]])
        elif tag == "table":
            out.end_line(1)
            rows = _table(inner, out)
            if rows:
                out.add(rows)
            out.gap = 1
        elif tag in LINES:
            out.end_line()
            _lay_out(inner, out, raw or tag == "textarea")
            out.end_line()
        elif tag in BLOCKS:
            out.end_line(int(tag in SPACED))
            _lay_out(inner, out, raw or tag == "pre", _number(attributes, "start", 1) if tag == "ol" else None)
            out.end_line(int(tag in SPACED))
        else:
            _lay_out(inner, out, raw, number)


def _lines(children: list) -> list[str]:
    out = _Layout()
    _lay_out(children, out)
    out.end_line()
    return out.lines


def _table(children: list, out: _Layout) -> list[str]:
    """The table's rows with aligned cells; what is not a cell, such as a caption, stands before it."""
    rows, waiting = [], list(reversed(children))
    while waiting:
        node = waiting.pop()
        if isinstance(node, list) and _visible(node[0], node[1]):
            if node[0] in ("tbody", "thead", "tfoot"):
                waiting += reversed(node[2])
                continue
            if node[0] == "tr":
                rows.append([cell for cell in node[2] if isinstance(cell, list) and _visible(cell[0], cell[1])])
                continue
        _lay_out([node], out)
    out.end_line()
    placed = _place_cells(rows)
    starts = _column_starts(placed)
    lines = []
    for row in placed:
        for k in range(max((len(text) for _, _, text in row), default=0)):
            line = ""
            for column, _, text in row:
                if k < len(text):
                    line = (line + "  " if line else "").ljust(starts[column]) + text[k]
            lines.append(line.rstrip())
    return lines


def _place_cells(rows: list[list]) -> list[list[tuple[int, int, list[str]]]]:
    """``(column, columns, lines)`` of every cell, beside those that reach down from earlier rows."""
    placed, taken = [], {}
    for row in rows:
        column, cells, below = 0, [], {c: n - 1 for c, n in taken.items() if n > 1}
        for _, attributes, inner in row:
            while column in taken:
                column += 1
            width, height = (min(most, max(1, _number(attributes, name, 1))) for name, most in MAX_SPANS.items())
            cells.append((column, width, _lines(inner)))
            if height > 1:
                below.update(dict.fromkeys(range(column, column + width), height - 1))
            column += width
        placed.append(cells)
        taken = below
    return placed


def _column_starts(placed: list[list[tuple[int, int, list[str]]]]) -> dict[int, int]:
    """Where each column that has cells begins. A cell over several columns widens the last if they are too narrow."""
    widths = dict.fromkeys(sorted({column for row in placed for column, _, _ in row}), 0)
    for column, span, text in sorted((cell for row in placed for cell in row), key=lambda cell: cell[1]):
        covered = [column] if span == 1 else [c for c in range(column, column + span) if c in widths]
        lacking = min(MAX_CELL, max(map(len, text), default=0)) - sum(widths[c] + 2 for c in covered) + 2
        widths[covered[-1]] += max(0, lacking)
    starts, at = {}, 0
    for column, width in widths.items():
        starts[column] = at
        at += width + 2
    return starts


def visible_text(html: str | None) -> str:
    """All visible text of one page; null and markup without text give an empty string."""
    tree = _Tree()
    tree.feed(html or "")
    tree.close()
    return "\n".join(_lines([tree.root]))


def render_pages(pages: DataFrame) -> DataFrame:
    """``(page_id, text)`` for every page. Broken markup is repaired, never refused; repeated
    pages give repeated rows; an empty table gives none; other columns are ignored."""
    @F.pandas_udf("string")
    def render(html: pd.Series) -> pd.Series:
        return html.map(visible_text, na_action=None)

    return pages.select("page_id", render("html").alias("text"))
