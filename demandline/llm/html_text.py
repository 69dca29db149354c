"""The visible text of web pages, laid out as a reader sees it.

A tree builder closes the elements that markup leaves open and drops what a
browser does not show. Each element is laid out when it closes: paragraphs are
set apart by an empty line, other blocks by a new line, list items carry their
bullet or number, and table cells stand in aligned columns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

HIDDEN = set("head title script style template noscript iframe object audio video canvas datalist".split())
DRAWN = {"svg", "math"}
UNDRAWN = set("desc metadata defs annotation annotation-xml".split())
"""Hidden within drawings and formulas."""
LABELS = {"text", "mtd"}
"""Set apart by a blank within drawings and formulas."""
HTML_WITHIN = set("foreignobject desc title annotation-xml mi mo mn ms mtext".split())
"""Elements of drawings and formulas that hold HTML again."""
IN_HEAD = set("title meta link base style script noscript template".split())
"""Any other element, and any text, ends a head that markup leaves open."""
VOID = set("area base br col embed hr img input link meta source track wbr".split())
APART = set("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote figure".split())
BLOCKS = APART | set(
    "html body div section article aside nav header footer main address form fieldset li dt dd tr td th thead tbody tfoot caption figcaption details summary hr legend option".split()
)
#: What an opening tag closes first, up to the nearest of the elements behind the bar.
IMPLIED = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
    "thead": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()),
}
FENCES = {"td", "th", "table", "caption"}
WIDEST = 60
"""Columns are aligned up to this width; longer cells push the rest of their row."""

_NOT_SHOWN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
_BLANK = re.compile(r"[ \t\n\r\f]+")


@dataclass
class Block:
    text: str
    apart: bool


@dataclass
class Element:
    """An open element; inline elements write into the parts of the block around them."""

    tag: str
    hidden: bool
    parts: list[str | Block]
    rows: list[list[str]] = field(default_factory=list)
    items: int = 0


def lay_out(parts: list[str | Block], keep_blanks: bool = False) -> str:
    """Text and blocks in order, with blanks folded and blocks on lines of their own."""
    out: list[str] = []
    line: list[str] = []
    apart = False

    def add(text: str, gap: bool) -> None:
        nonlocal apart
        if text.strip("\n"):
            if out:
                out.append("\n\n" if gap or apart else "\n")
            out.append(text.strip("\n") if keep_blanks else text)
            apart = gap

    def end_line() -> None:
        text = "".join(line)
        line.clear()
        if not keep_blanks:
            text = "\n".join(_BLANK.sub(" ", x).strip(" ") for x in text.split("\v")).strip("\n")
        add(text.replace("\v", "\n"), False)

    for part in parts:
        if isinstance(part, str):
            line.append(part)
        else:
            end_line()
            add(part.text, part.apart)
    end_line()
    return "".join(out)


def align(rows: list[list[str]]) -> str:
    """A table's rows as lines, each column as wide as its widest cell."""
    flat = [[" ".join(cell.split()) for cell in row] for row in rows if any(cell.strip() for cell in row)]
    width = [0] * max(map(len, flat), default=0)
    for row in flat:
        for i, cell in enumerate(row):
            width[i] = max(width[i], min(len(cell), WIDEST))
    return "\n".join("  ".join(cell.ljust(width[i]) for i, cell in enumerate(row)).rstrip() for row in flat)


class PageText(HTMLParser):
    """Collects the text of one page."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self._open = [Element("", False, [])]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        top = self._open[-1]
        if tag in VOID:
            if not top.hidden:
                top.parts.append("\v" if tag == "br" else Block("", False) if tag == "hr" else "")
            return
        if tag in BLOCKS and tag not in ("td", "th", "tr", "li"):
            self._close({"p"}, FENCES | {"li"})
        if tag in IMPLIED:
            self._close(*IMPLIED[tag])
        top = self._open[-1]
        given = dict(attrs)
        hidden = top.hidden or tag in HIDDEN or tag in UNDRAWN and self._drawn() or "hidden" in given or bool(_NOT_SHOWN.search(given.get("style") or ""))
        if tag == "tr" and (table := self._near({"table"})):
            table.rows.append([])
        if tag in LABELS and not hidden and self._drawn():
            top.parts.append(" ")
        self._open.append(Element(tag, hidden, [] if tag in BLOCKS or hidden and not top.hidden else top.parts))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Only drawings, formulas and their elements can close themselves; HTML ignores the slash."""
        closed = tag not in VOID and (tag in DRAWN or self._drawn())
        self.handle_starttag(tag, attrs)
        if closed:
            self._finish(self._open.pop())

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set() if tag in FENCES or tag in ("tr", "tbody", "thead", "tfoot", "body", "html") else FENCES)

    def handle_data(self, data: str) -> None:
        if data.strip(" \t\n\r\f"):
            self._end_head()
        top = self._open[-1]
        if not top.hidden:
            top.parts.append(data)

    def _end_head(self) -> None:
        if self._open[-1].tag == "head":
            self._finish(self._open.pop())

    def _close(self, tags: set[str], fences: set[str]) -> None:
        """Closes the nearest open element of these tags and all within it, unless a fence stands before it."""
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i].tag in tags:
                while len(self._open) > i:
                    self._finish(self._open.pop())
                return
            if self._open[i].tag in fences:
                return

    def _near(self, tags: set[str]) -> Element | None:
        return next((x for x in reversed(self._open) if x.tag in tags), None)

    def _drawn(self) -> bool:
        """Whether the next element belongs to a drawing or formula."""
        around = self._near(DRAWN | HTML_WITHIN)
        return around is not None and around.tag in DRAWN

    def _finish(self, e: Element) -> None:
        if e.tag in LABELS and not e.hidden and self._drawn():
            e.parts.append(" ")
        if e.hidden or e.tag not in BLOCKS:
            return
        table = self._near({"table"})
        text = lay_out(e.parts, e.tag == "pre")
        if e.tag in ("td", "th") and table:
            if not table.rows:
                table.rows.append([])
            table.rows[-1].append(text)
            return
        if e.tag == "table":
            text = "\n".join(x for x in (text, align(e.rows)) if x)
        elif e.tag == "li":
            list_ = self._near({"ul", "ol"})
            mark = "- "
            if list_ and list_.tag == "ol":
                list_.items += 1
                mark = f"{list_.items}. "
            text = mark + re.sub(r"\n(?=[^\n])", "\n" + " " * len(mark), text) if text else ""
        self._open[-1].parts.append(Block(text, e.tag in APART))

    def text(self) -> str:
        self.close()
        while len(self._open) > 1:
            self._finish(self._open.pop())
        return lay_out(self._open[0].parts)


def page_text(html: str | None) -> str:
    page = PageText()
    page.feed(html or "")
    return page.text()


def extract(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """(page_id, text) of every page; a null or empty page has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([page_text(x.as_py()) for x in batch.column(1)], pa.string())
            yield pa.record_batch([batch.column(0), texts], ["page_id", "text"])

    kept = pages.select(F.col(page_id).alias("page_id"), F.col(html).alias("html"))
    return kept.mapInArrow(run, f"page_id {kept.schema['page_id'].dataType.simpleString()}, text string")
