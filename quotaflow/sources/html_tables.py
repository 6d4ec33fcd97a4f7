"""HTML table extraction: the first ``<table>`` of each page in a table.

Each page is parsed on its own inside ``mapInPandas`` with the standard
library's ``html.parser``, so the work scales with the number of pages.
Text inside scripts and comments never starts a table. Header names come
from the table's ``<thead>`` rows, else from its leading rows made only of
``<th>`` cells; a column without a header is named by its 0-based
position. ``rowspan`` and ``colspan`` repeat a cell's value into every
spanned position. A cell's value is its text with entities decoded, all
white space trimmed and inner runs collapsed to one space; an empty cell
is null.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from html.parser import HTMLParser
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotaflow.functions._workers import ship_by_value

_SKIP_TEXT = {"script", "style", "template"}


def _span(value: str | None) -> int:
    try:
        return max(1, int((value or "1").strip()))
    except ValueError:
        return 1


class _FirstTableParser(HTMLParser):
    """Collects the rows of the first table, each row a list of
    (text, is_header_cell, rowspan, colspan), with the row's section."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found = False
        self.done = False
        self.depth = 0          # nesting depth of tables inside the first
        self.section = None     # thead, tbody or tfoot of the first table
        self.rows: list[tuple[str | None, list]] = []
        self._row: list | None = None
        self._cell: list | None = None
        self._skip = 0

    def _close_cell(self) -> None:
        if self._cell is not None and self._row is not None:
            text, is_th, rowspan, colspan = self._cell
            self._row.append(("".join(text), is_th, rowspan, colspan))
        self._cell = None

    def _close_row(self) -> None:
        self._close_cell()
        if self._row is not None:
            self.rows.append((self.section, self._row))
        self._row = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag in _SKIP_TEXT:
            self._skip += 1
            return
        if tag == "table":
            if not self.found:
                self.found = True
                self.depth = 1
                return
            if self.depth:
                self.depth += 1
            return
        if self.depth != 1:
            return
        if tag in ("thead", "tbody", "tfoot"):
            self._close_row()
            self.section = tag
        elif tag == "tr":
            self._close_row()
            self._row = []
        elif tag in ("td", "th"):
            self._close_cell()
            if self._row is None:
                self._row = []
            a = dict(attrs)
            self._cell = [[], tag == "th", _span(a.get("rowspan")), _span(a.get("colspan"))]

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag in _SKIP_TEXT:
            self._skip = max(0, self._skip - 1)
            return
        if tag == "table" and self.depth:
            self.depth -= 1
            if self.depth == 0:
                self._close_row()
                self.done = True
            return
        if self.depth != 1:
            return
        if tag in ("td", "th"):
            self._close_cell()
        elif tag == "tr":
            self._close_row()
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_row()
            self.section = None

    def handle_data(self, data):
        if self.done or self._skip or self._cell is None:
            return
        self._cell[0].append(data)

    def close(self):
        super().close()
        if self.found and not self.done:
            self._close_row()
            self.done = True


def _clean(text: str) -> str | None:
    value = " ".join(text.split())
    return value or None


class Run(NamedTuple):
    """A value that fills the columns from ``start`` to before ``end``."""
    start: int
    end: int
    value: str | None
    is_th: bool
    rows: int  # that it fills, this one included


def _beside(run: Run, others: list[Run]) -> Iterator[Run]:
    """The parts of a run that none of the others covers; these are sorted."""
    start = run.start
    for other in others:
        if other.end > start and other.start < run.end:
            if other.start > start:
                yield run._replace(start=start, end=other.start)
            start = other.end
    if start < run.end:
        yield run._replace(start=start)


def _grid(rows: list[list]) -> list[list[Run]]:
    """The runs of each row, with rowspan and colspan filled. However wide a
    cell is, it stays one run, or a few where others interrupt it. A row without
    any cell stays as an empty list, to keep row positions."""
    grid: list[list[Run]] = []
    above: list[Run] = []
    for cells in rows:
        own, column = [], 0
        for text, is_th, rowspan, colspan in cells:
            for run in above:
                if run.start <= column < run.end:
                    column = run.end
            own.append(Run(column, column + colspan, _clean(text), is_th, rowspan))
            column += colspan
        grid.append(sorted([*own, *(part for run in above for part in _beside(run, own))]))
        lasting = [run for run in own if run.rows > 1]
        lasting += [part for run in above if run.rows > 1 for part in _beside(run, [r for r in own if r.rows > 1])]
        above = sorted(run._replace(rows=run.rows - 1) for run in lasting)
    return grid


class Header(NamedTuple):
    """The columns from ``start`` to before ``end``, which share a name and are
    told apart by a number from ``repeated`` on, or are named by position."""
    start: int
    end: int
    name: str | None
    repeated: int


def _headers(cells: list[Run], width: int) -> list[Header]:
    """The names of a table's columns."""
    named = [cell for cell in cells if cell.value is not None]
    found: list[Header] = []
    gaps = [part for part in _beside(Run(0, width, None, True, 1), named)]
    # Positions that are also written as a header count as repetitions of it.
    positions = {int(cell.value): cell.value for cell in named if cell.value.isdecimal() and str(int(cell.value)) == cell.value}
    numbers = [Run(i, i + 1, name, True, 1) for i, name in positions.items() if any(g.start <= i < g.end for g in gaps)]
    seen: dict[str, int] = {}
    for cell in sorted([*named, *numbers]):
        found.append(Header(cell.start, cell.end, cell.value, seen.get(cell.value, 0)))
        seen[cell.value] = seen.get(cell.value, 0) + cell.end - cell.start
    found += [Header(part.start, part.end, None, 0) for gap in gaps for part in _beside(gap, sorted(numbers))]
    return sorted(found, key=lambda header: header.start)


def column_position(headers: list[Header], wanted: str) -> int | None:
    """The first column with a name, case ignored."""
    name, _, number = wanted.rpartition(".")
    for header in headers:
        if header.name is None:
            if wanted.isdecimal() and str(int(wanted)) == wanted and header.start <= int(wanted) < header.end:
                return int(wanted)
        elif header.name.casefold() == wanted and not header.repeated:
            return header.start
        elif header.name.casefold() == name and number.isdecimal() and str(int(number)) == number and int(number):
            place = header.start + int(number) - header.repeated
            if header.start <= place < header.end:
                return place
    return None


def value_at(row: list[Run], column: int) -> str | None:
    return next((run.value for run in row if run.start <= column < run.end), None)


def first_table(html: str | None) -> tuple[list[Header], list[list[Run]]] | None:
    """(columns, data rows) of the first table of a page, or None. Columns
    that a row doesn't reach have no run in it."""
    if html is None:
        return None
    parser = _FirstTableParser()
    parser.feed(html)
    parser.close()
    if not parser.found:
        return None
    sections = [section for section, _ in parser.rows]
    grid = _grid([cells for _, cells in parser.rows])
    if "thead" in sections:
        header_rows = [i for i, s in enumerate(sections) if s == "thead"]
    else:
        header_rows = []
        for i, row in enumerate(grid):
            if row and all(run.is_th for run in row) and sum(run.end - run.start for run in row) == row[-1].end:
                header_rows.append(i)
            else:
                break
    skip = set(header_rows)
    header = grid[header_rows[-1]] if header_rows else []
    data = [row for i, row in enumerate(grid) if i not in skip and row]
    width = max((row[-1].end for row in [header, *data] if row), default=0)
    return _headers(header, width), data


RUN_SCHEMA = ("page_id bigint, row_number int, first int, width int, name string, repeated int, value string")


def _runs_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [field.split()[0] for field in RUN_SCHEMA.split(", ")]
    for batch in batches:
        out = []
        for page_id, html in zip(batch["page_id"], batch["html"]):
            headers, rows = first_table(html) or ([], [])
            for number, row in enumerate(rows, start=1):
                for header in headers:
                    whole = Run(header.start, header.end, None, False, 1)
                    inside = [run._replace(start=max(run.start, header.start), end=min(run.end, header.end))
                              for run in row if run.start < header.end and header.start < run.end]
                    for run in (*inside, *_beside(whole, inside)):
                        out.append((page_id, number, run.start, run.end - run.start, header.name,
                                    header.repeated + run.start - header.start, run.value))
        yield pd.DataFrame(out, columns=columns)


def table_cells(pages: DataFrame) -> DataFrame:
    """Long table of the first table of every page: one row per data row
    and column. ``pages`` has ``page_id bigint`` and ``html string``. Wide cells
    leave Python as one row each and are spread over their columns here."""
    runs = pages.select("page_id", "html").mapInPandas(_runs_batches, RUN_SCHEMA)
    cells = runs.select("*", F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("i"))
    number = F.col("repeated") + F.col("i")
    name = (F.when(F.col("name").isNull(), (F.col("first") + F.col("i")).cast("string"))
            .when(number == 0, F.col("name")).otherwise(F.concat("name", F.lit("."), number)))
    return cells.select("page_id", "row_number", name.alias("column_name"), "value")


def _columns_batches(columns: Sequence[str], keep: Sequence[str]):
    wanted = [c.casefold() for c in columns]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: dict[str, list] = {"page_id": [], **{k: [] for k in keep},
                                    "has_table": [], "has_columns": [], "row_number": []}
            for i in range(len(columns)):
                out[f"c{i}"] = []
            carried = [batch[k].tolist() for k in keep]
            for position, (page_id, html) in enumerate(zip(batch["page_id"], batch["html"])):
                table = first_table(html)
                headers, rows = table if table is not None else ([], [])
                positions = [column_position(headers, w) for w in wanted]
                has_columns = table is not None and all(p is not None for p in positions)
                records = list(enumerate(rows, start=1))
                if not records:
                    records = [(None, None)]
                for number, row in records:
                    out["page_id"].append(page_id)
                    for k, values in zip(keep, carried):
                        out[k].append(values[position])
                    out["has_table"].append(table is not None)
                    out["has_columns"].append(has_columns)
                    out["row_number"].append(number)
                    for i, p in enumerate(positions):
                        out[f"c{i}"].append(value_at(row, p) if row is not None and p is not None else None)
            frame = pd.DataFrame(out)
            frame["row_number"] = frame["row_number"].astype("Int32")
            yield frame
    return run


def table_columns(pages: DataFrame, columns: Sequence[str], names: Sequence[str],
                  keep: Sequence[str] = ()) -> DataFrame:
    """Wide rows of the first table of every page for the headers
    ``columns`` (case ignored), renamed to ``names``; the page columns in
    ``keep`` are carried along unchanged.

    Every page gives at least one row: ``has_table`` and ``has_columns``
    tell whether it has a first table and whether that table holds all the
    headers (missing ones read as null). Data rows carry their 1-based
    ``row_number``; the placeholder row of a page without a table, or with
    a table without data rows, has a null ``row_number``.
    """
    kept = [f"`{k}` {pages.schema[k].dataType.simpleString()}" for k in keep]
    schema = ", ".join(["page_id bigint", *kept, "has_table boolean", "has_columns boolean", "row_number int",
                        *[f"c{i} string" for i in range(len(columns))]])
    wide = pages.select("page_id", "html", *keep).mapInPandas(_columns_batches(list(columns), list(keep)), schema)
    return wide.withColumnsRenamed({f"c{i}": name for i, name in enumerate(names)})


ship_by_value(__name__)
