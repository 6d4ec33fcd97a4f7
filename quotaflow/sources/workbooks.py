"""Workbook ingest: the first sheet of ``.xlsx`` files stored in a table.

The landing tables hold one row per file (``path``, ``content`` and file
metadata). A workbook cannot be split, so decoding scales with the number
of files: each Spark task decodes the files of its partition with the
standard library (``zipfile`` and ``xml.etree``) inside ``mapInPandas``.

Cells are read as text. A numeric cell holding a whole number reads as its
digits, another number in its shortest decimal form; strings are kept
exactly as stored; blank cells are null. The first row of the sheet is the
header; data rows are numbered by their sheet row minus the header's row.
"""

from __future__ import annotations

import io
import posixpath
import zipfile
from collections.abc import Iterator, Sequence
from decimal import Decimal, InvalidOperation
from xml.etree import ElementTree

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from quotaflow.functions._workers import ship_by_value

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

CELL_SCHEMA = "path string, row_number int, column_index int, column_name string, value string"


class WorkbookError(ValueError):
    """A workbook that cannot be decoded; the message names its path."""


def _column_index(ref: str) -> int:
    index = 0
    for ch in ref:
        if "A" <= ch <= "Z":
            index = index * 26 + (ord(ch) - 64)
        elif "a" <= ch <= "z":
            index = index * 26 + (ord(ch) - 96)
        else:
            break
    return index - 1


def _text_of(element) -> str:
    """Text of a shared or inline string: plain text or rich-text runs;
    phonetic guides are left out."""
    parts = []
    for child in element:
        if child.tag == f"{_MAIN}t":
            parts.append(child.text or "")
        elif child.tag == f"{_MAIN}r":
            parts.extend(t.text or "" for t in child.iter(f"{_MAIN}t"))
    return "".join(parts)


def number_text(raw: str) -> str:
    """A numeric cell as text: whole numbers as digits, others shortest."""
    try:
        exact = Decimal(raw.strip())
    except InvalidOperation:
        return raw
    if not exact.is_finite():
        return raw
    if exact == exact.to_integral_value():
        return str(int(exact))
    return np.format_float_positional(float(raw), trim="-")


def _first_sheet_path(archive: zipfile.ZipFile) -> str:
    names = set(archive.namelist())
    try:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
        sheet = workbook.find(f"{_MAIN}sheets/{_MAIN}sheet")
        rel_id = sheet.get(f"{_REL}id")
        for rel in rels.iter(f"{_PKG_REL}Relationship"):
            if rel.get("Id") == rel_id:
                target = rel.get("Target")
                path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
                if path in names:
                    return path
    except (KeyError, AttributeError, ElementTree.ParseError):
        pass
    candidates = sorted(n for n in names if n.startswith("xl/worksheets/") and n.endswith(".xml"))
    if "xl/worksheets/sheet1.xml" in names:
        return "xl/worksheets/sheet1.xml"
    if not candidates:
        raise KeyError("no worksheet")
    return candidates[0]


def _shared_strings(archive: zipfile.ZipFile) -> list[str]:
    try:
        data = archive.read("xl/sharedStrings.xml")
    except KeyError:
        return []
    root = ElementTree.fromstring(data)
    return [_text_of(si) for si in root.iter(f"{_MAIN}si")]


def _cell_value(cell, strings: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        node = cell.find(f"{_MAIN}is")
        value = _text_of(node) if node is not None else None
    else:
        v = cell.find(f"{_MAIN}v")
        raw = v.text if v is not None else None
        if raw is None:
            return None
        if kind == "s":
            value = strings[int(raw)]
        elif kind == "b":
            value = "TRUE" if raw.strip() in ("1", "true") else "FALSE"
        elif kind in ("str", "e", "d"):
            value = raw
        else:
            value = number_text(raw)
    return None if value is None or value == "" else value


def sheet_rows(content: bytes) -> Iterator[tuple[int, dict[int, str]]]:
    """(sheet row number, {column index: text}) for every row of the first sheet."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    strings = _shared_strings(archive)
    sheet = archive.read(_first_sheet_path(archive))
    previous = 0
    for _, row in ElementTree.iterparse(io.BytesIO(sheet)):
        if row.tag != f"{_MAIN}row":
            continue
        number = int(row.get("r")) if row.get("r") else previous + 1
        previous = number
        cells: dict[int, str] = {}
        position = -1
        for cell in row.iter(f"{_MAIN}c"):
            ref = cell.get("r")
            position = _column_index(ref) if ref else position + 1
            value = _cell_value(cell, strings)
            if value is not None:
                cells[position] = value
        row.clear()
        yield number, cells


def decode_workbook(path: str, content: bytes) -> Iterator[tuple[int, int, str, str]]:
    """(row_number, column_index, column_name, value) of every non-blank data
    cell that lies under a header, in sheet order."""
    try:
        rows = sheet_rows(content)
        header_row = None
        header: dict[int, str] = {}
        for number, cells in rows:
            if header_row is None:
                header_row, header = number, cells
                continue
            for index in sorted(cells):
                name = header.get(index)
                if name is not None:
                    yield number - header_row, index, name, cells[index]
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, ValueError, IndexError, EOFError) as error:
        raise WorkbookError(f"cannot decode workbook {path}: {error!r}") from error


def _cells_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = {"path": [], "row_number": [], "column_index": [], "column_name": [], "value": []}
        for path, content in zip(batch["path"], batch["content"]):
            for row_number, index, name, value in decode_workbook(path, bytes(content)):
                out["path"].append(path)
                out["row_number"].append(row_number)
                out["column_index"].append(index)
                out["column_name"].append(name)
                out["value"].append(value)
        yield pd.DataFrame(out).astype({"row_number": "int32", "column_index": "int32"})


def workbook_cells(files: DataFrame) -> DataFrame:
    """Long table of the first sheet of every file: one row per non-blank
    data cell under a header.

    ``files`` has at least ``path string`` and ``content binary``.
    Columns: path, row_number, column_index, column_name, value.
    """
    return files.select("path", "content").mapInPandas(_cells_batches, CELL_SCHEMA)


def _rows_batches(columns: Sequence[str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: dict[str, list] = {"path": [], "row_number": []}
            for name in columns:
                out[name] = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = sheet_rows(bytes(content))
                    header_row = None
                    wanted: dict[str, int] = {}
                    for number, cells in rows:
                        if header_row is None:
                            header_row = number
                            for index in sorted(cells):
                                wanted.setdefault(cells[index], index)
                            continue
                        if not cells:
                            continue
                        values = [cells.get(wanted[name]) if name in wanted else None for name in columns]
                        out["path"].append(path)
                        out["row_number"].append(number - header_row)
                        for name, value in zip(columns, values):
                            out[name].append(value)
                except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, ValueError, IndexError, EOFError) as error:
                    raise WorkbookError(f"cannot decode workbook {path}: {error!r}") from error
            yield pd.DataFrame(out).astype({"row_number": "int32"})
    return run


def workbook_rows(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Wide table of the first sheet of every file, one row per data row
    (a sheet row below the header with at least one non-blank cell).

    ``columns`` are header texts, matched exactly; each becomes a string
    column of that name (null where the sheet lacks it or the cell is blank).
    Columns: path, row_number, then ``columns``.
    """
    schema = "path string, row_number int, " + ", ".join(f"`{c}` string" for c in columns)
    return files.select("path", "content").mapInPandas(_rows_batches(list(columns)), schema)


ship_by_value(__name__)
