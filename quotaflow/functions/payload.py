"""Decoding of candidate-list response bodies as Column expressions.

A status-200 body is a JSON object whose ``data`` member is an array of
rows, each row an array of HTML cells. All checks here run on the JVM:

* ``from_json`` reads ``data`` as ``array<array<string>>`` in one pass;
* an ordinary body is judged in one pass, too: it is read in an array that ends
  with a mark, and is one JSON value if only the mark follows it there;
  ``from_json`` alone accepts valid JSON followed by junk;
* any other body is put into an array and into an object, and must parse both
  ways to be one JSON value;
* the rare bodies whose ``data`` did not read as complete rows are parsed
  again as variants, to tell a missing member, an empty row and a row of
  another shape from each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PAYLOAD_SCHEMA = "struct<data: array<array<string>>>"

# The last element of the array in which a body is judged. Digits can't be
# escaped in JSON, so a body without them can't hold the mark.
_MARK = "7305918264"
_MARKED_SCHEMA = "array<struct<data: array<string>, mark: string>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON texts of rows that hold nothing.
_BLANK_ROWS = ("", "[]", "{}")

# Outcomes of a recorded response, in the order they are tested.
NO_RESPONSE = "no_response"
NOT_OK = "not_ok"
NOT_JSON = "not_json"
NO_DATA = "no_data"
SPOILED = "spoiled"
EMPTY = "empty"
MALFORMED = "malformed"
USABLE = "usable"
OUTCOMES = (NO_RESPONSE, NOT_OK, NOT_JSON, NO_DATA, SPOILED, EMPTY, MALFORMED, USABLE)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_single_json(body: Column | str) -> Column:
    """True when the text is exactly one JSON value (white space around allowed)."""
    b = _col(body)
    alone = F.json_array_length(F.concat(F.lit("["), b, F.lit("\n]"))) == 1
    strict = F.try_parse_json(F.concat(F.lit('{"value":'), b, F.lit("\n}"))).isNotNull()
    return F.coalesce(alone & strict, F.lit(False))


def _elements(body: Column) -> Column:
    """The elements of ``data`` as variants; null when it is no array."""
    return F.try_variant_get(F.try_parse_json(body), "$.data", "array<variant>")


def _as_row(element: Column) -> Column:
    """An element's cells; one that is no array counts as a single cell."""
    return F.coalesce(F.try_variant_get(element, "$", "array<string>"),
                      F.array(F.try_variant_get(element, "$", "string")))


def payload_data(body: Column | str) -> Column:
    """The ``data`` member as ``array<array<string>>``; null when it is
    missing, null, or not an array."""
    b = _col(body)
    # Kept as the one element of an array, so that it is parsed once.
    complete = F.filter(F.array(F.from_json(b, PAYLOAD_SCHEMA)["data"]), rows_complete)
    return F.coalesce(F.get(complete, 0), F.transform(_elements(b), _as_row))


def with_cells(data: Column, cells: list[int]) -> Column:
    """``data`` with null for all but the given cells of each row."""
    return F.transform(data, lambda row: F.transform(row, lambda cell, i: F.when(i.isin(cells), cell)))


def data_text(body: Column | str) -> Column:
    """The raw JSON text of ``data``; null when missing or JSON null."""
    return F.get_json_object(_col(body), "$.data")


def rows_complete(data: Column) -> Column:
    """No row of ``data`` is null or empty."""
    return F.forall(data, lambda row: row.isNotNull() & (F.size(row) > 0))


def _ordinary_outcome(body: Column) -> Column:
    """``empty`` or ``usable`` where one strict pass over the body proves it;
    null for all other bodies."""
    marked = F.from_json(F.concat(F.lit("["), body, F.lit(f'\n,{{"mark":{_MARK}}}]')), _MARKED_SCHEMA, _STRICT_JSON)

    def judged(read: Column) -> Column:
        data = F.get(read, 0)["data"]
        alone = (F.size(read) == 2) & (F.get(read, 1)["mark"] == _MARK)
        filled = F.forall(data, lambda row: F.coalesce(~row.isin(*_BLANK_ROWS), F.lit(False)))
        return F.when(alone & (F.size(data) == 0), F.lit(EMPTY)).when(alone & filled, F.lit(USABLE))

    # Kept as the one element of an array, so that it is parsed once.
    return F.when(~body.contains(_MARK), F.get(F.transform(F.array(marked), judged), 0))


def basic_outcome(status: Column | str, body: Column | str) -> Column:
    """Outcome of a response without looking inside its rows' cells.

    Gives every outcome but ``malformed``; a malformed response shows as
    ``usable`` here, and the candidate extraction rejects it.
    """
    s, b = _col(status), _col(body)
    # Kept as the one element of an array, so that it is parsed once.
    read = F.get(F.transform(F.array(F.from_json(b, PAYLOAD_SCHEMA)["data"]), lambda data: (
        F.when(F.size(data) == 0, F.lit(EMPTY)).when(rows_complete(data), F.lit(USABLE)))), 0)
    elements = _elements(b)
    blank = F.exists(elements, lambda e: F.coalesce(
        F.try_variant_get(e, "$", "string").isin(*_BLANK_ROWS), F.lit(True)))
    other = F.when(b.isNull() | ~is_single_json(b), F.lit(NOT_JSON)).otherwise(
        F.coalesce(read, F.when(elements.isNull(), F.lit(NO_DATA)).when(blank, F.lit(SPOILED)).otherwise(F.lit(USABLE))))
    return (F.when(s.isNull(), F.lit(NO_RESPONSE))
            .when(s != 200, F.lit(NOT_OK))
            .otherwise(F.coalesce(_ordinary_outcome(b), other)))
