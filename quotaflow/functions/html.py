"""Text nodes of HTML fragments.

Most cells of the candidate payload are plain markup such as
``<small>No</small><b>7</b>``: tags and text, the common entities at most.
Their text nodes are the non-empty pieces between tags, which the JVM finds by
one search for tags. Cells with comments, raw-text elements, other entities or a
stray ``<`` go to a small Arrow-batched helper built on the standard library's
``html.parser``.

A text node is a run of character data between markup: entities decoded,
white-space-only runs kept, comments and tags giving none.
"""

from __future__ import annotations

import json
from functools import reduce
from html.parser import HTMLParser
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotaflow.functions._workers import ship_by_value

# Elements whose content is raw text; a fragment holding one needs the parser.
_RAW_TEXT = "script|style|textarea|title|xmp|iframe|noembed|noframes|noscript|plaintext"

# A start or end tag whose attribute values may hold quoted '>' signs, unless
# it starts an element of raw text.
TAG_PATTERN = (r"""<(?!(?i:""" + _RAW_TEXT + r""")\b)/?[A-Za-z][^\s/>]*+(?:[^>"']++|"[^"]*+"|'[^']*+')*+>""")

# Entities decoded on the JVM, with their text; "&amp;" comes last so that
# "&amp;lt;" stays "&lt;". Any other entity goes to the parser.
JVM_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&apos;", "'"), ("&#39;", "'"),
                ("&nbsp;", "\u00a0"), ("&amp;", "&"))

# An '&' that starts none of the entities above.
OTHER_ENTITY = "&(?!(?:" + "|".join(entity[1:-1] for entity, _ in JVM_ENTITIES) + ");)"

# Stands for each tag while a fragment is taken apart; a fragment holding this
# private-use character goes to the parser.
_SEPARATOR = "\ue000"


class _TextNodeParser(HTMLParser):
    """Collects character data; consecutive chunks form one node."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.nodes: list[str] = []
        self._in_text = False

    def handle_data(self, data: str) -> None:
        if not data:
            return
        if self._in_text:
            self.nodes[-1] += data
        else:
            self.nodes.append(data)
            self._in_text = True

    def _break(self, *args) -> None:
        self._in_text = False

    handle_starttag = handle_endtag = handle_startendtag = _break
    handle_comment = handle_decl = handle_pi = unknown_decl = _break


def html_text_nodes(fragment: str | None) -> list[str] | None:
    """Text nodes of one HTML fragment, in document order."""
    if fragment is None:
        return None
    parser = _TextNodeParser()
    parser.feed(fragment)
    parser.close()
    return parser.nodes


@F.pandas_udf(T.ArrayType(T.StringType()))
def _text_nodes_udf(cells: pd.Series) -> pd.Series:
    return cells.map(html_text_nodes)


def _nodes_of_cells(cells):
    if cells is None:
        return None
    return [html_text_nodes(cell) for cell in cells]


def _parsed_cells(cells: str) -> str:
    return json.dumps([html_text_nodes(cell) for cell in json.loads(cells)])


@F.pandas_udf(T.StringType())
def _cells_text_nodes_udf(rows: pd.Series) -> pd.Series:
    """The text nodes of arrays of cells. Both are passed as JSON, since most rows
    are null, and null texts take far less time than null arrays."""
    return rows.map(_parsed_cells, na_action="ignore")


def _parsed(wanted: Column, cells: list[Column]) -> Column:
    """``array<array<string>>`` of the cells' text nodes, from the parser;
    null where the row isn't ``wanted``."""
    return F.from_json(_cells_text_nodes_udf(F.when(wanted, F.to_json(F.array(*cells)))), "array<array<string>>")


def _marked(c: Column) -> Column:
    """A fragment with a separator in place of each tag."""
    return F.when(c.contains("<"), F.regexp_replace(c, TAG_PATTERN, _SEPARATOR)).otherwise(c)


def _is_plain(c: Column, marked: Column) -> Column:
    return ~(c.contains(_SEPARATOR) | marked.contains("<") | (marked.contains("&") & marked.rlike(OTHER_ENTITY)))


def is_plain_markup(c: Column) -> Column:
    """True when tags and text can be told apart without a parser: ordinary
    tags, and text whose '&' all start one of the entities above."""
    return _is_plain(c, _marked(c))


def _split_nodes(marked: Column) -> Column:
    """Text nodes of a plain fragment whose tags are marked, entities decoded."""
    decoded = marked
    for entity, text in JVM_ENTITIES:
        decoded = F.replace(decoded, F.lit(entity), F.lit(text))
    return F.array_remove(F.split(F.when(marked.contains("&"), decoded).otherwise(marked), _SEPARATOR), "")


def text_nodes(c: Column | str) -> Column:
    """``array<string>`` of the text nodes of an HTML fragment column.

    Null for a null fragment; an empty array for a fragment without text.
    """
    col = F.col(c) if isinstance(c, str) else c
    plain = is_plain_markup(col)
    slow = _text_nodes_udf(F.when(~plain, col))
    return F.when(plain, _split_nodes(_marked(col))).otherwise(slow)


def _needs_parser(cells: list[Column], plain: list[Column]) -> Column:
    """True when some cell of the row is not plain markup."""
    return F.coalesce(reduce(or_, [c.isNotNull() & ~p for c, p in zip(cells, plain)]), F.lit(False))


def with_text_nodes(df: DataFrame, cells: list[Column], name: str) -> DataFrame:
    """``df`` with column ``name``: the text nodes of each of ``cells``, as
    ``cells_text_nodes`` gives them.

    Use this for many rows. The tags of each cell are looked for once and their
    places kept in columns of their own, from which all else follows."""
    names = [f"_{name}_marked_{i}" for i in range(len(cells))]
    marked = df.withColumns({n: _marked(c) for n, c in zip(names, cells)})
    plain = [_is_plain(c, F.col(n)) for c, n in zip(cells, names)]
    parsed = marked.withColumn(f"_{name}_parsed", _parsed(
        _needs_parser(cells, plain), [F.when(~p, c) for c, p in zip(cells, plain)]))
    nodes = [F.coalesce(F.get(f"_{name}_parsed", i), _split_nodes(F.col(n))) for i, n in enumerate(names)]
    return parsed.withColumn(name, F.array(*nodes)).drop(*names, f"_{name}_parsed")


def cells_text_nodes(cells: list[Column]) -> Column:
    """``array<array<string>>``: the text nodes of each of a fixed list of
    HTML fragment columns, in that order (null for a null fragment).

    Plain cells are split on the JVM. A row with any other cell makes one call
    of the Python helper, which receives only the cells that need it; all
    other rows reach it as a null.
    """
    plain = [is_plain_markup(c) for c in cells]
    slow = _parsed(_needs_parser(cells, plain), [F.when(~p, c) for c, p in zip(cells, plain)])
    return F.array(*[F.coalesce(F.get(slow, i), _split_nodes(_marked(c))) for i, c in enumerate(cells)])


ship_by_value(__name__)
