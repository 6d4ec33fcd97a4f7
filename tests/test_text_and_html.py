"""Text cleanup, text nodes of HTML fragments and first-table extraction."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quotaflow import constants as C
from quotaflow.functions.html import cells_text_nodes, html_text_nodes, is_plain_markup, text_nodes
from quotaflow.functions.text import (collapse_whitespace, replace_first, strip_whitespace, to_integer,
                                      trim_spaces)
from plain_rules import first_table
from quotaflow.sources.html_tables import table_cells, table_columns


def one(spark, value, expr):
    df = spark.createDataFrame([(value,)], "v string")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_trim_spaces_removes_unicode_spaces_but_not_tabs(spark):
    assert one(spark, "  ACEH I  ", trim_spaces) == "ACEH I"
    assert one(spark, "\tACEH I\t", trim_spaces) == "\tACEH I\t"
    assert one(spark, "ACEH \n", trim_spaces) == "ACEH \n"


def test_strip_whitespace_matches_python_strip(spark):
    for value in ["\n\tWA'NTI, S.AG. ", "　x ", "\x1cx\x85", "  ", "a b"]:
        assert one(spark, value, strip_whitespace) == value.strip()


def test_collapse_whitespace(spark):
    assert one(spark, "  A  \t B\n", collapse_whitespace) == "A B"


@pytest.mark.parametrize("value,pattern,expected", [
    ("KOTA KOTA BARU 1", C.CANDIDATE_AREA_MARKER, "KOTA BARU 1"),
    ("KAB. BOGOR 1", C.CANDIDATE_AREA_MARKER, "KAB. BOGOR 1"),
    ("LIMA PULUH KOTA 1", C.CANDIDATE_AREA_MARKER, "LIMA PULUH 1"),
    ("KAB BOGOR", C.SEAT_AREA_MARKER, "KAB BOGOR"),
    ("KAB. LIMA PULUH KOTA", C.SEAT_AREA_MARKER, "LIMA PULUH KOTA"),
    ("KOTA BOGOR", C.SEAT_AREA_MARKER, "BOGOR"),
    ("XKAB- Y", C.SEAT_AREA_MARKER, "XY"),
])
def test_replace_first_removes_only_the_leftmost_match(spark, value, pattern, expected):
    assert one(spark, value, lambda c: replace_first(c, pattern)) == expected


def test_to_integer_is_strict(spark):
    assert one(spark, " 7 ", lambda c: to_integer(c, "bigint", F.lit("x"))) == 7
    assert one(spark, None, lambda c: to_integer(c, "bigint", F.lit("x"))) is None
    for bad in ["7.0", "2.5", "-", "x"]:
        with pytest.raises(PySparkException, match="not an integer"):
            one(spark, bad, lambda c: to_integer(c, "bigint", F.lit("row 1")))


FRAGMENTS = [
    ("<b>L</b> <i>A &amp; B</i><br>7", ["L", " ", "A & B", "7"]),
    ("<small>Dapil</small><b>ACEH I</b>", ["Dapil", "ACEH I"]),
    ("\n\tWA&#39;NTI, S.AG. ", ["\n\tWA'NTI, S.AG. "]),
    ("<img src='x.jpg' alt='a>b'>", []),
    ("a <!-- note --> b", ["a ", " b"]),
    ("<script>var t = '<b>x</b>';</script>y", ["var t = '<b>x</b>';", "y"]),
    ("x < y", ["x < y"]),
    ("", []),
]


@pytest.mark.parametrize("fragment,expected", FRAGMENTS)
def test_text_nodes(spark, fragment, expected):
    assert html_text_nodes(fragment) == expected
    assert one(spark, fragment, text_nodes) == expected


def test_cells_text_nodes_mixes_fast_and_parser_paths(spark):
    cells = [f for f, _ in FRAGMENTS] + [None]
    df = spark.createDataFrame([(cells,)], "cells array<string>")
    got = df.select(cells_text_nodes([F.col("cells")[i] for i in range(len(cells))]).alias("n")).first()["n"]
    assert got == [e for _, e in FRAGMENTS] + [None]


plain_text = st.text(alphabet=st.characters(blacklist_characters="<&", blacklist_categories=("Cs",)), max_size=8)
tag = st.sampled_from(["<b>", "</b>", "<br>", "<br/>", "<span class='badge'>", "</span>", "<small>",
                       "<img src=\"a.jpg\" alt='x'>", "<td rowspan=2>"])
fragment = st.lists(st.one_of(plain_text, tag), max_size=8).map("".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(fragment, min_size=1, max_size=6))
def test_fast_path_agrees_with_parser(spark, fragments):
    df = spark.createDataFrame([(f,) for f in fragments], "v string")
    rows = df.select("v", is_plain_markup(F.col("v")).alias("plain"), text_nodes(F.col("v")).alias("n")).collect()
    for row in rows:
        assert row["plain"]
        assert row["n"] == html_text_nodes(row["v"])


def test_first_table_spans_headers_and_skips_scripts():
    page = ("<script>var t='<table><tr><td>no</td></tr></table>';</script><!-- <table> -->"
            "<table><thead><tr><th>No</th><th colspan=2>Dapil</th></tr></thead>"
            "<tr><td>1</td><td rowspan='2'> A&amp;B </td><td></td></tr><tr><td>2</td><td>x</td></tr></table>"
            "<table><tr><th>later</th></tr></table>")
    names, rows = first_table(page)
    assert names == ["No", "Dapil", "Dapil.1"]
    assert rows == [["1", "A&B", None], ["2", "A&B", "x"]]


def test_first_table_header_from_th_rows_and_unnamed_columns():
    names, rows = first_table("<table><tr><th>a</th><th></th></tr><tr><td>1<td>2<td>3</table>")
    assert names == ["a", "1", "2"]
    assert rows == [["1", "2", "3"]]


def test_page_without_table():
    assert first_table("<html><body>Maintenance</body></html>") is None


entity = st.sampled_from(["&amp;", "&lt;", "&gt;", "&quot;", "&apos;", "&#39;", "&nbsp;", "&amp;lt;", "&eacute;",
                          "&#233;", "&", "<!-- c -->"])
mixed = st.lists(st.one_of(plain_text, tag, entity), max_size=8).map("".join)


@settings(max_examples=80, deadline=None)
@given(st.lists(mixed, min_size=1, max_size=6))
def test_every_path_agrees_with_parser(spark, fragments):
    from quotaflow.functions.html import with_text_nodes
    df = spark.createDataFrame([(f,) for f in fragments], "v string")
    single = {r["v"]: r["n"] for r in df.select("v", text_nodes(F.col("v")).alias("n")).collect()}
    split = with_text_nodes(df, [F.col("v")], "n").collect()
    for f in fragments:
        assert single[f] == html_text_nodes(f)
    for row in split:
        assert row["n"][0] == html_text_nodes(row["v"])


def test_each_cell_is_searched_for_tags_once(spark):
    from quotaflow.functions.html import TAG_PATTERN
    from quotaflow.plans.responses import candidate_records
    rows = spark.createDataFrame([], "response_id bigint, request_id string, fetched_at timestamp, row_index int, "
                                     "cells array<string>")
    plan = candidate_records(rows.where("row_index >= 0"))._jdf.queryExecution().analyzed().toString()
    assert plan.count(TAG_PATTERN) == len({cell for cell, _ in C.FIELD_POSITIONS.values()})


def test_a_very_long_rowspan_fills_every_row():
    rows = "".join(f"<tr><td>{i}</td></tr>" for i in range(65_600))
    names, found = first_table(f'<table><tr><th>A</th><th>B</th></tr><tr><td rowspan="99999">x</td><td>y</td></tr>{rows}</table>')
    assert len(found) == 65_601 and all(row[0] == "x" for row in found)


def test_wide_cells_fill_every_column(spark):
    page = ('<table><tr><th colspan="70000">A</th><th></th><th>70002</th></tr><tr><td colspan="70000" rowspan=2>x</td><td>y</td></tr>'
            '<tr><td colspan=2>z</td></tr></table>')
    pages = spark.createDataFrame([(1, page), (2, None), (3, "<table></table>")], "page_id bigint, html string")
    cells = table_cells(pages)
    found = {(r.row_number, r.column_name): r.value for r in cells.where("column_name not like 'A%' or value != 'x'").collect()}
    assert found == {(1, "70000"): "y", (1, "70002"): None, (2, "70000"): "z", (2, "70002"): "z"}
    wide = cells.where("value = 'x'")
    assert wide.count() == 140_000 and wide.select("column_name").distinct().count() == 70_000
    row = table_columns(pages.where("page_id = 1"), ["a.69999", "70002"], ["last", "numbered"]).where("row_number = 2").first()
    assert (row["last"], row["numbered"]) == ("x", "z")


def test_runs_equal_a_grid_filled_cell_by_cell():
    draw = random.Random(4)
    for _ in range(300):
        rows = [[(draw.choice("abc3 "), draw.randint(1, 3), draw.randint(1, 3)) for _ in range(draw.randint(0, 4))]
                for _ in range(draw.randint(1, 5))]
        html = "".join("<tr>" + "".join(f"<td rowspan={r} colspan={c}>{v}" for v, r, c in row) for row in rows)
        want, above = [], {}  # column: (value, rows left)
        for row in rows:
            own, column = {}, 0
            for value, rowspan, colspan in row:
                while column in above:
                    column += 1
                own |= {column + i: (value.strip() or None, rowspan - 1) for i in range(colspan)}
                column += colspan
            filled = {**above, **own}
            if filled:
                want.append([filled.get(i, (None, 0))[0] for i in range(max(filled) + 1)])
            lasting = {i: (value, left - 1) for i, (value, left) in above.items()}
            lasting = {i: cell for i, cell in lasting.items() if cell[1] > 0}
            above = lasting | {i: cell for i, cell in own.items() if cell[1] > 0}
        width = max(map(len, want), default=0)
        assert first_table(f"<table>{html}</table>") == (list(map(str, range(width))),
                                                         [row + [None] * (width - len(row)) for row in want])
