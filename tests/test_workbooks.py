"""Workbook decoding: round trips through an encoder, and the code sheets."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from quotaflow.plans.catalog import catalog_from_rows, code_defects_from_rows, code_sheet_rows, requests_from_catalog
from quotaflow.sources.workbooks import workbook_cells, workbook_rows
from xlsx_writer import workbook

FILES_SCHEMA = "path string, modified_at timestamp, length bigint, content binary"


def files(spark, named):
    now = dt.datetime(2023, 8, 18)
    return spark.createDataFrame([(p, now, len(c), bytearray(c)) for p, c in named], FILES_SCHEMA)


SHEET = [
    ["NO", "PROVINSI", "jenis dapil", "kode dapil", "nama dapil"],
    [1, " ACEH ", "DPR RI", 1101, "ACEH I"],
    [2, "ACEH", "DPR RI", 1101, "ACEH I"],
    [3, "ACEH", "DPRD PROVINSI", "110001", None],
    [4, "ACEH", "DPRD KABUPATEN/KOTA", 2.5, "X"],
    [5, "ACEH", "DPD", 11, None],
    [6, "ACEH", "Dprd Provinsi", None, None],
    [None, None, None, None, None, None, "outside"],
]


@pytest.mark.parametrize("inline", [False, True])
def test_cells_round_trip(spark, inline):
    df = workbook_cells(files(spark, [("/a.xlsx", workbook(SHEET, inline=inline))]))
    got = {(r.row_number, r.column_name): r.value for r in df.collect()}
    assert got[(1, "PROVINSI")] == " ACEH "
    assert got[(1, "kode dapil")] == "1101"
    assert got[(3, "kode dapil")] == "110001"
    assert got[(4, "kode dapil")] == "2.5"
    assert (3, "nama dapil") not in got
    assert all(name != "outside" for _, name in got)
    assert len(got) == 26


def test_code_sheets_to_catalog_and_requests(spark):
    rows = code_sheet_rows(files(spark, [("/a.xlsx", workbook(SHEET)), ("/b.xlsx", workbook(SHEET[:2]))]))
    catalog = {tuple(r) for r in catalog_from_rows(rows).collect()}
    assert catalog == {("1101", "DPR RI", "dcs_dpr"), ("110001", "DPRD PROVINSI", "dcs_dprprov"),
                       ("2.5", "DPRD KABUPATEN/KOTA", "dcs_dprdkabko"), ("11", "DPD", None),
                       (None, "Dprd Provinsi", None), (None, None, None)}
    requests = {r.request_id for r in requests_from_catalog(catalog_from_rows(rows)).collect()}
    assert requests == {"dcs_dpr/dcs_dpr?kode_dapil=1101", "dcs_dprprov/dcs_dprprov?kode_dapil=110001",
                        "dcs_dprd/dcs_dprdkabko?kode_dapil=2.5"}
    defects = {(r.path, r.row_number, r.defect) for r in code_defects_from_rows(rows).collect()}
    assert ("/a.xlsx", 1, "repeated") in defects and ("/b.xlsx", 1, "repeated") in defects
    assert ("/a.xlsx", 5, "unknown_tier") in defects and ("/a.xlsx", 6, "blank_code") in defects


def test_null_code_gets_request_ending_in_equals(spark):
    sheet = [["kode dapil", "jenis dapil"], [None, "DPR RI"]]
    rows = code_sheet_rows(files(spark, [("/n.xlsx", workbook(sheet))]))
    assert [r.request_id for r in requests_from_catalog(catalog_from_rows(rows)).collect()] == \
        ["dcs_dpr/dcs_dpr?kode_dapil="]


def test_wide_rows_keep_named_columns(spark):
    df = workbook_rows(files(spark, [("/a.xlsx", workbook(SHEET))]), ["kode dapil", "missing"])
    rows = sorted((r.row_number, r["kode dapil"], r["missing"]) for r in df.collect())
    assert rows[0] == (1, "1101", None) and len(rows) == 7


def test_corrupt_workbook_fails_naming_its_path(spark):
    # Deliberately broken bytes, made up for the test.
    with pytest.raises(PySparkException, match="/broken.xlsx"):
        workbook_cells(files(spark, [("/broken.xlsx", b"not a zip file")])).collect()
