"""Seat allocations of all three tiers, and audits of their sources.

National and provincial seats come from the first table of each seat page;
local seats from the wide local seat sheets, one column per district
number. Both become (tier, district, seats) rows in one union, with no
shuffle: the local sheet is unpivoted row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow import constants as C
from quotaflow.functions.text import replace_first, to_integer, trim_spaces
from quotaflow.operators.reshape import drop_footer, stack, unpivot_present
from quotaflow.sources.html_tables import table_columns
from quotaflow.sources.landing import Landing
from quotaflow.sources.workbooks import workbook_rows

SEAT_COLUMNS = [C.SEAT_COLUMN_TEMPLATE.format(n) for n in C.LOCAL_DISTRICTS]
SHEET_COLUMNS = [C.PROVINCE_COLUMN, C.AREA_CODE_COLUMN, C.AREA_NAME_COLUMN, *SEAT_COLUMNS, C.AREA_TOTAL_COLUMN]


def page_tier(url: Column) -> Column:
    """Tier of a seat page from the end of its URL path; null for others."""
    path = F.try_parse_url(url, F.lit("PATH"))
    expr = None
    for suffix, tier in sorted(C.SEAT_PAGE_SUFFIXES.items(), key=lambda item: -len(item[0])):
        test = path.endswith(suffix)
        expr = F.when(test, F.lit(tier)) if expr is None else expr.when(test, F.lit(tier))
    return expr


def seat_page_rows(seat_pages: DataFrame, seat_tiers_only: bool = False) -> DataFrame:
    """Rows of the first table of each page with the district and seat
    columns: page_id, url, tier, has_table, has_columns, row_number,
    district, seats_text. A page without such a table gives one row with a
    null row_number. With ``seat_tiers_only`` pages of no known tier are
    skipped before any HTML is parsed."""
    pages = seat_pages.select("page_id", "url", "html", page_tier(F.col("url")).alias("tier"))
    if seat_tiers_only:
        pages = pages.where(F.col("tier").isNotNull())
    return table_columns(pages, [C.PAGE_DISTRICT_COLUMN, C.PAGE_SEATS_COLUMN], ["district", "seats_text"],
                         keep=["url", "tier"])


def page_seats(page_rows: DataFrame) -> DataFrame:
    """National and provincial seats: rows with a seat count."""
    kept = page_rows.where(F.col("tier").isNotNull() & F.col("has_columns") & F.col("row_number").isNotNull()
                           & F.col("seats_text").isNotNull())
    what = F.concat(F.lit("seat page "), F.col("page_id").cast("string"), F.lit(" row "),
                    F.col("row_number").cast("string"))
    return kept.select("tier", "district", to_integer("seats_text", "int", what).alias("seats"))


def seat_sheet_rows(seat_workbooks: DataFrame) -> DataFrame:
    """Data rows of every local seat sheet with its named columns as text."""
    return workbook_rows(seat_workbooks, SHEET_COLUMNS)


def _col(name: str) -> Column:
    return F.col(f"`{name}`")


def area_rows(sheet_rows: DataFrame) -> DataFrame:
    """Sheet rows that describe an area: footers and rows without a
    province are dropped."""
    return drop_footer(sheet_rows, C.PROVINCE_COLUMN, C.SEAT_SHEET_FOOTER)


def local_seat_cells(sheet_rows: DataFrame) -> DataFrame:
    """Long local seats: path, row_number, area_code, area_name (trimmed,
    marker kept), district_number, seats; blank cells give no row."""
    areas = area_rows(sheet_rows)
    what = F.concat(F.lit("seat sheet "), F.col("path"), F.lit(" row "), F.col("row_number").cast("string"))
    long = unpivot_present(
        areas.select("path", "row_number", _col(C.AREA_CODE_COLUMN).alias("area_code_text"),
                     trim_spaces(_col(C.AREA_NAME_COLUMN)).alias("area_name"), *[_col(c) for c in SEAT_COLUMNS]),
        ["path", "row_number", "area_code_text", "area_name"],
        {column: n for column, n in zip(SEAT_COLUMNS, C.LOCAL_DISTRICTS)},
        "district_number", "seats_text")
    return long.select("path", "row_number",
                       to_integer("area_code_text", "int", what).alias("area_code"),
                       "area_name",
                       F.col("district_number").cast("int").alias("district_number"),
                       to_integer("seats_text", "int", what).alias("seats"))


def local_seats(sheet_rows: DataFrame) -> DataFrame:
    """Local seats keyed by area name without its marker plus district number."""
    cells = local_seat_cells(sheet_rows)
    base = replace_first(F.col("area_name"), C.SEAT_AREA_MARKER)
    return cells.select(F.lit(C.TIER_LOCAL).alias("tier"),
                        F.concat(base, F.lit(" "), F.col("district_number").cast("string")).alias("district"),
                        "seats")


def seat_allocations_from(seat_pages: DataFrame, seat_workbooks: DataFrame) -> DataFrame:
    """Seats of every district of all three tiers; repeated rows are kept."""
    return stack(page_seats(seat_page_rows(seat_pages, seat_tiers_only=True)),
                 local_seats(seat_sheet_rows(seat_workbooks)))


def seat_allocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seats per district for all three tiers."""
    landing = Landing(spark, data_dir)
    return seat_allocations_from(landing.seat_pages, landing.seat_workbooks)


def local_seat_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide local seat sheets turned long, one row per area and district."""
    return local_seat_cells(seat_sheet_rows(Landing(spark, data_dir).seat_workbooks))


def seats_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area row: its districts, their seat sum and whether the sheet's
    own total agrees."""
    areas = area_rows(seat_sheet_rows(Landing(spark, data_dir).seat_workbooks))
    what = F.concat(F.lit("seat sheet "), F.col("path"), F.lit(" row "), F.col("row_number").cast("string"))
    seats = [to_integer(_col(c), "int", what) for c in SEAT_COLUMNS]
    present = F.array(*seats)
    listed = to_integer(_col(C.AREA_TOTAL_COLUMN), "int", what)
    out = areas.select(
        "path", "row_number",
        to_integer(_col(C.AREA_CODE_COLUMN), "int", what).alias("area_code"),
        trim_spaces(_col(C.AREA_NAME_COLUMN)).alias("area_name"),
        F.size(F.filter(present, lambda s: s.isNotNull())).cast("int").alias("districts"),
        F.aggregate(present, F.lit(0).cast("bigint"),
                    lambda acc, s: acc + F.coalesce(s, F.lit(0)).cast("bigint")).alias("seats"),
        listed.alias("listed_total"))
    return out.withColumn("agrees", F.col("listed_total").cast("bigint") == F.col("seats"))


def seat_sheet_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of the local seat sheets, one row per data row and defect."""
    rows = seat_sheet_rows(Landing(spark, data_dir).seat_workbooks)
    province = _col(C.PROVINCE_COLUMN)
    area = _col(C.AREA_NAME_COLUMN)
    numbers = [_col(c).try_cast("double") for c in SEAT_COLUMNS]
    total = _col(C.AREA_TOTAL_COLUMN).try_cast("double")
    district_sum = F.aggregate(F.array(*numbers), F.lit(0.0), lambda acc, s: acc + F.coalesce(s, F.lit(0.0)))
    defects = F.filter(F.array(
        F.when(province.rlike(C.SEAT_SHEET_FOOTER), F.lit("footer")),
        F.when(province.isNull(), F.lit("no_province")),
        F.when(F.exists(F.array(*numbers), lambda s: s == 0), F.lit("zero_seats")),
        F.when(area.isNotNull() & (trim_spaces(area) != area), F.lit("padded_name")),
        F.when(total.isNotNull() & (total != district_sum), F.lit("total_mismatch")),
    ), lambda d: d.isNotNull())
    return rows.select("path", "row_number", area.alias("area_name"), F.explode(defects).alias("defect"))


def seat_page_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of seat pages: no table, no seat columns, blank seat cells."""
    rows = seat_page_rows(Landing(spark, data_dir).seat_pages)
    per_page = rows.groupBy("page_id", "url").agg(
        F.bool_or(F.col("has_table")).alias("has_table"),
        F.bool_or(F.col("has_columns")).alias("has_columns"),
        F.count_if(F.col("has_columns") & F.col("row_number").isNotNull() & F.col("seats_text").isNull())
        .alias("blank"))
    defects = F.filter(F.array(
        F.when(~F.col("has_table"), F.struct(F.lit("no_table").alias("defect"), F.lit(1).cast("bigint").alias("rows"))),
        F.when(F.col("has_table") & ~F.col("has_columns"),
               F.struct(F.lit("no_seat_columns").alias("defect"), F.lit(1).cast("bigint").alias("rows"))),
        F.when(F.col("has_columns") & (F.col("blank") > 0),
               F.struct(F.lit("blank_seats").alias("defect"), F.col("blank").cast("bigint").alias("rows"))),
    ), lambda d: d.isNotNull())
    return per_page.select("page_id", "url", F.inline(defects))


def seat_totals_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat rows, distinct districts and total seats per tier."""
    return seat_allocations(spark, data_dir).groupBy("tier").agg(
        F.count(F.lit(1)).alias("seat_rows"),
        F.count_distinct("district").alias("districts"),
        F.sum("seats").cast("bigint").alias("seats"))


def seat_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat keys that occur more than once, with their seat values."""
    seats = seat_allocations(spark, data_dir)
    grouped = seats.groupBy("tier", "district").agg(
        F.count(F.lit(1)).alias("seat_rows"),
        F.array_sort(F.collect_list("seats")).alias("seat_values"))
    return grouped.where(F.col("seat_rows") > 1)


def local_seat_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local seat keys (area name without marker, plus district number) that
    more than one area row produces, with those areas' codes and names.

    Such keys come from a regency and a city that share a base name; every
    list in such a district is repeated once per seat row in the report.
    """
    cells = local_seat_cells(seat_sheet_rows(Landing(spark, data_dir).seat_workbooks))
    base = replace_first(F.col("area_name"), C.SEAT_AREA_MARKER)
    keyed = cells.select(F.concat(base, F.lit(" "), F.col("district_number").cast("string")).alias("district"),
                         "area_code", "area_name", "seats")
    grouped = keyed.groupBy("district").agg(
        F.count(F.lit(1)).alias("seat_rows"),
        F.array_sort(F.collect_set("area_code")).alias("area_codes"),
        F.array_sort(F.collect_set("area_name")).alias("area_names"),
        F.array_sort(F.collect_list("seats")).alias("seat_values"))
    return grouped.where(F.col("seat_rows") > 1)
