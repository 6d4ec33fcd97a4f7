"""One record for each district, on which reports can join by code.

Code sheets, seat sheets, seat pages and received lists name districts in ways
of their own. The master table ties a district's code to its province, its
area, its seats and the lists received for it, so that later reports need no
labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow import constants as C
from quotaflow.functions.text import collapse_whitespace
from quotaflow.outputs import replaced
from quotaflow.plans.areas import registered_areas
from quotaflow.plans.catalog import catalog_from_rows, request_id
from quotaflow.plans.responses import raw_candidates_from
from quotaflow.plans.seats import local_seat_cells, seat_allocations_from, seat_sheet_rows
from quotaflow.session import work_dir
from quotaflow.sources.landing import Landing
from quotaflow.sources.workbooks import workbook_rows

COLUMNS = ["district_code", "tier", "request_id", "province", "name", "area_code", "district_number", "seat_rows",
           "seats", "labels", "lists", "candidates"]


def _least_label(column: str) -> Column:
    return F.min(F.nullif(collapse_whitespace(F.col(f"`{column}`")), F.lit("")))


def named_districts(code_workbooks: DataFrame) -> DataFrame:
    """Every catalogued district that can be requested: district_code, tier,
    request_id, province and name."""
    rows = workbook_rows(code_workbooks, [C.CODE_COLUMN, C.TIER_COLUMN, C.PROVINCE_COLUMN, C.NAME_COLUMN]) \
        .withColumnsRenamed({C.CODE_COLUMN: "district_code", C.TIER_COLUMN: "tier"})
    names = rows.groupBy("district_code", "tier").agg(_least_label(C.PROVINCE_COLUMN).alias("province"),
                                                      _least_label(C.NAME_COLUMN).alias("name"))
    catalog = catalog_from_rows(rows).where("endpoint is not null and district_code is not null")
    return catalog.join(names, ["district_code", "tier"]).select(
        "district_code", "tier", request_id("endpoint", "district_code").alias("request_id"), "province", "name")


def _common_seats(seats: DataFrame, keys: list[str]) -> DataFrame:
    """The number of seat rows of each place, and their seats if they agree."""
    return seats.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("seat_rows"),
        F.when(F.min("seats") == F.max("seats"), F.min("seats")).cast("int").alias("seats"))


def master_from(districts: DataFrame, local_districts: DataFrame, local_cells: DataFrame, seats: DataFrame,
                raw_candidates: DataFrame) -> DataFrame:
    """The master table. Local districts find their seats by area and number,
    the others by their name."""
    is_local = F.col("tier") == C.TIER_LOCAL
    places = registered_areas(local_districts).withColumnRenamed("code", "district_code")
    cells = local_cells.select(F.col("area_code").cast("bigint"), "district_number", "seats")
    local = districts.where(is_local).join(places, "district_code", "left").join(
        _common_seats(cells, ["area_code", "district_number"]), ["area_code", "district_number"], "left")
    named = _common_seats(seats.where(~is_local).withColumnRenamed("district", "name"), ["tier", "name"])
    others = districts.where(~is_local).join(named, ["tier", "name"], "left")
    received = raw_candidates.groupBy("request_id").agg(
        F.array_sort(F.collect_set("district")).alias("labels"), F.count_distinct(F.upper("party")).alias("lists"),
        F.count(F.lit(1)).alias("candidates"))
    none = {"seat_rows": F.lit(0), "labels": F.array().cast("array<string>"), "lists": F.lit(0), "candidates": F.lit(0)}
    joined = local.unionByName(others, allowMissingColumns=True).join(received, "request_id", "left")
    return joined.withColumns({name: F.coalesce(name, value) for name, value in none.items()}).select(COLUMNS)


def district_master(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the master table to the output folder ``path``, by default one
    below the checkpoint folder, in place of the last one; read it back."""
    landing = Landing(spark, data_dir)
    master = master_from(named_districts(landing.code_workbooks), landing.local_districts,
                         local_seat_cells(seat_sheet_rows(landing.seat_workbooks)),
                         seat_allocations_from(landing.seat_pages, landing.seat_workbooks),
                         raw_candidates_from(landing.responses))
    return replaced(master, path or work_dir(spark, "district_master"), "district_master")
