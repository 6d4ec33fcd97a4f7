"""A whole run: landing tables to the three written outputs, with profiles.

``run_pipeline`` writes the seat table, the candidate table and the quota
report as Parquet. Readers of the output see them in place of earlier ones as
soon as the run is whole. The quota report is built
from the two written tables read back, so the response bodies are decoded
once per run. Row counts are taken with ``observe`` while the tables are
written, without a second pass; the other tables are counted by
aggregates that Spark runs next to each other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quotaflow import constants as C
from quotaflow.operators.profiling import describe, row_counts
from quotaflow.outputs import Output
from quotaflow.plans.catalog import catalog_from_rows, code_sheet_rows, requests_from_catalog
from quotaflow.plans.quota import quota_report_from
from quotaflow.plans.responses import clean_candidates, raw_candidates_from
from quotaflow.plans.seats import seat_allocations_from, seat_page_rows, seat_sheet_rows
from quotaflow.session import work_dir
from quotaflow.sources.html_tables import table_cells
from quotaflow.sources.landing import CODE_WORKBOOKS, RESPONSES, SEAT_PAGES, SEAT_WORKBOOKS, Landing
from quotaflow.sources.workbooks import workbook_cells

DERIVED_TABLES = ["district_catalog", "district_requests", "seat_allocations", "raw_candidates", "candidates",
                  "quota_report"]


@dataclass
class Tables:
    """The derived tables of a run, as lazy DataFrames."""
    district_catalog: DataFrame
    district_requests: DataFrame
    seat_allocations: DataFrame
    raw_candidates: DataFrame
    candidates: DataFrame
    quota_report: DataFrame


def derived_tables(spark: SparkSession, data_dir: str) -> Tables:
    landing = Landing(spark, data_dir)
    catalog = catalog_from_rows(code_sheet_rows(landing.code_workbooks))
    seats = seat_allocations_from(landing.seat_pages, landing.seat_workbooks)
    raw = raw_candidates_from(landing.responses)
    cands = clean_candidates(raw)
    return Tables(catalog, requests_from_catalog(catalog), seats, raw, cands, quota_report_from(cands, seats))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the ten tables of a run, raw sources included."""
    landing = Landing(spark, data_dir)
    pages = seat_page_rows(landing.seat_pages, seat_tiers_only=True).where(F.col("row_number").isNotNull())
    t = derived_tables(spark, data_dir)
    return row_counts({
        "raw_district_codes": code_sheet_rows(landing.code_workbooks),
        "raw_seats_national": pages.where(F.col("tier") == C.TIER_NATIONAL),
        "raw_seats_provincial": pages.where(F.col("tier") == C.TIER_PROVINCIAL),
        "raw_seats_local": seat_sheet_rows(landing.seat_workbooks),
        **{name: getattr(t, name) for name in DERIVED_TABLES},
    })


SCHEMA_TABLES = ["district_catalog", "district_requests", "seat_allocations", "candidates", "quota_report"]


def table_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of the five tables built by projection."""
    t = derived_tables(spark, data_dir)
    return describe(spark, {name: getattr(t, name) for name in SCHEMA_TABLES})


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register the landing and derived tables as temporary views named
    after them, for queries in SQL; returns the view names."""
    landing = Landing(spark, data_dir)
    t = derived_tables(spark, data_dir)
    views = {name: landing.table(name) for name in (CODE_WORKBOOKS, SEAT_WORKBOOKS, SEAT_PAGES, RESPONSES)}
    views.update({name: getattr(t, name) for name in DERIVED_TABLES})
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def run_pipeline(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Build every derived table, write the three outputs to ``out_dir``
    together with the coverage check (distinct district labels received
    against requests made) and the outputs' column types, and return each
    derived table's row count.

    The tables replace those of earlier runs; ``outputs.Output`` reads them."""
    output = Output(spark, out_dir)
    run = output.new_run()
    t = derived_tables(spark, data_dir)
    counts: dict[str, int] = {}

    def write(name: str, df: DataFrame) -> DataFrame:
        seen = Observation(name)
        path = f"{run}/{name}"
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        counts[name] = int(seen.get["rows"])
        return spark.read.parquet(path)

    seats = write("seat_allocations", t.seat_allocations)
    cands = write("candidates", t.candidates)
    counts["raw_candidates"] = counts["candidates"]
    report = write("quota_report", quota_report_from(cands, seats))
    small = row_counts({"district_catalog": t.district_catalog, "district_requests": t.district_requests}) \
        .unionByName(cands.agg(F.count_distinct("district").alias("rows"))
                     .select(F.lit("labels_received").alias("table_name"), "rows"))
    counts.update({row.table_name: int(row.rows) for row in small.collect()})
    labels = counts.pop("labels_received")
    coverage = [(labels, counts["district_requests"], labels - counts["district_requests"])]
    spark.createDataFrame(coverage, "labels_received bigint, requests bigint, difference bigint") \
        .coalesce(1).write.parquet(f"{run}/coverage_check")
    describe(spark, {"seat_allocations": seats, "candidates": cands, "quota_report": report}) \
        .coalesce(1).write.parquet(f"{run}/column_types")
    output.publish(run)
    return counts


def full_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole run; returns (table_name, rows) of the six derived tables."""
    counts = run_pipeline(spark, data_dir, out_dir or work_dir(spark, "full_refresh"))
    rows = [(name, counts[name]) for name in DERIVED_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every workbook's first sheet under its header row, as text."""
    landing = Landing(spark, data_dir)
    code = workbook_cells(landing.code_workbooks).select(F.lit("code_workbooks").alias("source_table"), "*")
    seat = workbook_cells(landing.seat_workbooks).select(F.lit("seat_workbooks").alias("source_table"), "*")
    return code.unionByName(seat).select("source_table", "path", "row_number", "column_name", "value")


def html_table_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of each seat page's first HTML table, by data row and header."""
    return table_cells(Landing(spark, data_dir).seat_pages)
