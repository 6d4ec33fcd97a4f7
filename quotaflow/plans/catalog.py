"""District catalog and request ids, from the district code workbooks.

Every code workbook lists districts with their tier. The catalog keeps
each distinct (code, tier) with the endpoint slug of the tier; the request
table turns each catalogued district of a known tier into the relative URL
of its candidate list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow import constants as C
from quotaflow.operators.reshape import case_map
from quotaflow.sources.landing import Landing
from quotaflow.sources.workbooks import workbook_rows


def code_sheet_rows(code_workbooks: DataFrame) -> DataFrame:
    """Data rows of every code sheet: path, row_number, district_code,
    tier and province, as text (cells unchanged, blanks null)."""
    rows = workbook_rows(code_workbooks, [C.CODE_COLUMN, C.TIER_COLUMN, C.PROVINCE_COLUMN])
    return rows.select("path", "row_number",
                       F.col(f"`{C.CODE_COLUMN}`").alias("district_code"),
                       F.col(f"`{C.TIER_COLUMN}`").alias("tier"),
                       F.col(f"`{C.PROVINCE_COLUMN}`").alias("province"))


def catalog_from_rows(rows: DataFrame) -> DataFrame:
    """Distinct (district_code, tier) with the endpoint of the tier; an
    unknown tier gets a null endpoint."""
    return (rows.select("district_code", "tier")
            .distinct()
            .select("district_code", "tier", case_map(F.col("tier"), C.TIER_ENDPOINTS).alias("endpoint")))


def request_id(endpoint: str, code: str) -> F.Column:
    """``<prefix>/<endpoint>?kode_dapil=<code>``; a null code reads as empty."""
    prefix = case_map(F.col(endpoint), C.ENDPOINT_PREFIXES)
    return F.concat_ws("", prefix, F.lit("/"), F.col(endpoint), F.lit(C.CODE_PARAMETER), F.col(code))


def requests_from_catalog(catalog: DataFrame) -> DataFrame:
    """One request id per catalogued district whose tier has an endpoint."""
    return (catalog.where(F.col("endpoint").isNotNull())
            .select(request_id("endpoint", "district_code").alias("request_id"))
            .distinct())


def code_defects_from_rows(rows: DataFrame) -> DataFrame:
    """Defects of code sheet rows: blank codes, tiers without an endpoint
    and (code, tier) pairs listed on more than one row of all files.

    Repeats are counted per pair with a map-side combined aggregate and
    joined back on null-safe keys (a null code is a value of its own); the
    counts hold one row per distinct pair, so the rows are not shuffled
    when the join can broadcast them.
    """
    pairs = rows.groupBy("district_code", "tier").agg(F.count(F.lit(1)).alias("_copies")) \
        .withColumnsRenamed({"district_code": "_code", "tier": "_tier"})
    counted = rows.join(pairs, F.col("district_code").eqNullSafe(F.col("_code"))
                        & F.col("tier").eqNullSafe(F.col("_tier")), "left")
    defects = F.filter(F.array(
        F.when(F.col("district_code").isNull(), F.lit("blank_code")),
        F.when(F.col("tier").isNull() | ~F.col("tier").isin(*C.TIERS), F.lit("unknown_tier")),
        F.when(F.col("_copies") > 1, F.lit("repeated")),
    ), lambda d: d.isNotNull())
    return counted.select("path", "row_number", "district_code", "tier", F.explode(defects).alias("defect"))


def district_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct districts of all code workbooks with the endpoint of their tier."""
    return catalog_from_rows(code_sheet_rows(Landing(spark, data_dir).code_workbooks))


def district_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative request URL of every catalogued district of a known tier."""
    return requests_from_catalog(district_catalog(spark, data_dir))


def district_code_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation of the code sheets, one row per data row and defect."""
    return code_defects_from_rows(code_sheet_rows(Landing(spark, data_dir).code_workbooks))
