"""Profiles of tables: row counts, column types, a repeatable preview.

Counts of several tables are one lazy union of single-row aggregates, so
Spark runs them as one job; schemas come from the plans, with no data read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def row_count(name: str, df: DataFrame) -> DataFrame:
    """(table_name, rows) of one table."""
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) of every table, as one DataFrame."""
    parts = [row_count(name, df) for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def schema_rows(tables: dict[str, DataFrame]) -> list[tuple[str, int, str, str]]:
    return [(name, position, field.name, field.dataType.simpleString())
            for name, df in tables.items()
            for position, field in enumerate(df.schema.fields, start=1)]


def describe(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, position, column_name, data_type) of every column."""
    return spark.createDataFrame(schema_rows(tables),
                                 "table_name string, position int, column_name string, data_type string")


def column_profile(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """``describe`` with each column's rows, nulls and distinct values.

    Values are counted one by one before they are counted per column, so a
    frequent value doesn't gather its rows in one task.
    """
    counts = None
    for name, df in tables.items():
        cells = F.posexplode(F.array(*[F.col(f"`{c}`").cast("string") for c in df.columns])).alias("position", "value")
        values = df.select(cells).groupBy("position", "value").agg(F.count(F.lit(1)).alias("rows"))
        part = values.groupBy((F.col("position") + 1).alias("position")).agg(
            F.sum("rows").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(0)).alias("nulls"),
            F.count("value").alias("distinct_values")).withColumn("table_name", F.lit(name))
        counts = part if counts is None else counts.unionByName(part)
    profile = describe(spark, tables).join(counts, ["table_name", "position"], "left")
    return profile.select("table_name", "position", "column_name", "data_type", *[
        F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("rows", "nulls", "distinct_values")])


def preview(df: DataFrame, rows: int = 5) -> DataFrame:
    """The first rows when sorted by all columns, nulls first, so the
    preview is the same on every run."""
    return df.orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in df.columns]).limit(rows)
