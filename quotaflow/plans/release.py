"""Outputs made for readers outside the library, and a check before release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow import constants as C
from quotaflow.operators.profiling import column_profile
from quotaflow.outputs import Output
from quotaflow.plans.pipeline import run_pipeline
from quotaflow.plans.responses import clean_candidates, raw_candidates_from
from quotaflow.session import work_dir
from quotaflow.sources.landing import Landing

OUTPUTS = ["seat_allocations", "candidates", "quota_report"]


def list_documents_from(candidates: DataFrame) -> DataFrame:
    """One document per request, its party lists nested in ballot order. A
    document holds what one response held, so its size is bounded."""
    lists = candidates.groupBy("request_id", "tier", "party").agg(
        F.min("district").alias("district"), F.count(F.lit(1)).cast("int").alias("candidates"),
        F.count_if(F.col("gender") == C.FEMALE).cast("int").alias("women"),
        F.array_sort(F.collect_list(F.struct("list_position", "name", "gender"))).alias("members"))
    return lists.groupBy("request_id", "tier").agg(
        F.min("district").alias("district"),
        F.array_sort(F.collect_list(F.struct("party", "candidates", "women", "members"))).alias("lists"))


def district_list_documents(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the documents as JSON to the output folder ``path``, by default
    one below the checkpoint folder, in place of the last ones; read them back."""
    output = Output(spark, path or work_dir(spark, "district_list_documents"))
    run = output.new_run()
    raw = raw_candidates_from(Landing(spark, data_dir).responses)
    documents = list_documents_from(clean_candidates(raw, keep_request=True))
    documents.write.json(f"{run}/documents")
    output.publish(run)
    return spark.read.schema(documents.schema).json(f"{run}/documents")


def output_column_profile(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Column types and contents of the three outputs of a run, taken from
    the written files."""
    folder = out_dir or work_dir(spark, "output_column_profile")
    run_pipeline(spark, data_dir, folder)
    output = Output(spark, folder)
    return column_profile(spark, {name: output.table(name) for name in OUTPUTS})
