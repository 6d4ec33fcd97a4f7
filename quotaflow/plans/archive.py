"""Archive of recorded responses that stores each distinct body once.

Most re-crawls bring back an unchanged list, so bodies repeat. The archive has
two tables: ``bodies`` holds each distinct body under the id of the first
response that brought it, and ``index`` holds every other column of all
responses, with the id of their body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.operators.lookup import with_lookup
from quotaflow.outputs import Output
from quotaflow.session import checkpoint_dir, work_dir
from quotaflow.sources.landing import Landing


def body_digest() -> Column:
    """Tells bodies apart to the byte; null for a response without one."""
    return F.sha2("body", 256)


def distinct_bodies(responses: DataFrame) -> DataFrame:
    """Each distinct body once: body_id, digest, body. Tasks drop their own
    repeated bodies before any are moved."""
    return responses.where("body is not null").groupBy(body_digest().alias("digest")).agg(
        F.min("response_id").alias("body_id"), F.any_value("body").alias("body")).select("body_id", "digest", "body")


def described(responses: DataFrame) -> DataFrame:
    """Every distinct response with the digest of its body in the body's place."""
    return responses.withColumn("digest", body_digest()).drop("body").distinct()


def restored(index: DataFrame, bodies: DataFrame) -> DataFrame:
    """The responses of an archive, with the columns that ``bodies`` has besides
    its body_id."""
    return with_lookup(index, bodies, "body_id", "response_id").drop("body_id")


def mismatches(wanted: DataFrame, found: DataFrame) -> DataFrame:
    """Rows that ``wanted`` and ``found`` don't hold equally often, with the
    number of each."""
    sides = wanted.withColumn("_side", F.lit(1)).unionByName(found.withColumn("_side", F.lit(0)))
    return sides.groupBy(*wanted.columns).agg(
        F.sum("_side").alias("wanted"), F.sum(1 - F.col("_side")).alias("found")).where("wanted != found")


def write_archive(responses: DataFrame, output: Output) -> DataFrame:
    """Write an archive, compare what it gives back with ``responses``, and only
    then show it to readers. Returns its index."""
    spark = responses.sparkSession
    checkpoint_dir(spark)
    run = output.new_run()
    distinct_bodies(responses).write.parquet(f"{run}/bodies")
    bodies = spark.read.parquet(f"{run}/bodies")
    rows = described(responses).checkpoint()
    with_lookup(rows, bodies.select("digest", "body_id"), "digest", "response_id").drop("digest") \
        .write.parquet(f"{run}/index")
    index = spark.read.parquet(f"{run}/index")
    lost = mismatches(rows, restored(index, bodies.select("body_id", body_digest().alias("digest")))).take(1)
    if lost:
        raise ValueError(f"the archive in {run} doesn't restore response {lost[0].response_id}")
    output.publish(run)
    return index


def archived_responses(output: Output) -> DataFrame:
    """Every response of the newest archive, as it was recorded."""
    return restored(output.table("index"), output.table("bodies").drop("digest"))


def response_archive(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Archive all recorded responses in the output folder ``path``, by default
    one below the checkpoint folder; which body each response has."""
    output = Output(spark, path or work_dir(spark, "response_archive"))
    return write_archive(Landing(spark, data_dir).responses, output).select("response_id", "request_id", "body_id")
