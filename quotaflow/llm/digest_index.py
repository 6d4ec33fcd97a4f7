"""Exact deduplication against a persistent index of text digests.

The index is a table of digests, bucketed and sorted by digest. A batch of
documents is reduced to its distinct digests, joined against the index with
a sort-merge anti join, and what the index lacks is appended. Texts count as
equal when they are the same after every run of white space became one space.

Defined results: a missing text is an empty text; empty texts are equal to
each other; an empty table gives no rows; extra columns are ignored; rows
that repeat an id get one result row each.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from quotaflow.llm.frames import join_groups, new_folder, stored, table, whole_text

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text_col: str) -> Column:
    """SHA-256 of the text with each run of white space as one space."""
    return F.unhex(F.sha2(F.regexp_replace(whole_text(text_col), WHITE_SPACE, " "), 256))


class DigestIndex:
    """The digests of every text seen so far, with the document that stays."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        """``buckets`` is fixed when the index is made and defaults to the
        session's shuffle partitions, so that joins need no other layout. The
        number is kept in the index's folder; opening the index again with
        another one changes nothing."""
        self.spark = spark
        self.buckets = self._kept_buckets(f"{path}/layout", buckets)
        self.name = "digest_index_" + hashlib.sha1(path.encode()).hexdigest()[:16]
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{path}/digests'")

    def _kept_buckets(self, path: str, buckets: int | None) -> int:
        try:
            return self.spark.read.schema("buckets int").parquet(path).first().buckets
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        buckets = buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark.range(1).select(F.lit(buckets).alias("buckets")).write.parquet(path)
        return buckets

    def rows(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, digests: DataFrame, id_col: str) -> DataFrame:
        """Append the digests that are new and return, for each digest of the
        batch, ``keep_id`` and ``group_size`` (the rows of this batch)."""
        groups = stored(digests.groupBy("digest").agg(F.min(id_col).alias("first_id"),
                                                      F.count(F.lit(1)).alias("group_size")))
        fresh = groups.join(self.rows().hint("merge"), "digest", "left_anti")
        # One task for each bucket, so that an append adds one file to it.
        (fresh.select("digest", F.col("first_id").alias("keep_id")).repartition(self.buckets, "digest")
         .write.format("parquet").bucketBy(self.buckets, "digest").sortBy("digest").mode("append")
         .saveAsTable(self.name))
        return groups.join(self.rows().hint("merge"), "digest").select("digest", "keep_id", "group_size")


def deduplicate(documents: DataFrame, index: DigestIndex, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Which document of equal texts stays: the one that the index already
    holds, else the one with the smallest id of this batch."""
    digests = stored(documents.select(F.col(id_col).alias("doc_id"), text_digest(text_col).alias("digest")))
    groups = stored(index.add(digests, "doc_id"))
    return join_groups(digests, groups, "digest", "group_size").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in ``documents``, against an index of this run."""
    index = DigestIndex(spark, new_folder(spark, "digest-index"))
    return deduplicate(table(spark, data_dir, "documents"), index)
