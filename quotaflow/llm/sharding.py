"""Two-pass external shuffle of a corpus into shards.

The first pass scatters the records, by seeded hashes, over buckets that fit
in a task's memory. The second pass permutes each bucket with a Fisher-Yates
shuffle and writes it to its shard. A record's shard depends on its id and
the number of shards alone: each shard draws a hash for the id and the
largest draw wins, so one more shard takes records only into itself.

Defined results: a missing text has no bytes; an empty table gives empty
shards; a missing id is hashed like any other value; extra columns travel
with their record; names that this module adds replace equal names.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quotaflow.llm.frames import new_folder, table, whole_text

BUCKET_BYTES = 8 << 20
SHARDS = 8
SEED = 20240607


def record_size(text_col: str) -> Column:
    """UTF-8 bytes of a text and one for its end."""
    return F.octet_length(whole_text(text_col)).cast("long") + 1


def _draw(id_col: str, shard: int, seed: int) -> Column:
    return F.struct(F.xxhash64(F.lit(seed), F.lit(shard), F.col(id_col)), F.lit(shard).alias("shard"))


def shard_of(id_col: str, shards: int, seed: int = SEED) -> Column:
    """The shard whose draw for the id is the largest."""
    return F.array_max(F.array(*[_draw(id_col, s, seed) for s in range(shards)]))["shard"]


def write_shards(records: DataFrame, path: str, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text",
                 seed: int = SEED, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write the records to ``path``, one folder for each shard, in random
    order. ``bucket`` and ``place`` give a record's position in its shard."""
    total = records.agg(F.sum(record_size(text_col))).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    kept = [c for c in records.columns if c not in ("shard", "bucket", "place")]
    scattered = (
        records.select(shard_of(id_col, shards, seed).alias("shard"),
                       F.pmod(F.xxhash64(F.lit(seed + 1), F.col(id_col)), F.lit(buckets)).cast("int").alias("bucket"),
                       F.struct(*[F.col(c) for c in kept]).alias("record"))
        .repartition(shards * buckets, "shard", "bucket")
        # The same order before the permutation makes a repeated task write the same file.
        .sortWithinPartitions("shard", "bucket", f"record.{id_col}"))
    shuffled = (scattered.groupBy("shard", "bucket")
                .agg(F.shuffle(F.collect_list("record"), F.lit(seed)).alias("records"))
                .select("shard", "bucket", F.posexplode("records").alias("place", "record")))
    shuffled.select("shard", "bucket", "place", "record.*").write.partitionBy("shard").parquet(path)


def shard_positions(written: DataFrame) -> DataFrame:
    """The written records with ``slot``, their place in the whole shard."""
    sizes = written.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("rows"))
    before = W.partitionBy("shard").orderBy("bucket").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    return (written.join(starts, ["shard", "bucket"])
            .withColumn("slot", F.col("first") + F.col("place")).drop("first"))


def shard_documents(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Write ``documents`` to shards and return where each one came to lie,
    and where it would lie with one more shard."""
    path = new_folder(spark, "shards")
    write_shards(table(spark, data_dir, "documents").select("doc_id", "text"), path, shards)
    text = F.encode(whole_text("text"), "UTF-8")
    written = spark.read.parquet(path).select("doc_id", record_size("text").alias("size"),
                                              F.crc32(text).alias("text_crc32"), "shard", "bucket", "place")
    return shard_positions(written).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        shard_of("doc_id", shards + 1).alias("grown_shard"))
