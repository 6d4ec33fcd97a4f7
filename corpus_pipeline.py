"""Preparation of ``documents`` for training, from raw texts to sequences.

Each stage reads what the one before it wrote and passes on the columns of
``documents``; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.llm import digest_index, language, near_duplicates, packing, secrets
from quotaflow.llm.frames import new_folder, table, tokenizer_file

# Below this mean probability no language stands out.
LOWEST_SCORE = 0.3


def without_dropped(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows whose id was kept. Only the ids that go are joined; an id that
    several rows share goes when none of its rows was kept."""
    dropped = (decisions.groupBy("doc_id").agg(F.max("kept").alias("kept")).where(~F.col("kept"))
               .select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages; texts without letters go.
    Where no document has a label, every text with letters stays."""
    network = language.fit(docs)
    if network is None:
        return docs.where(language.has_letters())
    found = language.language_of(network)
    return docs.where((found["lang"] != language.UNDETERMINED) & (found["score"] >= LOWEST_SCORE))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    index = digest_index.DigestIndex(spark, new_folder(spark, "digest-index"))
    return without_dropped(docs, digest_index.deduplicate(docs, index))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_dropped(docs, near_duplicates.near_duplicates(docs))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document, with secrets taken out of its text."""
    redacted = secrets.redact_secrets(docs, tokenizer_file(secrets.VOCABULARY))
    return redacted.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences that hold every document."""
    return packing.pack_documents(docs, tokenizer_file(packing.VOCABULARY))


STAGES = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents`` and return the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    folder = new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
