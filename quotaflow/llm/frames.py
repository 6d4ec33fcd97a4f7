"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quotaflow.functions._workers import ship_by_value
from quotaflow.session import checkpoint_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the corpus folder, read lazily."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def whole_text(text_col: str) -> Column:
    """A text column in which a missing text is an empty one."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def stored(df: DataFrame) -> DataFrame:
    """The rows written once to the shared checkpoint folder.

    Later steps read the files, so nothing is computed twice and a lost
    executor takes no result with it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """The rows written to a Parquet folder of this run on shared storage and
    read back: like ``stored``, but compressed, and read column by column."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# A group with more than this part of all rows is joined where its rows lie.
LARGE_GROUPS = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns that ``groups``, which is stored, has for their
    ``key``; other rows are left out. ``size`` names the number of a group's rows.

    The largest groups are sent to every task instead of gathering their rows
    in one. There are fewer than ``LARGE_GROUPS`` of them, however many rows.
    """
    limit = (groups.agg(F.sum(size)).first()[0] or 0) // LARGE_GROUPS
    large = F.broadcast(groups.where(F.col(size) > limit))
    others = rows.join(large.select(key), key, "left_anti").join(groups.where(F.col(size) <= limit), key)
    return rows.join(large, key).unionByName(others)


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder of its own for this run, on shared storage."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def schema_of(df: DataFrame, column: str, fields: str, name: str | None = None) -> T.StructType:
    """The type of ``column`` followed by the columns that ``fields`` declares."""
    first = T.StructField(name or column, df.schema[column].dataType, True)
    return T.StructType([first, *T.StructType.fromDDL(fields).fields])


def map_batches(df: DataFrame, schema: T.StructType,
                function: Callable[[], Callable[[pa.RecordBatch], list]]) -> DataFrame:
    """Apply a function to the Arrow batches of each partition.

    ``function`` is called once for each task and returns what handles a
    batch; that returns one list or array for each column of ``schema``.
    """
    target = to_arrow_schema(schema)

    def run(batches):
        handle = function()
        for batch in batches:
            if batch.num_rows:
                columns = handle(batch)
                yield pa.RecordBatch.from_arrays(
                    [c if isinstance(c, pa.Array) else pa.array(c, type=f.type)
                     for c, f in zip(columns, target, strict=True)], schema=target)

    return df.mapInArrow(run, schema)


ship_by_value(__name__)
