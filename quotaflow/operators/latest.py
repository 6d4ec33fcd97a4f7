"""Latest row per key, chosen without shuffling wide rows.

The winner of each key is found by an aggregate over the key and the
ordering columns only, which Spark pre-aggregates on the map side, so a key
holding a large share of the rows costs one partial result per task rather
than one task holding all of them. The wide rows of the winners are then picked
where they lie if the winners were counted and are few; otherwise only the
columns that are wanted of them are moved. Winners often lie together, such as
the newest rows in the last files, so ``picked`` can deal them out evenly.

When the order is a timestamp followed by a bigint id, both are folded
into one ``decimal(38,0)`` key (microseconds since the epoch times 10^20,
plus the id shifted to be non-negative). ``max`` over a decimal keeps a
fixed-width buffer, so Spark plans a hash aggregate; ``max`` over a struct
would force a sort-based one.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, TimestampType
from pyspark.sql.utils import AnalysisException

from quotaflow.session import checkpoint_dir

_ID_SHIFT = Decimal(2 ** 63)
_SCALE = Decimal(10 ** 20)


def time_id_key(ts: Column, id_column: Column) -> Column:
    """An order-preserving ``decimal(38,0)`` key of (timestamp, bigint id)."""
    micros = F.unix_micros(ts).cast("decimal(38,0)")
    shifted = id_column.cast("decimal(38,0)") + F.lit(_ID_SHIFT).cast("decimal(38,0)")
    return (micros * F.lit(_SCALE).cast("decimal(38,0)") + shifted).cast("decimal(38,0)")


def _key_time(key: Column) -> Column:
    return F.timestamp_micros(F.floor(key / F.lit(_SCALE).cast("decimal(38,0)")).cast("bigint"))


def _key_id(key: Column) -> Column:
    return (F.pmod(key, F.lit(_SCALE).cast("decimal(38,0)")) - F.lit(_ID_SHIFT).cast("decimal(38,0)")).cast("bigint")


def latest_keys(df: DataFrame, key: str | Sequence[str], order: Sequence[str], id_column: str,
                carry: Sequence[str] = ()) -> DataFrame:
    """One row per ``key`` with the ``order`` columns and ``id_column`` of
    its greatest row by (``order``..., ``id_column``); ``carry`` columns of
    that row come along (they never decide the order: the id is unique,
    and rows sharing an id are copies)."""
    keys = [key] if isinstance(key, str) else list(key)
    types = {f.name: f.dataType for f in df.schema.fields}
    if (len(order) == 1 and isinstance(types.get(order[0]), TimestampType)
            and isinstance(types.get(id_column), LongType)):
        k = time_id_key(F.col(order[0]), F.col(id_column))
        aggs = [F.max(k).alias("_key")] + [F.max_by(F.col(c), k).alias(c) for c in carry]
        best = df.groupBy(*keys).agg(*aggs)
        return best.select(*keys, _key_time(F.col("_key")).alias(order[0]), _key_id(F.col("_key")).alias(id_column),
                           *carry)
    ranking = list(order) + ([id_column] if id_column not in order else []) + list(carry)
    best = F.max(F.struct(*[F.col(c) for c in ranking])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in ranking])


# Ids that are sent to every task at most; they take about 80 MB there.
BROADCAST_IDS = 1_000_000


def with_place(df: DataFrame) -> tuple[DataFrame, bool]:
    """``df`` with ``place``, a number for each row's place in its files that
    tells copies of a row apart, and whether it has one. Rows that don't come
    from files all have the place 0."""
    try:
        return df.withColumn("place", F.xxhash64("_metadata.file_path", "_metadata.row_index")), True
    except AnalysisException:
        return df.withColumn("place", F.lit(0).cast("bigint")), False


def _stored(ids: DataFrame) -> tuple[DataFrame, bool]:
    """``ids`` stored, and whether they are few enough to be sent to every task."""
    checkpoint_dir(ids.sparkSession)
    ids = ids.checkpoint()
    return ids, ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS


def picked(df: DataFrame, chosen: DataFrame, id_column: str, columns: Sequence[Column | str],
           moved: Sequence[Column | str] | None = None) -> DataFrame:
    """``columns`` of the rows of ``df`` whose id occurs in ``chosen``.

    Where ``chosen`` has a column ``place``, one row is taken for each id: the
    one at that place. Few ids are sent to every task, so that the rows stay
    where they are. For more of them the columns are computed first and only
    they are moved, so wide rows never are.

    ``moved`` may name narrower columns for that. It also asks for rows that are
    dealt out evenly, for callers with much work to do on each of them.
    """
    once = "place" in chosen.columns
    keys = [id_column, "place"] if once else [id_column]
    ids, few = _stored(chosen.select(*keys).distinct())
    rows, placed = with_place(df)
    if few and moved and placed:
        found = rows.join(F.broadcast(ids), keys).select(*moved, "place").repartition("place").drop("place")
    elif few:
        found = rows.join(F.broadcast(ids), keys).select(*columns)
    else:
        narrow = rows.select(*(moved or columns), *keys[1:])
        # The ids are the narrow side: hashing them spares sorting the rows.
        found = narrow.join(ids.hint("shuffle_hash"), keys).select(*narrow.columns[:len(columns)])
    return found if placed or not once else found.dropDuplicates([id_column])


def one_copy_each(df: DataFrame, id_column: str, columns: Sequence[Column | str]) -> DataFrame:
    """``columns`` of ``df``, with one row of those that share an id and are
    copies of each other. Only ids with copies are looked up, as in ``picked``."""
    rows, placed = with_place(df)
    first, few = _stored(rows.groupBy(id_column).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies"))
                         .where("copies > 1").select(id_column, "first"))
    kept = F.col("first").isNull() | (F.col("first") == F.col("place"))
    if few:
        found = rows.join(F.broadcast(first), id_column, "left").where(kept).select(*columns)
    else:
        narrow = rows.select(*columns, "place")
        found = narrow.join(first, id_column, "left").where(kept).select(*narrow.columns[:-1])
    return found if placed else found.dropDuplicates([id_column])
