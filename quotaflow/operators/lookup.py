"""Left join of a lookup table to rows of which one key may hold any share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks over which the rows of one key can spread.
SLOTS = 1000


def with_lookup(df: DataFrame, lookup: DataFrame, key: str, spread: str) -> DataFrame:
    """Add the columns of ``lookup``, which has one row for each ``key``; they
    are null where it has none.

    The rows of a key are dealt over slots by their ``spread`` column, and its
    lookup row is copied once for each slot in use. A key that occurs once costs
    one copy, and a frequent one never lands whole in one task.
    """
    dealt = df.withColumn("_slot", F.pmod(F.xxhash64(spread), F.lit(SLOTS)))
    copies = dealt.select(key, "_slot").distinct().join(lookup, key)
    return dealt.join(copies, [key, "_slot"], "left").drop("_slot")
