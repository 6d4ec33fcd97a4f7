"""Representation counts and the women requirement of a list.

The requirement is the smallest whole number of women not below a share of
the list, computed in exact decimal arithmetic: with binary doubles some
shares round the wrong way (0.28 x 25 is 7.000000000000001).
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def share_literal(share: Decimal | float | str) -> Column:
    exact = Decimal(str(share))
    digits = max(1, -exact.as_tuple().exponent)
    return F.lit(exact).cast(f"decimal(10,{digits})")


def required_count(n: Column | str, share: Decimal | float | str) -> Column:
    """ceil(share x n) as a whole double, exactly."""
    col = F.col(n) if isinstance(n, str) else n
    return F.ceil(col.cast("decimal(20,0)") * share_literal(share)).cast("double")


def share_of(n: Column | str, share: Decimal | float | str, scale: int = 2) -> Column:
    """share x n rounded half up to ``scale`` decimals, as a double."""
    col = F.col(n) if isinstance(n, str) else n
    return F.round(col.cast("decimal(20,0)") * share_literal(share), scale).cast("double")


def representation(df: DataFrame, keys: Sequence[str], category: str,
                   labels: dict[str, str]) -> DataFrame:
    """Rows per group and rows per label of ``category``, in one pass.

    ``labels`` maps output column to the category value it counts, e.g.
    ``{"men": "LAKI-LAKI", "women": "PEREMPUAN"}``. Other values count
    only in ``candidates``. Counts are ints.
    """
    aggs = [F.count(F.lit(1)).cast("int").alias("candidates")]
    aggs += [F.count_if(F.col(category) == value).cast("int").alias(name) for name, value in labels.items()]
    return df.groupBy(*keys).agg(*aggs)


def with_requirement(df: DataFrame, total: str, target: str, share: Decimal | float | str,
                     exact: str = "quota_exact", required: str = "quota_required",
                     multiple: str = "quota_multiple") -> DataFrame:
    """Add the exact share, the rounded-up requirement and how many whole
    times ``target`` meets it (0 fails, 1 or more passes)."""
    req = required_count(total, share)
    return df.withColumns({
        exact: share_of(total, share),
        required: req,
        multiple: F.floor(F.try_divide(F.col(target), req)).cast("double"),
    })


def with_capacity(groups: DataFrame, capacity: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join of groups to capacity rows on ``keys``: every matching row
    repeats the group, a group without a match keeps null capacity."""
    return groups.join(capacity, list(keys), "left")
