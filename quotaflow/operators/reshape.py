"""Reshaping: unpivot of present values, footer removal, stacking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_present(df: DataFrame, ids: Sequence[str], values: Sequence[str] | dict,
                    name: str, value: str) -> DataFrame:
    """Turn ``values`` columns into (``name``, ``value``) rows, dropping
    nulls and keeping zeros. ``values`` may map column names to the label
    written into ``name``; labels must share one type."""
    mapping = values if isinstance(values, dict) else {c: c for c in values}
    entries = F.array(*[F.struct(F.lit(label).alias(name), F.col(column).alias(value))
                        for column, label in mapping.items()])
    exploded = df.select(*ids, F.inline(entries))
    return exploded.where(F.col(value).isNotNull())


def drop_footer(df: DataFrame, column: str, pattern: str) -> DataFrame:
    """Drop rows whose ``column`` matches the Java regex ``pattern``, and
    rows where it is null."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).rlike(pattern))


def stack(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; duplicates are kept."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def case_map(column: Column, mapping: dict) -> Column:
    """Map exact values to labels; anything else gives null."""
    expr = None
    for key, label in mapping.items():
        expr = F.when(column == key, F.lit(label)) if expr is None else expr.when(column == key, F.lit(label))
    return expr
