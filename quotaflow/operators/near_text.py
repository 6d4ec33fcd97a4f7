"""Pairs of texts that differ in few characters, found without comparing all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segment_start(part: Column) -> Column:
    """Where a text of ``length`` characters is cut if it is cut into
    ``edits`` + 1 segments of even size."""
    return F.floor(part * F.col("length") / (F.col("edits") + 1)).cast("int")


def near_texts(texts: DataFrame, group: str, text: str, tolerance: int = 8) -> DataFrame:
    """Pairs of different texts of one ``group`` for which the least number of
    inserted, deleted or replaced characters is at most the longer one's length
    over ``tolerance``: group, text, other, edits. Each pair comes once, the
    shorter text first. ``texts`` must be distinct and not empty, and ``tolerance``
    at least 3.

    k edits leave at least one of k + 1 segments of the shorter text as it is. One
    of those has at most as many edits before it as segments, and likewise
    behind it, so the longer text holds it near its old place. Texts meet only
    where such a segment is equal; then their distance is measured.
    """
    sized = texts.select(F.col(group).alias("group"), F.col(text).alias("text"), F.char_length(text).alias("size"))
    part, edits = F.col("part"), F.col("edits")
    # The longer text decides on k; these are all values it can have.
    segments = (sized.withColumn("length", F.col("size"))
                .withColumn("edits", F.explode(F.sequence(F.floor(F.col("size") / tolerance).cast("int"),
                                                          F.floor(F.col("size") / (tolerance - 1)).cast("int"))))
                .withColumn("part", F.explode(F.sequence(F.lit(0), edits)))
                .withColumn("start", _segment_start(part))
                .withColumn("segment", F.substring("text", F.col("start") + 1, _segment_start(part + 1) - F.col("start"))))

    longer = (sized.withColumnRenamed("text", "other").withColumn("edits", F.floor(F.col("size") / tolerance).cast("int"))
              .withColumn("length", F.explode(F.sequence(F.col("size") - edits, F.col("size"))))
              .withColumn("part", F.explode(F.sequence(F.lit(0), edits)))
              .withColumns({"start": _segment_start(part), "width": _segment_start(part + 1) - _segment_start(part)}))
    moved = F.col("start") + F.col("size") - F.col("length")
    first = F.greatest(F.lit(0), F.col("start") - part, moved - (edits - part))
    last = F.least(F.col("size") - F.col("width"), F.col("start") + part, moved + (edits - part))
    places = (longer.withColumn("place", F.explode(F.when(first <= last, F.sequence(first, last))))
              .withColumn("segment", F.substring("other", F.col("place") + 1, F.col("width"))))

    keys = ["group", "length", "edits", "part", "segment"]
    met = segments.select(*keys, "text").join(places.select(*keys, "other", "size"), keys).where(
        (F.col("length") < F.col("size")) | (F.col("text") < F.col("other")))
    measured = met.select("group", "text", "other", "edits").distinct().withColumn(
        "distance", F.levenshtein("text", "other"))
    return measured.where("distance <= edits").select(
        F.col("group").alias(group), F.col("text").alias(text), "other", F.col("distance").alias("edits"))
