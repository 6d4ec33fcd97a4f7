"""How quality filters interact, in every order in which they can run.

A document's failures form a mask with one bit for each filter. Documents are
counted by part (language) and mask, and each part's counts become a decision
diagram: a level asks whether a document fails one filter, and every node
carries the counts of the documents below it. Exchanging two neighbouring
levels gives the diagram of another order, so all orders are reached one swap
at a time. Along an order's all-pass path, each step keeps what the passing
branch holds and removes what the failing branch holds.

Only masks are shuffled with the documents' ids; texts are read once where
they lie, and a part has at most 32 counts, however many documents it has.

Defined results: a missing text is an empty one; a missing language is the
part with the empty name; of rows with equal texts, those with the smallest id
pass the test for copies, and so do rows without an id; a document has a label
if any of its label rows has it; without documents there are no parts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions._workers import ship_by_value
from quotaflow.llm.frames import table, whole_text, written

WHITE_SPACE = r"[\x20\x09-\x0D]+"
FEWEST_WORDS = 100
DISTINCT_PERCENT = 80
CAPITALS_PERCENT = 10
MARKUP = r"[#$%&*|]"
COPY = "E"

MEASURES = ("documents", "good", "toxic")
AUDIT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def text_failures(text: str, words: str) -> dict[str, Column]:
    """What makes a text fail, by filter; ``words`` names its words' column."""
    n_words = F.size(words)
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    return {"A": n_words < FEWEST_WORDS,
            "B": 100 * F.size(F.array_distinct(words)) < DISTINCT_PERCENT * n_words,
            "C": 100 * capitals.cast("long") > CAPITALS_PERCENT * F.char_length(text).cast("long"),
            "D": F.col(text).rlike(MARKUP)}


def failure_masks(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``part`` and ``mask`` of every document."""
    texts = documents.select(F.col("doc_id"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
                             whole_text("text").alias("text"))
    texts = texts.withColumn("words", F.array_remove(F.split("text", WHITE_SPACE), ""))
    failures = text_failures("text", "words")
    bits = [failed.cast("int") * (1 << i) for i, failed in enumerate(failures.values())]
    rows = written(texts.select("doc_id", "part", reduce(add, bits).alias("mask"),
                                F.unhex(F.sha2("text", 256)).alias("digest")), "failure-masks")
    # Copies are found by their digest and id, so a text that a third of all
    # documents share is spread over all tasks.
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(first, ["doc_id", "digest"], "left").select(
        "doc_id", "part", (F.col("mask") + copy.cast("int") * (1 << len(bits))).alias("mask"))


def mask_counts(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones of each part and mask."""
    known = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return masks.join(known, "doc_id", "left").groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("documents"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")])


class Diagram:
    """Count-weighted decision diagrams; equal nodes exist once.

    A node is (counts, node where the filter is passed, node where it fails);
    below the last level are leaves, which have counts only.
    """

    def __init__(self):
        self.nodes: dict[tuple, tuple] = {}

    def leaf(self, counts: tuple[int, ...]) -> tuple:
        return self.nodes.setdefault(counts, (counts,))

    def node(self, passed: tuple, failed: tuple) -> tuple:
        key = id(passed), id(failed)
        if key not in self.nodes:
            self.nodes[key] = tuple(map(add, passed[0], failed[0])), passed, failed
        return self.nodes[key]

    def of_masks(self, counts: dict[int, tuple[int, ...]], filters: int, level: int = 0, mask: int = 0) -> tuple:
        """The diagram that asks for the mask's bits from the first to the last."""
        if level == filters:
            return self.leaf(counts.get(mask, (0,) * len(MEASURES)))
        return self.node(self.of_masks(counts, filters, level + 1, mask),
                         self.of_masks(counts, filters, level + 1, mask | 1 << level))

    def swapped(self, root: tuple, level: int) -> tuple:
        """The diagram with ``level`` and the one below it exchanged."""
        _, passed, failed = root
        if level:
            return self.node(self.swapped(passed, level - 1), self.swapped(failed, level - 1))
        return self.node(self.node(passed[1], failed[1]), self.node(passed[2], failed[2]))


def neighbour_swaps(size: int) -> Iterator[int]:
    """Places i whose exchanges with i + 1, one after another, lead through
    all orders of ``size`` things: the last one sweeps to the front and back
    between the swaps of the others."""
    if size < 2:
        return
    yield from reversed(range(size - 1))
    for turn, place in enumerate(neighbour_swaps(size - 1)):
        if turn % 2:
            yield place
            yield from reversed(range(size - 1))
        else:
            yield place + 1
            yield from range(size - 1)


def all_pass_path(root: tuple) -> list[tuple[tuple[int, ...], tuple[int, ...]]]:
    """(counts kept, counts removed) at each step."""
    steps = []
    while len(root) > 1:
        _, passed, failed = root
        steps.append((passed[0], failed[0]))
        root = passed
    return steps


def audit_orders(counts: dict[int, tuple[int, ...]], filters: str) -> list[tuple]:
    """(filter_order, step, kept, removed, redundant, unique_fails, good_lost,
    toxic_lost, shapley) for every order and step."""
    diagram = Diagram()
    root, order = diagram.of_masks(counts, len(filters)), list(filters)
    paths = {"".join(order): all_pass_path(root)}
    for place in neighbour_swaps(len(filters)):
        root = diagram.swapped(root, place)
        order[place:place + 2] = reversed(order[place:place + 2])
        paths["".join(order)] = all_pass_path(root)
    fails, alone, shapley = {}, {}, dict.fromkeys(filters, 0)
    for names, steps in paths.items():
        fails[names[0]] = steps[0][1][0]  # the first filter sees every document
        alone[names[-1]] = steps[-1][1][0]  # the last one sees what all others pass
        for name, (_, removed) in zip(names, steps, strict=True):
            shapley[name] += removed[0]
    return [(names, step, kept[0], removed[0], fails[name] - removed[0], alone[name], *removed[1:], shapley[name])
            for names, steps in paths.items()
            for step, (name, (kept, removed)) in enumerate(zip(names, steps, strict=True), 1)]


def audit(counts: DataFrame, filters: str) -> DataFrame:
    """The effect of every filter at every step of every order, by part."""

    def orders(rows: pd.DataFrame) -> pd.DataFrame:
        by_mask = {int(mask): tuple(map(int, values))
                   for mask, *values in rows[["mask", *MEASURES]].itertuples(index=False)}
        found = pd.DataFrame(audit_orders(by_mask, filters))
        found.insert(0, "part", rows["part"].iloc[0])
        return found.set_axis([field.split()[0] for field in AUDIT.split(", ")], axis=1)

    return counts.groupBy("part").applyInPandas(orders, AUDIT)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five filters over all documents: few words (A), repeated words (B),
    capitals (C), markup characters (D) and copies (E)."""
    masks = failure_masks(table(spark, data_dir, "documents"))
    filters = "".join(text_failures("text", "words")) + COPY
    return audit(mask_counts(masks, table(spark, data_dir, "labels")), filters)


ship_by_value(__name__)
