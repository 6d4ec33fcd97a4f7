"""Near-duplicate documents by SetSketch registers.

Each document's shingles are reduced to registers: the smallest of the
exponentially distributed values that a hash function gives the shingles, on
a logarithmic scale. Registers of two sets are equal about as often as the
sets overlap, so documents that agree in a whole band of registers are
candidates. Links are found in two passes:

1. In each band's groups every document is compared with a few leaders, drawn
   by hash, and linked documents are joined to components.
2. Only groups that still hold several components are looked at again. Tasks
   compare the documents of different components until a link joins them.

Pairs that can't be similar, by the likelihood of their registers, are passed
over; all others are confirmed on the full sets. No group of candidates is
gathered whole: leaders are found by partial sums, and large groups are dealt
over several tasks in blocks.

Defined results: a missing text is an empty one; documents without words are
linked with nothing; documents with equal sets are linked; an empty table
gives no rows; extra columns are ignored.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions._workers import ship_by_value
from quotaflow.llm.components import components
from quotaflow.llm.frames import join_groups, map_batches, stored, table, whole_text, written
from quotaflow.llm.shingles import Shingler, mixed

WORDS = 5
SIMILARITY = 0.8

BANDS = 32
ROWS = 5
REGISTERS = BANDS * ROWS
# Base and rate of the registers' scale: neighbouring values differ by 0.1 %.
BASE = 1.001
RATE = 20.0
LARGEST_REGISTER = (1 << 16) - 1
SHINGLES_AT_ONCE = 1024

LEADERS = 4
ID_SLOTS = 1 << 21  # that are sent to every task at most
BLOCK_SHINGLES = 2_000_000  # of a group's documents that one task compares with as many
# How much less likely than at its best a pair may be at the wanted
# similarity; 12.5 is five standard deviations.
LIKELIHOOD_MARGIN = 12.5


def hash_functions() -> tuple[np.ndarray, np.ndarray]:
    seeds = mixed(np.arange(1, REGISTERS + 1, dtype=np.uint64))
    return (seeds >> np.uint64(32)).astype(np.uint32), seeds.astype(np.uint32) | np.uint32(1)


def registers(shingles: np.ndarray, functions: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The registers of a set. The smallest hash gives the smallest value of
    the exponential distribution, so only that one is transformed."""
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)
    masks, factors = (values[:, None] for values in functions)
    least = np.full(REGISTERS, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(hashes), SHINGLES_AT_ONCE):
        values = hashes[at:at + SHINGLES_AT_ONCE] ^ masks
        values *= factors
        np.minimum(least, values.min(axis=1), out=least)
    smallest = -np.log1p(-(least + 0.5) / 2.0 ** 32) / RATE
    return np.clip(np.floor(1 - np.log(smallest) / np.log(BASE)), 0, LARGEST_REGISTER).astype("<u2")


def sketches(documents: DataFrame, words: int, id_col: str, text_col: str) -> DataFrame:
    """``doc_id``, the size of its set, a digest of it and its registers."""

    def task():
        shingler, functions = Shingler(words), hash_functions()

        def handle(batch):
            sets = [shingler.shingles(text) for text in batch.column(1).to_pylist()]
            return [batch.column(0), [len(s) for s in sets],
                    [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    [registers(s, functions).tobytes() if len(s) else None for s in sets]]

        return handle

    schema = "doc_id long, n_shingles long, set_digest binary, registers binary"
    return map_batches(documents.select(F.col(id_col).cast("long"), whole_text(text_col)), ddl(schema), task)


def ddl(fields: str):
    from pyspark.sql.types import StructType
    return StructType.fromDDL(fields)


def grouped(sets: DataFrame) -> DataFrame:
    """Groups of two or more candidates: ``band``, its ``number``, each
    ``node``, the group's ``size`` and its ``leaders``, which are the first
    nodes in several orders by hash."""
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("registers", i * ROWS * 2 + 1, ROWS * 2)) for i in range(BANDS)])
    rows = sets.select("node", "n_shingles", F.posexplode(bands).alias("number", "band"))
    first = [F.min_by("node", F.xxhash64(F.lit(i), "node")).alias(f"l{i}") for i in range(LEADERS)]
    several = rows.groupBy("band").agg(F.count(F.lit(1)).alias("size"), *first).where("size > 1")
    leaders = F.array_distinct(F.array(*[f"l{i}" for i in range(LEADERS)])).alias("leaders")
    return join_groups(rows, written(several.select("band", "size", leaders), "bands"), "band", "size")


def likely(equal: np.ndarray, above: np.ndarray, below: np.ndarray, size: np.ndarray, other: np.ndarray,
           similarity: float) -> np.ndarray:
    """Whether registers allow a similarity of two sets.

    The numbers of registers that are equal, larger in the first set and
    larger in the second follow from the sets' sizes and their similarity.
    The best similarity above the wanted one is held against the best one.
    """
    share = size / (size + other)
    best_above = best = np.full(len(equal), -np.inf)
    for j in np.linspace(0.02, 0.999, 50):
        first, second = share - (1 - share) * j, (1 - share) - share * j
        with np.errstate(divide="ignore", invalid="ignore"):
            value = above * np.log(first) + below * np.log(second) + equal * np.log(j)
        value = np.where((first > 0) & (second > 0), value, -np.inf)
        best = np.maximum(best, value)
        if j >= similarity - 0.02:
            best_above = np.maximum(best_above, value)
    return (best_above >= best - LIKELIHOOD_MARGIN) | (equal >= 0.9 * REGISTERS)


def compared(one: np.ndarray, other: np.ndarray, size: np.ndarray, other_size: np.ndarray,
             similarity: float) -> np.ndarray:
    """``likely`` for pairs of registers, row by row, and of set sizes."""
    fits = np.minimum(size, other_size) >= similarity * np.maximum(size, other_size)
    equal = (one == other).sum(axis=1)
    fits &= equal >= (similarity - 0.25) * REGISTERS
    at = np.flatnonzero(fits)
    above = (one[at] > other[at]).sum(axis=1)
    fits[at] = likely(equal[at], above, REGISTERS - equal[at] - above, size[at], other_size[at], similarity)
    return fits


def matrix(values: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(values), dtype="<u2").reshape(-1, REGISTERS)


def likely_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose registers allow the similarity."""

    @F.pandas_udf("boolean")
    def allowed(one: pd.Series, other: pd.Series, size: pd.Series, other_size: pd.Series) -> pd.Series:
        return pd.Series(compared(matrix(one), matrix(other), size.to_numpy(), other_size.to_numpy(), similarity))

    first = sets.select(F.col("node").alias("a"), F.col("registers").alias("ra"), F.col("n_shingles").alias("na"))
    second = sets.select(F.col("node").alias("b"), F.col("registers").alias("rb"), F.col("n_shingles").alias("nb"))
    joined = pairs.join(first, "a").join(second, "b").where(
        F.least("na", "nb") >= similarity * F.greatest("na", "nb"))
    return joined.where(allowed("ra", "rb", "na", "nb")).select("a", "b")


def are_similar(one: bytes, other: bytes, similarity: float) -> bool:
    """Whether two full sets have the similarity, in whole numbers."""
    x, y = np.frombuffer(one, dtype="<u8"), np.frombuffer(other, dtype="<u8")
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= round(100 * similarity) * (len(x) + len(y) - common)


def confirmed(pairs: DataFrame, full_sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets have the similarity."""

    @F.pandas_udf("boolean")
    def similar(one: pd.Series, other: pd.Series) -> pd.Series:
        return pd.Series([are_similar(x, y, similarity) for x, y in zip(one, other, strict=True)], dtype=bool)

    first = full_sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa"))
    second = full_sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    return pairs.join(first, "a").join(second, "b").where(similar("sa", "sb")).select("a", "b")


def in_blocks(rows: DataFrame) -> DataFrame:
    """Rows of groups with several components dealt to blocks (i, j), so that
    each node outside the group's main component asks every node of the group
    in one block."""
    weight = F.col("n_shingles")
    several = rows.groupBy("band").agg(
        F.count(F.lit(1)).alias("rows"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.ceil(F.sum(weight) / BLOCK_SHINGLES).cast("int").alias("columns"),
        F.ceil(F.sum(F.when(F.col("outside"), weight)) / BLOCK_SHINGLES).cast("int").alias("lines"))
    several = written(several.where("low < high").drop("low", "high"), "open-groups")
    rows = join_groups(rows, several, "band", "rows").drop("rows")
    line, column = F.pmod(F.xxhash64("node"), "lines").cast("int"), F.pmod(F.xxhash64("node"), "columns").cast("int")
    asked = rows.select("*", F.lit(False).alias("asks"), column.alias("j"),
                        F.explode(F.sequence(F.lit(0), F.col("lines") - 1)).alias("i"))
    asking = rows.where("outside").select("*", F.lit(True).alias("asks"), line.alias("i"),
                                          F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("j"))
    return asked.unionByName(asking).drop("lines", "columns")


def links_across(blocks: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join the components of a group wherever two of their
    nodes are similar. Components that a task has joined aren't compared."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        asks = rows["asks"].to_numpy()
        node, component, size = (rows[c].to_numpy() for c in ("node", "component", "n_shingles"))
        outside, number = rows["outside"].to_numpy(), rows["number"].iloc[0]
        values, shingles = matrix(rows["registers"]), rows["shingles"].to_numpy()
        component, found = component.copy(), []
        for i in np.flatnonzero(asks):
            # Of two nodes outside the main component the smaller one asks.
            other = np.flatnonzero(~asks & (component != component[i]) & (~outside | (node > node[i])))
            one = np.broadcast_to(values[i], (len(other), REGISTERS))
            other = other[compared(one, values[other], np.full(len(other), size[i]), size[other], similarity)]
            same = values[other] == values[i]
            # Pairs that meet in several groups are compared in the first.
            first = same.reshape(-1, BANDS, ROWS).all(axis=2).argmax(axis=1) == number
            other = other[first][np.argsort(-same[first].sum(axis=1), kind="stable")]
            for j in other:
                if component[i] != component[j] and are_similar(shingles[i], shingles[j], similarity):
                    found.append((node[i], node[j]))
                    component[component == component[j]] = component[i]
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return blocks.groupBy("band", "i", "j").applyInPandas(links, "a long, b long")


def near_duplicates(documents: DataFrame, words: int = WORDS, similarity: float = SIMILARITY, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that can
    be reached over links) and ``kept`` (whether that is the document)."""
    documents = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    found = written(sketches(documents, words, "doc_id", "text"), "sketches")
    # Documents with equal sets are one node, named after the smallest id.
    nodes = written(found.where("n_shingles > 0").groupBy("set_digest").agg(
        F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies")), "nodes")
    sets = written(found.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
                   .where("n_shingles > 0").select(F.col("doc_id").alias("node"), "n_shingles", "registers"), "sets")
    groups = written(grouped(sets), "groups")

    stars = groups.select(F.explode("leaders").alias("a"), F.col("node").alias("b")).where("a != b")
    stars = stars.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    stars = stored(likely_pairs(stars, sets, similarity))

    # Full sets of the nodes that can have links at all.
    open_groups = groups.where("size > 2 and not array_contains(leaders, node)")
    wanted = stars.select(F.explode(F.array("a", "b")).alias("doc_id")).union(open_groups.select("node")).distinct()
    full_sets = written(full_shingles(with_some_ids(documents, wanted), words), "full-sets")
    links = stored(confirmed(stars, full_sets, similarity))
    joined = stored(components(links))

    # What was no leader and isn't in one component with its group is left.
    label = joined.select("node", "component")
    rest = (open_groups.select("band", "number", "node", "n_shingles", F.col("leaders")[0].alias("leader"))
            .join(label, "node", "left").withColumn("component", F.coalesce("component", "node")))
    lead = label.select(F.col("node").alias("leader"), F.col("component").alias("main"))
    rest = rest.join(lead, "leader", "left").withColumn("main", F.coalesce("main", "leader"))
    rest = written(rest.select("band", "number", "node", "n_shingles", "component",
                               (F.col("component") != F.col("main")).alias("outside")), "unlinked")
    content = full_sets.join(sets.select("node", "registers"), "node")
    more = links_across(in_blocks(rest).join(content, "node"), similarity)
    labels = components(links.union(more))

    by_set = written(nodes.join(labels, "node", "left").select(
        "set_digest", "copies", F.coalesce("component", "node").alias("component_id")), "components")
    wordless = found.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    linked = join_groups(found.where("n_shingles > 0").select("doc_id", "n_shingles", "set_digest"), by_set,
                         "set_digest", "copies")
    return linked.select(wordless.columns).union(wordless).withColumn("kept", F.col("component_id") == F.col("doc_id"))


def with_some_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents with the ``ids``, and few others, without moving a text:
    the slots into which the ids fall are sent to every task."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS)).alias("slot")
    slots = F.broadcast(ids.select(slot).distinct())
    return documents.withColumn("slot", slot).join(slots, "slot", "left_semi").drop("slot")


def full_shingles(documents: DataFrame, words: int) -> DataFrame:
    """``node`` and its whole set of shingles as 64-bit hashes."""

    def task():
        shingler = Shingler(words)
        return lambda batch: [batch.column(0), [shingler.shingles(t).astype("<u8").tobytes()
                                                for t in batch.column(1).to_pylist()]]

    return map_batches(documents.select("doc_id", whole_text("text")), ddl("node long, shingles binary"), task)


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates in ``documents`` on shingles of four words."""
    return near_duplicates(table(spark, data_dir, "documents"), words=4)


ship_by_value(__name__)
