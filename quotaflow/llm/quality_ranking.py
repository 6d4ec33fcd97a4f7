"""Text quality by pairwise ranking.

Documents get scores such that of two documents the better one has the larger
score: a Bradley-Terry model, in which the score is linear in a text's
features and is learned from preference pairs by logistic loss on the
differences of their features. All labelled documents are learned from. They
are dealt into blocks at random, and each good and each bad document of a
block are a pair. The scores are then cut where as many labelled documents lie
below as the labels call bad, and that cut becomes one half.

Features describe how a text is written, not what it is about: which kinds of
characters follow each other, how long its words are and how often words and
lines repeat. They are sums over the whole text.

Defined results: a missing text is an empty one and is scored like any other;
equal texts have equal scores; extra columns are ignored; a document with
several labels is good if one of them says so. Without both good and bad
labels there are no pairs, and every score is the share of good labels, or one
half without labels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions._workers import ship_by_value
from quotaflow.llm.frames import stored, table, whole_text

# Documents of a block, and how many of them are of the rarer kind at least.
BLOCK = 256
PARTNERS = 20
STEPS = 50
SHRINKAGE = 1e-3
# The cut is sought between so many edges, then between two of them, and so on.
EDGES = 4097
CUT_ROUNDS = 3

# Kinds of characters, as bytes; all other bytes below 128 are one more kind,
# and those of other characters another one.
KINDS = (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:", b"!?",
         b"'\"()-", b"#$%&*|+=<>@^_~`/\\[]{}")
N_KINDS = len(KINDS) + 2


class Ranking(NamedTuple):
    """Weights of the features, the features' centre and scale, and the cut.
    Without weights every score is ``cut``."""
    weights: np.ndarray | None
    centre: np.ndarray | None
    scale: np.ndarray | None
    cut: float


def kind_table() -> np.ndarray:
    kinds = np.full(256, len(KINDS), dtype=np.uint8)
    kinds[128:] = len(KINDS) + 1
    for kind, characters in enumerate(KINDS):
        kinds[list(characters)] = kind
    return kinds


def features(text: str, kinds: np.ndarray) -> np.ndarray:
    """How a text is written, as numbers of about the same size."""
    found = kinds[np.frombuffer(text.encode(), dtype=np.uint8)]
    follow = np.bincount(found[:-1].astype(np.int64) * N_KINDS + found[1:], minlength=N_KINDS ** 2)
    words, lines = text.split(), text.splitlines()
    n_words = max(len(words), 1)
    repeated = sum(map(str.__eq__, words, words[1:]))
    return np.concatenate([np.sqrt(follow / max(len(found), 1)), [
        np.log1p(len(words)), len(text) / n_words, repeated / n_words, len(set(words)) / n_words,
        np.log1p(len(set(words))) / np.log1p(n_words), len(set(lines)) / max(len(lines), 1)]]).astype(np.float32)


def folded(blocks: DataFrame, measure: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
           fold: np.ufunc = np.add) -> np.ndarray:
    """What ``measure`` finds in the features, kinds and weights of each block,
    folded over all blocks. Each task folds its own ones first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            for block in range(batch.num_rows):
                features, good, counts = (batch.column(i)[block].values for i in range(3))
                rows = features.flatten().to_numpy().reshape(len(good), -1).astype(np.float64)
                one = measure(rows, good.to_numpy(zero_copy_only=False), counts.to_numpy(zero_copy_only=False))
                found = one if found is None else fold(found, one)
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array([found.astype(np.float64).tobytes()], pa.binary())], ["found"])

    parts = blocks.select("features", "good", "counts").mapInArrow(run, "found binary").collect()
    return fold.reduce([np.frombuffer(part.found) for part in parts])


def pair_loss(rows: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The number of pairs of a block, their loss, and its first and second derivatives."""
    better, worse = rows[good], rows[~good]
    lead = (better @ weights)[:, None] - (worse @ weights)[None, :]
    surprise = 1 / (1 + np.exp(np.clip(lead, -500, 500)))
    slope = worse.T @ surprise.sum(axis=0) - better.T @ surprise.sum(axis=1)
    bend = surprise * (1 - surprise)
    mixed = better.T @ bend @ worse
    curve = (better.T * bend.sum(axis=1)) @ better + (worse.T * bend.sum(axis=0)) @ worse - mixed - mixed.T
    return np.concatenate([[lead.size, np.logaddexp(0, -lead).sum()], slope, curve.ravel()])


def learned_weights(blocks: DataFrame, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """The weights with the least loss over the pairs of all blocks, by Newton's method."""
    size = len(centre)
    weights, step, least = np.zeros(size), np.zeros(size), np.inf
    for _ in range(STEPS):
        tried = weights + step
        pairs, loss, *rest = folded(blocks, lambda rows, good, _: pair_loss((rows - centre) / scale, good, tried))
        loss = loss / pairs + SHRINKAGE / 2 * tried @ tried
        if loss > least + 1e-12:
            step = step / 2
            continue
        weights, least = tried, loss
        slope = np.array(rest[:size]) / pairs + SHRINKAGE * weights
        curve = np.array(rest[size:]).reshape(size, size) / pairs + SHRINKAGE * np.eye(size)
        step = -np.linalg.solve(curve, slope)
        if np.abs(step).max() < 1e-7:
            break
    return weights


def cut_below(blocks: DataFrame, score: Callable[[np.ndarray], np.ndarray], below: int) -> float:
    """A score that ``below`` of the documents don't reach."""

    def ends(rows: np.ndarray, good: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.array([-score(rows).min(), score(rows).max()])

    low, high = folded(blocks, ends, np.maximum) * [-1, 1]
    for _ in range(CUT_ROUNDS):
        edges = np.linspace(low, high, EDGES)
        found = folded(blocks, lambda rows, _, counts: np.searchsorted(np.sort(score(rows)[counts]), edges))
        if (found == below).any():
            return float(edges[found == below].mean())
        place = np.flatnonzero(found < below)[-1]
        low, high = edges[place], edges[min(place + 1, EDGES - 1)]
    return float(low)


def score_of(ranking: Ranking, text_col: str = "text") -> Column:
    """The score of each text, from 0 to 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kinds = kind_table()
        for texts in batches:
            if ranking.weights is None:
                yield pd.Series(np.full(len(texts), ranking.cut))
            else:
                rows = (np.stack([features(text, kinds) for text in texts]) - ranking.centre) / ranking.scale
                yield pd.Series(1 / (1 + np.exp(np.clip(ranking.cut - rows @ ranking.weights, -500, 500))))

    return score(whole_text(text_col))


def dealt(described: DataFrame, id_col: str, n_good: int, n_bad: int) -> DataFrame:
    """Blocks of documents: arrays of their ``features``, of ``good`` and of
    ``counts``. Documents of a rare kind are in several blocks, so that all
    others have partners; they count in the first."""
    n_blocks = (n_good + n_bad) // BLOCK + 1
    copies = min(-(-PARTNERS * n_blocks // min(n_good, n_bad)), n_blocks)
    rare = F.col("good") == F.lit(n_good < n_bad)
    place = F.pmod(F.xxhash64(id_col), F.lit(n_blocks)).alias("place")
    places = described.select("good", "features", place, F.explode(
        F.sequence(F.lit(0), F.when(rare, copies - 1).otherwise(0))).alias("copy"))
    return places.groupBy(F.pmod(F.col("place") + F.col("copy"), F.lit(n_blocks)).alias("block")).agg(
        F.collect_list("features").alias("features"), F.collect_list("good").alias("good"),
        F.collect_list(F.col("copy") == 0).alias("counts"))


def fit(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> Ranking:
    """The ranking learned from all labelled documents. Only sums over them
    reach the driver."""

    @F.pandas_udf("array<float>")
    def described(texts: pd.Series) -> pd.Series:
        kinds = kind_table()
        return pd.Series([features(text, kinds) for text in texts])

    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(id_col).agg(
        F.max(F.col(label_col) == 1).alias("good"))
    n_good, n_bad = documents.select(id_col).join(known, id_col).agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    if not n_good or not n_bad:
        return Ranking(None, None, None, n_good / (n_good + n_bad) if n_good + n_bad else 0.5)
    # Texts stay where they are; their features are joined with the labels.
    rows = documents.select(id_col, described(whole_text(text_col)).alias("features")).join(known, id_col)
    blocks = stored(dealt(rows, id_col, n_good, n_bad))
    sums = folded(blocks, lambda rows, _, counts: np.stack([rows[counts], rows[counts] ** 2]).sum(axis=1).ravel())
    centre, squares = sums.reshape(2, -1) / (n_good + n_bad)
    scale = np.sqrt(np.maximum(squares - centre ** 2, 0)) + 0.01
    weights = learned_weights(blocks, centre, scale)
    return Ranking(weights, centre, scale, cut_below(blocks, lambda rows: (rows - centre) / scale @ weights, n_bad))


def held_out(id_col: str) -> Column:
    """A fixed third of the documents, whose labels aren't learned from."""
    return F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labels."""
    documents = table(spark, data_dir, "documents")
    ranking = fit(documents.where(~held_out("doc_id")), table(spark, data_dir, "labels").where(~held_out("doc_id")))
    scored = documents.select("doc_id", held_out("doc_id").alias("held_out"), score_of(ranking).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


ship_by_value(__name__)
