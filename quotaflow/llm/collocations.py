"""Collocations: phrases whose words stand together more often than alone.

Texts are read into shards of one language each, where they lie. A shard keeps
the Burrows-Wheeler transform of its word ids, an FM-index. In it every phrase
is an interval of the sorted suffixes; its left extension by a word is the
image of those suffixes that the word precedes, and what follows the word is
known from the inverse mapping. So all phrases of one length are found from
those with a word less in one pass over the index, with their counts and with
the intervals of both shorter phrases.

Phrases grow by one word at a time. Their counts are summed over all shards,
and only phrases that are frequent there go back to the shards that hold them;
nothing longer can be frequent elsewhere. A longer phrase is known by the two
shorter ones it consists of, so words are sent as text only once.

Defined results: a missing text has no words; a missing language is ``und``;
repeated rows count again; extra columns are ignored; without frequent phrases
there are no rows.
"""

from __future__ import annotations

from collections import defaultdict
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from quotaflow.functions._workers import ship_by_value
from quotaflow.llm.frames import table, whole_text, written

UNDETERMINED = "und"
LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
SHARD_WORDS = 2_000_000

# Capitals in lower case, the ends of pieces as line ends, tabs as spaces.
_FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\v\f\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")
END, BLANK = 0, 1  # ids of a piece's end and of what is left between two spaces

SHARD = "shard long, lang string, words long, vocabulary binary, transform binary"


class Vocabulary(defaultdict):
    """Ids of words in the order in which they are met."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = len(self)
        return found


def word_ids(text: str, vocabulary: Vocabulary) -> np.ndarray:
    """The ids of a text's words, with ``END`` after each piece."""
    words = (text.encode().translate(_FOLDED).replace(b"\n", b" \n ") + b" \n").split(b" ")
    ids = np.fromiter(map(vocabulary.__getitem__, words), dtype=np.int32, count=len(words))
    ids = ids[ids != BLANK]
    return ids[(ids != END) | (np.append(END, ids[:-1]) != END)]


def transform(ids: np.ndarray) -> np.ndarray:
    """The word before each suffix, with the suffixes in order. Ends of pieces
    differ from each other, so equal phrases are compared no further."""
    counts = np.bincount(ids)
    # A suffix's rank is the first place of those it can't be told from yet.
    ranks = (np.cumsum(counts) - counts)[ids]
    ends = np.flatnonzero(ids == END)
    ranks[ends] = np.arange(len(ends))
    equal = np.flatnonzero((counts[ids] > 1) & (ids != END))
    length = 1
    while len(equal):
        # Suffixes are told apart by twice the length with the rank of a later one.
        keys = ranks[equal] * len(ids) + ranks[(equal + length) % len(ids)]
        order = np.argsort(keys, kind="stable")
        equal, keys = equal[order], keys[order]
        old, places = keys // len(ids), np.arange(len(keys))
        group = np.concatenate([[True], old[1:] != old[:-1]])
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        within = np.maximum.accumulate(np.where(new, places, 0)) - np.maximum.accumulate(np.where(group, places, 0))
        ranks[equal] = old + within
        equal = equal[~(new & np.append(new[1:], True))]
        length *= 2
    before = np.empty_like(ids)
    before[ranks] = np.roll(ids, 1)
    return before


def packed(data: bytes) -> bytes:
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)


def shards(documents: DataFrame, shard_words: int = SHARD_WORDS) -> DataFrame:
    """An index of each shard. A task holds the words of about one shard: when
    it has read that many, its fullest language becomes one."""
    schema = T.StructType.fromDDL(SHARD)
    target = to_arrow_schema(schema)

    def run(batches):
        name = TaskContext.get().partitionId() << 32
        texts: dict[str, list] = {}
        held: dict[str, int] = defaultdict(int)
        known: dict[str, Vocabulary] = {}

        def shard(lang: str) -> pa.RecordBatch:
            nonlocal name
            ids = np.concatenate(texts.pop(lang))
            words = b"\n".join(list(known.pop(lang))[BLANK + 1:])
            row = [name, lang, int((ids != END).sum()), packed(words), packed(transform(ids).tobytes())]
            name += 1
            del held[lang]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, target, strict=True)],
                                              schema=target)

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if lang not in texts:
                    texts[lang], known[lang] = [], Vocabulary(None, {b"\n": END, b"": BLANK})
                ids = word_ids(text.as_py(), known[lang])
                texts[lang].append(ids)
                held[lang] += len(ids)
                if sum(held.values()) >= shard_words:
                    yield shard(max(held, key=held.get))
        for lang in list(texts):
            if held[lang]:
                yield shard(lang)

    return documents.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)), whole_text("text")).mapInArrow(
        run, schema)


def block(start: np.ndarray, n: np.ndarray, **more: np.ndarray) -> dict[str, bytes]:
    """Intervals in ascending order as packed columns. Of their starts the
    steps are kept, which are small."""
    columns = {"start": np.diff(start, prepend=0), "n": n, **more}
    return {name: packed(values.astype(np.int64).tobytes()) for name, values in columns.items()}


def numbers(rows: pa.Table, column: str) -> np.ndarray:
    """The numbers of a packed column, of all blocks one after another."""
    found = [np.frombuffer(unpacked(data), dtype=np.int64) for data in rows[column].to_pylist()]
    return np.concatenate([np.cumsum(values) for values in found] if column == "start" else found)


def dealt(part: np.ndarray) -> list[np.ndarray]:
    """The places of the intervals of each part, without empty parts."""
    order = np.argsort(part, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(part) else []


def single_words(indexes: DataFrame, parts: int) -> DataFrame:
    """The interval of every word in every shard, as a block for each part."""
    schema = T.StructType.fromDDL("lang string, part int, shard long, word binary, start binary, n binary")
    target = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                words = unpacked(row["vocabulary"]).split(b"\n")
                counts = np.bincount(np.frombuffer(unpacked(row["transform"]), dtype=np.int32), minlength=len(words) + 2)
                starts, counts = (np.cumsum(counts) - counts)[BLANK + 1:], counts[BLANK + 1:]
                part = np.fromiter(map(crc32, words), dtype=np.int64, count=len(words)) % parts
                yield pa.RecordBatch.from_pylist([
                    {"lang": row["lang"], "part": part[at[0]], "shard": row["shard"],
                     "word": packed(b"\n".join([words[i] for i in at])), **block(starts[at], counts[at])}
                    for at in dealt(part)], schema=target)

    return indexes.select("shard", "lang", "vocabulary", "transform").mapInArrow(run, schema)


def extended(indexes: DataFrame, frequent: DataFrame, parts: int) -> DataFrame:
    """The intervals of all phrases whose ``first`` and ``last`` words, all but
    one of them, are ``frequent`` phrases; a block for each part."""
    schema = T.StructType.fromDDL("lang string, part int, shard long, first binary, last binary, start binary, n binary")
    target = to_arrow_schema(schema)

    def longer(index: pa.Table, phrases: pa.Table) -> pa.Table:
        if not index.num_rows or not phrases.num_rows:
            return target.empty_table()
        ids = np.frombuffer(unpacked(index["transform"][0].as_py()), dtype=np.int32)
        starts, counts, names = (numbers(phrases, c) for c in ("start", "n", "id"))
        # The phrase at each suffix, and at the one that starts a word later.
        at = np.full(len(ids), -1, dtype=np.int32)
        places = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        at[places] = np.repeat(np.arange(len(starts), dtype=np.int32), counts)
        after = at[np.argsort(ids, kind="stable")]
        found = np.flatnonzero((at >= 0) & (after >= 0))
        first, last = at[found], after[found]
        edges = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (last[1:] != last[:-1])])[:len(found)])
        first, last = names[first[edges]], names[last[edges]]
        starts, counts = found[edges], np.diff(np.append(edges, len(found)))
        mixed = first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + last.astype(np.uint64)
        part = ((mixed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(33)) % np.uint64(parts)).astype(np.int64)
        shard, lang = index["shard"][0].as_py(), index["lang"][0].as_py()
        return pa.Table.from_pylist([
            {"lang": lang, "part": part[own[0]], "shard": shard,
             **block(starts[own], counts[own], first=first[own], last=last[own])} for own in dealt(part)], schema=target)

    return (indexes.select("shard", "lang", "transform").groupBy("shard")
            .cogroup(frequent.select("shard", "start", "n", "id").groupBy("shard")).applyInArrow(longer, schema))


def frequent_intervals(intervals: DataFrame, least: int) -> DataFrame:
    """The intervals of the phrases with ``least`` occurrences in all shards,
    in blocks again, with the phrases' ids. Each phrase is listed once, in
    ``phrases``, with its count ``a``. A part holds a phrase once for each
    shard at most, so no part gets crowded."""
    keys = [c for c in ("word", "first", "last") if c in intervals.columns]
    named = "".join(f", {key}: {'string' if key == 'word' else 'bigint'}" for key in keys)
    schema = T.StructType.fromDDL("lang string, shard long, start binary, n binary, id binary, "
                                  f"phrases array<struct<id: bigint, a: bigint{named}>>")
    target = to_arrow_schema(schema)

    def total(blocks: pa.Table) -> pa.Table:
        starts, counts = numbers(blocks, "start"), numbers(blocks, "n")
        if keys == ["word"]:
            words = [word for data in blocks["word"].to_pylist() for word in unpacked(data).split(b"\n")]
            names = {"word": pa.array(words, pa.binary()).cast(pa.string())}
            codes = [names["word"].dictionary_encode().indices.to_numpy()]
        else:
            codes = [numbers(blocks, key) for key in keys]
            names = dict(zip(keys, map(pa.array, codes), strict=True))
        order = np.lexsort(codes)
        new = np.concatenate([[True], np.any([code[order[1:]] != code[order[:-1]] for code in codes], axis=0)])
        phrase, listed = np.empty_like(order), np.empty_like(new)
        phrase[order], listed[order] = np.cumsum(new) - 1, new
        sums = np.bincount(phrase, weights=counts).astype(np.int64)[phrase]
        ids = phrase + (blocks["part"][0].as_py() << 32)
        rows, at = [], 0
        for data, shard in zip(blocks["n"].to_pylist(), blocks["shard"].to_pylist(), strict=True):
            size = int.from_bytes(data[:8], "little") // 8
            own = at + np.flatnonzero(sums[at:at + size] >= least)
            at += size
            if len(own):
                once = own[listed[own]]
                columns = {"id": ids[once].tolist(), "a": sums[once].tolist(),
                           **{key: values.take(pa.array(once)).to_pylist() for key, values in names.items()}}
                rows.append({"lang": blocks["lang"][0].as_py(), "shard": shard,
                             **block(starts[own], counts[own], id=ids[own]),
                             "phrases": [dict(zip(columns, row, strict=True)) for row in zip(*columns.values(), strict=True)]})
        return pa.Table.from_pylist(rows, schema=target)

    return intervals.groupBy("lang", "part").applyInArrow(total, schema)


def cut_counts(size: int) -> list[str]:
    """Columns with the counts of a phrase's first and last 1, 2, ... words."""
    return [f"{side}{i}" for side in ("first", "last") for i in range(1, size)]


def named(found: DataFrame, shorter: DataFrame, size: int) -> DataFrame:
    """Phrases of ``size`` words with their text and the counts of their cuts,
    both put together from the phrases one word shorter."""
    sides = [shorter.select("lang", F.col("id").alias(side), F.col("phrase").alias(f"{side}_phrase"),
                            *[F.col(f"{side}{i}") for i in range(1, size - 1)], F.col("a").alias(f"{side}{size - 1}"))
             for side in ("first", "last")]
    joined = found.join(sides[0], ["lang", "first"]).join(sides[1], ["lang", "last"])
    text = F.concat_ws(" ", "first_phrase", F.substring_index("last_phrase", " ", -1))
    return joined.select("lang", "id", text.alias("phrase"), "a", *cut_counts(size))


def frequent_phrases(documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT,
                     shard_words: int = SHARD_WORDS) -> tuple[DataFrame, list[DataFrame]]:
    """The number of words of each language, and for each length the phrases
    with ``least`` occurrences: lang, phrase, ``a`` and the counts of cuts."""
    indexes = written(shards(documents, shard_words), "word-indexes")
    totals = indexes.groupBy("lang").agg(F.sum("words").alias("total"))
    # Parts are as large as shards: an interval stands for one word at least.
    parts = 1 + (totals.agg(F.max("total")).first()[0] or 0) // shard_words
    intervals, found = single_words(indexes, parts), []
    for size in range(1, longest + 1):
        frequent = written(frequent_intervals(intervals, least), f"phrases-{size}")
        once = frequent.select("lang", F.inline("phrases"))
        found.append(written(named(once, found[-1], size), f"frequent-{size}") if found else
                     once.select("lang", "id", F.col("word").alias("phrase"), "a"))
        if size < longest:
            intervals = extended(indexes, frequent, parts)
    return totals, found


def lowest_cut(size: int) -> Column:
    """The cut of a phrase with the lowest score, and of those the first."""

    def exact(column: str) -> str:
        return f"cast({column} as decimal(19, 0))"

    cuts = [f"struct(cast(cast(1000 as decimal(4, 0)) * {exact('a')} * cast(total as decimal(15, 0)) div "
            f"({exact(f'first{k}')} * {exact(f'last{size - k}')}) as bigint) as score, {k} as cut, "
            f"first{k} as l, last{size - k} as r)" for k in range(1, size)]
    return F.expr(f"array_min(array({', '.join(cuts)}))")


def collocations(documents: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, best: int = BEST,
                 shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``best`` phrases of each language by the score of their weakest cut:
    how often the phrase occurs, against how often its parts would meet by
    chance. A phrase that always stands in the same longer one is left out."""
    totals, found = frequent_phrases(documents, longest, least, shard_words)
    scored, held = [], []
    for size, phrases in enumerate(found[1:], 2):
        cut = phrases.join(totals, "lang").withColumn("cut", lowest_cut(size))
        scored.append(cut.select("lang", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))
        # Only a phrase one word longer has to be looked at: what lies between
        # a phrase and a longer one with its count has that count too.
        for side, words in (("first", size - 1), ("last", 1 - size)):
            held.append(phrases.where(F.col(f"{side}{size - 1}") == F.col("a"))
                        .select("lang", F.substring_index("phrase", " ", words).alias("phrase")))
    rows = reduce(DataFrame.union, scored).join(reduce(DataFrame.union, held), ["lang", "phrase"], "left_anti")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each of many parts first, so that no task ranks a whole language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    for keys in (["lang", part], ["lang"]):
        rows = rows.withColumn("rank", F.row_number().over(W.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return rows.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in ``documents``."""
    return collocations(table(spark, data_dir, "documents"))


ship_by_value(__name__)
