"""Packing of tokenized documents into training sequences of several lengths.

Documents are routed to tiers of window sizes, all powers of two: whole
longest windows are cut off first, and what is left belongs to the smallest
tier that holds it. Each tier's windows open with its own documents, longest
first; the gap of a window is filled with the longest documents of shorter
tiers that fit and, at last, with the beginning of one more. So every window
is full, but for the last one of a task. Sequences are then dealt to step
groups that hold about the same number of tokens each.

A task packs the documents of its own partition, a bounded pool at a time;
nothing is shuffled, and a repeated task gives the same sequences.

Defined results: a missing or empty text has the end id alone; an added token
of the vocabulary that stands in a text, such as ``<|endoftext|>``, has its
own id; an empty table gives no pieces; extra columns are ignored; repeated
rows are packed like any others.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from quotaflow.functions._workers import ship_by_value
from quotaflow.llm.frames import schema_of, table, tokenizer_file, whole_text
from quotaflow.llm.vocabulary import added_tokens, byte_encoding, token_ids

VOCABULARY = "byte_bpe_50k.tiktoken"
END_ID = 1
TIERS = (256, 512, 1024, 2048)
POOL_TOKENS = 4_000_000
STEP_TOKENS = 65_536

PIECE = ("start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
         "window long, step_group long")


def tier_of(length: int, tiers: tuple = TIERS) -> int:
    """The smallest window that holds ``length`` tokens."""
    return next(t for t in tiers if t >= length)


def pack(parts: list[tuple[int, int, int]], tiers: tuple = TIERS) -> tuple[list[tuple[int, list]], list]:
    """Windows filled with ``parts``, each (length, document, start).

    Returns the full windows as (size, parts) and the parts that are left,
    which are too few for a window of their tier.
    """
    longest = tiers[-1]
    full, rest = [], []
    for length, doc, start in parts:
        whole = length // longest
        full += [(longest, [(longest, doc, start + i * longest)]) for i in range(whole)]
        if length % longest:
            rest.append((length % longest, doc, start + whole * longest))
    rest.sort()
    while rest:
        content = [rest.pop()]
        size = tier_of(content[0][0], tiers)
        gap = size - content[0][0]
        while gap and rest:
            at = bisect_right(rest, (gap, float("inf"), 0))
            if at:
                content.append(rest.pop(at - 1))
            else:  # none fits: the shortest one is cut, and its end goes back to its tier
                length, doc, start = rest.pop(0)
                content.append((gap, doc, start))
                insort(rest, (length - gap, doc, start + gap))
            gap -= content[-1][0]
        if gap:
            return full, content
        full.append((size, content))
    return full, []


def step_groups(sizes: list[int], step_tokens: int = STEP_TOKENS) -> list[int]:
    """A group for each sequence: groups hold sequences of one size, as many
    as ``step_tokens`` allows, and differ by one sequence at most."""
    found, first = [0] * len(sizes), 0
    for size in sorted(set(sizes)):
        own = [i for i, s in enumerate(sizes) if s == size]
        groups = -(-len(own) * size // step_tokens)
        for k, i in enumerate(own):
            found[i] = first + k % groups
        first += groups
    return found


def pack_documents(texts: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text",
                   end_id: int = END_ID, tiers: tuple = TIERS, pool_tokens: int = POOL_TOKENS,
                   step_tokens: int = STEP_TOKENS) -> DataFrame:
    """The pieces of every document, with the sequence that holds each one.

    ``window`` is the length to which the sequence is padded. Ids of
    sequences and step groups are unique over all tasks.
    """
    schema = schema_of(texts, id_col, PIECE)
    target = to_arrow_schema(schema)
    added = added_tokens(vocabulary_path)

    def run(batches):
        encoding = byte_encoding(vocabulary_path, added)
        end = end_id.to_bytes(4, "little")
        docs, parts, waiting = {}, [], 0
        sequences = groups = TaskContext.get().partitionId() << 32

        def rows(windows):
            nonlocal sequences, groups
            steps = step_groups([size for size, _ in windows], step_tokens)
            columns = [[] for _ in target]
            for (size, content), step in zip(windows, steps, strict=True):
                offset = 0
                for length, doc, start in content:
                    name, ids = docs[doc]
                    piece = (name, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), len(ids) // 4,
                             sequences, offset, size, groups + step)
                    for column, value in zip(columns, piece, strict=True):
                        column.append(value)
                    offset += length
                sequences += 1
            groups += max(steps, default=-1) + 1
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, target, strict=True)],
                                              schema=target)

        n = 0
        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = token_ids(encoding, text.as_py(), vocabulary_path).tobytes() + end
                docs[n] = name, ids
                parts.append((len(ids) // 4, n, 0))
                waiting += len(ids) // 4
                n += 1
                if waiting >= pool_tokens:
                    windows, parts = pack(parts, tiers)
                    yield rows(windows)
                    docs = {doc: docs[doc] for _, doc, _ in parts}
                    waiting = sum(length for length, _, _ in parts)
        windows, parts = pack(parts, tiers)
        if parts:
            total = sum(length for length, _, _ in parts)
            windows.append((total if total in tiers else tiers[-1], parts))
        if windows:
            yield rows(windows)

    return texts.select(id_col, whole_text(text_col)).mapInArrow(run, schema)


def pack_corpus(spark: SparkSession, data_dir: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All ``documents`` in sequences of at most 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file(VOCABULARY, tokenizer_folder))


ship_by_value(__name__)
