"""Order MinHash fingerprints of texts, sensitive to edit distance.

A text is taken as its k-mers of characters, each numbered by its occurrence.
Every hash function selects the numbered k-mers with the smallest values,
keeps them in the order of the text and hashes them together. Two texts share
an entry if they have the same selected k-mers in the same order, so moving a
passage changes a fingerprint although no k-mer was lost.

Defined results: a missing or empty text has a fingerprint that only other
empty texts share; a text shorter than a k-mer counts as one k-mer; equal
texts have equal fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotaflow.functions._workers import ship_by_value
from quotaflow.llm.frames import whole_text

KMER = 8
FUNCTIONS = 32
SELECTED = 2
DIGITS = 4  # hexadecimal digits of an entry

# Positions take the low bits of a sort key, k-mers the others.
POSITION_BITS = 24

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def numbered_kmers(text: str, k: int = KMER) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each k-mer with its occurrence number, and its position."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
    power, hashes = int(_ODD), chars
    size = min(k, len(chars))
    # k-mers of twice the length are joined from two shorter ones.
    length = 1
    while length * 2 <= size:
        hashes = hashes[:-length] + np.uint64(power) * hashes[length:]
        power = power * power % (1 << 64)
        length *= 2
    if length < size:
        hashes = hashes[:len(chars) - size + 1] * _ODD + hashes[size - length:]
    hashes = _mixed(hashes) >> np.uint64(POSITION_BITS)
    n = len(hashes)
    if n < 1 << POSITION_BITS:
        keys = np.sort((hashes << np.uint64(POSITION_BITS)) | np.arange(n, dtype=np.uint64))
        positions = (keys & np.uint64((1 << POSITION_BITS) - 1)).astype(np.int64)
        hashes = keys >> np.uint64(POSITION_BITS)
    else:
        positions = np.argsort(hashes, kind="stable")
        hashes = hashes[positions]
    places = np.arange(n, dtype=np.uint64)
    first = np.zeros(n, dtype=np.uint64)
    starts = np.flatnonzero(hashes[1:] != hashes[:-1]) + 1
    first[starts] = places[starts]
    occurrence = places - np.maximum.accumulate(first)
    return (_mixed(hashes + occurrence * _ODD) >> np.uint64(32)).astype(np.uint32), positions


def hash_functions(count: int) -> tuple[np.ndarray, np.ndarray]:
    """A mask and an odd factor for each hash function."""
    seeds = _mixed(np.arange(1, count + 1, dtype=np.uint64) * _ODD)
    return (seeds >> np.uint64(32)).astype(np.uint32), seeds.astype(np.uint32) | np.uint32(1)


def fingerprint(text: str, k: int = KMER, functions: int = FUNCTIONS, selected: int = SELECTED) -> str:
    """One entry of four hexadecimal digits for each hash function."""
    if not text:
        return "-" * (DIGITS * functions)
    kmers, positions = numbered_kmers(text, k)
    chosen = np.empty((functions, min(selected, len(kmers))), dtype=np.int64)
    values = np.empty_like(kmers)
    for best, mask, factor in zip(chosen, *hash_functions(functions), strict=True):
        np.bitwise_xor(kmers, mask, out=values)
        np.multiply(values, factor, out=values)
        for j in range(len(best)):
            best[j] = values.argmin()
            values[best[j]] = np.uint32(0xFFFFFFFF)
    order = np.argsort(positions[chosen], axis=1)
    entries = np.zeros(functions, dtype=np.uint64)
    for column in np.take_along_axis(chosen, order, axis=1).T:
        entries = _mixed(entries * _ODD + kmers[column])
    return (entries >> np.uint64(48)).astype(">u2").tobytes().hex()


@F.pandas_udf(T.StringType())
def _fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([fingerprint(text) for text in texts], dtype=object)


def fingerprint_of(text_col: str) -> Column:
    """The fingerprint of a text column."""
    return _fingerprints(whole_text(text_col))


def likeness(one: str, other: str, functions: int = FUNCTIONS) -> Column:
    """The share of entries that two fingerprint columns have in common."""
    same = [(F.substring(one, i * DIGITS + 1, DIGITS) == F.substring(other, i * DIGITS + 1, DIGITS)).cast("int")
            for i in range(functions)]
    return sum(same[1:], same[0]) / F.lit(float(functions))


ship_by_value(__name__)
