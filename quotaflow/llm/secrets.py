"""Secret scan of whole texts.

Three kinds of secrets have a form of their own: assignments to names such as
``password``, access keys and hexadecimal strings. Other random strings are
found by how badly a tokenizer compresses them: words and identifiers make a
few long tokens, a random string breaks into many short ones. Digests of known
lengths and UUIDs are random too but no secrets, so they aren't tested.

A random string that reaches beyond a secret of another kind is one of its own.

Defined results: a missing or empty text has no spans; equal rows have equal
spans; extra columns are ignored. Positions count code points.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions._workers import ship_by_value
from quotaflow.llm.frames import table, tokenizer_file, whole_text
from quotaflow.llm.vocabulary import byte_encoding

VOCABULARY = "byte_bpe_50k.tiktoken"

KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
SHORTEST_VALUE = 12

# A string to test: long enough, with a letter.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}")
# MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512 in hexadecimal, and UUIDs.
KNOWN_DIGEST = re.compile(r"(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                          r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})")
# Names are made of words, each with a short number at most: snake_case-v2, a/path/to10.
# A longer word is tested, as it may be a random string of letters.
SEPARATORS = re.compile(r"[+/_=-]+")
NAME_PART = re.compile(r"(?:[A-Z]?[a-z]{1,15}|[A-Z]{1,15})?[0-9]{0,4}")
ALPHABET = 2 * "abcdefghijklmnopqrstuvwxyz"
# Random strings have about 1.4 characters a token, or 1.7 in letters of one
# case; long words of English, German, French and Spanish have more than 2.
CHARS_PER_TOKEN = 2.0

SPANS = "array<struct<kind: string, start: int, end: int>>"
REDACTED = "[secret]"


def is_identifier(string: str) -> bool:
    return all(map(NAME_PART.fullmatch, SEPARATORS.split(string)))


def secret_spans(text: str, encoding, chars_per_token: float = CHARS_PER_TOKEN) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, by start and then by kind."""
    found = [("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= SHORTEST_VALUE]
    found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEXADECIMAL.finditer(text)]
    formed = list(found)
    for m in CANDIDATE.finditer(text):
        if (not KNOWN_DIGEST.fullmatch(m[0]) and not is_identifier(m[0]) and m[0].lower() not in ALPHABET
                and not any(start <= m.start() and m.end() <= end for _, start, end in formed)
                and len(m[0]) < chars_per_token * len(encoding.encode_ordinary(m[0]))):
            found.append(("random", *m.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def spans_of(vocabulary_path: str, chars_per_token: float = CHARS_PER_TOKEN) -> Column:
    """A function of a text column that gives the spans of its secrets."""

    @F.pandas_udf(SPANS)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = byte_encoding(vocabulary_path)
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), span, strict=True))
                              for span in secret_spans(text, encoding, chars_per_token)] for text in texts])

    return scan


def find_secrets(texts: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the ``spans`` of every row."""
    return texts.select(id_col, spans_of(vocabulary_path)(whole_text(text_col)).alias("spans"))


def redact(text: str, encoding, mark: str = REDACTED) -> str:
    """The text with each secret, or run of overlapping ones, as ``mark``."""
    parts, at = [], 0
    for _, start, end in secret_spans(text, encoding):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_secrets(texts: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """The same rows and columns with secrets taken out of the texts.
    Missing texts stay missing."""

    @F.pandas_udf("string")
    def redacted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = byte_encoding(vocabulary_path)
        for batch in batches:
            yield pd.Series([None if text is None else redact(text, encoding) for text in batch], dtype=object)

    return texts.withColumn(text_col, redacted(F.col(text_col)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_corpus(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Secrets of every document: counts by kind and their positions."""
    found = find_secrets(table(spark, data_dir, "documents"), tokenizer_file(VOCABULARY, tokenizers))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"), count("random"))


ship_by_value(__name__)
