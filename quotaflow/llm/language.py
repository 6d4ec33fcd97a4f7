"""Language identification by a small recurrent network over bytes.

A gated recurrent layer reads a text's bytes forwards and another one
backwards; together they label every byte with a probability for each
language, and the mean over a text's bytes is the document's. The network is
trained in numpy by backpropagation through time. Texts are read in windows
of fixed length, so a task's memory doesn't depend on how long they are.

Defined results: a missing text and one without letters get ``und`` and the
score 0; every row gives one row; extra columns are ignored; without labelled
texts every language is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions._workers import ship_by_value
from quotaflow.llm.frames import table

UNDETERMINED = "und"
SCORES = "struct<lang: string, score: double>"

# The labelled sample: texts of each language, and bytes of each text.
SAMPLE_TEXTS = 400
SAMPLE_CHARS = 512

UNITS = 8
WINDOW = 96
WINDOWS_AT_ONCE = 2048
TRAIN_WINDOW = 48
TRAIN_BATCH = 192
TRAIN_STEPS = 240
RATE = 0.02
SEED = 7


class ByteNetwork:
    """Two recurrent layers of gated units, and a softmax over their states.

    Arrays have the direction first. ``inputs`` holds what each byte adds to
    the reset gate, the update gate and the new state.
    """

    def __init__(self, languages: list[str], units: int = UNITS, seed: int = SEED):
        draw = np.random.default_rng(seed)
        self.languages = languages
        self.inputs = draw.normal(0, 0.3, (2, 256, 3 * units)).astype(np.float32)
        self.states = draw.normal(0, units ** -0.5, (2, units, 3 * units)).astype(np.float32)
        self.outputs = draw.normal(0, units ** -0.5, (2, units, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.outputs, self.bias]

    def run(self, text: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States (direction, time, window, unit) for bytes (time, window).
        ``keep`` gets what the backward pass needs of each step."""
        steps, width = text.shape
        units = self.states.shape[1]
        # Gates come before windows here, so that each is one run of memory.
        inputs, weights = (np.ascontiguousarray(p.reshape(2, -1, 3, units).transpose(0, 2, 1, 3))
                           for p in (self.inputs, self.states))
        found = np.empty((2, steps, width, units), dtype=np.float32)
        state = np.zeros((2, width, units), dtype=np.float32)
        read = np.empty((2, 3, width, units), dtype=np.float32)
        for t in range(steps):
            for direction, at in enumerate((t, steps - 1 - t)):
                np.take(inputs[direction], text[at], axis=1, out=read[direction], mode="clip")
            carried = state[:, None] @ weights
            gates = read[:, :2] + carried[:, :2]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            reset, update = gates[:, 0], gates[:, 1]
            new = np.tanh(read[:, 2] + reset * carried[:, 2])
            if keep is not None:
                keep.append((state, reset, update, new, carried[:, 2]))
            state = new + update * (state - new)
            found[0, t] = state[0]
            found[1, steps - 1 - t] = state[1]
        return found

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        """For each byte, the probability of each language."""
        scores = states[0] @ self.outputs[0] + states[1] @ self.outputs[1] + self.bias
        scores -= scores.max(axis=-1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=-1, keepdims=True)
        return scores

    def gradients(self, text: np.ndarray, label: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all bytes, by backpropagation
        through time. ``label`` has the language of each window."""
        steps, width = text.shape
        units = self.states.shape[1]
        kept: list = []
        states = self.run(text, kept)
        error = self.probabilities(states)
        error[:, np.arange(width), label] -= 1
        error /= steps * width
        by_inputs, by_states = np.zeros_like(self.inputs), np.zeros_like(self.states)
        by_outputs = np.einsum("dtwu,twl->dul", states, error)
        from_above = np.einsum("twl,dul->dtwu", error, self.outputs)
        carried_back = np.zeros((2, width, units), dtype=np.float32)
        for t in reversed(range(steps)):
            before, reset, update, new, carried_new = kept[t]
            by_state = carried_back + np.stack([from_above[0, t], from_above[1, steps - 1 - t]])
            by_new = by_state * (1 - update) * (1 - new * new)
            by_gates = np.concatenate([by_new * carried_new * reset * (1 - reset),
                                       by_state * (before - new) * update * (1 - update)], axis=-1)
            np.add.at(by_inputs[0], text[t], np.concatenate([by_gates[0], by_new[0]], axis=-1))
            np.add.at(by_inputs[1], text[steps - 1 - t], np.concatenate([by_gates[1], by_new[1]], axis=-1))
            by_carried = np.concatenate([by_gates, by_new * reset], axis=-1)
            by_states += before.transpose(0, 2, 1) @ by_carried
            carried_back = by_state * update + by_carried @ self.states.transpose(0, 2, 1)
        return [by_inputs, by_states, by_outputs, error.sum(axis=(0, 1))]

    def document_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """The mean over the bytes of each text, which must not be empty."""
        sizes = np.array([len(t) for t in texts])
        counts = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(texts)), counts)
        data = np.frombuffer(b"".join(t.ljust(c * WINDOW, b"\0") for t, c in zip(texts, counts, strict=True)),
                             dtype=np.uint8).reshape(-1, WINDOW)
        last = np.cumsum(counts) - 1
        used = np.full(len(data), WINDOW)
        used[last] = sizes - (counts - 1) * WINDOW
        sums = np.empty((len(data), len(self.languages)))
        for at in range(0, len(data), WINDOWS_AT_ONCE):
            part = slice(at, at + WINDOWS_AT_ONCE)
            found = self.probabilities(self.run(np.ascontiguousarray(data[part].T)))
            found *= (np.arange(WINDOW)[:, None] < used[part])[..., None]
            sums[part] = found.sum(axis=0)
        pooled = np.zeros((len(texts), len(self.languages)))
        np.add.at(pooled, owner, sums)
        return pooled / sizes[:, None]


def train(texts: list[bytes], languages: list[str], steps: int = TRAIN_STEPS, seed: int = SEED) -> ByteNetwork:
    """A network fitted to labelled texts with Adam. Each step reads windows
    at random places of random texts, as many of each language."""
    names = sorted(set(languages))
    network = ByteNetwork(names, seed=seed)
    draw = np.random.default_rng(seed)
    rows = {name: [np.frombuffer(t.ljust(TRAIN_WINDOW, b"\0"), dtype=np.uint8)
                   for t, own in zip(texts, languages, strict=True) if own == name] for name in names}
    parameters = network.parameters()
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        label = np.arange(TRAIN_BATCH) % len(names)
        windows = []
        for k in label:
            text = rows[names[k]][draw.integers(len(rows[names[k]]))]
            start = draw.integers(len(text) - TRAIN_WINDOW + 1)
            windows.append(text[start:start + TRAIN_WINDOW])
        rate = RATE * (1 - step / (steps + 1)) ** 0.5
        for p, g, m, s in zip(parameters, network.gradients(np.stack(windows, axis=1), label), means, squares,
                              strict=True):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return network


def has_letters(text_col: str = "text") -> Column:
    return F.col(text_col).rlike(r"\p{L}")


def labelled_sample(texts: DataFrame, text_col: str = "text", lang_col: str = "lang", limit: int = SAMPLE_TEXTS,
                    chars: int = SAMPLE_CHARS) -> tuple[list[bytes], list[str]]:
    """About ``limit`` different texts of each language, chosen by a hash of the
    text, and of each one a passage of ``chars`` characters at a hashed place."""
    known = texts.where(F.col(lang_col).isNotNull() & has_letters(text_col))
    # A text that many rows repeat counts once, here and in the sample.
    counts = dict(map(tuple, known.groupBy(lang_col).agg(F.countDistinct(F.xxhash64(text_col))).collect()))
    if not counts:
        return [], []
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, limit / n))])[F.col(lang_col)]
    chosen = F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) < share * 1_000_000
    room = F.greatest(F.char_length(text_col) - chars, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64(F.lit(1), F.col(text_col)), room) + 1).cast("int")
    rows = known.where(chosen).select(F.substring(text_col, start, F.lit(chars)).alias("text"), lang_col).distinct()
    rows = rows.orderBy(F.xxhash64("text"), lang_col).limit(2 * limit * len(counts)).collect()
    return [row[0].encode() for row in rows], [row[1] for row in rows]


def language_of(network: ByteNetwork | None, text_col: str = "text") -> Column:
    """A column with the language of each text and its probability."""

    @F.pandas_udf(SCORES)
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            lang, score = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
            known = [i for i, text in enumerate(texts) if network and text and any(map(str.isalpha, text))]
            if known:
                found = network.document_probabilities([texts.iloc[i].encode() for i in known])
                best = found.argmax(axis=1)
                lang[known] = np.array(network.languages, dtype=object)[best]
                score[known] = found.max(axis=1).clip(0, 1)
            yield pd.DataFrame({"lang": lang, "score": score})

    return predict(F.col(text_col))


def fit(texts: DataFrame, text_col: str = "text", lang_col: str = "lang") -> ByteNetwork | None:
    """A network trained on a sample of the labelled texts, if there are any."""
    sample, languages = labelled_sample(texts, text_col, lang_col)
    return train(sample, languages) if sample else None


def held_out(id_col: str) -> Column:
    """A fixed quarter of the documents, which isn't learned from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    documents = table(spark, data_dir, "documents")
    network = fit(documents.where(~held_out("doc_id")))
    return (documents.select("doc_id", held_out("doc_id").alias("held_out"), language_of(network).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


ship_by_value(__name__)
