"""SentencePiece encoding and decoding of whole texts.

No piece of the vocabulary continues past the start of a marked word, so each
distinct marked word is segmented once and the ids are joined back by
position. The result equals that of encoding the whole text at once.

Defined results: a missing or empty text has the end id alone and decodes to
an empty text; extra columns are ignored; every row gives one row.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotaflow.functions._workers import ship_by_value
from quotaflow.llm.chunks import MARK, ChunkTable, marked_words
from quotaflow.llm.frames import map_batches, schema_of, table, tokenizer_file, whole_text

MODEL = "piece_bpe_32k.model"
TEXTS_AT_ONCE = 200  # that a task holds as words


def check_vocabulary(model: sentencepiece.SentencePieceProcessor) -> None:
    """Fail if a piece holds a mark after other characters."""
    crossing = [p for p in map(model.id_to_piece, range(model.vocab_size())) if re.search(f"[^{MARK}]{MARK}", p)]
    if crossing:
        raise ValueError(f"pieces cross word starts: {crossing[:5]}")


def encode(texts: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``ids`` of each text, with the end id last."""

    def task():
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        check_vocabulary(model)
        mark = [model.piece_to_id(MARK)]
        end = np.array([model.eos_id()], dtype="<u4").tobytes()
        words = ChunkTable(lambda new: [ids if word else mark for word, ids in
                                        zip(new, model.encode(new, num_threads=1), strict=True)])

        def handle(batch):
            texts, ids = batch.column(1), []
            for at in range(0, len(texts), TEXTS_AT_ONCE):
                ids += [x + end for x in words.ids([marked_words(t.as_py()) for t in texts[at:at + TEXTS_AT_ONCE]])]
            ends = np.cumsum([0, *[len(x) // 4 for x in ids]], dtype=np.int32)
            return [batch.column(0), pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(ids), dtype=np.int32))]

        return handle

    return map_batches(texts.select(id_col, whole_text(text_col)), schema_of(texts, id_col, "ids array<int>"), task)


def decode(encoded: DataFrame, model_path: str, id_col: str = "doc_id") -> DataFrame:
    """``ids`` with the text they stand for, ``decoded``."""

    def task():
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)

        def handle(batch):
            # One text's ids at a time become Python numbers, which take ten times the room.
            ends, ids = batch.column(1).offsets.to_numpy(), batch.column(1).values.to_numpy()
            return [batch.column(0), batch.column(1),
                    [model.decode(ids[start:end].tolist()) for start, end in zip(ends, ends[1:])]]

        return handle

    return map_batches(encoded.select(id_col, "ids"), schema_of(encoded, id_col, "ids array<int>, decoded string"),
                       task)


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    model = tokenizer_file(MODEL, tokenizers)
    decoded = decode(encode(table(spark, data_dir, "documents"), model), model)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


ship_by_value(__name__)
