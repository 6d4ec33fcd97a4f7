"""Tokenizing by distinct chunks.

Where no token can reach across a chunk's start, each distinct chunk needs to
be tokenized only once; a text's ids are those of its chunks in order. A task
keeps a table of the chunks it has met, so repeated words cost a lookup.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from itertools import chain

from quotaflow.functions._workers import ship_by_value

# Distinct chunks kept by a task before its table starts anew.
TABLE_SIZE = 300_000

MARK = "▁"  # sentencepiece's mark for a space


class ChunkTable:
    """Ids of distinct chunks, as bytes of unsigned 32-bit integers."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], size: int = TABLE_SIZE):
        self.encode = encode
        self.size = size
        self.known: dict[str, bytes] = {}

    def ids(self, texts: list[list[str]]) -> list[bytes]:
        """The joined ids of each text, given as its chunks."""
        if len(self.known) > self.size:
            self.known.clear()
        known = self.known
        new = list(set(chain.from_iterable(texts)).difference(known))
        for chunk, ids in zip(new, self.encode(new), strict=True):
            known[chunk] = array("I", ids).tobytes()
        return [b"".join(map(known.__getitem__, chunks)) for chunks in texts]


def marked_words(text: str) -> list[str]:
    """Chunks of a text for a tokenizer that turns spaces into marks and puts
    one mark before the text. A chunk is a run of marks and what follows it;
    its first mark is left out, as the tokenizer adds that again."""
    if not text:
        return []
    text = text.replace(" ", MARK)
    if text[0] == MARK or MARK * 2 in text:
        return [chunk[1:] for chunk in re.findall(f"{MARK}+[^{MARK}]*", MARK + text)]
    return text.split(MARK)


ship_by_value(__name__)
