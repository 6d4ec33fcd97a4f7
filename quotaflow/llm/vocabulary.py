"""Byte-level BPE vocabularies read from files of token ranks."""

from __future__ import annotations

import base64
import json
import os

import numpy as np
import tiktoken
import tokenizers

from quotaflow.functions._workers import ship_by_value

# How byte-level vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def described(path: str) -> str:
    """The JSON file that describes the whole tokenizer of a rank file."""
    return os.path.splitext(path)[0] + ".json"


def added_tokens(path: str) -> dict[str, int]:
    """Tokens that the vocabulary has besides its ranks, with their ids. They
    stand in the JSON file of the same name; without that file there are none."""
    if not os.path.exists(described(path)):
        return {}
    with open(described(path), encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file).get("added_tokens") or []}


def byte_encoding(path: str, added: dict[str, int] | None = None) -> tiktoken.Encoding:
    """The encoding of a rank file, with ``added`` tokens as special ones;
    others are ordinary text to it."""
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added or {})


def token_ids(encoding: tiktoken.Encoding, text: str, path: str) -> np.ndarray:
    """The ids of a text as unsigned 32-bit numbers, those of added tokens too.

    The encoding refuses runs of about a million white space characters. Such
    texts are encoded from the JSON file of the same name, which takes longer.
    """
    try:
        return encoding.encode_to_numpy(text, allowed_special="all")
    except ValueError:
        whole = tokenizers.Tokenizer.from_file(described(path))
        return np.array(whole.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


ship_by_value(__name__)
