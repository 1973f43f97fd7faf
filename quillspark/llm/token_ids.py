"""Token ids of texts by a byte-level vocabulary, and how many bytes an id takes."""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache

import numpy as np

RANKS, VOCABULARY = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
# How the vocabulary splits text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END = 0  # id that closes each document


@lru_cache(2)
def load_encoder(folder: str):
    """The vocabulary in ``folder`` as an encoder that also knows its added tokens."""
    import tiktoken

    with open(os.path.join(folder, RANKS), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    with open(os.path.join(folder, VOCABULARY), encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


def vocabulary_folder(folder: str | None) -> str:
    """``folder``, or the one that TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


def id_type(encoder) -> str:
    """The smallest unsigned type that holds every id."""
    return "<u2" if encoder.max_token_value < 1 << 16 else "<u4"


def encode(encoder, text: str) -> np.ndarray:
    """The ids of a text and the closing one."""
    return np.append(encoder.encode_to_numpy(text, allowed_special="all"), END).astype(id_type(encoder))
