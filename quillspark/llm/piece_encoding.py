"""Encode texts into the pieces of a SentencePiece BPE model, and back.

A BPE encoding has one property that makes it a shortest-path search: the
encoding of a prefix is the encoding of a shorter prefix plus one piece, and a
piece may follow another only if the pair, encoded alone, stays that pair.  So
a forward pass needs, for each prefix of a word, only its last piece.  The
distinct marked words of a batch are sorted, which visits their trie
depth-first, and each word goes on from the prefix it shares with the word
before.  Results equal the model's own encoder.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.documents import read_documents, text_or_empty
from quillspark.session import ship_package

MODEL = "piece_bpe_32k.model"
MARK = "▁"  # stands for a space, and opens each text
WORD = re.compile(f"\n|{MARK}*[^{MARK}\n]+|{MARK}+")  # no piece reaches over a line break
# Bounds of what a worker keeps: pairs tried, words encoded, characters split at once.
PAIRS_KEPT, WORDS_KEPT, TEXT_AT_ONCE = 400_000, 1_000_000, 4 << 20


class Pieces:
    """The vocabulary of a BPE model with byte pieces for unknown characters."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        self.bytes: list[bytes] = []
        self.ids: dict[str, int] = {}
        self.score: dict[str, float] = {}
        self.byte_ids = [0] * 256
        for i in range(len(model)):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes.append(bytes([int(piece[3:5], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.bytes.append(b"")
            else:
                if MARK in piece.lstrip(MARK) or "\n" in piece:
                    raise ValueError(f"piece {piece!r} spans two words")
                self.ids[piece], self.score[piece] = i, model.get_score(i)
                self.bytes.append(piece.replace(MARK, " ").encode())
        self.longest = max(map(len, self.ids))
        self.written = {piece: np.array([i], "<i4").tobytes() for piece, i in self.ids.items()}
        self.fits: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.pairs = 0
        self.known: dict[str, bytes] = {}

    def merge(self, text: str) -> list[str]:
        """Join the best-scored neighbours, leftmost first, until none can be joined."""
        parts = list(text)
        while len(parts) > 1:
            best = max(range(len(parts) - 1),
                       key=lambda i: (self.score.get(parts[i] + parts[i + 1], -np.inf), -i))
            if parts[best] + parts[best + 1] not in self.score:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def may_follow(self, left: str, right: str) -> bool:
        """Whether the two, encoded as one word, stay two pieces; remembered in ``fits``."""
        self.pairs += 1
        known = self.merge(left + right) == ([left, right] if left else [right])
        self.fits[left][right] = known
        return known

    def encode_words(self, words: set[str]) -> None:
        """Add the ids of each word to ``known``."""
        if self.pairs > PAIRS_KEPT:
            self.fits.clear()
            self.pairs = 0
        score, fits, longest, written = self.score, self.fits, self.longest, self.written
        # For each prefix of the word at hand: its last piece, and what may follow that.
        last, then, before = [""], [fits[""]], ""
        for word in sorted(words):
            shared = 0
            for old, new in zip(before, word):
                if old != new:
                    break
                shared += 1
            del last[shared + 1:], then[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(end - 1, max(-1, end - longest - 1), -1):
                    piece = word[start:end]
                    ok = then[start].get(piece)
                    if ok is None and (piece in score or start == end - 1):
                        ok = self.may_follow(last[start], piece)
                    if ok:
                        last.append(piece)
                        then.append(fits[piece])
                        break
                else:
                    raise ValueError(f"no piece ends {word[:end]!r}")
            before, end, ids = word, len(word), []
            while end:
                piece = last[end]
                end -= len(piece)
                ids.append(written.get(piece) or self.spell(piece))
            ids.reverse()
            self.known[word] = b"".join(ids)

    def spell(self, char: str) -> bytes:
        """The ids of the byte pieces of an unknown character."""
        return np.array([self.byte_ids[b] for b in char.encode()], "<i4").tobytes()

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit numbers.

        Texts are taken some at a time, and their words are kept for the next.
        """
        out, at = [], 0
        while at < len(texts):
            size, end = 0, at
            while end < len(texts) and (end == at or size + len(texts[end]) <= TEXT_AT_ONCE):
                size, end = size + len(texts[end]), end + 1
            if len(self.known) > WORDS_KEPT:
                self.known.clear()
            split = [WORD.findall(MARK + text.replace(" ", MARK)) if text else [] for text in texts[at:end]]
            self.encode_words(set(chain.from_iterable(split)).difference(self.known))
            out += [b"".join(map(self.known.__getitem__, words)) for words in split]
            at = end
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text; the mark that opens each text is left out."""
        return b"".join(map(self.bytes.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


@lru_cache(2)
def load_pieces(path: str) -> Pieces:
    return Pieces(path)


def _id_lists(found: list[bytes]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(x) // 4 for x in found]))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(found), "<i4"))


def encode(text: Column, model: str) -> Column:
    """Piece ids as array<int>; ``model`` is a path that every executor can read."""
    @F.arrow_udf("array<int>")
    def run(texts: pa.Array) -> pa.Array:
        return _id_lists(load_pieces(model).encode_all(texts.to_pylist()))
    return run(text)


def decode(ids: Column, model: str) -> Column:
    """The text of piece ids."""
    @F.arrow_udf("string")
    def run(rows: pa.Array) -> pa.Array:
        values, ends = rows.flatten().to_numpy(zero_copy_only=False), np.cumsum(rows.value_lengths())
        pieces = load_pieces(model)
        return pa.array([pieces.decode(x) for x in np.split(values, ends[:-1])] if len(rows) else [], pa.string())
    return run(ids)


def encode_documents(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, ids, n_tokens and whether decoding gives the text back, for every row.

    A null text is empty and has no ids.  The model writes U+2581 and a space
    alike, so only texts holding that character do not come back exactly.
    """
    ship_package(docs.sparkSession)

    # Decoded where they were encoded, so that neither ids nor texts travel twice.
    @F.arrow_udf("struct<ids: array<int>, restored: boolean>")
    def both_ways(column: pa.Array) -> pa.Array:
        pieces, texts = load_pieces(model), column.to_pylist()
        found = pieces.encode_all(texts)
        restored = [pieces.decode(np.frombuffer(x, "<i4")) == text for x, text in zip(found, texts)]
        return pa.StructArray.from_arrays([_id_lists(found), pa.array(restored, pa.bool_())], ["ids", "restored"])

    return (docs.select("doc_id", both_ways(text_or_empty()).alias("e"))
            .select("doc_id", "e.ids", F.size("e.ids").alias("n_tokens"), "e.restored"))


def document_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Piece ids of every document; ``tokenizers`` is the folder of the model (default: TOKENIZER_DIR)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return encode_documents(read_documents(spark, data_dir), os.path.join(folder, MODEL))
