"""Pack documents into fixed-length token sequences beside similar documents.

Each document's token ids are hashed into a small vector, projected to a few
dimensions and placed on a Hilbert curve.  Documents are range-sorted along
the curve, so neighbours in a sequence resemble each other, and the sorted
stream of tokens is cut into sequences.  Every partition of the sort cuts its
own stretch: only its last sequence is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillspark.llm.documents import partitions_for, read_documents, text_or_empty
from quillspark.llm.token_ids import encode, id_type, load_encoder, vocabulary_folder
from quillspark.session import fresh_dir, ship_package

LENGTH = 1024          # tokens in a sequence
HASHED, DIMENSIONS, BITS = 64, 4, 12
PARTITION_SHIFT = 1 << 36  # sequence ids of one partition


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of integers below 2**bits.

    Skilling's transform: undo the rotations from the highest bit down, Gray-code
    the result and interleave its bits.
    """
    x = points.astype(np.int64).T.copy()
    n = len(x)
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        for i in range(n):
            flip = (x[i] & q) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (q - 1))
            x[0] ^= np.where(flip, q - 1, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for q in (1 << b for b in range(bits - 1, 0, -1)):
        turn ^= np.where(x[n - 1] & q, q - 1, 0)
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | x[i] >> b & 1
    return key


def curve_position(documents: list[np.ndarray]) -> np.ndarray:
    """The key of each document by what tokens it holds."""
    slot = lambda ids: ids.astype(np.uint32) * np.uint32(2654435761) >> np.uint32(26)
    counts = np.array([np.bincount(slot(ids), minlength=HASHED) for ids in documents], float).reshape(-1, HASHED)
    unit = np.sqrt(counts)
    unit /= np.maximum(np.linalg.norm(unit, axis=1, keepdims=True), 1e-12)
    axes = np.linalg.qr(np.random.default_rng(7).normal(size=(HASHED, DIMENSIONS)))[0]
    grid = np.clip((unit @ axes + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1)
    return hilbert_keys(grid.astype(np.int64), BITS)


def tokenize(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, digest of the text, curve position and ids (as ``id_type`` stores them) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(vocabulary)
        for batch in batches:
            found = [encode(encoder, t) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["digest"], pa.array(curve_position(found), pa.int64()),
                 pa.array([x.tobytes() for x in found], pa.binary())], ["doc_id", "digest", "curve", "ids"])

    text = docs.select("doc_id", text_or_empty().alias("text"))
    key_type = docs.schema["doc_id"].dataType.simpleString()
    return (text.select("doc_id", "text", F.xxhash64("text").alias("digest"))
            .mapInArrow(run, f"doc_id {key_type}, digest bigint, curve bigint, ids binary"))


def pack_documents(docs: DataFrame, vocabulary: str, folder: str, length: int = LENGTH, with_ids: bool = True) -> DataFrame:
    """Pieces of documents in sequences: doc_id, start, length, doc_tokens, sequence_id, offset, ids_crc32, ids.

    ids holds little-endian unsigned 32-bit numbers; without ``with_ids`` only
    their checksum leaves the tasks.  A null text is an empty one and has only
    the closing id.  ``vocabulary`` is the tokenizer's folder.  The tokenized
    corpus is written to ``folder``, a new one in shared storage, so that the
    sort does not tokenize again.
    """
    ship_package(docs.sparkSession)
    stored_type = id_type(load_encoder(vocabulary))
    tokenize(docs, vocabulary).write.option("compression", "zstd").parquet(folder)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, offset = TaskContext.get().partitionId() * PARTITION_SHIFT, 0
        for batch in batches:
            rows: list[tuple] = []
            for doc, stored in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                ids, start = np.frombuffer(stored.as_buffer(), stored_type).astype("<u4"), 0
                while start < len(ids):
                    taken = min(length - offset, len(ids) - start)
                    piece = ids[start:start + taken].tobytes()
                    rows.append((doc, start, taken, len(ids), sequence, offset, zlib.crc32(piece),
                                 piece if with_ids else None))
                    start, offset = start + taken, offset + taken
                    if offset == length:
                        sequence, offset = sequence + 1, 0
            names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids_crc32", "ids"]
            types = [batch.schema.field("doc_id").type, *[pa.int64()] * 6, pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*rows)) or [()] * 8, types)], names)

    key_type = docs.schema["doc_id"].dataType.simpleString()
    tokens = docs.sparkSession.read.parquet(folder)
    order = ["curve", "doc_id", "digest"]
    pieces = (tokens.repartitionByRange(partitions_for(docs), *order).sortWithinPartitions(*order).select("doc_id", "ids")
              .mapInArrow(cut, f"doc_id {key_type}, start bigint, length bigint, doc_tokens bigint, "
                               "sequence_id bigint, offset bigint, ids_crc32 bigint, ids binary"))
    return pieces if with_ids else pieces.drop("ids")


def pack_texts(docs: DataFrame, tokenizers: str | None = None, with_ids: bool = True) -> DataFrame:
    """``pack_documents`` with a new folder; ``tokenizers`` is the vocabulary's (default: TOKENIZER_DIR)."""
    return pack_documents(docs, vocabulary_folder(tokenizers), fresh_dir(docs.sparkSession, "tokens"), with_ids=with_ids)


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed; a checksum stands for the ids of each piece."""
    return pack_texts(read_documents(spark, data_dir), with_ids=False)
