"""Write a corpus as binary files of token ids that find any document without an offset table.

A file holds the ids of neighbouring documents one after another.  Where each
document ends, and which id it has, are rising sequences in Elias-Fano form: the
low bits of every number side by side, the high bits as gaps between ones in a
bit string.  The place of every 256th one is kept, so the n-th number is read
from a few bytes.  That takes about two bits a document more than its share of
low bits, where a plain table takes 128.

Layout, little-endian: the header, the two sequences, the ids.  A line feed ends
the file.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillspark.llm.documents import partitions_for, read_documents, text_or_empty
from quillspark.llm.token_ids import encode, id_type, load_encoder, vocabulary_folder
from quillspark.session import fresh_dir, ship_package

# Mark, bytes per id, documents, those without an id (they come first), ids, smallest document id, place among files.
HEADER = struct.Struct("<4sIQQQqQ")
MARK = b"EFID"
SEQUENCE = struct.Struct("<QQQ")  # numbers, bytes of high bits, low bits of each
EVERY = 256
FILE_IDS = 4 << 20        # a file is closed by the document that fills it
FILES_SHIFT = 1 << 24     # files of one partition


def _bits(values: np.ndarray, width: int) -> bytes:
    return np.packbits((values[:, None] >> np.arange(width, dtype=np.uint64) & np.uint64(1)).astype(np.uint8), bitorder="little").tobytes()


class Rising(NamedTuple):
    """A rising sequence of whole numbers in Elias-Fano form."""

    count: int
    width: int
    low: np.ndarray
    high: np.ndarray
    places: np.ndarray  # of every 256th one among the high bits

    @staticmethod
    def pack(values: np.ndarray) -> bytes:
        """The bytes of a sequence; ``read`` is the way back."""
        values = values.astype(np.uint64)
        mean = int(values[-1]) // len(values) if len(values) else 0
        width = max(0, mean.bit_length() - 1)
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(len(values))
        high = np.zeros(int(ones[-1]) // 8 + 1 if len(ones) else 0, np.uint8)
        np.bitwise_or.at(high, ones // 8, (1 << ones % 8).astype(np.uint8))
        return (SEQUENCE.pack(len(values), len(high), width) + _bits(values, width) + high.tobytes()
                + ones[::EVERY].astype("<u4").tobytes())

    @staticmethod
    def read(data: memoryview) -> tuple[Rising, memoryview]:
        """The sequence at the start of ``data``, and what follows it."""
        count, high, width = SEQUENCE.unpack_from(data)
        ends = np.cumsum([SEQUENCE.size, -(-count * width // 8), high, 4 * -(-count // EVERY)])
        low, high, places = [np.frombuffer(data[a:b], t) for a, b, t in zip(ends, ends[1:], (np.uint8, np.uint8, "<u4"))]
        return Rising(count, width, low, high, places), data[ends[-1]:]

    def select(self, n: int) -> int:
        """The ``n``-th number, from 0."""
        first = int(self.places[n // EVERY])
        last = int(self.places[n // EVERY + 1]) if n // EVERY + 1 < len(self.places) else 8 * len(self.high) - 1
        ones = np.flatnonzero(np.unpackbits(self.high[first // 8:last // 8 + 1], bitorder="little")[first % 8:])
        at = n * self.width
        low = int.from_bytes(self.low[at // 8:-(-(at + self.width) // 8)].tobytes(), "little") >> at % 8
        return first + int(ones[n % EVERY]) - n << self.width | low & (1 << self.width) - 1

    def all(self) -> np.ndarray:
        """Every number, in order."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little")).astype(np.int64) - np.arange(self.count)
        low = np.unpackbits(self.low, count=self.count * self.width, bitorder="little").reshape(self.count, self.width)
        return (ones << self.width) + low.astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))


class TokenFile(NamedTuple):
    """An opened file; its arrays are views of the bytes it was read from."""

    place: int
    without_id: int
    smallest: int
    doc_ids: Rising
    ends: Rising
    ids: np.ndarray

    @staticmethod
    def pack(place: int, doc_ids: list[int | None], texts: list[np.ndarray]) -> bytes:
        """The bytes of a file; ``doc_ids`` rise, missing ones first."""
        known = np.array([d for d in doc_ids if d is not None], np.int64)
        smallest = int(known[0]) if len(known) else 0
        ids = np.concatenate(texts)
        return (HEADER.pack(MARK, ids.itemsize, len(texts), len(texts) - len(known), len(ids), smallest, place)
                + Rising.pack(known.view(np.uint64) - np.int64(smallest).view(np.uint64))
                + Rising.pack(np.cumsum([len(t) for t in texts])) + ids.tobytes())

    @staticmethod
    def read(data: bytes) -> TokenFile:
        mark, size, _, without_id, count, smallest, place = HEADER.unpack_from(data)
        if mark != MARK:
            raise ValueError("not a file of token ids")
        doc_ids, rest = Rising.read(memoryview(data)[HEADER.size:])
        ends, rest = Rising.read(rest)
        return TokenFile(place, without_id, smallest, doc_ids, ends, np.frombuffer(rest[:size * count], f"<u{size}"))

    def document(self, n: int) -> tuple[int | None, np.ndarray]:
        """The id and token ids of the ``n``-th document, from 0."""
        start = self.ends.select(n - 1) if n else 0
        known = n - self.without_id
        return self.smallest + self.doc_ids.select(known) if known >= 0 else None, self.ids[start:self.ends.select(n)]


def write_token_files(docs: DataFrame, path: str, folder: str | None = None, file_ids: int = FILE_IDS) -> None:
    """Write the ids of all texts below ``path``, a new folder, in ascending order of ``doc_id``.

    ``folder`` holds the vocabulary.  Every document ends with id 0; a null text
    is an empty one, a null ``doc_id`` comes first, and repeated rows are all
    written.  A document is never cut, so a file may be as long as its longest
    one.  Names of files follow no order; each states its place.
    """
    ship_package(docs.sparkSession)
    folder = vocabulary_folder(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, place = load_encoder(folder), TaskContext.get().partitionId() * FILES_SHIFT
        doc_ids, texts, size = [], [], 0

        def closed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([TokenFile.pack(place, doc_ids, texts)], pa.binary())], ["file"])

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                texts.append(encode(encoder, text.as_py()))
                doc_ids.append(doc_id.as_py())
                size += len(texts[-1])
                if size >= file_ids:
                    yield closed()
                    doc_ids, texts, size, place = [], [], 0, place + 1
        if texts:
            yield closed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    files = (rows.repartitionByRange(partitions_for(docs), *order).sortWithinPartitions(*order).mapInArrow(run, "file binary"))
    # The text writer puts bytes down as they are, one row to a file, and commits them as a whole.
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of every document written.

    The checksum is that of the ids as little-endian unsigned 32-bit numbers.
    """
    ship_package(spark)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                file = TokenFile.read(content.as_buffer())
                ends = file.ends.all()
                starts = np.concatenate(([0], ends[:-1]))
                doc_ids = [None] * file.without_id + (file.doc_ids.all() + file.smallest).tolist()
                sums = [zlib.crc32(file.ids[a:b].astype("<u4").tobytes()) for a, b in zip(starts, ends)]
                columns = [pa.array(c, pa.int64()) for c in ([file.place] * len(ends), doc_ids, starts, ends - starts, sums)]
                yield pa.RecordBatch.from_arrays(columns, ["place", "doc_id", "start", "n_tokens", "ids_crc32"])

    found = (spark.read.format("binaryFile").load(path).where("length > 0").select("content")
             .mapInArrow(run, "place bigint, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))
    # One row for each file, however many documents it holds.
    upto = Window.orderBy("place")
    before = (found.groupBy("place").agg(F.sum("n_tokens").alias("size"))
              .select("place", (F.sum("size").over(upto) - F.col("size")).alias("before")))
    return found.join(before, "place").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents, written as files of token ids and read back."""
    path = fresh_dir(spark, "token-files")
    write_token_files(read_documents(spark, data_dir), path, tokenizers)
    return read_token_files(spark, path)
