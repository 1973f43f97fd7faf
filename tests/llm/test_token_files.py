"""Files of token ids: exact round trips, and ids equal to the tokenizers library's."""

from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quillspark.llm import token_files
from quillspark.llm.documents import read_documents
from quillspark.llm.token_ids import VOCABULARY, encode, load_encoder

FOLDER = os.environ["TOKENIZER_DIR"]
LIBRARY = Tokenizer.from_file(os.path.join(FOLDER, VOCABULARY))
ADDED = [t.content for t in LIBRARY.get_added_tokens_decoder().values()]


def library_ids(text: str) -> list[int]:
    return [*LIBRARY.encode(text, add_special_tokens=False).ids, 0]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.sampled_from([*ADDED, " ", "\n", "  ", "it's", "<|"]), st.text(max_size=12)), max_size=8))
def test_ids_equal_the_librarys(parts):
    text = "".join(parts)
    assert encode(load_encoder(FOLDER), text).tolist() == library_ids(text)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 2 ** 40), max_size=700), st.integers(0, 40))
def test_rising_numbers_come_back(values, shift):
    values = sorted(v >> shift for v in values)
    read, rest = token_files.Rising.read(memoryview(token_files.Rising.pack(np.array(values, np.int64)) + b"rest"))
    assert read.all().tolist() == values and bytes(rest) == b"rest"
    assert [read.select(n) for n in range(len(values))] == values


def test_boundaries_take_little_room():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 2000, 100_000))
    assert len(token_files.Rising.pack(ends)) * 8 < 13 * len(ends)


def test_any_document_is_read_alone():
    texts = [np.arange(n % 9 + 1, dtype="<u2") for n in range(1000)]
    ids = [None, None, *range(-5, 2 * 998 - 5, 2)]
    file = token_files.TokenFile.read(token_files.TokenFile.pack(7, ids, texts) + b"\n")
    assert file.place == 7
    for n in (0, 1, 2, 255, 256, 257, 999):
        doc_id, own = file.document(n)
        assert doc_id == ids[n] and own.tolist() == texts[n].tolist()


def check(spark, docs, path, **size):
    token_files.write_token_files(docs, path, **size)
    got, start = token_files.read_token_files(spark, path).collect(), 0
    want = sorted(((r["doc_id"] is not None, r["doc_id"] or 0), library_ids(r["text"] or "")) for r in docs.select("doc_id", "text").collect())
    assert len(got) == len(want)
    by_start = sorted(got, key=lambda r: r["start"])
    key = lambda r: (r[0], r[2], r[3])
    assert sorted(map(key, by_start), key=str) == sorted(
        ((k[1] if k[0] else None, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for k, ids in want), key=str)
    for r, (k, _) in zip(by_start, want):
        assert r["start"] == start and r["doc_id"] == (k[1] if k[0] else None)
        start += r["n_tokens"]


def test_documents_come_back_in_order(spark, odd_dir, scratch):
    check(spark, read_documents(spark, odd_dir), f"{scratch}/files", file_ids=5000)


def test_odd_rows(spark, scratch):
    """Texts made up for the test; some columns have the names of helper columns."""
    rows = [(5, "b"), (None, "no id"), (5, "b"), (-3, None), (7, ""), (9, "word " * 200_000), (2 ** 62, ADDED[0]), (-2 ** 62, "\x00\n")]
    docs = spark.createDataFrame([(*r, b"", 1) for r in rows], "doc_id bigint, text string, file binary, place int")
    check(spark, docs, f"{scratch}/odd")
    check(spark, docs.limit(0), f"{scratch}/none")
