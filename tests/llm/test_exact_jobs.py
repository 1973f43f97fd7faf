"""Corpus jobs compared with plain Python over small rows.  All texts and credentials are made up."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quillspark.llm import (license_scan, near_duplicates, neighbours, packing, piece_encoding, quality_rules,
                            secret_scan, sharding)
from quillspark.llm.documents import read_documents

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, blob string, score double, words string"
LONG = "lorem ipsum dolor " * 4000
# Invented credentials in the formats the rules look for.
TEXTS = [
    None, "", " \n\t ", LONG, "é" * 3 + ' Password = "abc.DEF/123" token:short secret:longenough1',
    "AKIA" + "Z9" * 8 + " " + "0a" * 20 + " api_key=" + "f" * 40, "token=" + "0a" * 20 + " AKIASHORT",
    "Licensed under the MIT License, GNU General Public License; cc by-nc mit license", "one two one two " * 9,
    "a b c d e f g h i j", "same\nsame\n\nsame", "same\nsame\n\nsame", "🙂 x#y | <b> $$$ " * 5,
    "-----BEGIN RSA PRIVATE KEY-----", "secret_x passwd:=abcdefghijk", "one text <|endoftext|> another"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 3 else None, "s", 0, "clash", 0.5, "clash") for i, t in enumerate(TEXTS)]
    rows += [rows[8], (None, "a null id", "de", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_text(frame, docs):
    """Result rows beside the text of their document, for ids that are there."""
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    rows = frame.collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(r["doc_id"] for r in docs.collect())
    return [(texts[r["doc_id"]], r) for r in rows]


def base_secrets(text):
    kinds = [("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
             ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]
    return sorted((m.start(), n, kind, m.end()) for n, (kind, p, g, least) in enumerate(kinds)
                  for m in re.finditer(p, text) if len(m[g]) >= least)


def test_secrets(docs, scratch):
    for text, row in by_text(secret_scan.scan_documents(docs, f"{scratch}/ledger"), docs):
        want = base_secrets(text)
        joined = ",".join(f"{k}:{a}:{b}" for a, _, k, b in want)
        assert row["base_sha256"] == hashlib.sha256(joined.encode()).hexdigest()
        assert row["n_assign"] == sum(w[2] == "assign" for w in want)
        assert set(filter(None, joined.split(","))) <= set(row["spans"].split(","))


def test_only_unseen_texts_and_rules_are_scanned(docs, scratch):
    some, ledger = docs.where("doc_id < 8"), f"{scratch}/ledger"
    first = secret_scan.update_ledger(some, ledger, secret_scan.BASE_RULES)
    before = first.count()
    assert before == 3 * 7  # a null text is an empty one
    assert secret_scan.update_ledger(some, ledger, secret_scan.BASE_RULES).count() == before
    newer = (secret_scan.BASE_RULES[0]._replace(version=2), *secret_scan.BASE_RULES[1:])
    assert secret_scan.update_ledger(some, ledger, newer).count() == before + 7


def test_masked_texts_hold_no_secret(docs, scratch):
    masked = secret_scan.mask_secrets(docs, f"{scratch}/ledger")
    assert masked.columns == docs.columns
    for text, row in by_text(masked, docs):
        assert not base_secrets(row["text"] or "")
        if not base_secrets(text) and "PRIVATE KEY" not in text:
            assert (row["text"] or "") == text


def test_licenses(docs):
    for text, row in by_text(license_scan.scan_documents(docs), docs):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        at = [(i, t.label) for t in license_scan.PHRASES for i in range(len(words))
              if words[i:i + len(t.text.split())] == t.text.split()]
        assert (row["n_words"], row["n_base"]) == (len(words), len(at))
        assert row["base_labels"] == ",".join(sorted({label for _, label in at}))
        assert row["first_word"] == min((i for i, _ in at), default=None)
        assert row["last_word"] == max((i for i, _ in at), default=None)


def test_every_character_counts_as_word_or_gap(spark):
    """Made-up texts: every ASCII character and the limits of the longer ones, each between two digits."""
    characters = [*map(chr, range(128)), "\x80", "\uD7FF", "\uE000", "\uFFFF", "\U00010000", "\U0010FFFF"]
    frame = spark.createDataFrame([(i, f"0{c}0") for i, c in enumerate(characters)], "doc_id long, text string")
    found = license_scan.scan_documents(frame)
    assert {characters[r["doc_id"]]: r["n_words"] for r in found.collect()} == {
        c: 1 if c > "\x7F" or c.isalnum() else 2 for c in characters}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert license_scan.WORD in plan and "translate" not in plan


def test_only_runs_of_template_words_are_hashed(spark):
    """Made-up words; short and missing word lists have no runs."""
    frame = spark.createDataFrame([(["a", "mit", "license", "mit", "b", "license"],), (["mit"],), ([],), (None,)], "words array<string>")
    runs = [license_scan._grams("words", 2, known) for known in (None, {"mit", "license"}, set())]
    every, some, none = zip(*frame.select(*runs).collect())
    assert [[g["at"] for g in found] for found in some] == [[1, 2], [], [], []]
    assert some[0] == every[0][1:3] and not any(none)


@pytest.mark.parametrize("templates", [license_scan.PHRASES, license_scan.NOTICES])
def test_one_kind_of_template_is_enough(spark, templates):
    frame = spark.createDataFrame([(1, f"mit license. {license_scan.NOTICES[0].text}")], "doc_id long, text string")
    row = license_scan.scan_documents(frame, templates).first()
    assert (row["labels"], row["n_base"]) == ("mit", int(templates is license_scan.PHRASES))


def test_notice_with_changed_words_is_found(spark):
    notice = license_scan.NOTICES[0].text.replace("obtaining a copy", "who is obtaining one copy")
    frame = spark.createDataFrame([(1, f"Code. {notice.upper()} end")], "doc_id long, text string")
    row = license_scan.scan_documents(frame).first()
    assert (row["labels"], row["base_labels"]) == ("mit", "") and 0.6 <= row["score"] < 1


def test_quality_measures(docs):
    for text, row in by_text(quality_rules.filter_documents(docs), docs):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        count = Counter(runs)
        repeated = {i + k for i, r in enumerate(runs) if count[r] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:6] == want, text[:40]
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_licences_that_share_sentences_are_told_apart(spark):
    """Long texts are filled with made-up words; a null id is an id too."""
    filler = " ".join(f"word{i}" for i in range(500))
    cases = [(i, label, f"{filler} {' '.join(texts)} {filler}") for i, (label, texts) in enumerate(license_scan.PASSAGES.items())]
    cases += [(None, "lgpl", license_scan.PASSAGES["lgpl"][0].replace("library", "program")),
              (100, "gpl,lgpl", license_scan.PASSAGES["lgpl"][0] + license_scan.PASSAGES["gpl"][0]), (101, "", filler)]
    docs = spark.createDataFrame([(i, text) for i, _, text in cases], "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in license_scan.scan_documents(docs).collect()}
    assert got == {i: label for i, label, _ in cases}


def test_shards(docs, scratch):
    rows = by_text(sharding.shard_documents(docs, f"{scratch}/shards", 4), docs)
    slots = {}
    for text, row in rows:
        slots.setdefault(row["shard"], []).append(row["slot"])
        assert (row["size"], row["text_crc32"]) == (len(text.encode()) + 16, zlib.crc32(text.encode()))
        assert row["grown_shard"] in (row["shard"], 4)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


def test_pieces_equal_the_library(docs, tokenizers):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(tokenizers, piece_encoding.MODEL)
    library = SentencePieceProcessor(model_file=path)
    for text, row in by_text(piece_encoding.encode_documents(docs, path), docs):
        assert row["ids"] == library.encode(text) and row["restored"]
    text = F.coalesce("text", F.lit(""))
    again = docs.select(text.alias("text"), piece_encoding.decode(piece_encoding.encode(text, path), path).alias("back"))
    assert again.where("text <> back").count() == 0


def test_packing(docs, scratch, tokenizers):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    pieces = packing.pack_documents(docs, tokenizers, f"{scratch}/tokens", 64).collect()
    held, filled = {}, {}
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4").tolist()
        assert len(ids) == p["length"] and zlib.crc32(p["ids"]) == p["ids_crc32"]
        held.setdefault(p["doc_id"], {})[p["start"], p["sequence_id"], p["offset"]] = ids
        filled.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for doc_id, text in docs.select("doc_id", "text").distinct().collect():
        parts = held[doc_id]
        copies = 2 if doc_id == 8 else 1
        want = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum(map(len, parts.values())) == copies * len(want)
        for (start, *_), ids in parts.items():
            assert want[start:start + len(ids)] == ids
    for parts in filled.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_near_duplicates(spark, docs):
    dice = np.random.default_rng(1)
    word = lambda: "".join(dice.choice(list("abcdefgh"), 6))
    passage, rows = [word() for _ in range(160)], []
    for i in range(60):  # copies with a changed word, and others that share half of the passage
        text = list(passage) if i < 30 else passage[:80] + [word() for _ in range(80)]
        if i < 30:
            text[int(dice.integers(160))] = word()
        rows.append((100 + i, " ".join(text)))
    frame = docs.select("doc_id", "text").unionAll(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {}
    for r in near_duplicates.duplicate_groups(frame).collect():
        found.setdefault(r["group_id"], []).append(r["doc_id"])
    assert sorted(found[100]) == list(range(100, 130))
    assert all(found[i] == [i] for i in range(130, 160))
    assert sorted(found[10]) == [10, 11] and sorted(found[0]) == [0, 1]
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == docs.select(F.coalesce("text", F.lit(""))).distinct().count()


def test_copies_unlike_each_other_join_their_original(spark):
    dice = np.random.default_rng(3)
    original = [f"word{i}" for i in range(204)]  # made-up text
    texts = [original]
    for i in range(400):  # 180 of 220 runs shared with the original, about 160 of 240 with another copy
        texts.append(list(original))
        for k in dice.choice(np.arange(5, 199, 6), 4, replace=False):
            texts[-1][k] = f"new{i}x{k}"
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = near_duplicates.duplicate_groups(frame).collect()
    assert {(r["group_id"], r["group_size"]) for r in rows} == {(0, 401)}


def test_signatures_estimate_similarity():
    a, b = np.arange(1, 1001, dtype=np.uint64), np.arange(201, 1201, dtype=np.uint64)
    ones = np.ones(1000)
    same = np.mean(near_duplicates.signature(a, ones, 4096) == near_duplicates.signature(b, ones, 4096))
    assert abs(same - 800 / 1200) < 0.03


def test_neighbours(spark):
    dice = np.random.default_rng(2)
    vectors = [v.tolist() for v in dice.normal(size=(300, 8)).round(3)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [
        (300, None), (301, [0.0] * 8), (302, [None] * 8), (303, [float("nan")] * 8), (20, vectors[20]),
        *[(400 + i, vectors[0]) for i in range(30)]]  # ties
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0, fewest=1).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    good = {i: np.array(v) for i, v in rows if i < 300 or i >= 400}
    for query in (i for i in good if i % 20 == 0):
        want = sorted((-float((good[query] * v).sum()), i) for i, v in good.items() if i != query)[:20]
        assert [i for _, i in want] == [i for i, _ in got[query]]
    assert neighbours.nearest(frame.where("vec_id < 0"), F.lit(True)).count() == 0


def test_empty_tables(docs, scratch, tokenizers):
    none = docs.where("doc_id < 0")
    for i, frame in enumerate([
            secret_scan.scan_documents(none, f"{scratch}/a"), license_scan.scan_documents(none),
            quality_rules.filter_documents(none), sharding.shard_documents(none, f"{scratch}/b"),
            near_duplicates.duplicate_groups(none), secret_scan.mask_secrets(none, f"{scratch}/c"),
            piece_encoding.encode_documents(none, os.path.join(tokenizers, piece_encoding.MODEL)),
            packing.pack_texts(none, tokenizers)]):
        assert frame.count() == 0, i


def test_groups_equal_a_full_comparison(spark, sf_small):
    """Every link of a plain comparison is found; texts that it keeps apart stay apart."""
    texts = {r["doc_id"]: r["text"] for r in read_documents(spark, sf_small).collect()}
    words = {i: re.split(r"[\x20\x09-\x0D]+", t.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})) for i, t in texts.items() if t and t.strip()}
    runs = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, w in words.items()}
    group = {i: {i} for i in runs}
    ids = sorted(runs, key=lambda i: len(runs[i]))
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            if len(runs[i]) < 0.8 * len(runs[j]):
                break
            shared = len(runs[i] & runs[j])
            if shared >= 0.8 * (len(runs[i]) + len(runs[j]) - shared) and group[i] is not group[j]:
                group[i] |= group[j]
                for k in group[j]:
                    group[k] = group[i]
    got = {r["doc_id"]: r["group_id"] for r in near_duplicates.duplicate_groups(read_documents(spark, sf_small)).collect()}
    assert {i: min(g) for i, g in group.items()} == {i: got[i] for i in group}


def test_blocks_find_every_link_and_list_few():
    dice = np.random.default_rng(6)
    base = dice.integers(0, 10 ** 9, 60)
    sets = [np.unique(np.concatenate([dice.choice(base, 54, replace=False), dice.integers(0, 10 ** 9, 6)])) for _ in range(90)]
    share = lambda a, b: len(set(a) & set(b)) / len(set(a) | set(b))
    label = list(range(90))
    for i in range(90):
        for j in range(i):
            if share(sets[i], sets[j]) >= 0.8:
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    own, others = near_duplicates.spanning_links(sets, sets, np.arange(90))
    assert own.tolist() == others.tolist() == label and len(set(label)) > 1
