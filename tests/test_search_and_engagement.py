"""Unified posts, search, learnt languages and engagement.  Small rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest
import regex

from quillspark.plans import languages, search, unified
from quillspark.plans.archive import distinct_posts_with_text
from quillspark.sources.feed import FEED_SCHEMA
from quillspark.streaming import engagement_jobs
from quillspark.tables import FEED_POSTS, read_table
from tests.brute import bigrams, bucket
from tests.compare import assert_same_rows, land

SQL_CASES = [
    (unified.unify_posts, unified.UNIFY_POSTS_SQL),
    (engagement_jobs.post_engagement_stream, engagement_jobs.POST_ENGAGEMENT_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_reference(spark, sf_small, odd_dir, job, sql):
    for folder in (sf_small, odd_dir):
        assert_same_rows(job(spark, folder), sql, folder)


def test_own_posts_come_before_embedded_ones(spark):
    post = lambda text, inner=None: json.dumps({"id": 1, "text": text, "retweetedStatus": inner})
    values = [post("b"), " " + post("c") + "\n", post("d") + "}", '{"id": "1"}', "[]", None, '{"id": 99999999999999999999}',
              json.dumps({"id": 2, "retweetedStatus": {"id": 1, "text": "a"}}), json.dumps({"id": 3, "retweetedStatus": {"id": 4}})]
    found = unified.posts_in_json(spark.createDataFrame([(v,) for v in values], "value string"))
    none = found.limit(0)
    rows = {r["id"]: r for r in unified.unify({"feed": none, "archive": none, "topic": found, "keyed": found}).collect()}
    assert {i: (r["text"], r["archive_count"], r["topic_count"], r["keyed_count"]) for i, r in rows.items()} == {
        1: ("b", 0, 3, 3), 2: (None, 0, 1, 1), 3: (None, 0, 1, 1), 4: (None, 0, 1, 1)}


def best_by_hand(posts: dict[int, str], query: str, k: int) -> list[tuple]:
    split = lambda text: [w.lower() for w in regex.findall(r"[\p{L}\p{Nd}][\p{L}\p{Nd}\p{M}]*", text)]
    counts = {i: Counter(split(text)) for i, text in posts.items()}
    mean = sum(c.total() for c in counts.values()) / len(counts)
    scores = defaultdict(float)
    for word in set(split(query)):
        n = sum(word in c for c in counts.values())
        for i, c in counts.items():
            if word in c:
                scores[i] += (math.log(1 + (len(posts) - n + 0.5) / (n + 0.5)) * 2.2 * c[word]
                              / (c[word] + 1.2 * (0.25 + 0.75 * c.total() / mean)))
    return sorted(((-round(s, 6), i) for i, s in scores.items()))[:k]


def test_search_ranks_as_by_hand(spark, sf_small):
    posts = {r["id"]: r["text"] for r in distinct_posts_with_text(spark, sf_small).collect()}
    got = search.search_archive(spark, sf_small).collect()
    assert [(-r["score"], r["id"]) for r in got] == best_by_hand(posts, "ta ro", 20)
    assert [r["rank"] for r in got] == list(range(1, 21)) and all(r["text"] == posts[r["id"]] for r in got)


def test_saved_index_answers_without_the_archive(spark, scratch):
    posts = {1: "Ta-ta, RO!", 2: "ta", 3: "", 4: "été 2nd ٥", 5: "ta", 6: "́ro _ro_ \U0001F600ro"}
    search.write_index(spark.createDataFrame(list(posts.items()), "id long, text string"), f"{scratch}/index")
    for query in ("ta ro", "TA ta", "été", "٥", "", "unknown", "_"):
        got = search.search_archive(spark, f"{scratch}/no-data", query, 3, f"{scratch}/index").collect()
        assert [(-r["score"], r["id"]) for r in got] == best_by_hand(posts, query, 3), query


def test_labels_are_the_likeliest_languages(spark, sf_small):
    posts = read_table(spark, sf_small, FEED_POSTS).select("id", "text", "lang")
    rows = {tuple(r) for r in posts.where("text is not null").collect()}
    known, seen = Counter(), defaultdict(Counter)
    for _, text, lang in rows:
        if lang not in (None, "und"):
            known[lang] += 1
            seen[lang].update(bucket(t) for t in bigrams(text))
    terms = {lang: c.total() + 1000 for lang, c in seen.items()}

    def scores(text):
        counts = Counter(bucket(t) for t in bigrams(text))
        return {lang: math.log(n / known.total()) + sum(k * math.log((seen[lang][b] + 1) / terms[lang]) for b, k in counts.items())
                for lang, n in known.items()}

    wanted = {(i, text) for i, text, lang in rows if lang in (None, "und")}
    for at_once in (languages.LANGUAGES, 3):     # many languages take several passes
        got = languages.label_languages(posts, at_once).collect()
        assert len(got) == len(wanted) and {(r["id"], r["text"]) for r in got} == wanted
        for r in got:
            found = scores(r["text"])
            assert found[r["label"]] >= max(found.values()) - 1e-9 * abs(max(found.values()))


def test_no_label_without_labelled_posts(spark):
    rows = spark.createDataFrame([(1, "ab", None), (1, "ab", "und"), (2, None, None), (3, "", "und")], "id long, text string, lang string")
    assert sorted(map(tuple, languages.label_languages(rows).collect())) == [(1, "ab", None), (3, "", None)]


def test_engagement_goes_on_after_a_restart(spark, sf_small, scratch):
    """Responses before their post, repeated, to themselves, of both kinds, and of earlier times in later rows."""
    rows = [[(2, 9, 1, None), (2, 9, 1, None), (3, 8, None, 1), (4, 4, 4, None), (5, 5, 77, None)],
            [(1, 7, None, None), (2, 3, None, None), (3, 8, 1, 1)], [(1, 6, None, None), (2, 9, 1, None)]]
    for part in rows:
        full = [dict.fromkeys(FEED_SCHEMA.names) | {"id": i, "created_at": dt.datetime(2026, 11, 1, 0, 0, at), "in_reply_to_id": reply,
                                                    "retweet_of_id": retweet} for i, at, reply, retweet in part]
        land(spark.createDataFrame(full, FEED_SCHEMA), f"{scratch}/feed")
        got = engagement_jobs.post_engagement_stream(spark, sf_small, f"{scratch}/feed", f"{scratch}/work").collect()
    assert [tuple(r) for r in got] == [(1, 2, 1, -3000)]
