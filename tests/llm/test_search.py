"""Ranked lexical search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ledgerlake.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, rank string, n long"


def words(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def ranked(documents, queries, k):
    """Every document scored for every query."""
    counts = [(id, Counter(words(text))) for id, text in documents if words(text)]
    n, length = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    asked = {}
    for id, text in queries:
        asked.setdefault(id, set()).update(words(text))
    rows = []
    for id, terms in asked.items():
        scores = []
        for doc, c in counts:
            norm = 50 + 50 * sum(c.values()) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * norm))
                        for t in terms if t in c)
            if score:
                scores.append((-score, doc))
        rows += [(id, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(rows)


def frame(spark, rows):
    return spark.createDataFrame([(id, text, "x", 0) for id, text in rows], SCHEMA)


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts whose words have very different frequencies, with copies, a long text and odd rows."""
    pick = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    texts = [" ".join(pick.choices(vocabulary, weights, k=pick.randint(1, 60))) for _ in range(400)]
    texts += texts[:40] * 3 + ["W1, w2; É-é 漢字 w250_w251", "", None, " ".join(pick.choices(vocabulary, k=20_000))]
    return list(enumerate(texts))


@pytest.mark.parametrize("postings", [search.SHARD_POSTINGS, 500])
def test_equals_scoring_everything(spark, corpus, monkeypatch, postings):
    monkeypatch.setattr(search, "SHARD_POSTINGS", postings)
    queries = [(i, corpus[i * 7][1]) for i in range(12)] + [(90, "w299 É"), (91, "unheard"), (92, None), (0, "w298"), (93, "w1"), (93, "w1")]
    found = search.best_documents(frame(spark, corpus), spark.createDataFrame(queries, "item_id long, text string"), k=7)
    assert sorted(map(tuple, found.collect())) == ranked(corpus, queries, 7)


def test_blocks_of_queries_give_the_same_result(spark, corpus, monkeypatch):
    queries = spark.createDataFrame([(i, corpus[i][1]) for i in range(6)], "item_id long, text string")
    once = search.best_documents(frame(spark, corpus), queries, k=5).collect()
    monkeypatch.setattr(search, "QUERY_CHARS", 300)
    assert sorted(search.best_documents(frame(spark, corpus), queries, k=5).collect()) == sorted(once)


def test_accumulators_are_limited_but_scores_are_whole():
    """Terms after the rare one only complete documents that can still be among the best."""
    import numpy as np
    import pyarrow as pa
    terms = [[0, 1]] * 2 + [[1]] * 50
    rows = pa.table({"id": list(range(52)), "n": pa.array([2] * 2 + [1] * 50), "terms": pa.array(terms, pa.list_(pa.int32())),
                     "counts": pa.array([[1] * len(t) for t in terms], pa.list_(pa.int64()))})
    query = search.Query(np.array([0, 1]), np.array([3000, 40]))
    found, scores = search.Shard(rows, 52, 54, 2).search(query, 2)
    assert found.tolist() == [0, 1] and query.floor == scores.min() > 3000 * 10**9 // 4000


def test_empty_tables(spark, corpus):
    queries = spark.createDataFrame([(1, "w1")], "item_id long, text string")
    assert search.best_documents(frame(spark, []), queries).count() == 0
    nothing = search.best_documents(frame(spark, corpus), queries.limit(0))
    assert nothing.columns == ["item_id", "rank", "doc_id", "score"] and nothing.count() == 0
