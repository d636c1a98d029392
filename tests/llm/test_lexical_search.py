"""Ranked search against a plain version of the score on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from refresco.llm import lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def _terms(text: str | None) -> Counter:
    return Counter(TERM.findall("".join(c.lower() if c.isascii() else c for c in text or "")))


def _plain(docs: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    counted = [(doc_id, terms) for doc_id, text, *_ in docs if (terms := _terms(text))]
    n_docs, n_terms = len(counted), sum(t.total() for _, t in counted)
    df = Counter(term for _, terms in counted for term in terms)
    rows = []
    for item_id, text in dict.fromkeys(queries):
        scores = []
        for doc_id, terms in counted:
            m, score = 75 + 25 * terms.total() * n_docs // n_terms, 0
            for term, repeats in _terms(text).items():
                if tf := terms[term]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                    score += repeats * w * (10**9 * tf // (1000 * tf + 12 * m))
            if score:
                scores.append((-score, doc_id is None, doc_id))
        rows += [(item_id, i + 1, d, -s) for i, (s, _, d) in enumerate(sorted(scores)[:top])]
    return sorted(rows, key=str)


def test_ranking_matches_a_plain_version(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "SHARD_DOCS", 40)
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", 5)
    rng = random.Random(7)
    vocabulary = [f"Wórd{i}" for i in range(80)]
    weights = [1 / (i + 1) for i in range(80)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 60))) for _ in range(400)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(None, texts[3]), (5, texts[3]), (900, None), (901, " ,.")]
    queries = [(i, " ".join(rng.choices(vocabulary, k=9)) + " unseen") for i in range(14)]
    queries += [queries[0], (1, "wÓrd1 wórd2"), (None, "wórd3"), (50, None), (51, ""), (52, "nothing-here")]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, query string").repartition(3)
    found = lexical_search.best_documents(frame, spark.createDataFrame(queries, "item_id long, text string"), top=6)
    assert sorted(map(tuple, found.collect()), key=str) == _plain(docs, queries, 6)
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    found = lexical_search.best_documents(odd_docs, spark.createDataFrame([(1, "WORD7 x two here")], "item_id long, text string"))
    assert sorted(map(tuple, found.collect()), key=str) == _plain(rows, [(1, "WORD7 x two here")], 20)


def test_a_text_longer_than_one_slice_counts_whole(spark):
    long = "filler " * 400_000 + "needle"
    docs = spark.createDataFrame([(1, long), (2, "needle"), (3, "hay")], "doc_id long, text string")
    found = lexical_search.best_documents(docs, spark.createDataFrame([(1, "needle")], "item_id long, text string"))
    assert [tuple(r) for r in found.orderBy("rank").collect()] == _plain([(1, long), (2, "needle"), (3, "hay")], [(1, "needle")], 20)


def test_empty_tables(spark, no_docs, odd_docs):
    queries = spark.createDataFrame([(1, "word1")], "item_id long, text string")
    assert lexical_search.best_documents(no_docs, queries).collect() == []
    assert lexical_search.best_documents(odd_docs, queries.where("false")).collect() == []
