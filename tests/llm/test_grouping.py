"""Exact copies, similar texts and components against brute force."""

from __future__ import annotations

import hashlib
import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from refresco.llm.components import connected_components
from refresco.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from refresco.llm.near_dedup import (
    _pairs_in_lists, _set_batches, _short_lists, drop_similar_documents, similar_documents,
)
from tests.llm.conftest import TEXTS


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_exact_duplicates_of_odd_rows(odd_docs):
    rows = exact_duplicates(odd_docs, digest_all=True).collect()
    assert len(rows) == len(TEXTS)
    groups = {}
    for doc_id, text, *_ in TEXTS:
        groups.setdefault(hashlib.sha256(fold(text).encode()).hexdigest(), []).append(doc_id)
    for row in rows:
        ids = groups[row["text_sha256"]]
        assert row["group_size"] == len(ids)
        assert row["keep_id"] == max((i for i in ids if i is not None), default=None)
    assert sum(r["kept"] for r in rows) == len(groups)
    assert drop_exact_duplicates(odd_docs).count() == len(groups)


def test_texts_that_share_an_id_with_a_copy_stay(spark):
    a, b = ("".join(f"{k}{i} " for i in range(30)) for k in "ab")
    docs = spark.createDataFrame([(5, a), (5, b), (9, a), (9, a.upper())], "doc_id long, text string")
    exact = [(r["doc_id"], fold(r["text"])) for r in drop_exact_duplicates(docs).collect()]
    assert sorted(exact) == [(5, b), (9, a)]
    near = [(r["doc_id"], r["text"]) for r in drop_similar_documents(docs.where("doc_id = 9").union(
        spark.createDataFrame([(9, b), (2, a)], docs.schema))).collect()]
    assert sorted(near) == [(2, a), (9, b)]


def test_empty_tables(no_docs):
    assert exact_duplicates(no_docs).count() == 0
    assert similar_documents(no_docs).count() == 0


def brute_groups(texts):
    sets = []
    for _, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
        n = min(len(words), 5)
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min(texts[i][0] for i in range(len(texts)) if group[i] == g) for g in group}
    return {texts[i][0]: (len(sets[i]), first[group[i]]) for i in range(len(texts))}


def test_similar_documents_match_brute_force(spark):
    rng = random.Random(3)
    passage = [f"shared{i}" for i in range(55)]
    texts = []
    for group in range(12):
        base = [f"g{group}w{rng.randrange(500)}" for _ in range(rng.choice([3, 5, 6, 40, 150]))]
        for _ in range(rng.choice([1, 2, 14])):
            copy = [w if rng.random() > 0.02 else f"new{rng.random()}" for w in base]
            texts.append((len(texts), " ".join(copy + passage * (group % 3 == 0))))
    got = similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == brute_groups(texts)


def test_copies_are_listed_once():
    text = " ".join(f"copied{i}" for i in range(30))
    docs = pa.RecordBatch.from_pydict({"doc_id": list(range(50)), "text": [text] * 50, "text_hash": [0] * 50})
    none = SimpleNamespace(value=(np.zeros(0, np.int64), np.zeros(0, np.int64)))
    sets = list(_set_batches(iter([docs])))
    rows = pa.Table.from_batches(_short_lists(none)(iter(sets + sets)))
    assert len(rows) == len(set(rows["shingle"].to_pylist())) == 26 - 21 + 1


def test_similar_odd_rows(odd_docs):
    rows = similar_documents(odd_docs).collect()
    found = {r["doc_id"]: r["component_id"] for r in rows}
    assert len(rows) == len(TEXTS)
    assert found[1] == found[2] == found[3] == 1
    assert found[4] == 4 and found[5] == 5 and found[6] == 6
    assert {r["doc_id"] for r in drop_similar_documents(odd_docs).collect()} == {t[0] for t in TEXTS} - {2, 3}


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (1, 0)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert {r["node"]: r["component"] for r in found.collect()} == {
        **{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 130)}}


def test_members_of_many_common_lists_are_compared_once(spark):
    lists = spark.range(5).selectExpr("id AS shingle", "explode(array(1L, 2L, 3L)) AS node", "5 AS size").withColumn(
        "component", F.col("node"))
    sketches = spark.range(1, 4).selectExpr("id AS node", "array_repeat(0L, 16) AS folded")
    pairs = [tuple(r) for r in _pairs_in_lists(lists, sketches).collect()]
    assert set(pairs) == {(1, 2), (1, 3), (2, 3)} and len(pairs) <= 2 * 3
