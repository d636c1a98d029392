"""Spelling variants against a plain version on made-up words."""

from __future__ import annotations

import random

from refresco.llm.spelling import letter_runs, spelling_variants, word_counts


def _near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _plain(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    return rows


def _rows(df) -> dict[str, tuple]:
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in df.collect()}


def test_variants_match_a_plain_version(spark):
    rng = random.Random(4)
    words = {"".join(rng.choice("abñé") for _ in range(rng.randint(3, 7))) for _ in range(500)} | {"日本語", "日本", "x"}
    counts = {w: rng.choice([1, 2, 3, 4, 8, 8, 20, 90]) for w in words}
    rows = spark.createDataFrame([(w, n, "r") for w, n in counts.items()] + [(None, 1, "r")], "word string, n int, root string")
    assert _rows(spelling_variants(rows)) == _plain(counts)


def test_blocks_with_several_parts_keep_all_pairs(spark, monkeypatch):
    monkeypatch.setattr("refresco.llm.spelling.BLOCK_WORDS", 7)
    counts = {a + b + c + "zz": ord(b) for a in "agm" for b in "agm" for c in "agmsy"}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long")
    assert _rows(spelling_variants(rows)) == _plain(counts)


def test_words_are_counted_in_whole_texts(spark, monkeypatch):
    monkeypatch.setattr("refresco.llm.spelling.SLICE_LETTERS", 10)
    docs = spark.createDataFrame([("Ángel ÁNGEL señor-señor x1señor",), ("señor " * 9,), (None,), ("",)], "text string")
    assert {r["word"]: r["n"] for r in word_counts(docs, 5, 1).collect()} == {"Ángel": 2, "señor": 12}
    assert [w for part in letter_runs("AB cd" * 7) for w in part] == ["ab"] + ["cdab"] * 6 + ["cd"]


def test_empty_tables(spark):
    assert spelling_variants(word_counts(spark.createDataFrame([], "text string, word string"))).collect() == []
