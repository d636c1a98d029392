"""Scores, rules, secrets, mixing and archives on built rows."""

from __future__ import annotations

import hashlib
import io
import random

import pytest
from pyspark.sql import functions as F

from refresco.llm import mixing, quality, secrets, toxicity, warc
from refresco.llm.language import identify_languages
from tests.llm.conftest import TEXTS


def brute_repeats(words, size=8):
    runs = [tuple(words[i:i + size]) for i in range(len(words) - size + 1)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(size)}
    return len(covered)


def test_quality_counts(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice("abc") + "#" * rng.randrange(2) for _ in range(n)) + "\nend é\nend é" for n in range(0, 60, 7)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    for row in quality.judged_documents(docs).collect():
        text = texts[row["doc_id"]]
        words = text.split()
        assert (row["n_words"], row["word_chars"], row["n_symbols"]) == (len(words), sum(map(len, words)), text.count("#"))
        assert row["n_dup_lines"] == 1 and row["n_repeat_words"] == brute_repeats(words)


def test_every_sound_document_is_compared(spark):
    # Made-up texts: ordinary ones, ones too short to pass, and ones full of symbols.
    rng = random.Random(4)

    def text(end=""):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) + end for _ in range(60))

    groups = {("en", "big"): (450, 0), ("en", "mostly short"): (120, 400), ("fr", "small"): (30, 0)}
    rows = [(*key, kind, body) for key, (good, short) in groups.items() for kind, body in [
        *(("good", text()) for _ in range(good)), *(("short", "too short") for _ in range(short)), ("junk", text("#$%&"))]]
    docs = spark.createDataFrame([(i, r[3], *r[:2]) for i, r in enumerate(rows)], "doc_id long, text string, lang string, source string")
    for judged in (docs, docs.where("lang = 'fr'")):
        found = quality.judged_documents(judged).collect()
        assert len(found) == judged.count()
        for row in found:
            assert row["kept"] == (rows[row["doc_id"]][2] == "good"), row


def test_language_is_learned_and_predicted(spark, no_docs, odd_docs):
    # Made-up languages with different syllables.
    rng = random.Random(2)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["str", "ung", "ech"]}
    rows = [(2 * i + j, " ".join("".join(rng.choices(parts[k], k=3)) for _ in range(30)), k) for i in range(60) for j, k in enumerate(parts)]
    docs = spark.createDataFrame([*rows, (999, "12 !", "aa"), (998, None, "aa")], "doc_id long, text string, lang string")
    found = identify_languages(docs, F.col("doc_id") % 3 == 0).join(docs.drop("text"), "doc_id").collect()
    assert all(r["lang_pred"] == r["lang"] and r["score"] > 0.9 for r in found if r["held_out"] and r["doc_id"] < 900)
    assert all(r["lang_pred"] == "und" for r in found if r["doc_id"] > 900)
    assert identify_languages(no_docs, F.lit(False)).count() == 0
    assert identify_languages(odd_docs, F.lit(True)).where("lang_pred <> 'und'").count() == 0


def test_toxicity_of_odd_rows_without_labels(spark, odd_docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(odd_docs, none, F.lit(False)).collect()
    assert len(rows) == len(TEXTS) and all(r["score"] == 0 for r in rows)


def test_secret_spans_and_spread(spark, odd_docs):
    # Made-up credentials: one copied by four owners, one seen once.
    copied, own = "password = hunter2hunter2", "token: 'abcDEF123456xyz'"
    docs = spark.createDataFrame([*((i, f"é {copied}", f"o{i}") for i in range(4)), (9, own, "o1")], "doc_id long, text string, owner string")
    rows = {r["doc_id"]: r for r in secrets.find_secrets(docs, "doc_id", "owner").collect()}
    assert rows[0]["spans"] == f"assign:2:{2 + len(copied)}" and rows[0]["n_examples"] == 1
    assert rows[9]["n_live"] == 1
    assert rows[0]["base_sha256"] == hashlib.sha256(rows[0]["spans"].encode()).hexdigest()
    assert secrets.find_secrets(odd_docs, "doc_id", "source").count() == len(TEXTS)


def test_unnamed_secrets_have_a_digit_and_few_places(spark):
    # Made-up strings: one in a single document, one that its only owner repeats widely, one without a digit.
    own, wide, plain = "Qx7" + "aB3dE" * 5, "Zk9" + "cD4fG" * 5, "AbcdefghijklmnopqrstuvwxyzX,5"
    rows = [(0, f"see {own} and {plain}", "o"), *((i, f"see {wide}", "o") for i in range(1, secrets.EXAMPLE_REPOSITORIES + 1))]
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, owner string"), "doc_id", "owner").collect()
    assert {r["doc_id"]: r["spans"] for r in found} == {i: "" if i else f"opaque:4:{4 + len(own)}" for i, *_ in rows}


def test_mixing_meets_its_targets(spark, odd_docs):
    rows = [(i, ("good fine " if i % 4 else "bad awful ") * 50) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, "bad").otherwise("good").alias("domain"))
    mixed = mixing.mix_to_targets(docs, labels, {"good": 0.9, "bad": 0.1}, "good")
    good, bad = mixed.agg(*[F.sum(F.col("rate") * F.col("n_words") * F.col("membership")[k]) for k in (0, 1)]).first()
    assert bad / (good + bad) == pytest.approx(0.1, abs=0.01)
    assert mixing.mix_to_targets(odd_docs, labels.limit(0), {"good": 0.9, "bad": 0.1}, "good").count() == len(TEXTS)


def test_archives_round_trip(spark, scratch_dir):
    long = "é" * 80
    pages = [(1, "http://a\r\nX: y", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = warc.read_archives(warc.write_archives(table, scratch_dir), scratch_dir).collect()
    found = {r["page_id"]: r for r in rows}
    assert len(rows) == len(pages)
    for page_id, _, html in pages:
        body = (html or "").encode()
        assert (found[page_id]["payload_bytes"], found[page_id]["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
    assert [found[i]["refers_to"] for i in (1, 2, 3, 4, 5)] == [None, 1, None, None, None]


def test_reader_rejects_damaged_archives():
    good = warc.record_bytes(1, "u", b"body", 4, hashlib.sha256(b"body").hexdigest(), None, "d")
    wrong = warc.record_bytes(1, "u", b"body", 4, "0" * 64, None, "d")
    assert [r["payload"] for r in warc.records(io.BytesIO(good + good))] == [b"body"] * 2
    with pytest.raises(warc.DigestError):
        list(warc.records(io.BytesIO(wrong)))
    with pytest.raises(EOFError):
        list(warc.records(io.BytesIO(good[:-9])))


def test_mixing_solves_for_soft_memberships_and_small_targets(spark):
    # Memberships are given, so the fit is compared with targets that are known to be within reach.
    rows = [(1000, [0.55, 0.45, 0.0])] * 60 + [(1000, [0.45, 0.55, 0.0])] * 60 + [(10, [0.0, 0.02, 0.98])] * 900
    members = spark.createDataFrame(rows, "n_words long, membership array<double>")
    rate = mixing._fit_rates(members, [0.54, 0.45, 0.01], 0, None)
    row = members.agg(*[F.sum(rate * F.col("n_words") * F.col("membership")[k]) for k in range(3)], F.min(rate)).first()
    size = 60 * 1000.0
    assert row[0] == pytest.approx(size, rel=1e-3)
    assert row[1] == pytest.approx(size * 45 / 54, rel=1e-2) and row[2] == pytest.approx(size / 54, rel=1e-2)
    assert row[3] >= 0


def test_a_small_target_keeps_its_share_of_documents(spark):
    docs = [(i, ("alpha beta gamma " if i < 1000 else "rho sigma tau ") * 20) for i in range(2000)]
    labels = [(i, "many" if i < 1000 else "few") for i in range(0, 2000, 4)]
    mixed = mixing.mix_to_targets(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, domain string"),
        {"many": 0.98, "few": 0.02}, "many")
    used = {r["few"]: r["n"] for r in mixed.groupBy((F.col("doc_id") >= 1000).alias("few")).agg(F.sum("copies").alias("n")).collect()}
    assert used[False] == 1000 and 8 <= used[True] <= 36


def test_clean_documents_stay_when_few_words_tell_the_domains_apart(spark):
    # Made-up texts of mostly rare words; a tenth of them holds one telling word.
    rng = random.Random(6)

    def text(bad):
        body = ["".join(rng.choices("abcdefgh", k=rng.choice((1, 2, 5, 7)))) for _ in range(rng.randint(40, 160))]
        return " ".join([*body, *(["Nasty"] if bad else [])])

    docs = spark.createDataFrame([(i, text(i % 10 == 3)) for i in range(3000)], "doc_id long, text string")
    bad = F.col("doc_id") % 10 == 3
    labels = docs.where("doc_id < 2000").select("doc_id", bad.cast("int").alias("toxic"), F.lit(1).alias("quality"))
    kept = mixing.use_in_proportion(docs, labels).where("doc_id >= 2000")
    found = {r["bad"]: r["count"] for r in kept.groupBy(bad.alias("bad")).count().collect()}
    assert found[False] >= 0.98 * 900 and found.get(True, 0) <= 50
