"""Toxicity scores from gradient-boosted trees over a few dense text features.

A lexicon of words and word beginnings that mark toxic texts is learned from labelled
documents. Each text is then described by how densely it uses the lexicon, how often
it does so next to a second-person word, and its rates of capitals, exclamation and
question marks, other punctuation and disguised spellings. Boosted trees rank texts by
these features, and an isotonic fit turns the ranking into probabilities. The lexicon,
the trees and the calibration each learn from documents of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refresco.llm.tables import read, remainder, sampled, stage
from refresco.llm.wordhash import Words, mix, words

THRESHOLD = 0.3
# About this many labelled documents are learned from, drawn by a hash of their id.
TRAINING_DOCUMENTS = 24_000
LEXICON_SIZE = 2_000
# An entry must be this many times as common in toxic documents as in others.
LEXICON_RATIO = 6.0
BEGINNINGS = (4, 5)
NEAR_WORDS = 5
TREES, DEPTH = 20, 3

# Second-person words in English, Spanish, French and German.
SECOND_PERSON = """you your yours yourself u ur tú tu tus ti te usted ustedes vosotros vuestro
toi vous votre vos ton ta tes du dich dir dein deine deiner deinen ihr euch euer sie""".split()

FEATURES = ["log_words", "lexicon_density", "lexicon_weight", "lexicon_words", "near_second_person",
            "capitals", "exclamations", "punctuation", "disguised"]

_GAPS = np.ones(256, bool)
_GAPS[128:] = False
_GAPS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = False
_LETTER = np.zeros(256, np.int64)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_MASK = np.zeros(256, np.int64)
_MASK[list(b"0123456789@$*!#")] = 1
_CAPITAL = np.zeros(256, np.int64)
_CAPITAL[65:91] = 1
_LOUD = np.zeros(256, np.int64)
_LOUD[list(b"!?")] = 1
_OTHER = np.zeros(256, np.int64)
_OTHER[list(b"\"#$%&'()*+,-./:;<=>@[]^_`{|}~")] = 1


def _entries(w: Words) -> np.ndarray:
    """A row per word: hashes of the word and of its beginnings, kept apart by kind."""
    kinds = [w.hashes, *(w.prefixes(size) for size in BEGINNINGS)]
    return np.stack([mix(h + np.uint64(i + 1)).view(np.int64) for i, h in enumerate(kinds)], axis=1)


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other documents each entry occurs."""
    for batch in batches:
        toxic, found, marks = batch["toxic"].to_numpy(), [], []
        for w in words(batch["text"], fold_case=True, gaps=_GAPS):
            entries = _entries(w)
            for i, (a, b) in enumerate(zip(w.bounds[:-1], w.bounds[1:], strict=True)):
                found.append(np.unique(entries[a:b]))
                marks.append(np.full(len(found[-1]), toxic[w.first + i]))
        if found:
            values, at = np.unique(np.concatenate(found), return_inverse=True)
            bad = np.bincount(at, np.concatenate(marks), len(values)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values), pa.array(bad), pa.array(np.bincount(at, minlength=len(values)) - bad)],
                names=["entry", "n_toxic", "n_other"])


def learn_lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Entries that mark toxic documents in ``labelled`` (``text``, ``toxic``), sorted, with their weights."""
    total = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    ratio = (F.col("n_toxic") + 0.5) / (total.get(1, 0) + 1) / ((F.col("n_other") + 0.5) / (total.get(0, 0) + 1))
    found = (
        labelled.select("text", "toxic").mapInArrow(_count_entries, "entry long, n_toxic long, n_other long")
        .groupBy("entry").agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_other").alias("n_other"))
        .where((F.col("n_toxic") >= max(3, total.get(1, 0) // 500)) & (ratio >= LEXICON_RATIO))
        .select("entry", F.log(ratio).alias("weight"), "n_toxic")
        .orderBy(F.desc(F.col("n_toxic") * F.col("weight")), "entry").limit(LEXICON_SIZE).toPandas().sort_values("entry")
    )
    return found["entry"].to_numpy(np.int64), found["weight"].to_numpy(float)


def _per_text(table: np.ndarray, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(table[raw])])[offsets])


def _describe(lexicon) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = lexicon.value
        person = next(words(pa.array([" ".join(SECOND_PERSON)]), fold_case=True, gaps=_GAPS)).hashes
        for batch in batches:
            parts = []
            for w in words(batch["text"], gaps=_GAPS):
                raw = w.data
                letters = _per_text(_LETTER, raw, w.offsets)
                sizes = np.diff(w.bounds)
                n = np.maximum(sizes, 1)
                hidden = np.zeros(len(raw) + 1, np.int64)
                if len(raw) > 2:
                    hidden[2:-1] = np.cumsum(_LETTER[raw[:-2]] & _MASK[raw[1:-1]] & _LETTER[raw[2:]])
                    hidden[-1] = hidden[-2]
                parts.append([np.log1p(sizes), _per_text(_CAPITAL, raw, w.offsets) / np.maximum(letters, 1),
                              _per_text(_LOUD, raw, w.offsets) / n, _per_text(_OTHER, raw, w.offsets) / n,
                              np.diff(hidden[w.offsets]) / n])
            marks = []
            for w in words(batch["text"], fold_case=True, gaps=_GAPS):
                weight = np.zeros(len(w.hashes))
                if len(known) and len(w.hashes):
                    entries = _entries(w)
                    at = np.minimum(np.searchsorted(known, entries), len(known) - 1)
                    weight = np.where(known[at] == entries, weights[at], 0.0).max(axis=1)
                n = np.maximum(np.diff(w.bounds), 1)
                addressed = np.concatenate([[0], np.cumsum(np.isin(w.hashes, person))])
                text = np.repeat(np.arange(len(n)), np.diff(w.bounds))
                place = np.arange(len(weight))
                low = np.maximum(place - NEAR_WORDS, w.bounds[text])
                high = np.minimum(place + NEAR_WORDS + 1, w.bounds[text + 1])
                near = (weight > 0) & (addressed[high] > addressed[low])
                hits = np.bincount(text, weight > 0, len(n))
                marks.append([hits / n, np.bincount(text, weight, len(n)) / n, np.log1p(hits),
                              np.log1p(np.bincount(text, near, len(n)))])
            first = [np.concatenate(c) for c in zip(*parts, strict=True)]
            second = [np.concatenate(c) for c in zip(*marks, strict=True)]
            columns = [first[0], *second, *first[1:]]
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["text"]).columns, *map(pa.array, columns)],
                names=[*[x for x in batch.schema.names if x != "text"], *FEATURES])
    return describe


def _with_features(rows: DataFrame, lexicon) -> DataFrame:
    kept = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes if name != "text")
    found = rows.mapInArrow(_describe(lexicon), f"{kept}, " + ", ".join(f"{name} double" for name in FEATURES))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(found).drop(*FEATURES)


def score_toxicity(docs: DataFrame, labels: DataFrame, held_out: Column) -> DataFrame:
    """The probability that each row of ``docs`` (``doc_id``, ``text``) is toxic.

    Learns from ``labels`` (``doc_id``, ``toxic`` 0 or 1) of rows for which
    ``held_out``, a condition on doc_id, is false. Returns doc_id, held_out, score and
    predicted (1 from a score of 0.3 on).

    A NULL or empty text is scored like a text without any mark. Labels that are NULL
    or repeat an id are ignored or counted once each. When the labels don't hold both
    kinds of documents, every score is the share of toxic ones, or 0 without labels.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    marked = labels.where(~F.coalesce(held_out, F.lit(False)) & F.col("toxic").isNotNull()).select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    drawn = sampled(marked, F.col("doc_id"), TRAINING_DOCUMENTS, marked.count())
    # The sample's ids are few by construction, so the documents need not move.
    known = stage(rows.join(F.broadcast(drawn), "doc_id").select(
        "doc_id", "text", "toxic", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4)).alias("part")), "toxicity-labelled")
    context = docs.sparkSession.sparkContext
    lexicon = context.broadcast(learn_lexicon(known.where("part = 0")))
    parts = stage(_with_features(known.where("part > 0"), lexicon), "toxicity-features")
    kinds = {(r["fits"], r["toxic"]) for r in parts.select((F.col("part") < 3).alias("fits"), "toxic").distinct().collect()}
    if len(kinds) < 4:
        share = known.agg(F.avg("toxic")).first()[0] or 0.0
        scored = rows.select("doc_id", "held_out", F.lit(float(share)).alias("score"))
    else:
        trees = GBTClassifier(labelCol="toxic", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(
            parts.where("part < 3").coalesce(4))
        margin = vector_to_array("rawPrediction")[1]
        curve = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score").fit(
            trees.transform(parts.where("part = 3")).withColumn("margin", margin).select("margin", "toxic"))
        scored = curve.transform(trees.transform(_with_features(rows, lexicon)).select(
            "doc_id", "held_out", margin.alias("margin")))
    score = F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0))
    return scored.select("doc_id", "held_out", score.alias("score")).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; a quarter of them is held out of learning."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    return score_toxicity(docs, labels, remainder(F.col("doc_id"), 4) == 2)
