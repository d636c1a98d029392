"""Language identification as mixture inference over character n-grams.

Each language has a distribution of byte 4-grams, learned from labelled documents. A
document is taken as a mixture of languages: expectation-maximisation finds the
proportions under which its n-grams are most likely. Languages are then added in
order of their proportion for as long as the likelihood, less a penalty for each
language, still grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refresco.llm.tables import read, remainder
from refresco.llm.wordhash import slices, utf8

UNDETERMINED = "und"
GRAM_BYTES = 4
BUCKETS = 1 << 16
# About this many labelled documents of each language are learned from, drawn over
# the whole table by a hash of the text; a rarer language gives all that it has.
TRAINING_DOCUMENTS = 4_000
SMOOTHING = 0.5
STEPS = 12
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32


def _grams(column: pa.Array) -> Iterator[np.ndarray]:
    """Each text's hashed n-grams, repeats included; A to Z count as lower case."""
    data, offsets = utf8(column)
    for at, to in slices(offsets):
        body = _FOLD[data[offsets[at]:offsets[to]]]
        code = np.zeros(max(len(body) - GRAM_BYTES + 1, 0), np.uint32)
        for i in range(GRAM_BYTES):
            code |= body[i:i + len(code)] << np.uint32(8 * i)
        code = (code * np.uint32(2654435761) >> np.uint32(16)).astype(np.uint16)
        edges = offsets[at:to + 1] - offsets[at]
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
            yield code[a:max(b - GRAM_BYTES + 1, a)]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, grams in zip(batch["lang"].to_pylist(), _grams(batch["text"]), strict=True):
            totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
            totals[lang] += np.bincount(grams, minlength=BUCKETS)
    for lang, count in totals.items():
        at = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(count[at])], names=["lang", "gram", "n"])


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages found in ``labelled`` (``text``, ``lang``) and their n-gram distributions.

    Rows without a text or language are ignored. The result has a row per n-gram
    bucket and a column per language, the language with the most documents first.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((BUCKETS, 0))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, TRAINING_DOCUMENTS / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30)
    counts = (rows.where(drawn).mapInArrow(_count_grams, "lang string, gram int, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(sizes, key=lambda k: (-sizes[k], k))
    table = np.full((BUCKETS, len(languages)), SMOOTHING)
    table[counts["gram"], counts["lang"].map({k: i for i, k in enumerate(languages)})] += counts["n"]
    return languages, table / table.sum(axis=0)


def _fit(likelihood: np.ndarray, count: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions after the EM steps, and the log-likelihood under them."""
    share, total = start, count.sum()
    for _ in range(STEPS):
        share = share * (likelihood.T @ (count / (likelihood @ share))) / total
    return share, float(count @ np.log(likelihood @ share))


def mixture(grams: np.ndarray, table: np.ndarray) -> tuple[dict[int, float], float]:
    """Proportions of the languages chosen for a text's n-grams, by column of ``table``,
    and the largest one's proportion when all languages take part."""
    found, count = np.unique(grams, return_counts=True)
    likelihood, languages = table[found], table.shape[1]
    every, _ = _fit(likelihood, count, np.full(languages, 1 / languages))
    order = np.argsort(-every, kind="stable")
    chosen, best = np.ones(1), float(count @ np.log(likelihood[:, order[0]]))
    # Neighbouring n-grams overlap, so each character is seen GRAM_BYTES times.
    penalty = GRAM_BYTES * 0.5 * np.log(max(len(grams), 2))
    for size in range(2, languages + 1):
        share, fit = _fit(likelihood[:, order[:size]], count, np.full(size, 1 / size))
        if fit - best <= penalty:
            break
        chosen, best = share, fit
    return {int(k): float(v) for k, v in zip(order, chosen, strict=False)}, float(every[order[np.argmax(chosen)]])


def _infer(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def infer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, table = model.value
        for batch in batches:
            first, score, shares = [], [], []
            for text, grams in zip(batch["text"], _grams(batch["text"]), strict=True):
                if not languages or not any(map(str.isalpha, text.as_py() or "")):
                    first.append(UNDETERMINED)
                    score.append(0.0)
                    shares.append([])
                    continue
                found, weight = mixture(grams, table) if len(grams) else ({0: 1.0}, 1 / len(languages))
                first.append(languages[max(found, key=found.get)])
                score.append(min(max(weight, 0.0), 1.0))
                shares.append([(languages[k], v) for k, v in found.items()])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["held_out"], pa.array(first, pa.string()), pa.array(score, pa.float64()),
                 pa.array(shares, pa.map_(pa.string(), pa.float64()))],
                names=["doc_id", "held_out", "lang_pred", "score", "languages"])
    return infer


def identify_languages(docs: DataFrame, held_out: Column) -> DataFrame:
    """The language mixture of every row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Learns from the rows for which ``held_out`` is false; a row's own lang is never
    used for its prediction. Returns doc_id, held_out, lang_pred (the language with
    the largest proportion), score (its proportion among all languages) and languages
    (proportions of the chosen set).

    A NULL text, or one without a letter, is ``und`` with score 0, and so is every
    text when nothing is labelled. A text shorter than one n-gram gets the language
    with the most documents and an even score.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"),
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = docs.sparkSession.sparkContext.broadcast(learn_languages(rows.where("NOT held_out")))
    return rows.drop("lang").mapInArrow(
        _infer(model), "doc_id long, held_out boolean, lang_pred string, score double, languages map<string, double>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is held out of learning."""
    docs = read(spark, folder, "documents")
    return identify_languages(docs, remainder(F.col("doc_id"), 5) == 0)
