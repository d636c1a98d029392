"""Mix documents to target weights of domains that each belongs to in part.

A logistic regression, learned from a labelled table, gives every document its
probability of belonging to each domain. Nonnegative rates (how often a document is
used) are then fitted by projected-gradient least squares, so that the expected tokens
of every domain match its target. Each step needs a few totals over all documents; the
update of a document's rate is a column expression.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refresco.llm.tables import LOWER, UPPER, read, sampled, stage, without_ids
from refresco.llm.wordhash import words

# Share of the tokens that each domain should have.
TARGETS = {"clean": 0.95, "low_quality": 0.04, "toxic": 0.01}
# The domain whose amount of text sets the size of the mix.
ANCHOR = "clean"

# About this many labelled documents are learned from, drawn by a hash of their id.
TRAINING_DOCUMENTS = 24_000
# The classifier knows at most this many words, each from at least RARE of those documents.
VOCABULARY = 1 << 14
RARE = 5
PENALTY = 1e-3
FIT_STEPS = 40
STEPS = 30
TOLERANCE = 1e-4
# The fit ends when a step takes away less than this share of the squared error.
GAIN = 1e-3
# A domain off by more than this share of all targets is reported.
MISSED = 1e-2
# A rate this close to a whole number of uses, one at least, is taken as that number.
WHOLE = 0.05


def _frequent_words(learned: DataFrame) -> list[str]:
    """The words that occur in the most documents, in a fixed order; VOCABULARY bounds them."""
    found = (learned.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word").count()
             .where(F.col("count") >= RARE).orderBy(F.desc("count"), "word").limit(VOCABULARY))
    return [r["word"] for r in found.collect()]


def learn_domains(labelled: DataFrame, domains: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logistic regression of the domain on the words of a text, from ``text`` and ``domain``.

    Returns the hashes of the words used, sorted, with a row of weights for each (a
    column per domain), and the domains' log-odds for a text without any of them.
    """
    number = F.create_map(*[x for i, d in enumerate(domains) for x in (F.lit(d), F.lit(float(i)))])
    folded = F.translate("text", UPPER, LOWER)
    learned = labelled.select(
        number[F.col("domain")].alias("label"),
        F.array_remove(F.split(F.coalesce(folded, F.lit("")), r"[\x20\x09-\x0D]+"), "").alias("words"))
    # One blank text of each domain: none is ever taken as impossible.
    blank = labelled.sparkSession.range(len(domains)).select(
        F.col("id").cast("double").alias("label"), F.array().cast("array<string>").alias("words"))
    learned = stage(learned.union(blank), "mixing-words")
    vocabulary = _frequent_words(learned)
    if not vocabulary:
        count = {r["label"]: r["count"] for r in learned.groupBy("label").count().collect()}
        return np.zeros(0, np.uint64), np.zeros((0, len(domains))), np.log([count[float(i)] for i in range(len(domains))])
    counter = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="words", outputCol="features")
    model = LogisticRegression(family="multinomial", regParam=PENALTY, standardization=False, maxIter=FIT_STEPS).fit(
        counter.setBinary(True).transform(learned).select("features", "label"))
    hashes = next(words(pa.array([" ".join(vocabulary)]), fold_case=True)).hashes
    order = np.argsort(hashes)
    return hashes[order], model.coefficientMatrix.toArray().T[order], model.interceptVector.toArray()


def _classify(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights, start = model.value
        for batch in batches:
            sizes, posteriors = [np.zeros(0, np.int64)], [np.zeros((0, len(start)))]
            for w in words(batch["text"], fold_case=True):
                n = np.diff(w.bounds)
                evidence = np.tile(start, (len(n), 1))
                if len(known):
                    at = np.minimum(np.searchsorted(known, w.hashes), len(known) - 1)
                    hit = known[at] == w.hashes
                    # Each word counts once a text, however often it is repeated.
                    text, word = np.divmod(np.unique(np.repeat(np.arange(len(n)), n)[hit] * len(known) + at[hit]), len(known))
                    evidence += np.stack([np.bincount(text, column[word], len(n)) for column in weights.T], axis=1)
                odds = np.exp(evidence - evidence.max(axis=1, keepdims=True))
                sizes.append(n)
                posteriors.append(odds / odds.sum(axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.concatenate(sizes), pa.int64()),
                pa.array(list(np.concatenate(posteriors)), pa.list_(pa.float64())),
            ], names=["doc_id", "n_words", "membership"])
    return classify


def _fit_rates(members: DataFrame, weights: list[float], anchor: int, most: float | None) -> Column:
    """The rate of a document as a function of its ``membership``, by projected gradient."""
    domains = range(len(weights))

    def rate_after(steps: list[list[float]]) -> Column:
        if not steps:
            return F.lit(1.0)

        def moved(rate: Column, step: Column) -> Column:
            down = sum((F.col("membership")[k] * step[k] for k in domains), F.lit(0.0))
            rate = F.greatest(rate - down, F.lit(0.0))
            return rate if most is None else F.least(rate, F.lit(most))

        return F.aggregate(F.array(*[F.array(*map(F.lit, s)) for s in steps]), F.lit(1.0), moved)

    share = [F.col("membership")[k] for k in domains]

    def totals(rate: Column) -> np.ndarray:
        row = members.agg(*[F.sum(rate * F.col("n_words") * m) for m in share]).first()
        return np.array([x or 0.0 for x in row])

    def response(rate: Column, excess: np.ndarray) -> np.ndarray:
        """How the totals follow a step, over the documents whose bounds let them move."""
        down = sum((m * float(x) for m, x in zip(share, excess, strict=True)), F.lit(0.0))
        free = (rate > 0) | (down < 0)
        if most is not None:
            free &= (rate < most) | (down > 0)
        row = members.where(free).agg(*[F.sum(F.col("n_words") * a * b) for a in share for b in share]).first()
        return np.array([x or 0.0 for x in row]).reshape(len(share), -1)

    def error(reached: np.ndarray) -> float:
        return float(np.sum((reached - target) ** 2 / np.maximum(size, 1)))

    steps: list[list[float]] = []
    now = size = totals(rate_after(steps))
    target = np.array(weights) * size[anchor] / weights[anchor]
    while np.abs(now - target).max() > TOLERANCE * max(target.sum(), 1) and len(steps) < STEPS:
        # Scaled by each domain's size, a full gradient step is safe. Scaled by how the
        # totals respond, domains that share documents included, it is exact unless a
        # document meets a bound; it is taken where it brings the totals closer.
        excess = now - target
        plain = excess / np.maximum(size, 1)
        exact = np.linalg.lstsq(response(rate_after(steps), plain), excess, rcond=1e-9)[0]
        for step in (exact, plain):
            after = totals(rate_after([*steps, step.tolist()]))
            if error(after) < (1 - GAIN) * error(now):
                break
        else:
            break
        steps.append(step.tolist())
        now = after
    if np.abs(now - target).max() > MISSED * max(target.sum(), 1):
        logging.getLogger(__name__).warning("targets of %s words can't all be met; the rates give %s", target.round(), now.round())
    return rate_after(steps)


def mix_to_targets(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], anchor: str, most: float | None = None
) -> DataFrame:
    """How often to use each row of ``docs`` (``doc_id``, ``text``) to reach ``targets``.

    ``labelled`` has doc_id and domain for some documents; domains without a target
    are ignored. The anchor domain keeps its amount of text and the others are sized
    to it; ``most`` bounds a document's rate. Returns doc_id, n_words, membership (a
    probability per target, in their order), rate and copies, the rate rounded up or
    down by a hash of doc_id so that totals hold.

    A NULL or empty text has the domains' shares among the labelled documents. Without
    any label, domains are equally likely for every text. Repeated rows count each.
    """
    domains = list(targets)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    known = labelled.where(F.col("domain").isin(domains)).select(F.col("doc_id").cast("long"), "domain")
    drawn = stage(sampled(known, F.col("doc_id"), TRAINING_DOCUMENTS, known.count()), "mixing-labels")
    # The sample's ids are few by construction, so the documents need not move.
    model = docs.sparkSession.sparkContext.broadcast(learn_domains(rows.join(F.broadcast(drawn), "doc_id"), domains))
    members = stage(rows.mapInArrow(_classify(model), "doc_id long, n_words long, membership array<double>"), "mixing-members")
    rate = _fit_rates(members, list(targets.values()), domains.index(anchor), most)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    near = (F.abs(F.col("rate") - F.round("rate")) <= WHOLE) & (F.round("rate") >= 1)
    return members.withColumn("rate", rate).withColumn(
        "copies", F.when(near, F.round("rate")).otherwise(F.floor(F.col("rate") + chance)).cast("int"))


def label_domains(labels: DataFrame) -> DataFrame:
    """The domain of each labelled document: toxic, low_quality or clean."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "low_quality").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", domain.alias("domain"))


def use_in_proportion(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` mixed to the targets, all columns as they were; no document is repeated.

    Where an id is repeated, its rows stay if one of them is used.
    """
    used = mix_to_targets(docs, label_domains(labels), TARGETS, ANCHOR, most=1.0)
    return without_ids(docs, used, F.col("copies") > 0)


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's domain membership and the rate that mixes the corpus to its targets."""
    return mix_to_targets(read(spark, folder, "documents"), label_domains(read(spark, folder, "labels")), TARGETS, ANCHOR)
