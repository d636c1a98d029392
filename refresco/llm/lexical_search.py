"""Ranked lexical search: the best documents for each query text, with integer scores.

The inverted index is partitioned by term. The terms fall to a few owners, rare terms
first, and the queries visit the owners one after the other: a query's bundle carries
the scores that its documents have reached so far, each owner adds what its own terms
contribute, and the bundle moves on. After the last owner the best documents are chosen.

Lists and bundles are also cut by groups of documents (shards) of bounded size, so no task
ever holds all documents of a frequent term. A score only grows on its way. A document
is dropped once even the largest possible contributions of the owners ahead can't lift it
to the k-th best score reached so far, which never changes the result.

A term is a run of digits, letters and characters beyond ASCII, with A to Z in lower
case. Terms are compared by 64-bit hashes. With N documents that have a term, L terms in
them, n terms in a document, and a term in df documents and tf times in this one::

    w = floor(1000 ln((2N + 2) / (2df + 1)))        m = 75 + (25 n N) div L
    score = sum over the query's terms of w ((10^9 tf) div (1000 tf + 12 m))
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from refresco.llm.tables import read, stage
from refresco.llm.wordhash import words

TOP = 20
OWNERS = 4
SHARD_DOCS = 8_192
SHARD_POSTINGS = 4_000_000
# Queries are answered in blocks of about this many, with about this many terms.
BLOCK_QUERIES = 1_000
BLOCK_TERMS = 1_000_000
# No occurrence count makes a term contribute more than its weight times this.
MOST = 1_000_000

GAPS = np.zeros(256, bool)
for first, last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
    GAPS[first:last + 1] = True

POSTINGS = "shard long, term long, size long, docs binary, counts binary, ids array<long>"
BUNDLES = "shard long, query int, docs binary, scores binary, best array<long>"
RESULTS = "query int, item_id long, doc_id long, score long"


@dataclass
class Queries:
    """A block of queries; entry i says that query ``query[i]`` has term ``term[i]``,
    a place in ``hashes``, ``repeats[i]`` times."""

    ids: list[int | None]
    hashes: np.ndarray
    query: np.ndarray
    term: np.ndarray
    repeats: np.ndarray


@dataclass
class Stage:
    """What an owner knows: its terms' weights by hash, each query's terms with repeats,
    the corpus totals, the most that later owners can add and the score to reach."""

    weights: dict[int, int]
    wanted: dict[int, list[tuple[int, int]]]
    n_docs: int
    n_terms: int
    ahead: np.ndarray
    reach: np.ndarray


def _binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The parts of ``values`` between ``bounds`` as binary cells."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for w in words(batch["text"], fold_case=True, gaps=GAPS):
            row = pa.array(w.first + np.repeat(np.arange(len(w.bounds) - 1), np.diff(w.bounds)))
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"].take(row), batch["text_hash"].take(row), pa.array(w.hashes.view(np.int64))],
                names=["item_id", "text_hash", "term"])


def _shard_rows(shard: int, ids: list[pa.Array], lengths: list, found: list) -> pa.RecordBatch:
    """The lists of one shard, a row per term, after a row with its documents' ids and lengths."""
    lengths = np.concatenate(lengths).astype(np.int32)
    doc, term, count = (np.concatenate(part) for part in zip(*found, strict=True))
    order = np.argsort(term, kind="stable")
    term = term[order]
    terms, first = np.unique(term, return_index=True)
    bounds = np.concatenate([first, [len(term)]])
    n = len(terms)
    documents = pa.ListArray.from_arrays(pa.array([0, len(lengths)], pa.int32()), pa.concat_arrays(ids))
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(n + 1, shard)),
        pa.concat_arrays([pa.nulls(1, pa.int64()), pa.array(terms)]),
        pa.array(np.concatenate([[lengths.sum(dtype=np.int64)], np.diff(bounds)])),
        pa.concat_arrays([pa.nulls(1, pa.binary()), _binary(doc[order].astype(np.int32), bounds)]),
        pa.concat_arrays([_binary(lengths, np.array([0, len(lengths)])), _binary(count[order].astype(np.int32), bounds)]),
        pa.concat_arrays([documents, pa.nulls(n, pa.list_(pa.int64()))]),
    ], names=["shard", "term", "size", "docs", "counts", "ids"])


def _posting_batches(known: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lists of the documents that hold the terms ``known`` (sorted hashes)."""
    maybe = np.zeros(1 << 20, bool)
    maybe[known >> np.uint64(44)] = True

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        ids, lengths, found, docs, held = [], [], [], 0, 0
        for batch in batches:
            for w in words(batch["text"], fold_case=True, gaps=GAPS):
                n = np.diff(w.bounds)
                some = np.flatnonzero(n)
                if not len(some):
                    continue
                at = np.flatnonzero(maybe[w.hashes >> np.uint64(44)])
                place = np.minimum(np.searchsorted(known, w.hashes[at]), len(known) - 1)
                at, place = (x[known[place] == w.hashes[at]] for x in (at, place))
                doc = np.repeat(np.arange(len(some)), n[some])[at]
                pair, count = np.unique(doc * len(known) + place, return_counts=True)
                ids.append(batch["doc_id"].take(pa.array(w.first + some)))
                lengths.append(n[some])
                found.append((docs + pair // len(known), known[pair % len(known)].view(np.int64), count))
                docs, held = docs + len(some), held + len(pair)
                if docs >= SHARD_DOCS or held >= SHARD_POSTINGS:
                    yield _shard_rows(shard, ids, lengths, found)
                    shard, ids, lengths, found, docs, held = shard + 1, [], [], [], 0, 0
        if docs:
            yield _shard_rows(shard, ids, lengths, found)
    return rows


def _advance(stage: Stage, bundles: pa.Table, lists: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray, pa.Array]]:
    """Each query's documents of one shard with their scores after this owner.

    Yields the query, places of documents in the shard, scores, and the shard's ids.
    """
    lists = lists.combine_chunks()
    terms = lists["term"].to_pylist()
    home = terms.index(None)
    ids = lists["ids"][home].values
    length = np.frombuffer(lists["counts"][home].as_py(), np.int32).astype(np.int64)
    m = 75 + 25 * length * stage.n_docs // stage.n_terms
    gains = {}
    for row, term in enumerate(terms):
        if row != home:
            doc = np.frombuffer(lists["docs"][row].as_py(), np.int32)
            tf = np.frombuffer(lists["counts"][row].as_py(), np.int32).astype(np.int64)
            gains[term] = doc, stage.weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m[doc]))
    carried = {q: row for row, q in enumerate(bundles["query"].to_pylist())}
    for query in sorted(carried.keys() | stage.wanted.keys()):
        score = np.zeros(len(length), np.int64)
        if query in carried:
            doc, reached = (bundles[c][carried[query]].as_py() for c in ("docs", "scores"))
            score[np.frombuffer(doc, np.int32)] = np.frombuffer(reached, np.int64)
        for term, repeats in stage.wanted.get(query, ()):
            if term in gains:
                doc, gain = gains[term]
                score[doc] += repeats * gain
        doc = np.flatnonzero((score > 0) & (score + stage.ahead[query] >= stage.reach[query]))
        if len(doc):
            yield query, doc, score[doc], ids


def _carry_on(stage: Stage, top: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def moved(bundles: pa.Table, lists: pa.Table) -> pa.Table:
        rows = [
            (lists["shard"][0].as_py(), query, doc.astype(np.int32).tobytes(), score.tobytes(), np.sort(score)[-top:].tolist())
            for query, doc, score, _ in _advance(stage, bundles, lists)
        ]
        types = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
        columns = list(zip(*rows, strict=True)) or [()] * len(types)
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                    names=["shard", "query", "docs", "scores", "best"])
    return moved


def _select(stage: Stage, top: int, names: list[int | None]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def chosen(bundles: pa.Table, lists: pa.Table) -> pa.Table:
        schema = pa.schema([("query", pa.int32()), ("item_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])
        best = []
        for query, doc, score, ids in _advance(stage, bundles, lists):
            enough = np.partition(score, -top)[-top] if len(score) > top else 0
            doc, score = doc[score >= enough], score[score >= enough]
            best.append(pa.table([
                pa.array(np.full(len(doc), query, np.int32)), pa.array([names[query]] * len(doc), pa.int64()),
                ids.take(pa.array(doc)), pa.array(score)], schema=schema))
        return pa.concat_tables(best) if best else schema.empty_table()
    return chosen


def _blocks(queries: DataFrame) -> Iterator[Queries]:
    """The queries in blocks that the driver and each task can hold."""
    terms = stage(
        queries.select(F.col("item_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_hash"))
        .distinct().mapInArrow(_query_terms, "item_id long, text_hash long, term long")
        .groupBy("item_id", "text_hash", "term").agg(F.count("*").alias("repeats")),
        "search-queries")
    size = terms.agg(F.countDistinct(F.xxhash64("item_id", "text_hash")), F.count("*")).first()
    parts = max(math.ceil(size[0] / BLOCK_QUERIES), math.ceil(size[1] / BLOCK_TERMS))
    for part in range(parts):
        rows = terms.where(F.pmod(F.xxhash64("item_id", "text_hash"), F.lit(parts)) == part).toArrow()
        if not rows.num_rows:
            continue
        keys = list(zip(rows["item_id"].to_pylist(), rows["text_hash"].to_pylist(), strict=True))
        number = {key: i for i, key in enumerate(dict.fromkeys(keys))}
        hashes, place = np.unique(rows["term"].to_numpy().view(np.uint64), return_inverse=True)
        yield Queries([key[0] for key in number], hashes, np.array([number[key] for key in keys]), place,
                      rows["repeats"].to_numpy())


def _stages(queries: Queries, df: np.ndarray, n_docs: int, n_terms: int) -> tuple[np.ndarray, list[Stage]]:
    """The owner of each term, and the stages that the queries pass."""
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
    order = np.argsort(df, kind="stable")
    owner = np.empty(len(df), np.int64)
    owner[order] = np.minimum(np.cumsum(df[order]) * OWNERS // max(df.sum(), 1), OWNERS - 1)
    stages, ahead = [], np.zeros(len(queries.ids), np.int64)
    for k in reversed(range(OWNERS)):
        wanted: dict[int, list[tuple[int, int]]] = {}
        entries = np.flatnonzero((owner[queries.term] == k) & (df[queries.term] > 0))
        for i in entries.tolist():
            term = int(queries.hashes[queries.term[i]].view(np.int64))
            wanted.setdefault(int(queries.query[i]), []).append((term, int(queries.repeats[i])))
        own = np.flatnonzero(owner == k)
        weights = dict(zip(queries.hashes[own].view(np.int64).tolist(), weight[own].tolist(), strict=True))
        stages.insert(0, Stage(weights, wanted, n_docs, n_terms, ahead.copy(), np.ones(len(queries.ids), np.int64)))
        np.add.at(ahead, queries.query[entries], (queries.repeats * weight[queries.term] * MOST)[entries])
    return owner, stages


def _answers(docs: DataFrame, queries: Queries, top: int) -> DataFrame | None:
    """The best documents of each shard for each query, the best of all among them."""
    spark = docs.sparkSession
    lists = stage(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .mapInArrow(_posting_batches(queries.hashes), POSTINGS), "search-lists")
    totals = lists.groupBy("term").agg(F.sum("size").alias("size"), F.sum(F.size("ids")).alias("docs")).toArrow().to_pylist()
    corpus = next((row for row in totals if row["term"] is None), None)
    if corpus is None:
        return None
    df = np.zeros(len(queries.hashes), np.int64)
    held = [row for row in totals if row["term"] is not None]
    found = np.array([row["term"] for row in held], np.int64).view(np.uint64)
    df[np.searchsorted(queries.hashes, found)] = [row["size"] for row in held]
    owner, stages = _stages(queries, df, corpus["docs"], corpus["size"])
    owners = spark.createDataFrame(
        pa.table({"term": queries.hashes.view(np.int64), "owner": owner.astype(np.int32)}))
    owned = lists.join(F.broadcast(owners), "term", "left")
    bundles = spark.createDataFrame([], BUNDLES)
    for k, step in enumerate(stages):
        # A shard's documents go to every owner, its lists to the owner of the term.
        own = owned.where(F.col("term").isNull() | (F.col("owner") == k)).select(*lists.columns)
        visit = bundles.groupBy("shard").cogroup(own.groupBy("shard"))
        if k == OWNERS - 1:
            return visit.applyInArrow(_select(step, top, queries.ids), RESULTS)
        bundles = stage(visit.applyInArrow(_carry_on(step, top), BUNDLES), "search-bundles")
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score")))
        reached = bundles.select("query", F.explode("best").alias("score")).withColumn("place", place)
        for row in reached.where(F.col("place") <= top).where(F.col("place") == top).collect():
            stages[k + 1].reach[row["query"]] = row["score"]
    return None


def best_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (``doc_id``, ``text``) for each query (``item_id``, ``text``).

    Returns item_id, rank (from 1), doc_id and score, for scores above 0. Equal scores
    rank by ascending doc_id, a NULL doc_id last. NULL or empty texts have no terms: such
    a document doesn't count, such a query has no rows. Equal rows of ``queries`` are one
    query; different texts under one item_id are ranked apart, each from 1. Equal rows of
    ``docs`` are documents of their own. Other columns are ignored.
    """
    spark = docs.sparkSession
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in _blocks(queries):
        found = _answers(docs, block, top)
        if found is not None:
            ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            result = result.union(ranked.select("item_id", "rank", "doc_id", "score"))
    return result


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return best_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
