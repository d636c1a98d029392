"""Groups of similar documents: an exact Jaccard join on five-word shingles.

Documents link when their sets of distinct shingles have a Jaccard similarity of
at least 0.8. The join is a T-occurrence search in the manner of DivideSkip:

* Two linked sets share at least T = ceil(0.8 n) shingles. A document's shingles are
  ordered from rare to frequent; the T - 1 most frequent ones have long inverted
  lists and are set aside. A partner must then occur in at least one short list.
* The short lists are merged by Spark's sort-merge shuffle.
* Each candidate's sorted set is then probed for the long lists' shingles with a
  binary search.

Equal sets are folded into one node first. A list isn't expanded into all pairs: in
the first passes two members of each list are compared with the rest, and linked
documents become one component. Only lists that still hold several components go on
to the last pass, which compares the members outside a list's largest component with
all others. Every pair of a list is compared or connected in the end, so components
are exact.

Before a set is moved, a short parity sketch gives a lower bound of how much two sets
differ, which rules out nearly all pairs that share a passage but aren't similar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from refresco.llm.components import connected_components
from refresco.llm.tables import broadcast_up_to, discard, read, stage
from refresco.llm.wordhash import mix, shingle_sets, small_batches, words

SHINGLE_WORDS = 5
PERCENT = 80
# Shingles are kept as 40-bit hashes in comparisons: two sets of 1,000 shingles
# have a chance of one in a million to seem to share one more than they do.
HASH_BYTES = 5
# The table of repeated shingles is broadcast; it holds the most frequent ones up to a
# fixed number. It decides which lists are set aside, and so the cost but never the
# result.
FREQUENT_TABLE = 1_000_000
CHUNK_SHINGLES = 3_000_000
# Shingles in at least this many documents are known to have a list of several.
HOT = 1_000
# Passes in which two members stand for each list.
FIRST_PASSES = 3
# 64-bit numbers in a sketch, and in its folded form.
SKETCH, FOLDED = 64, 16
NODE_BROADCAST_ROWS = 1_000_000
# Lists that a member names in the last pass, to compare a pair in one of them only.
NAMED_LISTS = 16


def _pack(hashes: np.ndarray) -> bytes:
    return (hashes >> np.uint64(24)).view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()


def _unpack(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All sets of a binary column as one array of hashes, and the bounds of each set."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]].reshape(-1, HASH_BYTES)
    wide = np.zeros((len(raw), 8), np.uint8)
    wide[:, :HASH_BYTES] = raw
    return wide.view(np.int64).ravel(), (offsets - offsets[0]) // HASH_BYTES


def _sketch(hashes: np.ndarray) -> np.ndarray:
    """For each of 4,096 classes of shingles, whether the set has an odd number of them.

    Each shingle that only one of two sets has changes one bit, so sketches never
    differ in more bits than the sets do in shingles.
    """
    odd = np.bincount((hashes >> np.uint64(30)).astype(np.int64) % (64 * SKETCH), minlength=64 * SKETCH) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sizes, nodes, sketches, sets = [], [], [], []
        for w in words(batch["text"], fold_case=True):
            for s in shingle_sets(w, SHINGLE_WORDS):
                sizes.append(len(s))
                nodes.append(int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else None)
                sketches.append(_sketch(s))
                sets.append(_pack(s))
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
             pa.array(sketches, pa.list_(pa.int64())), pa.array(sets, pa.binary())],
            names=["doc_id", "text_hash", "n_shingles", "node", "sketch", "shingles"],
        )


def _repeated_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several different sets of a task share, with their number."""
    def counted() -> pa.RecordBatch:
        _, first = np.unique(np.concatenate(nodes), return_index=True)
        # Few shingles are repeated, so only those are counted after the sort.
        values = np.concatenate([sets[i] for i in first])
        values.sort()
        values, more = np.unique(values[1:][values[1:] == values[:-1]], return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values), pa.array(more + 1)], names=["shingle", "n"])

    nodes, sets, held = [], [], 0
    for batch in small_batches(batches):
        values, bounds = _unpack(batch["shingles"])
        nodes.append(batch["node"].to_numpy(zero_copy_only=False))
        sets += np.split(values, bounds[1:-1])
        held += len(values)
        if held >= CHUNK_SHINGLES:
            yield counted()
            nodes, sets, held = [], [], 0
    if nodes:
        yield counted()


def _frequent_shingles(sets: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, sorted by hash, with a lower bound of their frequency.

    Tasks report only shingles that occur repeatedly among their own documents. A
    shingle in more documents than a few times the square root of the number of
    tasks all but surely meets itself in one of them.
    """
    table = (
        sets.where("node IS NOT NULL").select("node", "shingles")
        .mapInArrow(_repeated_batches, "shingle long, n long")
        .groupBy("shingle").agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "shingle").limit(FREQUENT_TABLE).toArrow().sort_by("shingle")
    )
    return table["shingle"].to_numpy(), table["n"].to_numpy()


def _short_lists(frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows of the inverted lists that are merged: each set's rarest n - T + 1 shingles.

    A task lists equal sets once, so a text with many copies doesn't lengthen its lists
    by more than one row per task.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, frequency = frequent.value
        listed = set()
        for batch in small_batches(batches):
            new = []
            for node in batch["node"].to_pylist():
                new.append(node not in listed)
                listed.add(node)
            batch = batch.filter(pa.array(new, pa.bool_()))
            if not batch.num_rows:
                continue
            values, bounds = _unpack(batch["shingles"])
            weight = np.zeros(len(values), np.int64)
            if len(known):
                at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                weight = np.where(known[at] == values, frequency[at], 0)
            size = np.diff(bounds)
            keep = size - -(-size * PERCENT // 100) + 1
            picked = []
            for a, b, k in zip(bounds[:-1].tolist(), bounds[1:].tolist(), keep.tolist(), strict=True):
                part = weight[a:b]
                picked.append(a + (np.argsort(part, kind="stable")[:k] if part.any() else np.arange(k)))
            at = np.concatenate(picked) if picked else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(values[at]), pa.array(np.repeat(batch["node"].to_numpy(), keep)),
                pa.array(np.repeat(size, keep).astype(np.int32)), pa.array(weight[at] >= HOT),
            ], names=["shingle", "node", "size", "hot"])
    return rows


def _probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose overlap, found by binary search, reaches the required similarity."""
    for batch in small_batches(batches):
        (left, a), (right, b) = _unpack(batch["left"]), _unpack(batch["right"])
        linked = np.zeros(batch.num_rows, bool)
        for i in range(batch.num_rows):
            x, y = left[a[i]:a[i + 1]], right[b[i]:b[i + 1]]
            if len(x) > len(y):
                x, y = y, x
            shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
            linked[i] = 100 * shared >= PERCENT * (len(x) + len(y) - shared)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(linked))


def _near_in_size(a: str, b: str) -> Column:
    return 100 * F.least(a, b) >= PERCENT * F.greatest(a, b)


def _may_link(a: str, b: str, sketch: str) -> Column:
    """False for two rows (struct columns with size and ``sketch``) whose sets can't be similar."""
    if sketch == "folded":
        bits = [F.bit_count(F.col(f"{a}.folded")[i].bitwiseXOR(F.col(f"{b}.folded")[i])) for i in range(FOLDED)]
        differing = sum(bits, F.lit(0))
    else:
        counts = F.zip_with(f"{a}.sketch", f"{b}.sketch", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
        differing = F.aggregate(counts, F.lit(0), lambda total, n: total + n)
    return (100 + PERCENT) * differing <= (100 - PERCENT) * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _plausible(pairs: DataFrame, sketches: DataFrame, kinds: tuple[str, ...] = ("folded", "sketch")) -> DataFrame:
    """The pairs that their sketches don't rule out. The folded ones are a quarter as long
    and go first, as they rule out most pairs alone."""
    for kind in kinds:
        x, y = (sketches.select(F.col("node").alias(n), F.struct("size", kind).alias(f"of_{n}")) for n in "ab")
        pairs = pairs.join(x, "a").join(y, "b").where(_may_link("of_a", "of_b", kind)).select("a", "b")
    return pairs


def _links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that are similar enough. Only the sets of nodes in pairs are moved."""
    nodes = stage(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "near-nodes")
    sets = (
        sets.select("node", "shingles").join(broadcast_up_to(nodes, NODE_BROADCAST_ROWS), "node", "left_semi")
        .groupBy("node").agg(F.first("shingles").alias("shingles"))
    )
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right").mapInArrow(_probe, "a long, b long")


def _first_pairs(lists: DataFrame, sketches: DataFrame, turn: int) -> DataFrame:
    """Two members of each list, with the members of other components that may be similar."""
    order = F.struct(F.xxhash64("node", F.lit(turn)).alias("place"), "component", "node", "size")
    leaders = (
        lists.groupBy("shingle").agg(F.min(order).alias("low"), F.max(order).alias("high"))
        .select("shingle", F.explode(F.array("low", "high")).alias("leader"))
    )
    pairs = lists.join(leaders, "shingle").where(
        (F.col("component") != F.col("leader.component"))
        & _near_in_size("size", "leader.size")
    ).select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct()
    return _plausible(pairs, sketches)


def _pairs_in_lists(lists: DataFrame, sketches: DataFrame) -> DataFrame:
    """All pairs of a list in different components that may be similar.

    Similar sets are in many lists together. Each member names its first lists; a pair
    that has some of these in common is compared in the lowest of them alone.
    """
    largest = (
        lists.groupBy("shingle", "component").agg(F.count("*").alias("n"))
        .groupBy("shingle").agg(F.max(F.struct("n", "component")).alias("most")).select("shingle", "most.component")
    )
    place = F.row_number().over(Window.partitionBy("node").orderBy("shingle"))
    named = lists.select("node", "shingle", place.alias("place")).where(F.col("place") <= NAMED_LISTS).groupBy("node").agg(
        F.collect_list("shingle").alias("named"))
    members = lists.join(sketches.select("node", "folded"), "node").join(named, "node")
    member = F.struct("node", "component", "size", "folded", "named")
    common = F.array_min(F.array_intersect("x.named", "y.named"))
    outside = members.join(largest, ["shingle", "component"], "left_anti").select("shingle", member.alias("x"))
    return outside.join(
        members.select(F.col("shingle").alias("list"), member.alias("y")),
        (F.col("shingle") == F.col("list")) & (F.col("x.component") != F.col("y.component"))
        & _near_in_size("x.size", "y.size") & _may_link("x", "y", "folded")
        & (F.coalesce(common, "shingle") == F.col("shingle")),
    ).select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))


def _merge_lists(lists: DataFrame, sets: DataFrame) -> DataFrame:
    """Components of the nodes in ``lists``: ``node`` and ``component``."""
    owners = stage(lists.select("node", F.col("node").alias("component")).distinct(), "near-components")
    folded = [reduce(Column.bitwiseXOR, [F.col("sketch")[j] for j in range(i, SKETCH, FOLDED)]) for i in range(FOLDED)]
    sketches = stage(
        sets.where("node IS NOT NULL").groupBy("node").agg(
            F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch")).withColumn("folded", F.array(*folded)),
        "near-sketches")
    held, lists = lists, lists.withColumn("component", F.col("node"))
    for turn in range(FIRST_PASSES + 1):
        # Only lists with members in several components have anything left to compare.
        # The shingles of a shared passage have lists with the same members, told by two
        # 64-bit sums of their hashes; one of them stands for all.
        open_lists = (
            lists.groupBy("shingle").agg(
                F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n"),
                *[F.bit_xor(F.xxhash64("node", F.lit(seed))).alias(f"members_{seed}") for seed in (1, 2)])
            .where("low <> high").groupBy("n", "members_1", "members_2").agg(F.min("shingle").alias("shingle"))
            .select("shingle")
        )
        lists = stage(lists.join(open_lists, "shingle"), "near-lists")
        discard(held)
        held = lists
        pairs = _first_pairs(lists, sketches, turn) if turn < FIRST_PASSES else _plausible(
            _pairs_in_lists(lists, sketches).distinct(), sketches, ("sketch",))
        pairs = stage(pairs, "near-pairs")
        links = stage(_links(pairs, sets), "near-links")
        discard(pairs)
        low = owners.select(F.col("node").alias("a"), F.col("component").alias("ca"))
        high = owners.select(F.col("node").alias("b"), F.col("component").alias("cb"))
        merged = connected_components(
            links.join(low, "a").join(high, "b").select(F.col("ca").alias("a"), F.col("cb").alias("b"))
        ).select(F.col("node").alias("component"), F.col("component").alias("merged"))
        renamed = F.coalesce("merged", "component").alias("component")
        owners = stage(owners.join(merged, "component", "left").select("node", renamed), "near-components")
        lists = lists.drop("component").join(owners, "node")
    discard(held, sketches)
    return owners


def _text_hash(text: Column) -> Column:
    return F.xxhash64(text.cast("string"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its group of similar texts.

    Returns doc_id, n_shingles and component_id, the smallest doc_id that can be
    reached over links. Words are compared after lower-casing A to Z. A text of one
    to four words has one shingle, the whole sequence. A NULL, empty or blank text
    has none and is linked with nothing. A NULL doc_id never names a group unless the
    group has no other.
    """
    return _grouped_texts(docs).drop("text_hash")


def _grouped_texts(docs: DataFrame) -> DataFrame:
    """``similar_documents`` with a hash of each row's text."""
    sets = stage(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), _text_hash(F.col("text")).alias("text_hash"))
        .mapInArrow(_set_batches, "doc_id long, text_hash long, n_shingles long, node long, sketch array<long>, shingles binary"),
        "near-sets",
    )
    context = docs.sparkSession.sparkContext
    frequent = context.broadcast(_frequent_shingles(sets))
    rows = (
        sets.where("node IS NOT NULL").select("node", "shingles")
        .mapInArrow(_short_lists(frequent), "shingle long, node long, size int, hot boolean")
    )
    # Lists of hot shingles need no counting; the others hold few different sets, each at
    # most once per task, so that no list can fill a partition.
    rare = rows.where("NOT hot").withColumns({
        "low": F.min("node").over(Window.partitionBy("shingle")),
        "high": F.max("node").over(Window.partitionBy("shingle")),
    }).where("low <> high")
    lists = stage(
        rare.select("shingle", "node", "size").union(rows.where("hot").select("shingle", "node", "size")).distinct(),
        "near-lists",
    )
    owners = _merge_lists(lists, sets)
    first = sets.where("node IS NOT NULL").groupBy("node").agg(F.min("doc_id").alias("first_id"))
    named = first.join(owners, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = stage(named.join(names, "component").select("node", "component_id"), "near-groups")
    return sets.select("doc_id", "text_hash", "n_shingles", "node").join(groups, "node", "left").select(
        "doc_id", "text_hash", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_similar_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of similar texts, all columns as they were.

    Rows are told apart by id and text, so one that shares its id with a near copy
    stays. Of a group's rows, all that have its smallest id stay.
    """
    groups = stage(_grouped_texts(docs), "near-decisions")
    gone = groups.where("component_id <> doc_id").select(F.col("doc_id").alias("dropped_id"), "text_hash").distinct()
    return docs.join(
        gone, (docs["doc_id"] == gone["dropped_id"]) & (_text_hash(docs["text"]) == gone["text_hash"]), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id of its group of similar texts."""
    return similar_documents(read(spark, folder, "documents"))
