"""Exact duplicates by progressive refinement: length, prefix hash, full hash.

Two texts are equal when they are identical after lower-casing A to Z. Documents
are first grouped by byte length, then by a hash of their first characters; only
documents whose group still has company are hashed in full. No text is shuffled:
the surviving groups travel to the text as a set of at most ``SLOTS`` numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refresco.llm.tables import fold_ascii, read, stage

PREFIX_CHARS = 64
# Surviving groups are remembered by their number modulo SLOTS, so what is
# broadcast has this many rows at most. Two groups that share a slot only cost a
# full hash that wasn't needed.
SLOTS = 1 << 17


def _digest(text: Column) -> Column:
    return F.sha2(fold_ascii(text), 256)


def exact_duplicates(docs: DataFrame, digest_all: bool = False) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with its group of equal texts.

    Returns doc_id, keep_id (largest doc_id of the group), group_size, kept (true
    for one row of each group) and text_sha256 of the normalised text. The digest
    is NULL where no full hash was needed, unless ``digest_all`` asks for all.

    A NULL text equals an empty one. A NULL doc_id is smaller than any other. Of
    rows that repeat both id and text, one is kept. No rows give no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        F.col("doc_id"), text.alias("body"), F.octet_length(text).alias("n_bytes"),
        F.xxhash64(fold_ascii(F.substring(text, 1, PREFIX_CHARS))).alias("prefix"),
    )
    sizes = rows.groupBy("n_bytes", "prefix").agg(F.count("*").alias("n"))
    same_length = sizes.groupBy("n_bytes").agg(F.sum("n").alias("n_length")).where("n_length > 1")
    slot = F.pmod(F.xxhash64("n_bytes", "prefix"), F.lit(SLOTS)).alias("slot")
    survivors = stage(
        sizes.where("n > 1").join(same_length, "n_bytes", "left_semi").select(slot).distinct(), "dedup-slots"
    )
    marked = rows.withColumn("slot", slot).join(
        F.broadcast(survivors.withColumn("in_company", F.lit(True))), "slot", "left"
    )
    digest = _digest(F.col("body"))
    hashed = stage(
        marked.select(
            "doc_id", "n_bytes", "prefix", F.col("in_company").isNotNull().alias("in_company"),
            (digest if digest_all else F.when(F.col("in_company"), digest)).alias("text_sha256"),
        ).withColumn("row", F.monotonically_increasing_id()),
        "dedup-hashes",
    )
    # Copies are combined before the shuffle, so a group of any size is cheap. The
    # join uses the digest alone, so that Spark can split a group that fills a partition.
    groups = (
        hashed.where("in_company").groupBy("text_sha256", "n_bytes", "prefix")
        .agg(F.max(F.struct("doc_id", "row")).alias("keeper"), F.count("*").alias("group_size"))
        .where("group_size > 1").select("text_sha256", "keeper", "group_size")
    )
    alone = F.col("group_size").isNull()
    return hashed.join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keeper.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (alone | (F.col("keeper.row") == F.col("row"))).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were.

    Rows are told apart by id and text, so one that shares its id with a copy stays.
    """
    groups = stage(exact_duplicates(docs), "dedup-groups")
    dropped = groups.where("NOT kept").select(F.col("doc_id").alias("dropped_id"), "keep_id", "text_sha256")
    gone = dropped.where("NOT dropped_id <=> keep_id").select("dropped_id", "text_sha256").distinct()
    digest = _digest(F.coalesce(docs["text"], F.lit("")))
    left = docs.join(
        gone, docs["doc_id"].eqNullSafe(gone["dropped_id"]) & (digest == gone["text_sha256"]), "left_anti")
    if dropped.where("dropped_id <=> keep_id").isEmpty():
        return left
    return left.withColumn("_digest", digest).dropDuplicates(["doc_id", "_digest"]).drop("_digest")


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays, its group's size and its digest."""
    return exact_duplicates(read(spark, folder, "documents"), digest_all=True)
