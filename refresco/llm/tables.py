"""Shared helpers: input tables, staged intermediate tables and row filters."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from refresco.session import new_work_dir

# While a table is written, Spark removes the shuffle files of its query when that ends,
# not at the next collection, and hands Python at most a few megabytes at a time.
WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The whole Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def _settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    Cuts the lineage and keeps costly columns from being computed twice; the
    files survive the loss of an executor.
    """
    path = new_work_dir(df.sparkSession, label)
    with _settings(df.sparkSession, WRITING):
        df.write.parquet(path)
    staged = df.sparkSession.read.schema(df.schema).parquet(path)
    _paths[staged] = path
    return staged


def discard(*staged: DataFrame) -> None:
    """Remove tables that ``stage`` wrote and that nothing will read any more."""
    for df in staged:
        jvm, path = df.sparkSession._jvm, _paths.pop(df)
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def without_ids(docs: DataFrame, judged: DataFrame, stays: Column) -> DataFrame:
    """``docs`` without the rows whose doc_id has rows in ``judged`` but none that ``stays``.

    The ids that go are written first: while they are few, Spark sends them to the
    documents, whose texts then don't move.
    """
    gone = stage(
        judged.groupBy(F.col("doc_id").alias("gone_id")).agg(F.max(stays).alias("stays")).where("NOT stays").select("gone_id"),
        "gone-ids")
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["gone_id"]), "left_anti")


def broadcast_up_to(df: DataFrame, rows: int) -> DataFrame:
    """Mark a staged table of a few fixed-width columns for broadcast if it has at
    most ``rows`` rows; a larger one is left to Spark's shuffle joins."""
    return F.broadcast(df) if df.count() <= rows else df


def fold_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def remainder(key: Column, divisor: int) -> Column:
    """crc32 of the key's decimal text modulo ``divisor``: a fixed way to hold rows out."""
    return F.crc32(key.cast("string").cast("binary")) % divisor


def sampled(df: DataFrame, key: Column, rows: int, total: int) -> DataFrame:
    """About ``rows`` of the ``total`` rows, drawn by a hash of ``key``: the same
    rows in every run and file layout, and every row when there are fewer."""
    if total <= rows:
        return df
    return df.where(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) < int(rows / total * (1 << 30)))
