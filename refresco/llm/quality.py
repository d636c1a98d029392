"""Quality rules: word statistics, fixed limits and robust multivariate outliers.

Each document gets word counts over its whole text. Documents beyond two fixed
limits fail at once. The others are compared with documents of the same language
and source: a minimum covariance determinant estimate gives each such group a
centre and a shape that junk cannot pull, and documents whose Mahalanobis distance
is extreme are rejected.

The estimate runs on all documents as grouped aggregates: from a start at the
medians, concentration steps take the closest three quarters of each group, refit
mean and covariance, and repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from refresco.llm.tables import read, stage, without_ids
from refresco.llm.wordhash import utf8, windows, words

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Fewer documents within the fixed limits than this don't make a group of their own:
# they are judged with the other small groups of their language, or failing that, of
# the corpus. What is left then and still too small is compared with the whole corpus.
MIN_GROUP = 400
REST = "all"
STEPS = 4
CORE_SHARE = 0.75
# Squared distance beyond which a document is rejected. Five independent normal
# statistics pass 60 about once in 10**11 documents; real ones have heavier tails.
MAX_DISTANCE = 100.0

# Transformed statistics and the smallest spread (standard deviation) that each is
# taken to have, so that a statistic that is zero in nearly every document doesn't
# reject the first one that differs.
STATISTICS = {
    "log_words": 0.5,
    "word_length": 0.4,
    "symbols_per_word": 0.04,
    "repeated_line_share": 0.08,
    "repeated_word_share": 0.04,
}
SYMBOLS = b"#*$%&|<>"

_COUNTS = pa.schema([
    ("doc_id", pa.int64()), ("lang", pa.string()), ("source", pa.string()), ("n_words", pa.int64()),
    ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("n_lines", pa.int64()),
])


def _repeat_words(hashes: np.ndarray, n_words: int) -> int:
    """Words covered by windows whose content occurs at least twice."""
    _, inverse, count = np.unique(hashes, return_inverse=True, return_counts=True)
    at = np.flatnonzero(count[inverse] > 1)
    if not len(at):
        return 0
    edges = np.zeros(n_words + 1, np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + REPEAT_WINDOW, -1)
    return int((np.cumsum(edges) > 0).sum())


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    symbol = np.zeros(256, np.int64)
    symbol[list(SYMBOLS)] = 1
    for batch in batches:
        rows = []
        for w in words(batch["text"]):
            h, bounds = windows(w, REPEAT_WINDOW)
            n_words = np.diff(w.bounds)
            # Code points are the bytes that don't continue another one.
            points = np.concatenate([[0], np.cumsum((w.data & 0xC0) != 0x80)])
            signs = np.concatenate([[0], np.cumsum(symbol[w.data])])
            length = np.concatenate([[0], np.cumsum(points[w.ends] - points[w.starts])])
            for i, n in enumerate(n_words.tolist()):
                a, b = w.offsets[i], w.offsets[i + 1]
                lines = [x for x in w.data[a:b].tobytes().split(b"\n") if x.strip()]
                rows.append((
                    n, length[w.bounds[i + 1]] - length[w.bounds[i]], signs[b] - signs[a],
                    len(lines) - len(set(lines)), _repeat_words(h[bounds[i]:bounds[i + 1]], n), len(lines),
                ))
        counts = np.array(rows, np.int64).reshape(-1, 6)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["lang"], batch["source"], *(pa.array(c) for c in counts.T)], schema=_COUNTS
        )


def word_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text.

    A word is a run of characters other than ASCII white space. A NULL or empty
    text counts zero everywhere.
    """
    columns = [F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("lang").cast("string"),
               F.col("source").cast("string")]
    return docs.select(*columns).mapInArrow(
        _count_batches,
        "doc_id long, lang string, source string, n_words long, word_chars long, n_symbols long, "
        "n_dup_lines long, n_repeat_words long, n_lines long",
    )


def _vector() -> list[Column]:
    n = F.greatest(F.col("n_words"), F.lit(1))
    return [c.cast("double").alias(name) for c, name in zip([
        F.log1p("n_words"), F.col("word_chars") / n, F.col("n_symbols") / n,
        F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)), F.col("n_repeat_words") / n,
    ], STATISTICS, strict=True)]


def _with_group(stats: DataFrame) -> DataFrame:
    """Add ``grp``: language and source, or a pool of the groups too small to stand alone.

    Only documents within the fixed limits count, as only they are compared.
    """
    small = F.when(F.col("n") < MIN_GROUP, F.col("n"))
    keys = (
        stats.groupBy("lang", "source").agg(F.count_if(~F.col("base_failed")).alias("n"))
        .withColumn("n_pool", F.sum(small).over(Window.partitionBy("lang")))
        .select(
            F.col("lang").alias("k_lang"), F.col("source").alias("k_source"),
            F.when(F.col("n") >= MIN_GROUP, F.to_json(F.struct("lang", "source")))
            .when(F.col("n_pool") >= MIN_GROUP, F.to_json(F.struct("lang"))).otherwise(F.lit(REST)).alias("grp"),
        )
    )
    keys = stage(keys, "quality-groups")
    return stats.join(
        keys, stats["lang"].eqNullSafe(keys["k_lang"]) & stats["source"].eqNullSafe(keys["k_source"]), "left"
    ).drop("k_lang", "k_source")


@F.pandas_udf(ArrayType(DoubleType()))
def _precision(covariance: pd.Series) -> pd.Series:
    """Inverse of each covariance matrix, both row by row, with the spreads' floor added."""
    floor = np.diag(np.square(list(STATISTICS.values())))
    size = len(floor)
    return covariance.map(lambda c: np.linalg.inv(np.reshape(c, (size, size)) + floor).ravel())


def _distance() -> Column:
    """Squared Mahalanobis distance of a row joined with its group's fit."""
    names = list(STATISTICS)
    off = [F.col(name) - F.col("centre")[i] for i, name in enumerate(names)]
    total = F.lit(0.0)
    for i in range(len(names)):
        for j in range(len(names)):
            total = total + off[i] * off[j] * F.col("precision")[i * len(names) + j]
    return total


def _median_fit(rows: DataFrame) -> DataFrame:
    names = list(STATISTICS)
    medians = rows.groupBy("grp").agg(F.array(*[F.median(n) for n in names]).alias("centre"))
    off = [F.median(F.abs(F.col(n) - F.col("centre")[i])) * 1.4826 for i, n in enumerate(names)]
    spread = rows.join(medians, "grp").groupBy("grp").agg(F.first("centre").alias("centre"), F.array(*off).alias("s"))
    cells = [F.col("s")[i] * F.col("s")[i] if i == j else F.lit(0.0)
             for i in range(len(names)) for j in range(len(names))]
    return spread.select("grp", "centre", _precision(F.array(*cells)).alias("precision"))


def _concentrate(rows: DataFrame, fit: DataFrame) -> DataFrame:
    """One concentration step: refit every group on its closest share of rows."""
    names = list(STATISTICS)
    near = rows.join(fit, "grp").select("grp", *names, _distance().alias("d"))
    limits = near.groupBy("grp").agg(F.percentile_approx("d", F.lit(CORE_SHARE), F.lit(1000)).alias("limit"))
    core = near.join(limits, "grp").where("d <= limit")
    cells = [F.covar_pop(a, b) for a in names for b in names]
    return core.groupBy("grp").agg(
        F.array(*[F.avg(n) for n in names]).alias("centre"), F.array(*cells).alias("c")
    ).select("grp", "centre", _precision("c").alias("precision"))


def judged_documents(docs: DataFrame) -> DataFrame:
    """Word statistics of every row of ``docs`` and whether the row passes the rules.

    ``docs`` needs doc_id, text, lang and source. Adds base_failed (under 20 words,
    or over 30 percent of them in repeated passages), distance and kept. NULL
    languages and sources form groups like any other value. Every document within the
    fixed limits is compared with others, however small its group.
    """
    stats = stage(word_statistics(docs), "quality-statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = stage(_with_group(stats.withColumn("base_failed", failed)).select("*", *_vector()), "quality-vectors")
    sound = rows.where("NOT base_failed").select("grp", *STATISTICS)
    if 0 < sound.where(F.col("grp") == REST).count() < MIN_GROUP:
        sound = sound.where(F.col("grp") != REST).union(sound.withColumn("grp", F.lit(REST)))
    fit = stage(_median_fit(sound), "quality-fit")
    for _ in range(STEPS):
        fit = stage(_concentrate(sound, fit), "quality-fit")
    judged = rows.join(fit, "grp", "left").withColumn("distance", _distance())
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= MAX_DISTANCE, F.lit(True))).alias("kept"),
        "lang", "source", "distance",
    )


def keep_sound_documents(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that the rules reject, all columns as they were.

    Where an id is repeated, its rows stay if one of them passes.
    """
    return without_ids(docs, judged_documents(docs), F.col("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its word statistics and the rules' verdict."""
    return judged_documents(read(spark, folder, "documents"))
