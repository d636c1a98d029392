"""Credentials in texts, told from copied examples by how widely they are spread.

Patterns find candidates in every whole text. Each candidate value is then counted
over the corpus: a value that turns up with several owners is an example that people
copy (from documentation, a tutorial, a licence), and so is one that a single owner
repeats in very many repositories. A value that only one or two owners have, in few
places, looks live. Values travel as hashes only.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refresco.llm.tables import read, stage

# A value with at least this many owners is a copied example.
EXAMPLE_OWNERS = 3
# So is one in at least this many repositories, whoever owns them.
EXAMPLE_REPOSITORIES = 50

# kind: (pattern, group with the value, shortest value)
PATTERNS = {
    "assign": (re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    # A run of 16 or more is found directly; matching every short run would be slow.
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
# Long random-looking strings without a telling name next to them. They are too
# common in honest text to report unless their spread says that they are live.
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{24,}")
KINDS = [*PATTERNS, "opaque"]

_CANDIDATE = pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("secret", pa.string())])
_FOUND = pa.schema([
    ("doc_id", pa.int64()), ("repository", pa.string()), ("owner", pa.string()), ("n_assign", pa.int64()),
    ("n_access", pa.int64()), ("n_hex", pa.int64()), ("base_sha256", pa.string()), ("candidates", pa.list_(_CANDIDATE)),
])


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Kind (place in ``KINDS``), start, end and value of each candidate, by start."""
    found = []
    for kind, (pattern, group, least) in enumerate(PATTERNS.values()):
        for match in pattern.finditer(text):
            if len(match[group]) >= least:
                found.append((match.start(), kind, match.end(), match[group]))
    found.sort()
    starts = [start for start, *_ in found]
    reach = list(accumulate((end for _, _, end, _ in found), max))
    for match in OPAQUE.finditer(text):
        value = match[0]
        mixed = all(any(map(kind, value)) for kind in (str.isupper, str.islower, str.isdigit))
        before = bisect_left(starts, match.end())
        if mixed and not (before and reach[before - 1] > match.start()):
            found.append((match.start(), len(PATTERNS), match.end(), value))
    return [(kind, start, end, value) for start, kind, end, value in sorted(found)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [[] for _ in range(5)]
        for text in batch["text"]:
            found = candidates(text.as_py() or "")
            base = [(kind, start, end) for kind, start, end, _ in found if kind < len(PATTERNS)]
            spans = ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in base)
            for column, kind in zip(columns, range(len(PATTERNS)), strict=False):
                column.append(sum(k == kind for k, _, _ in base))
            columns[3].append(hashlib.sha256(spans.encode()).hexdigest())
            columns[4].append([
                {"kind": kind, "start": start, "end": end, "secret": hashlib.sha256(value.encode()).hexdigest()[:32]}
                for kind, start, end, value in found])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["repository"], batch["owner"],
             *(pa.array(c, f.type) for c, f in zip(columns, list(_FOUND)[3:], strict=True))], schema=_FOUND)


def _spread(found: DataFrame) -> DataFrame:
    """Number of distinct repositories and owners of every candidate value."""
    values = found.select("repository", "owner", F.explode("candidates.secret").alias("secret"))
    owners = values.select("secret", "owner").distinct().groupBy("secret").agg(F.count("*").alias("n_owners"))
    places = values.select("secret", "repository").distinct().groupBy("secret").agg(F.count("*").alias("n_repositories"))
    return owners.join(places, "secret")


def find_secrets(docs: DataFrame, repository: str, owner: str) -> DataFrame:
    """Secrets in every row of ``docs`` (``doc_id``, ``text`` and the two named columns).

    Returns doc_id, the number of matches of each pattern, base_sha256 (digest of
    those matches' spans), spans (``kind:start:end`` of all reported matches in code
    points), n_live, n_examples, and secrets with each match's spread.

    Matches of the named patterns are always reported; unnamed random-looking strings
    only when they look live. A NULL text is empty. A NULL repository or owner counts
    as one like any other. Repeated rows are each reported.
    """
    found = stage(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                    F.col(repository).cast("string").alias("repository"), F.col(owner).cast("string").alias("owner"))
        .mapInArrow(_scan, "doc_id long, repository string, owner string, n_assign long, n_access long, n_hex long, "
                    "base_sha256 string, candidates array<struct<kind: int, start: long, end: long, secret: string>>")
        .withColumn("row", F.monotonically_increasing_id()), "secrets-found")
    live = (F.col("n_owners") < EXAMPLE_OWNERS) & (F.col("n_repositories") < EXAMPLE_REPOSITORIES)
    reported = (
        found.select("row", F.explode("candidates").alias("c")).withColumn("secret", F.col("c.secret"))
        .join(stage(_spread(found), "secrets-spread"), "secret")
        .where((F.col("c.kind") < len(PATTERNS)) | live)
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct(
            F.col("c.start").alias("start"), F.col("c.kind").alias("kind"), F.col("c.end").alias("end"), "secret",
            "n_repositories", "n_owners", live.alias("live")))).alias("secrets"))
    )
    names = F.array(*map(F.lit, KINDS))
    spans = F.transform("secrets", lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"]))
    number = F.coalesce(F.size(F.filter("secrets", lambda s: s["live"])), F.lit(0)).cast("long")
    total = F.coalesce(F.size("secrets"), F.lit(0)).cast("long")
    return found.join(reported, "row", "left").withColumn("secrets", F.coalesce("secrets", F.array())).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.array_join(spans, ",").alias("spans"),
        number.alias("n_live"), (total - number).alias("n_examples"), "secrets")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document. A document counts as a repository and its source as the owner."""
    return find_secrets(read(spark, folder, "documents"), repository="doc_id", owner="source").drop("secrets")
