"""Groups of spelling variants: words one edit apart, led by the more frequent one.

Two words are near if they differ by exactly one inserted, deleted or replaced
character. All near pairs are found from blocks of letter counts:

* A block holds the words with the same number of letters in each of a few classes,
  and so of one length. One edit changes a class by one at most, or moves one letter
  between two classes, so a block has near words only in itself and in a fixed set of
  neighbours of the same or the next length.
* For two such blocks, one NumPy product of their letter-count matrices (their Gram
  matrix) gives the squared distances of all their words. One edit changes the counts by
  a squared distance of at most two; the pairs that keep to it are compared letter by
  letter.

A block with many words is split into parts of bounded size. A task returns its best
partner and the number of partners for each word, never the pairs themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refresco.llm.tables import stage

MIN_LETTERS = 5
MIN_COUNT = 3
# A variant belongs to a near word that is at least this many times as frequent.
RATIO = 2

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
RUN = re.compile(f"[{LETTERS[0]}-{LETTERS[25]}{LETTERS[26]}-{LETTERS[-1]}]+")
CLASSES = 6
COLUMNS = 96
BLOCK_WORDS = 2_048
SLICE_LETTERS = 1_000_000
COUNTED_WORDS = 500_000

PARTNERS = "word string, near long, form_n long, form string"


def letter_runs(text: str | None) -> Iterator[list[str]]:
    """The runs of letters in ``text`` with A to Z in lower case, a slice at a time."""
    text = (text or "").encode().lower().decode()
    at = 0
    while at < len(text):
        to = min(at + SLICE_LETTERS, len(text))
        rest = RUN.match(text, to)
        to = rest.end() if rest else to
        yield RUN.findall(text, at, to)
        at = to


def _counted_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = Counter()
    for batch in batches:
        for text in batch["text"]:
            for runs in letter_runs(text.as_py()):
                counts.update(runs)
            if len(counts) > COUNTED_WORDS:
                yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})
                counts = Counter()
    if counts:
        yield pa.RecordBatch.from_pydict({"word": list(counts), "n": list(counts.values())})


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n`` for each word of ``docs.text`` that is long and frequent enough.

    Words are runs of Latin letters, accents included, with A to Z in lower case. A NULL
    text has none.
    """
    counted = docs.select(F.col("text").cast("string")).mapInArrow(_counted_batches, "word string, n long")
    return (
        counted.where(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )


def _class_sizes(word: Column) -> list[Column]:
    """How many letters ``word`` has in each class; other characters are in the first."""
    sizes = [
        F.length(word) - F.length(F.translate(word, "".join(c for c in LETTERS if ord(c) % CLASSES == i), ""))
        for i in range(1, CLASSES)
    ]
    return [F.length(word) - sum(sizes, F.lit(0)), *sizes]


def _neighbours(block: Column) -> Column:
    """The blocks that can hold near words: itself, those with one letter more, and
    those with a letter of one class in place of another's. Of two blocks that are
    neighbours, only one names the other."""
    def moved(change: dict[int, int]) -> Column:
        return F.array(*[block[i] + change.get(i, 0) for i in range(CLASSES)])

    longer = [moved({i: 1}) for i in range(CLASSES)]
    replaced = [moved({i: 1, j: -1}) for j in range(CLASSES) for i in range(j)]
    return F.array(moved({}), *longer, *replaced)


def _letters(words: pa.Array) -> np.ndarray:
    """The code points of words of one length, a row for each word."""
    text = "".join(words.to_pylist())
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.int64)


def _letter_counts(letters: np.ndarray) -> np.ndarray:
    cells = letters % COLUMNS + COLUMNS * np.arange(len(letters))[:, None]
    return np.bincount(cells.ravel(), minlength=COLUMNS * len(letters)).reshape(-1, COLUMNS).astype(np.float32)


def _one_edit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Whether words, row by row, are one edit apart; ``y`` may be one letter longer."""
    n = x.shape[1]
    if y.shape[1] == n:
        return (x != y).sum(1) == 1
    head = np.logical_and.accumulate(x == y[:, :n], axis=1).sum(1)
    tail = np.logical_and.accumulate((x == y[:, 1:])[:, ::-1], axis=1).sum(1)
    return head + tail >= n


def near_pairs(x: np.ndarray, y: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``x`` and ``y`` that are one edit apart. ``same``: both are one block,
    whose pairs are given once."""
    a, b = _letter_counts(x), _letter_counts(y)
    squared = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)
    i, j = np.nonzero(squared <= 2.5)
    if same:
        i, j = i[i < j], j[i < j]
    near = _one_edit(x[i], y[j])
    return i[near], j[near]


def _best(i: np.ndarray, j: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each value of ``i``: its number of partners and the most frequent one, the
    first in the block's order among equals."""
    order = np.lexsort((j, -n[j], i))
    at, first, near = np.unique(i[order], return_index=True, return_counts=True)
    return at, near, j[order][first]


def _partner_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row in range(batch.num_rows):
            words = [batch[side][row].values.field("word") for side in ("x", "y")]
            n = [batch[side][row].values.field("n").to_numpy() for side in ("x", "y")]
            i, j = near_pairs(_letters(words[0]), _letters(words[1]), batch["same"][row].as_py())
            for k, (own, other) in enumerate(((i, j), (j, i))):
                if len(own):
                    at, near, best = _best(own, other, n[1 - k])
                    found.append(pa.RecordBatch.from_arrays(
                        [words[k].take(pa.array(at)), pa.array(near), pa.array(n[1 - k][best]), words[1 - k].take(pa.array(best))],
                        names=["word", "near", "form_n", "form"]))
        if found:
            yield from pa.Table.from_batches(found).combine_chunks().to_batches()


def _partners(words: DataFrame) -> DataFrame:
    """For each word with near words: how many, and the most frequent one."""
    blocks = words.select(F.array(*_class_sizes(F.col("word"))).alias("block"), "word", "n")
    sizes = blocks.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("parts"))
    parts = stage(
        blocks.join(sizes, "block").groupBy("block", F.pmod(F.xxhash64("word"), "parts").alias("part"))
        .agg(F.array_sort(F.collect_list(F.struct("word", "n"))).alias("words")),
        "spelling-blocks",
    )
    left = parts.select(F.col("block").alias("from"), F.col("part").alias("from_part"), F.col("words").alias("x"),
                        F.explode(_neighbours(F.col("block"))).alias("block"))
    pairs = left.join(parts, "block").where("from <> block OR from_part <= part").select(
        "x", F.col("words").alias("y"), F.expr("from = block AND from_part = part").alias("same"))
    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form")).alias("best")
    return (
        pairs.mapInArrow(_partner_batches, PARTNERS)
        .groupBy("word").agg(F.sum("near").alias("n_near"), best)
        .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The end of each word's chain of forms: ``word`` and ``root``.

    Frequencies at least double along a chain, so it has no cycle and at most 63 steps;
    each turn halves what is left of it.
    """
    roots = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(roots.join(ahead, "root", "left").select("word", "root", "next"), "spelling-roots")
        if moved.where("next IS NOT NULL").isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """One row per row of ``words`` (distinct ``word``, frequency ``n``) with its variants' group.

    ``n_near`` counts the near words. ``form`` is the most frequent one (of equals the
    first in code-point order) and ``form_n`` its frequency, if that is at least ``ratio``
    times the word's own; otherwise both are NULL. ``root`` is the last form that can be
    reached from the word, or the word itself. ``ratio`` is more than 1. An empty table gives an empty result; rows
    with a NULL word or frequency are left out, and other columns are ignored.
    """
    words = stage(
        words.select(F.col("word").cast("string"), F.col("n").cast("long")).where("word IS NOT NULL AND n IS NOT NULL"),
        "spelling-words")
    near = words.join(_partners(words), "word", "left")
    led = F.col("form_n") >= ratio * F.col("n")
    near = stage(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(led, F.col("form")).alias("form"), F.when(led, F.col("form_n")).alias("form_n")), "spelling-forms")
    roots = _roots(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
