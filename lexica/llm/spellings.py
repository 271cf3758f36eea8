"""Groups of words that differ by one letter, and the spelling each most likely stands for.

Two words one edit apart have letter counts at a squared distance of 1 or 2.  Words are
therefore cut into blocks of equal length, a matrix product of two blocks' letter
counts gives all squared distances between their words at once, and only the few close
pairs are compared letter by letter.  Blocks hold words with similar letters, so
most pairs of blocks are too far apart to be multiplied at all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexica.llm.storage import stored
from lexica.operators.ranking import grouped_positions

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUNS = "[A-Za-zÀ-ÿ]+"  # letters of western European languages
LETTERS = 26 + 64  # different code points of a word
BLOCK = 8192  # words of a block
SLICE = 1024  # words of a block that are multiplied at once
LEAST_LENGTH, LEAST_COUNT = 6, 5  # of a word that takes part
CLEARLY = 5  # a spelling stands for another one that is so many times as frequent


def letter_runs(text: Column) -> Column:
    """The words of a text, A to Z in lower case; none for a null text."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(RUNS), 0), lambda run: F.translate(run, CAPITALS, SMALL))


def word_counts(words: DataFrame) -> DataFrame:
    """``word, n`` for every word of ``words`` that is long and frequent enough to take part."""
    counts = words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= LEAST_COUNT)


def letters(words: list[str]) -> np.ndarray:
    """The letters of words of equal length as numbers, one row a word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)
    return np.where(codes >= 0xC0, codes - 0xC0 + 26, codes - ord("a")).astype(np.uint8)


def letter_counts(rows: np.ndarray) -> np.ndarray:
    """How often each letter occurs in each row."""
    cells = np.arange(len(rows))[:, None] * LETTERS + rows
    return np.bincount(cells.ravel(), minlength=len(rows) * LETTERS).reshape(-1, LETTERS).astype(np.float32)


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each row of ``a`` and ``b``, whether one inserted or replaced letter turns it into the other."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(1)
    end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return start + end >= a.shape[1]


def near_pairs(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``left`` and of ``right`` (as long, or longer by one) that are one edit apart."""
    counts, others = letter_counts(left), letter_counts(right)
    squares = (others**2).sum(1)
    for start in range(0, len(left), SLICE):
        part = counts[start : start + SLICE]
        distances = (part**2).sum(1)[:, None] + squares - 2 * (part @ others.T)
        i, j = np.nonzero((distances > 0.5) & (distances < 2.5))
        near = one_edit_apart(left[start + i], right[j])
        yield start + i[near], j[near]


def _blocks(words: DataFrame) -> DataFrame:
    """``size, part, words, counts, least, most``: words of equal length in blocks, with the range of each letter's count."""
    common = [F.length("word") - F.length(F.translate("word", letter, "")) for letter in "eaintorsl"]
    placed = grouped_positions(words.withColumn("size", F.length("word")), ["size"], [*common, F.col("word")], "place")

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        counts = letter_counts(letters(table["word"].to_pylist())).astype(np.int32)
        return pa.table({
            "size": pa.array([key[0].as_py()], pa.int32()), "part": [key[1].as_py()], "words": [table["word"].to_pylist()],
            "counts": [table["n"].to_pylist()], "least": pa.array([counts.min(0).tolist()], pa.list_(pa.int32())),
            "most": pa.array([counts.max(0).tolist()], pa.list_(pa.int32())),
        })

    parts = placed.select("size", F.expr(f"(place - 1) div {BLOCK}").alias("part"), "word", "n").groupBy("size", "part")
    return parts.applyInArrow(build, "size int, part bigint, words array<string>, counts array<bigint>, least array<int>, most array<int>")


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for every pair, in both directions, of ``words`` (word, n) that are one edit apart."""
    blocks = stored(_blocks(words), "letter-blocks")
    ranges = blocks.select("size", "part", "least", "most")
    # A block meets those of its own length and those with words longer by one.
    a, b = ranges.alias("a"), ranges.select(F.explode(F.array("size", F.col("size") - 1)).alias("partner"), "*").alias("b")
    # Counts in separate ranges are at least as far apart as the ranges, so such blocks hold no near words.
    gaps = F.zip_with(F.zip_with("a.least", "b.most", lambda x, y: x - y), F.zip_with("b.least", "a.most", lambda x, y: x - y),
                      lambda x, y: F.greatest(x, y, F.lit(0)))
    gap = F.aggregate(gaps, F.lit(0), lambda total, x: total + x * x)
    close = a.join(b, F.col("a.size") == F.col("b.partner")).where(gap <= 2)
    close = close.where("a.size < b.size or a.part <= b.part")
    pairs = close.select("a.size", "a.part", F.col("b.size").alias("other_size"), F.col("b.part").alias("other_part"))
    others = blocks.select(F.col("size").alias("other_size"), F.col("part").alias("other_part"),
                           F.col("words").alias("other_words"), F.col("counts").alias("other_counts"))
    tasks = pairs.join(blocks.select("size", "part", "words", "counts"), ["size", "part"]).join(others, ["other_size", "other_part"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                left, right = batch["words"][row].values, batch["other_words"][row].values
                n, m = batch["counts"][row].values, batch["other_counts"][row].values
                same = all(batch[name][row] == batch[f"other_{name}"][row] for name in ("size", "part"))
                for i, j in near_pairs(letters(left.to_pylist()), letters(right.to_pylist())):
                    if same:  # finds every pair twice
                        i, j = i[i < j], j[i < j]
                    a, b, x, y = left.take(pa.array(i)), right.take(pa.array(j)), n.take(pa.array(i)), m.take(pa.array(j))
                    yield pa.record_batch({"word": a, "n": x, "near": b, "near_n": y})
                    yield pa.record_batch({"word": b, "n": y, "near": a, "near_n": x})

    return tasks.repartition("size", "part", "other_size", "other_part").mapInArrow(compare, "word string, n bigint, near string, near_n bigint")


def spelling_groups(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for ``words`` (word, n), each word once.

    A word's ``form`` is its most frequent near word (the first by code points, if
    several are), provided it is ``CLEARLY`` more frequent than the word; ``root`` is
    where following forms ends.  A word without a form is its own root.
    """
    near = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("form"))).alias("best")
    )
    best = F.col("best.n") * -1
    is_form = best >= CLEARLY * F.col("n")
    forms = words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.when(is_form, best).alias("form_n"),
    )
    forms = stored(forms, "forms")
    # Each round doubles the forms that a root is ahead of its word, and counts rise with every form.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        steps = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(steps, "root", "left")
        if moved.where("next is not null").isEmpty():
            break
        roots = stored(moved.select("word", F.coalesce("next", "root").alias("root")), "roots")
    found = forms.join(roots, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
