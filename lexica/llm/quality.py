"""A quality classifier over statistics of a document's words and characters.

Random Fourier features turn a ridge regression into an approximation of one
with a Gaussian kernel.  Tasks add up the normal equations of their rows, so any
number of labelled documents trains a model of fixed size.  Isotonic regression
then turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexica.llm.storage import pieces, summed
from lexica.llm.words import SPACE, chunks, word_hashes, word_spans

FOURIER = 255  # random features; with the constant one the equations have 256 rows
KERNEL_WIDTH = 4.0  # in standard deviations of the statistics
RIDGE = 1e-3  # for each labelled document
BINS = 2000  # of raw scores, for calibration
LOWEST, HIGHEST = -0.5, 1.5  # range of the bins
SEED = 11

LETTER, CAPITAL, DIGIT, MARK, BAR, BREAK, BLANK = range(7)
CLASS = np.full(256, LETTER, np.uint8)
CLASS[33:127] = MARK
CLASS[97:123] = LETTER
CLASS[65:91] = CAPITAL
CLASS[48:58] = DIGIT
CLASS[SPACE] = BLANK
CLASS[ord("|")] = BAR
CLASS[ord("\n")] = BREAK
STATISTICS = 14


def statistics(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each text: its length, the shares of kinds of characters and words, and how much repeats."""
    for data, bounds in chunks(texts):
        classes = CLASS[data]
        begins, ends = word_spans(data, bounds)
        words, lengths = word_hashes(data, begins, ends), ends - begins
        again = np.concatenate([[False], words[1:] == words[:-1]])[: len(words)]
        marked = CLASS[data[ends - 1]] == MARK
        capital = CLASS[data[begins]] == CAPITAL
        first = np.searchsorted(begins, bounds)
        for a, b, v, w in zip(bounds[:-1], bounds[1:], first[:-1], first[1:]):
            row = np.zeros(STATISTICS)
            if w > v:
                kinds = np.bincount(classes[a:b], minlength=7) / (b - a)
                row[:6] = kinds[CAPITAL:]
                row[6:] = (
                    np.log1p(w - v), len(np.unique(words[v:w])) / (w - v), again[v + 1 : w].mean() if w - v > 1 else 0,
                    lengths[v:w].mean(), lengths[v:w].std(), marked[v:w].mean(), capital[v:w].mean(), 1,
                )
            yield row


def text_statistics(text: Column) -> Column:
    """``statistics`` of a text column as an array; all 0 for a null text or one without words."""

    @F.arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array(list(statistics(texts)), pa.list_(pa.float64()))

    return measure(text)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    calibrated: np.ndarray  # probability for each bin of raw scores

    def features(self, rows: np.ndarray) -> np.ndarray:
        random = np.random.default_rng(SEED)
        directions = random.normal(size=(STATISTICS, FOURIER)) / KERNEL_WIDTH
        phases = random.uniform(0, 2 * np.pi, FOURIER)
        waves = np.cos((rows - self.mean) / self.scale @ directions + phases) * np.sqrt(2 / FOURIER)
        return np.hstack([waves, np.ones((len(rows), 1))])

    def bins(self, rows: np.ndarray) -> np.ndarray:
        raw = self.features(rows) @ self.weights
        return np.clip((raw - LOWEST) / (HIGHEST - LOWEST) * BINS, 0, BINS - 1).astype(np.int64)


def isotonic(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rising step function closest to ``totals / counts``; bins without rows continue their neighbours."""
    blocks: list[list[float]] = []  # mean, rows, bins
    for total, count in zip(totals, counts):
        if not count and blocks:
            blocks[-1][2] += 1
            continue
        blocks.append([total / count if count else 0.0, count, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            mean, rows, bins = blocks.pop()
            last = blocks[-1]
            last[0] = (last[0] * last[1] + mean * rows) / (last[1] + rows or 1)
            last[1:] = last[1] + rows, last[2] + bins
    return np.concatenate([np.full(int(bins), mean) for mean, _, bins in blocks])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, STATISTICS)


def train_quality(labelled: DataFrame) -> QualityModel:
    """Fit a model on ``labelled`` (statistics, quality from 0 to 1); rows without quality are left out.

    Without any labelled rows every document scores 0.5.
    """
    labelled = labelled.where("quality is not null").select("statistics", F.col("quality").cast("double").alias("quality"))
    each = range(STATISTICS)
    summary = labelled.agg(F.count("*"), *[F.avg(F.col("statistics")[i]) for i in each],
                           *[F.stddev_pop(F.col("statistics")[i]) for i in each]).first()
    rows, size = summary[0], FOURIER + 1
    model = QualityModel(np.zeros(STATISTICS), np.ones(STATISTICS), np.zeros(size), np.full(BINS, 0.5))
    if not rows:
        return model
    model.mean = np.array(summary[1 : STATISTICS + 1])
    model.scale = np.maximum(summary[STATISTICS + 1 :], 1e-6)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            features = model.features(_matrix(batch["statistics"]))
            total += features.T @ np.column_stack([features, batch["quality"].to_numpy()])
        yield pieces(total, 16)

    total = summed(labelled.mapInArrow(equations, "piece int, numbers binary"), "float64", size * (size + 1))
    total = total.reshape(size, size + 1)
    model.weights = np.linalg.solve(total[:, :-1] + RIDGE * rows * np.diag([1.0] * FOURIER + [1e-9]), total[:, -1])

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BINS))
        for batch in batches:
            bins = model.bins(_matrix(batch["statistics"]))
            total += [np.bincount(bins, batch["quality"].to_numpy(), BINS), np.bincount(bins, minlength=BINS)]
        yield pieces(total, 2)

    totals, counts = summed(labelled.mapInArrow(histogram, "piece int, numbers binary"), "float64", 2 * BINS, 2).reshape(2, BINS)
    model.calibrated = isotonic(totals, counts)
    return model


def quality_score(statistics: Column, model: QualityModel) -> Column:
    """The probability, 0 to 1, that a document with these ``text_statistics`` is of good quality."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        return pa.array(model.calibrated[model.bins(_matrix(column))])

    return score(statistics)
