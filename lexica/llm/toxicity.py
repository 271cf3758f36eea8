"""A toxicity classifier that learns which words are toxic, alone and together.

Words are hashed into a fixed number of slots, whatever the vocabulary.  Slots whose
documents are toxic more (or less) often than chance explains are kept, and a
factorization machine is fitted to them: next to one weight for each slot it learns a
short vector for each, and the product of two slots' vectors is the extra weight of
finding both in one text.  An insult beside the name of a group can so weigh more
than the two do apart, which no sum of single weights expresses.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexica.llm.storage import pieces, stored, summed

SLOTS = 1 << 20  # for hashed words
KEPT = 4096  # slots that a model uses at most, those with the most evidence
EVIDENCE = 15.0  # least log-likelihood ratio between a slot and the labels
LABELLED = 200_000  # documents that a model learns from, about; others with labels are left out at random
FACTORS = 4  # length of each slot's vector
ROUNDS = 20  # passes over the labelled rows
STEP = 0.1
DECAY = 1e-5  # pulls weights to 0, against slots that are toxic by chance
PAIR_DECAY = 1e-3  # the same for vectors, so that pairs explain only what single slots don't
SEED = 13


def word_slots(text: Column) -> Column:
    """The slots that a text's runs of letters fill, ignoring case; none for a null text or one without letters."""
    runs = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0)
    return F.transform(F.array_distinct(runs), lambda run: F.pmod(F.xxhash64(run), F.lit(SLOTS)).cast("int"))


@dataclass
class ToxicityModel:
    """Row i of ``vectors`` and ``weights`` belongs to ``slots[i]``; a last row stands for all others and stays 0."""

    slots: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    bias: float

    def rows(self, column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Model rows of all texts' slots one after the other, and the text of each."""
        lengths = column.value_lengths().to_numpy(zero_copy_only=False)
        texts = np.repeat(np.arange(len(column)), lengths)
        found = column.flatten().to_numpy()
        place = np.searchsorted(self.slots, found)
        known = np.append(self.slots, -1)[place] == found
        return place[known], texts[known]

    def logits(self, place: np.ndarray, texts: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Each text's score before the logistic function, and the sum of its vectors."""
        vectors = self.vectors[place]
        sums = np.stack([np.bincount(texts, part, count) for part in vectors.T], axis=1)
        alone = np.bincount(texts, self.weights[place] - (vectors**2).sum(1) / 2, count)
        return self.bias + alone + (sums**2).sum(1) / 2, sums


def _probability(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _kept_slots(rows: DataFrame, count: float, toxic: float) -> tuple[np.ndarray, np.ndarray]:
    """The slots that the labels say most about, and how each alone shifts the log odds of being toxic."""

    def cell(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    n, both = F.col("n"), F.col("both")
    ratio = 2 * (cell(both, n * toxic / count) + cell(n - both, n * (count - toxic) / count)
                 + cell(toxic - both, (count - n) * toxic / count)
                 + cell(count - n - toxic + both, (count - n) * (count - toxic) / count))
    slots = rows.select(F.explode(F.array_distinct("slots")).alias("slot"), "toxic").groupBy("slot")
    slots = slots.agg(F.count("*").cast("double").alias("n"), F.sum("toxic").alias("both"))
    odds = F.log((both + 0.5) / (n - both + 0.5)) - float(np.log(toxic / (count - toxic)))
    best = slots.select("slot", odds.alias("odds"), ratio.alias("ratio")).where(F.col("ratio") >= EVIDENCE)
    best = sorted((row["slot"], row["odds"]) for row in best.orderBy(F.desc("ratio"), "slot").limit(KEPT).collect())
    return np.array([slot for slot, _ in best], np.int64), np.array([shift for _, shift in best])


def sampled_labels(labels: DataFrame) -> DataFrame:
    """``doc_id, toxic`` of about ``LABELLED`` documents of ``labels``, or of all if there are fewer.

    Repeated labels of a document are averaged.  The result is small enough to be sent to every task.
    """
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.avg("toxic").alias("toxic"))
    share = LABELLED / max(known.count(), LABELLED)
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)


def train_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Fit a model on ``labelled`` (slots, toxic from 0 to 1); rows without a label are left out.

    Documents that fill the same slots count once, with the mean of their labels, so
    a text copied a thousand times teaches no more than any other.  Without
    evidence in the labels every text gets their mean, without labels 0.5.
    """
    once = labelled.where("toxic is not null").groupBy(F.array_sort("slots").alias("slots"))
    rows = stored(once.agg(F.avg("toxic").alias("toxic")), "labelled-slots")
    count, toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0.0))).first()
    slots, shifts = _kept_slots(rows, float(count), toxic) if 0 < toxic < count else (np.zeros(0, np.int64), np.zeros(0))
    size, random = len(slots), np.random.default_rng(SEED)
    share = min(max(toxic / count, 1e-3), 1 - 1e-3) if count else 0.5
    model = ToxicityModel(slots, shifts, random.normal(0, 0.01, (size, FACTORS)), float(np.log(share / (1 - share))))
    if not size:
        return model
    # Texts that fill the same kept slots teach the same, so each such set is one row.
    kept = F.array_intersect("slots", F.lit(slots.tolist()).cast("array<int>"))
    sets = rows.groupBy(F.array_sort(kept).alias("slots")).agg(F.count("*").cast("double").alias("n"), F.sum("toxic").alias("toxic"))
    sets = stored(sets, "labelled-sets")

    def gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, bias = np.zeros((size, FACTORS + 1)), 0.0
        for batch in batches:
            place, texts = model.rows(batch["slots"])
            logits, sums = model.logits(place, texts, batch.num_rows)
            error = _probability(logits) * batch["n"].to_numpy() - batch["toxic"].to_numpy()
            bias += error.sum()
            each = error[texts]
            total[:, 0] += np.bincount(place, each, size)
            for k in range(FACTORS):
                total[:, k + 1] += np.bincount(place, each * (sums[texts, k] - model.vectors[place, k]), size)
        yield pieces(np.append(total.ravel(), bias), 1)

    values = np.column_stack([model.weights, model.vectors]).ravel()
    values = np.append(values, model.bias)
    decay = np.tile([DECAY] + [PAIR_DECAY] * FACTORS, size)
    mean, square = np.zeros(len(values)), np.zeros(len(values))
    for step in range(1, ROUNDS + 1):  # full passes with Adam's step sizes
        slope = summed(sets.mapInArrow(gradients, "piece int, numbers binary"), "float64", len(values), 1) / count
        slope[:-1] += decay * values[:-1]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values = values - STEP * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        table = values[:-1].reshape(size, FACTORS + 1)
        model.weights, model.vectors, model.bias = table[:, 0].copy(), table[:, 1:].copy(), float(values[-1])
    return model


def toxicity_score(slots: Column, model: ToxicityModel) -> Column:
    """The probability, 0 to 1, that a text with these ``word_slots`` is toxic."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        place, texts = model.rows(column)
        return pa.array(_probability(model.logits(place, texts, len(column))[0]))

    return score(slots)
