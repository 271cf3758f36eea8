"""Language identification by nearest centroids of character n-grams.

A text becomes a vector of hashed n-gram counts, weighted by TF-IDF and scaled
to length 1.  Each language has several centroids, found by spherical k-means
among its training texts, because one language holds several kinds of text.  A
text gets the language of the centroid with the largest cosine.  Texts farther
from it than almost all of its training texts were are marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexica.llm.storage import pieces, stored, summed
from lexica.llm.words import chunks, mixed

FEATURES = 1 << 13  # hashed n-grams
ORDERS = (1, 2, 3, 4)  # bytes in an n-gram; one blank stands between words
TRAINING_TEXTS = 2000  # of each language, chosen by a hash of their doc_id
CENTROIDS = 4  # of each language
ROUNDS = 12
REJECTED = 0.005  # share of a centroid's training texts that lie beyond its radius
UNKNOWN = "und"
HAS_LETTER = r"\p{L}"


def ngram_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Each text's number of n-grams by hash, as ``FEATURES`` counts.

    Case doesn't count, nor what stands between words.
    """
    words = pc.replace_substring_regex(pc.utf8_lower(texts), r"\P{L}+", " ")
    for data, bounds in chunks(words):
        letters = data.astype(np.uint64)
        hashes, gram = [], np.zeros(len(data), np.uint64)
        for order in ORDERS:
            # ``gram`` holds the bytes of the n-gram that ends at each byte.
            previous = np.concatenate([np.zeros(order - 1, np.uint64), letters[: len(letters) - order + 1]])[: len(letters)]
            gram = gram | (previous << np.uint64(8 * (order - 1)))
            hashes.append((mixed(gram + np.uint64(order << 40)) >> np.uint64(40)).astype(np.int64) % FEATURES)
        for a, b in zip(bounds[:-1], bounds[1:]):
            # An n-gram that begins in the text before is left out.
            yield sum((np.bincount(x[a + order - 1 : b], minlength=FEATURES) for order, x in zip(ORDERS, hashes) if b - a >= order),
                      np.zeros(FEATURES, np.int64))


@dataclass
class LanguageModel:
    languages: list[str]  # of each centroid
    centroids: np.ndarray  # rows of length 1
    radii: np.ndarray  # smallest cosine that a text of the centroid should have
    idf: np.ndarray

    def vector(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts) * self.idf)


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zeros stay."""
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def cluster(vectors: np.ndarray, count: int) -> np.ndarray:
    """Centroids of unit vectors by spherical k-means, started far from each other."""
    chosen = [unit(vectors.sum(axis=0))]
    while len(chosen) < min(count, len(vectors)):
        chosen.append(vectors[np.argmin(np.max(vectors @ np.array(chosen).T, axis=1))])
    centroids = np.array(chosen)
    for _ in range(ROUNDS):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        used = np.unique(nearest)
        centroids = unit(np.array([vectors[nearest == i].sum(axis=0) for i in used]))
    return centroids


def train_languages(labelled: DataFrame, texts_per_language: int = TRAINING_TEXTS, centroids: int = CENTROIDS) -> LanguageModel:
    """Fit a model on ``labelled`` (doc_id, text, lang); rows without text, letters or lang are left out.

    About ``texts_per_language`` texts of each language are used, so each
    language's vectors fit one task and only centroids reach the driver.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(HAS_LETTER)).select("doc_id", "text", "lang")
    shares = usable.groupBy("lang").agg((F.lit(float(texts_per_language)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = stored(usable.join(F.broadcast(shares), "lang").where(draw < F.col("share")).select("lang", "text"), "training-texts")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(2 * FEATURES, np.int64)  # texts with each n-gram, and texts
        for batch in batches:
            for counts in ngram_counts(batch["text"]):
                totals[:FEATURES] += counts > 0
                totals[FEATURES] += 1
        yield pieces(totals, 2)

    totals = summed(sample.mapInArrow(frequencies, "piece int, numbers binary"), "int64", 2 * FEATURES, 2)
    idf = np.log((1 + totals[FEATURES]) / (1 + totals[:FEATURES])) + 0.05

    def fit(table: pa.Table) -> pa.Table:
        texts = table["text"].combine_chunks()
        vectors = unit(np.array([np.log1p(x) * idf for x in ngram_counts(texts)], np.float32))
        found = cluster(vectors, centroids)
        cosines = vectors @ found.T
        nearest = np.argmax(cosines, axis=1)
        radii = [float(np.quantile(cosines[nearest == i, i], REJECTED)) if (nearest == i).any() else 1.0 for i in range(len(found))]
        rows = pa.array([x.astype("<f4").tobytes() for x in found], pa.binary())
        return pa.table({"lang": [table["lang"][0].as_py()] * len(found), "centroid": rows, "radius": radii})

    rows = sorted(sample.groupBy("lang").applyInArrow(fit, "lang string, centroid binary, radius double").collect())
    vectors = [np.frombuffer(bytes(row["centroid"]), "<f4") for row in rows]
    return LanguageModel([row["lang"] for row in rows], np.array(vectors, np.float32).reshape(-1, FEATURES),
                         np.array([row["radius"] for row in rows]), idf.astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to ``docs``, from ``text`` alone.

    ``score`` is the cosine of the nearest centroid, 0 to 1.  ``rejected`` marks
    texts beyond that centroid's radius: probably another language or no prose.
    A null text or one without letters is ``und`` with score 0 and rejected, as is
    every text if the model has seen none.  Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double, rejected: boolean>")
    def nearest(texts: pa.Array) -> pa.Array:
        model = shared.value
        languages, scores, rejected = [], [], []
        for counts in ngram_counts(texts):
            cosines = model.centroids @ model.vector(counts)
            best = int(np.argmax(cosines))
            languages.append(model.languages[best])
            scores.append(float(np.clip(cosines[best], 0, 1)))
            rejected.append(bool(cosines[best] < model.radii[best]))
        return pa.StructArray.from_arrays(
            [pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
            ["lang_pred", "score", "rejected"],
        )

    columns = ("lang_pred", "score", "rejected")
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    if not model.languages:
        return docs.withColumns({name: nothing[name] for name in columns})
    found = F.when(F.coalesce(F.col("text").rlike(HAS_LETTER), F.lit(False)), nearest("text")).otherwise(nothing)
    return docs.withColumns({name: found[name] for name in columns})
