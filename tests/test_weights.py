"""Counts, tf, df, idf and TF-IDF on a corpus worked by hand."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lexica.operators import weights as W
from lexica.session import fixed
from lexica.sources import corpus as C
from tests.helpers import corpus_tables

# Three documents: a.txt and b.txt hold text, c.txt is empty but listed.
FILES = {
    "/c/x/a.txt": "Red fox, red hen",
    "/c/x/b.txt": "red dog",
    "/c/x/c.txt": None,
    "/c/x/_hidden": "red red red",
    "/c/x/.dot": "fox",
}


@pytest.fixture(scope="module")
def tables(spark):
    return corpus_tables(spark, FILES, repeat=("/c/x/b.txt",))


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_counts_skip_hidden_and_repeats(spark, tables):
    lines, _ = tables
    counts = by_key(W.doc_word_count(C.read_corpus(lines)).collect(), "term", "doc_id")
    assert counts[("red", "a.txt")]["cnt"] == 2
    assert counts[("red", "b.txt")]["cnt"] == 1
    assert counts[(",", "a.txt")]["cnt"] == 1
    assert all(doc in ("a.txt", "b.txt") for _, doc in counts)
    assert len(counts) == 6


def test_corpus_size_counts_empty_files(spark, tables):
    lines, files = tables
    assert C.corpus_size_value(files, lines) == 3


def test_worked_weights(spark, tables):
    lines, files = tables
    tf = W.term_frequency(W.doc_word_count(C.read_corpus(lines)))
    weights = by_key(W.tfidf_weights(tf, C.corpus_size_value(files, lines)).collect(), "term", "doc_id")
    red_a = weights[("red", "a.txt")]
    assert red_a["df"] == 2
    assert red_a["tf"] == pytest.approx(1 + math.log10(2))
    # N div df = 3 div 2 = 1: the division truncates.
    assert red_a["idf"] == pytest.approx(math.log10(2))
    assert red_a["tfidf"] == pytest.approx((1 + math.log10(2)) * math.log10(2))
    assert weights[("fox", "a.txt")]["idf"] == pytest.approx(math.log10(4))
    assert weights[("dog", "b.txt")]["tfidf"] == pytest.approx(0.602060, abs=1e-6)


def test_idf_laws(spark):
    df = spark.createDataFrame([(t, d) for t, d in [("a", 1), ("b", 2), ("c", 3), ("d", 8), ("e", 9)]], "term string, df long")
    rows = {r["term"]: r["idf"] for r in W.inverse_document_frequency(df, 8).collect()}
    assert rows["c"] == pytest.approx(math.log10(3))
    assert rows["d"] == pytest.approx(math.log10(2))
    assert rows["e"] == pytest.approx(0.0)
    assert rows["a"] >= rows["b"] >= rows["c"] >= rows["d"]


def test_term_statistics_and_postings(spark, tables):
    lines, files = tables
    counts = W.doc_word_count(C.read_corpus(lines))
    stats = by_key(W.term_statistics(counts, 3).collect(), "term")
    assert stats[("red",)]["df"] == 2 and stats[("red",)]["cf"] == 3
    postings = by_key(W.term_postings(W.term_frequency(counts)).collect(), "term")
    red = postings[("red",)]["postings"]
    assert [p["doc_id"] for p in red] == ["a.txt", "b.txt"]


def test_document_frequency_reuses_one_tokenizing_pass(spark, tables):
    lines, _ = tables
    tf = W.term_frequency(W.doc_word_count(C.read_corpus(lines)))
    weights = W.tfidf_weights(tf, 3)
    weights.collect()
    plan = weights._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("Generate ") == 1 or "ReusedExchange" in final
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_common_term_is_split_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256k"}
    before = {name: spark.conf.get(name, None) for name in settings}
    term = F.when(F.col("id") % 10 > 0, "the").otherwise(F.concat(F.lit("t"), F.col("id") % 5000))
    tf = fixed(spark.range(0, 300_000, 1, 16).select(term.alias("term"), F.col("id").cast("string").alias("doc_id"), F.lit(1.0).alias("tf")))
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tasks = W.stored_tfidf_weights(tf, 300_000).select("doc_id", "tfidf", F.spark_partition_id().alias("task")).collect()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert len(tasks) == 300_000
    assert max(Counter(row["task"] for row in tasks).values()) < 100_000


def test_counts_stay_in_place_when_weighted(spark):
    from lexica.plans.requests import weighted_counts

    counts = spark.createDataFrame([("a", "one", 1), ("a", "two", 10), ("b", "two", 1)], "term string, doc_id string, cnt bigint")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        weighted = weighted_counts(counts, 2)
        assert "hashpartitioning" not in weighted._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    got = {(r["term"], r["doc_id"]): (r["cnt"], r["df"], r["tfidf"]) for r in weighted.collect()}
    once, twice = math.log10(2), math.log10(3)
    assert got == {("a", "one"): (1, 2, pytest.approx(once)), ("a", "two"): (10, 2, pytest.approx(2 * once)), ("b", "two"): (1, 1, pytest.approx(twice))}
