"""Incremental tf upserts and index updates equal a full rebuild."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from lexica.operators import weights as W
from lexica.plans import incremental as I
from lexica.sources import corpus as C
from lexica.sources.tables import CORPUS_LINES

T0 = dt.datetime(2026, 1, 5)


def lines_df(spark, rows):
    """rows: (path, offset, line, day)."""
    return spark.createDataFrame(
        [(p, o, l, T0 + dt.timedelta(days=day)) for p, o, l, day in rows], CORPUS_LINES
    )


ROWS = [
    ("/c/a.txt", 0, "red fox", 0),
    ("/c/a.txt", 8, "red hen", 0),
    ("/c/b.txt", 0, "blue dog", 0),
    ("/c/_h.txt", 0, "hidden red", 0),
    ("/c/c.txt", 0, "green frog", 1),
    ("/c/a.txt", 16, "red red fox", 2),
    ("/d/a.txt", 0, "yellow", 2),
    ("/c/a.txt", 0, "red fox", 3),  # a late copy of an applied line
    ("/c/b.txt", 0, "blue dog", 3),  # another late copy
]


def full_tf(spark, rows):
    return W.term_frequency(W.doc_word_count(C.read_corpus(lines_df(spark, rows))))


def as_set(df, *cols):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect()}


def test_upserts_equal_full_rebuild(spark, out_dir):
    store = os.path.join(out_dir, "tf")
    for day in range(4):
        I.upsert_tf(spark, store, lines_df(spark, [r for r in ROWS if r[3] == day]), {"day": day})
    got = as_set(I.current_tf(spark, store), "term", "doc_id", "tf")
    assert got == as_set(full_tf(spark, ROWS), "term", "doc_id", "tf")


def test_two_steps_equal_one_step(spark, out_dir):
    one, two = os.path.join(out_dir, "one"), os.path.join(out_dir, "two")
    I.upsert_tf(spark, one, lines_df(spark, ROWS))
    I.upsert_tf(spark, two, lines_df(spark, [r for r in ROWS if r[3] < 2]))
    I.upsert_tf(spark, two, lines_df(spark, [r for r in ROWS if r[3] >= 2]))
    assert as_set(I.current_tf(spark, one), "term", "doc_id", "tf") == as_set(
        I.current_tf(spark, two), "term", "doc_id", "tf"
    )


def test_only_documents_with_new_lines_are_written(spark, out_dir):
    store = os.path.join(out_dir, "tf")
    I.upsert_tf(spark, store, lines_df(spark, [r for r in ROWS if r[3] < 2]))
    I.upsert_tf(spark, store, lines_df(spark, [r for r in ROWS if r[3] == 3]))
    assert I.changed_documents(spark, store).count() == 0  # repeats change nothing
    I.upsert_tf(spark, store, lines_df(spark, [r for r in ROWS if r[3] == 2]))
    assert {r["doc_id"] for r in I.changed_documents(spark, store).collect()} == {"a.txt"}
    rewritten = spark.read.parquet(os.path.join(store, "tf", "v=2"))
    assert {r["doc_id"] for r in rewritten.collect()} == {"a.txt"}


def test_rerun_applies_each_line_once(spark, out_dir):
    store = os.path.join(out_dir, "tf")
    batch = lines_df(spark, ROWS)
    I.upsert_tf(spark, store, batch)
    I.upsert_tf(spark, store, batch)
    assert as_set(I.current_tf(spark, store), "term", "doc_id", "tf") == as_set(full_tf(spark, ROWS), "term", "doc_id", "tf")


def test_index_update_matches_rebuild_and_rewrites_few_buckets(spark, out_dir):
    store = os.path.join(out_dir, "store")
    early = [r for r in ROWS if r[3] < 2]
    I.upsert_tf(spark, store, lines_df(spark, early))
    I.update_index(spark, store, 4, buckets=8)
    I.upsert_tf(spark, store, lines_df(spark, [r for r in ROWS if r[3] >= 2]))
    index = I.update_index(spark, store, 4, buckets=8)
    expected = W.tfidf_weights(full_tf(spark, ROWS), 4)
    assert as_set(index, "term", "doc_id", "tfidf") == as_set(expected, "term", "doc_id", "tfidf")
    manifests = sorted(os.listdir(os.path.join(store, "index", "manifests")))
    last = json.load(open(os.path.join(store, "index", "manifests", manifests[-1])))
    assert len(last["rewritten"]) < 8
    # A changed N moves idf everywhere: all buckets are rewritten.
    index = I.update_index(spark, store, 5, buckets=8)
    assert as_set(index, "term", "doc_id", "tfidf") == as_set(W.tfidf_weights(full_tf(spark, ROWS), 5),
                                                              "term", "doc_id", "tfidf")


def test_stored_postings_stay_in_place_when_weighted(spark):
    from lexica.operators.weights import stored_tfidf_weights

    tf = spark.createDataFrame([("a", "one", 1.0), ("a", "two", 1.0), ("b", "two", 2.0)], "term string, doc_id string, tf double")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        weights = stored_tfidf_weights(tf, 2)
        assert "hashpartitioning" not in weights._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert {(r["term"], r["doc_id"], r["df"]) for r in weights.collect()} == {("a", "one", 2), ("a", "two", 2), ("b", "two", 1)}


def test_new_lines_are_read_once_for_their_keys_and_once_for_their_counts(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        read.add(1)
        return line

    rows = [("/corpus/a.txt", i, f"word{i}") for i in range(10)]
    lines = spark.createDataFrame(rows, "path string, offset bigint, line string").withColumn("line", counted("line"))
    assert I.upsert_tf(spark, str(tmp_path / "store"), lines).count() == 10
    assert read.value <= 20


def test_texts_of_new_lines_are_read_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(line):
        read.add(1)
        return line

    store = str(tmp_path / "store")
    for start, texts_read in ((0, 10), (5, 20)):  # five lines of the second delivery came before
        rows = [("/corpus/a.txt", i, f"word{i}") for i in range(start, start + 10)]
        lines = spark.createDataFrame(rows, "path string, offset bigint, line string").withColumn("line", counted("line"))
        assert I.upsert_tf(spark, store, lines).count() == start + 10
        assert read.value == texts_read


def test_added_counts_are_not_exchanged_again(spark):
    old = spark.createDataFrame([("a", "one", 2), ("b", "one", 1)], "term string, doc_id string, cnt bigint")
    lines = spark.createDataFrame([("one", "a c"), ("two", "a a")], "doc_id string, line string")
    counts = I.add_counts(old, W.doc_word_count(lines))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert as_set(counts, "term", "doc_id", "cnt") == {("a", "one", 3), ("b", "one", 1), ("c", "one", 1), ("a", "two", 2)}


def test_lines_without_offset_and_lines_that_share_one(spark, tmp_path):
    store = str(tmp_path / "store")
    rows = [
        ("/c/a.txt", None, "lost", 0),  # can't be told from other lines, so it counts in each delivery
        ("/c/a.txt", 0, "one", 0),
        ("/c/a.txt", 0, "two", 0),
        ("/c/a.txt", 0, "two", 0),
        ("/c/a.txt", 5, None, 0),
        ("/c/b.txt", 0, "", 0),
    ]
    for _ in range(2):
        got = I.upsert_tf(spark, store, lines_df(spark, rows))
    assert as_set(got, "term", "doc_id", "cnt") == {("lost", "a.txt", 2), ("one", "a.txt", 1), ("two", "a.txt", 1)}


def test_weights_are_computed_once_and_common_terms_spread_over_files(spark, tmp_path, monkeypatch):
    weighted, computed = W.stored_tfidf_weights, spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(weight):
        computed.add(1)
        return weight

    monkeypatch.setattr(W, "stored_tfidf_weights", lambda *given: weighted(*given).withColumn("tfidf", counted("tfidf")))
    rows = spark.range(20_000).repartition(8).selectExpr("'/c/' || uuid() || '.txt' AS path", "0L AS offset", "'the' AS line")
    store = str(tmp_path / "store")
    settings = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        I.upsert_tf(spark, store, rows.localCheckpoint())
        index = I.update_index(spark, store, 20_000)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert index.count() == computed.value == 20_000
    assert len(index.inputFiles()) > 2
