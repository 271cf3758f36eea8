"""De-duplicating corpus lines."""

import os

import pytest
from pyspark.sql import functions as F

from lexica.operators.weights import doc_word_count
from lexica.sources.corpus import STRETCH_BYTES, by_stretch, visible_lines
from lexica.sources.tables import read_table

from tests.helpers import corpus_tables


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_each_visible_line_once(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    lines = read_table(spark, data_dir, "corpus_lines")
    expected = lines.where("NOT (substring_index(path, '/', -1) RLIKE '^[_.]')").select("path", "offset").distinct().count()
    assert visible_lines(lines).count() == expected
    assert visible_lines(lines, "read_at").count() == expected


def test_every_copy_is_dropped(spark):
    files = {
        "/c/a/one.txt": "alpha beta\nbeta\n\ngamma",
        "/c/b/one.txt": "beta delta",
        "/c/a/two.txt": "x, y; z",
        "/c/a/_hidden": "secret words",
    }
    lines, _ = corpus_tables(spark, files, repeat=("/c/a/one.txt", "/c/a/_hidden"))
    assert visible_lines(lines).count() == 6
    counts = {(r["term"], r["doc_id"]): r["cnt"] for r in doc_word_count(visible_lines(lines)).collect()}
    assert counts[("beta", "one.txt")] == 3
    assert not any(doc == "_hidden" for _, doc in counts)


def test_tasks_hold_whole_stretches_of_a_file_and_grow_in_number(spark, monkeypatch):
    files = {f"/c/file-{i}.txt": "\n".join(f"line {n}" for n in range(40)) for i in range(20)}
    lines, _ = corpus_tables(spark, files, repeat=("/c/file-3.txt",))
    monkeypatch.setattr("lexica.sources.corpus.TASK_LINES", 20)
    placed = visible_lines(lines).withColumn("task", F.spark_partition_id())
    assert placed.count() == 800
    per_file = placed.groupBy("path").agg(F.count_distinct("task").alias("tasks"))
    assert {r["tasks"] for r in per_file.collect()} == {1}
    assert visible_lines(lines).rdd.getNumPartitions() == 840 // 20


def test_lines_of_a_stretch_of_a_file_come_together(spark):
    lines = spark.range(2000).repartition(8).selectExpr("'/corpus/f' || id % 5 as path", "id * 1000 as offset")
    stretch = F.floor(F.col("offset") / STRETCH_BYTES).alias("stretch")
    places = by_stretch(lines).withColumn("place", F.spark_partition_id()).groupBy("path", stretch).agg(F.count_distinct("place"))
    assert [row[2] for row in places.collect()] == [1] * 10
