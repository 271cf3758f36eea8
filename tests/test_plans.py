"""Plan shape: filters reach the scan, no Python in the hot path."""

from pyspark.sql import functions as F
from lexica.sources.tables import read_table


def test_corpus_scan_reads_only_needed_columns(spark, data_root):
    lines = read_table(spark, f"{data_root}/sf0.001", "corpus_lines")
    plan = lines.select("path").distinct()._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<path:string>" in plan


def test_no_python_udfs_in_search_plan(spark, data_root):
    from lexica.plans import corpus

    df = corpus.search_corpus_scores(spark, f"{data_root}/sf0.001", ["rourtkin", "sor"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
