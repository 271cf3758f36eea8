"""Text sinks: line formats, order within files, refusing existing folders."""

import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lexica.operators import search as S
from lexica.sources.sinks import write_ranked, write_scores, write_term_table


def part_lines(path):
    out = []
    for name in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(name, encoding="utf-8") as handle:
            out.append(handle.read().splitlines())
    return out


def test_term_table_lines_sorted_within_files(spark, out_dir):
    rows = [("b", "d1", 1.0), ("a", "d2", 1.3010299956639813), ("a", "d1", 1e-4), ("#", "x", 2.0)]
    df = spark.createDataFrame(rows, "term string, doc_id string, tf double").repartition(2)
    target = os.path.join(out_dir, "tf")
    write_term_table(df, target, "tf")
    files = part_lines(target)
    everything = sorted(line for lines in files for line in lines)
    assert everything == sorted(["b#####d1\t1.0", "a#####d2\t1.3010299956639813", "a#####d1\t1.0E-4", "######x\t2.0"])
    for lines in files:
        keys = [line.split("\t")[0].encode() for line in lines]
        assert keys == sorted(keys)
    with pytest.raises(AnalysisException):
        write_term_table(df, target, "tf")


def test_scores_and_ranking_files(spark, out_dir):
    scores = spark.createDataFrame([("b", 1.0), ("a", 2.0), ("c", 1.0)], "doc_id string, score double")
    write_scores(scores, os.path.join(out_dir, "scores"))
    assert [line for lines in part_lines(os.path.join(out_dir, "scores")) for line in lines] == [
        "a\t2.0", "b\t1.0", "c\t1.0"
    ]
    write_ranked(S.rank(scores), os.path.join(out_dir, "ranked"))
    files = [lines for lines in part_lines(os.path.join(out_dir, "ranked")) if lines]
    assert files == [["a\t2.0", "c\t1.0", "b\t1.0"]]
