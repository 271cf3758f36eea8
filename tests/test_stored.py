"""Parsing stored term-table and score lines."""

import pytest
from pyspark.sql import functions as F

from lexica.sources import stored as S
from tests.helpers import stored_lines

TERM_LINES = [
    "a#####d\t1.0",
    "######fields.c\t1.0",
    "##########d\t1.0",
    "\t[#####d\t2.0",
    "",
    "junk",
    "a#####d\tx",
    "Upper#####d\t 2.5 ",
    "n#####d\tNaN",
    "i#####d\t-Infinity",
    "e#####d\t9.5E-4",
    "t#####a\tb\t1.0",
    "s p#####d\t1,5",
]


@pytest.fixture(scope="module")
def parsed(spark):
    lines = stored_lines(spark, "/store/r1/tfidf", TERM_LINES)
    rows = S.read_term_table(lines).collect()
    return {r["line_no"]: r for r in rows}


def test_term_and_document_split_at_last_delimiter(parsed):
    assert (parsed[1]["term"], parsed[1]["doc_id"], parsed[1]["value"]) == ("a", "d", 1.0)
    assert (parsed[2]["term"], parsed[2]["doc_id"]) == ("#", "fields.c")
    assert (parsed[3]["term"], parsed[3]["doc_id"]) == ("#####", "d")
    assert (parsed[4]["term"], parsed[4]["doc_id"], parsed[4]["value"]) == ("\t[", "d", 2.0)


def test_misshapen_lines_are_skipped(parsed):
    assert 5 not in parsed and 6 not in parsed
    assert 12 not in parsed  # a TAB after the last ##### in the key


def test_values(parsed):
    assert parsed[7]["value"] is None and parsed[7]["raw"] == "x"
    assert parsed[8]["term"] == "upper" and parsed[8]["value"] == 2.5
    assert parsed[9]["value"] != parsed[9]["value"]  # NaN
    assert parsed[10]["value"] == float("-inf")
    assert parsed[11]["value"] == pytest.approx(9.5e-4)
    assert parsed[13]["value"] is None and parsed[13]["term"] == "s p"


def test_line_rebuilds_from_fields(parsed):
    for no, row in parsed.items():
        assert (row["term"] + "#####" + row["doc_id"] + "\t" + row["raw"]).lower() == TERM_LINES[no - 1].lower()


def test_status(spark):
    lines = stored_lines(spark, "/store/r1/tfidf", TERM_LINES)
    status = {r["line_no"]: r["status"] for r in S.line_status(lines).collect()}
    assert status[1] == "ok" and status[5] == "empty" and status[6] == "malformed"
    assert status[7] == "bad_value" and status[9] == "ok" and status[12] == "malformed"


def test_read_scores_fails_on_malformed(spark):
    good = stored_lines(spark, "/results/r1", ["b\t1.5", "a\t9.5E-4", "", "c\t2.0 "])
    rows = S.read_scores(good, "/results/r1").collect()
    assert sorted((r["doc_id"], r["score"]) for r in rows) == [("a", 9.5e-4), ("b", 1.5), ("c", 2.0)]
    for bad_line in ["d\tx", "d\t", "d", "d\t1,5", "d\tNaN"]:
        bad = stored_lines(spark, "/results/r2", ["a\t1.0", bad_line])
        with pytest.raises(S.MalformedScoresError):
            S.read_scores(bad, "/results/r2")


def test_folder_filter_is_exact(spark):
    lines = stored_lines(spark, "/store/r1/tfidf", ["a#####d\t1.0"]).unionByName(
        stored_lines(spark, "/store/r1/tfidf/sub", ["b#####d\t1.0"])
    )
    rows = S.read_term_table(lines, "/store/r1/tfidf").collect()
    assert [r["term"] for r in rows] == ["a"]


def test_rank_all_score_runs_writes_one_ordered_file_per_folder(spark, data_root, out_dir):
    import glob
    import os

    from lexica.plans import stored

    target = os.path.join(out_dir, "ranked")
    ranked = stored.rank_all_score_runs(spark, os.path.join(data_root, "sf0.001"), out=target)
    text = F.concat(F.col("doc_id"), F.lit("\t"), F.col("score").cast("string")).alias("text")
    want = {}
    for r in ranked.select("folder", "position", text).orderBy("folder", "position").collect():
        want.setdefault(r["folder"], []).append(r["text"])
    folders = sorted(glob.glob(os.path.join(target, "folder=*")))
    assert len(folders) == len(want)
    got = {}
    for folder in folders:
        parts = glob.glob(os.path.join(folder, "part-*"))
        assert len(parts) == 1
        with open(parts[0], encoding="utf-8") as handle:
            got[len(got)] = handle.read().splitlines()
    assert sorted(got.values()) == sorted(want.values())


def test_runs_become_one_index(spark, out_dir):
    import math

    from lexica.plans import stored

    lines = [
        ("/a/wordcount/part-0", 1, "x#####d1\t3"), ("/a/wordcount/part-0", 2, "y#####d1\t1.5"),
        ("/b/tf/part-0", 1, "x#####d1\t2.0"), ("/b/tf/part-0", 1, "x#####d1\t2.0"), ("/b/tf/part-0", 2, "X#####d2\t1.0"),
        ("/b/tf/part-0", 3, "z#####d3\tNaN"), ("/b/tf/part-0", 4, "z#####d3\t0.5"), ("/c/tfidf/part-0", 1, "x#####d9\t1"),
    ]
    spark.createDataFrame(lines, "path string, line_no bigint, line string").write.parquet(f"{out_dir}/index_lines.parquet")
    index = stored.index_stored_runs(spark, out_dir, f"{out_dir}/store", f"{out_dir}/rejected")
    found = {(r["term"], r["doc_id"]): (r["cnt"], r["df"], round(r["tfidf"], 9)) for r in index.collect()}
    idf = math.log10(2)
    assert found == {("x", "d1"): (13, 2, round((1 + math.log10(13)) * idf, 9)), ("x", "d2"): (1, 2, round(idf, 9))}
    assert spark.read.parquet(f"{out_dir}/rejected").count() == 3
