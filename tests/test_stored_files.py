"""Reading stored text folders back: exact line numbers and exact round trips."""

import os

from lexica.sources.sinks import write_scores, write_term_table
from lexica.sources.stored import read_scores, read_stored_files, read_term_table


def test_line_numbers_survive_split_files(spark, out_dir):
    folder = os.path.join(out_dir, "run", "tf")
    os.makedirs(folder)
    # made-up stored lines; the big file is read by many tasks
    big = [f"t{i % 97}#####doc{i % 13}\t{1 + (i % 5) * 0.25}" for i in range(20_000)]
    small = ["", "x#####y\t2.0", "no delimiter here"]
    for name, lines in (("part-r-00000", big), ("part-r-00001", small)):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as handle:
            handle.write("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        got = read_stored_files(spark, folder)
        assert got.rdd.getNumPartitions() > 10
        rows = {(r["path"].rsplit("/", 1)[1], r["line_no"]): r["line"] for r in got.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {("part-r-00000", i + 1): line for i, line in enumerate(big)}
    want.update({("part-r-00001", i + 1): line for i, line in enumerate(small)})
    assert rows == want


def test_term_table_round_trip(spark, out_dir):
    rows = [("a b", "d1", 1.0), ("z#", "d#2", 2.5), ("été", "d3", 1e-4), ("#####", "d4", 3.0)]
    df = spark.createDataFrame(rows, "term string, doc_id string, tf double").repartition(3)
    target = os.path.join(out_dir, "run2", "tf")
    write_term_table(df, target, "tf")
    back = read_term_table(read_stored_files(spark, target))
    assert sorted((r["term"], r["doc_id"], r["value"]) for r in back.collect()) == sorted(rows)


def test_scores_round_trip(spark, out_dir):
    rows = [("d1", 0.5), ("d2", 2.4769516218371557), ("d3", 1.0e-4)]
    scores = spark.createDataFrame(rows, "doc_id string, score double")
    target = os.path.join(out_dir, "results", "q1")
    write_scores(scores, target)
    back = read_scores(read_stored_files(spark, target), target)
    assert sorted((r["doc_id"], r["score"]) for r in back.collect()) == sorted(rows)
    per_file = {}
    for r in back.collect():
        per_file.setdefault(r["path"], []).append(r["line_no"])
    assert all(sorted(n) == list(range(1, len(n) + 1)) for n in per_file.values())


def test_glob_over_run_folders(spark, out_dir):
    for run in ("run-a", "run-b"):
        folder = os.path.join(out_dir, "store", run, "tfidf")
        os.makedirs(folder)
        for part in range(2):
            with open(os.path.join(folder, f"part-r-0000{part}"), "w", encoding="utf-8") as handle:
                handle.write("\n".join(f"t{i}#####{run}-{part}\t{i}.5" for i in range(3)) + "\n")
    rows = read_stored_files(spark, os.path.join(out_dir, "store", "run-*", "tfidf")).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["path"], []).append((r["line_no"], r["line"]))
    assert len(by_file) == 4
    for path, lines in by_file.items():
        run, part = path.split("/")[-3], path[-1]
        assert sorted(lines) == [(i + 1, f"t{i}#####{run}-{part}\t{i}.5") for i in range(3)]
    parsed = read_term_table(read_stored_files(spark, os.path.join(out_dir, "store", "run-*", "tfidf")),
                             os.path.join(out_dir, "store", "run-b", "tfidf"))
    assert sorted(r["doc_id"] for r in parsed.collect()) == sorted(["run-b-0"] * 3 + ["run-b-1"] * 3)
