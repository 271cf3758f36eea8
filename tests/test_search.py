"""Searching and ranking, including known scores for a small eight-document corpus."""


import pytest
from pyspark.sql import functions as F

from lexica.operators import search as S
from lexica.operators import weights as W
from lexica.sources import corpus as C
from tests.helpers import corpus_tables

FILES = {"/c/a.txt": "Red fox, red hen", "/c/b.txt": "red dog", "/c/c.txt": None}


@pytest.fixture(scope="module")
def index(spark):
    lines, files = corpus_tables(spark, FILES)
    tf = W.term_frequency(W.doc_word_count(C.read_corpus(lines)))
    return W.tfidf_weights(tf, C.corpus_size_value(files, lines))


def ranked(index, terms):
    rows = S.rank(S.search(index, terms)).orderBy("position").collect()
    return [(r["doc_id"], round(r["score"], 6), r["position"]) for r in rows]


def test_or_query(index):
    assert ranked(index, ["red", "dog"]) == [("b.txt", 0.90309, 1), ("a.txt", 0.391649, 2)]


def test_case_and_repeats_do_not_matter(index):
    assert ranked(index, ["RED", "dog", "red"]) == ranked(index, ["red", "dog"])


def test_unknown_terms_add_nothing(index):
    assert ranked(index, ["fox", "missing"]) == [("a.txt", 0.60206, 1)]


def test_ties_break_by_doc_id_descending(index):
    assert ranked(index, ["fox", "dog"]) == [("b.txt", 0.60206, 1), ("a.txt", 0.60206, 2)]


def test_phrases_match_nothing_and_comma_is_a_term(index):
    assert ranked(index, ["red dog"]) == []
    assert ranked(index, [","]) == [("a.txt", 0.60206, 1)]


def test_empty_query(index):
    assert ranked(index, []) == []


# Eight made-up documents whose word counts give two queries known scores
# (the idf division truncates: N=8, df=3 gives log10(3), df=2 gives log10(5)).
SAMPLE_COUNTS = {
    "cp.html": {"computer": 1, "science": 1, "data": 8, "analysis": 1},
    "lcet10.txt": {"computer": 74, "science": 21, "data": 108, "analysis": 22},
    "plrabn12.txt": {"computer": 1, "science": 1},
}
SAMPLE_NAMES = ["alice29.txt", "asyoulik.txt", "cp.html", "fields.c", "grammar.lsp", "lcet10.txt",
                "plrabn12.txt", "xargs.1"]


def test_sample_scores(spark):
    files = {}
    for name in SAMPLE_NAMES:
        words = ["filler"]
        for word, n in SAMPLE_COUNTS.get(name, {}).items():
            words += [word] * n
        files[f"/in/{name}"] = " ".join(words)
    lines, listing = corpus_tables(spark, files)
    tf = W.term_frequency(W.doc_word_count(C.read_corpus(lines)))
    index = W.tfidf_weights(tf, C.corpus_size_value(listing, lines))
    q1 = S.rank(S.search(index, ["computer", "science"])).orderBy("position").collect()
    assert [(r["doc_id"], r["score"]) for r in q1] == [
        ("lcet10.txt", pytest.approx(2.4769516218371557, abs=1e-12)),
        ("plrabn12.txt", pytest.approx(0.9542425094393249, abs=1e-12)),
        ("cp.html", pytest.approx(0.9542425094393249, abs=1e-12)),
    ]
    q2 = S.rank(S.search(index, ["data", "analysis"])).orderBy("position").collect()
    assert [(r["doc_id"], r["score"]) for r in q2] == [
        ("lcet10.txt", pytest.approx(3.757555406896782, abs=1e-12)),
        ("cp.html", pytest.approx(2.029172820795612, abs=1e-12)),
    ]


def test_scores_add_over_disjoint_queries(index):
    a = dict((d, s) for d, s, _ in ranked(index, ["red"]))
    b = dict((d, s) for d, s, _ in ranked(index, ["dog"]))
    both = dict((d, s) for d, s, _ in ranked(index, ["red", "dog"]))
    for doc, score in both.items():
        assert score == pytest.approx(a.get(doc, 0) + b.get(doc, 0), abs=1e-6)


def test_ranking_is_a_permutation(spark):
    rows = [(f"d{i:03d}", float(i % 7)) for i in range(300)]
    scores = spark.createDataFrame(rows, "doc_id string, score double").repartition(5)
    out = S.rank(scores).collect()
    assert sorted(r["position"] for r in out) == list(range(1, 301))
    ordered = sorted(out, key=lambda r: r["position"])
    keys = [(-round(r["score"], 6), r["doc_id"]) for r in ordered]
    assert keys == sorted(keys, key=lambda k: (k[0], [-ord(c) for c in k[1]]))


def test_positions_across_partitions(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from lexica.operators.ranking import global_positions, grouped_positions

    group = ["g1"] * 230 + ["g2"] * 50 + ["g3"] * 170
    rows = [(group[i], f"d{i:03d}", float(i % 7)) for i in range(450)]
    df = spark.createDataFrame(rows, "g string, doc_id string, score double").repartition(4)
    order = S.result_order()

    def numbered_by_one_task(window):
        ranked = df.withColumn("position", F.row_number().over(window.orderBy(*order)))
        return {(r["g"], r["doc_id"]): r["position"] for r in ranked.collect()}

    # keep the sort's partitions apart so groups straddle partition boundaries
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        split = {(r["g"], r["doc_id"]): r["position"] for r in grouped_positions(df, ["g"], order).collect()}
        whole = {(r["g"], r["doc_id"]): r["position"] for r in global_positions(df, order).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    assert split == numbered_by_one_task(Window.partitionBy("g"))
    assert whole == numbered_by_one_task(Window.partitionBy())
    assert global_positions(df.limit(0), order).collect() == grouped_positions(df.limit(0), ["g"], order).collect() == []


def test_batch_equals_single_searches(spark, index):
    from tests.helpers import requests_table

    requests = requests_table(spark, [(1, ["red", "dog"], None), (2, ["DOG", "red"], None), (3, ["fox"], None),
                                      (4, [], None), (5, None, None), (6, ["nothing"], None)])
    sets = S.request_term_sets(requests)
    numbered = S.number_query_sets(sets)
    batch = S.rank_batch(S.batch_scores(index, numbered), sets, numbered).collect()
    got = {}
    for r in batch:
        got.setdefault(r["query_id"], []).append((r["doc_id"], round(r["score"], 6), r["position"]))
    assert sorted(got[1], key=lambda x: x[2]) == ranked(index, ["red", "dog"])
    assert sorted(got[2], key=lambda x: x[2]) == ranked(index, ["red", "dog"])
    assert sorted(got[3], key=lambda x: x[2]) == ranked(index, ["fox"])
    assert 4 not in got and 5 not in got and 6 not in got
    top = S.top_k_batch(S.batch_scores(index, numbered), sets, numbered, 1).collect()
    assert sorted((r["query_id"], r["doc_id"]) for r in top) == [(1, "b.txt"), (2, "b.txt"), (3, "a.txt")]
