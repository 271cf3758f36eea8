"""Sketch-based estimates against exact values, within their stated error bounds."""

import os

import pytest

from lexica.plans import analysis, corpus


@pytest.fixture(params=["sf0.001", "odd", "sf0.01"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_distinct_terms_within_two_percent(spark, data_dir):
    exact = analysis.corpus_summary(spark, data_dir).first()["n_terms"]
    estimate = analysis.approx_distinct_terms(spark, data_dir).first()["n_terms"]
    assert abs(estimate - exact) <= 0.02 * exact


def test_top_document_frequency_bounds(spark, data_dir):
    exact = {r["term"]: r["df"] for r in corpus.document_frequency(spark, data_dir).collect()}
    n_docs = analysis.document_statistics(spark, data_dir).where("n_terms > 0").count()
    rows = analysis.approx_top_document_frequency(spark, data_dir).collect()
    assert len(rows) <= 100
    reported = {r["term"]: r["df_estimate"] for r in rows}
    for term, estimate in reported.items():
        assert abs(estimate - exact[term]) <= 0.005 * n_docs
    ordered = sorted(exact.values(), reverse=True)
    hundredth = ordered[min(100, len(ordered)) - 1]
    for term, df in exact.items():
        if df > hundredth + 0.01 * n_docs:
            assert term in reported, term
    for term in reported:
        assert exact[term] >= hundredth - 0.01 * n_docs


def test_length_quantiles_within_one_percent_of_rank(spark, data_dir):
    lengths = sorted(r["n_tokens"] for r in analysis.document_statistics(spark, data_dir).collect())
    n = len(lengths)
    row = analysis.approx_document_length_quantiles(spark, data_dir).first()
    # One percent of the ranks; with fewer than 100 documents that window is
    # narrower than one rank, so one rank is allowed there.
    slack = max(0.01 * n, 1.0)
    for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
        value = row[name]
        assert value in lengths
        low = lengths.index(value) + 1
        high = n - lengths[::-1].index(value)
        # some 1-based rank among the equal values lies within the window
        assert low <= q * n + slack and high >= q * n - slack, name
