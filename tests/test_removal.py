"""Removing an owner's files equals an index that never held them."""

import os

import pytest

from lexica.operators import weights
from lexica.plans import removal
from tests.helpers import corpus_tables

COLUMNS = ["term", "doc_id", "tf", "tfidf"]


def test_files_are_counted_without_exchanging_their_terms(spark, out_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(removal, "_write_store", lambda files, counts, store: plans.append(counts))
    lines, files = corpus_tables(spark, {"/c/one.txt": "a b a\nb", "/c/two.txt": "a"})
    removal.build_file_store(files, lines, f"{out_dir}/store")
    assert plans[0]._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1  # of the lines
    assert sorted((r["path"], r["term"], r["cnt"]) for r in plans[0].collect()) == [
        ("/c/one.txt", "a", 2), ("/c/one.txt", "b", 2), ("/c/two.txt", "a", 1)]
