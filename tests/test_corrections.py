"""Suggestions for misspelt terms against a comparison with the whole vocabulary."""

import os
import random

import pytest
from lexica.plans import corpus, requests


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def plain_suggestions(misspelt, known):
    found = set()
    for term in misspelt:
        near = [w for w in known if abs(len(w) - len(term)) <= 2]
        fits = [(distance(term, w), -known[w], w.encode(), w) for w in near]
        fits = [fit for fit in fits if 1 <= fit[0] <= min(2, len(term) // 3)]
        if fits:
            best = min(fits)
            found.add((term, best[3], best[0], known[best[3]]))
    return found


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_terms(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    known = {row["term"]: row["df"] for row in corpus.document_frequency(spark, folder).collect()}
    asked = {row["term"]: row["n_requests"] for row in requests.unknown_query_terms(spark, folder).collect()}
    found = requests.correct_query_terms(spark, folder)
    assert found.columns == ["term", "suggestion", "distance", "df", "n_requests"]
    assert {tuple(row) for row in found.collect()} == {(*row, asked[row[0]]) for row in plain_suggestions(asked, known)}
