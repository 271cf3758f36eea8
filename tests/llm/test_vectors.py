"""Nearest vectors against a comparison with every vector."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexica.llm import vectors

NAN = float("nan")
ODD = [(900, None), (901, []), (902, [1.0, None]), (903, [NAN] * 8), (904, [float("inf")] * 8)]


def table(spark, count, seed=1):
    values = np.random.default_rng(seed).normal(size=(count, 8))
    rows = [(i, [float(x) for x in vector]) for i, vector in enumerate(values)]
    rows += [(1000 + i, rows[3][1]) for i in range(5)]  # ties
    return spark.createDataFrame([(*row, 1, 2.0) for row in [*rows, *ODD]], "vec_id bigint, v array<double>, row int, place double"), rows


def expected(rows, step, k, scale=None):
    ids, matrix = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    matrix = matrix if scale is None else np.floor(scale * matrix)
    found = []
    for i in np.flatnonzero(ids % step == 0):
        scores = (matrix * matrix[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:k]
        found += [(int(ids[i]), rank + 1, int(ids[j]), pytest.approx(scores[j])) for rank, j in enumerate(order)]
    return sorted(found, key=lambda x: x[:2])


@pytest.mark.parametrize("task_rows, scale", [(vectors.TASK_ROWS, 1024), (40, None)])
def test_exact_neighbours(spark, monkeypatch, task_rows, scale):
    monkeypatch.setattr(vectors, "TASK_ROWS", task_rows)  # the small one splits cells
    df, rows = table(spark, 300)
    found = vectors.exact_neighbours(df, "v", F.col("vec_id") % 20 == 0, 7, scale=scale, pivots=16)
    assert sorted(map(tuple, found.collect()), key=lambda x: x[:2]) == expected(rows, 20, 7, scale)


def test_approximate_neighbours_find_nine_tenths(spark):
    df, rows = table(spark, 800)
    found = vectors.approximate_neighbours(df, "v", F.col("vec_id") % 20 == 0, 10).collect()
    every = {(q, v) for q, _, v, _ in expected(rows, 20, 10)}
    assert len({(row["query_id"], row["vec_id"]) for row in found} & every) >= 0.9 * len(every)
    for row in found[:50]:
        matrix = dict(rows)
        assert row["score"] == pytest.approx(np.dot(matrix[row["query_id"]], matrix[row["vec_id"]]))


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (20, [3.0]), (5, [0.0, 0.0]), *ODD], "vec_id bigint, v array<double>")
    is_query = F.col("vec_id") % 20 == 0
    near = {(row["query_id"], row["vec_id"], row["score"]) for row in vectors.approximate_neighbours(few, "v", is_query, 5).collect()}
    assert near == {(0, 20, 3.0), (20, 0, 3.0)}  # the zero vector takes no part
    assert vectors.exact_neighbours(few, "v", is_query, 5).count() == 4
    for search in (vectors.approximate_neighbours, vectors.exact_neighbours):
        assert search(few.limit(0), "v", is_query, 5).count() == 0


def test_neighbouring_cells_follow_each_other_on_the_curve():
    grid = np.stack(np.meshgrid(*[range(8)] * 3), -1).reshape(-1, 3)
    path = grid[np.argsort(vectors.hilbert_keys(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
