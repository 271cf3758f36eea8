"""Merkle paths against trees built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lexica.llm.manifest import folded, height, log_position, merkle_paths, node_log, proof_text, siblings


def hashed(text):
    return sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """All levels of a tree, from the leaves to the root."""
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([hashed("".join(below[i : i + 3])) for i in range(0, len(below), 3)])
    return levels


def plain_proof(levels, index):
    found = []
    for level in levels[:-1]:
        run = index - index % 3
        found += [node for i, node in enumerate(level[run : run + 3], run) if i != index]
        index //= 3
    return "".join(found)


@pytest.mark.parametrize("count", [1, 2, 3, 4, 9, 10, 26, 28])
def test_log_positions(count):
    leaves = [hashed(str(i)) for i in range(count)]
    levels = plain_tree(leaves)
    log = node_log(leaves, height(count))
    assert len(log) == 64 * sum(map(len, levels))
    for level, nodes in enumerate(levels):
        for index, node in enumerate(nodes):
            place = 64 * log_position(level, index, count, height(count))
            assert log[place : place + 64] == node
    path = siblings(log, count - 1, count, height(count))
    assert "".join(step["before"] + step["after"] for step in path) == plain_proof(levels, count - 1)


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_paths_lead_to_the_root(spark, out_dir, levels):
    sizes = {None: 5, "": 1, "a": 31, "b": 9, "z": 2, "é": 28}
    rows = [(i, source, hashed(f"{source}{i}")) for source, size in sizes.items() for i in range(size)]
    rows += [(3, "z", hashed("twice"))] * 2
    found = merkle_paths(spark.createDataFrame(rows, "doc_id long, source string, hash string"), ["doc_id"], f"{out_dir}/log", levels)
    found = found.select("*", folded(F.col("hash"), F.col("path")).alias("folded"), proof_text(F.col("path")).alias("proof")).collect()
    assert len(found) == len(rows)

    trees = {source: sorted(row for row in rows if row[1] == source) for source in sizes}
    trees = {source: plain_tree([row[2] for row in leaves]) for source, leaves in trees.items()}
    top = plain_tree([levels[-1][0] for levels in trees.values()])
    for row in found:
        levels = trees[row["source"]]
        assert row["roots"] == [levels[-1][0], top[-1][0]]
        assert row["folded"] == top[-1][0]
        upper = plain_proof(top, list(sizes).index(row["source"]))
        assert row["proof"] in {plain_proof(levels, i) + upper for i, leaf in enumerate(levels[0]) if leaf == row["hash"]}


def test_no_rows(spark, out_dir):
    rows = spark.createDataFrame([], "doc_id long, source string, hash string")
    assert merkle_paths(rows, ["doc_id"], f"{out_dir}/log").collect() == []
