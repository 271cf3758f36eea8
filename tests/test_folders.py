"""Folder totals against separate counts for every folder."""

import os
from collections import Counter, defaultdict

import pytest

from lexica.plans import corpus, folders
from lexica.sources.corpus import visible_paths
from tests.helpers import corpus_tables


def around(path):
    return {"", *(path[:i] for i, letter in enumerate(path) if letter == "/")}


def test_small_corpus(spark):
    texts = {"/a/b/x.txt": "Red fox\n\nred", "/a/y.txt": "red hen", "/a/b/_hidden": "no", "/top.txt": None, "plain.txt": "fox", "r/z.txt": None}
    lines, files = corpus_tables(spark, texts, repeat=("/a/y.txt",))
    found = {row[0]: tuple(row)[1:] for row in folders.summarize_folders(files, lines).collect()}
    assert found == {"": (5, 5, 6, 3), "/a": (2, 4, 5, 3), "/a/b": (1, 3, 3, 2), "r": (1, 0, 0, 0)}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_every_folder(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    files, lines, tokens, terms = Counter(), Counter(), Counter(), defaultdict(set)
    for row in visible_paths(corpus.corpus_files(spark, folder), corpus.corpus_lines(spark, folder)).collect():
        files.update(around(row["path"]))
    for row in corpus.read_corpus(spark, folder).select("path").collect():
        lines.update(around(row["path"]))
    for row in corpus.tokenize_corpus(spark, folder).groupBy("path", "term").count().collect():
        for name in around(row["path"]):
            tokens[name] += row["count"]
            terms[name].add(row["term"])
    found = folders.folder_statistics(spark, folder)
    assert found.columns == ["folder", "n_files", "n_lines", "n_tokens", "n_terms"]
    rows = {row["folder"]: row for row in found.collect()}
    assert rows.keys() == files.keys()
    for name, row in rows.items():
        assert (row["n_files"], row["n_lines"], row["n_tokens"]) == (files[name], lines[name], tokens[name])
        assert abs(row["n_terms"] - len(terms[name])) <= max(0.02 * len(terms[name]), 1)
