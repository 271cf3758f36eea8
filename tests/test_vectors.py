"""Cosine k-means against a direct NumPy computation."""

import numpy as np
import pytest


def brute_kmeans(docs, k, rounds=20):
    names = sorted(docs)
    terms = sorted({t for v in docs.values() for t in v})
    index = {t: i for i, t in enumerate(terms)}
    x = np.zeros((len(names), len(terms)))
    for r, name in enumerate(names):
        for t, w in docs[name].items():
            x[r, index[t]] = w
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    k = min(k, len(names))
    centers = x[:k].copy()
    assign = None
    for _ in range(rounds):
        dots = x @ centers.T
        new = np.array([int(np.argmax(row)) if row.max() > 0 else 0 for row in dots])
        if assign is not None and (new == assign).all():
            break
        assign = new
        for c in range(k):
            members = x[assign == c]
            if len(members):
                s = members.sum(axis=0)
                centers[c] = s / np.linalg.norm(s)
    return dict(zip(names, assign.tolist()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corpus_clusters_match_numpy(spark, data_root, scale):
    import os

    from lexica.plans import analysis, corpus

    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    docs = {}
    for r in corpus.corpus_weights(spark, data_dir).select("doc_id", "term", "tfidf").collect():
        docs.setdefault(r["doc_id"], {})[r["term"]] = r["tfidf"]
    got = {r["doc_id"]: r["cluster"] for r in analysis.cluster_documents(spark, data_dir).collect()}
    assert got == brute_kmeans(docs, 8)
