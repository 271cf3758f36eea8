"""Nearest documents against a direct NumPy computation over all pairs."""

import numpy as np
import pytest


def brute_neighbours(docs, k=5):
    """{doc: [(neighbor, cosine), ...]} by checking every ordered pair."""
    names = sorted(docs)
    terms = sorted({t for v in docs.values() for t in v})
    index = {t: i for i, t in enumerate(terms)}
    x = np.zeros((len(names), len(terms)))
    for r, name in enumerate(names):
        for t, w in docs[name].items():
            x[r, index[t]] = w
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    cos = x @ x.T
    out = {}
    for i, a in enumerate(names):
        pairs = [(-round(cos[i, j], 9), b, cos[i, j]) for j, b in enumerate(names) if j != i and cos[i, j] > 0]
        best = sorted(pairs)[:k]
        if best:
            out[a] = [(b, c) for _, b, c in best]
    return out


def weights_frame(spark, docs):
    rows = [(d, t, w) for d, v in docs.items() for t, w in v.items()]
    return spark.createDataFrame(rows, "doc_id string, term string, tfidf double")


def topical_docs(n_docs=60, seed=11):
    rng = np.random.default_rng(seed)
    vocab = [f"w{i}" for i in range(80)]
    docs = {}
    for d in range(n_docs):
        topic = d % 5
        pool = vocab[topic * 12:(topic + 1) * 12 + 8] + vocab[70:]
        words = rng.choice(pool, size=int(rng.integers(3, 12)), replace=False)
        docs[f"d{d:03d}"] = {str(w): float(rng.integers(1, 6)) for w in words}
    return docs


def as_lists(df):
    got = {}
    for r in df.orderBy("doc_id", "rank").collect():
        got.setdefault(r["doc_id"], []).append((r["neighbor"], r["cosine"]))
    return got


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_corpus_approx_recall(spark, data_root, scale):
    import os

    from lexica.plans import analysis

    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    exact = {(r["doc_id"], r["neighbor"]): r["cosine"] for r in analysis.similar_documents(spark, data_dir).collect()}
    approx = analysis.approx_similar_documents(spark, data_dir).collect()
    found = {(r["doc_id"], r["neighbor"]) for r in approx}
    assert len(found & set(exact)) >= 0.9 * len(exact)
    for r in approx:
        pair = (r["doc_id"], r["neighbor"])
        if pair in exact:
            assert r["cosine"] == pytest.approx(exact[pair], abs=1e-9)


def test_corpus_similarity_laws(spark, data_root):
    import os

    from lexica.plans import analysis

    rows = analysis.similar_documents(spark, os.path.join(data_root, "sf0.001")).collect()
    ranks = {}
    cos = {}
    for r in rows:
        ranks.setdefault(r["doc_id"], []).append(r["rank"])
        cos[(r["doc_id"], r["neighbor"])] = r["cosine"]
        assert r["doc_id"] != r["neighbor"] and 0 < r["cosine"] <= 1 + 1e-12
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 5 for v in ranks.values())
    for (a, b), c in cos.items():
        if (b, a) in cos:
            assert cos[(b, a)] == pytest.approx(c, abs=1e-12)
