"""Keyword search over a TF-IDF index.

A query is a set of terms: each term is lower-cased, repeats count once, and
terms are never split or trimmed, so a two-word element matches nothing.  A
document's score is the sum of its weights for the query terms it holds;
documents holding none are absent.  Results are ranked by the score rounded
to six decimals, descending, with ties broken by ``doc_id`` descending.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexica.functions.text import lower_term
from lexica.operators import best_hits
from lexica.operators.full_rankings import rank_matches
from lexica.operators.ranking import global_positions, grouped_positions, top_k_per_group

SCORE_DECIMALS = 6


def query_literals(terms: Sequence[str]) -> list[Column]:
    """The query set as lower-cased literal columns.

    ``lower`` of a literal is folded to a constant by the optimizer, so a
    filter ``term IN (...)`` built from these reaches the Parquet scan.
    """
    return [lower_term(F.lit(t)) for t in dict.fromkeys(terms)]


def match_terms(index: DataFrame, terms: Sequence[str], value: str = "tfidf") -> DataFrame:
    """Index rows whose ``term`` is in the query set: ``term, doc_id, <value>``."""
    if not terms:
        return index.select("term", "doc_id", value).limit(0)
    return index.where(F.col("term").isin(*query_literals(terms))).select("term", "doc_id", value)


def score_matches(matches: DataFrame, value: str = "tfidf", keys: Sequence[str] = ()) -> DataFrame:
    """``*keys, doc_id, score``: the sum of matched weights per document.

    Null weights add nothing; a document whose matched weights are all null
    scores 0.0.
    """
    summed = F.coalesce(F.sum(value), F.lit(0.0)).alias("score")
    return matches.groupBy(*keys, "doc_id").agg(summed)


def search(index: DataFrame, terms: Sequence[str]) -> DataFrame:
    """``doc_id, score`` for one query over an index with ``term, doc_id, tfidf``."""
    return score_matches(match_terms(index, terms))


def result_order(score: str = "score") -> list[Column]:
    """Rank order: score rounded to six decimals descending, then doc_id descending."""
    return [F.round(F.col(score), SCORE_DECIMALS).desc(), F.col("doc_id").desc()]


def rank(scores: DataFrame) -> DataFrame:
    """``doc_id, score, position`` with every row kept, ties included."""
    ranked = global_positions(scores.select("doc_id", "score"), result_order())
    return ranked.select("doc_id", "score", "position")


def query_set_column(terms: str = "terms") -> Column:
    """A request's terms as its sorted, de-duplicated, lower-cased query set."""
    kept = F.filter(F.coalesce(F.col(terms), F.array().cast("array<string>")), lambda t: t.isNotNull())
    return F.array_sort(F.array_distinct(F.transform(kept, lower_term)))


def request_term_sets(requests: DataFrame) -> DataFrame:
    """``query_id, query_terms``: each request's sorted, de-duplicated, lower-cased set."""
    return requests.select("query_id", query_set_column().alias("query_terms"))


def number_query_sets(term_sets: DataFrame, index_key: str | None = None) -> DataFrame:
    """``query_terms, [index_key], set_id``: every distinct query set once, numbered.

    Equal query sets (against the same index) share one ``set_id``, so a
    request repeated by thousands of users is searched once.  The numbering
    is exact (no hashing) and the table is fixed in the checkpoint folder, so
    the ids stay the same in every later use.
    """
    keys = ["query_terms"] + ([index_key] if index_key else [])
    order = [F.col(k).asc() for k in keys]
    distinct_sets = term_sets.select(*keys).distinct()
    return global_positions(distinct_sets, order, "set_id")


MAX_LITERAL_TERMS = 1_000  # query terms a scan filter may list; beyond that the join is cheaper


def restrict_to_query_terms(index: DataFrame, numbered: DataFrame, max_terms: int = MAX_LITERAL_TERMS) -> DataFrame:
    """``index`` filtered to the terms of the numbered query sets, when they are few.

    With at most ``max_terms`` distinct terms the filter is a literal list
    that reaches the Parquet scan, so an index stored sorted by term is read
    only in the row groups holding those terms (a batch of new requests
    touches a sliver of the index).  With more terms the index is left whole
    and the join does the matching.
    """
    terms = numbered.select(F.explode("query_terms").alias("term")).distinct().limit(max_terms + 1).collect()
    if len(terms) > max_terms:
        return index
    return index.where(F.col("term").isin([r["term"] for r in terms]))


def batch_scores(index: DataFrame, numbered: DataFrame, value: str = "tfidf",
                 index_key: str | None = None) -> DataFrame:
    """``set_id, doc_id, score`` for every numbered query set.

    The sets are exploded into (set, term) rows and joined to the index on the
    term (and on ``index_key`` when the index holds several stored indexes).
    """
    set_terms = numbered.select("set_id", *([index_key] if index_key else []),
                                F.explode("query_terms").alias("term"))
    join_keys = ["term"] + ([index_key] if index_key else [])
    matches = set_terms.join(index.select(*join_keys, "doc_id", value), join_keys)
    return score_matches(matches, value, ["set_id"])


def best_scores(index: DataFrame, numbered: DataFrame, k: int, value: str = "tfidf") -> DataFrame:
    """The rows of ``batch_scores`` that can be among each set's ``k`` best; ``index`` should be stored.

    The other matches, of which common terms have very many, are never written or exchanged.
    """
    return best_hits.best_scores(index, numbered, k, SCORE_DECIMALS, value)


def rank_batch(scores: DataFrame, term_sets: DataFrame, numbered: DataFrame,
               index_key: str | None = None) -> DataFrame:
    """Rank each query set's documents and hand the ranking to every request.

    Returns ``query_id, doc_id, score, position``.
    """
    keys = ["query_terms"] + ([index_key] if index_key else [])
    ranked = grouped_positions(scores, ["set_id"], result_order())
    requests = term_sets.select("query_id", *keys).join(numbered, keys).select("query_id", "set_id")
    return requests.join(ranked, "set_id").select("query_id", "doc_id", "score", "position")


def rank_requests(index: DataFrame, term_sets: DataFrame, numbered: DataFrame, value: str = "tfidf") -> DataFrame:
    """``query_id, doc_id, score, position``: all matching documents of every request, ranked.

    The same rows as ``rank_batch`` of ``batch_scores``, but matches are never exchanged or
    stored, however many there are.
    """
    conditions = numbered.select("set_id", F.explode("query_terms").alias("term"), F.lit(True).alias("wanted"))
    requests = term_sets.select("query_id", "query_terms").join(numbered, "query_terms")
    return rank_matches(index, conditions, requests, SCORE_DECIMALS, value)


def top_k_batch(scores: DataFrame, term_sets: DataFrame, numbered: DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of every request: ``query_id, position, doc_id, score``."""
    best = top_k_per_group(scores, ["set_id"], result_order(), k, "position")
    requests = term_sets.select("query_id", "query_terms").join(numbered, "query_terms").select("query_id", "set_id")
    joined = requests.join(best, "set_id")
    return joined.select("query_id", F.col("position").cast("bigint").alias("position"), "doc_id", "score")
