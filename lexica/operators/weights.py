"""Counts, term frequencies, document frequencies and TF-IDF weights.

    cnt(t, d)   = occurrences of term t in document d
    tf(t, d)    = 1 + log10(cnt(t, d))
    df(t)       = number of documents holding t
    idf(t)      = log10(1 + (N div df(t)))      whole-number division
    tfidf(t, d) = tf(t, d) * idf(t)

All functions but ``stored_tfidf_weights`` are lazy DataFrame transformations.  Counting aggregates
partially before the shuffle, so only one row per (term, document) and map
task crosses the network.  df is taken from the count table with
``count("cnt")`` so that the count table is computed once and its exchange is
reused by both sides of the weight join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexica.functions.joins import join_small
from lexica.operators.tokenize import doc_terms
from lexica.session import written


def doc_word_count(corpus: DataFrame) -> DataFrame:
    """``term, doc_id, cnt``: occurrences of every term in every document."""
    return doc_terms(corpus).groupBy("term", "doc_id").agg(F.count("*").cast("bigint").alias("cnt"))


def log_tf(cnt: Column) -> Column:
    """1 + log10(cnt): the log-scaled term frequency of a count >= 1."""
    return F.lit(1.0) + F.log10(cnt.cast("double"))


def term_frequency(counts: DataFrame) -> DataFrame:
    """``term, doc_id, tf`` from a count table."""
    return counts.select("term", "doc_id", log_tf(F.col("cnt")).alias("tf"))


def document_frequency(postings: DataFrame, value: str = "cnt") -> DataFrame:
    """``term, df``: documents holding each term.

    ``postings`` has one row per (term, document); ``value`` names any of its
    never-null value columns.  Counting that column rather than ``*`` keeps the
    column set of both uses of the postings equal, so Spark reuses one exchange.
    """
    return postings.groupBy("term").agg(F.count(value).cast("bigint").alias("df"))


def smoothed_idf(df: Column, n_docs) -> Column:
    """log10(1 + floor(N / df)) with whole-number division."""
    n = (n_docs if isinstance(n_docs, Column) else F.lit(int(n_docs))).cast("bigint")
    d = df.cast("bigint")
    whole = ((n - n % d) / d).cast("bigint")  # exact: n - n % d is a multiple of d
    return F.log10(F.lit(1.0) + whole.cast("double"))


def inverse_document_frequency(dfs: DataFrame, n_docs) -> DataFrame:
    """``term, df, idf`` for a document-frequency table and corpus size N."""
    return dfs.select("term", "df", smoothed_idf(F.col("df"), n_docs).alias("idf"))


def tfidf_weights(tf: DataFrame, n_docs) -> DataFrame:
    """``term, doc_id, tf, df, idf, tfidf`` from a tf table and N.

    The per-term statistics are joined back on ``term``, and both sides share one
    shuffle of ``tf``.  Spark sends a small term table to every task; with a large one
    all postings of a term meet in one task.  For a large ``tf`` that is stored, use
    ``stored_tfidf_weights``.
    """
    return _weighted(tf, inverse_document_frequency(document_frequency(tf, "tf"), n_docs))


def stored_tfidf_weights(tf: DataFrame, n_docs) -> DataFrame:
    """``tfidf_weights`` of a stored tf table, without bringing a term's postings together.

    The term statistics are written before they are joined.  Up to a million terms are
    sent to every task, so the postings stay where they are.  With more, adaptive
    execution is free to split a common term's postings; it can't while both sides share a shuffle.
    """
    idf = written(inverse_document_frequency(document_frequency(tf, "tf"), n_docs), "term-weights")
    return _with_tfidf(join_small(tf, idf, "term"))


def _weighted(tf: DataFrame, idf: DataFrame) -> DataFrame:
    return _with_tfidf(tf.join(idf, "term"))


def _with_tfidf(joined: DataFrame) -> DataFrame:
    return joined.select(
        "term", "doc_id", "tf", "df", "idf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def term_statistics(counts: DataFrame, n_docs) -> DataFrame:
    """``term, df, cf, idf``: documents holding, total occurrences and idf."""
    stats = counts.groupBy("term").agg(
        F.count("cnt").cast("bigint").alias("df"), F.sum("cnt").cast("bigint").alias("cf")
    )
    return stats.select("term", "df", "cf", smoothed_idf(F.col("df"), n_docs).alias("idf"))


def term_postings(tf: DataFrame) -> DataFrame:
    """``term, postings``: each term's (doc_id, tf) pairs ordered by doc_id.

    This is a presentation of the tf table; a posting array holds one entry
    per document of the term, so frequent terms give long arrays.  Searches and
    weights never read it.
    """
    pairs = F.collect_list(F.struct("doc_id", "tf"))
    return tf.groupBy("term").agg(F.array_sort(pairs).alias("postings"))
