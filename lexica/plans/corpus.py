"""Indexing and searching the corpus tables (``corpus_lines``, ``corpus_files``).

These are the word count, tf and index commands and the search and rank
commands chained over the raw corpus.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexica.functions.joins import join_small
from lexica.operators import search as search_ops
from lexica.operators import weights as weight_ops
from lexica.operators.tokenize import doc_terms, tokenize
from lexica.session import fixed, scratch_path
from lexica.sources import corpus as corpus_src
from lexica.sources.sinks import write_term_table
from lexica.sources.tables import read_table


def corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_lines")


def corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_files")


def n_docs_of(spark: SparkSession, data_dir: str) -> int:
    """N: visible paths of the listing or the lines, empty files included."""
    return corpus_src.corpus_size_value(corpus_files(spark, data_dir), corpus_lines(spark, data_dir))


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, doc_id, cnt`` over the de-duplicated visible corpus lines."""
    return weight_ops.doc_word_count(corpus_src.read_corpus(corpus_lines(spark, data_dir)))


def corpus_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    return weight_ops.term_frequency(corpus_counts(spark, data_dir))


def corpus_weights(spark: SparkSession, data_dir: str, n_docs: int | None = None) -> DataFrame:
    """``term, doc_id, tf, df, idf, tfidf``: the TF-IDF index of the corpus."""
    if n_docs is None:
        n_docs = n_docs_of(spark, data_dir)
    return weight_ops.tfidf_weights(corpus_tf(spark, data_dir), n_docs)


def corpus_weights_for(spark: SparkSession, data_dir: str, terms: DataFrame, n_docs: int | None = None) -> DataFrame:
    """The corpus index restricted to the terms of ``terms`` (a ``term`` column).

    Occurrences of other terms are dropped right after tokenizing, so counting
    and weighting touch only the postings that a batch of searches can use.
    df stays exact: every posting of a kept term is kept.
    """
    if n_docs is None:
        n_docs = n_docs_of(spark, data_dir)
    occurrences = doc_terms(corpus_src.read_corpus(corpus_lines(spark, data_dir)))
    wanted = join_small(occurrences, terms.select("term").distinct(), "term", "left_semi")
    counts = wanted.groupBy("term", "doc_id").agg(F.count("*").cast("bigint").alias("cnt"))
    return weight_ops.tfidf_weights(weight_ops.term_frequency(counts), n_docs)


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, offset, doc_id, line``: visible corpus lines, each once."""
    return corpus_src.read_corpus(corpus_lines(spark, data_dir))


def tokenize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, offset, ordinal, doc_id, term``: one row per term occurrence."""
    return tokenize(read_corpus(spark, data_dir))


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``n_docs``: the corpus size N that idf divides by.

    N counts the visible files of the listing or the lines, empty files
    included, so a file without words still lowers every term's share.
    """
    return corpus_src.corpus_size(corpus_files(spark, data_dir), corpus_lines(spark, data_dir))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, df``: documents holding each term."""
    return weight_ops.document_frequency(corpus_counts(spark, data_dir))


def inverse_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, df, idf`` with the smoothed, truncating idf."""
    n_docs = n_docs_of(spark, data_dir)
    return weight_ops.inverse_document_frequency(document_frequency(spark, data_dir), n_docs)


def term_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, df, cf, idf``: the vocabulary described.

    For every term: the documents holding it, its total occurrences in the
    corpus and its inverse document frequency.
    """
    n_docs = n_docs_of(spark, data_dir)
    return weight_ops.term_statistics(corpus_counts(spark, data_dir), n_docs)


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, postings``: the inverted list of every term with tf."""
    return weight_ops.term_postings(corpus_tf(spark, data_dir))


def doc_word_count_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Count terms per document and write ``term#####doc<TAB>cnt`` lines to ``out``."""
    counts = fixed(corpus_counts(spark, data_dir))
    write_term_table(counts, out or scratch_path(spark, "wordcount"), "cnt")
    return counts


def term_frequency_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Compute tf per (term, document) and write ``term#####doc<TAB>tf`` lines."""
    tf = fixed(corpus_tf(spark, data_dir))
    write_term_table(tf, out or scratch_path(spark, "tf"), "tf")
    return tf


def tfidf_index_job(spark: SparkSession, data_dir: str, tf_out: str | None = None,
                    index_out: str | None = None) -> DataFrame:
    """Write the tf lines, then the TF-IDF index lines, of the corpus.

    N comes from the listing and the lines (never from the documents read), so
    empty files count.  The tf table is computed once, fixed in the checkpoint
    folder, written, and only then weighted and written as the index.
    """
    n_docs = n_docs_of(spark, data_dir)
    tf = fixed(corpus_tf(spark, data_dir))
    write_term_table(tf, tf_out or scratch_path(spark, "tf"), "tf")
    weights = fixed(weight_ops.stored_tfidf_weights(tf, n_docs))
    write_term_table(weights, index_out or scratch_path(spark, "tfidf"), "tfidf")
    return weights


def build_index_table(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Store the tf table and the TF-IDF index as Parquet, ordered by term.

    Both tables are range-partitioned and sorted by ``term``, so a search for
    a few terms reads only the row groups whose term range holds them.  Writing
    into an existing store fails.  Returns the stored index.
    """
    from lexica.plans.stores import write_index_store

    store = store or scratch_path(spark, "index-store")
    n_docs = n_docs_of(spark, data_dir)
    tf = fixed(corpus_tf(spark, data_dir))
    return write_index_store(tf, n_docs, store)


def popular_query(spark: SparkSession, data_dir: str) -> list[str]:
    """The query set logged most often (ties: the earliest request)."""
    from lexica.plans.requests import most_requested_terms

    return most_requested_terms(spark, data_dir)


def match_query_terms(spark: SparkSession, data_dir: str, terms: Sequence[str] | None = None) -> DataFrame:
    """``term, doc_id, tfidf``: corpus index rows of the query terms."""
    if terms is None:
        terms = popular_query(spark, data_dir)
    return search_ops.match_terms(corpus_weights(spark, data_dir), terms)


def search_corpus_scores(spark: SparkSession, data_dir: str, terms: Sequence[str] | None = None) -> DataFrame:
    """``doc_id, score``: summed TF-IDF of the query terms per document."""
    if terms is None:
        terms = popular_query(spark, data_dir)
    return search_ops.search(corpus_weights(spark, data_dir), terms)


def search_corpus_ranked(spark: SparkSession, data_dir: str, terms: Sequence[str] | None = None) -> DataFrame:
    """``doc_id, score, position``: the raw corpus indexed, searched and ranked."""
    if terms is None:
        terms = popular_query(spark, data_dir)
    return search_ops.rank(search_corpus_scores(spark, data_dir, terms))


def search_index_store(spark: SparkSession, data_dir: str, terms: Sequence[str] | None = None,
                       store: str | None = None) -> DataFrame:
    """``doc_id, score, position`` for one query answered from a stored index.

    The store (see ``build_index_table``) is built first when ``store`` names
    no existing folder.  The search then reads only the index: the term filter
    reaches the Parquet scan, and because the index is sorted by term, only the
    row groups whose term range holds a query term are read.
    """
    from lexica.plans.stores import search_store
    from lexica.sources.files import exists

    if terms is None:
        terms = popular_query(spark, data_dir)
    if store is None or not exists(spark, f"{store}/index"):
        store = store or scratch_path(spark, "index-store")
        build_index_table(spark, data_dir, store)
    return search_store(spark, store, terms)
