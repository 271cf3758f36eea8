"""Corpus analytics: per-document and per-file statistics, vocabulary summaries,
characteristic terms, vector lengths, query expansion and sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lexica.functions.text import base_name, is_hidden
from lexica.operators import search as search_ops
from lexica.operators import weights as weight_ops
from lexica.operators.ranking import top_k_per_group
from lexica.operators.tokenize import doc_terms
from lexica.plans import corpus as corpus_plans
from lexica.session import checkpoint_dir, scratch_path
from lexica.sources import corpus as corpus_src


def document_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_files, n_lines, n_tokens, n_terms`` for every document read."""
    corpus = corpus_plans.read_corpus(spark, data_dir)
    per_doc = corpus.groupBy("doc_id").agg(
        F.count_distinct("path").cast("bigint").alias("n_files"),
        F.count("*").cast("bigint").alias("n_lines"),
    )
    counts = weight_ops.doc_word_count(corpus)
    per_doc_terms = counts.groupBy("doc_id").agg(
        F.sum("cnt").cast("bigint").alias("n_tokens"), F.count("*").cast("bigint").alias("n_terms")
    )
    joined = per_doc.join(per_doc_terms, "doc_id", "left")
    return joined.select(
        "doc_id", "n_files", "n_lines",
        F.coalesce("n_tokens", F.lit(0).cast("bigint")).alias("n_tokens"),
        F.coalesce("n_terms", F.lit(0).cast("bigint")).alias("n_terms"),
    )


def common_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, df, n_docs`` for terms held by more than half of the corpus."""
    n_docs = corpus_plans.n_docs_of(spark, data_dir)
    dfs = corpus_plans.document_frequency(spark, data_dir)
    return dfs.where(F.col("df") * 2 > F.lit(n_docs)).select(
        "term", "df", F.lit(n_docs).cast("bigint").alias("n_docs")
    )


def frequency_of_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """``cnt, n_pairs``: how many (term, document) pairs have each count."""
    counts = corpus_plans.corpus_counts(spark, data_dir)
    return counts.groupBy("cnt").agg(F.count("*").cast("bigint").alias("n_pairs"))


SUMMARY_SCHEMA = StructType(
    [StructField(name, LongType()) for name in
     ("n_docs", "n_documents", "n_files_read", "n_lines", "n_tokens", "n_terms")]
)


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: N, documents, visible files read, lines, term occurrences, distinct terms."""
    corpus = corpus_plans.read_corpus(spark, data_dir)
    lines = corpus.agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("doc_id").alias("n_documents"),
        F.count_distinct("path").alias("n_files_read"),
    ).first()
    terms = weight_ops.doc_word_count(corpus).agg(
        F.sum("cnt").alias("n_tokens"), F.count_distinct("term").alias("n_terms")
    ).first()
    n_docs = corpus_plans.n_docs_of(spark, data_dir)
    row = (n_docs, lines["n_documents"], lines["n_files_read"], lines["n_lines"],
           terms["n_tokens"] or 0, terms["n_terms"] or 0)
    return spark.createDataFrame([tuple(int(x) for x in row)], SUMMARY_SCHEMA)


def merged_document_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_paths, paths``: base names shared by several visible files."""
    files = corpus_plans.corpus_files(spark, data_dir)
    lines = corpus_plans.corpus_lines(spark, data_dir)
    paths = corpus_src.visible_paths(files, lines)
    grouped = paths.groupBy(base_name(F.col("path")).alias("doc_id")).agg(
        F.count("*").cast("bigint").alias("n_paths"), F.array_sort(F.collect_list("path")).alias("paths")
    )
    return grouped.where(F.col("n_paths") >= 2)


def file_census(spark: SparkSession, data_dir: str, set_apart: str | None = None) -> DataFrame:
    """``path, listed, hidden, counted, n_lines, n_repeated`` for every known path.

    The rows that do not feed the index (hidden files and repeated
    deliveries) are written as Parquet to ``set_apart``, by default a new
    folder under the shared checkpoint folder.
    """
    files = corpus_plans.corpus_files(spark, data_dir)
    lines = corpus_plans.corpus_lines(spark, data_dir)
    per_path = lines.groupBy("path").agg(
        F.count("*").cast("bigint").alias("_rows"), F.count_distinct("offset").cast("bigint").alias("n_lines")
    )
    listed = files.select("path", F.lit(True).alias("listed")).distinct()
    joined = listed.join(per_path, "path", "full_outer")
    hidden = is_hidden(F.col("path"))
    census = joined.select(
        "path",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        hidden.alias("hidden"),
        (~hidden).alias("counted"),
        F.coalesce(F.col("n_lines"), F.lit(0).cast("bigint")).alias("n_lines"),
        F.coalesce(F.col("_rows") - F.col("n_lines"), F.lit(0).cast("bigint")).alias("n_repeated"),
    )
    copies = F.row_number().over(Window.partitionBy("path", "offset").orderBy("read_at"))
    tagged = lines.withColumn("_copy", copies)
    apart = tagged.where(is_hidden(F.col("path")) | (F.col("_copy") > 1)).select(
        "path", "offset", "line", "read_at",
        F.when(is_hidden(F.col("path")), F.lit("hidden")).otherwise(F.lit("repeated")).alias("reason"),
    )
    apart.write.mode("errorifexists").parquet(set_apart or scratch_path(spark, "file-census-apart"))
    return census


def _day_of(ts):
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / micros_per_day).cast("int"))


def daily_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """``day, term, cnt``: term occurrences per UTC day of delivery."""
    corpus = corpus_src.visible_lines(corpus_plans.corpus_lines(spark, data_dir), "read_at")
    terms = doc_terms(corpus.withColumn("day", _day_of(F.col("read_at"))), "day")
    return terms.groupBy("day", "term").agg(F.count("*").cast("bigint").alias("cnt"))


def document_vector_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``doc_id, n_terms, norm``: Euclidean length of each TF-IDF vector."""
    weights = corpus_plans.corpus_weights(spark, data_dir)
    return weights.groupBy("doc_id").agg(
        F.count("*").cast("bigint").alias("n_terms"), F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm")
    )


def top_terms(weights: DataFrame, k: int) -> DataFrame:
    """``doc_id, rank, term, tfidf``: each document's k heaviest terms."""
    order = [F.col("tfidf").desc(), F.col("term").asc()]
    best = top_k_per_group(weights.select("doc_id", "term", "tfidf"), ["doc_id"], order, k, "rank")
    return best.select("doc_id", F.col("rank").cast("int").alias("rank"), "term", "tfidf")


def top_terms_per_document(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``doc_id, rank, term, tfidf`` for ranks 1..k."""
    return top_terms(corpus_plans.corpus_weights(spark, data_dir), k)


def pseudo_relevance_feedback(spark: SparkSession, data_dir: str, terms: Sequence[str] | None = None,
                              feedback_docs: int = 3, feedback_terms: int = 5) -> DataFrame:
    """Search twice: expand the query with the top terms of its best documents.

    The first search ranks the corpus for ``terms``.  The ``feedback_terms`` heaviest
    terms of each of the ``feedback_docs`` best documents join the query set,
    and the second search ranks again.  Returns ``doc_id, score, position``.
    """
    if terms is None:
        terms = corpus_plans.popular_query(spark, data_dir)
    checkpoint_dir(spark)
    weights = corpus_plans.corpus_weights(spark, data_dir).select("term", "doc_id", "tfidf").checkpoint(eager=True)
    first = search_ops.rank(search_ops.search(weights, terms))
    best_docs = [r["doc_id"] for r in first.where(F.col("position") <= feedback_docs).select("doc_id").collect()]
    if not best_docs:
        return first
    expansion = top_terms(weights.where(F.col("doc_id").isin(best_docs)), feedback_terms)
    extra = [r["term"] for r in expansion.select("term").distinct().collect()]
    lowered = list(spark.range(1).select(*search_ops.query_literals(terms)).first()) if terms else []
    expanded = list(dict.fromkeys(list(lowered) + sorted(extra)))
    return search_ops.rank(search_ops.search(weights, expanded))


def approx_distinct_terms(spark: SparkSession, data_dir: str, relative_sd: float = 0.006) -> DataFrame:
    """One row ``n_terms``: a HyperLogLog++ estimate of the distinct terms.

    Each task keeps one fixed-size sketch.  The default asks for 0.6%, which
    Spark rounds to 2**16 registers (a relative standard error of about
    0.43%), so a 2% error lies beyond four standard errors.  Finer settings
    double the registers per step and cost time without need.
    """
    tokens = doc_terms(corpus_plans.read_corpus(spark, data_dir))
    return tokens.agg(F.approx_count_distinct("term", relative_sd).cast("double").alias("n_terms"))


def approx_top_document_frequency(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """``term, df_estimate`` for the k terms held by the most documents.

    Counting partially before the shuffle leaves one row per term and task, so
    the frequencies are exact at every size; each task then offers only its k
    largest.  Equal frequencies are ordered by term.
    """
    frequencies = corpus_plans.document_frequency(spark, data_dir).select("term", F.col("df").alias("df_estimate"))
    return frequencies.orderBy(F.desc("df_estimate"), "term").limit(k)


def approx_document_length_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """One row ``p50, p90, p99`` of document length in term occurrences."""
    lengths = document_statistics(spark, data_dir).select("n_tokens")
    q = F.percentile_approx("n_tokens", [0.5, 0.9, 0.99], accuracy)
    return lengths.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def cluster_documents(spark: SparkSession, data_dir: str, k: int = 8, max_rounds: int = 20) -> DataFrame:
    """``doc_id, cluster``: cosine k-means over the corpus TF-IDF vectors."""
    from lexica.operators.vectors import kmeans_cosine

    weights = corpus_plans.corpus_weights(spark, data_dir).select("doc_id", "term", "tfidf")
    return kmeans_cosine(weights, k, max_rounds)


def similar_documents(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """``doc_id, rank, neighbor, cosine``: each document's k most similar others by TF-IDF cosine."""
    from lexica.operators import similarity

    weights = corpus_plans.corpus_weights(spark, data_dir).select("doc_id", "term", "tfidf")
    return similarity.similar_documents(weights, k)


def approx_similar_documents(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """``doc_id, neighbor, cosine``: up to k similar documents each, found on hashed sketches."""
    from lexica.operators import similarity

    weights = corpus_plans.corpus_weights(spark, data_dir).select("doc_id", "term", "tfidf")
    return similarity.approx_similar_documents(weights, k)
