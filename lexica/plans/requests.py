"""Jobs over the search request log (``search_requests``).

Each request is used once (duplicate deliveries are identical rows).  Its terms
become a query set: lower-cased, de-duplicated, never split or trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexica.functions.joins import join_small
from lexica.operators import search as search_ops
from lexica.operators import weights as weight_ops
from lexica.operators.best_hits import best_lines
from lexica.operators.corrections import suggest_terms
from lexica.operators.ranking import top_k_per_group
from lexica.operators.tokenize import tokenize
from lexica.plans import corpus as corpus_plans
from lexica.session import fixed, written
from lexica.sources.tables import read_table


def unique_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged request once (duplicate deliveries are identical rows)."""
    return read_table(spark, data_dir, "search_requests").distinct()


def request_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_id, submitted_at, index_path, query_terms`` for every request."""
    requests = unique_requests(spark, data_dir)
    return requests.select("query_id", "submitted_at", "index_path", search_ops.query_set_column().alias("query_terms"))


def most_requested_terms(spark: SparkSession, data_dir: str, index_path: str | None = None) -> list[str]:
    """The non-empty query set logged most often; ties go to the set asked first.

    With ``index_path`` only requests naming that stored index are considered.
    """
    requests = unique_requests(spark, data_dir)
    if index_path is not None:
        requests = requests.where(F.col("index_path") == index_path)
    sets = search_ops.request_term_sets(requests)
    counted = sets.where(F.size("query_terms") > 0).groupBy("query_terms").agg(
        F.count("*").alias("n"), F.min("query_id").alias("first_id")
    )
    best = counted.orderBy(F.col("n").desc(), F.col("first_id").asc()).select("query_terms").first()
    return list(best["query_terms"]) if best else []


def most_requested_index(spark: SparkSession, data_dir: str) -> str | None:
    """The stored index folder named by the most requests (ties: smallest name)."""
    requests = unique_requests(spark, data_dir).where(F.col("index_path").isNotNull())
    counted = requests.groupBy("index_path").agg(F.count("*").alias("n"))
    best = counted.orderBy(F.col("n").desc(), F.col("index_path").asc()).first()
    return best["index_path"] if best else None


def normalized_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_id, submitted_at, index_path, query_terms``: each request as searched.

    Every request once, its terms reduced to the lower-cased, de-duplicated
    query set that the search jobs use (terms are never split or trimmed).
    """
    return request_sets(spark, data_dir)


def popular_query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, n_requests, first_submitted`` for every distinct query term."""
    sets = request_sets(spark, data_dir)
    terms = sets.select("query_id", "submitted_at", F.explode("query_terms").alias("term"))
    return terms.groupBy("term").agg(
        F.count("query_id").cast("bigint").alias("n_requests"),
        F.min("submitted_at").alias("first_submitted"),
    )


def unknown_query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, n_requests``: query terms that no corpus document holds."""
    asked = popular_query_terms(spark, data_dir).select("term", "n_requests")
    vocabulary = corpus_plans.document_frequency(spark, data_dir).select("term")
    return asked.join(vocabulary, "term", "left_anti")


def correct_query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """``term, suggestion, distance, df, n_requests``: a corpus term for each query term that no document holds.

    Terms that no corpus term is similar to have no row.
    """
    asked = popular_query_terms(spark, data_dir).select("term", "n_requests")
    vocabulary = fixed(corpus_plans.document_frequency(spark, data_dir))
    unknown = fixed(asked.join(vocabulary, "term", "left_anti"))
    return suggest_terms(unknown, vocabulary).join(unknown, "term")


def _hour_of(ts):
    micros_per_hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / micros_per_hour) * micros_per_hour)


def requests_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """``hour, n_requests, n_empty`` per UTC hour of submission."""
    requests = unique_requests(spark, data_dir)
    empty = F.coalesce(F.size("terms"), F.lit(0)) <= 0
    return (
        requests.select(_hour_of(F.col("submitted_at")).alias("hour"), "query_id", empty.alias("empty"))
        .groupBy("hour")
        .agg(
            F.count("query_id").cast("bigint").alias("n_requests"),
            F.count(F.when(F.col("empty"), 1)).cast("bigint").alias("n_empty"),
        )
    )


def _corpus_batch(spark: SparkSession, data_dir: str, sets: DataFrame | None = None):
    if sets is None:
        sets = request_sets(spark, data_dir)
    asked = sets.select(F.explode("query_terms").alias("term"))
    weights = corpus_plans.corpus_weights_for(spark, data_dir, asked)
    return sets, search_ops.number_query_sets(sets), weights


def _corpus_best(spark: SparkSession, data_dir: str, k: int, sets: DataFrame | None = None):
    """Like ``_corpus_batch``, with the scores of documents that can be among each set's ``k`` best."""
    sets, numbered, weights = _corpus_batch(spark, data_dir, sets)
    return sets, numbered, search_ops.best_scores(fixed(weights.select("term", "doc_id", "tfidf")), numbered, k)


def batch_search_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_id, doc_id, score, position`` for every request over the corpus index."""
    sets, numbered, weights = _corpus_batch(spark, data_dir)
    return search_ops.rank_requests(weights, sets, numbered)


def top_hits_per_request(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``query_id, position, doc_id, score``: the k best documents of every request."""
    sets, numbered, scores = _corpus_best(spark, data_dir, k)
    return search_ops.top_k_batch(scores, sets, numbered, k)


def zero_hit_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_id, submitted_at, n_terms``: requests that find no corpus document."""
    sets = request_sets(spark, data_dir)
    vocabulary = corpus_plans.document_frequency(spark, data_dir).select("term")
    set_terms = sets.select("query_id", F.explode("query_terms").alias("term"))
    hit = set_terms.join(vocabulary, "term", "left_semi").select("query_id").distinct()
    missing = sets.join(hit, "query_id", "left_anti")
    return missing.select("query_id", "submitted_at", F.size("query_terms").cast("int").alias("n_terms"))


def judged_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """``query_id, doc_name, gain``: mean non-null grade of each judged pair.

    Repeated judgment rows count once; pairs whose grades are all null are
    unjudged and left out.
    """
    judgments = read_table(spark, data_dir, "judgments").distinct()
    gains = judgments.groupBy("query_id", "doc_name").agg(F.avg("grade").alias("gain"))
    return gains.where(F.col("gain").isNotNull())


def _discount(position):
    return F.log2(position.cast("double") + 1.0)


def _judged_sets(spark: SparkSession, data_dir: str, gains: DataFrame) -> DataFrame:
    """The logged requests that have judgments; only these need a search to measure quality."""
    return request_sets(spark, data_dir).join(gains.select("query_id").distinct(), "query_id", "left_semi")


def search_quality_at_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``query_id, n_judged, p_at_10, ndcg_at_10`` for every judged request.

    Precision counts the k best hits with gain >= 2; DCG sums
    (2^gain - 1) / log2(position + 1) over the k best hits (unjudged hits add
    nothing); the ideal DCG sorts the request's judged gains.
    """
    gains = judged_gains(spark, data_dir)
    sets, numbered, scores = _corpus_best(spark, data_dir, k, _judged_sets(spark, data_dir, gains))
    return hit_quality(search_ops.top_k_batch(scores, sets, numbered, k), gains, k)


def hit_quality(hits: DataFrame, gains: DataFrame, k: int) -> DataFrame:
    """Precision and nDCG of each judged request's ``k`` best ``hits`` (query_id, position, doc_id)."""
    hit_gains = hits.join(
        gains.withColumnRenamed("doc_name", "doc_id"), ["query_id", "doc_id"], "left"
    )
    per_hit = hit_gains.groupBy("query_id").agg(
        F.count(F.when(F.col("gain") >= 2, 1)).alias("n_relevant"),
        F.sum(F.coalesce((F.pow(F.lit(2.0), F.col("gain")) - 1.0) / _discount(F.col("position")), F.lit(0.0))).alias("dcg"),
    )
    ideal_order = Window.partitionBy("query_id").orderBy(F.col("gain").desc())
    ideal = (
        gains.withColumn("_r", F.row_number().over(ideal_order))
        .where(F.col("_r") <= k)
        .groupBy("query_id")
        .agg(F.sum((F.pow(F.lit(2.0), F.col("gain")) - 1.0) / _discount(F.col("_r"))).alias("idcg"))
    )
    judged = gains.groupBy("query_id").agg(F.count("*").cast("bigint").alias("n_judged"))
    joined = judged.join(ideal, "query_id", "left").join(per_hit, "query_id", "left")
    dcg = F.coalesce(F.col("dcg"), F.lit(0.0))
    return joined.select(
        "query_id",
        "n_judged",
        (F.coalesce(F.col("n_relevant"), F.lit(0)) / F.lit(float(k))).alias("p_at_10"),
        F.when(F.col("idcg") > 0, dcg / F.col("idcg")).alias("ndcg_at_10"),
    )


BM25_K1, BM25_B = 1.2, 0.75


def weighted_counts(counts: DataFrame, n_docs: int) -> DataFrame:
    """``counts`` with ``df, idf, tfidf``; they should be stored, as they are read more than once.

    Only the term statistics move, as long as they are at most a million; counts are far more.
    """
    idf = weight_ops.inverse_document_frequency(weight_ops.document_frequency(counts), n_docs)
    weighted = join_small(counts, written(idf, "term-weights"), "term")
    return weighted.withColumn("tfidf", weight_ops.log_tf(F.col("cnt")) * F.col("idf"))


def compare_ranking_formulas(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``formula, n_requests, p_at_10, ndcg_at_10``: search quality under three ranking formulas.

    ``tfidf`` is the score that searches use, ``cosine`` divides it by the length
    of the document's vector, and ``bm25`` also dampens repeated terms.  The
    means are over all judged requests.
    """
    gains = fixed(judged_gains(spark, data_dir))
    sets = _judged_sets(spark, data_dir, gains)
    numbered = search_ops.number_query_sets(sets)
    counts = fixed(corpus_plans.corpus_counts(spark, data_dir))
    n_docs = corpus_plans.n_docs_of(spark, data_dir)
    n_read = corpus_plans.read_corpus(spark, data_dir).agg(F.count_distinct("doc_id")).first()[0]
    mean_length = (counts.agg(F.sum("cnt")).first()[0] or 0) / max(n_read, 1)

    weights = weighted_counts(counts, n_docs)
    documents = weights.groupBy("doc_id").agg(
        F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm"), F.sum("cnt").alias("length")
    )
    cnt, df = F.col("cnt"), F.col("df")
    damping = BM25_K1 * (1 - BM25_B + BM25_B * F.col("length") / mean_length) if mean_length else F.lit(BM25_K1)
    bm25 = F.log(1 + (n_docs - df + 0.5) / (df + 0.5)) * (BM25_K1 + 1) * cnt / (cnt + damping)
    asked = numbered.select(F.explode("query_terms").alias("term")).distinct()
    wanted = fixed(weights.join(asked, "term", "left_semi").join(documents, "doc_id").select(
        "term", "doc_id", "tfidf", (F.col("tfidf") / F.col("norm")).alias("cosine"), bm25.alias("bm25")
    ))

    def quality(formula: str) -> DataFrame:
        hits = search_ops.top_k_batch(search_ops.best_scores(wanted, numbered, k, formula), sets, numbered, k)
        return hit_quality(hits, gains, k).agg(
            F.lit(formula).alias("formula"), F.count("*").alias("n_requests"),
            F.avg("p_at_10").alias("p_at_10"), F.avg("ndcg_at_10").alias("ndcg_at_10"),
        )

    return quality("tfidf").unionByName(quality("cosine")).unionByName(quality("bm25"))


def hit_snippets(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """``query_id, position, doc_id, path, offset, line, n_terms``: the best line of each hit.

    For each of a request's ``k`` best documents, the line that holds the most
    distinct query terms; ties go to the smallest path, then offset.  Requests
    with equal query sets share the work.
    """
    sets, numbered, scores = _corpus_best(spark, data_dir, k)
    best = top_k_per_group(scores, ["set_id"], search_ops.result_order(), k, "position")
    best = fixed(best.select("set_id", F.col("position").cast("bigint").alias("position"), "doc_id"))
    wanted = best.join(numbered, "set_id").select("set_id", "doc_id", F.explode("query_terms").alias("term"))

    lines = corpus_plans.read_corpus(spark, data_dir)
    terms = tokenize(lines).select("doc_id", "term", "path", "offset")
    held = join_small(terms, wanted.select("doc_id", "term").distinct(), ["doc_id", "term"], "left_semi").distinct()
    chosen = fixed(best_lines(fixed(held), wanted))
    texts = join_small(lines.select("path", "offset", "line"), chosen.select("path", "offset").distinct(), ["path", "offset"], "left_semi")
    snippets = best.join(chosen, ["set_id", "doc_id"]).join(texts, ["path", "offset"])
    requests = sets.select("query_id", "query_terms").join(numbered, "query_terms").select("query_id", "set_id")
    return requests.join(snippets, "set_id").select(
        "query_id", "position", "doc_id", "path", "offset", "line", "n_terms"
    )
