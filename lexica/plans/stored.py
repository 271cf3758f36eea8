"""Jobs over text files left by earlier runs (``index_lines``, ``score_lines``).

A folder is the text before the last '/' of a path and holds one run's output;
its kind is the folder's own last name (``wordcount``, ``tf`` or ``tfidf``).
Where a job takes a folder and no folder is given, it uses the folder named
most often by the request log (for indexes) or the largest folder of the
needed kind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexica.functions.text import base_name, parent_folder
from lexica.operators import search as search_ops
from lexica.operators import weights as weight_ops
from lexica.operators.ranking import global_positions, grouped_positions
from lexica.plans.stores import write_sorted
from lexica.session import checkpoint_dir, fixed, scratch_path
from lexica.sources import stored as stored_src
from lexica.sources.sinks import write_ranked, write_scores, write_term_table
from lexica.sources.tables import read_table


def index_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_lines")


def score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_lines")


def _folders(lines: DataFrame) -> DataFrame:
    unique = stored_src.unique_lines(lines)
    folder = parent_folder(F.col("path"))
    return unique.select(folder.alias("folder"), "line").groupBy("folder").agg(F.count("*").alias("n_lines"))


def largest_folder(lines: DataFrame, kind: str | None = None, rank: int = 1) -> str | None:
    """The folder with the most distinct lines (``rank`` 2 gives the runner-up)."""
    folders = _folders(lines)
    if kind is not None:
        folders = folders.where(base_name(F.col("folder")) == kind)
    rows = folders.orderBy(F.col("n_lines").desc(), F.col("folder").asc()).limit(rank).collect()
    return rows[rank - 1]["folder"] if len(rows) >= rank else None


def default_index_folder(spark: SparkSession, data_dir: str) -> str | None:
    from lexica.plans.requests import most_requested_index

    return most_requested_index(spark, data_dir)


def default_index_terms(spark: SparkSession, data_dir: str, folder: str | None) -> list[str]:
    from lexica.plans.requests import most_requested_terms

    return most_requested_terms(spark, data_dir, folder)


def default_score_folder(spark: SparkSession, data_dir: str) -> str | None:
    """The largest result folder without malformed lines."""
    parsed = stored_src.parse_score_lines(stored_src.unique_lines(score_lines(spark, data_dir)))
    per_folder = parsed.groupBy(parent_folder(F.col("path")).alias("folder")).agg(
        F.count("*").alias("n"), F.max(F.col("malformed").cast("int")).alias("bad")
    )
    best = per_folder.where(F.col("bad") == 0).orderBy(F.col("n").desc(), F.col("folder")).first()
    return best["folder"] if best else None


def folder_rows(lines: DataFrame, folder: str | None) -> DataFrame:
    """Parsed rows of one folder; no rows when no folder was found."""
    if folder is None:
        return stored_src.read_term_table(lines.where(F.lit(False)))
    return stored_src.read_term_table(lines, folder)


def read_term_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """``path, line_no, term, doc_id, value, raw`` for every parsed stored line."""
    return stored_src.read_term_table(index_lines(spark, data_dir))


def rejected_weights(spark: SparkSession, data_dir: str, folder: str | None = None,
                     terms: Sequence[str] | None = None) -> DataFrame:
    """``path, line_no, doc_id, raw``: matched lines of ``folder`` with a non-numeric weight."""
    folder = folder if folder is not None else default_index_folder(spark, data_dir)
    terms = terms if terms is not None else default_index_terms(spark, data_dir, folder)
    rows = folder_rows(index_lines(spark, data_dir), folder)
    matched = rows.where(F.col("term").isin(*search_ops.query_literals(terms))) if terms else rows.limit(0)
    return matched.where(F.col("value").isNull()).select("path", "line_no", "doc_id", "raw")


def stored_scores(lines: DataFrame, folder: str, terms: Sequence[str]) -> DataFrame:
    """``doc_id, score`` for one query over one stored index folder."""
    rows = folder_rows(lines, folder)
    return search_ops.score_matches(search_ops.match_terms(rows, terms, "value"), "value")


def search_stored_index_job(spark: SparkSession, data_dir: str, folder: str | None = None,
                            terms: Sequence[str] | None = None, out: str | None = None,
                            rejected_out: str | None = None) -> DataFrame:
    """Score one stored index folder for one query and write ``doc<TAB>score`` lines.

    Matched lines whose weight is not a number are written apart to
    ``rejected_out``; they add nothing to the scores.
    """
    folder = folder if folder is not None else default_index_folder(spark, data_dir)
    terms = terms if terms is not None else default_index_terms(spark, data_dir, folder)
    scores = stored_scores(index_lines(spark, data_dir), folder, terms)
    checkpoint_dir(spark)
    scores = scores.checkpoint(eager=True)
    write_scores(scores, out or scratch_path(spark, "search"))
    rejected = rejected_weights(spark, data_dir, folder, terms)
    rejected.write.mode("errorifexists").parquet(rejected_out or scratch_path(spark, "search-rejected"))
    return scores


def read_scores(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """``path, line_no, doc_id, score`` of one result folder; fails on a malformed line."""
    folder = folder if folder is not None else default_score_folder(spark, data_dir)
    lines = score_lines(spark, data_dir)
    if folder is None:
        lines = lines.where(F.lit(False))
    return stored_src.read_scores(lines, folder or "")


def rank_scores_job(spark: SparkSession, data_dir: str, folder: str | None = None,
                    out: str | None = None) -> DataFrame:
    """Rank one result folder by score descending into a single file.

    Raises before writing anything when the folder holds a malformed line.
    Returns ``position, doc_id, score``.
    """
    scores = read_scores(spark, data_dir, folder)
    order = [F.col("score").desc(), F.col("doc_id").desc()]
    ranked = global_positions(scores.select("doc_id", "score"), order)
    ranked = ranked.select("position", "doc_id", "score")
    write_ranked(ranked, out or scratch_path(spark, "rank"))
    return ranked


def rank_all_score_runs(spark: SparkSession, data_dir: str, out: str | None = None,
                        failed_out: str | None = None) -> DataFrame:
    """Rank every result folder at once; folders with a malformed line are set apart.

    Returns ``folder, position, doc_id, score`` for the good folders.  The
    ranking of each good folder is written to one file under
    ``out/folder=<folder>``, best first; failed folders with their first
    malformed line go to ``failed_out``.  Both default to new folders under
    the shared checkpoint folder.
    """
    parsed = stored_src.parse_score_lines(stored_src.unique_lines(score_lines(spark, data_dir)))
    parsed = parsed.withColumn("folder", parent_folder(F.col("path")))
    first_bad = (
        parsed.where(F.col("malformed"))
        .groupBy("folder")
        .agg(F.min(F.struct("path", "line_no", "line")).alias("first"))
        .select("folder", "first.path", "first.line_no", "first.line")
    )
    good = parsed.join(first_bad.select("folder"), "folder", "left_anti")
    order = [F.col("score").desc(), F.col("doc_id").desc()]
    ranked = grouped_positions(good.select("folder", "doc_id", "score"), ["folder"], order)
    ranked = ranked.select("folder", "position", "doc_id", "score")
    lines = ranked.select(
        "folder", "position", F.concat(F.col("doc_id"), F.lit("\t"), F.col("score").cast("string")).alias("value")
    )
    # One ranked file per folder, as the rank command writes: each folder goes
    # whole to one task (folders spread over all tasks), which sorts it and
    # writes it as a single file.
    (lines.repartition("folder").sortWithinPartitions("folder", "position")
     .select("folder", "value").write.mode("errorifexists").partitionBy("folder")
     .text(out or scratch_path(spark, "ranked-runs")))
    first_bad.write.mode("errorifexists").parquet(failed_out or scratch_path(spark, "failed-runs"))
    return ranked


def tfidf_from_stored_tf(spark: SparkSession, data_dir: str, folder: str | None = None,
                         n_docs: int | None = None, out: str | None = None,
                         rejected_out: str | None = None) -> DataFrame:
    """Weight one stored tf folder: ``path, line_no, term, doc_id, tfidf``.

    df counts the folder's parsed lines per term whatever their value; a
    non-numeric tf gives a null weight and is reported apart.  When ``n_docs``
    is not given, N is the number of documents named in the folder.
    """
    lines = index_lines(spark, data_dir)
    folder = folder if folder is not None else largest_folder(lines, "tf")
    rows = folder_rows(lines, folder)
    if n_docs is None:
        n_docs = rows.select("doc_id").distinct().count()
    n_docs = max(int(n_docs), 1)
    dfs = rows.groupBy("term").agg(F.count("line_no").alias("df"))
    idf = dfs.select("term", weight_ops.smoothed_idf(F.col("df"), n_docs).alias("idf"))
    weighted = rows.join(idf, "term").select(
        "path", "line_no", "term", "doc_id", (F.col("value") * F.col("idf")).alias("tfidf"), "raw"
    )
    checkpoint_dir(spark)
    weighted = weighted.checkpoint(eager=True)
    write_term_table(weighted.where(F.col("tfidf").isNotNull()), out or scratch_path(spark, "tfidf"), "tfidf")
    weighted.where(F.col("tfidf").isNull() & F.col("raw").isNotNull()).select("path", "line_no", "doc_id", "raw") \
        .write.mode("errorifexists").parquet(rejected_out or scratch_path(spark, "tfidf-rejected"))
    return weighted.select("path", "line_no", "term", "doc_id", "tfidf")


def index_stored_runs(spark: SparkSession, data_dir: str, store: str | None = None,
                      rejected_out: str | None = None) -> DataFrame:
    """``term, doc_id, cnt, df, tfidf``: one index over all stored word count and tf runs.

    For when the runs' source files are gone.  Counts are taken from the
    wordcount folders and recovered from the weights in the tf folders; equal
    document names are one document.  The index is stored as Parquet sorted by
    term; rows without a usable count go to ``rejected_out``.
    """
    kind = base_name(parent_folder(F.col("path")))
    rows = stored_src.read_term_table(index_lines(spark, data_dir).where(kind.isin("wordcount", "tf")))
    value = F.col("value")
    count = F.when(kind == "tf", F.round(F.pow(F.lit(10.0), value - 1))).when(value == F.rint(value), value)
    usable = (value >= 1) & (count < float(2**63))  # NaN is larger than any number here
    rows = fixed(rows.withColumn("cnt", F.when(usable, count).cast("bigint")))
    rows.where("cnt is null").drop("cnt").write.mode("errorifexists").parquet(rejected_out or scratch_path(spark, "runs-rejected"))

    counts = fixed(rows.where("cnt is not null").groupBy("term", "doc_id").agg(F.sum("cnt").alias("cnt")))
    n_docs = counts.agg(F.count_distinct("doc_id")).first()[0]
    idf = weight_ops.inverse_document_frequency(weight_ops.document_frequency(counts), n_docs)
    weights = counts.join(idf, "term").select(
        "term", "doc_id", "cnt", "df", (weight_ops.log_tf(F.col("cnt")) * F.col("idf")).alias("tfidf")
    )
    store = store or scratch_path(spark, "runs-index")
    write_sorted(weights, store)
    return spark.read.parquet(store)


def validate_index_lines(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """``path, line_no, status`` for every stored line; unusable lines are quarantined.

    Lines whose status is not 'ok' are written with their text to the
    ``quarantine`` table (Parquet) before any search reads the folder.
    """
    status = stored_src.line_status(stored_src.unique_lines(index_lines(spark, data_dir)))
    checkpoint_dir(spark)
    status = status.select("path", "line_no", "status", "line").checkpoint(eager=True)
    status.where(F.col("status") != "ok").write.mode("errorifexists").parquet(
        quarantine or scratch_path(spark, "quarantine")
    )
    return status.select("path", "line_no", "status")


def stored_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored folder: kind, line counts by status, terms and documents."""
    status = stored_src.line_status(stored_src.unique_lines(index_lines(spark, data_dir)))
    status = status.withColumn("folder", parent_folder(F.col("path")))

    def n_status(*names):
        return F.count(F.when(F.col("status").isin(*names), 1)).cast("bigint")

    return status.groupBy("folder").agg(
        F.count("*").cast("bigint").alias("n_lines"),
        n_status("ok").alias("n_ok"),
        n_status("bad_value").alias("n_bad_value"),
        n_status("empty", "malformed").alias("n_skipped"),
        F.count_distinct("term").cast("bigint").alias("n_terms"),
        F.count_distinct("doc_id").cast("bigint").alias("n_docs"),
    ).select(
        "folder", base_name(F.col("folder")).alias("kind"), "n_lines", "n_ok", "n_bad_value", "n_skipped",
        "n_terms", "n_docs",
    )


def _folder_values(lines: DataFrame, folder: str) -> DataFrame:
    rows = folder_rows(lines, folder)
    return rows.groupBy("term", "doc_id").agg(F.sum("value").alias("value"))


def index_run_diff(spark: SparkSession, data_dir: str, folder_a: str | None = None,
                   folder_b: str | None = None) -> DataFrame:
    """``term, doc_id, value_a, value_b, change`` between two stored folders."""
    lines = index_lines(spark, data_dir)
    folder_a = folder_a if folder_a is not None else largest_folder(lines, "tfidf", 1)
    folder_b = folder_b if folder_b is not None else largest_folder(lines, "tfidf", 2)
    a = _folder_values(lines, folder_a).withColumnRenamed("value", "value_a").withColumn("_in_a", F.lit(True))
    b = _folder_values(lines, folder_b).withColumnRenamed("value", "value_b").withColumn("_in_b", F.lit(True))
    both = a.join(b, ["term", "doc_id"], "full_outer")
    change = (
        F.when(F.col("_in_a").isNull(), F.lit("added"))
        .when(F.col("_in_b").isNull(), F.lit("removed"))
        .when(F.col("value_a").eqNullSafe(F.col("value_b")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return both.select("term", "doc_id", "value_a", "value_b", change.alias("change"))


def term_frequency_from_counts(spark: SparkSession, data_dir: str, folder: str | None = None,
                               out: str | None = None) -> DataFrame:
    """``path, line_no, term, doc_id, tf`` from a stored word-count folder."""
    lines = index_lines(spark, data_dir)
    folder = folder if folder is not None else largest_folder(lines, "wordcount")
    rows = folder_rows(lines, folder)
    value = F.col("value")
    whole = value.isNotNull() & ~F.isnan(value) & (value >= 1) & (value == F.floor(value)) & (value != F.lit(float("inf")))
    tf = rows.select("path", "line_no", "term", "doc_id", F.when(whole, weight_ops.log_tf(value)).alias("tf"))
    checkpoint_dir(spark)
    tf = tf.checkpoint(eager=True)
    write_term_table(tf.where(F.col("tf").isNotNull()), out or scratch_path(spark, "tf"), "tf")
    return tf


def batch_search_stored(spark: SparkSession, data_dir: str, rejected_out: str | None = None) -> DataFrame:
    """Answer every request against the stored folder it names.

    Returns ``query_id, doc_id, score, position``.  Matched lines with a
    non-numeric weight are reported per request to ``rejected_out`` (by
    default a new folder under the shared checkpoint folder).
    """
    from lexica.plans.requests import request_sets

    sets = request_sets(spark, data_dir).where(F.col("index_path").isNotNull())
    rows = stored_src.read_term_table(index_lines(spark, data_dir))
    rows = rows.withColumn("index_path", parent_folder(F.col("path")))
    numbered = search_ops.number_query_sets(sets, "index_path")
    scores = search_ops.batch_scores(rows, numbered, "value", index_key="index_path")
    set_terms = sets.select("query_id", "index_path", F.explode("query_terms").alias("term"))
    bad = rows.where(F.col("value").isNull()).select("index_path", "term", "path", "line_no", "doc_id", "raw")
    set_terms.join(bad, ["index_path", "term"]).write.mode("errorifexists").parquet(
        rejected_out or scratch_path(spark, "stored-search-rejected"))
    return search_ops.rank_batch(scores, sets, numbered, index_key="index_path")
