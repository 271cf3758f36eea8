"""An index of postings in small blocks, for searches that only want the best documents.

    <store>/documents   number, doc_id     documents numbered from 0 in byte order of their names
    <store>/blocks      term, block, first_doc, gaps, counts, max_tfidf, idf, last_doc

A block holds up to 128 postings of a term: the distance from one document's number to
the next, how often each document holds the term, and the largest weight among them.  No
row grows with a term's frequency.  A search first reads where blocks lie and their
largest weights.  These show which stretches of the document numbers can't hold one of the best documents,
and blocks that lie in such stretches alone are never decoded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexica.operators import search as search_ops
from lexica.operators import weights as weight_ops
from lexica.operators.ranking import global_positions, grouped_positions
from lexica.plans.corpus import corpus_counts, n_docs_of
from lexica.session import fixed, scratch_path, written

BLOCK = 128  # postings
STRETCHES = 4096  # that document numbers are cut into for a search
ROUNDING = 1e-6  # scores are ranked by six decimals


def write_blocks(counts: DataFrame, n_docs: int, store: str) -> DataFrame:
    """Write ``counts`` (term, doc_id, cnt) to a new store and return its blocks."""
    spark = counts.sparkSession
    counts = written(counts.select("term", "doc_id", "cnt"), "counts")
    documents = global_positions(counts.select("doc_id").distinct(), [F.col("doc_id").asc()], "number")
    documents.select(F.col("number") - 1, "doc_id").toDF("number", "doc_id").write.parquet(f"{store}/documents")
    documents = spark.read.parquet(f"{store}/documents")

    weighted = weight_ops.stored_tfidf_weights(counts.withColumn("tf", weight_ops.log_tf(F.col("cnt"))), n_docs)
    postings = weighted.join(counts, ["term", "doc_id"]).join(documents, "doc_id").select("term", "number", "cnt", "idf", "tfidf")
    placed = grouped_positions(postings, ["term"], [F.col("number").asc()], "place")
    blocks = placed.groupBy("term", F.expr(f"(place - 1) div {BLOCK}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("number", "cnt"))).alias("postings"), F.max("tfidf").alias("max_tfidf"), F.max("idf").alias("idf")
    )
    numbers = F.col("postings.number")
    before = F.concat(F.slice(numbers, 1, 1), F.slice(numbers, 1, F.size(numbers) - 1))
    blocks = blocks.select("term", "block", numbers[0].alias("first_doc"), F.zip_with(numbers, before, lambda x, y: x - y).alias("gaps"),
                           F.col("postings.cnt").alias("counts"), "max_tfidf", "idf", F.element_at(numbers, -1).alias("last_doc"))
    ordered = blocks.repartitionByRange("term", "block").sortWithinPartitions("term", "block")
    ordered.write.parquet(f"{store}/blocks")
    return spark.read.parquet(f"{store}/blocks")


def _numbers() -> Column:
    """The document numbers of a block."""
    steps = F.transform("gaps", lambda gap, i: F.aggregate(F.slice("gaps", F.lit(1), i + 1), F.lit(0).cast("bigint"), lambda total, x: total + x))
    return F.transform(steps, lambda step: F.col("first_doc") + step)


def promising_blocks(blocks: DataFrame, n_numbers: int, k: int) -> tuple[DataFrame, DataFrame]:
    """The blocks that may hold one of the ``k`` best documents, and the stretches where these may lie.

    Each block's largest weight belongs to a document of its own, so the k-th largest of a
    term is a score that k documents reach.  Where the largest weights of all terms
    together stay below it, none of the best documents can be.
    """
    width = max(-(-n_numbers // STRETCHES), 1)
    first, last = F.expr(f"first_doc div {width}"), F.expr(f"last_doc div {width}")
    # The postings of a rare term lie far apart, so most stretches between its block's ends hold none of them.
    held = F.array_distinct(F.transform(_numbers(), lambda number: F.floor(number / width)))
    stretches = F.when(last - first < BLOCK, F.sequence(first, last)).otherwise(held)
    largest = blocks.select("term", "block", "max_tfidf", stretches.alias("stretches"))
    best = search_ops.top_k_per_group(largest, ["term"], [F.desc("max_tfidf"), F.col("block")], k)
    reached = best.where(F.col("rank") == k).agg(F.max("max_tfidf")).first()[0] or 0.0
    spread = largest.withColumn("stretch", F.explode("stretches")).drop("stretches")
    bounds = spread.groupBy("stretch", "term").agg(F.max("max_tfidf").alias("most")).groupBy("stretch").agg(F.sum("most").alias("most"))
    open_ = fixed(bounds.where(F.col("most") >= reached - ROUNDING).select("stretch"))
    wanted = spread.join(open_, "stretch", "left_semi").select("term", "block").distinct()
    return blocks.join(wanted, ["term", "block"], "left_semi"), open_


def search_blocks(spark: SparkSession, store: str, terms: Sequence[str], k: int = 10) -> DataFrame:
    """``doc_id, score, position`` of the ``k`` best documents for one query, as a full search ranks them."""
    documents = spark.read.parquet(f"{store}/documents")
    blocks = spark.read.parquet(f"{store}/blocks")
    blocks = blocks.where(F.col("term").isin(*search_ops.query_literals(terms))) if terms else blocks.limit(0)
    n_numbers = documents.count()
    kept, open_ = promising_blocks(blocks, n_numbers, k)
    width = max(-(-n_numbers // STRETCHES), 1)
    postings = kept.select("idf", F.explode(F.arrays_zip(_numbers().alias("number"), F.col("counts").alias("cnt"))).alias("posting"))
    postings = postings.select("posting.number", (weight_ops.log_tf(F.col("posting.cnt")) * F.col("idf")).alias("tfidf"))
    inside = postings.withColumn("stretch", F.expr(f"number div {width}")).join(open_, "stretch", "left_semi")
    scores = inside.groupBy("number").agg(F.sum("tfidf").alias("score")).join(documents, "number")
    best = scores.select("doc_id", "score").orderBy(*search_ops.result_order()).limit(k)
    return search_ops.rank(best)


def build_block_postings(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """``term, block, first_doc, gaps, counts, max_tfidf``: the corpus index in blocks, stored for ``search_blocks``."""
    blocks = write_blocks(corpus_counts(spark, data_dir), n_docs_of(spark, data_dir), store or scratch_path(spark, "block-store"))
    return blocks.select("term", "block", "first_doc", "gaps", "counts", "max_tfidf")
