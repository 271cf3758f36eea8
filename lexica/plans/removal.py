"""Taking files out of a stored index, as a takedown or erasure request demands.

An index that can forget keeps the term counts of every file beside its weights:

    <store>/files    path, owner              the visible files, which make up N
    <store>/counts   path, doc_id, term, cnt  of each stretch of a file
    <store>/tf, <store>/index                 as in every index store

Removing files writes a new store from the counts of the others, without reading any
text again.  Both N and document frequencies shrink, so every weight is set anew.  The
new store holds nothing of the removed files; the old one is left as it is, so readers
never see half an update.  Point them to the new store, then delete the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexica.operators import weights as weight_ops
from lexica.operators.tokenize import doc_terms
from lexica.plans.corpus import corpus_files, corpus_lines
from lexica.plans.stores import write_index_store
from lexica.session import scratch_path
from lexica.sources import corpus as corpus_src


def _write_store(files: DataFrame, counts: DataFrame, store: str) -> DataFrame:
    spark = counts.sparkSession
    files.write.parquet(f"{store}/files")
    counts.write.parquet(f"{store}/counts")
    merged = spark.read.parquet(f"{store}/counts").groupBy("term", "doc_id").agg(F.sum("cnt").alias("cnt"))
    n_docs = spark.read.parquet(f"{store}/files").count()
    return write_index_store(weight_ops.term_frequency(merged), n_docs, store)


def build_file_store(files: DataFrame, lines: DataFrame, store: str) -> DataFrame:
    """Index ``lines`` into a new store that files can be removed from; return its index."""
    owners = files.groupBy("path").agg(F.max("owner").alias("owner"))
    paths = corpus_src.visible_paths(files, lines).join(owners, "path", "left")
    # Stretches of a file are counted where they were read, without an exchange.
    occurrences = doc_terms(corpus_src.stretches(lines), "path", "stretch")
    counts = occurrences.groupBy("path", "stretch", "doc_id", "term").agg(F.count("*").alias("cnt")).drop("stretch")
    return _write_store(paths, counts, store)


def remove_owner(spark: SparkSession, store: str, owner: str, new_store: str) -> DataFrame:
    """Write ``store`` without the files of ``owner`` to ``new_store``; return the new index.

    Files without an owner stay.  A document that removed and other files form together
    keeps the counts of the others.
    """
    files = spark.read.parquet(f"{store}/files")
    removed = files.where(F.col("owner") == owner).select("path")
    counts = spark.read.parquet(f"{store}/counts").join(removed, "path", "left_anti")
    return _write_store(files.where(~F.col("owner").eqNullSafe(owner)), counts, new_store)


def largest_owner(files: DataFrame) -> str | None:
    """The owner of the most files (ties: the first name)."""
    owners = files.where("owner is not null").groupBy("owner").agg(F.count("*").alias("n"))
    first = owners.orderBy(F.desc("n"), "owner").first()
    return first["owner"] if first else None


def remove_owner_from_index(spark: SparkSession, data_dir: str, owner: str | None = None, store: str | None = None,
                            new_store: str | None = None) -> DataFrame:
    """``term, doc_id, tf, tfidf`` of the corpus index after one owner's files were taken out.

    Without ``store`` the index is built first; without ``owner`` the largest owner goes.
    """
    files = corpus_files(spark, data_dir)
    if store is None:
        store = scratch_path(spark, "file-store")
        build_file_store(files, corpus_lines(spark, data_dir), store)
    owner = largest_owner(files) if owner is None else owner
    return remove_owner(spark, store, owner or "", new_store or scratch_path(spark, "file-store"))
