"""Incremental maintenance of a stored tf table and TF-IDF index.

tf store (``<store>/``), append-only and versioned:

    tf/v=<n>/         term, doc_id, cnt, tf     full rows of the documents changed by update n
    docs/v=<n>/       doc_id                    the documents whose rows update n rewrote
    keys/v=<n>/       path, offset, doc_id      the corpus lines update n applied
    commits/<n>.json                            written last: update n is complete

A document's current rows are those of the newest committed version that
rewrote it, so an update writes only documents that received new lines and
leaves every other document's rows as they are.  New lines whose (path,
offset) is already among the applied keys change nothing, so running an
update again after a stop applies each line once.  Readers use committed
versions only, so they never see a half-written update.

index store (``<store>/index``): weights partitioned into term buckets.  Each
update rewrites only the buckets holding a term whose idf changed (its df, or
N, changed) or a (term, document) whose tf changed, writes them under a new
version, and then commits a manifest naming the current folder of every
bucket.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexica.functions.joins import join_small
from lexica.operators import weights as weight_ops
from lexica.session import written
from lexica.sources import corpus as corpus_src
from lexica.sources.files import list_names, read_marker, write_marker

DEFAULT_BUCKETS = 16


def _committed_versions(spark: SparkSession, store: str) -> list[int]:
    names = list_names(spark, f"{store}/commits")
    return sorted(int(n[: -len(".json")]) for n in names if n.endswith(".json"))


def _commit(spark: SparkSession, store: str, version: int, info: dict) -> None:
    write_marker(spark, f"{store}/commits/{version}.json", json.dumps(info, sort_keys=True))


def _versions_log(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    versions = _committed_versions(spark, store)
    if not versions:
        return spark.createDataFrame([], schema + ", v int")
    log = spark.read.schema(schema + ", v int").parquet(f"{store}/{name}")
    return log.where(F.col("v").isin(versions))


def current_tf(spark: SparkSession, store: str) -> DataFrame:
    """``term, doc_id, cnt, tf``: every document's rows from its newest committed version."""
    docs = _versions_log(spark, store, "docs", "doc_id string")
    latest = docs.groupBy("doc_id").agg(F.max("v").alias("v"))
    rows = _versions_log(spark, store, "tf", "term string, doc_id string, cnt bigint, tf double")
    return join_small(rows, latest, ["doc_id", "v"]).select("term", "doc_id", "cnt", "tf")


def applied_keys(spark: SparkSession, store: str) -> DataFrame:
    return _versions_log(spark, store, "keys", "path string, offset bigint, doc_id string")


def _next_version(spark: SparkSession, store: str) -> int:
    versions = _committed_versions(spark, store)
    return (versions[-1] + 1) if versions else 0


def upsert_tf(spark: SparkSession, store: str, new_lines: DataFrame, note: dict | None = None) -> DataFrame:
    """Apply corpus lines (``corpus_lines`` rows) to the tf store; return the current tf.

    Only documents that receive lines not applied before are rewritten.
    ``note`` is recorded in the commit (for example the cutoff of the lines).
    """
    version = _next_version(spark, store)
    # Lines applied before are found by their keys alone, as texts are costly to exchange.
    known = applied_keys(spark, store).select("path", "offset", F.lit(True).alias("applied"))
    arrived = written(corpus_src.line_keys(new_lines).join(known, ["path", "offset"], "left"), "arrived-keys")
    repeated = arrived.where("applied").select("path", "offset")
    # Each piece goes to this version's own folder; a rerun after a failure overwrites it.
    keys = f"{store}/keys/v={version}"
    arrived.where("applied IS NULL").select("path", "offset", "doc_id").write.mode("overwrite").parquet(keys)
    spark.read.parquet(keys).select("doc_id").distinct().write.mode("overwrite").parquet(f"{store}/docs/v={version}")
    changed_docs = changed_documents(spark, store, version)
    old = current_tf(spark, store).join(changed_docs, "doc_id", "left_semi").select("term", "doc_id", "cnt")
    fresh = corpus_src.read_corpus(new_lines).join(repeated, ["path", "offset"], "left_anti")
    merged = add_counts(old, weight_ops.doc_word_count(fresh))
    rows = merged.select("term", "doc_id", "cnt", weight_ops.log_tf(F.col("cnt")).alias("tf"))
    rows.write.mode("overwrite").parquet(f"{store}/tf/v={version}")
    _commit(spark, store, version, dict(note or {}, kind="tf"))
    return current_tf(spark, store)


def add_counts(old: DataFrame, added: DataFrame) -> DataFrame:
    """``term, doc_id, cnt`` of two count tables together; each has a term of a document once.

    ``added`` was just counted, so its rows are where the join needs them and are not exchanged again.
    """
    both = added.join(old.withColumnRenamed("cnt", "before"), ["term", "doc_id"], "full")
    total = F.coalesce("cnt", F.lit(0)) + F.coalesce("before", F.lit(0))
    return both.select("term", "doc_id", total.cast("bigint").alias("cnt"))


def changed_documents(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """``doc_id`` rewritten by one version (the newest committed one by default)."""
    version = _committed_versions(spark, store)[-1] if version is None else version
    return spark.read.parquet(f"{store}/docs/v={version}").select("doc_id")


def _bucket(term, buckets: int):
    return F.pmod(F.xxhash64(term), F.lit(buckets)).cast("int")


def _manifest(spark: SparkSession, index: str) -> dict | None:
    names = [n for n in list_names(spark, f"{index}/manifests") if n.endswith(".json")]
    if not names:
        return None
    newest = max(names, key=lambda n: int(n[: -len(".json")]))
    return json.loads(read_marker(spark, f"{index}/manifests/{newest}"))


def current_index(spark: SparkSession, index: str) -> DataFrame:
    """``term, doc_id, tf, df, idf, tfidf`` from the buckets of the newest manifest."""
    manifest = _manifest(spark, index)
    schema = "term string, doc_id string, tf double, df bigint, idf double, tfidf double"
    if manifest is None or not manifest["buckets"]:
        return spark.createDataFrame([], schema)
    paths = sorted(set(manifest["buckets"].values()))
    return spark.read.schema(schema).parquet(*paths).select("term", "doc_id", "tf", "df", "idf", "tfidf")


def update_index(spark: SparkSession, store: str, n_docs: int, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Bring ``<store>/index`` up to date with the current tf table and N.

    When N is unchanged, a weight can only change for a term of a document
    rewritten since the index was last built (its tf, or its df, moved), so
    only those terms' buckets are rewritten.  When N changed, every idf may
    move and all buckets are rewritten.  The new manifest is committed last;
    returns the current index.
    """
    index = f"{store}/index"
    manifest = _manifest(spark, index) or {"version": -1, "n_docs": None, "buckets": {}, "tf_version": -1}
    version = manifest["version"] + 1
    tf_versions = _committed_versions(spark, store)
    tf_version = tf_versions[-1] if tf_versions else -1
    same_layout = manifest.get("n_buckets") == buckets and manifest.get("n_docs") == n_docs
    if same_layout:
        newer = [v for v in tf_versions if v > manifest.get("tf_version", -1)]
        if newer:
            touched = spark.read.schema("term string").parquet(*[f"{store}/tf/v={v}" for v in newer])
            changed = {r["b"] for r in touched.select(_bucket(F.col("term"), buckets).alias("b")).distinct().collect()}
        else:
            changed = set()
    else:
        changed = set(range(buckets))
    tf = current_tf(spark, store).select("term", "doc_id", "tf")
    if changed:
        tf = tf.where(_bucket(F.col("term"), buckets).isin(sorted(changed)))
        weights = weight_ops.stored_tfidf_weights(tf, n_docs).withColumn("bucket", _bucket(F.col("term"), buckets))
        target = f"{index}/v={version}"
        # Rows of a bucket are brought together, so that it gets few files.  Adaptive
        # execution splits large buckets, even the postings of a single common term, over
        # many tasks.  Ranges would do so too, but all weights would be computed twice to find them.
        (weights.hint("rebalance", "bucket").sortWithinPartitions("bucket", "term", "doc_id")
         .write.mode("overwrite").partitionBy("bucket").parquet(target))
    paths = dict(manifest["buckets"]) if manifest.get("n_buckets") == buckets else {}
    present = {int(n.split("=")[1]) for n in list_names(spark, f"{index}/v={version}") if n.startswith("bucket=")}
    for b in changed:
        if b in present:
            paths[str(b)] = f"{index}/v={version}/bucket={b}"
        else:
            paths.pop(str(b), None)
    record = {"version": version, "n_docs": n_docs, "n_buckets": buckets, "buckets": paths,
              "rewritten": sorted(changed), "tf_version": tf_version}
    write_marker(spark, f"{index}/manifests/{version}.json", json.dumps(record, sort_keys=True))
    return current_index(spark, index)


def visible_path_count(files: DataFrame, lines: DataFrame) -> int:
    """N over a listing and lines (visible paths, empty files included)."""
    return corpus_src.corpus_size_value(files, lines)
