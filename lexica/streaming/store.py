"""A term-sorted index that follows a stream of corpus lines part by part.

The store is cut into parts, each holding the postings of one range of terms.  A
batch of new lines changes the weights of the terms it holds, in all documents, and of
terms whose share of the corpus moves with its size.  Only parts that hold such a term are
written again, each into a new folder; a manifest then names the current folder of every
part.  Manifests are written whole or not at all, so readers see finished batches only,
and a batch that runs again after a stop starts from the last manifest.

    <store>/parts/v=<batch>/part=<i>/   term, doc_id, cnt, tf, tfidf
    <store>/paths/batch=<batch>/        paths that the listing lacks
    <store>/manifests/<batch>.json      the corpus size, and each part's first term, folder and rows
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexica.functions.text import is_hidden
from lexica.operators import weights as weight_ops
from lexica.session import fixed, scratch_path, written
from lexica.sources.corpus import by_stretch
from lexica.sources.files import list_names, read_marker, write_marker
from lexica.sources.tables import read_table
from lexica.streaming.corpus import unique_line_stream

PART_ROWS = 5_000_000  # postings of a part; one that grows to twice as many is cut
SCHEMA = "term string, doc_id string, cnt bigint, tf double, tfidf double"


def manifest(spark: SparkSession, store: str) -> dict:
    """The newest manifest; an empty one for a new store."""
    versions = [int(name.removesuffix(".json")) for name in list_names(spark, f"{store}/manifests") if name.endswith(".json")]
    if not versions:
        return {"batch": -1, "n_docs": 0, "parts": []}
    return json.loads(read_marker(spark, f"{store}/manifests/{max(versions)}.json"))


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """``term, doc_id, cnt, tf, tfidf`` of the last finished batch."""
    return _read(spark, manifest(spark, store)["parts"])


def _read(spark: SparkSession, parts: list[dict]) -> DataFrame:
    folders = [part["folder"] for part in parts if part["rows"]]
    return spark.read.schema(SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], SCHEMA)


def _place(term: Column, firsts: list[str], start: int = 0) -> Column:
    """The number of the part that ``term`` belongs to, found by halving the list of first terms."""
    if len(firsts) < 2:
        return F.lit(start)
    half = len(firsts) // 2
    return F.when(term < firsts[half], _place(term, firsts[:half], start)).otherwise(_place(term, firsts[half:], start + half))


def _part_sizes(rows: DataFrame, firsts: list[str]) -> dict[int, int]:
    """Rows of every part that has any."""
    return dict(map(tuple, rows.select(_place(F.col("term"), firsts).alias("part")).groupBy("part").count().collect()))


def _cut(rows: DataFrame, count: int, part_rows: int) -> list[str]:
    """First terms of about equal ranges of ``rows``, apart from the first range; a term is never cut."""
    ranges = -(-count // part_rows)
    if ranges < 2:
        return []
    ranged = rows.select("term").repartitionByRange(ranges, "term")
    return sorted(row[0] for row in ranged.groupBy(F.spark_partition_id()).agg(F.min("term")).select("min(term)").collect())[1:]


def apply_batch(spark: SparkSession, store: str, counts: DataFrame, n_docs: int, batch: int, part_rows: int = PART_ROWS) -> dict:
    """Add ``counts`` (term, doc_id, cnt) to the store and return its new manifest.

    A batch that the store already holds changes nothing.
    """
    old = manifest(spark, store)
    if batch <= old["batch"]:
        return old
    counts = fixed(counts.select("term", "doc_id", "cnt"))
    parts = old["parts"] or [{"first": "", "folder": None, "rows": 0}]
    firsts = [part["first"] for part in parts]
    touched = {row[0] for row in counts.select(_place(F.col("term"), firsts)).distinct().collect()}
    if n_docs != old["n_docs"] and old["parts"]:
        dfs = weight_ops.document_frequency(_read(spark, parts))
        moved = dfs.where(weight_ops.smoothed_idf(F.col("df"), n_docs) != weight_ops.smoothed_idf(F.col("df"), old["n_docs"]))
        touched |= {row[0] for row in moved.select(_place(F.col("term"), firsts)).distinct().collect()}

    if touched:
        rows = _read(spark, [parts[i] for i in touched]).select("term", "doc_id", "cnt").unionByName(counts)
        rows = fixed(rows.groupBy("term", "doc_id").agg(F.sum("cnt").cast("bigint").alias("cnt")))
        sizes = _part_sizes(rows, firsts)
        for i in touched:
            if sizes.get(i, 0) >= 2 * part_rows:
                firsts = firsts + _cut(rows.where(_place(F.col("term"), [part["first"] for part in parts]) == i), sizes[i], part_rows)
        kept = {part["first"]: part for i, part in enumerate(parts) if i not in touched}
        firsts = sorted(firsts, key=str.encode)
        place = _place(F.col("term"), firsts).alias("part")
        tf = rows.select("term", "doc_id", "cnt", weight_ops.log_tf(F.col("cnt")).alias("tf"))
        idf = weight_ops.inverse_document_frequency(weight_ops.document_frequency(tf, "tf"), n_docs)
        idf = written(idf, "term-weights")  # so that the join can split common terms
        weighted = tf.join(idf, "term").select("term", "doc_id", "cnt", "tf", (F.col("tf") * F.col("idf")).alias("tfidf"), place)
        folder = f"{store}/parts/v={batch}"
        ordered = weighted.repartitionByRange("term", "doc_id").sortWithinPartitions("part", "term", "doc_id")
        ordered.write.mode("overwrite").partitionBy("part").parquet(folder)
        sizes = _part_sizes(rows, firsts)
        parts = [kept.get(first) or {"first": first, "folder": f"{folder}/part={i}", "rows": sizes.get(i, 0)} for i, first in enumerate(firsts)]
    new = {"batch": batch, "n_docs": n_docs, "parts": parts if touched else old["parts"]}
    write_marker(spark, f"{store}/manifests/{batch}.json", json.dumps(new))
    return new


def _corpus_size(spark: SparkSession, store: str, listing: DataFrame, lines: DataFrame, batch: int) -> int:
    """Visible paths of the listing and of all lines up to this batch."""
    listed = listing.where(~is_hidden(F.col("path"))).select("path").distinct()
    lines.select("path").distinct().join(listed, "path", "left_anti").write.mode("overwrite").parquet(f"{store}/paths/batch={batch}")
    # A batch that is given up and run again replaces its own paths, so later ones are not read.
    names = [name for name in list_names(spark, f"{store}/paths") if int(name.removeprefix("batch=")) <= batch]
    unlisted = spark.read.schema("path string").parquet(*[f"{store}/paths/{name}" for name in names])
    return listed.count() + unlisted.distinct().count()


def stream_index_store(spark: SparkSession, data_dir: str, store: str | None = None, max_files_per_trigger: int | None = None,
                       part_rows: int = PART_ROWS) -> DataFrame:
    """Bring the store up to date with all corpus lines that have arrived; return ``term, doc_id, tf, tfidf``.

    Running again with the same ``store`` goes on where the last run stopped.  Lines
    that were delivered before change nothing, however late they come.
    """
    store = store or scratch_path(spark, "stream-store")
    listing = read_table(spark, data_dir, "corpus_files")

    def handle(lines: DataFrame, batch: int) -> None:
        session = lines.sparkSession
        lines = fixed(by_stretch(lines))
        n_docs = _corpus_size(session, store, listing, lines, batch)
        apply_batch(session, store, weight_ops.doc_word_count(lines), n_docs, batch, part_rows)

    stream = unique_line_stream(spark, data_dir, max_files_per_trigger).writeStream.foreachBatch(handle)
    stream.option("checkpointLocation", f"{store}/progress").trigger(availableNow=True).start().awaitTermination()
    return read_store(spark, store).select("term", "doc_id", "tf", "tfidf")
