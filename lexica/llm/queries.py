"""Each operator applied to the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexica.llm import (
    languages, lines, manifest, mixing, near_duplicates, packing, private_data, quality, spellings, token_files, toxicity, vectors,
)
from lexica.llm.storage import stored
from lexica.llm.tokens import read_vocabulary
from lexica.session import scratch_path
from lexica.sources.tables import table_path


GOOD = 0.3  # least quality score of a document worth keeping
TOXIC = 0.7  # least toxicity score of a document to leave out


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def _id_checksum() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary"))


def _held_out(parts: int = 5, part: int = 0) -> Column:
    """One of ``parts`` parts of the documents, from which a classifier doesn't learn."""
    return F.coalesce(_id_checksum() % parts == part, F.lit(False)).alias("held_out")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, predicted from its text."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", _held_out())
    model = languages.train_languages(docs.where("not held_out"))
    return languages.predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def labelled_statistics(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows of ``measured`` (doc_id, statistics) with their ``quality``; repeated labels are averaged."""
    known = labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    return measured.join(known, "doc_id").select("statistics", "quality")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality, predicted from its text."""
    measured = documents(spark, data_dir).select("doc_id", _held_out(), quality.text_statistics(F.col("text")).alias("statistics"))
    measured = stored(measured, "statistics")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = quality.train_quality(labelled_statistics(measured.where("not held_out"), labels))
    scored = measured.select("doc_id", "held_out", quality.quality_score(F.col("statistics"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    copies = mixing.document_copies(documents(spark, data_dir))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def approximate_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """About the 20 nearest vectors of every 20th vector."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    return vectors.approximate_neighbours(embeddings, "embedding", F.col("vec_id") % 20 == 0, 20)


def exact_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest vectors of every 100th vector, with components in whole steps of 1/1024."""
    embeddings = spark.read.parquet(table_path(data_dir, "embeddings"))
    nearest = vectors.exact_neighbours(embeddings, "embedding", F.col("vec_id") % 100 == 0, 10, scale=1024)
    return nearest.withColumn("score", F.col("score").cast("bigint"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document when lines repeated across documents are dropped."""
    n_lines = F.size(lines.text_lines(F.col("text"))).cast("bigint").alias("n_lines")
    kept = lines.drop_repeated_lines(documents(spark, data_dir).select("doc_id", "text", n_lines))
    return kept.select("doc_id", "n_lines", F.col("lines_dropped").alias("n_dropped"),
                       F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def private_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where emails, IP addresses, card and phone numbers are in each document."""
    found = private_data.find_private_data(documents(spark, data_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, private_data.KINDS), F.sha2(private_data.span_list(F.col("rule_spans")), 256).alias("base_sha256"),
                        private_data.span_list(F.col("spans")).alias("spans"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_duplicates(documents(spark, data_dir))


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, written as ORC files and read back."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(documents(spark, data_dir), path, read_vocabulary())
    rows = token_files.token_positions(token_files.read_token_files(spark, path))
    return rows.select("doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = packing.packed_pieces(documents(spark, data_dir), read_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, predicted from its text."""
    words = documents(spark, data_dir).select("doc_id", _held_out(3, 1), toxicity.word_slots(F.col("text")).alias("slots"))
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~_held_out(3, 1))
    known = words.join(F.broadcast(toxicity.sampled_labels(labels)), "doc_id")
    model = toxicity.train_toxicity(known.select("slots", "toxic"))
    scored = words.select("doc_id", "held_out", toxicity.toxicity_score(F.col("slots"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's proof of belonging to the table, tried on texts of which half have lost their line breaks."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    docs = documents(spark, data_dir).select(*columns)
    altered = F.coalesce(_id_checksum() % 2 == 0, F.lit(False))
    text = F.when(altered, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", manifest.leaf_hash(*columns).alias("hash"), manifest.leaf_hash(*columns[:-1], text).alias("found"))
    proofs = manifest.merkle_paths(leaves, ["doc_id"], scratch_path(spark, "manifest"))
    proofs = proofs.withColumn("folded_root", manifest.folded(F.col("found"), F.col("path")))
    root = F.element_at("roots", -1)
    return proofs.select("doc_id", F.col("hash").alias("leaf"), F.col("roots")[0].alias("subroot"), root.alias("root"),
                         F.sha2(manifest.proof_text(F.col("path")), 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == root).alias("verified"))


def grouped_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of all documents with the frequent spelling each stands for, after one in 199 has lost a letter."""
    runs = documents(spark, data_dir).select("doc_id", F.explode(spellings.letter_runs(F.col("text"))).alias("run"))
    checksum = F.crc32(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "run").cast("binary"))
    runs = runs.withColumn("checksum", checksum)
    lost = (F.col("checksum") % F.length("run")).cast("int")
    shorter = F.concat(F.substring(F.col("run"), F.lit(1), lost), F.substring(F.col("run"), lost + 2, F.length("run")))
    words = runs.select(F.when(F.col("checksum") % 199 == 0, shorter).otherwise(F.col("run")).alias("word"))
    return spellings.spelling_groups(stored(spellings.word_counts(words), "word-counts"))
