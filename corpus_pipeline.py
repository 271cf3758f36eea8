"""Raw documents to packed training sequences, in five stages.

Each stage is a function of the documents that the stage before it kept.  Its
result is written as Parquet before the next stage reads it, so a failed run can
go on from the last finished stage.

    from corpus_pipeline import run
    sequences = run(spark, "/path/to/tables")  # holds documents.parquet and labels.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexica.llm.lines import drop_repeated_lines
from lexica.llm.mixing import mix_documents
from lexica.llm.near_duplicates import keep_one_of_each
from lexica.llm.packing import pack_documents
from lexica.llm.quality import quality_score, text_statistics, train_quality
from lexica.llm.queries import GOOD, documents, labelled_statistics
from lexica.llm.storage import stored
from lexica.llm.tokens import read_vocabulary
from lexica.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a classifier trained on the labels table finds to be of low quality."""
    measured = docs.select("doc_id", text_statistics(F.col("text")).alias("statistics"))
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    model = train_quality(stored(labelled_statistics(measured, labels), "labelled-statistics"))
    return docs.where(quality_score(text_statistics(F.col("text")), model) >= GOOD)


def drop_lines_seen_before(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that a document with a smaller id holds too."""
    kept = drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("bigint"))
    return kept.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source reaches its target."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    return pack_documents(docs, read_vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_lines_seen_before),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents table in ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
