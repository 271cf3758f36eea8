"""Fixed-schema readers for the project's tables.

Schemas are declared, never inferred, so a reader fails fast on a table of the
wrong shape and Spark can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

CORPUS_LINES = StructType(
    [
        StructField("path", StringType()),
        StructField("offset", LongType()),
        StructField("line", StringType()),
        StructField("read_at", TimestampType()),
    ]
)

CORPUS_FILES = StructType(
    [
        StructField("path", StringType()),
        StructField("size_bytes", LongType()),
        StructField("modified_at", TimestampType()),
        StructField("owner", StringType()),
    ]
)

STORED_LINES = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

SEARCH_REQUESTS = StructType(
    [
        StructField("query_id", LongType()),
        StructField("submitted_at", TimestampType()),
        StructField("logged_at", TimestampType()),
        StructField("index_path", StringType()),
        StructField("terms", ArrayType(StringType())),
    ]
)

JUDGMENTS = StructType(
    [
        StructField("query_id", LongType()),
        StructField("doc_name", StringType()),
        StructField("judge", StringType()),
        StructField("grade", IntegerType()),
    ]
)

SCHEMAS = {
    "corpus_lines": CORPUS_LINES,
    "corpus_files": CORPUS_FILES,
    "index_lines": STORED_LINES,
    "score_lines": STORED_LINES,
    "search_requests": SEARCH_REQUESTS,
    "judgments": JUDGMENTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a folder of tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one project table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
