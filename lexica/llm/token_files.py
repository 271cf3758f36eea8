"""Token ids of documents as ORC files that can be read by stripe and by document id.

Documents are range-partitioned by id and sorted, so every file and stripe holds
a narrow id range.  ORC stores the ids of a column of integer lists with its
run-length and bit-packing encoding, keeps the smallest and largest document id
of each stripe and row group, and a Bloom filter of the ids, so a lookup of
single documents skips almost all stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lexica.llm.tokens import encode, id_lists

STRIPE_BYTES = 16 << 20  # one stripe is read by one task
ROWS_PER_INDEX = 1000  # rows between entries of the row index and Bloom filters
ENCODE_ROWS = 256  # documents whose ids are held in memory together

FILE_SCHEMA = "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids array<int>"


def write_token_files(docs: DataFrame, path: str, vocabulary: bytes) -> None:
    """Write each row of ``docs`` (doc_id, text) with its token ids to ORC files in ``path``.

    Rows are in ascending ``doc_id`` order within and across files, null ids
    first, rows with one id in the order of their texts.  A null text is an empty one and holds only the end id.
    Other columns are ignored.  ``part_start`` counts the ids before the document in its file.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for whole in batches:
            for first in range(0, len(whole), ENCODE_ROWS):
                batch = whole.slice(first, ENCODE_ROWS)
                ids = [encode(text.as_py(), vocabulary) for text in batch["text"]]
                starts = []
                for x in ids:
                    starts.append(start)
                    start += len(x)
                yield pa.record_batch({
                    "doc_id": batch["doc_id"],
                    "part": batch["part"],
                    "part_start": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array(map(len, ids), pa.int64()),
                    "ids": id_lists(ids),
                })

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        ordered.withColumn("part", F.spark_partition_id())
        .mapInArrow(tokens, FILE_SCHEMA)
        .write.option("orc.stripe.size", STRIPE_BYTES)
        .option("orc.row.index.stride", ROWS_PER_INDEX)
        .option("orc.bloom.filter.columns", "doc_id")
        .option("orc.bloom.filter.fpp", 0.01)
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of ``write_token_files``; filters on ``doc_id`` skip files, stripes and row groups."""
    return spark.read.schema(FILE_SCHEMA).orc(path)


def token_positions(files: DataFrame) -> DataFrame:
    """Add ``start`` to rows of ``read_token_files``: the ids of all documents before this one.

    Each file's number of ids comes from two narrow columns; there is one such
    row per file, so placing the files after each other is small work.
    """
    parts = files.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    return files.join(F.broadcast(offsets), "part").withColumn("start", F.col("before") + F.col("part_start"))


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned CRC-32 of each list of ids written as little-endian unsigned 32-bit integers."""
    values = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
    bounds = ids.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())
