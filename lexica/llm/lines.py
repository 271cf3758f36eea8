"""Lines that repeat across documents stay only in the first document that holds them.

Every line becomes a narrow row: the hash of its key, its document and its
position.  The rows are range-partitioned by hash and sorted by document and
position, so one pass over a partition meets a line's first occurrence before
its repetitions.  What comes back for a document is not text but a compressed
bitmap of the lines to keep, as runs.  Each text then moves once, to its bitmap.

The few lines that make up a large share of all rows would meet in one task.
Their first documents are found by an aggregation that starts before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexica.llm.storage import stored

SPACE = " \t\n\x0b\f\r"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_LENGTH = 10  # code points of a key; shorter lines always stay
FREQUENT = 1 / 1000  # of all lines; at most a thousand different lines can be that frequent
SAMPLE = 1 / 50  # of all lines, to see which ones are frequent


def text_lines(text: Column) -> Column:
    """The text's lines; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """Lines with equal keys are the same: white space at both ends and the case of A to Z don't count."""
    stripped = F.btrim(line, F.lit(SPACE))
    ascii_only = F.octet_length(stripped) == F.length(stripped)
    return F.when(ascii_only, F.lower(stripped)).otherwise(F.translate(stripped, CAPITALS, CAPITALS.lower()))


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def keep_bitmaps(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``key, keep, n_dropped`` for the documents (doc_id, text) that lose lines.

    ``keep`` is the bitmap of kept lines as its runs, (first line counting from 1,
    number of lines).  ``key`` is a hash of doc_id and text.
    """
    lines = text_lines(F.col("text"))
    keys = F.transform(lines, line_key)
    hashes = F.transform(keys, lambda key: F.when(
        F.length(key) >= min_length, F.struct(F.xxhash64(key).alias("high"), F.xxhash64(F.lit(1), key).alias("low"))
    ))
    rows = docs.select(
        _document_key().alias("key"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("document"),
        F.size(lines).alias("n_lines"), F.posexplode(hashes).alias("position", "line"),
    ).where("line is not null")
    rows = stored(rows.select("line.high", "line.low", "document", "key", "position", "n_lines"), "lines")

    line = ["high", "low"]
    sample = rows.sample(SAMPLE, seed=1)
    least = max(10, int(sample.count() * FREQUENT))
    # This choice only decides how a line is handled, not what becomes of it.
    frequent = sample.groupBy(*line).count().where(F.col("count") >= least).select(*line)
    frequent = F.broadcast(stored(frequent, "frequent-lines"))  # at most 1 / FREQUENT rows

    hot = rows.join(frequent, line)
    hot = hot.join(F.broadcast(hot.groupBy(*line).agg(F.min("document").alias("first"))), line)
    ordered = (
        rows.join(frequent, line, "left_anti")
        .repartitionByRange(*line)
        .sortWithinPartitions(*line, "document", "position")
    )
    first = F.first("document").over(Window.partitionBy(*line).orderBy("document", "position"))
    repeated = hot.unionByName(ordered.withColumn("first", first)).where("document > first")

    dropped = F.sort_array(F.collect_set("position"))  # a set, as repeated rows share a key
    found = repeated.groupBy("key").agg(dropped.alias("dropped"), F.first("n_lines").alias("n_lines"))
    ends = F.concat(F.array(F.lit(-1)), "dropped", F.array("n_lines"))
    runs = F.zip_with(F.slice(ends, 1, F.size("dropped") + 1), F.slice(ends, 2, F.size("dropped") + 1),
                      lambda last, next_: F.struct((last + 2).alias("start"), (next_ - last - 1).alias("length")))
    return found.select("key", F.filter(runs, lambda run: run["length"] > 0).alias("keep"), F.size("dropped").alias("n_dropped"))


def drop_repeated_lines(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """``docs`` (doc_id, text and any others) without repeated lines, plus ``lines_dropped``.

    A line whose key has at least ``min_length`` code points stays only in the
    document with the smallest id that holds it, there as often as it occurs.
    Rows with one doc_id are one document; a null id comes after all others.
    Texts that lose nothing, null ones too, stay as they are.
    """
    bitmaps = keep_bitmaps(docs, min_length)
    joined = docs.select(F.struct("*").alias("document"), _document_key().alias("key")).join(bitmaps, "key", "left")
    lines = text_lines(F.col("document.text"))
    kept = F.array_join(F.flatten(F.transform("keep", lambda run: F.slice(lines, run["start"], run["length"]))), "\n")
    text = F.when(F.col("keep").isNull(), F.col("document.text")).otherwise(kept)
    dropped = F.coalesce("n_dropped", F.lit(0)).cast("bigint")
    return joined.select(F.col("document").withField("text", text).withField("lines_dropped", dropped).alias("document")).select("document.*")
