"""The corpus: lines of text files tagged with the document they belong to.

A document is named by its file's base name, so files that share a base name
in different folders form one document.  Hidden files (base name starting with
'_' or '.') are neither read nor counted.  A file delivered twice yields the same
(path, offset) rows twice; each line is used once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexica.functions.text import base_name, decoded_path, is_hidden, local_path

STRETCH_BYTES = 1 << 20  # of a file whose lines are read by the same task
TASK_LINES = 250_000  # about 30 MB of text


def by_stretch(lines: DataFrame) -> DataFrame:
    """Bring the ``lines`` (path, offset, ...) of each stretch of a file together, so that counting exchanges less."""
    return lines.repartition("path", F.floor(F.col("offset") / STRETCH_BYTES))


def stretches(lines: DataFrame, *extra: str) -> DataFrame:
    """``visible_lines`` with the ``stretch`` of the file that a line is in.

    Lines are brought together by path and stretch.  Later counts per document then add
    up most occurrences before they exchange anything, while a single huge file still
    spreads over many tasks.  The number of tasks grows with the lines, so that the
    counts a task holds stay small.
    """
    stretch = F.floor(F.col("offset") / STRETCH_BYTES).alias("stretch")
    visible = lines.where(~is_hidden(F.col("path"))).select("path", "offset", "line", *extra, stretch)
    tasks = lines.count() // TASK_LINES
    tasks = [tasks] if tasks > lines.sparkSession.sparkContext.defaultParallelism else []  # else Spark chooses
    once = visible.repartition(*tasks, "path", "stretch").distinct()
    return once.select("path", "offset", base_name(F.col("path")).alias("doc_id"), "line", *extra, "stretch")


def visible_lines(lines: DataFrame, *extra: str) -> DataFrame:
    """Lines of visible files, each (path, offset) once.

    Returns ``path, offset, doc_id, line`` plus any ``extra`` columns of the
    input.  Re-delivered copies agree in every column, so a ``distinct`` over
    the kept columns is exact.
    """
    return stretches(lines, *extra).drop("stretch")


def read_corpus(lines: DataFrame) -> DataFrame:
    """``path, offset, doc_id, line`` for every distinct line of a visible file."""
    return visible_lines(lines)


def line_keys(lines: DataFrame) -> DataFrame:
    """``path, offset, doc_id`` of the lines of visible files, each once; their texts are not read."""
    keys = lines.where(~is_hidden(F.col("path"))).select("path", "offset").distinct()
    return keys.select("path", "offset", base_name(F.col("path")).alias("doc_id"))


def visible_paths(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct visible paths named by the listing or by the lines."""
    paths = files.select("path").unionByName(lines.select("path"))
    return paths.where(~is_hidden(F.col("path"))).distinct()


def corpus_size(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row ``n_docs``: the number N used by IDF.

    N counts every visible path of the listing or the lines, empty files
    included; files sharing a base name count separately.
    """
    return visible_paths(files, lines).agg(F.count("*").cast("bigint").alias("n_docs"))


def corpus_size_value(files: DataFrame, lines: DataFrame) -> int:
    """N as a Python int (a single aggregated row is fetched)."""
    return int(corpus_size(files, lines).first()["n_docs"])


def read_text_corpus(spark, paths, subfolders: bool = False) -> DataFrame:
    """Read plain text files as corpus lines: ``path, offset, line, read_at``.

    ``paths`` is a list of files, folders or globs; files in subfolders are read only
    with ``subfolders``.  Each file becomes one document named by its base name.  Lines end at LF, CR or CRLF
    and nowhere else; a line end that closes the file starts no further line.
    ``offset`` is the number of bytes in the file before the line, 0 for the first one.
    A byte order mark is not text, but counts in later offsets.

    Large files are read in pieces by many tasks, each up to an LF.  A line's offset is
    the length of the pieces before its own and of the lines before it in its piece.
    Jobs that don't use the offset don't pay for it.
    """
    if isinstance(paths, str):
        paths = [paths]
    text = spark.read.option("recursiveFileLookup", subfolders).text(list(paths), lineSep="\n")
    meta = F.col("_metadata")
    rows = text.select(
        meta["file_path"].alias("file"), meta["file_block_start"].alias("piece"), meta["file_size"].alias("file_size"),
        F.monotonically_increasing_id().alias("row"), F.col("value"),
    ).where(~is_hidden(F.col("file")))

    # A row ends at an LF; the CR before it, or at the end of the file, belongs to the same line end.
    closed = F.col("value").endswith("\r")
    inner = F.when(closed, F.substring("value", F.lit(1), F.length("value") - 1)).otherwise(F.col("value"))
    lines = rows.select("file", "piece", "row", closed.alias("closed"), F.size(F.split(inner, "\r")).alias("n"),
                        F.posexplode(F.split(inner, "\r")).alias("place", "line"))
    last = F.col("closed") & (F.col("place") == F.col("n") - 1)
    length = F.octet_length("line") + 1 + last.cast("int")
    before = Window.partitionBy("file", "piece").orderBy("row", "place").rowsBetween(Window.unboundedPreceding, -1)
    lines = lines.withColumn("inside", F.coalesce(F.sum(length).over(before), F.lit(0)))

    pieces = rows.groupBy("file", "piece").agg(F.sum(F.octet_length("value") + 1).alias("length"), F.max("file_size").alias("file_size"))
    earlier = Window.partitionBy("file").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    start, total = F.coalesce(F.sum("length").over(earlier), F.lit(0)), F.sum("length").over(Window.partitionBy("file"))
    # The reader drops a byte order mark, so such a file has three more bytes than its rows (one of which may lack its LF).
    mark = F.when((F.col("file_size") - total).isin(2, 3), 3).otherwise(0)
    pieces = pieces.select("file", "piece", start.alias("start"), mark.alias("mark"))

    offset = F.col("start") + F.col("inside")
    return lines.join(pieces, ["file", "piece"], "left").select(
        decoded_path(F.col("file")).alias("path"),
        F.when(offset > 0, offset + F.col("mark")).otherwise(0).cast("bigint").alias("offset"),
        "line", F.current_timestamp().alias("read_at"),
    )


def list_text_files(spark, paths, subfolders: bool = False) -> DataFrame:
    """The listing of plain text files: ``path, size_bytes, modified_at, owner``.

    Empty files are listed too, so they count in N.  Spark's file sources
    return no rows for an empty file, so sizes and times come from a
    ``binaryFile`` scan that never reads the content, the complete list of
    files from that scan's file index, and the status of the files it skipped
    (the empty ones) from the file system.
    """
    from lexica.sources.files import file_statuses

    if isinstance(paths, str):
        paths = [paths]
    scan = spark.read.format("binaryFile").option("recursiveFileLookup", subfolders).load(list(paths))
    read = scan.select(
        local_path(F.col("path")).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    every = spark.createDataFrame([(name,) for name in scan.inputFiles()], "path string").select(
        decoded_path(F.col("path")).alias("path")
    )
    skipped = [row["path"] for row in every.join(read, "path", "left_anti").collect()]
    empty = spark.createDataFrame(file_statuses(spark, skipped), "path string, size_bytes bigint, modified_at timestamp")
    return read.unionByName(empty).select("path", "size_bytes", "modified_at", F.lit(None).cast("string").alias("owner"))
