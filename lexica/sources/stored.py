"""Parsers for text lines left by earlier counting, tf, index and search runs.

The stored lines arrive as rows ``path, line_no, line`` (one per line of a
part file).  A folder is the text before the last '/' of a path; it holds one
run's output.  Repeated deliveries of a (path, line_no) are identical, so each
is used once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexica.functions.numbers import is_decimal, parse_decimal, parse_weight
from lexica.functions.text import decoded_path, lower_term, parent_folder
from lexica.sources.sinks import KEY_DELIMITER


def unique_lines(lines: DataFrame, folder: str | None = None) -> DataFrame:
    """Each (path, line_no) once, optionally only the lines of one folder.

    The folder filter is a prefix test on ``path`` that the Parquet scan can
    use, followed by the exact folder comparison.
    """
    if folder is not None:
        prefix = folder + "/"
        lines = lines.where(F.col("path").startswith(prefix)).where(parent_folder(F.col("path")) == folder)
    return lines.select("path", "line_no", "line").dropDuplicates(["path", "line_no"])


def parse_term_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, parsed, term, doc_id, value, raw`` for every line.

    ``parsed`` is false for empty and misshapen lines (their other fields are
    null).  ``term`` is lower-cased like the tokenizer does.  ``value`` is the
    raw text as a double when it is a number (NaN and Infinity included), else
    null.
    """
    line = F.col("line")
    has_tab = F.instr(line, "\t") > 0
    staged = lines.select(
        "path",
        "line_no",
        "line",
        F.when(has_tab, F.substring_index(line, "\t", -1)).alias("_raw"),
        F.when(
            has_tab,
            F.expr("substring(line, 1, length(line) - length(substring_index(line, '\t', -1)) - 1)"),
        ).alias("_key"),
    )
    doc_id = F.substring_index(F.col("_key"), KEY_DELIMITER, -1)
    term = F.expr("substring(_key, 1, length(_key) - length(substring_index(_key, '#####', -1)) - 5)")
    parsed = (
        F.col("_key").isNotNull()
        & (F.instr(F.col("_key"), KEY_DELIMITER) > 0)
        & (F.instr(doc_id, "\t") == 0)
    )
    staged = staged.withColumn("parsed", F.coalesce(parsed, F.lit(False)))
    return staged.select(
        "path",
        "line_no",
        "line",
        "parsed",
        F.when(F.col("parsed"), lower_term(term)).alias("term"),
        F.when(F.col("parsed"), doc_id).alias("doc_id"),
        F.when(F.col("parsed"), parse_weight(F.col("_raw"))).alias("value"),
        F.when(F.col("parsed"), F.col("_raw")).alias("raw"),
    )


def read_term_table(lines: DataFrame, folder: str | None = None) -> DataFrame:
    """``path, line_no, term, doc_id, value, raw`` for every parsed line."""
    parsed = parse_term_lines(unique_lines(lines, folder)).where(F.col("parsed"))
    return parsed.select("path", "line_no", "term", "doc_id", "value", "raw")


def line_status(lines: DataFrame) -> DataFrame:
    """``path, line_no, line, status, term, doc_id, value`` for every line.

    status is 'empty' for an empty line, 'malformed' for another line that does
    not parse, 'bad_value' when it parses with a non-numeric value, else 'ok'.
    """
    parsed = parse_term_lines(lines)
    status = (
        F.when(F.col("line") == "", F.lit("empty"))
        .when(~F.col("parsed"), F.lit("malformed"))
        .when(F.col("value").isNull(), F.lit("bad_value"))
        .otherwise(F.lit("ok"))
    )
    return parsed.select("path", "line_no", "line", status.alias("status"), "term", "doc_id", "value")


def parse_score_lines(lines: DataFrame) -> DataFrame:
    """``path, line_no, line, malformed, doc_id, score`` for non-empty score lines.

    A line is split at TABs; it is malformed unless its second field, without
    surrounding spaces, is a decimal number with optional sign and exponent.
    Empty lines are dropped.
    """
    fields = F.split(F.col("line"), "\t", -1)
    second = F.when(F.size(fields) >= 2, F.element_at(fields, 2))
    good = F.coalesce(is_decimal(second), F.lit(False))
    return lines.where(F.col("line") != "").select(
        "path",
        "line_no",
        "line",
        (~good).alias("malformed"),
        F.element_at(fields, 1).alias("doc_id"),
        F.when(good, parse_decimal(second)).alias("score"),
    )


class MalformedScoresError(ValueError):
    """A stored search result holds a line that is not ``doc<TAB>number``."""


def read_scores(lines: DataFrame, folder: str) -> DataFrame:
    """``path, line_no, doc_id, score`` of one stored search result folder.

    Raises ``MalformedScoresError`` naming the first malformed line (by path
    and line number) when the folder holds one; then no rows are returned.
    """
    return checked_scores(unique_lines(lines, folder))


def checked_scores(lines: DataFrame) -> DataFrame:
    """``path, line_no, doc_id, score`` of score lines; raises on the first malformed one."""
    parsed = parse_score_lines(lines)
    bad = parsed.where(F.col("malformed")).orderBy("path", "line_no").select("path", "line_no", "line").first()
    if bad is not None:
        raise MalformedScoresError(
            f"malformed score line {bad['path']}:{bad['line_no']}: {bad['line']!r}"
        )
    return parsed.select("path", "line_no", "doc_id", "score")


def read_stored_files(spark, paths) -> DataFrame:
    """``path, line_no, line`` for text files written by earlier runs.

    ``paths`` is a list of files, folders or globs (a folder is one run's
    output).  This is the shape of the ``index_lines`` and ``score_lines``
    tables, so every parser above reads real folders too.  ``line_no`` is the
    exact 1-based line number within its file, even when a large file is read
    by several tasks: each task's piece of a file is counted, the counts of the
    earlier pieces of the same file are summed, and every line adds its place
    within its own piece.  Only one small row per piece is exchanged.
    """
    from lexica.functions.joins import join_small

    if isinstance(paths, str):
        paths = [paths]
    text = spark.read.text(list(paths))
    rows = text.select(
        decoded_path(F.col("_metadata.file_path")).alias("path"),
        F.col("_metadata.file_block_start").alias("_piece"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    pieces = rows.groupBy("path", "_piece").agg(F.count("*").alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("path").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("path", "_piece", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = join_small(rows, starts, ["path", "_piece"])
    line_no = F.col("_before") + (F.col("_row") - F.col("_first")) + 1
    return numbered.select("path", line_no.cast("bigint").alias("line_no"), "line")
