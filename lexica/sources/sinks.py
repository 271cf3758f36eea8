"""Text sinks in the stored line formats.

- term tables (counts, tf, TF-IDF): ``term#####doc_id<TAB>value``
- scores: ``doc_id<TAB>score``
- rankings: ``doc_id<TAB>score`` in one file, best first

Every writer refuses an existing output folder (Spark's default save mode).
Doubles are written in Spark's string form, the shortest text that reads back
as the same double (``1.0`` for one, ``1.0E-4`` for small values).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_DELIMITER = "#####"


def term_key(term: Column, doc_id: Column) -> Column:
    """``term#####doc_id``: the text before the TAB of a term-table line."""
    return F.concat(term, F.lit(KEY_DELIMITER), doc_id)


def value_text(value: Column) -> Column:
    """A count or weight as stored text."""
    return value.cast("string")


def term_lines(df: DataFrame, value_col: str) -> DataFrame:
    """``key, value`` text columns of a term table (``value`` is the whole line)."""
    key = term_key(F.col("term"), F.col("doc_id"))
    return df.select(key.alias("key"), F.concat(key, F.lit("\t"), value_text(F.col(value_col))).alias("value"))


def write_term_table(df: DataFrame, path: str, value_col: str) -> None:
    """Write ``term#####doc_id<TAB>value`` lines, each file ordered by its keys.

    Only the lines inside each output file are sorted, so writing adds no
    shuffle.  Fails when ``path`` exists.
    """
    lines = term_lines(df, value_col).sortWithinPartitions("key").select("value")
    lines.write.mode("errorifexists").text(path)


def write_scores(scores: DataFrame, path: str) -> None:
    """Write ``doc_id<TAB>score`` lines in document-name order."""
    lines = scores.select(
        "doc_id", F.concat(F.col("doc_id"), F.lit("\t"), value_text(F.col("score"))).alias("value")
    )
    lines.orderBy("doc_id").select("value").write.mode("errorifexists").text(path)


def write_ranked(ranked: DataFrame, path: str, single_file: bool = True) -> None:
    """Write ``doc_id<TAB>score`` lines best first.

    ``ranked`` carries a ``position`` column.  With ``single_file`` the lines
    go to one file (a ranked result is read as one list); otherwise each part
    file holds a consecutive slice of the ranking.
    """
    lines = ranked.select(
        "position", F.concat(F.col("doc_id"), F.lit("\t"), value_text(F.col("score"))).alias("value")
    )
    if single_file:
        lines = lines.repartition(1).sortWithinPartitions("position")
    else:
        lines = lines.orderBy("position")
    lines.select("value").write.mode("errorifexists").text(path)
