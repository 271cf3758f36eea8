"""Turning corpus lines into term occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexica.functions.text import line_pieces, lower_term


def tokenize(corpus: DataFrame) -> DataFrame:
    """One row per term occurrence: ``path, offset, ordinal, doc_id, term``.

    ``corpus`` has ``path, offset, doc_id, line`` (see ``read_corpus``);
    ``ordinal`` is the 1-based place of the term in its line.
    """
    exploded = corpus.select(
        "path", "offset", "doc_id", F.posexplode(line_pieces(F.col("line"))).alias("pos", "piece")
    )
    return exploded.select(
        "path", "offset", (F.col("pos") + 1).cast("int").alias("ordinal"), "doc_id",
        lower_term(F.col("piece")).alias("term"),
    )


def doc_terms(corpus: DataFrame, *extra: str) -> DataFrame:
    """``doc_id, term`` (plus ``extra`` columns) for every term occurrence.

    Pieces are lower-cased after the explode, a plain expression that stays in
    whole-stage code generation (a lambda over the array would not).
    """
    pieces = corpus.select("doc_id", *extra, F.explode(line_pieces(F.col("line"))).alias("piece"))
    return pieces.select("doc_id", *extra, lower_term(F.col("piece")).alias("term"))
