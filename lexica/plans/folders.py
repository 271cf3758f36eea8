"""The corpus described at every folder level.

Text is read once: each folder's own files are summarized first, and these small rows
are then added up for the folders above.  Vocabularies overlap, so their sizes can't be added;
mergeable sketches of them can.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexica.functions.text import line_pieces, lower_term, parent_folder
from lexica.plans.corpus import corpus_files, corpus_lines
from lexica.sources.corpus import read_corpus, visible_paths

SKETCH_SIZE = 16  # log2 of a sketch's cells; the error is then about 0.4%


def enclosing_folders(folder: Column) -> Column:
    """``folder``, every folder around it and the whole corpus (``''``)."""
    names = F.split(folder, "/")
    around = F.transform(names, lambda name, i: F.array_join(F.slice(names, F.lit(1), i + 1), "/"))
    return F.array_distinct(F.concat(F.array(F.lit("")), around))


def summarize_folders(files: DataFrame, lines: DataFrame) -> DataFrame:
    """``folder, n_files, n_lines, n_tokens, n_terms`` for every folder with a visible file at any depth.

    Empty files count; lines delivered twice count once.  ``n_terms`` is an estimate.
    """
    folder = parent_folder(F.col("path")).alias("folder")
    own_files = visible_paths(files, lines).groupBy(folder).agg(F.count("*").alias("n_files"))
    pieces = read_corpus(lines).select(folder, F.posexplode_outer(line_pieces(F.col("line"))).alias("place", "piece"))
    own_text = pieces.groupBy("folder").agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_lines"), F.count("piece").alias("n_tokens"),
        F.hll_sketch_agg(lower_term(F.col("piece")), F.lit(SKETCH_SIZE)).alias("terms"),
    )
    own = own_files.join(own_text, "folder", "left").withColumn("folder", F.explode(enclosing_folders(F.col("folder"))))
    n_terms = F.hll_sketch_estimate(F.hll_union_agg("terms"))
    return own.groupBy("folder").agg(
        F.sum("n_files").alias("n_files"), F.coalesce(F.sum("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(F.sum("n_tokens"), F.lit(0)).cast("bigint").alias("n_tokens"), F.coalesce(n_terms, F.lit(0)).cast("bigint").alias("n_terms"),
    )


def folder_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """``folder, n_files, n_lines, n_tokens, n_terms`` from the whole corpus down to single volumes."""
    return summarize_folders(corpus_files(spark, data_dir), corpus_lines(spark, data_dir))
