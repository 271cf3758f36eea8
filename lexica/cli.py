"""The five text-folder commands, run as Spark jobs.

    python -m lexica wordcount <input>... --out <folder>
    python -m lexica tf        <input>... --out <folder>
    python -m lexica tfidf     <input>... --tf-out <folder> --out <folder>
    python -m lexica search    <index folder> --out <folder> [--rejected-out <folder>] <term>...
    python -m lexica rank      <scores folder> --out <folder>

Inputs are files, folders or globs of plain text; one file is one document,
named by its base name.  ``wordcount``, ``tf`` and ``tfidf`` write
``term#####doc<TAB>value`` lines; ``search`` writes ``doc<TAB>score`` lines in
document-name order; ``rank`` writes one file of ``doc<TAB>score`` lines, best
first.  Every command refuses an output folder that exists.  N, the corpus
size used by idf, is the number of input files, empty ones included.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from lexica.functions.text import base_name, is_hidden
from lexica.operators import search as search_ops
from lexica.operators import weights as weight_ops
from lexica.operators.ranking import global_positions
from lexica.sources import corpus as corpus_src
from lexica.sources import stored as stored_src
from lexica.session import fixed
from lexica.sources.sinks import write_ranked, write_scores, write_term_table


def _counts(spark: SparkSession, inputs):
    # Files in a folder are never delivered twice, so no line has to be looked for again.
    lines = corpus_src.read_text_corpus(spark, inputs)
    return weight_ops.doc_word_count(lines.select(base_name(F.col("path")).alias("doc_id"), "line"))


def word_count(spark: SparkSession, inputs, out: str) -> None:
    """Write every term's count in every document."""
    write_term_table(_counts(spark, inputs), out, "cnt")


def term_frequency(spark: SparkSession, inputs, out: str) -> None:
    """Write every term's log-scaled frequency in every document."""
    write_term_table(weight_ops.term_frequency(_counts(spark, inputs)), out, "tf")


def tfidf(spark: SparkSession, inputs, tf_out: str, out: str) -> None:
    """Write the tf lines, then (only after they succeeded) the TF-IDF lines."""
    listing = corpus_src.list_text_files(spark, inputs)
    n_docs = listing.where(~is_hidden(F.col("path"))).select("path").distinct().count()
    tf = fixed(weight_ops.term_frequency(_counts(spark, inputs)))
    write_term_table(tf, tf_out, "tf")
    write_term_table(weight_ops.tfidf_weights(tf, max(n_docs, 1)), out, "tfidf")


def search(spark: SparkSession, index: str, terms, out: str, rejected_out: str | None = None) -> None:
    """Write ``doc<TAB>score`` for the documents holding any query term.

    Matched lines whose weight is not a number add nothing; they are written to
    ``rejected_out`` as ``doc<TAB>weight`` lines when it is given.
    """
    rows = stored_src.read_term_table(stored_src.read_stored_files(spark, index))
    weights = rows.select("term", "doc_id", F.col("value").alias("tfidf"))
    write_scores(search_ops.search(weights, list(terms)), out)
    if rejected_out:
        rejected = search_ops.match_terms(rows.where(F.col("value").isNull()), list(terms), "raw")
        rejected.select(F.concat_ws("\t", "doc_id", F.coalesce("raw", F.lit("")))).write.text(rejected_out)


def rank(spark: SparkSession, scores: str, out: str) -> None:
    """Write one stored search result, best score first (ties by name, descending)."""
    parsed = stored_src.checked_scores(stored_src.read_stored_files(spark, scores))
    order = [F.col("score").desc(), F.col("doc_id").desc()]  # the full score, not a rounded one
    write_ranked(global_positions(parsed.select("doc_id", "score"), order), out)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m lexica", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    for name in ("wordcount", "tf"):
        command = commands.add_parser(name)
        command.add_argument("inputs", nargs="+")
        command.add_argument("--out", required=True)
    command = commands.add_parser("tfidf")
    command.add_argument("inputs", nargs="+")
    command.add_argument("--tf-out", required=True)
    command.add_argument("--out", required=True)
    command = commands.add_parser("search")
    command.add_argument("index")
    command.add_argument("terms", nargs="*")
    command.add_argument("--out", required=True)
    command.add_argument("--rejected-out")
    command = commands.add_parser("rank")
    command.add_argument("scores")
    command.add_argument("--out", required=True)
    return parser


def run(spark: SparkSession, argv) -> None:
    """Run one command given its arguments (without the program name)."""
    args = _parser().parse_args(list(argv))
    if args.command == "wordcount":
        word_count(spark, args.inputs, args.out)
    elif args.command == "tf":
        term_frequency(spark, args.inputs, args.out)
    elif args.command == "tfidf":
        tfidf(spark, args.inputs, args.tf_out, args.out)
    elif args.command == "search":
        search(spark, args.index, args.terms, args.out, args.rejected_out)
    else:
        rank(spark, args.scores, args.out)


def main() -> None:
    from lexica.session import build_session

    _parser().parse_args(sys.argv[1:])  # usage errors and --help need no Spark session
    spark = build_session(app_name="lexica")
    try:
        run(spark, sys.argv[1:])
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
