"""lexica: TF-IDF indexing and ranked keyword search as Spark DataFrame jobs.

The package turns corpus text into word counts, log-scaled term frequencies,
document frequencies and TF-IDF weights, stores reusable indexes, and answers
multi-term queries with documents ranked by summed weight.  Every step is a
DataFrame-to-DataFrame function built from Spark's own expressions, so Catalyst
plans, prunes and distributes the work; only the block-by-block matrix products
of document similarity run as NumPy inside Arrow-batched ``applyInPandas`` tasks.

Layout:

- ``functions``: column expressions (tokenizer, path parts, number parsing).
- ``sources``: fixed-schema table readers, stored text-line parsers and text sinks.
- ``operators``: the relational building blocks (counts, weights, search, ranking,
  statistics, sketches).
- ``plans``: whole jobs over a folder of project tables, each ``(spark, data_dir)``.
- ``streaming``: Structured Streaming versions of the indexing and request jobs.
- ``cli``: the word count, tf, index, search and rank commands over text folders.
"""

__version__ = "0.1.0"
