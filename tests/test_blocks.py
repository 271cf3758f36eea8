"""Blocks of postings hold the word counts, and searches that skip blocks find the same documents."""

import os
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from lexica.plans import blocks


def test_search_skips_blocks(spark, out_dir):
    # One word in all of 5,000 documents, much more often in the documents from 3,000 to 3,020.
    number = F.col("id")
    counts = spark.range(5000).select(F.lit("the").alias("term"), F.format_string("d%05d", number).alias("doc_id"),
                                      F.when(number.between(3000, 3020), 500 + number).otherwise(1 + number % 3).alias("cnt"))
    rare = spark.createDataFrame([("rare", "d00007", 1), ("rare", "d03005", 2)], "term string, doc_id string, cnt bigint")
    stored = blocks.write_blocks(counts.unionByName(rare), 5000, f"{out_dir}/store")
    found = blocks.search_blocks(spark, f"{out_dir}/store", ["the", "rare"], 1).collect()
    assert [row["doc_id"] for row in found] == ["d03005"]
    kept, _ = blocks.promising_blocks(stored, 5000, 1)
    assert kept.where("term = 'the'").count() < 10 < stored.where("term = 'the'").count()
