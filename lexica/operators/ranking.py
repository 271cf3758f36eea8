"""Total orders over result rows that never funnel an unbounded group into one task.

Rows are range-partitioned by their sort keys over many tasks and fixed in the
shared checkpoint folder, so every later pass sees the same rows in the same
partitions.  Each partition is counted (one small row per partition), and a
row's position is its place inside its partition plus the rows of the
partitions before it.  Rankings within groups share one such sort, so a hot
group costs many tasks, not one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexica.functions.joins import join_small
from lexica.session import fixed

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _sorted_places(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` sorted across tasks and fixed, with each row's partition and place in it (from 0)."""
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return fixed(df.orderBy(*order)).withColumn("_pid", F.spark_partition_id()).withColumn("_local", local)


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column following the total order ``order``."""
    placed = _sorted_places(df, order)
    counts = {row["_pid"]: row["count"] for row in placed.groupBy("_pid").count().collect()}  # one row per partition
    offsets = [0]
    for pid in range(max(counts, default=0)):
        offsets.append(offsets[-1] + counts.get(pid, 0))
    before = F.element_at(F.array(*[F.lit(offset).cast("bigint") for offset in offsets]), F.col("_pid") + 1)
    return placed.withColumn(name, before + F.col("_local") + 1).drop("_pid", "_local")


def grouped_positions(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                      name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column ranking rows within each group; ``groups`` hold no nulls.

    After one sort over (groups, order), every partition holds consecutive
    pieces of one or more groups.  Each piece is counted (at most partitions +
    groups rows); a row's position is the rows of its group in earlier
    partitions plus its place within its own piece.
    """
    placed = _sorted_places(df, [*[F.col(g).asc() for g in groups], *order])
    pieces = placed.groupBy("_pid", *groups).agg(F.count("*").alias("_n"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("_pid", *groups, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    position = F.col("_before") + F.col("_local") - F.col("_first") + 1
    numbered = join_small(placed, starts, ["_pid", *groups]).withColumn(name, position.cast("bigint"))
    return numbered.select(*df.columns, name)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a per-partition group limit before
    the shuffle, so at most k rows per group and map task are exchanged.
    """
    window = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(window))
    return ranked.where(F.col(name) <= k)
