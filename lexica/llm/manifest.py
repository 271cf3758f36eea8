"""A Merkle manifest of a dataset: one root hash that vouches for every row.

Each row is a leaf, the leaves of a source form a tree, and the sources' roots form
one more tree above them.  Every node hashes up to three nodes below it.  A row's
path (the siblings met on the way to the root) proves that the row is in the
dataset, unchanged, to anyone who knows the root.

Trees are cut into aligned blocks of 3^7 leaves.  One task builds a block and appends
its nodes to a log in the order in which they are completed (a parent right after
its last child).  In such a log a node's place follows from the number of nodes in
the subtrees before it, so siblings are found by arithmetic, without an index.
The blocks' last nodes are the leaves of the next tier, until one node is left.
No task holds more than a block, however large a source is.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexica.functions.joins import join_small
from lexica.llm.storage import stored
from lexica.operators.ranking import global_positions, grouped_positions

FANOUT = 3
LEVELS = 7  # of a block, which so has up to 2187 leaves
DIGEST = 64  # characters of a hash as hexadecimal text
PATH = "array<struct<before: string, after: string>>"


def leaf_hash(*columns: str | Column) -> Column:
    """The hash of a row: each column as its UTF-8 length, ``:`` and its value, or ``-`` if it is null."""

    def part(column: str | Column) -> Column:
        text = (F.col(column) if isinstance(column, str) else column).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, columns)), 256)


def height(leaves: int) -> int:
    """Levels above the leaves until a single node is left; a lone leaf is its own root."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def log_position(level: int, index: int, leaves: int, levels: int) -> int:
    """Where a node stands in the log of a block with ``leaves`` leaves and ``levels`` levels above them.

    Completed before a node are all nodes of subtrees to its left and its own subtree.
    """
    first, end = index * FANOUT**level, min((index + 1) * FANOUT**level, leaves)
    own = sum(-(-end // FANOUT**below) for below in range(level + 1))
    return own + sum(first // FANOUT**above for above in range(level + 1, levels + 1)) - 1


def node_log(leaves: list[str], levels: int) -> str:
    """The hashes of a block's nodes, one after the other, in the order of their completion."""
    log: list[str] = []
    open_nodes: list[list[str]] = [[] for _ in range(levels + 1)]  # of each level, still without a parent

    def complete(node: str, level: int) -> None:
        log.append(node)
        open_nodes[level].append(node)
        if level < levels and len(open_nodes[level]) == FANOUT:
            close(level)

    def close(level: int) -> None:
        children = "".join(open_nodes[level])
        open_nodes[level].clear()
        complete(sha256(children.encode()).hexdigest(), level + 1)

    for leaf in leaves:
        complete(leaf, 0)
    for level in range(levels):
        if open_nodes[level]:
            close(level)
    return "".join(log)


def siblings(log: str, index: int, leaves: int, levels: int) -> list[dict[str, str]]:
    """The hashes before and after a leaf's ancestor in its run of up to three, for each level of a block."""
    path, width = [], leaves
    for level in range(levels):
        run = index - index % FANOUT

        def text(nodes: range) -> str:
            places = (DIGEST * log_position(level, node, leaves, levels) for node in nodes)
            return "".join(log[place : place + DIGEST] for place in places)

        path.append({"before": text(range(run, index)), "after": text(range(index + 1, min(run + FANOUT, width)))})
        index, width = index // FANOUT, -(-width // FANOUT)
    return path


def _build_blocks(nodes: DataFrame, levels: int) -> DataFrame:
    """``tree, block, size, hash, log`` for ``nodes`` (tree, index, size, hash); ``size`` is the tree's leaf count."""

    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        size = table["size"][0].as_py()
        log = node_log(table["hash"].to_pylist(), min(levels, height(size)))
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "size": [size], "hash": [log[-DIGEST:]], "log": [log]})

    blocks = nodes.select("tree", F.expr(f"index div {FANOUT**levels}").alias("block"), "index", "size", "hash")
    return blocks.groupBy("tree", "block").applyInArrow(build, "tree string, block bigint, size bigint, hash string, log string")


def _add_paths(nodes: DataFrame, folder: str, levels: int, tier: int = 0, tops: bool = False) -> DataFrame:
    """``nodes`` with ``path`` (to the last root) and ``roots`` (of the node's tree, then of the tree above it, if any).

    ``tops`` says that the nodes are already the roots of all trees.
    """
    spark = nodes.sparkSession
    log = f"{folder}/tier={tier}"
    _build_blocks(nodes, levels).write.parquet(log)
    blocks = spark.read.parquet(log)
    largest = blocks.agg(F.max("size")).first()[0] or 0
    width = FANOUT**levels
    if largest > width:
        upper = blocks.select("tree", F.col("block").alias("index"), F.ceil(F.col("size") / width).alias("size"), "hash")
        above = _add_paths(upper, folder, levels, tier + 1, tops).select("tree", F.col("index").alias("block"), "path", "roots")
    elif tops:
        above = blocks.select("tree", "block", F.array().cast(PATH).alias("path"), F.array("hash").alias("roots"))
    else:
        numbered = global_positions(blocks.select("tree", "hash"), [F.col("tree").asc()], "index")
        trees = numbered.select(F.lit("").alias("tree"), (F.col("index") - 1).alias("index"), F.lit(blocks.count()).cast("bigint").alias("size"),
                                "hash", F.col("tree").alias("below"))
        above = _add_paths(trees, folder, levels, tier + 1, True)
        above = above.select(F.col("below").alias("tree"), F.lit(0).cast("bigint").alias("block"), "path",
                             F.concat(F.array("hash"), "roots").alias("roots"))

    def extract(left: pa.Table, right: pa.Table) -> pa.Table:
        block = right.to_pylist()[0]
        count = left.num_rows
        steps = min(levels, height(block["size"]))
        paths = [siblings(block["log"], index % width, count, steps) + block["path"] for index in left["index"].to_pylist()]
        left = left.drop_columns("block").append_column("path", pa.array(paths, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))))
        return left.append_column("roots", pa.array([block["roots"]] * count, pa.list_(pa.string())))

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in nodes.schema)
    keyed = nodes.withColumn("block", F.expr(f"index div {FANOUT**levels}")).groupBy("tree", "block")
    logs = blocks.select("tree", "block", "size", "log").join(above, ["tree", "block"]).groupBy("tree", "block")
    return keyed.cogroup(logs).applyInArrow(extract, f"{schema}, path {PATH}, roots array<string>")


def merkle_paths(leaves: DataFrame, order: list[str], folder: str, levels: int = LEVELS) -> DataFrame:
    """``leaves`` (source, hash and others) with each row's ``path`` and the ``roots`` of its source and of all rows.

    Within a source, rows go by ``order`` and then by hash; sources go by name, a null source
    first.  Rows that repeat are leaves of their own.  The columns tree, index, size
    and block are used here and must not be among the others.  The
    nodes' logs are written to the new folder ``folder``, in blocks of ``levels`` levels.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = stored(leaves.withColumn("tree", tree), "leaves")
    places = [F.col(name).asc() for name in [*order, "hash"]]
    placed = grouped_positions(leaves, ["tree"], places, "index").withColumn("index", F.col("index") - 1)
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("size"))
    nodes = stored(join_small(placed, sizes, "tree"), "numbered-leaves")
    return _add_paths(nodes, folder, levels).drop("tree", "index", "size")


def folded(hash_: Column, path: Column) -> Column:
    """The root that follows from a leaf's hash and its path."""
    return F.aggregate(path, hash_, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_text(path: Column) -> Column:
    """All hashes of a path, from the lowest level up, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")
