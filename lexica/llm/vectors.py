"""Nearest vectors by inner product: approximately by Hilbert windows, exactly by Voronoi cells.

Both searches deal the vectors to places and send each query to the places that
may hold an answer.  A place is searched by matrix products in tasks of bounded
size, and the best candidates of all places are merged.

Vectors that are null or empty, or hold null or non-finite components, take no
part.  Shorter vectors are padded with zeros.  Rows with equal ids count separately.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexica.llm.storage import stored

TASK_ROWS = 1 << 14  # vectors, and queries, that one task compares
SCORES = 1 << 20  # held at once

# Hilbert windows
ORDERINGS = 6
DIMENSIONS = 3  # of the projection that an ordering follows
BITS = 8  # of each projected coordinate
WINDOWS = 8  # of each ordering, with equal numbers of vectors
REACH = 1  # windows on each side that a query also searches
FULL_WINDOW = 10  # times the wanted neighbours that a window holds at least; a small table has fewer windows
SEED = 5

# Voronoi cells
PIVOTS = 64

RESULT = "query_row bigint, query_id bigint, row bigint, vec_id bigint, score double"


def usable_vectors(rows: DataFrame, column: str, scale: float | None = None) -> DataFrame:
    """``row, vec_id, vector, square`` of ``rows`` (vec_id and an array ``column``).

    ``vector`` holds doubles as binary, ``square`` is its squared length and
    ``row`` tells rows with equal ids apart.  With ``scale``, a component becomes
    the floor of ``scale`` times its value.
    """
    value = F.col(column).cast("array<double>")
    number = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))  # NaN is larger than infinity here
    usable = rows.where(value.isNotNull() & (F.size(value) > 0) & F.forall(value, number))
    length = usable.agg(F.max(F.size(column))).first()[0] or 0

    @F.arrow_udf("struct<vector: binary, square: double>")
    def packed(vectors: pa.Array) -> pa.Array:
        matrix = np.zeros((len(vectors), length))
        for i, vector in enumerate(vectors):
            values = vector.values.to_numpy()
            matrix[i, : len(values)] = values
        if scale is not None:
            matrix = np.floor(scale * matrix)
        return pa.StructArray.from_arrays(
            [pa.array([x.tobytes() for x in matrix], pa.binary()), pa.array((matrix * matrix).sum(axis=1))], ["vector", "square"]
        )

    numbered = usable.select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("bigint").alias("vec_id"),
                             packed(value).alias("packed"))
    return stored(numbered.select("row", "vec_id", "packed.*"), "vectors")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Packed vectors as rows."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(len(column), -1)


def best_in_task(data: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of ``data`` for each query but itself; ties go to smaller ids."""
    found: list[np.ndarray] = []
    scores: list[np.ndarray] = []
    if len(data) and len(queries):
        rows, ids, vectors = data["row"].to_numpy(), data["vec_id"].to_numpy(), matrix(data["vector"])
        own, wanted = queries["row"].to_numpy(), matrix(queries["vector"])
        step = max(1, SCORES // len(rows))
        for first in range(0, len(own), step):
            part = slice(first, first + step)
            product = wanted[part] @ vectors.T
            product[own[part, None] == rows] = -np.inf
            least = np.partition(product, -k, axis=1)[:, -k] if k < len(rows) else np.full(len(product), -np.inf)
            # Equal vectors may differ in a product's last bits, so near ties are scored again one by one.
            least -= 1e-9 * np.maximum(1, np.abs(least), where=np.isfinite(least), out=np.ones(len(least)))
            q, v = np.nonzero((product >= least[:, None]) & np.isfinite(product))
            exact = np.concatenate([np.zeros(0), *[
                (wanted[first + q[i : i + 65536]] * vectors[v[i : i + 65536]]).sum(axis=1) for i in range(0, len(q), 65536)
            ]])
            order = np.lexsort((ids[v], -exact, q))
            q, v, exact = q[order], v[order], exact[order]
            kept = np.arange(len(q)) - np.searchsorted(q, q) < k
            found.append(np.column_stack([first + q[kept], v[kept]]))
            scores.append(exact[kept])
    pairs = np.concatenate([np.zeros((0, 2), np.int64), *found])
    one, other = queries.take(pairs[:, 0]), data.take(pairs[:, 1])
    return pa.table({"query_row": one["row"], "query_id": one["vec_id"], "row": other["row"], "vec_id": other["vec_id"],
                     "score": np.concatenate([np.zeros(0), *scores])})


def search_places(data: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best vectors in the places it is sent to.

    Both tables have the columns place, row, vec_id and vector.  A place with many
    vectors or queries is split, and each part of the ones meets each part of the others.
    """
    parts = data.groupBy("place").agg(F.ceil(F.count("*") / TASK_ROWS).cast("int").alias("data_parts")).join(
        queries.groupBy("place").agg(F.ceil(F.count("*") / TASK_ROWS).cast("int").alias("query_parts")), "place"
    )
    parts = F.broadcast(stored(parts, "places"))  # a row for each place, whose number is fixed

    def part(count: str) -> Column:
        return F.pmod(F.xxhash64("row"), count)

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count).cast("bigint") - 1))

    columns = [F.col(name).alias(name) for name in ("row", "vec_id", "vector")]
    left = data.join(parts, "place").select("place", part("data_parts").alias("a"), every("query_parts").alias("b"), *columns)
    right = queries.join(parts, "place").select(F.col("place").alias("place"), every("data_parts").alias("a"), part("query_parts").alias("b"), *columns)
    task = ["place", "a", "b"]
    found = left.groupBy(task).cogroup(right.groupBy(task)).applyInArrow(lambda x, y: best_in_task(x, y, k), RESULT)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    ranked = found.dropDuplicates(["query_row", "row"]).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def hilbert_keys(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Place along a Hilbert curve of each row of whole coordinates below ``2 ** bits``."""
    one = np.uint64(1)
    axes = [x.astype(np.uint64) for x in coordinates.T]
    for level in range(bits - 1, 0, -1):  # undo the turns of the curve's inner squares
        bit = one << np.uint64(level)
        below = bit - one
        for i, axis in enumerate(axes):
            turned = (axis & bit) != 0
            swapped = np.where(turned, np.uint64(0), (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(turned, below, swapped)
            if i:
                axes[i] = axis ^ swapped
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(coordinates), np.uint64)
    for level in range(bits - 1, 0, -1):
        bit = one << np.uint64(level)
        flips ^= np.where((axes[-1] & bit) != 0, bit - one, np.uint64(0))
    keys = np.zeros(len(coordinates), np.uint64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = (keys << one) | (((axis ^ flips) >> np.uint64(level)) & one)
    return keys.astype(np.int64)


def approximate_neighbours(rows: DataFrame, column: str, is_query: Column, k: int, windows: int = WINDOWS,
                           orderings: int = ORDERINGS) -> DataFrame:
    """The ``k`` rows with about the largest inner products, for each row of ``rows`` where ``is_query`` holds.

    Several random projections each put all vectors in the order of a shifted
    Hilbert curve, cut into ``windows`` ranges of equal size.  A query searches its own range and the next
    ones on both sides in every ordering.  Zero vectors take no part.  Vectors
    without any clusters need a large share of all vectors for a high recall, which is what the defaults give;
    more windows suit clustered vectors.
    """
    vectors = usable_vectors(rows, column).where("square > 0")
    count, longest = vectors.agg(F.count("*"), F.coalesce(F.max("square"), F.lit(0.0))).first()
    windows = max(1, min(windows, count // (FULL_WINDOW * k)))
    random = np.random.default_rng(SEED)
    shifts = random.uniform(0, 0.5, (orderings, DIMENSIONS))
    seeds = random.integers(0, 1 << 31, orderings)

    def place_on_curves(vectors: pa.Array, squares: pa.Array, query: bool) -> pa.Array:
        # One more component makes all vectors equally long; then the largest inner product is the smallest distance.
        values = matrix(vectors)
        rest = np.zeros(len(values)) if query else np.sqrt(np.maximum(0, longest - squares.to_numpy()))
        values = np.column_stack([values, rest]) / np.sqrt(longest)
        keys = []
        for shift, seed in zip(shifts, seeds):
            directions = np.random.default_rng(seed).normal(size=(values.shape[1], DIMENSIONS))
            spread = 1 / (1 + np.exp(-1.7 * (values @ directions)))  # about even between 0 and 1
            keys.append(hilbert_keys(((spread / 2 + shift) * (1 << BITS)).astype(np.int64), BITS))
        flat = np.column_stack(keys).ravel()
        return pa.ListArray.from_arrays(pa.array(range(0, len(flat) + 1, orderings), pa.int32()), pa.array(flat))

    @F.arrow_udf("array<bigint>")
    def data_keys(vectors: pa.Array, squares: pa.Array) -> pa.Array:
        return place_on_curves(vectors, squares, False)

    @F.arrow_udf("array<bigint>")
    def query_keys(vectors: pa.Array, squares: pa.Array) -> pa.Array:
        return place_on_curves(vectors, squares, True)

    columns = ["row", "vec_id", "vector"]
    placed = vectors.select(*columns, F.posexplode(data_keys("vector", "square")).alias("ordering", "key"))
    cuts = [i / windows for i in range(1, windows)] or [1.0]  # nothing lies beyond the last key
    limits = placed.groupBy("ordering").agg(F.percentile_approx("key", cuts).alias("limits"))
    limits = F.broadcast(stored(limits, "window-limits"))  # a row for each ordering
    window = F.size(F.filter("limits", lambda limit: limit < F.col("key")))
    place = F.col("ordering") * windows
    data = placed.join(limits, "ordering").select((place + window).alias("place"), *columns)
    asked = vectors.where(is_query).select(*columns, F.posexplode(query_keys("vector", "square")).alias("ordering", "key"))
    own = F.least(window, F.lit(windows - 1))
    near = F.sequence(F.greatest(own - REACH, F.lit(0)), F.least(own + REACH, F.lit(windows - 1)))
    queries = asked.join(limits, "ordering").select("ordering", F.explode(near).alias("window"), *columns)
    return search_places(data, queries.select((place + F.col("window")).alias("place"), *columns), k)


def exact_neighbours(rows: DataFrame, column: str, is_query: Column, k: int, scale: float | None = None,
                     pivots: int = PIVOTS) -> DataFrame:
    """The ``k`` rows with the largest inner products, for each row of ``rows`` where ``is_query`` holds.

    Every vector belongs to the cell of its nearest pivot.  A query's product with
    a vector of a cell is at most that with the pivot plus the query's length times
    the cell's radius.  The query is sent only to cells where that reaches its ``k``-th best product with the pivots,
    which are vectors of the table themselves.  With ``scale``, components are first turned
    into whole numbers; products are then exact below 2 ** 53.
    """
    vectors = usable_vectors(rows, column, scale)
    chosen = vectors.orderBy(F.xxhash64("row"), "row").limit(pivots).collect()
    if not chosen:
        return search_places(*[vectors.select(F.lit(0).alias("place"), "row", "vec_id", "vector")] * 2, k)
    pivot_rows = np.array([row["row"] for row in chosen])
    centres = np.array([np.frombuffer(bytes(row["vector"])) for row in chosen])

    @F.arrow_udf("struct<place: int, distance: double>")
    def nearest_pivot(column: pa.Array) -> pa.Array:
        values = matrix(column)
        squares = (values**2).sum(axis=1)[:, None] - 2 * values @ centres.T + (centres**2).sum(axis=1)
        nearest = squares.argmin(axis=1)
        distance = np.sqrt(((values - centres[nearest]) ** 2).sum(axis=1))
        return pa.StructArray.from_arrays([pa.array(nearest, pa.int32()), pa.array(distance)], ["place", "distance"])

    placed = stored(vectors.select("row", "vec_id", "vector", nearest_pivot("vector").alias("cell")), "cells")
    data = placed.select("cell.place", "row", "vec_id", "vector")
    radii = np.full(len(chosen), -np.inf)  # of cells without vectors
    for cell in placed.groupBy("cell.place").agg(F.max("cell.distance").alias("radius")).collect():
        radii[cell["place"]] = cell["radius"]

    @F.arrow_udf("array<int>")
    def cells_to_search(column: pa.Array, rows: pa.Array) -> pa.Array:
        values = matrix(column)
        products = values @ centres.T
        others = np.where(rows.to_numpy()[:, None] == pivot_rows, -np.inf, products)
        least = np.sort(others, axis=1)[:, -k] if k <= len(centres) else np.full(len(values), -np.inf)
        most = products + np.sqrt((values**2).sum(axis=1))[:, None] * radii
        slack = 1e-9 * (1 + np.abs(products).max(axis=1))[:, None]
        return pa.array([np.flatnonzero(x) for x in (most >= least[:, None] - slack) & np.isfinite(radii)], pa.list_(pa.int32()))

    queries = vectors.where(is_query).select(F.explode(cells_to_search("vector", "row")).alias("place"), "row", "vec_id", "vector")
    return search_places(data, queries, k)
