"""Documents linked by the Jaccard similarity of their word shingles, exactly.

1. Documents with equal shingle sets form one class; from here on a class is one row.
2. In any order of all shingles, two similar sets share several of the first
   shingles of each.  So a set that shares fewer of its own with any other sets
   is alone.  Without these sets others share less, and some of them drop out
   too.  What is left forms candidate clusters of sets that share enough with one
   another; phrases that many sets share by chance don't join them to one cluster.
3. Each cluster is searched by a signature tree.  A node holds the OR of its
   sets' bitmaps and their range of sizes, which bound the overlap of any set of
   one node with any of another.  Two nodes are compared part by part only while
   the bound allows a link and their sets are not connected yet.  Sets are
   compared exactly at the leaves.
4. Large clusters are split into blocks of similar sizes; tasks compare pairs of
   blocks, and the links of all tasks are joined to components at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexica.llm.components import connected_components
from lexica.llm.storage import pieces, stored, summed
from lexica.llm.words import chunks, mixed, word_hashes, word_spans

SHINGLE_WORDS = 5
SIMILARITY = 80  # percent of the union that two linked sets share at least
COUNTERS = 1 << 20  # approximate shingle frequencies; they order shingles and never decide a link
COMMON = 5  # percent of a set's size: the first shingles that it has in common with any similar set
LEAST_COMMON = 8  # these shingles in a small set, so that a phrase or two shared by chance link nothing
PEELINGS = 2  # times that sets with too few shared shingles drop out
PAIRED = 128  # sets that hold a shingle, at most, for their pairs to be counted
BLOCK_SHINGLES = 1 << 20  # of a cluster that one block holds, 8 MB
LEAST_WEIGHT = 512  # shingles that a smaller set counts as in a block, as comparing it takes time too
FILTER_BITS = 26  # of a key that are looked up: at most 2**20 numbers of 64 flags, however many keys there are
PLACES = np.random.default_rng(7).integers(1, 1 << 62, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's shingles.

    A text with fewer words than a shingle has one, of all its words; a text
    without words, and a null, has none.
    """
    for data, bounds in chunks(texts):
        begins, ends = word_spans(data, bounds)
        words = word_hashes(data, begins, ends)
        first = np.searchsorted(begins, bounds)
        count = max(0, len(words) - SHINGLE_WORDS + 1)
        shingles = np.zeros(count, np.uint64)
        for place in range(SHINGLE_WORDS):
            shingles += words[place : place + count] * PLACES[place]
        shingles = mixed(shingles)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(shingles[a : b - SHINGLE_WORDS + 1])
            elif b > a:
                yield mixed((words[a:b] * PLACES[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield shingles[:0]


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """About how many documents hold each shingle, by the first bits of its hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int32)
        for batch in batches:
            for shingles in shingle_sets(batch["text"]):
                np.add.at(counts, _counter(shingles), 1)
        yield pieces(counts, 64)

    return summed(docs.select("text").mapInArrow(count, "piece int, numbers binary"), "int32", COUNTERS)


def _long_lists(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()), pa.array(values))


def _document_key() -> Column:
    return F.xxhash64("doc_id", "text")


def document_sets(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``key, doc_id, n_shingles, set_id, rare`` for each of ``docs`` (doc_id, text).

    ``set_id`` is equal for equal sets and null without words.  ``rare`` holds the
    rarest shingles, as many as it takes to share ``COMMON`` percent of its size with every
    similar set, and at least ``LEAST_COMMON`` if both have so many in common.
    """
    counts = docs.sparkSession.sparkContext.broadcast(shingle_counts(docs))

    @F.arrow_udf("struct<n_shingles: bigint, set_id: bigint, rare: array<bigint>>")
    def summarize(texts: pa.Array) -> pa.Array:
        sizes, ids, rare = [], [], []
        for shingles in shingle_sets(texts):
            sizes.append(len(shingles))
            ids.append(int(mixed(mixed(shingles).sum(keepdims=True)).view(np.int64)[0]) if len(shingles) else None)
            different = len(shingles) - -(-similarity * len(shingles) // 100)  # at most, from a similar set
            needed = different + max(LEAST_COMMON, len(shingles) * COMMON // 100)
            order = np.argsort(counts.value[_counter(shingles)], kind="stable")  # ties: by hash
            rare.append(shingles[order[:needed]])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), _long_lists(rare)], ["n_shingles", "set_id", "rare"]
        )

    sets = docs.select(_document_key().alias("key"), F.col("doc_id").cast("bigint").alias("doc_id"), summarize("text").alias("set"))
    return stored(sets.select("key", "doc_id", "set.*"), "document-sets")


class SignatureTree:
    """Shingle sets in a binary tree whose nodes bound the overlap of what they hold."""

    def __init__(self, sets: list[np.ndarray], similarity: int):
        self.sets, self.similarity = sets, similarity
        self.sizes = np.array([len(x) for x in sets])
        self.parts = np.arange(len(sets))  # equal for sets that are connected
        bits = 1 << max(8, int(2 * self.sizes.max()).bit_length())
        self.signatures: dict[tuple[int, int], np.ndarray] = {}
        self.lost: dict[tuple[int, int], int] = {}
        for i, shingles in enumerate(sets):
            places = (shingles & np.uint64(bits - 1)).astype(np.int64)
            flags = np.zeros(bits, bool)
            flags[places] = True
            self.signatures[i, i + 1] = np.packbits(flags).view(np.uint64)
            self.lost[i, i + 1] = len(shingles) - int(flags.sum())  # shingles that share a bit with another

    def _build(self, a: int, b: int) -> None:
        if b - a > 1:
            middle = (a + b) // 2
            self._build(a, middle)
            self._build(middle, b)
            self.signatures[a, b] = self.signatures[a, middle] | self.signatures[middle, b]
            self.lost[a, b] = max(self.lost[a, middle], self.lost[middle, b])

    def _may_link(self, x: tuple[int, int], y: tuple[int, int]) -> bool:
        """Whether a set of ``x`` can be similar to one of ``y``: its overlap must reach the share of the union."""
        small_x, small_y = self.sizes[slice(*x)].min(), self.sizes[slice(*y)].min()
        most = min(self.sizes[slice(*x)].max(), self.sizes[slice(*y)].max())
        least_overlap = self.similarity * (small_x + small_y) / (100 + self.similarity)
        if most < least_overlap or most * 100 < self.similarity * max(small_x, small_y):
            return False
        shared = int(np.bitwise_count(self.signatures[x] & self.signatures[y]).sum())
        return shared + min(self.lost[x], self.lost[y]) >= least_overlap

    def link(self, x: tuple[int, int], y: tuple[int, int]) -> None:
        """Connect all similar pairs of one set of ``x`` and one of ``y``; these ranges are equal or apart."""
        self._build(*x)
        self._build(*y)
        stack = [(x, y)]
        while stack:
            x, y = stack.pop()
            parts = self.parts[slice(*x)]
            if (x == y and x[1] - x[0] == 1) or ((parts == parts[0]).all() and (self.parts[slice(*y)] == parts[0]).all()):
                continue
            if x != y and not self._may_link(x, y):
                continue
            if x[1] - x[0] == y[1] - y[0] == 1:
                shared = len(np.intersect1d(self.sets[x[0]], self.sets[y[0]], assume_unique=True))
                if 100 * shared >= self.similarity * (self.sizes[x[0]] + self.sizes[y[0]] - shared):
                    self.parts[self.parts == self.parts[y[0]]] = self.parts[x[0]]
                continue
            halves = [[(a, (a + b) // 2), ((a + b) // 2, b)] if b - a > 1 else [(a, b)] for a, b in (x, y)]
            pairs = [(v, w) for v in halves[0] for w in halves[1]]
            if x == y:
                pairs = [pairs[1], pairs[0], pairs[3]]  # each half by itself first
            stack.extend(pairs)


def candidate_links(sets: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) that connect every two similar sets, and few others.

    ``sets`` has set_id, n_shingles and ``rare``.  Two sets are linked when they share enough
    of their first shingles with each other.  A shingle of very many sets links them to
    the smallest of them instead, as there would be too many pairs.
    """
    # How many first shingles a set shares at least with any similar one, which may be smaller and so share fewer.
    different = F.floor(F.col("n_shingles") * ((100 - similarity) / 100) + 1e-6)
    few_common = F.least(F.lit(LEAST_COMMON), F.size("rare") - different)
    least = F.greatest(F.lit(1), few_common, F.floor(F.col("n_shingles") * (similarity * COMMON / 10000) - 1e-6)).cast("int")
    links = sets.select("set_id", "n_shingles", least.alias("least"), F.explode("rare").alias("shingle"))
    for _ in range(PEELINGS):
        shingles = links.groupBy("shingle").agg(F.min("set_id").alias("first"), F.max("set_id").alias("last"))
        shingles = stored(shingles.where("first < last").select("shingle"), "shared-shingles")
        shared = stored(links.join(shingles, "shingle").distinct(), "shared-links")
        enough = shared.groupBy("set_id", "least").agg(F.count("*").alias("n")).where("n >= least")
        links = shared.join(enough.select("set_id"), "set_id", "left_semi")
    holders = links.groupBy("shingle").agg(F.min("set_id").alias("hub"), F.count("*").alias("holders"))
    links = stored(links.join(holders, "shingle"), "remaining-links")
    hubs = links.where(F.col("holders") > PAIRED).select(F.col("set_id").alias("a"), F.col("hub").alias("b"))

    few = links.where(F.col("holders") <= PAIRED)
    one = few.select("shingle", F.col("set_id").alias("a"), F.col("n_shingles").alias("size_a"), F.col("least").alias("least_a"))
    other = few.select("shingle", F.col("set_id").alias("b"), F.col("n_shingles").alias("size_b"), F.col("least").alias("least_b"))
    smaller, larger = F.least("size_a", "size_b"), F.greatest("size_a", "size_b")
    pairs = one.join(other, "shingle").where((F.col("a") > F.col("b")) & (smaller * 100 >= larger * similarity))
    pairs = pairs.groupBy("a", "b", F.greatest("least_a", "least_b").alias("least")).agg(F.count("*").alias("n")).where("n >= least")
    return hubs.unionByName(pairs.select("a", "b"))


def cluster_tasks(candidates: DataFrame, similarity: int) -> DataFrame:
    """Add ``tasks`` to ``candidates`` (cluster, set_id, n_shingles): those in which a set is compared, each a name and a side.

    A small cluster is one task.  A large one is split by size and set_id into
    blocks; each two blocks whose sizes allow links are the sides of a task.  Blocks are
    bounded by their shingles and by their number of sets.
    """
    # Sets of similar sizes differ by at most one size class.
    size_class = F.floor(F.log("n_shingles") / float(np.log(101 / similarity))).cast("int")
    candidates = candidates.withColumn("size_class", size_class)
    classes = candidates.groupBy("cluster", "size_class").agg(F.sum(F.greatest("n_shingles", F.lit(LEAST_WEIGHT))).alias("shingles"))
    large = classes.groupBy("cluster").agg(F.sum("shingles").alias("total")).where(F.col("total") > BLOCK_SHINGLES).select("cluster")
    parts = F.ceil(F.col("shingles") / BLOCK_SHINGLES).cast("int")
    blocks = stored(classes.join(large, "cluster").select("cluster", "size_class", parts.alias("parts")), "blocks")

    every = blocks.select("cluster", "size_class", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    block = F.struct("size_class", "part")
    pairs = every.select("cluster", block.alias("one")).join(every.select("cluster", block.alias("other")), "cluster")
    pairs = pairs.where("other.size_class - one.size_class in (0, 1) and one <= other")
    name = F.concat_ws("-", "one.size_class", "one.part", "other.size_class", "other.part")
    sides = pairs.select("cluster", name.alias("task"), F.explode(F.array_distinct(F.array(
        F.struct("one.*", F.lit(0).alias("side")), F.struct("other.*", (F.col("one") != F.col("other")).cast("int").alias("side"))
    ))).alias("block"))
    tasks = sides.groupBy("cluster", "block.size_class", "block.part").agg(F.collect_list(F.struct("task", "block.side")).alias("tasks"))

    split = candidates.join(blocks, ["cluster", "size_class"], "left").withColumn("part", F.pmod("set_id", "parts").cast("int"))
    whole = F.array(F.struct(F.lit("").alias("task"), F.lit(0).alias("side")))
    return split.join(tasks, ["cluster", "size_class", "part"], "left").withColumn("tasks", F.coalesce("tasks", whole))


def linked_sets(sets: DataFrame, similarity: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of each task; ``sets`` has cluster, task, side, set_id and shingles."""

    def search(table: pa.Table) -> pa.Table:
        ids, sides = table["set_id"].to_numpy(), table["side"].to_numpy()
        found = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        # Similar sets often share their smallest hash, so they become neighbours in the tree.
        order = sorted(range(len(ids)), key=lambda i: (sides[i], found[i][0], ids[i]))
        tree = SignatureTree([found[i] for i in order], similarity)
        middle = int((sides == 0).sum())
        if 0 < middle < len(ids):
            tree.link((0, middle), (middle, len(ids)))
        else:
            tree.link((0, len(ids)), (0, len(ids)))
        ids = ids[order]
        return pa.table({"a": ids, "b": ids[tree.parts]})

    return sets.groupBy("cluster", "task").applyInArrow(search, "a bigint, b bigint").where("a != b")


def likely_members(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``rows`` (key, ...) whose key is in ``keys`` (key), and a few others.

    Only flags for the first bits of the keys are sent to every task, so their size is bounded.
    """
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    word, bit = F.shiftright(place, 6), place.bitwiseAND(F.lit(63)).cast("int")
    flags = keys.groupBy(word.alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), bit)).alias("flags"))
    return rows.withColumn("word", word).join(F.broadcast(flags), "word").where(F.getbit("flags", bit) == 1).drop("word", "flags")


def document_groups(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``key, doc_id, n_shingles, group`` for each of ``docs`` (doc_id, text).

    ``key`` is a hash of the row's doc_id and text; ``group`` is equal for
    documents that links connect, and null without words.
    """
    documents = document_sets(docs, similarity)
    clusters = connected_components(candidate_links(documents.where("set_id is not null"), similarity))

    # The full sets of candidates come from one document for each, whose text is read again.
    chosen = documents.join(clusters, F.col("set_id") == F.col("node")).groupBy("set_id", "n_shingles", F.col("component").alias("cluster")).agg(
        F.min("key").alias("key")
    )
    chosen = stored(cluster_tasks(stored(chosen, "candidates"), similarity), "cluster-tasks")

    @F.arrow_udf("binary")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([x.tobytes() for x in shingle_sets(texts)], pa.binary())

    texts = likely_members(docs.select(_document_key().alias("key"), "text"), chosen.select("key"))
    texts = texts.join(chosen.select("key", "cluster", "set_id", "tasks").hint("merge"), "key")
    sets = texts.select("cluster", "set_id", "tasks", shingles("text").alias("shingles"))
    sets = sets.select("cluster", "set_id", "shingles", F.inline("tasks"))
    linked = connected_components(linked_sets(sets, similarity))
    return documents.join(linked, F.col("set_id") == F.col("node"), "left").select(
        "key", "doc_id", "n_shingles", F.coalesce("component", "set_id").alias("group")
    )


def near_duplicates(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each of ``docs`` (doc_id, text).

    Documents are linked when they share at least ``similarity`` percent of all
    different shingles of both.  ``component_id`` is the smallest doc_id that
    links reach, the document's own included.  A null text, or one without words,
    has no links.  A null doc_id is only ever a component's id if no member has
    another.  Repeated rows are linked like other copies; other columns are ignored.
    """
    documents = stored(document_groups(docs, similarity), "document-groups")
    first = documents.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("first"))
    return documents.join(first, "group", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Rows of ``docs`` with all their columns: one document of each group, that with the smallest doc_id.

    Documents without words stay; rows that repeat a document's id and text don't.
    """
    documents = stored(document_groups(docs, similarity), "document-groups")
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key"))["key"]
    kept = documents.where("group is not null").groupBy("group").agg(smallest.alias("key")).select("key")
    kept = kept.unionByName(documents.where("group is null").select("key").distinct())
    rows = docs.select(_document_key().alias("key"), F.struct("*").alias("document"))
    return rows.join(kept, "key").dropDuplicates(["key"]).select("document.*")
