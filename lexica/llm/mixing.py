"""How often to repeat each document so that every source takes its share of a mix.

Entropy balancing looks for the document rates that stay closest to one copy
each (by relative entropy over documents) while every source's words add up to
its target.  The solution tilts rates exponentially by size,
``rate = exp(multiplier * size)``, up to the most copies allowed.  The multipliers
minimise a convex dual.  Each document belongs to one source, so a Newton step
needs two sums over each source's documents; the executors compute them for all
sources at once, from a table of how many documents have each size.  Rates are
then rounded to whole copies such that a source misses its target by a few words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexica.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)  # of the sources in code point order, repeating
BUDGET = 1.5  # words in the mix for every word in the corpus
MOST_COPIES = 2
NEWTON_STEPS = 60  # at most; a few are enough unless single documents hold much of a source
CLOSE = 1e-4  # of a target: a source this near takes no more steps
SLICE_ROWS = 50_000  # documents of one source that one task puts in order

_EARLIER = (Window.unboundedPreceding, -1)


def _document_key() -> Column:
    """Equal for repeated rows, which therefore get equal copies."""
    return F.xxhash64("doc_id", "source", "text")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                   most: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to ``sizes`` (source, source_size).

    Sources weigh ``weights`` in code point order, null last, and share ``budget``
    times all words.  No target exceeds ``most`` times its source's size; the
    excess goes to the others by weight.  The sources with the fewest words per
    weight fill up first, so one pass in that order finds all full ones.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source"))
    place = ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place))
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    everything, earlier = Window.partitionBy(), filling.rowsBetween(*_EARLIER)
    words_left = F.sum("source_size").over(everything) * budget - F.coalesce(F.sum("source_size").over(earlier), F.lit(0)) * most
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    shares = weighted.withColumn("share", words_left / weight_left)
    full = F.col("share") * F.col("weight") >= F.col("source_size") * most
    # The first source that doesn't fill up has the share that holds for all after it.
    common = F.max(F.when(~full, F.col("share"))).over(everything)
    return shares.withColumn("common", common).select(
        *sizes.columns,
        F.when(full, F.col("source_size") * float(most)).otherwise(F.col("common") * F.col("weight")).alias("target"),
    )


def tilted_rate(multiplier: Column, size: Column, most: int) -> Column:
    """Copies of a document, before rounding."""
    return F.least(F.exp(multiplier * size), F.lit(float(most)))


def multipliers(counts: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``group, multiplier``: how strongly each source's rates depend on size, by Newton's method.

    ``counts`` has group, size and documents, the number of the source's documents of that size; ``targets`` has
    group, source_size and target.  Bounds around each multiplier close in with every step; one that would leave
    them goes to their middle instead.
    """
    share = F.log(F.col("target") / F.col("source_size"))
    most_words = F.col("source_size") * float(most)
    state = stored(targets.where("target > 0").select(
        "group", "target", F.when(F.col("target") >= most_words, math.log(most)).otherwise(0.0).alias("multiplier"), F.least(share, F.lit(0.0)).alias("low"),
        F.when(share > 0, math.log(most)).otherwise(0.0).alias("high"), F.lit(False).alias("close"),
    ), "multipliers")
    for _ in range(NEWTON_STEPS):
        rate = tilted_rate(F.col("multiplier"), F.col("size"), most)
        words = F.col("size") * F.col("documents") * rate
        sums = counts.join(state.where("not close"), "group").groupBy("group").agg(
            *(F.first(name).alias(name) for name in state.columns[1:-1]),
            (F.sum(words) - F.first("target")).alias("excess"), F.sum(F.when(rate < most, words * F.col("size"))).alias("slope"),
        )
        sums = sums.withColumn("low", F.when(F.col("excess") < 0, F.col("multiplier")).otherwise(F.col("low")))
        sums = sums.withColumn("high", F.when(F.col("excess") > 0, F.col("multiplier")).otherwise(F.col("high")))
        newton, half = F.col("multiplier") - F.col("excess") / F.nullif(F.col("slope"), F.lit(0.0)), (F.col("low") + F.col("high")) / 2
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        close = F.abs("excess") <= F.col("target") * CLOSE
        moved = sums.withColumn("close", close).withColumn(
            "multiplier", F.when(close, F.col("multiplier")).when(inside, newton).otherwise(half)
        )
        state = stored(state.where("close").unionByName(moved.select(state.columns)), "multipliers")
        if state.where("not close").isEmpty():
            break
    return state.select("group", "multiplier")


def _words_up_to(rows: DataFrame, *by: str, words: str = "size") -> DataFrame:
    """Add ``up_to``: the ``words`` of all rows with the same ``by`` up to each row's key.

    ``rows`` has key, slice and the column ``words``.  Slices are consecutive pieces of the order, each sorted by one task.
    """
    slices = rows.groupBy(*by, "slice").agg(F.sum(words).alias("words"))
    before = F.coalesce(F.sum("words").over(Window.partitionBy(*by).orderBy("slice").rowsBetween(*_EARLIER)), F.lit(0))
    order = Window.partitionBy(*by, "slice").orderBy("key")
    within = F.sum(words).over(order.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    placed = rows.withColumn("within", within).join(slices.select(*by, "slice", before.alias("before")), [*by, "slice"])
    return placed.withColumn("up_to", F.col("before") + F.col("within")).drop("before", "within")


def filling_sizes(spare: DataFrame) -> DataFrame:
    """``group, together, size, words``: how many words documents of each size add to close their source's gap.

    ``spare`` has a row (group, gap, together, size) for each document that can still be added;
    ``together`` counts the words of all rows that repeat it.  The longest that fit come first, until none
    fits.  One more is added if exceeding the gap by it comes closer.
    """
    rows_each = F.col("together") / F.col("size")
    sizes = spare.where(F.col("together") < 2 * F.col("gap")).groupBy("group", "together", "size").agg(
        F.first("gap").alias("gap"), F.round(F.count("*") / rows_each).cast("bigint").alias("documents")
    )
    every = sizes.groupBy("group").agg(
        F.first("gap").alias("gap"), F.sort_array(F.collect_list(F.struct("together", "size", "documents")), asc=False).alias("sizes")
    )
    kind = "struct<together: bigint, size: bigint, words: bigint>"
    start = F.struct(F.col("gap").cast("double").alias("gap"), F.array().cast(f"array<{kind}>").alias("filled"), F.lit(None).cast(kind).alias("next"))

    def fill(state: Column, x: Column) -> Column:
        fitting = F.greatest(F.lit(0), F.least(F.floor(state["gap"] / x["together"]), x["documents"]))
        words = fitting * x["together"]
        added = F.struct(x["together"].alias("together"), x["size"].alias("size"), words.alias("words"))
        one = F.struct(x["together"].alias("together"), x["size"].alias("size"), x["together"].alias("words"))
        return F.struct(
            (state["gap"] - words).alias("gap"),
            F.when(fitting > 0, F.array_append(state["filled"], added)).otherwise(state["filled"]).alias("filled"),
            F.when(fitting < x["documents"], one).otherwise(state["next"]).alias("next"),  # the shortest that is left
        )

    def finish(state: Column) -> Column:
        closer = state["next"]["together"] < 2 * state["gap"]
        return F.when(closer, F.array_append(state["filled"], state["next"])).otherwise(state["filled"])

    filled = every.select("group", F.inline(F.aggregate("sizes", start, fill, finish)))
    return filled.groupBy("group", "together", "size").agg(F.sum("words").alias("words"))


def exchanges(copies: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """``group, key, change``: for each source one document that loses a copy and one that gains one.

    ``copies`` has group, key, size, together, target and copies.  The two are those whose sizes differ most
    nearly by what the source still lacks, or has too much.  Sources that no exchange improves have no rows.
    """
    gaps = copies.groupBy("group").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("gap"))
    single = copies.where((F.col("size") > 0) & (F.col("together") == F.col("size")))  # repeated rows stay equal
    sizes = single.groupBy("group", "size").agg(
        F.min(F.when(F.col("copies") > 0, F.col("key"))).alias("loses"), F.min(F.when(F.col("copies") < most, F.col("key"))).alias("gains")
    )
    sizes = stored(sizes.join(gaps, "group"), "exchangeable-sizes")
    offers = sizes.where("gains is not null").select("group", F.col("size").cast("double").alias("place"), F.struct("size", "gains").alias("offer"))
    wishes = sizes.where("loses is not null").select(
        "group", (F.col("size") + F.col("gap")).alias("place"), F.struct("size", "loses", "gap").alias("wish")
    )
    up_to_place = Window.partitionBy("group").orderBy("place", F.col("wish").isNotNull())
    both = offers.unionByName(wishes, allowMissingColumns=True).withColumn("offer", F.last("offer", ignorenulls=True).over(up_to_place))
    left = F.col("wish.gap") - (F.col("offer.size") - F.col("wish.size"))
    better = both.where("wish is not null").withColumn("left", left).where(F.col("left") < F.abs("wish.gap"))
    best = better.groupBy("group").agg(F.min(F.struct("left", "wish.loses", "offer.gains")).alias("best"))
    changes = F.array(F.struct(F.col("best.loses").alias("key"), F.lit(-1).alias("change")),
                      F.struct(F.col("best.gains").alias("key"), F.lit(1).alias("change")))
    return best.select("group", F.inline(changes))


def document_copies(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                    most: int = MOST_COPIES) -> DataFrame:
    """One row for each of ``docs`` (doc_id, source, text) with its number of ``copies``.

    Returns ``key, doc_id, source, size, source_size, target, copies``; sizes and
    targets are in words.  Every document gets the whole part of its rate.  One more
    copy goes to documents drawn by a hash, with the rest of the rate as probability, while the target
    allows the next one, then to the longest that fit into the gap until none does.  At last
    each source exchanges a copy of one document for one of another if that comes closer.
    The selection is the same in every run.  Null is a source of its own; a null text
    has no words; repeated rows get equal copies; other columns are ignored.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sizes = stored(docs.select(
        _document_key().alias("key"), F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("source").cast("string").alias("source"), words.alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("group"),  # the source without nulls
    ), "document-sizes")

    counts = stored(sizes.groupBy("group", "source", "size").agg(F.count("*").alias("documents")), "size-counts")
    totals = counts.groupBy("group", "source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size"), F.sum("documents").alias("documents")
    )
    targets = stored(source_targets(totals, weights, budget, most).drop("source"), "source-targets")
    sources = targets.join(multipliers(counts, targets, most), "group", "left")

    slice_ = F.floor((F.col("key") / 2.0**64 + 0.5) * F.ceil(F.col("documents") / SLICE_ROWS))
    rows = sizes.join(sources, "group").withColumn("slice", slice_)
    rate = F.coalesce(tilted_rate(F.col("multiplier"), F.col("size"), most), F.lit(0.0))
    rows = rows.withColumn("rate", rate).withColumn("whole", F.floor(F.col("rate") + 1e-9))
    drawn = F.xxhash64("key") / 2.0**64 + 0.5 < F.col("rate") - F.col("whole")
    rows = stored(rows.withColumn("drawn", F.when(drawn, F.col("size")).otherwise(0)).drop("multiplier", "rate"), "tilted-rates")
    missing = rows.groupBy("group").agg((F.first("target") - F.sum(F.col("size") * F.col("whole"))).alias("missing"))
    repeated = F.sum("size").over(Window.partitionBy("group", "slice", "key"))
    placed = _words_up_to(rows.withColumn("together", repeated), "group", words="drawn").join(missing, "group")
    extra = (F.col("drawn") > 0) & (F.col("up_to") <= F.col("missing"))
    rounded = stored(placed.withColumn("extra", extra).drop("up_to", "drawn"), "rounded-copies")

    taken = F.coalesce(F.sum(F.when(F.col("extra"), F.col("size"))), F.lit(0))
    gaps = stored(rounded.groupBy("group").agg((F.first("missing") - taken).alias("gap")), "gaps")
    spare = rounded.where((F.col("size") > 0) & ~F.col("extra") & (F.col("whole") < most))
    filling = stored(filling_sizes(spare.join(gaps, "group")), "filling-sizes")
    of_size = ["group", "together", "size"]
    chosen = _words_up_to(spare.select(*of_size, "key", "slice").join(filling, of_size), *of_size)
    chosen = stored(chosen.where("up_to <= words").select("group", "key").distinct(), "filling-documents")

    filled = rounded.join(chosen.withColumn("fills", F.lit(True)), ["group", "key"], "left")
    more = F.col("extra") | F.coalesce("fills", F.lit(False))
    copies = stored(filled.withColumn("copies", F.col("whole") + more.cast("int")), "filled-copies")
    exchanged = copies.join(exchanges(copies, most), ["group", "key"], "left")
    return exchanged.select(
        "key", "doc_id", "source", "size", "source_size", "target",
        (F.col("copies") + F.coalesce("change", F.lit(0))).cast("int").alias("copies"),
    )


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget: float = BUDGET,
                  most: int = MOST_COPIES) -> DataFrame:
    """The mix: rows of ``docs`` with all their columns, each as often as ``document_copies`` says."""
    copies = document_copies(docs, weights, budget, most).where("copies > 0").select("key", "copies").distinct()
    keyed = docs.select(F.struct("*").alias("document"), _document_key().alias("key"))
    repeated = keyed.join(copies, "key").select("document", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("document.*")
