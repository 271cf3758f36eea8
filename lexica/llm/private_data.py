"""Personal data in texts: emails, IP addresses, card and phone numbers with their positions.

Patterns for each kind find the plain cases.  These seed a bootstrap that finds
identifiers written in other ways: the word and the two words before the seeds become contexts, a
graph links contexts with the identifiers that follow them, and confidence
spreads along its links for some rounds.  Identifiers that follow only contexts
of high confidence are added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lexica.llm.storage import stored

WORD, GAP = r"[^\x20\x09-\x0D]", r"[\x20\x09-\x0D]"
# The rules, for Java's matcher.  Runs are possessive (++) and start at their first character, or where the
# last match ended (\G), so that a very long run takes linear time.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?=(?:[0-9][\x20-]?){11}[0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
OTHER = "other"
BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"  # a number up to 255

# Any word with a digit or an @ may be an identifier.
IDENTIFIER = rf"(?<!{WORD})[^\x20\x09-\x0D0-9@]*+[0-9@]{WORD}*+"
CONTEXTS = [rf"({WORD}+){GAP}+$", rf"({WORD}+{GAP}+{WORD}+){GAP}+$"]  # the word before, and the two words before
CONTEXT_CHARS = 80  # in which these words are looked for
ROUNDS = 3
CONFIDENCE = 0.9  # that a context, and an identifier after it, needs
SUPPORT = 5  # different seeds that a context needs


def _valid(kind: str, value: Column) -> Column:
    """The rules that a pattern can't state."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "card":
        last = F.length(digits)

        def luhn(place: Column) -> Column:  # the place from the right; every second digit counts double
            digit = F.substring(digits, last + 1 - place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
            return digit - F.when(digit > 9, 9).otherwise(0)

        total = F.aggregate(F.sequence(F.lit(1), last), F.lit(0), lambda sum_, place: sum_ + luhn(place))
        return F.when(last.between(12, 19), total % 10 == 0).otherwise(False)
    return F.lit(True)


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Each match with the text between it and the match before."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda gap, value: F.struct(
        F.lit(kind).alias("kind"), F.length(gap).alias("gap"), value.alias("value"),
        (F.right(gap, F.lit(CONTEXT_CHARS)) if kind == OTHER else F.lit("")).alias("before"),
    ))
    return F.when(text.rlike(pattern), pairs)


def _contexts(order: WindowSpec) -> Column:
    """The contexts of a word that may be an identifier; ``order`` has such words of a text in their order."""
    # Words without a digit or an @ are in the gaps, so two earlier matches with their gaps hold two words at least.
    word = F.concat("before", F.right("value", F.lit(CONTEXT_CHARS)))
    text = F.concat(F.lag(word, 2, "").over(order), F.lag(word, 1, "").over(order), "before")
    text = F.lower(F.right(text, F.lit(CONTEXT_CHARS)))
    return F.array_remove(F.array(*[F.regexp_extract(text, context, 1) for context in CONTEXTS]), "")


def identifiers(docs: DataFrame) -> DataFrame:
    """``row, doc_id, kind, start, end, value, contexts``: what the rules find, and other possible identifiers.

    The latter have the kind ``other`` and overlap nothing that a rule found.  ``contexts`` holds the word
    and the two words before, as far as there are any; it is null for what starts inside a word.
    ``row`` tells the rows of ``docs`` apart.  Failed matches stay with a null kind,
    and so does one row for a document without any, so that no document is lost.
    """
    every = [_matches(F.coalesce("text", F.lit("")), kind, pattern) for kind, pattern in {**PATTERNS, OTHER: IDENTIFIER}.items()]
    found = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
        F.flatten(F.array_compact(F.array(*every))).alias("matches"),
    )
    found = found.select("row", "doc_id", F.posexplode_outer("matches").alias("position", "match")).select("row", "doc_id", "position", "match.*")
    found = stored(found, "matches").repartition("row")

    length = F.length("value")
    in_order = Window.partitionBy("row", "kind").orderBy("position")
    upto = in_order.rowsBetween(Window.unboundedPreceding, 0)
    placed = found.withColumns({"end": F.sum(F.col("gap") + length).over(upto), "contexts": _contexts(in_order)})
    placed = placed.withColumn("start", F.col("end") - length)
    valid = reduce(lambda rest, kind: F.when(F.col("kind") == kind, _valid(kind, F.col("value"))).otherwise(rest), KINDS, F.lit(True))
    placed = placed.withColumn("kind", F.when(valid, F.col("kind")))

    order = Window.partitionBy("row").orderBy("start", "end", "kind")
    by_rule = F.col("kind") != OTHER
    ended = F.max(F.when(by_rule, F.col("end"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.min(F.when(by_rule, F.col("start"))).over(order.rowsBetween(1, Window.unboundedFollowing))
    covered = (F.col("kind") == OTHER) & ((ended > F.col("start")) | (begins < F.col("end")))
    # What a rule finds at the start of a word has that word's contexts.
    contexts = F.max(F.when(~by_rule, F.col("contexts"))).over(Window.partitionBy("row", "start"))
    return placed.withColumns({"covered": covered, "contexts": contexts}).select(
        "row", "doc_id", F.when(~F.coalesce("covered", F.lit(False)), F.col("kind")).alias("kind"),
        "start", "end", "value", "contexts",
    )


def learned_kinds(found: DataFrame) -> DataFrame:
    """``value, kind`` of other identifiers that are only found after contexts of one kind.

    ``found`` is a table of ``identifiers``.  A context's confidence in a kind is the mean confidence of
    the different identifiers after it: 1 for those that a rule found, and for the others the
    mean over their places in the round before.  A place counts as its best context does, the word
    or the two words before.  Contexts of fewer than ``SUPPORT`` seeds count nothing.
    """
    places = stored(found.where("kind is not null and size(contexts) > 0").select("contexts", "value", "kind").distinct(), "places")
    links = places.select(F.explode("contexts").alias("context"), "value", "kind").distinct()
    seeds = links.select("context", "value", (F.col("kind") != OTHER).alias("known"), *[
        (F.col("kind") == kind).cast("double").alias(kind) for kind in KINDS
    ])
    seeds = stored(seeds, "context-links")
    open_places = places.where(F.col("kind") == OTHER).select("value", "contexts", F.explode("contexts").alias("context"))
    links = seeds
    for _ in range(ROUNDS):
        supported = [F.when(F.sum(F.when(F.col("known"), F.col(kind))) >= SUPPORT, F.avg(kind)).otherwise(0.0).alias(kind) for kind in KINDS]
        contexts = links.groupBy("context").agg(*supported)
        others = seeds.where("not known").select("context", "value")
        best = open_places.join(contexts, "context").groupBy("value", "contexts").agg(*[F.max(kind).alias(kind) for kind in KINDS])
        scores = stored(best.groupBy("value").agg(*[F.avg(kind).alias(kind) for kind in KINDS]), "scores")
        links = seeds.where("known").unionByName(others.withColumn("known", F.lit(False)).join(scores, "value"))
    best = F.greatest(*[F.struct(F.col(kind).alias("confidence"), F.lit(kind).alias("kind")) for kind in KINDS])
    return scores.select("value", best.alias("best")).where(F.col("best.confidence") >= CONFIDENCE).select("value", "best.kind")


def find_private_data(docs: DataFrame) -> DataFrame:
    """``row, doc_id, rule_spans, spans`` for each row of ``docs`` (doc_id, text).

    A span is a struct (start, order of the kind, end, kind) in code points, the end exclusive; spans are
    sorted.  ``rule_spans`` holds those that the rules find, ``spans`` also the learned ones.
    A null text is an empty one; repeated rows are searched separately; other columns are ignored.
    """
    found = stored(identifiers(docs), "identifiers")
    learned = learned_kinds(found).withColumnRenamed("kind", "learned")
    by_rule = F.col("kind") != OTHER
    # An identifier without a learned kind has no span.
    kinds = found.join(learned, (found["value"] == learned["value"]) & (found["kind"] == OTHER), "left").select(
        "row", "doc_id", "start", "end", by_rule.alias("by_rule"), F.when(by_rule, F.col("kind")).otherwise(F.col("learned")).alias("kind")
    )
    place = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", place.alias("order"), "end", "kind"))
    return kinds.groupBy("row", "doc_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("by_rule"), span))).alias("rule_spans"),
        F.sort_array(F.collect_list(span)).alias("spans"),
    )


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
