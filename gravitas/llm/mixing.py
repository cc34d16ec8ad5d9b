"""Mix sources to target weights by hash thresholds.

Every document has a fixed pseudo-random position in its source. A source that may give part
of its words gives the documents below a threshold, found from word counts by position
bucket: only the bucket that the budget falls into is looked at more closely. Thresholds are
nested, so a larger budget keeps all that a smaller one takes, and nothing is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from gravitas.session import materialize

BLACK = r"[^\x20\x09-\x0D]+"
# Positions have 60 bits; each level of the search looks at 12 more of them.
POSITION_BITS, LEVEL_BITS = 60, 12
COPY = "number of the copy in the mix"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(BLACK)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """A row for each source: source, source_size and target.

    Sources in code point order, null last, weigh ``weights`` in turn and share the total size.
    No target passes ``most`` times its source; what is over is shared again by weight. Sources
    that reach their caps at the same share count alike, in any order.
    """
    turn = F.lit(list(map(float, weights)))
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row for each source
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(turn, (F.row_number().over(order) - 1) % len(weights) + 1))
               .withColumn("cap", F.lit(float(most)) * F.col("source_size")))
    # By cap per weight, the first sources are full; the others get the same share per weight.
    fill = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    left = F.sum("source_size").over(every) - F.coalesce(
        F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    share = left / F.sum("weight").over(fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    sources = sources.withColumn("per_cap", F.col("cap") / F.col("weight")).withColumn("share", share)
    # The share falls from the first source that its cap leaves room for, so the largest one holds for all of them.
    level = F.max(F.when(F.col("per_cap") >= F.col("share"), F.col("share"))).over(every)
    return sources.select("source", "source_size", F.least("cap", F.coalesce(level * F.col("weight"), "cap")).alias("target"))


def position(docs: DataFrame) -> Column:
    """A row's fixed pseudo-random position in its source; equal rows share one."""
    return F.xxhash64(docs["doc_id"], docs["source"], docs["text"]).bitwiseAND((1 << POSITION_BITS) - 1)


def source_plan(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3) -> tuple[DataFrame, int]:
    """What a mix takes of each source: the rows of the plan, and how many low bits of a position it ignores.

    ``sizes`` has source, size and position. The plan has a row for each source: source,
    source_size, target, full (whole repeats), and, for the part beyond them, the last bucket of
    positions at and whether it is in (more). A part comes within half a document of its budget.
    """
    full = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    plan = materialize(source_targets(sizes, weights, most).withColumn("full", full), "targets")
    # What is left of each source's budget within the bucket of positions that begin with prefix.
    search = plan.select("source", (F.col("target") - F.col("full") * F.col("source_size")).alias("budget"),
                         F.lit(0).cast("long").alias("prefix"))
    shift = POSITION_BITS
    while shift > 0:
        inside, shift = shift, shift - LEVEL_BITS
        s = search.select(F.col("source").alias("of"), "budget", "prefix")
        buckets = (sizes.join(s, sizes["source"].eqNullSafe(s["of"]) & (F.shiftright("position", inside) == F.col("prefix")))
                   .groupBy("source", "budget", F.shiftright("position", shift).alias("bucket"))
                   .agg(F.sum("size").alias("size"), F.count("*").alias("documents")))
        so_far = Window.partitionBy("source").orderBy("bucket")
        buckets = buckets.withColumn("before", F.sum("size").over(so_far) - F.col("size"))
        # The last bucket that begins within the budget.
        search = materialize(buckets.filter("before <= budget").groupBy("source").agg(
            F.max_by(F.struct((F.col("budget") - F.col("before")).alias("budget"), F.col("bucket").alias("prefix"),
                              "size", "documents"), "bucket").alias("at")).select("source", "at.*"), "thresholds")
        if search.filter("documents > 1").isEmpty():
            break
    # The document at the threshold goes in if that brings the source nearer to its target.
    bound = search.select(F.col("source").alias("of"), F.col("prefix").alias("at"), (F.col("budget") * 2 > F.col("size")).alias("more"))
    plan = plan.join(bound, plan["source"].eqNullSafe(bound["of"]), "left").drop("of")
    return materialize(plan, "plan"), shift


def repeats(plan: DataFrame, place: Column, shift: int) -> Column:
    """How often the mix takes a row at this position of the plan's source."""
    part, at = F.shiftright(place, shift), plan["at"]
    inside = (part < at) | ((part == at) & plan["more"])
    return (plan["full"] + F.when(inside, 1).otherwise(0)).cast("long")


def _sizes(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                   position(docs).alias("position")), "sizes")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How many words of each document a mix with the given source weights takes.

    ``docs`` needs doc_id, text and source; other columns are ignored. Returns a row per input
    row: doc_id, source, size (words), source_size, target (of its source), taken (size times
    the repeats) and repeats. A source whose target exceeds its size is repeated whole, and in
    part for the remainder. A null source is a source of its own; a null text has no words.
    """
    sizes = _sizes(docs)
    plan, shift = source_plan(sizes, weights, most)
    times = repeats(plan, sizes["position"], shift)
    return sizes.join(plan, sizes["source"].eqNullSafe(plan["source"])).select(
        "doc_id", sizes["source"], "size", "source_size", "target", (F.col("size") * times).alias("taken"), times.alias("repeats"))


def mixed(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: int = 3) -> DataFrame:
    """The rows of ``docs`` that the mix takes, each as often as it is repeated, with all columns."""
    plan, shift = source_plan(_sizes(docs), weights, most)
    times = repeats(plan, position(docs), shift)
    taken = docs.join(plan, docs["source"].eqNullSafe(plan["source"])).filter(times > 0)
    copies = F.explode(F.sequence(F.lit(1), times))
    return taken.select(*[docs[c] for c in docs.columns], copies.alias(COPY)).drop(COPY)
