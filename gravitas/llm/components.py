"""Connected components and the search for links inside groups of candidates.

Everything here is joins and aggregations over tables of long ids. A group may hold a
third of all rows: no step lists all pairs of a group, and each step's result is written
to the shared checkpoint folder, so a lost executor repeats one step at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gravitas.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id in ``edges`` (a, b); component is the smallest id it reaches.

    A union-find by joins. Union: every id hooks to its smallest neighbour. Find: parents
    are replaced by their parents until nothing changes. Edges are then moved to the roots,
    which at least halves the ids left, and the two steps repeat until no edge is left.
    Edges from an id to itself and edges with a null end count for nothing.
    """
    edges = materialize(edges.select("a", "b").filter("a <> b").distinct(), "edges")
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        parent = materialize(both.groupBy(F.col("a").alias("id"))
                             .agg(F.least("id", F.min("b")).alias("root")), "parents")
        moved = True
        while moved:
            up = parent.select(F.col("id").alias("root"), F.col("root").alias("next"))
            step = materialize(parent.join(up, "root"), "parents")
            moved = not step.filter("next <> root").isEmpty()
            parent = step.select("id", F.col("next").alias("root"))
        if labels is None:
            labels = parent
        else:
            up = parent.select(F.col("id").alias("root"), F.col("root").alias("next"))
            labels = materialize(labels.join(up, "root", "left")
                                 .select("id", F.coalesce("next", "root").alias("root")), "labels")
        ends = [parent.select(F.col("id").alias(c), F.col("root").alias(f"{c}_root")) for c in "ab"]
        edges = materialize(edges.join(ends[0], "a").join(ends[1], "b")
                            .select(F.col("a_root").alias("a"), F.col("b_root").alias("b"))
                            .filter("a <> b").distinct(), "edges")
    return labels.select("id", F.col("root").alias("component"))


def least_overlap(percent: int, n: Column, m: Column) -> Column:
    """The fewest common members with which sets of sizes ``n`` and ``m`` are ``percent`` % similar."""
    return F.ceil(F.lit(percent) * (n + m) / F.lit(100.0 + percent) - F.lit(1e-6))


def parity_fields(bits: Column, words: int) -> list[Column]:
    """An array of parity bits as columns b0, b1 and so on, which compare faster than an array."""
    return [bits[k].alias(f"b{k}") for k in range(words)]


def may_be_similar(percent: int, x: Column, y: Column, words: int) -> Column:
    """Whether two sets can be ``percent`` % similar, from their sizes ``n`` and parity fields.

    Each member of a set flips one of 64 * ``words`` bits, so two sets differ in at least as many
    members as their bits differ.
    """
    n, m = x["n"], y["n"]
    apart = sum((F.bit_count(x[f"b{k}"].bitwiseXOR(y[f"b{k}"])) for k in range(words)), F.lit(0))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (apart <= n + m - 2 * least_overlap(percent, n, m))


def link_groups(members: DataFrame, possible: Callable[[Column, Column], Column],
                near: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(id, component) of the ids that ``near`` links inside the groups of ``members``.

    ``members`` has a row (key, id, rank, info) for each group ``key`` that an id is in.
    ``possible`` tells from two infos whether their ids can link through this group. ``near``
    gets candidate pairs (a, b, a_info, b_info) with a < b, some of them repeated, and returns
    the linked (a, b). First every id meets the id of the lowest ``rank`` in its group; if that
    is the most typical one, this joins nearly all of a group of near copies. Then only ids that
    are still in different components meet: in each group, those outside the component of its
    first id meet the whole group. So no link that could join two components is left out, and a
    group of near copies costs about as many pairs as it has members.
    """
    def pairs(df: DataFrame) -> DataFrame:
        """Pairs of x and y, with the smaller id as a."""
        swap = F.col("x.id") > F.col("y.id")
        return df.select(*[F.when(swap, F.col(f"{v}.{c}")).otherwise(F.col(f"{u}.{c}")).alias(name)
                           for name, u, v, c in (("a", "x", "y", "id"), ("b", "y", "x", "id"),
                                                 ("a_info", "x", "y", "info"), ("b_info", "y", "x", "info"))])

    group = Window.partitionBy("key")
    stars = (members.select(F.struct("id", "info").alias("x"),
                            F.min(F.struct("rank", "id", "info")).over(group).alias("y"))
             .filter((F.col("x.id") != F.col("y.id")) & possible(F.col("x.info"), F.col("y.info"))))
    links = materialize(near(pairs(stars)), "links")
    joined = connected_components(links)

    placed = (members.join(joined, "id", "left")
              .withColumn("component", F.coalesce("component", "id")))
    placed = materialize(
        placed.withColumn("main", F.min(F.struct("rank", "id", "component")).over(group)["component"])
        .withColumn("apart", F.max(F.col("component") != F.col("main")).over(group))
        .filter("apart").drop("apart"), "members")
    x = placed.filter("component <> main").select("key", F.struct("id", "info", "component").alias("x"))
    y = placed.select("key", "main", F.struct("id", "info", "component").alias("y"))
    rest = (x.join(y, "key").filter("x.component <> y.component and (y.component = main or x.id < y.id)")
            .filter(possible(F.col("x.info"), F.col("y.info"))))
    more = materialize(near(pairs(rest)), "links")
    return joined if more.isEmpty() else connected_components(links.unionByName(more))
