"""Ranking without funnelling a whole group (or the whole table) through one task.

A window with no partition key sorts the whole input in a single task. Here the
distinct values are first counted (ties collapse map-side), cut into value
buckets at approximate quantiles, and ranked inside their bucket; each bucket
adds the count of all rows in higher buckets. The quantile boundaries are
``buckets - 1`` numbers and the bucket totals at most ``buckets`` rows, so their
size is fixed by the parameter, not by the data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def rank_desc(df: DataFrame, value: str, name: str = "rank", buckets: int = 256) -> DataFrame:
    """Add ``name`` = 1 + the number of rows whose ``value`` is larger (ties share a rank).

    Rows with a NULL value get a NULL rank.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    probs = [i / buckets for i in range(1, buckets)]
    # The boundaries are fetched once (buckets - 1 numbers) and fixed as a literal, so
    # every branch below, and every task retry, sees the same buckets.
    found = counts.select(F.percentile_approx(value, probs, 10000)).first()[0] or []
    bounds = F.array(*[F.lit(float(b)) for b in found]) if found else F.array().cast(
        "array<double>")
    with_bucket = counts.withColumn(
        "_bucket", F.size(F.filter(bounds, lambda b: b < F.col(value).cast("double")))
    )
    per_bucket = with_bucket.groupBy("_bucket").agg(F.sum("_n").alias("_bn"))
    higher = per_bucket.withColumn(
        "_above",
        F.coalesce(
            F.sum("_bn").over(
                Window.orderBy(F.col("_bucket").desc()).rowsBetween(
                    Window.unboundedPreceding, -1
                )
            ),
            F.lit(0),
        ),
    ).select("_bucket", "_above")
    inside = Window.partitionBy("_bucket").orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = (
        with_bucket.join(higher, "_bucket")
        .withColumn("_greater", F.coalesce(F.sum("_n").over(inside), F.lit(0)))
        .select(value, (F.lit(1) + F.col("_above") + F.col("_greater")).cast("int").alias(name))
    )
    return df.join(ranked, value, "left")


# Width in metres of the distance bands used to number rows within a scenario.
DISTANCE_BAND_M = 50.0
# Band of NULL distances when they sort last.
_LAST_BAND = 2**62


def row_number_by_distance(df: DataFrame, group: str, distance: str, tie: str, name: str,
                           *, nulls_first: bool = False,
                           band_m: float = DISTANCE_BAND_M) -> DataFrame:
    """Add ``name`` = position of the row in its group ordered by (distance, tie), from 1.

    Equivalent to ``row_number()`` over the group, but a group is never sorted
    in one task: rows are cut into fixed-width distance bands (monotone in the
    distance, so equal distances share a band), numbered inside each
    (group, band), and offset by the row counts of the group's earlier bands.
    Those counts are one row per band, so their size follows the spread of the
    distances, not the number of rows.
    """
    d = F.col(distance)
    band = F.when(d.isNull(), F.lit(-1 if nulls_first else _LAST_BAND)).otherwise(
        F.floor(d / F.lit(band_m))).cast("long")
    rows = df.withColumn("_band", band)
    before = F.sum("_n").over(
        Window.partitionBy(group).orderBy("_band").rowsBetween(Window.unboundedPreceding, -1))
    offsets = (
        rows.groupBy(group, "_band").agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_before", F.coalesce(before, F.lit(0)))
        .drop("_n")
    )
    order = d.asc_nulls_first() if nulls_first else d.asc_nulls_last()
    inside = Window.partitionBy(group, "_band").orderBy(order, F.col(tie))
    return (
        rows.join(offsets, [group, "_band"])
        .withColumn(name, (F.row_number().over(inside) + F.col("_before")).cast("int"))
        .drop("_band", "_before")
    )


def _sorted_ranges(df: DataFrame, group: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """``df``, written in order of group and ``order``, with each row's range of the sort and its place in it."""
    place = F.monotonically_increasing_id()  # the number of the range, then that of the row in it
    return materialize(df.sort(*group, *order).withColumn("_place", place), "sorted").withColumn(
        "_range", F.shiftright("_place", 33))


def _with_value_before(rows: DataFrame, group: Sequence[str], value: Column, merge: Callable[[Column | str], Column]) -> DataFrame:
    """``rows`` with _first, the first place of the row's group in its range, and _before, what
    ``merge`` makes of the group's values in all ranges before."""
    before = Window.partitionBy(*[f"_of_{g}" for g in group]).orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range and each group that begins in it.
    ranges = rows.groupBy(F.col("_range").alias("_of"), *[F.col(g).alias(f"_of_{g}") for g in group]).agg(
        F.min("_place").alias("_first"), merge(value).alias("_merged")).withColumn("_before", merge("_merged").over(before))
    same = F.col("_range") == F.col("_of")
    for g in group:
        same &= F.col(g).eqNullSafe(F.col(f"_of_{g}"))
    return rows.join(ranges, same)


def number_in_order(df: DataFrame, group: Sequence[str], order: Sequence[str | Column], name: str) -> DataFrame:
    """Add ``name`` = position of the row in its group by ``order``, from 1; the table is written sorted.

    Equivalent to ``row_number()`` over the group, for groups of any size: Spark sorts all rows by
    group and ``order`` over ranges that it fits to the data, and each range's first rows go on
    with the count of their group's rows in the ranges before. Rows that ``order`` leaves equal
    come in any order. A NULL group is a group of its own.
    """
    rows = _with_value_before(_sorted_ranges(df, group, order), group, F.lit(1), F.sum)
    number = F.col("_place") - F.col("_first") + F.coalesce("_before", F.lit(0)) + 1
    return rows.select(*df.columns, number.alias(name))


def running(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
            merge: Callable[[Column | str], Column], values: Mapping[str, Column]) -> DataFrame:
    """Add to each row the ``merge`` (sum, min or max) of ``values`` over it and all rows before it in its group.

    ``values`` maps the new columns' names to what is merged; NULLs count for nothing. As in
    :func:`number_in_order`, no group is ever sorted or merged in one task.
    """
    both = F.struct(*[v.alias(n) for n, v in values.items()])
    rows = _sorted_ranges(df.withColumn("_values", both), group, order)
    inside = Window.partitionBy("_range", *group).orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    add = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), "min": F.least, "max": F.greatest}[merge.__name__]
    for name in values:
        value = F.col("_values")[name]
        rows = _with_value_before(rows, group, value, merge).withColumn(name, add(merge(value).over(inside), F.col("_before"))).drop(
            "_of", "_first", "_merged", "_before", *[f"_of_{g}" for g in group])
    return rows.select(*df.columns, *values)
