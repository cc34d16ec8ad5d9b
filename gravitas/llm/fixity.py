"""Fixity audit of archive replicas with Merkle trees.

Each record of an archive file has a digest. Digests of an ordered range of offsets are hashed
together, ranges of ranges likewise, up to one root per file. Replicas with equal roots are
equal; below unequal roots, only branches that differ are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravitas.session import materialize

#: Bytes of an archive file under one lowest node, and nodes under each higher one.
RANGE_BYTES, FANOUT = 1 << 20, 16


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, "\n"), 256)


def record_digests(records: DataFrame) -> DataFrame:
    """(file, offset, length, digest) of each record; ``records`` has file, offset and content.

    Rows that repeat an offset make one entry, which tells their number, two of their digests and a sum over all.
    A null content counts as empty, with a digest of its own.
    """
    one = records.select("file", F.col("offset").cast("long"), F.coalesce(F.octet_length("content"), F.lit(0)).cast("long").alias("length"),
                         F.coalesce(F.sha2(F.col("content").cast("binary"), 256), F.lit("null")).alias("digest"))
    return one.groupBy("file", "offset").agg(
        F.max("length").alias("length"),
        F.when(F.count("*") == 1, F.min("digest")).otherwise(F.concat_ws(
            " ", F.min("digest"), F.max("digest"), F.count("*").cast("string"),
            F.sum(F.xxhash64("digest").cast("decimal(20,0)")).cast("string"))).alias("digest"))


def _up(nodes: DataFrame, size: int) -> DataFrame:
    """The nodes above ``nodes`` (file, node, digest), each over ``size`` neighbours."""
    child = F.struct("node", "digest")
    return nodes.groupBy("file", F.floor(F.col("node") / size).alias("up")).agg(
        F.sort_array(F.collect_list(child)).alias("below")).select(
        "file", F.col("up").alias("node"),
        _digest(F.transform("below", lambda c: F.concat_ws(" ", c["node"].cast("string"), c["digest"]))).alias("digest"))


def merkle_levels(digests: DataFrame, levels: int) -> list[DataFrame]:
    """Nodes of each level from the lowest ranges to the roots, from the result of record_digests."""
    nodes = [materialize(_up(digests.select("file", F.col("offset").alias("node"), "digest"), RANGE_BYTES), "merkle")]
    for _ in range(levels):
        nodes.append(materialize(_up(nodes[-1], FANOUT), "merkle"))
    return nodes


def _differences(a: DataFrame, b: DataFrame) -> DataFrame:
    """Nodes for which the sides a and b have other digests, or only one has any."""
    same = F.col("a.file").eqNullSafe(F.col("b.file")) & F.col("a.node").eqNullSafe(F.col("b.node"))
    return a.alias("a").join(b.alias("b"), same, "full").filter("not (a.digest <=> b.digest)")


def audit(original: DataFrame, copy: DataFrame) -> DataFrame:
    """The records in which two replicas of an archive differ.

    Both have a row for each record: file, offset (where it begins in the file) and content.
    Returns file, offset, problem (changed, missing or extra in the copy), length and
    copy_length (null where a side lacks the record). Equal replicas give no rows.
    """
    sides = [materialize(record_digests(r), "digests") for r in (original, copy)]
    last = max((s.agg(F.max("offset")).first()[0] or 0) for s in sides)
    levels = 0
    while last // RANGE_BYTES // FANOUT**levels:
        levels += 1
    trees = [merkle_levels(s, levels) for s in sides]
    suspects = None
    for level in range(levels, -1, -1):
        nodes = [t[level] for t in trees]
        if suspects is not None:
            nodes = [_below(n, suspects, FANOUT) for n in nodes]
        suspects = materialize(_differences(*nodes).select(
            *[F.coalesce(f"a.{k}", f"b.{k}").alias(k) for k in ("file", "node")]), "suspects")
    records = [_below(s.withColumnRenamed("offset", "node"), suspects, RANGE_BYTES) for s in sides]
    problem = (F.when(F.col("b.digest").isNull(), "missing").when(F.col("a.digest").isNull(), "extra").otherwise("changed"))
    return _differences(*records).select(
        F.coalesce("a.file", "b.file").alias("file"), F.coalesce("a.node", "b.node").alias("offset"), problem.alias("problem"),
        F.col("a.length").alias("length"), F.col("b.length").alias("copy_length"))


def _below(nodes: DataFrame, suspects: DataFrame, size: int) -> DataFrame:
    """The rows of ``nodes`` under the nodes of the level above that differ."""
    s = suspects.select(F.col("file").alias("of"), F.col("node").alias("up"))
    return nodes.join(s, nodes["file"].eqNullSafe(s["of"]) & F.floor(nodes["node"] / size).eqNullSafe(s["up"]), "left_semi")
