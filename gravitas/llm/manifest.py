"""Merkle manifest of a dataset, kept in blocks with a van Emde Boas layout.

Leaves are hashed up in runs of eight. The tree is cut into blocks, aligned subtrees of a few
thousand leaves; the roots of one level of blocks are the leaves of the next, up to one root.
Inside a block the nodes are stored by halving its height again and again: first the top half,
then each subtree below it, laid out likewise. Nodes near each other in the tree are then near
each other in memory at every scale, and a node's address follows from its depth and number.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gravitas.functions.ranking import number_in_order
from gravitas.llm.bpe import Batches
from gravitas.session import materialize

FANOUT = 8
#: Levels of nodes in a full block: 4,096 leaves and all above them.
LEVELS = 5
BLOCK = FANOUT ** (LEVELS - 1)
#: Leaves whose proofs go to Spark in one batch.
ROWS = 1024

PATH = "array<struct<left: string, right: string>>"


def leaf(*values: Column) -> Column:
    """Digest of a row: each value as its UTF-8 length, a colon and the value; null as a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def tree_size(levels: int) -> int:
    """Nodes of a complete tree with that many levels."""
    return (FANOUT**levels - 1) // (FANOUT - 1)


def address(depth: int, node: np.ndarray, levels: int) -> np.ndarray:
    """Where the layout of a tree with ``levels`` levels keeps the given nodes of one depth (the root has 0)."""
    if levels == 1:
        return np.zeros_like(node)
    top = levels // 2
    if depth < top:
        return address(depth, node, top)
    tree, node = np.divmod(node, FANOUT ** (depth - top))
    return tree_size(top) + tree * tree_size(levels - top) + address(depth - top, node, levels - top)


def levels_for(leaves: int) -> int:
    """Levels of a block in a tree with that many nodes on the block's lowest level."""
    levels = 1
    while levels < LEVELS and FANOUT ** (levels - 1) < leaves:
        levels += 1
    return levels


def build(digests: list[bytes], levels: int) -> np.ndarray:
    """All nodes over the digests, in the order of the layout; the first one is the root."""
    nodes = np.zeros(tree_size(levels), dtype="S64")
    row = digests
    for depth in range(levels - 1, -1, -1):
        nodes[address(depth, np.arange(len(row)), levels)] = row
        row = [sha256(b"".join(row[i : i + FANOUT])).hexdigest().encode() for i in range(0, len(row), FANOUT)]
    return nodes


def siblings(nodes: np.ndarray, leaves: int, levels: int) -> tuple[list[str], list[str], np.ndarray]:
    """Text left and right of each node in its run, and for each leaf the positions of its own and its ancestors'."""
    left, right, which = [], [], []
    ancestor = np.arange(leaves)
    for depth in range(levels - 1, 0, -1):
        width = int(ancestor[-1]) + 1
        row = nodes[address(depth, np.arange(width), levels)].astype(str).tolist()
        which.append(ancestor + len(left))
        for i in range(width):
            first = i - i % FANOUT
            left.append("".join(row[first:i]))
            right.append("".join(row[i + 1 : first + FANOUT]))
        ancestor = ancestor // FANOUT
    return left, right, np.array(which, dtype=np.int64).reshape(levels - 1, leaves).T


def _pack(batches: Batches) -> Batches:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            digests = row.column("items").flatten().field("digest").cast(pa.binary()).to_pylist()
            nodes = build(digests, levels_for(row.column("of")[0].as_py()))
            yield pa.RecordBatch.from_arrays([*row.columns, pa.array([nodes[0].decode()]), pa.array([nodes.tobytes()])],
                                             names=[*row.schema.names, "root", "nodes"])


def _open(batches: Batches) -> Batches:
    for batch in batches:
        for row in (batch.slice(i, 1) for i in range(len(batch))):
            items = row.column("items").flatten()
            nodes = np.frombuffer(row.column("nodes")[0].as_py(), dtype="S64")
            left, right, which = siblings(nodes, len(items), levels_for(row.column("of")[0].as_py()))
            above = row.column("path")[0].as_py()
            which = np.hstack([which, np.tile(len(left) + np.arange(len(above)), (len(items), 1))])
            left, right = (pa.array([*own, *(a[side] for a in above)], pa.string())
                           for own, side in ((left, "left"), (right, "right")))
            for at in range(0, len(items), ROWS):
                some, part = which[at : at + ROWS], items.slice(at, ROWS)
                pairs = pa.StructArray.from_arrays([x.take(pa.array(some.ravel().astype(np.int64))) for x in (left, right)], ["left", "right"])
                path = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * some.shape[1], pa.int32()), pairs)
                same = lambda name: pa.array([row.column(name)[0].as_py()] * len(some), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [same("tree"), *(part.field(f) for f in ("place", "digest", "item")), path, same("subroot")],
                    names=["tree", "place", "digest", "item", "path", "subroot"])


def _blocks(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Blocks of all levels from the lowest up, and the root of each tree.

    ``nodes`` has tree, of (the tree's nodes on this level), place (from 0), digest and item.
    """
    levels = []
    while True:
        members = F.sort_array(F.collect_list(F.struct("place", "digest", "item"))).alias("items")
        groups = nodes.groupBy("tree", "of", F.floor(F.col("place") / BLOCK).alias("block")).agg(members)
        fields = T.StructType([*groups.schema.fields, T.StructField("root", T.StringType()), T.StructField("nodes", T.BinaryType())])
        blocks = materialize(groups.mapInArrow(_pack, fields), "merkle-blocks")
        levels.append(blocks)
        item = F.lit(None).cast(nodes.schema["item"].dataType).alias("item")
        nodes = blocks.select("tree", F.ceil(F.col("of") / BLOCK).alias("of"), F.col("block").alias("place"), F.col("root").alias("digest"), item)
        if blocks.filter(F.col("of") > BLOCK).isEmpty():
            return levels, nodes


def _paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Siblings of each lowest node and of its ancestors; ``above`` has tree, place, path and subroot of the trees' roots."""
    for i, blocks in enumerate(reversed(levels)):
        if i:
            above = materialize(opened, "merkle-paths")
        up = above.select(F.col("tree").alias("up"), F.col("place").alias("at"), "path", "subroot")
        item = blocks.schema["items"].dataType.elementType["item"].dataType.simpleString()
        opened = blocks.join(up, blocks["tree"].eqNullSafe(up["up"]) & (blocks["block"] == up["at"])).drop("up", "at").mapInArrow(
            _open, f"tree string, place long, digest string, item {item}, path {PATH}, subroot string")
    return opened


def proofs(leaves: DataFrame, group: str, order: str, digest: str) -> DataFrame:
    """Build the manifest over ``leaves`` and return them with their proofs.

    Each ``group`` (a string column; null is a group) has a tree over its rows' digests in
    ascending ``order`` (null first, equal values by digest, repeated rows as often as they come).
    The groups' roots, in code point order, are hashed up likewise. Added to the columns of
    ``leaves``: subroot, root and path, the digests left and right of the row's node and of each
    ancestor in their runs, from the leaf up. An empty table gives no rows. Columns of the same
    names as the added ones are replaced.
    """
    leaves = leaves.drop("subroot", "root", "path")
    rows = leaves.select(F.col(group).alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct(*leaves.columns).alias("item"))
    rows = number_in_order(materialize(rows, "merkle-leaves"), ["tree"], ["order", "digest"], "number")
    sizes = rows.groupBy("tree").agg(F.count("*").alias("of")).withColumnRenamed("tree", "whose")
    nodes = rows.join(sizes, rows["tree"].eqNullSafe(sizes["whose"])).select("tree", "of", (F.col("number") - 1).alias("place"), "digest", "item")
    levels, roots = _blocks(nodes)

    whole = F.lit(None).cast("string").alias("all")
    subroots = number_in_order(roots.select(whole, "tree", "digest"), ["all"], ["tree"], "number")
    top_levels, top = _blocks(subroots.select(F.col("all").alias("tree"), F.lit(subroots.count()).alias("of"), (F.col("number") - 1).alias("place"),
                                              "digest", F.struct(F.col("tree").alias("group")).alias("item")))
    start = top.select("tree", "place", F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot"))
    above = materialize(_paths(top_levels, start), "merkle-subroots").select(
        F.col("item.group").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("digest").alias("subroot"))
    root = top.agg(F.first("digest")).first()[0]
    return _paths(levels, above).select("item.*", "subroot", F.lit(root).alias("root"), "path")


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, digest, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def path_digest(path: Column) -> Column:
    """One digest over all siblings of a path, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), ""), 256)
