"""The Merkle manifest against a plain tree, proof by proof."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from gravitas.llm import manifest


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain(digests):
    """Root of the digests and, for each, its siblings from the leaf up."""
    paths, row, members = [[] for _ in digests], list(digests), [[i] for i in range(len(digests))]
    while len(row) > 1:
        runs = range(0, len(row), 8)
        for r in runs:
            for k in range(r, min(r + 8, len(row))):
                for i in members[k]:
                    paths[i].append(("".join(row[r:k]), "".join(row[k + 1 : r + 8])))
        members = [[i for m in members[r : r + 8] for i in m] for r in runs]
        row = [h(*row[r : r + 8]) for r in runs]
    return row[0], paths


def test_layout_keeps_each_node_once_and_halves_the_height():
    for levels in range(1, 6):
        seen = np.concatenate([manifest.address(d, np.arange(8**d), levels) for d in range(levels)])
        assert sorted(seen.tolist()) == list(range(manifest.tree_size(levels)))
    # Four levels: the two upper ones first, then eight by eight the subtrees below.
    assert manifest.address(2, np.array([0, 1, 8]), 4).tolist() == [9, 18, 81]
    assert manifest.address(3, np.array([0, 8, 9]), 4).tolist() == [10, 19, 20]


def test_proofs_match_a_plain_tree(spark):
    # One group with several levels of blocks, one with a lone leaf, and rows without group or id.
    sizes = {"en": 4096 * 8 + 1, "ä": 9, "de": 1, None: 70}
    rows = [(g, i if i else None, h(str(g), str(i)), "x") for g, n in sizes.items() for i in range(n)] + [("ä", 3, h("again"), "x")]
    df = spark.createDataFrame(rows, "lang string, doc_id long, leaf string, root string").repartition(5)
    got = {r["leaf"]: r for r in manifest.proofs(df, "lang", "doc_id", "leaf").withColumn(
        "folded", manifest.folded(F.col("leaf"), F.col("path"))).withColumn("digest", manifest.path_digest(F.col("path"))).collect()}
    assert len(got) == len(rows)
    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: [r[2] for r in sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1], r[2]))] for g in groups}
    trees = {g: plain(leaves[g]) for g in groups}
    root, tops = plain([trees[g][0] for g in groups])
    for g, top in zip(groups, tops):
        for x, path in zip(leaves[g], trees[g][1]):
            r = got[x]
            assert [tuple(p) for p in r["path"]] == path + top
            assert (r["subroot"], r["root"], r["folded"]) == (trees[g][0], root, root)
            assert r["digest"] == h(*(a + b for a, b in path + top))


def test_manifest_of_odd_tables(spark):
    schema = "lang string, doc_id long, leaf string"
    assert manifest.proofs(spark.createDataFrame([], schema), "lang", "doc_id", "leaf").collect() == []
    one = manifest.proofs(spark.createDataFrame([(None, None, "a")], schema), "lang", "doc_id", "leaf").first()
    assert (one["subroot"], one["root"], one["path"]) == ("a", "a", [])
    got = spark.range(1).select(manifest.leaf(F.lit(12), F.lit("ä"), F.lit(None)).alias("x")).first()["x"]
    assert got == h("2:12", "2:ä", "-")
