"""Groups of similar documents and repeated lines, against plain comparisons of all pairs."""

from __future__ import annotations

import tracemalloc
from cProfile import Profile
from itertools import combinations
from pstats import Stats
from random import Random

import pyarrow as pa

from gravitas.llm.components import connected_components
from gravitas.llm.line_dedup import _compare, _plain_lines, dedup_lines
from gravitas.llm.ngram_join import COUNTERS, ngram_components
from tests.llm.rows import Groups, documents, lower, words


def shingles(text, size):
    w = words(lower(text))
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def test_components_of_a_chain_a_star_and_odd_edges(spark):
    edges = [(i + 1, i) for i in range(20, 40)] + [(50, i) for i in range(51, 60)] + [(7, 7), (None, 3)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 20 for i in range(20, 41)} | {i: 50 for i in range(50, 60)}


def test_counts_of_many_partitions_reach_the_driver_once(docs):
    tracemalloc.start()
    try:
        ngram_components(docs.repartition(12)).count()
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    # The table of 4-byte counters, with a few copies of it while it is sent to the tasks.
    assert peak < 6 * 4 * COUNTERS


def test_similar_documents_match_all_pairs(docs):
    for size, percent in ((4, 85), (5, 80)):
        groups, sets = Groups(), [(r[0], shingles(r[1], size)) for r in documents() if r[0] is not None]
        for (i, a), (j, b) in combinations(sets, 2):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                groups.join(i, j)
        got = sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in
                     ngram_components(docs, size, percent).filter("doc_id is not null").collect())
        assert got == sorted((i, len(s), groups.find(i)) for i, s in sets)


def test_rows_without_id_have_no_component_and_empty_tables_none(docs, no_docs):
    assert [r["component_id"] for r in ngram_components(docs).filter("doc_id is null").collect()] == [None]
    assert ngram_components(no_docs).collect() == []


def line_shingles(line):
    t = " ".join(lower(line).split())
    return {t[i : i + 10] for i in range(max(1, len(t) - 9))}


def test_repeated_lines_match_all_pairs(docs):
    rows = sorted({(r[0], r[1]) for r in documents() if r[1] is not None and r[0] is not None})
    found = docs.filter("doc_id is not null").distinct()
    lines = [(d, t, k, x) for d, t in rows for k, x in enumerate(t.split("\n")) if words(x)]
    groups = Groups()
    for a, b in combinations(lines, 2):
        x, y = line_shingles(a[3]), line_shingles(b[3])
        if 100 * len(x & y) >= 80 * len(x | y):
            groups.join(a[:3], b[:3])
    gone = {x[:3] for x in lines if groups.find(x[:3]) != x[:3]}
    want = {(d, t): "\n".join(x for k, x in enumerate(t.split("\n")) if (d, t, k) not in gone) for d, t in rows}
    got = dedup_lines(found)
    assert got.columns == [*docs.columns, "n_lines", "n_removed"]
    removed = {r["doc_id"]: r["n_removed"] for r in got.collect() if r["doc_id"] != 6}
    assert sorted(r["text"] for r in got.filter("text is not null").collect()) == sorted(want.values())
    assert removed[33] == 4 and removed[0] == 0


def test_pairs_of_lines_are_compared_many_at_once():
    rng, pairs = Random(3), [("yes", "no"), ("no", "yes"), ("no", "no"), ("yes", "yes"), ("yes", "no"), ("a" * 40, "a" * 12)]
    for _ in range(500):
        line = [f"w{rng.randrange(99)}" for _ in range(rng.randrange(1, 40))]
        pairs.append((" ".join(line), " ".join("x" if rng.random() < 0.02 else w for w in line)))
    sets = [(line_shingles(a), line_shingles(b)) for a, b in pairs]
    ids = pa.array(range(len(pairs)))
    texts = [pa.array([x.encode() for x in side]) for side in zip(*pairs)]
    batch = pa.RecordBatch.from_arrays([ids, ids, *texts], names=["a", "b", "a_line", "b_line"])
    with Profile() as profile:
        got = [*_compare(80)(iter([batch]))]
    assert got[0].column(0).to_pylist() == [i for i, (x, y) in enumerate(sets) if 100 * len(x & y) >= 80 * len(x | y)]
    # Calls stand for CPU time here: they are the same on every machine.
    assert Stats(profile).total_calls < 15 * len(pairs)


def test_white_space_and_case_of_lines_do_not_count():
    text = "\t All  RIGHTS\r\n\n \x0b \n   \f\nÄ  b\u00a0C     d \nend"
    assert [x.decode() for x in _plain_lines(text.encode())] == ["all rights", "", "", "", "Ä b\u00a0c d", "end"]


def test_short_lines_and_lines_without_spaces_repeat_too(spark):
    long = "昔々ある所にお爺さんとお婆さんが住んでいました。お爺さんは山へ柴刈りに行きました"
    rows = [(1, f"All rights reserved.\nHome\n\n{long}。"), (2, f"all  rights reserved.\nHouse\n\n{long}！"), (3, "Home\nyes\nYes")]
    got = dedup_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: (r["text"], r["n_removed"]) for r in got.collect()} == {
        1: (rows[0][1], 0), 2: ("House\n", 2), 3: ("yes", 2)}


def test_lines_of_odd_rows(docs, no_docs):
    got = dedup_lines(docs)
    assert got.count() == docs.count()
    assert {(r["text"], r["n_lines"], r["n_removed"]) for r in got.filter("doc_id in (39, 40)").collect()} == {(None, 0, 0)}
    assert dedup_lines(no_docs).collect() == []


def test_long_texts_near_the_threshold_match_all_pairs(spark):
    rng, texts = Random(5), []
    for n in (300, 600, 1300, 4000):
        base = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        for share in (0, 10, 14, 16, 18, 20, 25):
            # Words cut from the end change the size of the set, so that copies lie at either side of a level.
            texts.append(" ".join(base[: n - n * share // 100]))
            texts.append(" ".join(f"x{rng.randrange(10**6)}" if rng.random() < share / 800 else w for w in base))
    groups, sets = Groups(), [shingles(t, 4) for t in texts]
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if 100 * len(a & b) >= 85 * len(a | b):
            groups.join(i, j)
    got = ngram_components(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), 4, 85).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: groups.find(i) for i in range(len(texts))}
