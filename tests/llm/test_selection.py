"""Language, quality, source mix, licences, sketches and fixity on small rows."""

from __future__ import annotations

import tracemalloc
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from gravitas.llm import divergence, fixity, language, licenses, mixing, sketch
from tests.llm.rows import documents, words


def test_languages_of_texts_that_taught_nothing(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").withColumn("apart", language.held_out(F.col("doc_id")))
    model = language.fit(docs.filter("not apart"))
    found = language.identify(docs.filter("apart"), model)
    assert found.filter("lang = lang_pred").count() >= 0.98 * found.count()
    assert found.filter("rejected").count() <= 0.01 * found.count()


def test_languages_of_odd_rows(docs, no_docs):
    found = language.identify(docs, language.fit(docs))
    assert found.columns == [*docs.columns, "lang_pred", "score", "rejected"] and found.count() == docs.count()
    blank = found.filter("text is null or trim(text) = ''").select("lang_pred", "score", "rejected").distinct().collect()
    assert [tuple(r) for r in blank] == [("und", 0.0, True)]
    unknown = language.identify(docs, language.fit(no_docs)).select("lang_pred").distinct().collect()
    assert [r[0] for r in unknown] == ["und"]


def test_copies_of_a_text_take_no_places_in_the_sample(spark):
    rows = [(r[1], ("en", "de")[i % 2]) for i, r in enumerate(documents()[:20])]
    once, often = (language.fit(spark.createDataFrame(rows * n, "text string, lang string"), sample=5) for n in (1, 5))
    assert [*once.owners] == [*often.owners] and once.least == pytest.approx(often.least, abs=1e-3)


def test_a_fit_holds_the_vectors_of_one_language_at_a_time(spark):
    # Made-up texts of 12 made-up languages; as vectors, all of them take 39 MB.
    rows = [(f"{chr(97 + k) * 3} {i:b}".replace("0", "x").replace("1", "y"), f"l{k:02d}") for k in range(12) for i in range(100)]
    texts = spark.createDataFrame(rows, "text string, lang string")
    tracemalloc.start()
    try:
        model = language.fit(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(model.languages) == 12 and peak < 39e6


def base(text):
    w, lines = words(text), [x for x in (text or "").split("\n") if words(x)]
    runs = Counter(zip(w, w[1:], w[2:]))
    covered = {i + k for i in range(len(w) - 2) if runs[tuple(w[i : i + 3])] > 1 for k in range(3)}
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_match_plain_counts(docs, no_docs):
    got = divergence.judge(docs).collect()
    assert sorted(tuple(r[1:6]) for r in got) == sorted(base(r[1]) for r in documents())
    for r in got:
        assert r["base_failed"] == (r["n_words"] < 50 or 2 * r["n_repeat_words"] > r["n_words"])
        assert not (r["base_failed"] and r["kept"])
    assert divergence.judge(no_docs).collect() == []


def test_texts_unlike_their_language_go(spark):
    plain = [(i, r[1], "en") for i, r in enumerate(documents()[:20:2])]
    # Made-up junk: marks after every word, and a table without common words.
    junk = [(90, plain[0][1].replace(" ", "### "), "en"), (91, " | ".join(f"x{i}q" for i in range(200)), "en")]
    got = divergence.judge(spark.createDataFrame(plain + junk, "doc_id long, text string, lang string"))
    assert {r["doc_id"] for r in got.filter("not kept").collect()} == {90, 91}


def plain_targets(sizes, weights, most):
    """Targets of sources in order: share by weight, fix those over their caps, share the rest again."""
    want, total = {}, sum(sizes)
    while True:
        free = [i for i in range(len(sizes)) if i not in want]
        share = (total - sum(want.values())) / max(1, sum(weights[i % len(weights)] for i in free))
        over = {i: most * sizes[i] for i in free if share * weights[i % len(weights)] > most * sizes[i]}
        if not over:
            return [want.get(i, share * weights[i % len(weights)]) for i in range(len(sizes))]
        want |= over


@pytest.mark.parametrize("sizes", [[600] * 6, [600, 1200], [600, 1200, 1800, 10], [0, 0], [5], [1, 1, 1, 900, 7, 0]])
def test_targets_of_sources_that_tie(spark, sizes):
    rows = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(rows, (1, 2, 3), 3).collect()}
    assert [got[f"s{i}"] for i in range(len(sizes))] == pytest.approx(plain_targets(sizes, (1, 2, 3), 3))


def test_mix_comes_near_its_targets(docs, no_docs):
    got = mixing.mix_sources(docs).collect()
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
        assert r["taken"] <= 3 * r["size"]
    assert sum(sizes.values()) == sum(len(words(r[1])) for r in documents())
    # Weights go by code point, null last; what a cap leaves over is shared again.
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, (s or "").encode())), (1, 2, 3, 1, 2)))
    want, total = {}, sum(sizes.values())
    while True:
        free = {s for s in sizes if s not in want}
        share = (total - sum(want.values())) / sum(weights[s] for s in free)
        over = {s: 3 * sizes[s] for s in free if share * weights[s] > 3 * sizes[s]}
        if not over:
            want |= {s: share * weights[s] for s in free}
            break
        want |= over
    for r in got:
        assert r["target"] == pytest.approx(want[r["source"]]) and r["source_size"] == sizes[r["source"]]
    for s in sizes:
        assert abs(taken[s] - want[s]) <= largest[s]
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    rows = mixing.mixed(docs)
    assert rows.columns == docs.columns and rows.count() == sum(r["repeats"] for r in got)
    assert mixing.mix_sources(no_docs).collect() == []


def test_licence_notices_are_found_in_any_wording_near_enough(spark, docs):
    fill = "one line of words that says nothing in particular " * 9
    rows = [(1, fill + "Licensed under the Apache License, Version 2.0. " + fill), (2, "released UNDER the mit license"),
            (3, fill), (4, None), (5, "This work is licensed under the GNU General Public License version 3 only"),
            (6, "the license of the shop, version two"), (7, fill * 20 + "All rights reserved.")]
    got = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in got} == {(1, "Apache-2.0"), (2, "MIT"), (5, "GPL-3.0"), (7, "all rights reserved")}
    assert licenses.find_notices(docs).collect() == []


def test_licence_notices_tell_names_and_versions(spark):
    header = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation{} of the License, or (at your option) any later version."
    texts = {
        "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2",
                    header.format("General Public License", "; either version 2"),
                    "under the terms of version 2 of the GNU General Public License as published by the Free Software Foundation"],
        "GPL-3.0": [header.format("General Public License", ", either version 3")],
        "LGPL-2.1": [header.format("Lesser General Public License", "; either version 2.1")],
        "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License v3.0"],
        "AGPL-3.0": [header.format("Affero General Public License", ", either version 3")],
        "GPL": ["It is licensed under the GNU General Public License."],
        "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0"],
        "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
        "ISC": ["Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                "granted, provided that the above copyright notice and this permission notice appear in all copies."],
        "Unlicense": ["This is free and unencumbered software released into the public domain."],
        "CC-BY-SA-3.0": ["Licensed under CC BY-SA 3.0"]}
    rows = [(i, t, name) for i, (name, t) in enumerate((n, t) for n, ts in texts.items() for t in ts)]
    got = licenses.find_notices(spark.createDataFrame(rows, "doc_id long, text string, name string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in got) == [(i, name) for i, _, name in rows]


def test_sketches_merge_and_tell_containment(docs):
    s = sketch.sketch
    left, right = F.lit("alpha beta gamma delta epsilon zeta eta theta"), F.col("text")
    row = docs.filter("doc_id = 49").select(
        sketch.containment(s(right), s(F.concat(right, F.lit(" "), left))).alias("inside"),
        sketch.containment(s(right), s(left)).alias("apart"), F.size(s(right)).alias("kept"),
        (sketch.merge(s(right), s(left)) == F.sort_array(F.array_union(s(right), F.filter(s(left), lambda x: x < (1 << 32) // sketch.FRACTION)))).alias("merged")).first()
    assert row["inside"] >= 0.99 and row["apart"] == 0 and row["merged"]
    assert 0.8 * 3996 / sketch.FRACTION < row["kept"] < 1.2 * 3996 / sketch.FRACTION
    empty = docs.filter("doc_id in (39, 41)").select(F.size(s(right)).alias("n"), sketch.containment(s(right), s(right)).alias("same"))
    assert {tuple(r) for r in empty.collect()} == {(0, 1.0)}


def test_audit_finds_every_difference(spark):
    records = [(f"f{i % 3}", (i // 3) * 700_001, f"record {i}") for i in range(200)] + [(None, 5, None), ("f0", 0, "record 0")]
    # Deliberately damaged copy: one record changed, one missing, one moved.
    copy = [(f, o + (i == 150), "changed" if i == 17 else c) for i, (f, o, c) in enumerate(records) if i != 101]
    schema = "file string, offset long, content string"
    a, b = spark.createDataFrame(records, schema), spark.createDataFrame(copy, schema)
    got = {(r["file"], r["offset"], r["problem"]) for r in fixity.audit(a, b).collect()}
    place = lambda i: records[i][:2]
    assert got == {(*place(17), "changed"), (*place(101), "missing"), (*place(150), "missing"), (place(150)[0], place(150)[1] + 1, "extra")}
    assert fixity.audit(a, a).collect() == []
    assert fixity.audit(a.limit(0), a.limit(0)).collect() == []


def test_audit_sees_a_change_in_any_row_of_an_offset(spark):
    low, one, other, high = sorted("abcd", key=lambda x: sha256(x.encode()).hexdigest())
    a, b = (spark.createDataFrame([("f", 0, x) for x in (low, middle, high)], "file string, offset long, content string") for middle in (one, other))
    assert [(r["offset"], r["problem"]) for r in fixity.audit(a, b).collect()] == [(0, "changed")]
    assert fixity.audit(a, a.orderBy("content")).collect() == []
