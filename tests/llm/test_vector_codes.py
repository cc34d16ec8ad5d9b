"""Vector codes against a search over all entries."""

from __future__ import annotations

import random
from collections import defaultdict
from math import floor, inf, nan

import numpy as np

from gravitas.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, rounds=2):
    """Codes, errors and codebooks by comparing every part with every entry in plain integers."""
    kept = [(i, [floor(256 * x) for x in v]) for i, v, *_ in rows if v is not None and all(x is not None and abs(x) < inf for x in v)]
    width = len(kept[0][1]) // 16
    cut = lambda v, p: v[p * width : (p + 1) * width]
    first = [v for _, v in sorted(kept)[:64]]
    books = [[cut(v, p) for v in first] for p in range(16)]
    best = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))
    for _ in range(rounds):
        for p in range(16):
            members = defaultdict(list)
            for _, v in kept:
                members[best(cut(v, p), books[p])[1]].append(cut(v, p))
            for k, m in members.items():
                books[p][k] = [sum(c) // len(m) for c in zip(*m)]
    out = []
    for i, v in kept:
        found = [best(cut(v, p), books[p]) for p in range(16)]
        out.append((i, "".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found)))
    return sorted(out), books


def test_codes_match_a_full_search(spark):
    rng = random.Random(3)
    # Coarse values make many ties; some vectors repeat, and some cannot be used.
    vector = lambda: [float(np.float32(rng.choice([-0.5, 0.01, 0.25, rng.gauss(0, 0.2)]))) for _ in range(48)]
    rows = [(i, vector(), rng.choice([1, 2, None]), "x") for i in range(300)]
    rows += [(300 + i, rows[i][1], 1, "x") for i in range(20)] + [rows[7], (None, vector(), 1, "x"), (900, [9000.5] * 48, None, "x")]
    bad = [(901, None, 1, "x")] + [(902 + i, [x] * 48, 1, "x") for i, x in enumerate((None, nan, inf, -inf))]
    codes, books = vector_codes.compress(spark.createDataFrame(rows + bad, SCHEMA).repartition(4))
    got = vector_codes.with_label_errors(codes).collect()
    low = [(-1 if i is None else i, *rest) for i, *rest in rows]
    want, want_books = plain(low)
    assert sorted((-1 if r["vec_id"] is None else r["vec_id"], r["code"], r["error"]) for r in got) == want
    assert books.tolist() == want_books
    sums = defaultdict(int)
    for r in got:
        sums[r["label"]] += r["error"]
    assert all(r["label_error"] == sums[r["label"]] for r in got)
    near = next(r for r in got if r["vec_id"] == 5)
    gap = np.floor(np.array(near["embedding"]) * 256) - vector_codes.decoded(near["code"], books) * 256
    assert (gap**2).sum() == near["error"]


def test_few_or_no_vectors(spark):
    codes, _ = vector_codes.compress(spark.createDataFrame([(1, [0.5] * 16, 1, ""), (2, [0.25] * 16, 1, ""), (3, [0.5] * 32, 1, ""), (4, [], 1, "")], SCHEMA))
    assert sorted((r["vec_id"], r["code"], r["error"]) for r in codes.collect()) == [(1, "00" * 16, 0), (2, "01" * 16, 0)]
    for rows in ([], [(1, None, 1, "")]):
        codes, _ = vector_codes.compress(spark.createDataFrame(rows, SCHEMA))
        assert vector_codes.with_label_errors(codes).collect() == []
