"""Proposals for misspelt store names equal a comparison of all pairs."""

from __future__ import annotations

import random
import unicodedata
from collections import Counter

from gravitas.operators.names import names_in_use, store_name_repair


def plain(x):
    return " ".join(unicodedata.normalize("NFC", x).lower().split())


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def by_all_pairs(used, masters):
    for name in used.keys() - masters:
        digits = lambda x: [c for c in x if c.isdigit()]
        found = {m: distance(plain(name), plain(m)) for m in masters if digits(m) == digits(name)}
        least = min(found.values(), default=9)
        hits = [m for m, d in found.items() if d == least] if least <= 2 else [None]
        yield from ((name, m, None if m is None else least, used[name]) for m in hits)


def test_proposals_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    masters = {"", "a", "ab 1", "Súper Ñandú 12", "Super Centro 12", "Super Centro 21", "Súper  Norte", "SUPER NORTE"}
    masters |= {"".join(rng.choices("ab1 ñ", k=rng.randint(1, 9))) for _ in range(60)}
    used = Counter()
    for name in [*sorted(masters), "nothing like it", " super centro 12 ", "Super Centro 22", unicodedata.normalize("NFD", "súper ñandú 12")]:
        for _ in range(3):
            chars = list(name)
            for _ in range(rng.randint(0, 3)):
                at = rng.randint(0, len(chars))
                chars[at : at + rng.randint(0, 1)] = rng.choices("ab ñ", k=rng.randint(0, 1))
            used["".join(chars)] += 1
    got = store_name_repair(spark.createDataFrame(list(used.items()), "store string, uses long"),
                            spark.createDataFrame([(m,) for m in [*masters, *masters, None]], "store string"))
    order = lambda rows: sorted(map(tuple, rows), key=repr)
    assert order(got.collect()) == order(by_all_pairs(used, masters))


def test_a_scenario_may_name_its_own_candidate(spark):
    links = spark.createDataFrame([("x",), ("x",), (None,)], "store string")
    cells = spark.createDataFrame([("s1", "new", 0), ("s1", "x", 1), ("s2", "new", 3)], "scenario_id string, store string, store_ord int")
    factors = spark.createDataFrame([("s1", "new"), ("s2", "y")], "scenario_id string, store string")
    assert {tuple(r) for r in names_in_use(links, cells, factors).collect()} == {("x", 3), ("new", 1), ("y", 1)}
