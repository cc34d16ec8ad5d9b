"""Find licence notices in documents.

Text is looked at in overlapping windows. MinHash bands of a window retrieve the notices that
may be in it, and the part of a notice's word shingles that is really there decides.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Versions of licences that are named alike.
VERSIONS = {
    "Apache": ["1.0", "1.1", "2.0"], "GPL": ["1.0", "2.0", "3.0"], "LGPL": ["2.0", "2.1", "3.0"], "AGPL": ["1.0", "3.0"],
    "MPL": ["1.0", "1.1", "2.0"], "EPL": ["1.0", "2.0"], "CDDL": ["1.0", "1.1"], "EUPL": ["1.1", "1.2"],
    "Artistic": ["1.0", "2.0"], "BSL": ["1.0"], "OFL": ["1.0", "1.1"],
}
_GNU = {"GPL": ["General"], "LGPL": ["Lesser General", "Library General"], "AGPL": ["Affero General"]}
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}

#: Notices by licence, as they are commonly worded. What is in braces must be there word for word.
NOTICES = {
    "Apache": ["Licensed under {the Apache License}"],
    "MIT": ["Released under {the MIT License}", "Licensed under {the MIT License}",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "ISC": ["Licensed under {the ISC License}",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "{is hereby granted, provided that the above copyright notice} and this permission notice appear in all copies"],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
             "{is hereby granted. The software is provided} as is"],
    **{name: [f"{lead} the {{GNU {kind} Public License}}" for kind in kinds
              for lead in ("This work is licensed under", "licensed under", "under the terms of")] for name, kinds in _GNU.items()},
    "MPL": ["subject to the terms of the {Mozilla Public License}", "The contents of this file are subject to the {Mozilla Public License}"],
    "EPL": ["under the terms of the {Eclipse Public License}", "licensed under the {Eclipse Public License}"],
    "CDDL": ["subject to the terms of the {Common Development and Distribution License}"],
    "EUPL": ["Licensed under the {European Union Public Licence}", "Licensed {under the EUPL}"],
    "Artistic": ["under the terms of {the Artistic License}", "licensed under {the Artistic License}"],
    "BSL": ["Distributed under the {Boost Software License}"],
    "OFL": ["licensed under the {SIL Open Font License}"],
    "Zlib": ["Licensed under {the zlib License}",
             "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "WTFPL": ["under the terms of the {Do What The Fuck You Want To Public License}"],
    "CC0-1.0": ["This work is dedicated to the public domain under {CC0 1.0}"],
    **{f"CC-{part}-{v}": [f"Licensed under {{CC {part} {v}}}", f"licensed under a {{Creative Commons {name} {v}}} {scope} License"]
       for part, name in _CC.items() for v, scope in (("3.0", "Unported"), ("4.0", "International"))},
    "all rights reserved": ["All rights reserved"],
}

#: Shingles are short because some notices have only a few words.
SHINGLE = 3
#: Shingles in a window, and from one window to the next. A notice, or its first half window, is whole in one.
WINDOW, STEP = 16, 8
#: Chance that a notice of one shingle, the least there is, misses all bands of its window.
MISS = 1e-3
#: Bands of one hash each: a window shares one with a chance equal to the similarity.
BANDS = math.ceil(math.log(MISS) / math.log(1 - 1 / WINDOW))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def shingles(text: Column) -> Column:
    """Hashes of all runs of three words in order; ASCII case and punctuation don't count."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-/:-`{-\x7F]+"), "")
    run = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - SHINGLE),
                                lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)]))
    return _let(words, lambda w: F.when(F.size(w) < SHINGLE, F.array().cast("array<bigint>")).otherwise(run(w)))


def _bands(hashes: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda b: F.xxhash64(
        b, F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, b)))))


def _names(license: str, notice: str) -> list[tuple[str, str, int]]:
    """What must be in a text word for word, for each version: (license, words, how many stand before the name)."""
    name = "".join(re.findall(r"{(.*)}", notice))
    found = [(license, name, 0)]
    publisher = "as published by the Free Software Foundation"
    for version in VERSIONS.get(license, []) if name else []:
        for n in {version, version.removesuffix(".0")}:
            forms = [f"version {n}", f"v {n}", f"v{n}", *[n] * ("." in n)]
            found += [(f"{license}-{version}", f"{name} {between} {form}", 0)
                      for between in ("", "either", license, publisher, f"{publisher} either") for form in forms]
            front = f"version {n} of" if name.startswith("the ") else f"version {n} of the"
            found.append((f"{license}-{version}", f"{front} {name}", len(re.findall(r"\w+", front))))
    return sorted(found, key=lambda x: -len(re.findall(r"\w+", x[1])))


def notice_table(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """notice, its distinct shingles as signs, and names (license, run, before), longest first.

    A notice needs at least three words, and so does what is in its braces.
    """
    rows = [(re.sub("[{}]", "", text), _names(name, text)) for name, texts in notices.items() for text in texts]
    run = lambda n: F.struct(n["license"].alias("license"), shingles(n["words"]).alias("run"), n["before"].alias("before"))
    return (spark.createDataFrame(rows, "notice string, names array<struct<license: string, words: string, before: int>>")
            .select("notice", F.array_distinct(shingles(F.col("notice"))).alias("signs"), F.transform("names", run).alias("names"))
            .filter("size(signs) > 0"))


def _meant(text: Column, names: Column) -> Column:
    """The licences named in ``text`` (shingles); of names in one place the longest counts."""
    here = lambda i, n: F.slice(text, F.greatest(i + 1 - n["before"], F.lit(1)), F.size(n["run"])) == n["run"]
    # Every other name has the plain one in it.
    plain = F.filter(names, lambda n: n["before"] == 0)
    places = F.filter(F.sequence(F.lit(0), F.size(text) - 1), lambda i: here(i, F.element_at(plain, -1)))
    return F.array_distinct(F.transform(places, lambda i: F.filter(names, lambda n: here(i, n))[0]["license"]))


def find_notices(docs: DataFrame, notices: dict[str, list[str]] | None = None, percent: int = 80) -> DataFrame:
    """Licence notices in whole texts, of which at least ``percent`` % of the shingles are there.

    A notice counts only with the name of its licence. The version in the text tells which one it
    is; without any, it is reported under the name alone, such as GPL.

    ``docs`` needs doc_id and text; other columns are ignored. Returns a row for each doc_id and
    license found: contained (the largest part of a notice, 0.8 to 1), notice, and place (number
    of the shingle where its window begins). Null and empty texts have none.
    """
    spark = docs.sparkSession
    table = notice_table(spark, notices or NOTICES)
    # The notices are a parameter: their shingles fit in the plan.
    known = sorted({h for r in table.select("signs").collect() for h in r["signs"]})
    found = docs.select("doc_id", shingles(F.col("text")).alias("all"))
    # A window can only collide with a notice if they share a shingle, so others are passed over.
    starts = lambda i: F.array(F.floor(i / STEP), F.greatest(F.floor(i / STEP) - 1, F.lit(0)))
    hits = F.filter(F.transform("all", lambda h, i: F.when(h.isin(known), i)), lambda i: i.isNotNull())
    windows = (found.withColumn("hits", hits).filter("size(hits) > 0")
               .select("doc_id", "all", F.explode(F.array_distinct(F.flatten(F.transform("hits", starts)))).alias("window"))
               .withColumn("place", (F.col("window") * STEP).cast("int")))
    bands = windows.select("doc_id", "all", "place", F.explode(_bands(F.slice("all", F.col("place") + 1, F.lit(WINDOW)))).alias("band"))
    # Long notices are retrieved by their first half window as well as whole.
    head = F.explode(F.array_distinct(F.concat(_bands(F.col("signs")), _bands(F.slice("signs", 1, STEP)))))
    retrieved = bands.join(F.broadcast(table.select("notice", "signs", head.alias("band"))), "band")
    # The notice may go on after the window, by its own length and a little more.
    near = F.slice("all", F.col("place") + 1, F.size("signs") + WINDOW)
    part = F.size(F.array_intersect("signs", near)) / F.size("signs")
    # A version may stand a few words before the notice's part in the window, or after it.
    around = F.slice("all", F.greatest(F.col("place") - 4, F.lit(1)), F.size("signs") + 2 * WINDOW)
    similar = (retrieved.withColumn("contained", part).filter(F.col("contained") >= percent / 100)
               .select("doc_id", "notice", "contained", "place", around.alias("around")).distinct())
    return (similar.join(F.broadcast(table.select("notice", "names")), "notice")
            .select("doc_id", "notice", "contained", "place", F.explode(_meant(F.col("around"), F.col("names"))).alias("license"))
            .groupBy("doc_id", "license").agg(F.max(F.struct("contained", -F.col("place"), "notice")).alias("best"))
            .select("doc_id", "license", "best.contained", "best.notice", (-F.col("best.col2")).alias("place")))
