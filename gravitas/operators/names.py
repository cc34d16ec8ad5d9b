"""Store names that miss the master by their spelling only."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from .gravity import SID

# A proposed name differs in so many characters at most.
MOST_EDITS = 2


@F.pandas_udf(StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """Composed Unicode form, lower case, single spaces and none at the ends."""
    return names.map(lambda x: " ".join(unicodedata.normalize("NFC", x).lower().split()))


def names_in_use(store_zones: DataFrame, cells: DataFrame, factors: DataFrame) -> DataFrame:
    """(store, uses): how many rows name each store, without a scenario's rows on its own candidate."""
    candidates = cells.filter("store_ord = 0").select(SID, "store").distinct()
    uploads = cells.select(SID, "store").unionByName(factors.select(SID, "store")).join(candidates, [SID, "store"], "left_anti")
    return (store_zones.select("store").unionByName(uploads.select("store")).filter(F.col("store").isNotNull())
            .groupBy("store").agg(F.count("*").alias("uses")))


def _part(length: Column, k: Column) -> tuple[Column, Column]:
    """Start (from 0) and size of part ``k`` of a name cut into MOST_EDITS + 1 parts."""
    begin = lambda i: F.floor(length * i / (MOST_EDITS + 1))
    return begin(k), begin(k + 1) - begin(k)


def _with_key(names: DataFrame, at: Column, size: Column) -> DataFrame:
    piece = F.col("plain").substr((at + 1).cast("int"), size.cast("int"))
    return names.withColumn("piece", piece).withColumn("digits", F.regexp_replace("plain", "[^0-9]", ""))


def store_name_repair(used: DataFrame, stores: DataFrame) -> DataFrame:
    """The master names nearest to each used name that the master lacks.

    ``used`` has distinct names (store, uses). Names are compared in plain form, and only with
    names that have the same digits, since branch codes tell stores apart. All proposals with the
    fewest edits are returned; a name without any has one row with a null proposal.

    Names are not compared pair by pair: of the three parts of a master name, two edits leave one
    as it was, at most two places further on. Names meet on such a part, their digits and length.
    """
    known = stores.select("store").filter(F.col("store").isNotNull()).distinct()
    unknown = used.join(known, "store", "left_anti")
    numbers = lambda low, high, start=F.lit(0): F.explode(F.array(*[start + i for i in range(low, high + 1)]))

    length = F.length("plain")
    masters = (known.select(F.col("store").alias("proposal"), plain_name("store").alias("plain"))
               .withColumn("part", numbers(0, MOST_EDITS)).withColumn("length", length))
    masters = _with_key(masters, *_part(F.col("length"), F.col("part"))).withColumnRenamed("plain", "master_plain")

    tries = (unknown.select("store", plain_name("store").alias("plain")).withColumn("part", numbers(0, MOST_EDITS))
             .withColumn("length", numbers(-MOST_EDITS, MOST_EDITS, length)).filter("length >= 0")
             .withColumn("shift", numbers(-MOST_EDITS, MOST_EDITS)))
    start, size = _part(F.col("length"), F.col("part"))
    at = start + F.col("shift")
    tries = _with_key(tries.filter((at >= 0) & (at + size <= length)), at, size)

    edits = F.levenshtein("plain", "master_plain", MOST_EDITS)
    fits = (tries.join(masters, ["digits", "length", "part", "piece"]).select("store", "proposal", edits.alias("edits"))
            .filter("edits >= 0").distinct())
    fewest = fits.groupBy("store").agg(F.min("edits").alias("edits"))
    return unknown.join(fits.join(fewest, ["store", "edits"]), "store", "left").select("store", "proposal", "edits", "uses")
