"""Threshold-scaled sketches: compact fingerprints of texts that tell how much they share.

A sketch keeps every word-shingle hash below a fixed fraction of the hash range, so its size
follows the text's and the same shingle is kept or left out in every text. That makes sketches
of very unequal texts comparable, and the sketch of joined texts is the union of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 5
#: One shingle in four is kept.
FRACTION = 4
HASH_BITS = 32
WHITE = r"[\x20\x09-\x0D]+"


def sketch(text: Column, shingle: int = SHINGLE) -> Column:
    """Sorted distinct hashes (array of bigint below 2**32) that stand for a text.

    Words are split at ASCII white space; a text of fewer than ``shingle`` words is one shingle.
    If no hash lies below the threshold, the smallest stands for the text. A null text or one
    without words has an empty sketch.
    """
    mask = (1 << HASH_BITS) - 1

    def hashes(w: Column) -> Column:
        run = lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(shingle)]).bitwiseAND(mask)
        return F.when(F.size(w) == 0, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.greatest(F.size(w) - shingle, F.lit(0))), run))

    def keep(h: Column) -> Column:
        low = F.filter(h, lambda x: x < (1 << HASH_BITS) // FRACTION)
        return F.when((F.size(low) > 0) | (F.size(h) == 0), low).otherwise(F.array(F.array_min(h)))

    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")
    for step in (hashes, keep):
        words = F.transform(F.array(words), step)[0]
    return F.sort_array(F.array_distinct(words))


def merge(a: Column, b: Column) -> Column:
    """The sketch that stands for two sketches' texts taken together."""
    both = F.sort_array(F.array_union(a, b))
    low = F.filter(both, lambda x: x < (1 << HASH_BITS) // FRACTION)
    return F.when(F.size(low) > 0, low).otherwise(F.slice(both, 1, 1))


def containment(a: Column, b: Column) -> Column:
    """Estimated part of the smaller text's shingles that the other has too, 0 to 1.

    Two empty sketches are equal (1); an empty one shares nothing with another (0).
    """
    least = F.least(F.size(a), F.size(b))
    return F.when(a == b, 1.0).when(least == 0, 0.0).otherwise(F.size(F.array_intersect(a, b)) / least)


def fingerprint(a: Column) -> Column:
    """A sketch as text: eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(a, lambda x: F.lpad(F.lower(F.hex(x)), 8, "0")), "")
