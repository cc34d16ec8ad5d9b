"""Similarity join of documents on their word n-grams, by prefix filtering.

Two documents link when the Jaccard similarity of their sets of word n-grams reaches a
threshold. Each set is cut into parts by the hash of the n-grams. If two sets are similar, so are
they in one part at least, since a ratio of sums is no larger than the largest of its ratios. Each
part is put in one global order, rare n-grams first. Similar parts then share an n-gram within a
short prefix, so only prefixes are joined. Filters on length, on position and on what the parts
differ in beyond the common n-gram drop most pairs inside the join; parts of bounded size keep these
filters sharp for long texts. The texts of the rest are compared exactly, once per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gravitas.llm import arrays
from gravitas.llm.components import least_overlap, link_groups, may_be_similar, parity_fields
from gravitas.session import materialize

# Counters for the frequency of n-grams. Their number is fixed (4 MB), so the table can go to
# every task at any input size. N-grams that share a counter share its sum, which only makes
# the order less sharp: any common order gives the same links.
COUNTERS = 1 << 20
# The counters are summed in so many blocks, and none counts further than this.
BLOCKS, MOST = 64, 2**31 - 1
# Class keys that a task remembers, so that it sends the prefix of repeated texts once.
REMEMBERED = 1 << 20
# Sets of twice this many n-grams and more are cut into parts that hold as many on average, or up to
# twice as many.
PART = 256
# Size of the parity bits that bound how far two parts are apart, in 64-bit words.
WORDS = 8


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(COUNTERS - 1)).astype(np.int64)


def _gram_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents have an n-gram of each counter, over all documents.

    The tasks sum the counters in blocks, so each reaches the driver once, whatever their number.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, texts in arrays.groups(batch.column(0)):
                sets = [*arrays.shingle_sets(texts, size)]
                total += np.bincount(_slots(np.concatenate(sets)), minlength=COUNTERS)
        blocks = np.minimum(total, MOST).astype(np.int32).reshape(BLOCKS, -1)
        yield pa.RecordBatch.from_pydict({"block": pa.array(range(BLOCKS), pa.int32()), "counts": [b.tobytes() for b in blocks]})

    def add(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.minimum(a.astype(np.int64) + b, MOST).astype(np.int32)

    blocks = (docs.select("text").mapInArrow(count, "block int, counts binary").rdd
              .map(lambda r: (r[0], np.frombuffer(r[1], dtype=np.int32))).reduceByKey(add, BLOCKS))
    total = np.zeros((BLOCKS, COUNTERS // BLOCKS), dtype=np.int32)
    for block, counts in blocks.collect():
        total[block] = counts
    return total.ravel()


def _describe(size: int):
    """Per document: the size of its set and a 128-bit key of the set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in arrays.groups(batch.column(1)):
                n, key, check = [], [], []
                for s in arrays.shingle_sets(texts, size):
                    n.append(len(s))
                    key.append(arrays.mix(s).sum(dtype=np.uint64))
                    check.append(arrays.mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, len(texts)), pa.array(n, pa.int64()),
                    pa.array(arrays.signed(np.array(key, dtype=np.uint64))),
                    pa.array(arrays.signed(np.array(check, dtype=np.uint64)))],
                    names=["doc_id", "n", "key", "check"])

    return run


def _levels(n: int, percent: int) -> list[int]:
    """How often a set of ``n`` n-grams is halved: as its size asks, and as a larger similar set may."""
    own = max(0, (n // PART).bit_length() - 1)
    return [own, own + 1] if 100 * n >= percent * (PART << own + 1) else [own]


def _parts(s: np.ndarray, frequency: np.ndarray, level: int, percent: int) -> tuple[np.ndarray, ...]:
    """The 2**level parts of a sorted set: n-grams of all prefixes, their number, sizes and parity bits.

    A prefix has so many of the rarest n-grams that a similar part must have one of them in its own.
    """
    part = (s >> np.uint64(64 - level)).astype(np.int64) if level else np.zeros(len(s), dtype=np.int64)
    n = np.bincount(part, minlength=1 << level)
    keep = np.where(n > 0, n + (-percent * n // 100) + 1, 0)
    # s is sorted and so are its parts; the sort is stable, so ties are broken by the n-gram itself.
    order = np.lexsort((frequency, part))
    place = np.arange(len(s)) - np.repeat(np.cumsum(n) - n, n)
    flips = np.bincount(part * (64 * WORDS) + (arrays.mix(s) & np.uint64(64 * WORDS - 1)).astype(np.int64),
                        minlength=64 * WORDS << level)
    bits = np.packbits((flips & 1).astype(np.uint8)).view(np.int64).reshape(-1, WORDS)
    return s[order][place < np.repeat(keep, n)], keep, n, bits


def _prefixes(size: int, percent: int, counts):
    """A row for each part of each set: its prefix, size and parity bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = counts.value
        seen: set[int] = set()
        for batch in batches:
            for _, texts in arrays.groups(batch.column(0)):
                rows = []
                for s in arrays.shingle_sets(texts, size):
                    key = arrays.mix(s).sum(dtype=np.uint64)
                    if len(s) == 0 or int(key) in seen:
                        continue
                    if len(seen) >= REMEMBERED:
                        seen.clear()
                    seen.add(int(key))
                    often = frequency[_slots(s)]
                    for level in _levels(len(s), percent):
                        grams, keep, n, bits = _parts(s, often, level, percent)
                        full, salt = np.flatnonzero(n), arrays.mix(np.array([level + 1], dtype=np.uint64))
                        # Parts meet only parts of the same level.
                        rows.append((grams ^ salt, keep[full], n[full], bits[full],
                                     arrays.mix(key + salt + full.astype(np.uint64)),
                                     np.full(len(full), key), np.full(len(full), len(s))))
                if rows:
                    grams, keep, n, bits, part, key, total = map(np.concatenate, zip(*rows))
                    ends = lambda lengths: np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(arrays.signed(part)), pa.array(arrays.signed(key)), pa.array(total, pa.int64()),
                        pa.array(n, pa.int32()),
                        pa.ListArray.from_arrays(ends(np.full(len(n), WORDS)), bits.ravel()),
                        pa.ListArray.from_arrays(ends(keep), arrays.signed(grams))],
                        names=["part", "key", "n", "size", "bits", "grams"])

    return run


def _compare(size: int, percent: int):
    """The pairs whose exact similarity reaches the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, left in arrays.groups(batch.column(2), arrays.GROUP_BYTES // 2):
                right = [t or b"" for t in batch.column(3).slice(first, len(left)).cast(pa.binary()).to_pylist()]
                keep = []
                for a, b in zip(arrays.shingle_sets(left, size), arrays.shingle_sets(right, size)):
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    keep.append(common > 0 and 100 * common >= percent * (len(a) + len(b) - common))
                yield batch.slice(first, len(left)).select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def ngram_components(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word n-grams are at least ``percent`` % similar.

    ``docs`` needs doc_id (long) and text; other columns are ignored. Returns a row per input
    row: doc_id, n_shingles (size of its set) and component_id, the smallest doc_id that links
    reach. Words are split at ASCII white space and A-Z count as a-z. A text with fewer words
    is one n-gram; a null text or one without words has an empty set and links with nothing.
    Rows that repeat a doc_id belong together. A row without doc_id gets no component_id and
    joins no others.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    described = materialize(docs.mapInArrow(
        _describe(size), "doc_id long, n long, key long, check long"), "sets")
    sets = ["key", "check", "n"]
    classes = materialize(described.filter("n > 0 and doc_id is not null").groupBy(*sets).agg(
        F.min("doc_id").alias("id")), "classes")

    counts = spark.sparkContext.broadcast(_gram_counts(docs, size))
    parts = materialize(docs.filter("doc_id is not null").select("text").mapInArrow(
        _prefixes(size, percent, counts),
        "part long, key long, n long, size int, bits array<long>, grams array<long>"), "parts")
    counts.destroy()
    # An n-gram that one part alone has in its prefix links nothing.
    group = Window.partitionBy("gram")
    shared = materialize(
        parts.select("part", F.posexplode("grams").alias("place", "gram"))
        .withColumn("low", F.min("part").over(group)).withColumn("high", F.max("part").over(group))
        .filter("low <> high").select("gram", "part", "place"), "shared").distinct()
    about = (parts.join(shared.select("part").distinct(), "part", "left_semi").drop("grams").dropDuplicates(["part"])
             .join(classes.select("key", "n", "id"), ["key", "n"])
             .select("part", "id", F.col("n").alias("total"), F.col("size").alias("n"), *parity_fields(F.col("bits"), WORDS)))
    members = materialize(
        shared.join(about, "part").select(
            F.col("gram").alias("key"), "id", F.col("place").alias("rank"),
            F.struct("total", "n", "place", *[f"b{k}" for k in range(WORDS)]).alias("info")), "members")

    def possible(x: Column, y: Column) -> Column:
        """Filters on length, on position and on the distance of the parts."""
        n, m, i, j = x["n"], y["n"], x["place"], y["place"]
        lengths = 100 * F.least(x["total"], y["total"]) >= percent * F.greatest(x["total"], y["total"])
        return lengths & may_be_similar(percent, x, y, WORDS) & (
            F.least(i, j) + F.least(n - i, m - j) >= least_overlap(percent, n, m))

    def near(pairs: DataFrame) -> DataFrame:
        once = materialize(pairs.select("a", "b").distinct(), "pairs")
        # Only the documents of these pairs give their texts.
        ids = materialize(once.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "candidates")
        texts = materialize(docs.join(ids, docs.doc_id == ids.id).select("id", "text"), "candidate-texts")
        for c in "ab":
            once = once.join(texts.select(F.col("id").alias(c), F.col("text").alias(f"{c}_text")), c)
        return once.select("a", "b", "a_text", "b_text").mapInArrow(_compare(size, percent), "a long, b long")

    joined = link_groups(members, possible, near)
    own = classes.join(joined, "id", "left").select(*sets, F.coalesce("component", "id").alias("component_id"))
    return (described.join(own, sets, "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
