"""Removal of lines that repeat, exactly or nearly, across a corpus.

Equal lines are counted as one first. MinHash signatures over character shingles put lines
that may be near copies in common bands, exact Jaccard similarity decides, and of each
connected group of lines only the first in the corpus stays.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gravitas.llm import arrays
from gravitas.llm.bpe import Batches
from gravitas.llm.components import link_groups, may_be_similar, parity_fields
from gravitas.session import materialize

#: Length of the character shingles. Shorter ones are common to unrelated lines of a language.
SHINGLE = 10
#: BANDS bands of ROWS hashes: lines that are 80 % similar share one with a chance of 99.8 %.
BANDS, ROWS = 12, 4

#: Size of the parity bits that bound how far two lines are apart, in 64-bit words.
WORDS = 16
#: Bits of the filter that holds which lines are wanted: 8 MB at any input size.
FILTER_BITS = 1 << 26
#: Lines that a task remembers, so that it bands or sends the text of repeated ones once.
REMEMBERED = 1 << 17
#: Bytes of text whose lines a task works on at once.
LINE_BYTES = 500_000
#: Lines whose shingles are worked on at once; those of usual lines fit the processor's cache.
LINES = 200

#: A-Z as a-z, and all white space within a line as spaces.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\r\v\f", b"abcdefghijklmnopqrstuvwxyz    ")
_SALTS = (arrays.mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _plain_lines(text: bytes) -> list[bytes]:
    """The lines of a text with single spaces and A-Z as a-z; blank ones are empty."""
    text = text.translate(_PLAIN)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return [line.strip(b" ") for line in text.split(b"\n")]


def _hashes(lines: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join([blake2b(line, digest_size=8).digest() for line in lines]), dtype=np.int64)


def _runs(codes: np.ndarray, size: int) -> np.ndarray:
    """A polynomial hash of each run of ``size`` codes, made of those of the run's halves."""
    if size == 1:
        return codes.astype(np.uint64)
    half = size // 2
    h = _runs(codes, half)
    h = h[:-half] * np.uint64(pow(0x9E3779B97F4A7C15, half, 1 << 64)) + h[half:]
    return h[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 :] if size % 2 else h


def _shingles(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character shingles of all lines, and where each line's begin."""
    text = [x.decode("utf-8", "replace").ljust(SHINGLE) for x in lines]
    lengths = np.fromiter(map(len, text), np.int64, len(text))
    codes = np.frombuffer("".join(text).encode("utf-32-le"), dtype=np.uint32)
    h = _runs(codes, SHINGLE)
    inside = np.ones(len(codes), dtype=bool)
    for k in range(1, SHINGLE):
        inside[np.cumsum(lengths) - k] = False
    return arrays.mix(h[inside[: len(h)]]), np.concatenate([[0], np.cumsum(lengths - SHINGLE + 1)])


def _shingle_sets(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct hashes of each line's shingles, and where each line's begin."""
    h, bounds = _shingles(lines)
    for a, b in pairwise(bounds.tolist()):
        h[a:b].sort()
    first = np.append(True, h[1:] != h[:-1])
    first[bounds[:-1]] = True
    return h[first], np.append(0, np.cumsum(first))[bounds]


def band_keys(lines: list[bytes]) -> np.ndarray:
    """One key for each band of each line, from the minima of 32-bit permutations."""
    lowest = np.empty((BANDS * ROWS, len(lines)), dtype=np.uint32)
    for first in range(0, len(lines), LINES):
        h, bounds = _shingles(lines[first : first + LINES])
        small = (h >> np.uint64(32)).astype(np.uint32)
        moved = np.empty_like(small)
        for k in range(BANDS * ROWS):
            np.bitwise_xor(small, _SALTS[k], out=moved)
            np.multiply(moved, _SALTS[BANDS * ROWS + k] | np.uint32(1), out=moved)
            np.minimum.reduceat(moved, bounds[:-1], out=lowest[k, first : first + LINES])
    keys = np.empty((len(lines), BANDS), dtype=np.uint64)
    for band in range(BANDS):
        key = np.full(len(lines), band + 1, dtype=np.uint64)
        for k in range(band * ROWS, (band + 1) * ROWS):
            key = arrays.mix(key * np.uint64(0x9E3779B97F4A7C15) + lowest[k])
        keys[:, band] = key
    return keys


def _list_lines(batches: Batches) -> Batches:
    """(doc, doc_id, text) to a row for each line that is not blank.

    Lines that the task doesn't remember have their band keys with them.
    """
    seen: set[int] = set()
    for batch in batches:
        for first, texts in arrays.groups(batch.column(2), LINE_BYTES):
            of, number, lines = [], [], []
            for i, t in enumerate(texts, first):
                own = _plain_lines(t)
                places = [k for k, line in enumerate(own) if line]
                of += [i] * len(places)
                number += places
                lines += filter(None, own)
            hashes, fresh = _hashes(lines), []
            for i, h in enumerate(hashes.tolist()):
                if h not in seen:
                    seen.add(h)
                    fresh.append(i)
            if len(seen) > REMEMBERED:
                seen.clear()
            sizes = np.zeros(len(of) + 1, dtype=np.int32)
            sizes[1:][fresh] = BANDS
            keys = arrays.signed(band_keys([lines[i] for i in fresh]).ravel())
            rows = pa.array(of, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(number, pa.int32()),
                 pa.array(hashes, pa.int64()), pa.ListArray.from_arrays(np.cumsum(sizes, dtype=np.int32), keys)],
                names=["doc", "doc_id", "line", "hash", "bands"])


def _wanted_bits(wanted: DataFrame) -> np.ndarray:
    """FILTER_BITS bits in 64-bit words, with the one of each hash in ``wanted`` (id) set; several may share one."""
    slot = F.col("id").bitwiseAND(F.lit(FILTER_BITS - 1))
    words = (wanted.select(F.shiftright(slot, 6).alias("word"), F.expr("shiftleft(1L, cast(id & 63 as int))").alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits"))).toArrow()
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return bits


def _list_texts(bits):
    """The lines that may be wanted; those that a task remembers are left out."""

    def run(batches: Batches) -> Batches:
        known, seen = bits.value, set()
        for batch in batches:
            for _, texts in arrays.groups(batch.column(0), LINE_BYTES):
                plain = [line for t in texts for line in _plain_lines(t) if line]
                hashes = _hashes(plain)
                slots = hashes & (FILTER_BITS - 1)
                found = {int(hashes[i]): plain[i] for i in np.flatnonzero(known[slots >> 6] >> (slots & 63) & 1)}
                fresh = [h for h in found if h not in seen]
                seen.update(fresh)
                if len(seen) > REMEMBERED:
                    seen.clear()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(fresh, pa.int64()), pa.array([found[h] for h in fresh], pa.binary())], names=["id", "line"])

    return run


def _describe(batches: Batches) -> Batches:
    """Adds the number of distinct shingles and their parity bits to lines (id, line)."""
    for batch in batches:
        lines, n, bits = batch.column(1).to_pylist(), [], []
        for k in range(0, len(lines), LINES):
            h, bounds = _shingle_sets(lines[k : k + LINES])
            n.extend(np.diff(bounds))
            bits.extend(arrays.parity(h[a:b], WORDS) for a, b in pairwise(bounds.tolist()))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n, pa.int32()), pa.array(bits, pa.list_(pa.int64()))],
                                         names=["id", "line", "n", "bits"])


def _compare(percent: int):
    def run(batches: Batches) -> Batches:
        for batch in batches:
            left, right = (batch.column(i).to_pylist() for i in (2, 3))
            keep = []
            for k in range(0, len(left), LINES):
                h, bounds = _shingle_sets([*chain(*zip(left[k : k + LINES], right[k : k + LINES]))])
                bounds = bounds[::2]
                for a, b in pairwise(bounds.tolist()):
                    h[a:b].sort()
                # Both sets of a pair lie side by side, so what they have in common comes twice.
                twice = np.append(h[1:] == h[:-1], False)
                twice[bounds[1:] - 1] = False
                common = np.add.reduceat(twice, bounds[:-1], dtype=np.int64)
                keep.extend(100 * common >= percent * (np.diff(bounds) - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return run


def line_components(lines: DataFrame, docs: DataFrame, percent: int = 80) -> DataFrame:
    """(id, component) of the ``lines`` (hash, bands) of ``docs`` (text) that have near copies."""
    bands = lines.select(F.explode("bands").alias("key"), F.col("hash").alias("id"))
    group = Window.partitionBy("key")
    shared = (bands.withColumn("low", F.min("id").over(group)).withColumn("high", F.max("id").over(group))
              .filter("low <> high").select("key", "id").distinct())
    # Near copies share many bands. Those that hold the same lines get the same key and count as one group.
    shared = shared.select(F.bit_xor(F.xxhash64("id")).over(group).alias("key"), "id", F.count("*").over(group).alias("size"))
    shared = materialize(shared.groupBy("key", "id").agg(F.sum("size").alias("size")), "bands")
    # The line whose bands hold the most lines is the most typical of a group of near copies.
    ranks = shared.groupBy("id").agg((-F.sum("size")).alias("rank"))

    wanted = materialize(ranks, "wanted")
    bits = docs.sparkSession.sparkContext.broadcast(_wanted_bits(wanted))
    lines = docs.select("text").mapInArrow(_list_texts(bits), "id long, line binary")
    texts = materialize(lines.join(wanted, "id", "left_semi").groupBy("id").agg(F.first("line").alias("line"))
                        .mapInArrow(_describe, "id long, line binary, n int, bits array<long>"), "line-texts")
    bits.destroy()
    sets = texts.select("id", F.struct("n", *parity_fields(texts["bits"], WORDS)).alias("info"))
    members = materialize(shared.join(wanted, "id").join(sets, "id").select("key", "id", "rank", "info"), "members")

    def near(pairs: DataFrame) -> DataFrame:
        once = pairs.select("a", "b").distinct()
        for c in "ab":
            once = once.join(texts.select(F.col("id").alias(c), F.col("line").alias(f"{c}_line")), c)
        return once.select("a", "b", "a_line", "b_line").mapInArrow(_compare(percent), "a long, b long")

    return link_groups(members, lambda x, y: may_be_similar(percent, x, y, WORDS), near)


def dedup_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, exactly or nearly.

    Lines are near copies when their sets of 10-character shingles are at least ``percent`` %
    similar; case and the width of white space don't count. Of all lines connected by such links
    the first one stays, by doc_id (null first) and place in the text. Lines of fewer than 10
    characters repeat only if they are equal; blank lines always stay. All columns are returned,
    with the remaining lines as text, and with n_lines and n_removed (long; before and of the
    removal) added or replaced.
    A null text stays null and has no lines. Rows equal in doc_id and text are treated alike.
    """
    docs = docs.drop("n_lines", "n_removed")
    lines = materialize(docs.select(F.xxhash64("doc_id", "text").alias("doc"), F.col("doc_id").cast("long"), "text").mapInArrow(
        _list_lines, "doc long, doc_id long, line int, hash long, bands array<long>"), "lines")
    near = line_components(lines, docs, percent)
    lines = lines.join(near, lines.hash == near.id, "left").select(
        F.coalesce("component", "hash").alias("component"), F.struct("doc_id", "doc", "line").alias("at"))
    firsts = lines.groupBy("component").agg(F.min("at").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    repeats = lines.join(firsts, "component").filter("at <> first")
    removed = materialize(repeats.groupBy("at.doc").agg(F.collect_set("at.line").alias("lines")), "removed")
    text, gone = docs["text"], removed["lines"]
    split = F.split(text, "\n")
    left = F.array_join(F.filter(split, lambda x, i: ~F.array_contains(gone, i)), "\n")
    return docs.join(removed, F.xxhash64(docs["doc_id"], text) == removed["doc"], "left").select(
        *[F.when(gone.isNull(), text).otherwise(left).alias("text") if c == "text" else docs[c] for c in docs.columns],
        F.when(text.isNull(), 0).otherwise(F.size(split)).cast("long").alias("n_lines"),
        F.when(gone.isNull(), 0).otherwise(F.size(gone)).cast("long").alias("n_removed"))
