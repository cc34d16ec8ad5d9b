"""Vector code compression: product quantisation with an equal-average search.

Vectors are cut into parts, and each part is stored as the number of the nearest entry in its
position's codebook. Of two vectors with d components, the squared distance is at least the
squared gap of their component sums over d. So the search sorts the entries by sum, begins at
the part's own sum and goes outwards until that bound exceeds the best distance found.
"""

from __future__ import annotations

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gravitas.llm.bpe import Batches
from gravitas.session import materialize

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components become integers: this many steps to 1.
STEPS = 256


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each part's nearest entry of ``book``; ties go to the lower number."""
    width = parts.shape[1]
    order = np.argsort(book.sum(axis=1), kind="stable")
    entries, sums = book[order], book.sum(axis=1)[order]
    own = parts.sum(axis=1)
    up = np.searchsorted(sums, own)  # the next entry above; those below come before it
    down = up - 1
    best = np.full(len(parts), np.iinfo(np.int64).max)
    which = np.full(len(parts), len(book))
    active = np.arange(len(parts))
    far = np.iinfo(np.int64).max
    while len(active):
        lo, hi, s = down[active], up[active], own[active]
        gap_lo = np.where(lo >= 0, s - sums[np.maximum(lo, 0)], far)
        gap_hi = np.where(hi < len(book), sums[np.minimum(hi, len(book) - 1)] - s, far)
        below = gap_lo <= gap_hi
        gap = np.where(below, gap_lo, gap_hi)
        # Stop only where no entry further out can be as near: the gap squared over the width exceeds the best distance.
        room = gap < far
        room[room] = -(-gap[room] * gap[room] // width) <= best[active[room]]
        active, below, lo, hi = active[room], below[room], lo[room], hi[room]
        at = np.where(below, lo, hi)
        distance = ((parts[active] - entries[at]) ** 2).sum(axis=1)
        number = order[at]
        nearer = (distance < best[active]) | ((distance == best[active]) & (number < which[active]))
        best[active[nearer]], which[active[nearer]] = distance[nearer], number[nearer]
        down[active[below]] -= 1
        up[active[~below]] += 1
    return which, best


def whole_components(vectors: np.ndarray) -> np.ndarray:
    """floor(256 x) of each component, held within what exact 64-bit distances allow (some millions)."""
    most = isqrt(2**62 // (4 * max(1, vectors.shape[1])))
    return np.clip(np.floor(vectors.astype(np.float64) * STEPS), -most, most).astype(np.int64)


def _parts(column: pa.Array) -> np.ndarray:
    """A batch's vectors as rows, parts and components."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    width = len(flat) // max(1, len(column) * PARTS)
    return whole_components(flat.reshape(len(column), PARTS * width)).reshape(len(column), PARTS, width)


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose vector has components, and only finite ones."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.filter(F.coalesce((F.size("embedding") > 0) & F.forall("embedding", finite), F.lit(False)))


def _lowest(vectors: DataFrame) -> pa.Array:
    """Vectors of the lowest ids, in order; repeated ids are ordered by vector."""
    return vectors.select("vec_id", "embedding").orderBy("vec_id", "embedding").limit(ENTRIES).toArrow().column("embedding").combine_chunks()


def better_books(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the floored mean of the parts nearest to it; unused entries stay."""
    _, entries, width = books.shape

    def run(batches: Batches) -> Batches:
        sums = np.zeros((PARTS, entries, width + 1), dtype=np.int64)
        for batch in batches:
            if len(batch):
                parts = _parts(batch.column(0))
                for p in range(PARTS):
                    np.add.at(sums[p], nearest(parts[:, p], books[p])[0], np.pad(parts[:, p], ((0, 0), (0, 1)), constant_values=1))
        at = np.flatnonzero(sums.any(axis=2).ravel().repeat(width + 1))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at])], names=["at", "total"])

    totals = vectors.select("embedding").mapInArrow(run, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(PARTS * entries * (width + 1), dtype=np.int64)
    sums[totals.column("at").to_numpy()] = totals.column("total").to_numpy()
    sums = sums.reshape(PARTS, entries, width + 1)
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)


def compress(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks (part, entry, component) to read them with.

    ``vectors`` has vec_id and embedding, an array whose length is a multiple of 16. Rows with a
    null vector, with null or non-finite components, or with another length than the vector of
    the lowest id are left out. Other columns are kept, except that code and error are replaced: code has two hex digits
    for each part, and error is the squared distance (in steps of 1/256) to what the code stands
    for. A repeated vec_id is coded as often as it comes. An empty table gives no rows.
    """
    kept = usable(vectors.drop("code", "error"))
    first = _lowest(kept)
    lengths = first.value_lengths().to_pylist()
    if lengths:
        if lengths[0] % PARTS:
            raise ValueError(f"vectors of {lengths[0]} components cannot be cut into {PARTS} equal parts")
        kept = kept.filter(F.size("embedding") == lengths[0])
        if len(set(lengths)) > 1:
            first = _lowest(kept)
    books = _parts(first).transpose(1, 0, 2)
    for _ in range(rounds if books.size else 0):
        books = better_books(kept, books)
    at = kept.columns.index("embedding")

    def run(batches: Batches) -> Batches:
        for batch in batches:
            if len(batch):
                parts = _parts(batch.column(at))
                found = [nearest(parts[:, p], books[p]) for p in range(PARTS)]
                codes = np.stack([w for w, _ in found], axis=1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([row.tobytes().hex() for row in codes]), pa.array(sum(d for _, d in found))],
                    names=[*batch.schema.names, "code", "error"])

    schema = kept.withColumn("code", F.lit("")).withColumn("error", F.lit(0).cast("long")).schema
    return kept.mapInArrow(run, schema), books


def decoded(code: str, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return np.concatenate([books[p, n] for p, n in enumerate(bytes.fromhex(code))]) / STEPS


def with_label_errors(codes: DataFrame) -> DataFrame:
    """``codes`` with label_error, the error summed over all rows of the same label; null is a label."""
    rows = materialize(codes, "vector-codes")
    sums = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return rows.join(sums, rows["label"].eqNullSafe(sums["of"])).drop("of")
