"""Byte-level BPE: texts to token ids and back, equal to the ``tokenizers`` library's results.

A tokenizer file is read once on the driver and its tables travel with the tasks. In a task,
the texts of an Arrow batch are cut into pieces (words with their leading space, numbers,
punctuation, white space) with array operations, and each distinct piece is merged once.
"""

from __future__ import annotations

import heapq
import json
import sys
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from gravitas.llm import arrays

# Distinct pieces whose ids a task remembers before it starts afresh: about 100 bytes each.
REMEMBERED = 1 << 19
# Ids that are decoded at a time, which bounds a task's memory.
GROUP_IDS = 500_000

LETTER, NUMBER, SPACE, OTHER = range(4)

# Unicode's White_Space characters.
WHITE_SPACE = [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_kinds: np.ndarray | None = None


def kind_table() -> np.ndarray:
    """The kind of every code point: letter, number, white space or other."""
    global _kinds
    if _kinds is None:
        by = {"L": LETTER, "N": NUMBER}
        _kinds = np.fromiter((by.get(unicodedata.category(chr(i))[0], OTHER) for i in range(sys.maxunicode + 1)),
                             dtype=np.uint8, count=sys.maxunicode + 1)
        _kinds[WHITE_SPACE] = SPACE
    return _kinds


def piece_starts(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the pieces of some texts begin, as a mask over their characters.

    ``codes`` are the texts' code points without gaps and ``first`` marks where a text begins.
    A piece is an English contraction ('s 't 're 've 'm 'll 'd) or a run of letters, numbers
    or other characters with at most one space before it. White space stands on its own, but
    its last character goes to what follows if it is a space.
    """
    n = len(codes)
    kind = kind_table()[codes]
    start = first.copy()
    start[1:] |= kind[1:] != kind[:-1]
    inner = ~first[1:]
    white = kind == SPACE
    last = np.flatnonzero(white[:-1] & ~white[1:] & inner)
    start[last] = True
    start[last[codes[last] == 0x20] + 1] = False

    marks = np.flatnonzero((codes == 0x27) & start)
    if len(marks):
        ahead = np.append(codes, [0, 0, 0])
        other_text = np.append(first, [True, True, True])
        one, two = ahead[marks + 1], ahead[marks + 2]
        near = ~other_text[marks + 1]
        short = near & np.isin(one, [ord(c) for c in "stmd"])
        long = near & ~other_text[marks + 2] & np.isin(
            one << 32 | two, [ord(a) << 32 | ord(b) for a, b in ("re", "ve", "ll")])
        start[marks[short | long] + 1] = False
        after = np.concatenate([marks[short] + 2, marks[long] + 3])
        start[after[after < n]] = True
    return start


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the others follow from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """The tables of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.source = f.read()
        spec = json.loads(self.source)
        split, model = spec["pre_tokenizer"] or {}, spec["model"]
        if (split.get("type"), split.get("add_prefix_space"), split.get("use_regex", True)) != (
                "ByteLevel", False, True) or model["type"] != "BPE" or spec["normalizer"]:
            raise ValueError(f"{path} is not a byte-level BPE tokenizer without normalisation")
        symbols = byte_symbols()
        ids = model["vocab"]
        size = max([*ids.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.size = size
        self.strings = [b""] * size
        for token, i in ids.items():
            self.strings[i] = bytes(symbols[c] for c in token)
        #: Strings that become one id wherever they occur in a text.
        self.special = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
        for token, i in self.special.items():
            self.strings[i] = token
        self.of_byte = [0] * 256
        for c, b in symbols.items():
            self.of_byte[b] = ids[c]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        #: Rank of each pair of ids that merges, and the id that a rank makes.
        self.ranks = {ids[a] * size + ids[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: the pair of the lowest rank merges first, the leftmost of equals.

        Symbols form a doubly linked list. A merge leaves entries of its old neighbours in the
        queue; they are skipped when they come up, as their pair is no longer there.
        """
        ids = [self.of_byte[b] for b in piece]
        n = len(ids)
        ranks, merged, size = self.ranks, self.merged, self.size
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = []
        for i in range(n - 1):
            rank = ranks.get(ids[i] * size + ids[i + 1])
            if rank is not None:
                queue.append((rank, i))
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            if ids[i] < 0 or j >= n or ranks.get(ids[i] * size + ids[j]) != rank:
                continue
            ids[i], ids[j] = merged[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                new = ranks.get(ids[i] * size + ids[k])
                if new is not None:
                    heapq.heappush(queue, (new, i))
            h = before[i]
            if h >= 0:
                new = ranks.get(ids[h] * size + ids[i])
                if new is not None:
                    heapq.heappush(queue, (new, h))
        return [i for i in ids if i >= 0]


def _spread(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``flat[start : start + length]`` of each span, one after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


class Encoder:
    """Encodes groups of texts and remembers the ids of their pieces."""

    def __init__(self, vocabulary: Vocabulary, encode_pieces: Callable[[list[str]], list[list[int]]] | None = None,
                 remembered: int = REMEMBERED):
        self.remembered = remembered
        self.special = vocabulary.special
        self.encode_pieces = encode_pieces or (lambda pieces: [vocabulary.merge(p.encode()) for p in pieces])
        self.forget()

    def forget(self) -> None:
        self.place: dict[int, int] = {}
        self.ids = np.zeros(0, dtype=np.uint32)
        self.lengths = np.zeros(0, dtype=np.int64)

    def learn(self, hashes: list[int], pieces: list[str]) -> None:
        ids = [self.special[p.encode()] if p.encode() in self.special else None for p in pieces]
        plain = iter(self.encode_pieces([p for p, i in zip(pieces, ids) if i is None]))
        new = [next(plain) if i is None else [i] for i in ids]
        for h in hashes:
            self.place[h] = len(self.place)
        self.ids = np.concatenate([self.ids, *[np.array(x, dtype=np.uint32) for x in new]])
        self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, new), np.int64, len(new))])

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and where each text's ids begin (n + 1 bounds)."""
        strings = [t.decode("utf-8", "replace") for t in texts]
        bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, strings), np.int64, len(strings)))])
        text = "".join(strings)
        if not text:
            return np.zeros(0, dtype=np.uint32), bounds
        codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
        first = np.zeros(len(codes) + 1, dtype=bool)
        first[bounds] = True
        whole = []
        for token in self.special:
            for k, t in enumerate(strings):
                at = t.find(mark := token.decode())
                while at >= 0:
                    whole.append((bounds[k] + at, bounds[k] + at + len(mark)))
                    at = t.find(mark, at + len(mark))
        for a, b in whole:
            first[[a, b]] = True
        start = piece_starts(codes, first[:-1])
        for a, b in whole:
            start[a + 1 : b] = False
        starts = np.flatnonzero(start)
        ends = np.append(starts[1:], len(codes))
        hashes, where, which = np.unique(arrays.span_hashes(codes.astype(np.uint64) + np.uint64(1), starts, ends),
                                         return_index=True, return_inverse=True)
        keys = hashes.tolist()
        if len(self.place) + len(keys) > self.remembered:
            self.forget()
        new = [i for i, h in enumerate(keys) if h not in self.place]
        if new:
            at = where[new]
            self.learn([keys[i] for i in new], [text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        place = np.fromiter(map(self.place.__getitem__, keys), np.int64, len(keys))[which]
        lengths = self.lengths[place]
        ids = _spread(self.ids, (np.cumsum(self.lengths) - self.lengths)[place], lengths)
        before = np.concatenate([[0], np.cumsum(lengths)])
        return ids, before[np.searchsorted(starts, bounds)]


Batches = Iterator[pa.RecordBatch]


def encode_batches(vocabulary: Vocabulary, **how) -> Callable[[Batches], Batches]:
    """(doc_id, text) batches to (doc_id, ids) batches, for ``mapInArrow``."""

    def run(batches: Batches) -> Batches:
        encoder = Encoder(vocabulary, **how)
        for batch in batches:
            for first, texts in arrays.groups(batch.column("text"), arrays.GROUP_BYTES // 2):
                ids, bounds = encoder.encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, len(texts)), lists],
                                                 names=["doc_id", "ids"])

    return run


def decode_batches(vocabulary: Vocabulary) -> Callable[[Batches], Batches]:
    """Adds to batches with ids the text that their vocabulary strings make."""

    def run(batches: Batches) -> Batches:
        lengths = np.fromiter(map(len, vocabulary.strings), np.int64, vocabulary.size)
        starts = np.cumsum(lengths) - lengths
        strings = np.frombuffer(b"".join(vocabulary.strings), dtype=np.uint8)
        for batch in batches:
            sizes = np.cumsum(batch.column("ids").fill_null([]).value_lengths().to_numpy())
            first = 0
            while first < len(sizes):
                # Rows of about GROUP_IDS ids, and one at least.
                before = sizes[first - 1] if first else 0
                stop = max(first + 1, int(np.searchsorted(sizes, before + GROUP_IDS)))
                part = batch.slice(first, stop - first)
                ids = part.column("ids").fill_null([]).flatten().to_numpy()
                data = _spread(strings, starts[ids], lengths[ids]).tobytes()
                ends = np.concatenate([[0], np.cumsum(lengths[ids])])[sizes[first:stop] - before].tolist()
                texts = [data[a:b].decode("utf-8", "replace") for a, b in zip([0, *ends], ends)]
                yield part.append_column("text", pa.array(texts, pa.string()))
                first = stop

    return run


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id and ids (array of int) of every whole text; a null text counts as empty.

    A special token's string in a text becomes that token's id.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode_batches(vocabulary), f"doc_id {kind}, ids array<int>")


def decode(tokens: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``tokens`` (doc_id, ids) with the decoded text; bytes that are not UTF-8 become U+FFFD."""
    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "ids").mapInArrow(
        decode_batches(vocabulary), f"doc_id {kind}, ids array<int>, text string")


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """doc_id, ids and the text decoded from them, in one pass over the texts."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: decode_batches(vocabulary)(encode_batches(vocabulary)(batches)),
        f"doc_id {kind}, ids array<int>, text string")


def round_trip_digests(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode every text; return each row's token count and digests of both results.

    Returns doc_id, n_tokens, ids_sha256 (ids as little-endian unsigned 32-bit integers) and
    decoded_sha256 (UTF-8), in lowercase hex. All steps run in one pass over the texts.
    """
    from hashlib import sha256

    def digest(batches: Batches) -> Batches:
        for batch in decode_batches(vocabulary)(encode_batches(vocabulary)(batches)):
            lists = batch.column("ids")
            ids, ends = lists.flatten().to_numpy().astype("<u4"), np.cumsum(lists.value_lengths().to_numpy())
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), lists.value_lengths().cast(pa.int64()),
                pa.array([sha256(ids[a:b]).hexdigest() for a, b in zip(np.append(0, ends), ends)], pa.string()),
                pa.array([sha256(t.encode()).hexdigest() for t in batch.column("text").to_pylist()], pa.string())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        digest, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
