"""Token ids against the tokenizers library, and sequence files against what went in."""

from __future__ import annotations

import os
import random
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from gravitas.llm import bpe, jobs, token_files
from tests.llm.rows import documents

PIECES = ["'s", "'re", "'", "'ll", "'t", " ", "  ", "\n", "\t", " \n", "é", "é", "ß", "a", "B", "the", "1", "23", "!", "!!",
          "<|endoftext|>", "<|endof", " ", "　", "​", "\x1c", "\x85", "٣", "Ⅳ", "漢字", "😀", "'S", " '", "\r\n", "\0"]


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.tokenizer()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_odd_strings_encode_as_in_the_library(vocabulary, library):
    rng = random.Random(3)
    texts = ["".join(rng.choices(PIECES, k=rng.randint(0, 20))) for _ in range(4000)]
    for encoder in (bpe.Encoder(vocabulary), token_files.library_encoder(vocabulary)):
        ids, bounds = encoder.encode([t.encode() for t in texts])
        want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == want


def test_texts_survive_the_round_trip(docs, vocabulary, library):
    got = bpe.decode(bpe.encode(docs, vocabulary), vocabulary).collect()
    text = lambda i: (i is None, i or 0)
    assert sorted((text(r["doc_id"]), r["text"]) for r in got) == sorted((text(r[0]), r[1] or "") for r in documents())
    assert sorted(map(str, got)) == sorted(map(str, bpe.round_trip(docs, vocabulary).collect()))
    digests = {r["doc_id"]: r for r in bpe.round_trip_digests(docs, vocabulary).collect()}
    for r in (r for r in documents() if r[0] not in (None, 6)):
        ids = library.encode(r[1] or "", add_special_tokens=False).ids
        d = digests[r[0]]
        assert d["n_tokens"] == len(ids)
        assert d["ids_sha256"] == sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert d["decoded_sha256"] == sha256((r[1] or "").encode()).hexdigest()


def test_other_tokenizers_are_refused():
    with pytest.raises(ValueError):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_sequence_files_hold_all_documents_in_order(docs, no_docs, vocabulary, library):
    files = token_files.write_sequences(docs, vocabulary, length=16)
    order = sorted(documents(), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    start, want, every = 0, [], []
    for r in order:
        ids = [*library.encode(r[1] or "", add_special_tokens=False).ids, 0]
        want.append((r[0], start, len(ids), crc32(np.array(ids, "<u4").tobytes())))
        every += ids
        start += len(ids)
    got = [tuple(r) for r in token_files.read_documents(files).collect()]
    assert sorted(got, key=lambda r: r[1]) == want
    several = files.unionByName(files).unionByName(files)
    assert token_files.read_documents(several).rdd.getNumPartitions() == several.count() > 1

    first = files.orderBy("part").first()
    reader = token_files.open_sequences(first["path"], first["folder"])
    ids, mask = token_files.sequence(reader, 1)
    assert ids.tolist() == every[16:32] and mask.all() and not ids.flags.owndata
    assert token_files.read_documents(token_files.write_sequences(no_docs, vocabulary)).collect() == []
