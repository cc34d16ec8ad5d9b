"""Language identification by nearest centroid.

A text becomes a TF-IDF vector of its letter n-grams, scaled to length 1. Each language has
several centroids, found by clustering a sample of its labelled texts. A text gets the language
of the centroid with the highest cosine and is rejected when even that one is far away.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gravitas.llm import arrays
from gravitas.llm.bpe import LETTER, Batches, kind_table

#: Texts of each language that the model is fitted on, picked by a hash of their content.
SAMPLE = 300
CLUSTERS = 4
#: Hashed n-gram features and the longest n-gram.
FEATURES, LONGEST = 8192, 3
#: A text is rejected if its cosine is below this part of what the sample's own texts reach
#: (their lowest percentile).
MARGIN = 0.5
#: Texts with fewer n-grams (about a dozen words) say too little to be rejected.
LEAST_GRAMS = 150

UNKNOWN = "und"


def feature_counts(texts: list[bytes]) -> np.ndarray:
    """Counts of hashed 1- to 3-grams of letters for each text; words begin and end with a space.

    Case is ignored, and all that is not a letter counts as one space.
    """
    strings = [t.decode("utf-8", "replace").lower() for t in texts]
    text = " " + " ".join(strings) + " "
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    lengths = np.fromiter(map(len, strings), np.int64, len(strings)) + 1
    of = np.append(np.repeat(np.arange(len(texts)), lengths), [len(texts) - 1])
    letter = kind_table()[codes] == LETTER
    keep = letter | np.append(True, letter[:-1])
    codes, of = np.where(letter, codes, 0)[keep].astype(np.uint64), of[keep]
    total = np.zeros(len(texts) * FEATURES, dtype=np.int64)
    gram = np.zeros(len(codes), dtype=np.uint64)
    for n in range(LONGEST):
        # Runs of n + 1 characters, the last one at each place.
        gram = np.append([np.uint64(0)], gram[:-1]) * np.uint64(0x110000) + codes if n else codes.copy()
        whole = of[n:] == of[: len(of) - n] if n else np.ones(len(of), dtype=bool)
        slot = (arrays.mix(gram[n:] + np.uint64(n << 60)) % np.uint64(FEATURES)).astype(np.int64)
        real = whole & (gram[n:] != 0)
        total += np.bincount(of[n:][real] * FEATURES + slot[real], minlength=len(total))
    return total.reshape(len(texts), FEATURES)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray  # unit vectors as columns
    owners: np.ndarray  # index of each centroid's language
    least: np.ndarray  # each centroid's lowest cosine that is not rejected

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts).astype(np.float32) * self.idf)

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language index, cosine and rejection of each text."""
        cosine = self.vectors(counts) @ self.centroids
        best = cosine.argmax(axis=1)
        score = np.clip(cosine[np.arange(len(best)), best], 0, 1)
        return self.owners[best], score, (score < self.least[best]) & (counts.sum(axis=1) >= LEAST_GRAMS)


def _clusters(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Unit centroids of ``x`` by spherical k-means; each new seed is the row farthest from the others."""
    seeds = [_unit(x.mean(axis=0, keepdims=True))[0]]
    while len(seeds) < min(k, len(x)):
        seeds.append(x[(x @ np.array(seeds).T).max(axis=1).argmin()])
    centroids = np.array(seeds)
    for _ in range(rounds):
        nearest = (x @ centroids.T).argmax(axis=1)
        centroids = _unit(np.array([x[nearest == i].mean(axis=0) if (nearest == i).any() else centroids[i]
                                    for i in range(len(centroids))]))
    used = np.unique((x @ centroids.T).argmax(axis=1))
    return centroids[used]


def _dense(texts: pa.Table) -> np.ndarray:
    """A row of feature counts for each text from its features (slots) and their counts."""
    slots, counts = (texts[c].combine_chunks() for c in ("slots", "counts"))
    dense = np.zeros((len(texts), FEATURES), dtype=np.int32)
    dense[slots.value_parent_indices().to_numpy(), slots.flatten().to_numpy()] = counts.flatten().to_numpy()
    return dense


def fit(labelled: DataFrame, sample: int = SAMPLE, clusters: int = CLUSTERS) -> LanguageModel:
    """Fit on at most ``sample`` distinct texts of each language in ``labelled`` (text, lang).

    Rows with a null text or lang, or without letters, teach nothing. The sample is the same in
    every run: the texts of the lowest hashes. Only the sample's features reach the driver, and it
    makes the vectors of one language at a time.
    """
    hashed = labelled.select("lang", F.xxhash64("text").alias("pick"), "text").filter(
        "lang is not null and text is not null")
    order = Window.partitionBy("lang").orderBy("pick")
    picks = (hashed.select("lang", "pick").distinct().withColumn("rank", F.row_number().over(order))
             .filter(F.col("rank") <= sample).select("lang", "pick"))
    # Languages times sample rows of a name and a number: small at any input size.
    chosen = hashed.join(F.broadcast(picks), ["lang", "pick"]).select("lang", "pick", "text")

    def count(batches: Batches) -> Batches:
        for batch in batches:
            for first, texts in arrays.groups(batch.column(2), arrays.GROUP_BYTES // 2):
                counts = feature_counts(texts)
                of, slots = np.nonzero(counts)
                bounds = pa.array(np.searchsorted(of, np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(first, len(texts)) for i in (0, 1)),
                     pa.ListArray.from_arrays(bounds, pa.array(slots, pa.int16())),
                     pa.ListArray.from_arrays(bounds, pa.array(counts[of, slots], pa.int32()))],
                    names=["lang", "pick", "slots", "counts"])

    texts = (chosen.mapInArrow(count, "lang string, pick long, slots array<short>, counts array<int>")
             .filter("size(slots) > 0").groupBy("lang", "pick").agg(F.first(F.struct("slots", "counts")).alias("text"))
             .select("lang", "pick", "text.*").toArrow().sort_by([("lang", "ascending"), ("pick", "ascending")]))
    languages = sorted(texts["lang"].unique().to_pylist())
    having = np.bincount(pc.list_flatten(texts["slots"]).to_numpy(), minlength=FEATURES)
    idf = np.log((1 + len(texts)) / (1 + having)).astype(np.float32) + 1
    model = LanguageModel(languages, idf, np.zeros((FEATURES, 0)), np.zeros(0, np.int64), np.zeros(0))
    centroids, least = [], []
    for i, lang in enumerate(languages):
        own = model.vectors(_dense(texts.filter(pc.equal(texts["lang"], lang))))
        found = _clusters(own, clusters)
        centroids += [*found]
        model.owners = np.append(model.owners, np.full(len(found), i))
        least += [MARGIN * np.percentile((own @ found.T).max(axis=1), 1)] * len(found)
    model.centroids = np.array(centroids, dtype=np.float32).reshape(-1, FEATURES).T
    model.least = np.array(least)
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred, score (the cosine, 0 to 1) and rejected.

    A null text or one without a letter is ``und`` with score 0 and rejected, as are all texts if
    the model knows no language. Other rejected texts keep the nearest language as lang_pred.
    Very short texts are far from every centroid and are not rejected for it.
    All columns of ``docs`` are returned; any that have these three names are replaced.
    """
    new = ["lang_pred", "score", "rejected"]
    docs = docs.drop(*new)
    at = docs.columns.index("text")
    names = np.array([*model.languages, UNKNOWN], dtype=object)

    def run(batches: Batches) -> Batches:
        for batch in batches:
            for first, texts in arrays.groups(batch.column(at), arrays.GROUP_BYTES // 2):
                # Many short texts make a large matrix, so they go in blocks.
                for k in range(0, len(texts), 512):
                    counts = feature_counts(texts[k : k + 512])
                    blank = counts.sum(axis=1) == 0
                    if model.languages:
                        which, score, rejected = model.predict(counts)
                    else:
                        blank = np.ones(len(counts), dtype=bool)
                        which, score, rejected = np.zeros(len(counts), np.int64), np.zeros(len(counts)), blank
                    part = batch.slice(first + k, len(counts))
                    yield pa.RecordBatch.from_arrays([
                        *part.columns, pa.array(names[np.where(blank, len(names) - 1, which)], pa.string()),
                        pa.array(np.where(blank, 0.0, score).astype(np.float64)), pa.array(rejected | blank)],
                        names=[*part.schema.names, *new])

    fields = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()),
                           T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])
    return docs.mapInArrow(run, fields)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, picked by id, that a model is tested on and never fitted to."""
    return F.crc32(doc_id.cast("string")) % 4 == 2
