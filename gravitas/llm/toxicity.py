"""Toxicity of texts and of their sentences, by multiple-instance learning.

Labels are known for whole documents only. A sentence's chance to be toxic is a logistic function
of its words; a document is toxic if any of its sentences is (noisy-or), so its chance is one
minus the product of the sentences' chances not to be. Fitting this to document labels teaches
which words, and thus which sentences, are to blame.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gravitas.llm.bpe import Batches
from gravitas.session import materialize

#: Distinct labelled texts of each label that the model is fitted on, picked by a hash of the text.
SAMPLE = 5000
#: Texts with more characters are left out of that sample (never out of scoring).
LONGEST = 200_000
#: Words and word beginnings that the model weighs: those that tell toxic texts best.
FEATURES = 1024
BEGINNINGS = (3, 4, 5, 6, 7)
#: Least log-likelihood gain of a feature over the sample.
GAIN = 6.0
ROUNDS = 200
#: Words whose weight a task remembers.
REMEMBER = 500_000

WORD = re.compile(r"[^\W\d_]+")
SENTENCE = re.compile(r"[^.!?。！？\n]+[.!?。！？]*")


def features(word: str) -> list[str]:
    """The lower-case word and its beginnings, which stand for all words that share them."""
    return [word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) > n)]


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def logits(self, text: str, known: dict[str, tuple[str, ...]]) -> Iterator[float]:
        """The logit of each sentence with a word; ``known`` remembers words' features between calls."""
        for sentence in SENTENCE.finditer(text.lower()):
            words = set(WORD.findall(sentence[0]))
            found = set()  # a feature counts once in a sentence
            for word in words:
                have = known.get(word)
                if have is None:
                    if len(known) >= REMEMBER:
                        known.clear()
                    have = known[word] = tuple(f for f in features(word) if f in self.weights)
                found.update(have)
            if words:
                yield self.bias + sum(self.weights[f] for f in sorted(found))

    def chance(self, text: str, known: dict[str, tuple[str, ...]]) -> float:
        """Noisy-or of the sentences' chances to be toxic; a text without words has none."""
        return float(-np.expm1(-np.logaddexp(0, np.fromiter(self.logits(text, known), float)).sum()))


def _sample(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """At most ``sample`` distinct texts of each label: those of the lowest hashes.

    Only hashes meet the labels; the texts of those picked are fetched by hash afterwards.
    """
    hashed = docs.filter(F.length("text") <= LONGEST).select("doc_id", F.xxhash64("text").alias("pick"))
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).filter(F.col("toxic").isin(0, 1))
    picks = materialize(hashed.join(known, "doc_id").select("toxic", "pick").distinct(), "toxicity-picks")
    few = [picks.filter(F.col("toxic") == label).orderBy("pick").limit(sample) for label in (0, 1)]
    # Twice ``sample`` pairs of numbers at most.
    chosen = docs.select(F.xxhash64("text").alias("pick"), "text").join(F.broadcast(few[0].unionByName(few[1])), "pick")
    return materialize(chosen.groupBy("toxic", "pick").agg(F.first("text").alias("text")), "toxicity-sample")


def _count(batches: Batches) -> Batches:
    """How many texts of each label hold each feature."""
    totals: Counter = Counter()

    def flush() -> pa.RecordBatch:
        keys = list(totals)
        out = pa.RecordBatch.from_pydict({"toxic": pa.array([k[0] for k in keys], pa.int32()), "feature": pa.array([k[1] for k in keys], pa.string()),
                                          "texts": pa.array([totals[k] for k in keys], pa.int64())})
        totals.clear()
        return out

    for batch in batches:
        for label, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
            totals.update({(label, f) for w in set(WORD.findall(text.lower())) for f in features(w)})
            if len(totals) >= REMEMBER:
                yield flush()
    yield flush()


def _telling_features(sample: DataFrame, sizes: dict[int, int]) -> list[str]:
    """The features whose share among toxic texts exceeds that among others by the highest gain."""
    counts = sample.select("toxic", "text").mapInArrow(_count, "toxic int, feature string, texts long").groupBy("feature").agg(
        *[F.sum(F.when(F.col("toxic") == label, F.col("texts")).otherwise(0)).alias(name) for label, name in ((1, "hits"), (0, "others"))])
    share = lambda name, label: (F.col(name) + 0.5) / F.lit(sizes.get(label, 0) + 1.0)
    gain = F.col("hits") * F.log(share("hits", 1) / share("others", 0))
    best = counts.filter("hits >= 3").withColumn("gain", gain).filter(F.col("gain") > GAIN)
    return [r["feature"] for r in best.orderBy(F.desc("gain"), "feature").limit(FEATURES).collect()]


def _bags(sample: DataFrame, names: list[str]) -> tuple[np.ndarray, list[list[tuple[int, ...]]]]:
    """Labels and sentences of the sample; a sentence is the numbers of its features."""
    number = {f: i for i, f in enumerate(names)}

    def run(batches: Batches) -> Batches:
        for batch in batches:
            bags = []
            for text in batch.column("text").to_pylist():
                words = (set(WORD.findall(s[0])) for s in SENTENCE.finditer(text.lower()))
                bags.append([sorted({number[f] for w in ws for f in features(w) if f in number}) for ws in words if ws])
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("pick"), pa.array(bags, pa.list_(pa.list_(pa.int32())))],
                                             names=["toxic", "pick", "bag"])

    rows = sample.select("toxic", "pick", "text").mapInArrow(run, "toxic int, pick long, bag array<array<int>>").toArrow().sort_by(
        [("pick", "ascending"), ("toxic", "ascending")])
    return rows.column("toxic").to_numpy(), [[tuple(s) for s in bag] for bag in rows.column("bag").to_pylist()]


def _train(labels: np.ndarray, bags: list[list[tuple[int, ...]]], size: int) -> tuple[np.ndarray, float]:
    """Weights and bias of the highest likelihood, by gradient steps over all sentences at once."""
    patterns: dict[tuple[int, ...], int] = {}
    pairs = Counter((d, patterns.setdefault(s, len(patterns))) for d, bag in enumerate(bags) for s in bag)
    doc, pattern = np.array(list(pairs), dtype=np.int64).reshape(-1, 2).T
    times = np.fromiter(pairs.values(), float, len(pairs))
    active = np.fromiter((f for p in patterns for f in p), np.int64)
    owner = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    # The rarer label counts for more, half way to an even balance.
    toxic = labels == 1
    more = np.sqrt((~toxic).sum() / max(1, toxic.sum()))
    x = np.append(np.zeros(size), -4.0)
    speed, scale = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, ROUNDS + 1):
        z = x[-1] + np.bincount(owner, x[active], minlength=len(patterns))
        total = np.bincount(doc, times * np.logaddexp(0, z)[pattern], minlength=len(labels))
        slope = np.where(toxic, -more / np.maximum(np.expm1(np.minimum(total, 50)), 1e-6), 1.0)
        per = np.bincount(pattern, slope[doc] * times, minlength=len(patterns)) / (1 + np.exp(-z))
        gradient = np.append(np.bincount(active, per[owner], minlength=size), per.sum()) / max(1, len(labels))
        gradient[:-1] += 1e-4 * x[:-1]
        speed, scale = 0.9 * speed + 0.1 * gradient, 0.99 * scale + 0.01 * gradient**2
        x -= 0.1 * speed / (1 - 0.9**step) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
    return x[:-1], float(x[-1])


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit on at most ``sample`` distinct texts of each label: ``docs`` has doc_id and text, ``labels`` doc_id and toxic.

    Rows with a null text, without doc_id, or with a label other than 0 and 1 teach nothing.
    Without toxic texts the model finds nothing toxic. The same rows give the same model.
    """
    chosen = _sample(docs, labels, sample)
    sizes = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    names = _telling_features(chosen, sizes) if 1 in sizes else []
    if not names:
        return ToxicityModel({}, -30.0)
    weights, bias = _train(*_bags(chosen, names), len(names))
    return ToxicityModel(dict(zip(names, weights.tolist())), bias)


def _extended(docs: DataFrame, name: str, spark_type: str, arrow_type: pa.DataType, measure: Callable[[str, dict], object]) -> DataFrame:
    """``docs`` with a column of what ``measure`` finds in each text; it also gets the task's remembered words."""
    docs = docs.drop(name)
    at = docs.columns.index("text")

    def run(batches: Batches) -> Batches:
        known: dict = {}
        for batch in batches:
            found = [measure(text or "", known) for text in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, arrow_type)], names=[*batch.schema.names, name])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, *T.StructType.fromDDL(f"{name} {spark_type}").fields]))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with score, the chance (0 to 1) that the whole text is toxic; without words it is 0.

    All columns of ``docs`` are returned; one named score is replaced.
    """
    return _extended(docs, "score", "double", pa.float64(), model.chance)


def offending_sentences(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """``docs`` with sentences: start and length, in characters, and chance of each that reaches ``least``.

    A column named sentences is replaced; a text without such sentences has an empty list.
    """

    def find(text: str, known: dict) -> list[dict]:
        spans = ({"start": s.start(), "length": len(s[0]), "chance": model.chance(s[0], known)} for s in SENTENCE.finditer(text))
        return [s for s in spans if s["chance"] >= least]

    kind = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("chance", pa.float64())]))
    return _extended(docs, "sentences", "array<struct<start: int, length: int, chance: double>>", kind, find)


def held_out(doc_id: Column) -> Column:
    """A third of the documents, picked by id, that a model is tested on and never fitted to."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))
