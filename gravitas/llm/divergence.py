"""Quality rules from how far a text's make-up is from its language's.

Two histograms describe a text: its characters by class, and its words among the language's
most common ones. Both are compared with those of all texts of the language by Jensen-Shannon
distance. Texts too short for a histogram to mean anything pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravitas.session import materialize

WHITE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Words that make up a language's reference, found over all of its texts.
COMMON = 32
#: Largest distance from the reference (0 to 1) and the words a text needs to be judged by it.
MOST_CLASS_DISTANCE = 0.25
MOST_WORD_DISTANCE = 0.45
LEAST_WORDS = 50


def words_of(text: Column) -> Column:
    """The words of a text between ASCII white space; none if it is null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")


def runs_of_three(words: Column) -> Column:
    """Hash of the three words that begin at each place."""
    return F.when(F.size(words) < 3, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])))


def repeated_words(runs: Column) -> Column:
    """Words that lie in a run of three words found more than once in the text.

    Runs are sorted with their places; equal neighbours repeat. Their places, sorted again,
    each cover up to three words. Most texts repeat no run and need no sorting.
    """
    def places(order: Column) -> Column:
        same = lambda x, i: (x["run"] == F.get(order, i - 1)["run"]) | (x["run"] == F.get(order, i + 1)["run"])
        return F.sort_array(F.transform(F.filter(order, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: x["place"]))

    def covered(at: Column) -> Column:
        return F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))),
                           F.lit(0).cast("long"), lambda s, x: s + x)

    order = F.sort_array(F.transform(runs, lambda x, i: F.struct(x.alias("run"), i.alias("place"))))
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(
        _let(_let(order, places), covered))


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def without_lower(text: Column) -> Column:
    """A text without a-z, which make up most of it."""
    return F.regexp_replace(text, "[a-z]+", "")


def character_classes(text: Column, bare: Column) -> Column:
    """Characters by class: lower a-z, white space, upper A-Z, digits, other letters, the rest.

    ``bare`` is the text without a-z.
    """
    rest, left = bare, F.length(bare)
    sizes = [F.length(text) - left]
    for pattern in (WHITE, "[A-Z]+", "[0-9]+", r"[\p{L}\p{M}]+"):
        rest = F.regexp_replace(rest, pattern, "")
        sizes.append(left - F.length(rest))
        left = F.length(rest)
    return F.array(*sizes, left).cast("array<double>")


def _sum(a: Column) -> Column:
    return F.aggregate(a, F.lit(0.0), lambda s, x: s + x)


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance of two histograms of counts, 0 (alike) to 1 (nothing in common)."""
    def share(a: Column) -> Column:
        return _let(_sum(a), lambda total: F.transform(a, lambda x: x / F.greatest(total, F.lit(1e-300))))

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(F.lit(2.0) * x / (x + y))).otherwise(0.0)

    both = F.zip_with(share(p), share(q), lambda x, y: part(x, y) + part(y, x))
    return F.sqrt(F.greatest(_sum(both) / 2, F.lit(0.0)))


def common_words(docs: DataFrame) -> DataFrame:
    """A row for each lang: its most common words, and their counts followed by that of all others.

    The words and their counts come from a sketch of bounded size over all words.
    """
    words = docs.select("lang", F.explode(F.split("text", WHITE)).alias("word")).filter("word <> ''")
    top = words.groupBy("lang").agg(F.expr(f"approx_top_k(word, {COMMON}, 4096)").alias("top"),
                                    F.count("*").cast("double").alias("all"))
    counts = F.transform("top", lambda x: x["count"].cast("double"))
    return top.select(F.col("lang").alias("of"), F.transform("top", lambda x: x["item"]).alias("common"),
                      F.concat(counts, F.array(F.greatest(F.col("all") - _sum(counts), F.lit(0.0)))).alias("all_common"),
                      F.array_max(F.transform("top", lambda x: F.octet_length(x["item"]))).alias("longest"))


def judge(docs: DataFrame) -> DataFrame:
    """Measure every text and keep those whose make-up is near that of their language.

    ``docs`` needs doc_id, text and lang; a null lang is a language of its own. Returns a row per
    input row: doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (under 50 words, or over half of them in repeated runs), kept, class_distance and
    word_distance. A null text has no words and fails.
    """
    docs = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"))
    common = materialize(common_words(docs), "common-words")
    words, frequent = F.col("words"), F.col("common")
    # Most words are longer than any common one, which is quicker to tell.
    known = F.filter(words, lambda w: (F.octet_length(w) <= F.col("longest")) & F.array_contains(frequent, w))
    own = _let(known, lambda k: F.concat(
        F.transform(frequent, lambda c: (F.size(k) - F.size(F.array_remove(k, c))).cast("double")),
        F.array((F.size(words) - F.size(k)).cast("double"))))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.withColumn("words", words_of(F.col("text"))).withColumn(
        "runs", runs_of_three(words)).withColumn("bare", without_lower(F.col("text")))
    measured = materialize(split.join(common, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "doc_id", "lang", F.size(words).cast("long").alias("n_words"),
        F.regexp_count("bare", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("runs")).alias("n_repeat_words"), character_classes(F.col("text"), F.col("bare")).alias("classes"),
        F.coalesce(jensen_shannon(own, F.col("all_common")), F.lit(0.0)).alias("word_distance")), "measures")

    of_lang = measured.groupBy(F.col("lang").alias("of")).agg(F.array(*[F.sum(F.col("classes")[i]) for i in range(6)]).alias("all_classes"))
    found = measured.join(materialize(of_lang, "classes"), F.col("lang").eqNullSafe(F.col("of"))).withColumn(
        "class_distance", jensen_shannon(F.col("classes"), F.col("all_classes")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    odd = (F.col("n_words") >= LEAST_WORDS) & (
        (F.col("class_distance") > MOST_CLASS_DISTANCE) | (F.col("word_distance") > MOST_WORD_DISTANCE))
    characters = _sum("classes") - F.col("classes")[1]
    return found.select("doc_id", "n_words", characters.cast("long").alias("word_chars"), "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & ~odd).alias("kept"), "class_distance", "word_distance")
