"""Spelling variants of words, found by asymmetric q-chunks.

Of two words that differ by one letter, the longer one is cut into two disjoint chunks, its first
and its last letters. One edit spoils one of them at most, so the other is a gram of the shorter
word, at the same place or one before it. Words meet by chunk, place and length. Where many share
a chunk, what it leaves of them is cut again in the same way, until few are left or until only one
letter can differ. All pairs that meet are verified.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import saved

PAIRED_GROUP = 24            # largest group in which every pair is verified without cutting again
# All but A-Z, a-z and À-ÿ, as ranges: Java is several times as slow with a negated class.
NO_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\xBF\x{100}-\x{10FFFF}]+"


def count_words(docs: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n): the runs of letters in ``docs`` (text), A-Z in lower case, with at least
    ``min_length`` letters and ``min_count`` occurrences."""
    runs = F.split(F.translate("text", ascii_uppercase, ascii_lowercase), NO_LETTERS)
    words = docs.select(F.explode(F.filter(runs, lambda w: F.length(w) >= min_length)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _cut(rows: DataFrame) -> DataFrame:
    """``rows`` split by chunk: two per row, for the first and the last letters of ``rest``.

    ``longer`` is the length of ``rest`` in the longer word of a pair, so that the shorter one
    gives grams of the same size; its last gram starts one place earlier.
    """
    size = F.floor(F.col("longer") / 2).cast("int")
    length = F.length("rest")

    def part(name: str, chunk: Column, rest: Column) -> Column:
        return F.struct(F.xxhash64("key", F.lit(name), chunk).alias("key"), rest.alias("rest"),
                        (F.col("longer") - size).alias("longer"))

    first = part("first", F.substr("rest", F.lit(1), size), F.substr("rest", size + 1))
    last = part("last", F.substr("rest", length - size + 1), F.substr("rest", F.lit(1), length - size))
    return rows.select("word", "n", "whole", F.inline(F.array(first, last)))


def _met(rows: DataFrame) -> DataFrame:
    """Pairs (a, a_n, b, b_n) of different words with the same key, the first of them ``whole``
    (it can be the longer one)."""
    side = lambda name: (F.col("word").alias(name), F.col("n").alias(f"{name}_n"))
    whole = rows.where("whole").select("key", *side("a"))
    others = rows.select("key", "whole", *side("b"))
    return whole.join(others, "key").where("a < b or (not whole and a != b)").drop("key", "whole")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs (a, a_n, b, b_n), in one order each, of ``words`` (word, n) that differ by exactly
    one inserted, deleted or replaced letter."""
    length = F.length("word")
    # A word meets others of its length, and longer ones by one letter.
    roles = F.array(*(F.struct((length + more).alias("longer"), F.lit(more == 0).alias("whole"))
                      for more in (0, 1)))
    rows = words.select("word", "n", F.inline(roles)).select(
        "word", "n", "whole", F.xxhash64("longer").alias("key"), F.col("word").alias("rest"), "longer")
    found = None
    while True:
        rows = saved(_cut(rows), "variant-chunks")
        sizes = rows.groupBy("key").agg(F.count("*").alias("size"), F.max("longer").alias("left"))
        # Where one letter is left, all that meet are near.
        done = sizes.where((F.col("size") > 1) & ((F.col("size") <= PAIRED_GROUP) | (F.col("left") <= 1)))
        pairs = _met(rows.join(done.select("key"), "key", "left_semi")).where(
            F.levenshtein("a", "b", 1) == 1)
        pairs = saved(pairs.select(F.least("a", "b").alias("a"), F.when(
            F.col("a") < F.col("b"), F.col("a_n")).otherwise(F.col("b_n")).alias("a_n"),
            F.greatest("a", "b").alias("b"), F.when(
            F.col("a") < F.col("b"), F.col("b_n")).otherwise(F.col("a_n")).alias("b_n")), "variant-pairs")
        found = pairs if found is None else found.union(pairs)
        rows = rows.join(sizes.where((F.col("size") > PAIRED_GROUP) & (F.col("left") > 1)).select("key"),
                         "key", "left_semi")
        if rows.isEmpty():
            return found.distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) of each word in ``forms`` (word, form): the last of its forms' forms.

    Every step doubles how far a root lies from its word, so that a few suffice.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "variant-roots")
    while True:
        next_ = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        step = saved(roots.join(next_, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"),
            F.col("further").isNotNull().alias("moved")), "variant-roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """The usual spelling of each of ``words`` (word, n: its occurrences).

    Returns word, form, root, n, n_near and form_n. ``form`` is the near word (one letter
    inserted, deleted or replaced) of largest n, the first in code-point order among equals, if
    it occurs at least ``ratio`` times as often, else null; form_n is its n. ``root`` is where
    following forms ends, the word itself if it has none. n_near counts the near words. Rows
    that repeat a word are added up; null words, and rows without a positive n, are left out.
    Other columns are ignored.
    """
    words = saved(words.where("word is not null and n > 0").groupBy("word").agg(
        F.sum("n").cast("long").alias("n")), "variant-words")
    pairs = near_words(words)
    near = pairs.select("a", "b", "b_n").union(pairs.select("b", "a", "a_n")).toDF("word", "form", "form_n")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(
        F.struct((-F.col("form_n")).alias("order"), "form")).alias("best"))
    joined = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(-F.col("best.order") >= ratio * F.col("n"), F.col("best")).alias("best")), "variant-forms")
    forms = joined.select("word", F.col("best.form").alias("form"), "n", "n_near",
                          (-F.col("best.order")).alias("form_n"))
    return forms.join(_roots(forms.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
