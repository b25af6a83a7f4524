"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams (one to three characters, within
words) by rank. A document's own most frequent n-grams are looked up in each profile: the
out-of-place distance adds up how far apart the two ranks are, with a fixed amount for an
n-gram that the profile lacks. The nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROFILE_SIZE = 400
UNKNOWN = "und"
CHAR_BITS = 21               # a code point; three fit in 63 bits


@lru_cache(1)
def letter_table() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text in lower case and how often each occurs.

    An n-gram is its code points packed into one integer; runs of other characters count as
    one word boundary, which is part of the n-grams at the ends of a word.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = letter_table()[codes]
    if not letters.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    codes = np.where(letters, codes, 0).astype(np.int64)
    codes = np.concatenate(([0], codes[letters | np.append(False, letters[:-1])], [0]))
    pairs = (codes[:-1] << CHAR_BITS) | codes[1:]
    pairs = pairs[(codes[:-1] > 0) | (codes[1:] > 0)]
    triples = (codes[:-2] << 2 * CHAR_BITS) | (codes[1:-1] << CHAR_BITS) | codes[2:]
    grams = np.sort(np.concatenate((codes[codes > 0], pairs, triples[codes[1:-1] > 0])))
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    return grams[starts], np.diff(np.append(starts, len(grams)))


def learn_profiles(labelled: DataFrame, docs_per_language: int = 2000, size: int = PROFILE_SIZE
                   ) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, from (doc_id, text, lang) rows.

    Fits on about ``docs_per_language`` documents of each language, picked by a hash of the
    id. Rows without a language are left out; languages without a letter get no profile.
    """
    labelled = labelled.where(F.col("lang").isNotNull())
    # One number per language comes to the driver, so no text is shuffled to be sampled.
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return {}
    size_of = F.create_map(*(F.lit(x) for pair in sizes.items() for x in pair))[F.col("lang")]
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw * size_of < docs_per_language).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found = [gram_counts(t) for t in texts if t]
                grams = pd.Series(np.concatenate([c for _, c in found] or [[]]),
                                  np.concatenate([g for g, _ in found] or [[]]), np.int64)
                total = grams.groupby(level=0).sum()
                yield pd.DataFrame({"lang": lang, "gram": total.index.astype(np.int64),
                                    "n": total.to_numpy()})

    grams = sample.mapInPandas(count, "lang string, gram long, n long").groupBy(
        "lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = grams.withColumn("rank", rank).where(F.col("rank") <= size).orderBy(
        "lang", "rank").select("lang", "gram").toPandas()
    return {lang: part.tolist() for lang, part in rows.groupby("lang")["gram"]}


class RankOrder:
    """Profiles as one sorted n-gram table with a rank for each language."""

    def __init__(self, profiles: dict[str, list[int]]) -> None:
        self.languages = sorted(profiles)
        self.worst = max(map(len, profiles.values()), default=1)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.grams) + 1, len(self.languages)), -1, np.int64)
        for k, lang in enumerate(self.languages):
            self.ranks[np.searchsorted(self.grams, profiles[lang]), k] = range(len(profiles[lang]))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 minus its mean distance as a share of the worst.

        ``und`` and 0 for texts without a letter (or without any profile); the first
        language by name if several are equally near.
        """
        grams, counts = gram_counts(text or "")
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        top = grams[np.argsort(-counts, kind="stable")[:self.worst]]
        at = np.searchsorted(self.grams, top)
        at[at < len(self.grams)] = np.where(
            self.grams[at[at < len(self.grams)]] == top[at < len(self.grams)],
            at[at < len(self.grams)], len(self.grams))
        ranks = self.ranks[at]
        apart = np.where(ranks < 0, self.worst,
                         np.abs(ranks - np.arange(len(top))[:, None])).mean(axis=0)
        best = int(np.argmin(apart))
        return self.languages[best], float(1 - apart[best] / self.worst)


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]]) -> DataFrame:
    """``docs`` with lang_pred and lang_score, from the whole text alone.

    Null texts and texts without a letter are ``und`` with score 0. Every row, repeated ones
    too, and all columns are kept (an earlier lang_pred or lang_score is replaced); an empty
    table gives an empty one.
    """
    order = RankOrder(profiles)

    @F.pandas_udf("lang_pred string, lang_score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([order.identify(t) for t in texts],
                            columns=["lang_pred", "lang_score"])

    found = docs.withColumn("_language", identify("text"))
    return found.withColumns({c: F.col("_language")[c] for c in ("lang_pred", "lang_score")}
                             ).drop("_language")


def in_known_languages(found: DataFrame, usual: float) -> DataFrame:
    """The rows of ``found`` (text, lang, lang_pred, lang_score) that are like their language.

    Short texts, and those in scripts of many characters, score low. So a text needs the
    score ``usual`` or, if that is lower, the one that 99 % of the texts reach which are rightly
    labelled with its language and about as long (else the longest of the shorter ones). Where
    there are none, any score will do. A text whose own label agrees stays; ``und`` never does.
    """
    size = F.floor(F.log2(F.greatest(F.length("text"), F.lit(1)))).cast("int")
    scores = found.where("lang = lang_pred").groupBy("lang", size.alias("size")).agg(
        F.percentile_approx("lang_score", 0.01, 10_000).alias("score")).groupBy(F.col("lang").alias("_lang")).agg(
        F.collect_list(F.struct("size", "score")).alias("_scores"))
    least = F.array_max(F.filter("_scores", lambda x: x["size"] <= size))["score"]
    enough = F.col("lang_score") >= F.least(F.lit(usual), F.coalesce(least, F.lit(0.0)))
    agrees = F.coalesce(F.col("lang") == F.col("lang_pred"), F.lit(False))
    return found.where(F.col("lang_pred") != UNKNOWN).join(
        F.broadcast(scores), F.col("lang_pred") == F.col("_lang"), "left").where(
        agrees | enough).drop("_lang", "_scores")
