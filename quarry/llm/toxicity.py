"""Toxicity by a classifier with a counterfactual regulariser.

A logistic regression over the words of a text and their stems (the first five to seven
letters of longer words, which inflected and compound forms share). For every labelled text that names an
identity group, a copy is made with each such term swapped for another of its kind, and the
squared difference of the two scores (as log-odds) is added to the loss. A group's name then
cannot make a text toxic by itself, which spares neutral mentions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import saved

# Terms for groups of people, by kind; a swap stays within a kind.
IDENTITY_TERMS = (
    "muslim christian jewish hindu buddhist catholic protestant sikh atheist".split(),
    "muslims christians jews hindus buddhists catholics protestants sikhs atheists".split(),
    "black white asian african european latino hispanic arab".split(),
    "gay straight lesbian bisexual transgender queer heterosexual".split(),
    "woman man girl boy".split(), "women men girls boys".split(),
    "female male".split(), "blind deaf disabled paralyzed".split(),
    "american mexican chinese indian russian german french turkish polish".split(),
    "young old elderly teenage".split(),
    "immigrant refugee native foreigner".split(),
    # German, French and Spanish
    "muslime christen juden buddhisten katholiken protestanten atheisten".split(),
    "frauen männer mädchen jungen".split(), "türken polen russen franzosen amerikaner".split(),
    "ausländer flüchtlinge einwanderer".split(), "schwule lesben homosexuelle".split(),
    "musulmans chrétiens juifs bouddhistes catholiques athées".split(),
    "femmes hommes filles garçons".split(), "arabes africains européens asiatiques".split(),
    "étrangers réfugiés immigrés".split(),
    "musulmanes cristianos judíos budistas católicos ateos".split(),
    "mujeres hombres niñas niños".split(), "extranjeros refugiados inmigrantes".split(),
)
KIND_OF = {term: kind for kind in IDENTITY_TERMS for term in kind}
LETTERS = re.compile(r"[^\W\d_]+")


STEMS = (5, 6, 7)
# Stems that name a group as its terms do; they would escape the regulariser.
IDENTITY_STEMS = frozenset(term[:n] + "-" for term in KIND_OF for n in STEMS if len(term) >= n)


def words_of(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, and their stems followed by a hyphen.

    Stems of identity terms are left out, so that only the terms themselves name a group.
    """
    words = set(LETTERS.findall((text or "").lower()))
    stems = {w[:n] + "-" for n in STEMS for w in words if len(w) > n}
    return words | (stems - IDENTITY_STEMS)


def swapped(words: Iterable[str]) -> set[str]:
    """``words`` with each identity term replaced by the next of its kind."""
    return {(kind := KIND_OF[w])[(kind.index(w) + 1) % len(kind)] if w in KIND_OF else w
            for w in words}


def telling_words(labelled: DataFrame, most: int = 400, evidence: float = 15.0) -> list[str]:
    """The words of (words, toxic) rows that differ most between the classes.

    Ranked by the log-likelihood ratio of their document counts; words under ``evidence``
    (chance in one of ten thousand words) are left out.
    """
    sizes = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, total = float(sizes[0] or 0), float(sizes[1])
    if not 0 < toxic < total:
        return []
    counts = labelled.select(F.explode("words").alias("word"), "toxic").groupBy("word").agg(
        F.sum("toxic").alias("a"), F.count("*").alias("n")).where("n >= 3")
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    a, n = F.col("a"), F.col("n")
    ratio = 2 * (part(a, n * toxic / total) + part(n - a, n * (1 - toxic / total))
                 + part(toxic - a, (total - n) * toxic / total)
                 + part(total - toxic - n + a, (total - n) * (1 - toxic / total)))
    best = counts.withColumn("ratio", ratio).where(F.col("ratio") >= evidence).orderBy(
        F.desc("ratio"), "word").limit(most)
    return [r["word"] for r in best.select("word").collect()]


def fit_weights(texts: list[set[str]], toxic: np.ndarray, words: list[str], fairness: float = 10.0,
                ridge: float = 0.03, steps: int = 30) -> dict[str, float]:
    """Word weights (the intercept under "") by Newton's method.

    Minimises the log loss, ``ridge`` times the squared weights, and ``fairness`` times the
    squared change of each text's log-odds when its identity terms are swapped.
    """
    column = {w: i + 1 for i, w in enumerate(dict.fromkeys([*words, *KIND_OF]))}

    def matrix(rows: list[set[str]]) -> np.ndarray:
        x = np.zeros((len(rows), len(column) + 1))
        x[:, 0] = 1
        for i, row in enumerate(rows):
            x[i, [column[w] for w in row if w in column]] = 1
        return x

    x = matrix(texts)
    change = matrix([t for t in texts if not KIND_OF.keys().isdisjoint(t)])
    change -= matrix([swapped(t) for t in texts if not KIND_OF.keys().isdisjoint(t)])
    penalty = ridge * np.eye(x.shape[1]) + fairness * change.T @ change
    penalty[0, 0] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - toxic) + penalty @ weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return {"": float(weights[0])} | {w: float(weights[i]) for w, i in column.items()
                                      if weights[i]}


def learn_toxicity(labelled: DataFrame, max_rows: int = 20_000, fairness: float = 10.0
                   ) -> dict[str, float]:
    """Word weights from labelled documents (doc_id, text, toxic 0 or 1; nulls are left out).

    Fits on about ``max_rows`` rows at most, picked by a hash of the id. Without both classes
    only the intercept is learned.
    """
    labelled = labelled.where("toxic in (0, 1)")
    rate = max_rows / max(1, labelled.count())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    split = F.pandas_udf(lambda texts: texts.map(lambda t: list(words_of(t))), "array<string>")
    rows = saved(labelled.where(draw < rate).select(
        F.col("toxic").cast("int").alias("toxic"),
        split(F.coalesce("text", F.lit(""))).alias("words")), "labelled-words")
    words = telling_words(rows)
    known = F.array(*map(F.lit, dict.fromkeys([*words, *KIND_OF])))
    found = rows.select("toxic", F.array_intersect("words", known).alias("words")).toPandas()
    return fit_weights([set(w) for w in found["words"]], found["toxic"].to_numpy(float), words,
                       fairness)


def score_toxicity(docs: DataFrame, weights: dict[str, float]) -> DataFrame:
    """``docs`` with ``toxicity``: the probability (0 to 1) that the whole text is toxic.

    Null and empty texts get the score of a text without words. Every row, repeated ones too,
    and all columns are kept (an earlier toxicity column is replaced); an empty table gives an
    empty one.
    """
    words = {w: v for w, v in weights.items() if w}

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        odds = [weights.get("", 0.0) + sum(words[w] for w in words.keys() & words_of(t))
                for t in texts]
        return pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))), dtype="float64")

    return docs.withColumn("toxicity", score("text"))
