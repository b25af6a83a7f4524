"""Quality rules: simple text statistics, then robust multivariate outliers.

Documents that fail the base rules are rejected at once. For the others, five transformed
statistics are held against a minimum-covariance-determinant (MCD) estimate of their
language and source: the mean and covariance of the three quarters of the group that lie
closest to it, found by repeated concentration steps from several starts, of which the least
determinant wins. A document too far away by its Mahalanobis distance is an outlier. Groups with few documents share an estimate with the
other small groups of their language, or of all languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import saved

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8
CORE_SHARE = 0.75            # share of a group that the estimate is made from
MIN_GROUP = 50               # documents that a group needs for an estimate of its own
STARTS = 3                   # the median and two documents of the group
STEPS = 4                    # concentration steps from each start
BROADCAST_ROWS = 50_000      # estimates (about 300 bytes each) that every task may hold
CHI2_MEDIAN = 4.351          # median of a chi-squared variable with five degrees of freedom


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of eight words which occurs twice or more."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).astype(np.uint64)
    windows = np.zeros(n, np.uint64)
    for k in range(WINDOW_WORDS):
        windows = windows * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    order = np.argsort(windows, kind="stable")
    same = windows[order][1:] == windows[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += twice
    edges[WINDOW_WORDS:] -= twice
    return int(np.count_nonzero(np.cumsum(edges)))


def statistics_of(text: str | None) -> tuple[int, int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of a text."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()              # bytes split at the six ASCII white-space characters
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")),
            sum(map(text.count, SYMBOLS)), len(lines), len(lines) - len(set(lines)),
            repeated_words(words))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the statistics of every whole text (null: none)."""
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = np.array([statistics_of(t) for t in batch.pop("text")], np.int64)
            yield batch.assign(**dict(zip(names, found.reshape(-1, len(names)).T, strict=True)))

    kept = docs.select("doc_id", "lang", "source", "text")
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in kept.schema.fields[:3])
    return kept.mapInPandas(count, f"{fields}, " + ", ".join(f"{n} long" for n in names))


def _vector() -> tuple[list[Column], list[float]]:
    """The transformed statistics, and the least standard deviation assumed for each.

    Most documents hold no symbols or repeats at all; without such floors any would be an
    outlier.
    """
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log(words), F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
            share("n_symbols", "n_words"), share("n_dup_lines", "n_lines"),
            share("n_repeat_words", "n_words")], [0.5, 0.15, 0.25, 0.15, 0.15]


def _groups(rows: DataFrame, min_group: int) -> DataFrame:
    """The estimate that each lang and source uses: group_lang, group_source, group."""
    sizes = rows.groupBy(F.col("lang").alias("group_lang"),
                         F.col("source").alias("group_source")).count()
    of_lang = F.sum("count").over(Window.partitionBy("group_lang"))
    name = lambda *keys: F.to_json(F.struct(F.lit(len(keys)).alias("keys"), *keys))
    return sizes.select("group_lang", "group_source", F.when(
        F.col("count") >= min_group, name("group_lang", "group_source")).when(
        of_lang >= min_group, name("group_lang")).otherwise(name()).alias("group"))


def _for_every_task(rows: DataFrame, count: int | None = None) -> DataFrame:
    """``rows`` marked for broadcast if they (``count``, else counted) are few enough, so that
    large groups of the other side stay spread; more of them are joined by a shuffle."""
    count = rows.count() if count is None else count
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows


def _estimates(moments: DataFrame, floors: list[float]) -> DataFrame:
    """Mean, inverse covariance and its log determinant per group and start, from counts and
    sums of values and products."""
    d, least = len(floors), np.diag(np.square(floors))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            rows = []
            for group, start, n, sums, products in b.itertuples(index=False):
                mean = np.asarray(sums) / n
                cov = np.asarray(products).reshape(d, d) / n - np.outer(mean, mean) + least
                rows.append((group, start, mean.tolist(), np.linalg.inv(cov).ravel().tolist(),
                             round(float(np.linalg.slogdet(cov)[1]), 9)))
            yield pd.DataFrame(rows, columns=["group", "start", "mean", "inverse", "volume"])

    return moments.mapInPandas(solve, "group string, start int, mean array<double>, "
                               "inverse array<double>, volume double")


def _distance(d: int) -> Column:
    """Squared Mahalanobis distance of ``x`` from ``mean`` under ``inverse``."""
    off = [F.col("x")[i] - F.col("mean")[i] for i in range(d)]
    return sum((off[i] * off[j] * F.col("inverse")[i * d + j] for i in range(d)
                for j in range(d)), F.lit(0.0))


def mcd_estimates(points: DataFrame, floors: list[float], steps: int = STEPS, starts: int = STARTS
                  ) -> DataFrame:
    """MCD mean, inverse covariance and ``spread`` of each group of ``points`` (group, x).

    Starts around the median and around ``starts`` - 1 points picked by hash, and repeats: take
    the three quarters nearest to the estimate, estimate again. The start that ends with the
    least determinant counts. Every step sums over all points in their partitions first, so a
    group of any size needs one row per task and start. ``spread`` scales the distances so that
    their median is not above that of a normal distribution.
    """
    d = len(floors)
    at = lambda i: F.col("x")[i]
    picked = [F.min_by("x", F.xxhash64("x", F.lit(k))) for k in range(1, starts)]
    centres = points.groupBy("group").agg(F.array(
        F.array(*(F.percentile_approx(at(i), 0.5) for i in range(d))), *picked).alias("centres"))
    around = F.array(*(F.lit(1 / floors[i] ** 2 if i == j else 0.0)
                       for i in range(d) for j in range(d)))
    estimate = saved(centres.select("group", F.posexplode("centres").alias("start", "mean"),
                                    around.alias("inverse")), "mcd")
    count = estimate.count()             # of estimates in every step, and of cuts
    for _ in range(steps):
        near = points.join(_for_every_task(estimate, count), "group").select(
            "group", "start", "x", _distance(d).alias("off"))
        cut = near.groupBy("group", "start").agg(F.percentile_approx("off", CORE_SHARE).alias("cut"))
        core = near.join(_for_every_task(cut, count), ["group", "start"]).where("off <= cut")
        estimate = saved(_estimates(core.groupBy("group", "start").agg(
            F.count("*").alias("n"), F.array(*(F.sum(at(i)) for i in range(d))).alias("sums"),
            F.array(*(F.sum(at(i) * at(j)) for i in range(d) for j in range(d))).alias("products")
        ), floors), "mcd")
    best = estimate.groupBy("group").agg(F.min_by(
        F.struct("mean", "inverse"), F.struct("volume", "start")).alias("best")).select(
        "group", "best.*")
    spread = points.join(_for_every_task(best, count), "group").groupBy("group").agg(F.greatest(
        F.lit(1.0), F.percentile_approx(_distance(d), 0.5) / CHI2_MEDIAN).alias("spread"))
    return best.join(spread, "group")


def quality_verdicts(docs: DataFrame, limit: float = 36.0, min_group: int = MIN_GROUP
                     ) -> DataFrame:
    """Base statistics and verdict of every document of ``docs`` (doc_id, text, lang, source).

    base_failed: fewer than 20 words, or over 30 % of the words in repeated runs of eight.
    kept: passes the base rules and its squared distance is at most ``limit`` (a normal
    vector of five values exceeds 36 once in a million). Null texts have no words and fail;
    null lang and source are values of their own; repeated rows each get their verdict; other
    columns are ignored.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = saved(text_statistics(docs).withColumn("base_failed", failed), "quality-statistics")
    sound, (values, floors) = rows.where("not base_failed"), _vector()
    groups = saved(_groups(sound, min_group), "quality-groups")
    key = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(
        F.col("group_source"))
    points = saved(sound.join(_for_every_task(groups), key).select(
        "group", F.array(*values).alias("x")), "quality-points")
    estimates = saved(groups.join(mcd_estimates(points, floors), "group"), "quality-estimates")
    judged = rows.withColumn("x", F.array(*values)).join(_for_every_task(estimates), key, "left")
    distance = F.round(_distance(len(floors)) / F.col("spread"), 6)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & F.coalesce(distance <= limit, F.lit(False)))
        .alias("kept"), rows["lang"], rows["source"], distance.alias("distance"))
