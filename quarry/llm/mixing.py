"""Mixing sources to target weights by capped water-filling.

Every source gets a share of the word budget in proportion to its weight. A source
whose share exceeds ``max_epochs`` times its own size is clamped there, and the excess
is shared among the others by weight again, until no share is too large. A source is
then read ``floor(target / size)`` whole times, and a seeded sample of its documents
once more for the fraction that is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import saved, word_count

# Draws are 63-bit numbers; their top 12 bits name one of 4,096 blocks of a source, so
# that running sums over a source need its block totals and the rows of one block only.
DRAW_BITS, BLOCK_BITS = 63, 12


def cyclic_weights(totals: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """``totals`` (one row per source) with ``weight``: ``weights`` in turn by source name.

    Names are ordered by code point, null last.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turn = F.pmod(rank, F.lit(len(weights))) + 1
    return totals.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))


def fill_level(totals: DataFrame, budget: float, max_epochs: float) -> float:
    """The amount per unit of weight at which the shares, clamped, add up to ``budget``.

    ``totals`` has source_size and weight. Each pass brings two sums to the driver and
    clamps the sources that the raised level has pushed over their cap; it ends when the
    same number stays clamped. Infinite if all sources are clamped.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        over = F.col("weight") * F.lit(level) >= cap
        row = totals.agg(
            F.count(F.when(over, 1)).alias("n"),
            F.sum(F.when(over, cap).otherwise(0.0)).alias("held"),
            F.sum(F.when(over, 0.0).otherwise(F.col("weight"))).alias("free")).first()
        if row["n"] == clamped:
            return level
        if not row["free"]:
            return float("inf")
        clamped, level = row["n"], (budget - row["held"]) / row["free"]


def source_targets(totals: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """``totals`` with ``target``: the words to take from each source, ``share`` of all words
    in sum, or ``max_epochs`` times each source where that is less."""
    budget = share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    level = fill_level(totals, budget, max_epochs)
    cap = F.col("source_size") * F.lit(float(max_epochs))
    return totals.withColumn("target", cap if level == float("inf")
                             else F.least(cap, F.col("weight") * F.lit(level)))


def _sample_ends(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """Per source the draw at which its fractional repetition ends, and one extra draw.

    Documents are taken by ascending draw while their words fit in ``rest``; of those not
    taken, the one whose size is nearest to the gap is added if that narrows it.
    """
    block = F.shiftright("draw", DRAW_BITS - BLOCK_BITS)
    before = Window.partitionBy("source").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    rest = plan.select(F.col("source").alias("of"), "rest")
    edge = (sized.groupBy("source", block.alias("block")).agg(F.sum("size").alias("words"))
            .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
            .join(rest, F.col("source").eqNullSafe(F.col("of")))
            .where("before <= rest and before + words > rest")
            .select("of", F.col("block").alias("edge"), "before", "rest"))
    # Rows of one doc_id share a draw; the range frame takes them together.
    running = Window.partitionBy("source").orderBy("draw").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    fits = F.col("sum") <= F.col("rest")
    ends = (sized.join(edge, F.col("source").eqNullSafe(F.col("of")) & (block == F.col("edge")))
            .withColumn("sum", F.col("before") + F.sum("size").over(running))
            .groupBy("of").agg(
                F.min(F.when(~fits, F.col("draw"))).alias("end"),
                (F.first("rest") - F.coalesce(F.max(F.when(fits, F.col("sum"))),
                                              F.first("before"))).alias("gap")))
    off = F.abs(F.col("size") - F.col("gap"))
    return (sized.join(ends, F.col("source").eqNullSafe(F.col("of"))).where("draw >= end")
            .groupBy("of").agg(
                F.first("end").alias("end"),
                F.min(F.when(off < F.col("gap"), F.struct(off, "draw")))["draw"].alias("extra")))


def _plan(docs: DataFrame, weights, share, max_epochs, seed, size) -> tuple[DataFrame, DataFrame]:
    """The sizes and draws of ``docs``, and one row per source with the struct ``_mix``:
    name, source_size, target, whole repetitions, end and extra draw of the sample."""
    sized = saved(docs.select("doc_id", "source", size.alias("size"), _draw(seed).alias("draw")),
                  "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    totals = saved(cyclic_weights(totals, weights), "mix-sources")
    plan = source_targets(totals, share, max_epochs)
    whole = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    plan = plan.withColumn("whole", whole).withColumn(
        "rest", F.greatest(F.col("target") - F.col("whole") * F.col("source_size"), F.lit(0.0)))
    ends = _sample_ends(sized, plan.where("rest > 0"))
    plan = plan.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").select(
        F.struct(F.col("source").alias("name"), "source_size", "target", "whole", "end",
                 "extra").alias("_mix"))
    return sized, saved(plan, "mix-plan")


def _draw(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id")).bitwiseAND(F.lit((1 << DRAW_BITS) - 1))


def _with_repeats(rows: DataFrame, plan: DataFrame, draw: Column, name: str) -> DataFrame:
    """``rows`` joined to the plan of their source, with the times each row is taken."""
    mix = lambda field: F.col("_mix")[field]
    once_more = F.coalesce((draw < mix("end")) | (draw == mix("extra")), F.lit(False))
    return rows.join(plan, F.col("source").eqNullSafe(mix("name"))).withColumn(
        name, mix("whole") + once_more.cast("long"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                share: float = 1.5, max_epochs: int = 2, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: one row per row of ``docs`` (doc_id, source, text).

    Returns doc_id, size (words), source, source_size, target (words of its source) and
    repeats. Null texts have size 0; a null source is a source of its own; rows that repeat
    a doc_id are drawn alike; an empty table gives no rows; other columns are ignored. The
    result depends on the ids, sizes and the seed only.
    """
    sized, plan = _plan(docs, weights, share, max_epochs, seed, word_count(F.col("text")))
    return _with_repeats(sized, plan, F.col("draw"), "repeats").select(
        "doc_id", "size", "source", F.col("_mix")["source_size"].alias("source_size"),
        F.col("_mix")["target"].alias("target"), "repeats")


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                    share: float = 1.5, max_epochs: int = 2, seed: int = 17) -> DataFrame:
    """The mix itself: the rows of ``docs``, all columns kept, each as often as it is taken.

    Cases are those of :func:`mix_sources`.
    """
    _, plan = _plan(docs, weights, share, max_epochs, seed, word_count(F.col("text")))
    taken = _with_repeats(docs, plan, _draw(seed), "_repeats").where("_repeats > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_repeats")))).select(
        *(F.col(f"`{c}`") for c in docs.columns))
