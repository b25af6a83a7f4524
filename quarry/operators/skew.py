"""Spreading hot join keys over several tasks by salting.

One name may hold a large share of the activity rows.  A plain shuffle join sends
all of them to one task, so the whole job waits for it.  ``salted_join`` finds the
hot keys from a small sample of the large side and splits each hot key's rows over
several salt buckets; the rows of the small side with that key are copied into
every bucket.  A key that is hot on both sides gets a grid instead: rows of the large side
are dealt to its rows and copied along them, those of the small side to its columns, so that
no task holds all of either.  Which keys are salted never changes the result, only the balance.
Adaptive execution's skew-join splitting stays on as a second line of defence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
BUCKETS = "_buckets"
COLUMNS = "_columns"
CELL_ROWS = 100_000          # rows of the small side that one salt bucket may hold


def hot_keys(big: DataFrame, key: str, partitions: int, sample_fraction: float = 0.01,
             seed: int = 7) -> DataFrame:
    """(key, buckets) for keys holding at least 1 / (2 * partitions) of a sample of ``big``.

    At most ``2 * partitions`` keys can qualify, so the result is small enough to
    broadcast whatever the size of ``big``.  A key with share s gets about
    ``s * partitions`` buckets, at least 2.
    """
    sampled = big.select(key).sample(fraction=sample_fraction, seed=seed)
    return hot_keys_of_sample(sampled, key, partitions)


def hot_keys_of_sample(sampled: DataFrame, key: str, partitions: int,
                       min_count: int = 10) -> DataFrame:
    """``hot_keys`` over an already drawn sample of the key column.

    Sampling the raw input before any parsing keeps the extra pass cheap.  A key
    also needs ``min_count`` sampled rows, so small inputs, where any sampled key
    looks frequent, are not salted for nothing.
    """
    sampled = sampled.where(F.col(key).isNotNull())
    counts = sampled.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    # The sample size, as a scalar subquery over the same aggregated counts: no global
    # window, so no task ever holds all sampled keys.
    total = counts.select(F.sum("n")).scalar()
    with_total = counts.withColumn("_total", total)
    share = F.col("n") / F.col("_total")
    buckets = F.greatest(F.lit(2), F.least(F.lit(partitions),
                                           F.ceil(share * partitions).cast("int")))
    return (with_total.where((share >= 1.0 / (2 * partitions)) & (F.col("n") >= min_count))
            .select(key, buckets.alias(BUCKETS)))


def held(small: DataFrame, max_rows: int) -> DataFrame:
    """``small`` computed once and kept as a local table of at most ``max_rows`` rows.

    Used for bounded lookup tables (such as hot keys) that several branches of a plan
    broadcast: each branch then reuses the rows instead of recomputing them.
    """
    rows = small.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"expected at most {max_rows} rows, got more")
    return small.sparkSession.createDataFrame(rows, small.schema)


def with_columns(hot: DataFrame, small: DataFrame, key: str, partitions: int,
                 cell_rows: int = CELL_ROWS) -> DataFrame:
    """``hot`` with the number of grid columns of each key: 1 up to ``cell_rows`` rows of ``small``.

    Only rows of hot keys are counted, partially before the shuffle, and only one count per
    hot key is kept.
    """
    counts = small.join(F.broadcast(hot.select(key)), key, "left_semi").groupBy(key).agg(
        F.count(F.lit(1)).alias("_rows"))
    columns = F.least(F.lit(partitions), F.ceil(F.col("_rows") / cell_rows)).cast("int")
    return held(hot.join(counts, key, "left").select(
        key, BUCKETS, F.coalesce(columns, F.lit(1)).alias(COLUMNS)), 2 * partitions)


def salted_join(big: DataFrame, small: DataFrame, key: str, spread: Column,
                partitions: int, hot: DataFrame | None = None,
                sample_fraction: float | None = 0.01, hint: str | None = None,
                cell_rows: int | None = CELL_ROWS) -> DataFrame:
    """Inner equi-join of ``big`` and ``small`` on ``key`` with hot keys of ``big`` split.

    ``spread`` is a deterministic per-row expression of ``big`` (such as a row id)
    that picks a row's bucket, so a recomputed partition lands in the same bucket.
    ``hot`` overrides the sampled hot keys; ``sample_fraction=None`` turns salting
    off.  ``hint`` is passed to the join of the small side (for example ``merge``).  A hot key
    with more than ``cell_rows`` rows in ``small`` is split on that side too; None says that
    there is none.
    """
    if hot is None and sample_fraction is not None:
        hot = held(hot_keys(big, key, partitions, sample_fraction), 2 * partitions)
    if hot is None:
        right = small.hint(hint) if hint else small
        return big.join(right, key)
    hot = (with_columns(hot, small, key, partitions, cell_rows) if cell_rows
           else hot.withColumn(COLUMNS, F.lit(1)))
    hot_b = F.broadcast(hot)

    def cells(rows: DataFrame, own: str, others: str, by: Column, number) -> DataFrame:
        """``rows`` in one ``own`` part of their key's grid each, copied to all ``others`` of it."""
        mine = F.pmod(F.xxhash64(by), F.col(own)).cast("int")
        copies = F.transform(F.sequence(F.lit(0), F.col(others) - 1), lambda other: number(mine, other))
        return rows.join(hot_b, key, "left").withColumn(SALT, F.explode(
            F.when(F.col(BUCKETS).isNull(), F.array(F.lit(0))).otherwise(copies))).drop(BUCKETS, COLUMNS)

    if not cell_rows or hot.where(F.col(COLUMNS) > 1).isEmpty():      # no row of the large side is copied
        big_s = (big.join(hot_b, key, "left")
                 .withColumn(SALT, F.when(F.col(BUCKETS).isNull(), F.lit(0))
                             .otherwise(F.pmod(F.xxhash64(spread), F.col(BUCKETS)).cast("int")))
                 .drop(BUCKETS, COLUMNS))
    else:
        big_s = cells(big, BUCKETS, COLUMNS, spread, lambda row, column: row * F.col(COLUMNS) + column)
    small_s = cells(small, COLUMNS, BUCKETS, F.struct(*small.columns),
                    lambda column, row: row * F.col(COLUMNS) + column)
    if hint:
        small_s = small_s.hint(hint)
    return big_s.join(small_s, [key, SALT]).drop(SALT)
