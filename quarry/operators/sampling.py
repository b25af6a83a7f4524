"""Reproducible reservoir samples of line datasets, per split or for the whole job.

Each file is one split.  The eligible lines of a split are its first ``max_lines``
non-null lines in line order; a line's priority is a seeded md5 of its id, and a
sample keeps the lines of smallest priority.  That equals drawing uniformly without
replacement, and the same seed gives the same sample on any cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.hashing import seeded_hash

SAMPLE_COLUMNS = ["line_id", "file", "line_no", "line"]


# Spark cuts a ranked window before its shuffle up to this rank.
GROUP_LIMIT = 1000
BLOCK_LINES = 10_000         # lines of a split that one task ranks at a time


def _in_blocks(lines: DataFrame, order: str) -> DataFrame:
    return lines.withColumn("_block", F.floor(F.col(order) / BLOCK_LINES))


def eligible_lines(lines: DataFrame, max_lines: int, split: str = "file",
                   order: str = "line_no") -> DataFrame:
    """The first ``max_lines`` non-null lines of every split, in ``order`` (a line number).

    Only line counts per block of a split meet in one task: they tell which blocks are
    eligible as a whole and in which one the limit falls, whose lines are then ranked.
    """
    lines = lines.where(F.col("line").isNotNull())
    if max_lines <= GROUP_LIMIT:
        first = Window.partitionBy(split).orderBy(order)
        return (lines.withColumn("_n", F.row_number().over(first))
                .where(F.col("_n") <= max_lines).drop("_n"))
    lines = _in_blocks(lines, order)
    earlier = Window.partitionBy(split).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(split, "_block").agg(F.count("*").alias("_size")).select(
        split, "_block", "_size",
        (F.lit(max_lines) - F.coalesce(F.sum("_size").over(earlier), F.lit(0))).alias("_room"))
    rows = lines.join(blocks.where("_room > 0"), [split, "_block"])
    within = Window.partitionBy(split, "_block").orderBy(order)
    cut = rows.where("_size > _room").withColumn("_n", F.row_number().over(within)).where(
        "_n <= _room").drop("_n")
    return rows.where("_size <= _room").unionByName(cut).drop("_block", "_size", "_room")


def _with_priority(lines: DataFrame, seed: int, row_id: str) -> DataFrame:
    return lines.withColumn("_priority", seeded_hash(seed, F.col(row_id)))


def reservoir_per_split(lines: DataFrame, k: int = 10, max_lines: int = 100, seed: int = 0,
                        split: str = "file", row_id: str = "line_id") -> DataFrame:
    """Up to ``k`` eligible lines of every split, without replacement."""
    return _per_split(lines, k, max_lines, seed, split, row_id)


def _per_split(lines: DataFrame, quota: int, max_lines: int, seed: int, split: str,
               row_id: str) -> DataFrame:
    """The ``quota`` eligible lines of smallest priority of every split.

    Samples merge: the best lines of a split are among the best of its blocks, so no task
    receives a whole split.
    """
    rows = _with_priority(eligible_lines(lines, max_lines, split), seed, row_id)
    groups = [[split]]
    if max_lines > GROUP_LIMIT:
        rows, groups = _in_blocks(rows, "line_no"), [[split, "_block"], [split]]
    for group in groups:
        pick = Window.partitionBy(*group).orderBy("_priority", row_id)
        rows = rows.withColumn("_r", F.row_number().over(pick)).where(F.col("_r") <= quota)
    return rows.select(*SAMPLE_COLUMNS)


def reservoir_total(lines: DataFrame, k: int = 1000, max_lines: int = 100000, seed: int = 0,
                    split: str = "file", row_id: str = "line_id") -> DataFrame:
    """A whole-job budget of ``k`` lines: each split gets floor(k / splits) lines.

    Splits are the files with at least one non-null line; a quota of 0 gives no rows.
    """
    splits = lines.where(F.col("line").isNotNull()).select(F.count_distinct(split)).first()[0]
    return _per_split(lines, k // max(splits, 1), max_lines, seed, split, row_id)


def reservoir_exact_k(lines: DataFrame, k: int = 1000, max_lines: int = 100000, seed: int = 0,
                      split: str = "file", row_id: str = "line_id") -> DataFrame:
    """Exactly ``k`` eligible lines overall (or all of them when fewer exist).

    A bounded top-k: each task keeps its ``k`` best lines before one task merges them.
    """
    return (_with_priority(eligible_lines(lines, max_lines, split), seed, row_id)
            .orderBy("_priority", row_id).limit(k).select(*SAMPLE_COLUMNS))


# DuckDB SQL stating the expected rows over the view name_lines, with seed 0.
def _eligible_sql(max_lines: int) -> str:
    return f"""eligible AS (
  SELECT *, CAST(('0x' || substr(md5('0:' || CAST(line_id AS VARCHAR)), 1, 15)) AS BIGINT) AS priority
  FROM (SELECT *, row_number() OVER (PARTITION BY file ORDER BY line_no) AS n
        FROM name_lines WHERE line IS NOT NULL) WHERE n <= {max_lines})"""


RESERVOIR_PER_FILE_SQL = f"""WITH {_eligible_sql(100)}
SELECT line_id, file, line_no, line FROM (
  SELECT *, row_number() OVER (PARTITION BY file ORDER BY priority, line_id) AS r FROM eligible)
WHERE r <= 10"""

RESERVOIR_WHOLE_JOB_SQL = f"""WITH {_eligible_sql(100000)},
quota AS (SELECT CAST(floor(1000 / count(DISTINCT file)) AS BIGINT) AS q
          FROM name_lines WHERE line IS NOT NULL)
SELECT line_id, file, line_no, line FROM (
  SELECT *, row_number() OVER (PARTITION BY file ORDER BY priority, line_id) AS r FROM eligible)
WHERE r <= (SELECT q FROM quota)"""

RESERVOIR_EXACT_SQL = f"""WITH {_eligible_sql(100000)}
SELECT line_id, file, line_no, line FROM eligible ORDER BY priority, line_id LIMIT 1000"""
