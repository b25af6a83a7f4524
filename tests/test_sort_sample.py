"""Sorts with ordered parts, range boundaries and reproducible samples."""

from collections import Counter

from pyspark.sql import functions as F

from quarry.operators import sampling as M
from tests.helpers import files_rows


def people(spark, pairs):
    return spark.createDataFrame(pairs, "last_name string, first_name string")


def split_lines(spark):
    return files_rows(spark, {"s1": [f"x{i}" for i in range(250)],
                              "s2": [f"y{i}" for i in range(40)], "s3": ["z0", None, "z2", "z3"]})


def test_reservoir_per_split_respects_cap_and_prefix(spark):
    sample = M.reservoir_per_split(split_lines(spark), k=10, max_lines=100, seed=3).collect()
    assert Counter(r.file for r in sample) == {"s1": 10, "s2": 10, "s3": 3}
    assert all(r.line_no < 100 for r in sample)
    again = M.reservoir_per_split(split_lines(spark), k=10, max_lines=100, seed=3).collect()
    assert sorted(r.line_id for r in sample) == sorted(r.line_id for r in again)


def test_reservoir_total_and_exact_k(spark):
    total = M.reservoir_total(split_lines(spark), k=10, max_lines=100, seed=1).collect()
    assert Counter(r.file for r in total) == {"s1": 3, "s2": 3, "s3": 3}
    assert M.reservoir_total(split_lines(spark), k=2, max_lines=100).count() == 0
    exact = M.reservoir_exact_k(split_lines(spark), k=10, max_lines=100, seed=1)
    more = M.reservoir_exact_k(split_lines(spark), k=20, max_lines=100, seed=1)
    ids = {r.line_id for r in exact.collect()}
    assert len(ids) == 10 and ids <= {r.line_id for r in more.collect()}


def test_seeded_priorities_pick_lines_uniformly(spark):
    from pyspark.sql.window import Window

    from quarry.functions.hashing import seeded_hash

    seeds, lines, k = 400, 50, 10
    draws = (spark.range(lines).withColumnRenamed("id", "line_id")
             .withColumn("seed", F.explode(F.sequence(F.lit(0), F.lit(seeds - 1))))
             .withColumn("priority", seeded_hash(F.col("seed").cast("string"), F.col("line_id"))))
    picked = draws.withColumn("r", F.row_number().over(
        Window.partitionBy("seed").orderBy("priority", "line_id"))).where(F.col("r") <= k)
    counts = {r.line_id: r["count"] for r in picked.groupBy("line_id").count().collect()}
    expected = seeds * k / lines
    assert len(counts) == lines
    assert all(0.5 * expected < c < 1.5 * expected for c in counts.values())


def test_samples_over_many_blocks_equal_those_over_one(spark, monkeypatch):
    lines = split_lines(spark).withColumn("line", F.when(F.col("line_id") % 7 > 0, F.col("line")))
    monkeypatch.setattr(M, "GROUP_LIMIT", 100000)
    want = [sorted(map(tuple, found.collect())) for found in (
        M.eligible_lines(lines, 90), M.reservoir_total(lines, 60, 90), M.reservoir_exact_k(lines, 60, 90))]
    monkeypatch.setattr(M, "GROUP_LIMIT", 0)
    monkeypatch.setattr(M, "BLOCK_LINES", 16)
    got = [sorted(map(tuple, found.select(*M.SAMPLE_COLUMNS).collect())) for found in (
        M.eligible_lines(lines, 90), M.reservoir_total(lines, 60, 90), M.reservoir_exact_k(lines, 60, 90))]
    assert got == want and [len(rows) for rows in want] == [126, 42, 60]
