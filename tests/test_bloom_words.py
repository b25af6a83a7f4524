"""Bloom filters and word counts."""

import pytest
from pyspark.sql import functions as F

from quarry.operators import bloom as B
from quarry.operators import words as W
from tests.helpers import line_rows


def names(spark, values):
    return spark.createDataFrame([(v,) for v in values], "name string")


def test_empty_filter_rejects_everything(spark):
    bloom = B.bloom_build(names(spark, []))
    row = bloom.first()
    assert row.num_bits == 1000 and row.num_hashes == 5 and row.words == [0] * 32
    assert B.bloom_probe(names(spark, ["a", "b", None]), bloom).count() == 0


def test_no_false_negatives_and_null_never_passes(spark):
    keys = [f"user_{i}" for i in range(50)] + ["Ünïcode", "名前", ""]
    bloom = B.bloom_build(names(spark, keys))
    passed = {r.name for r in B.bloom_probe(names(spark, keys + [None]), bloom).collect()}
    assert passed == set(keys)


def test_merge_equals_build_of_union_and_is_idempotent(spark):
    a, b = [f"a{i}" for i in range(20)], [f"b{i}" for i in range(20)]
    fa, fb = B.bloom_build(names(spark, a)), B.bloom_build(names(spark, b))
    merged = B.bloom_merge(fa.unionByName(fb).unionByName(fa)).first().words
    assert merged == B.bloom_build(names(spark, a + b)).first().words


def test_merge_refuses_other_shapes(spark):
    small = B.bloom_build(names(spark, ["x"]), num_bits=256)
    with pytest.raises(Exception, match="different shapes"):
        B.bloom_merge(small).collect()


def test_bytes_round_trip(spark):
    bloom = B.bloom_build(names(spark, ["x", "y"]), num_bits=100, num_hashes=3)
    back = B.bloom_from_bytes(B.bloom_to_bytes(bloom)).first()
    assert tuple(back) == tuple(bloom.first())


def test_small_filter_has_false_positives_and_report(spark):
    bloom = B.bloom_build(names(spark, [f"k{i}" for i in range(200)]), num_bits=64)
    candidates = names(spark, [f"other{i}" for i in range(200)])
    rate = B.false_positive_rate(candidates, bloom).first()
    assert rate.tested == 200 and rate.passed > 0
    report = B.bloom_fill_report(bloom, names(spark, [f"k{i}" for i in range(200)])).first()
    assert report.keys == 200 and 0 < report.fill <= 1
    assert report.expected_fp == pytest.approx(report.fill ** 5)


def test_word_tokens_keep_empty_tokens(spark):
    lines = line_rows(spark, ["a  b ", "", "A a\tb a", None])
    counts = {r.word: r["count"] for r in W.word_count(lines).collect()}
    assert counts == {"": 3, "a": 2, "b": 1, "A": 1, "a\tb": 1}
    tokens = W.explode_words(lines).where(F.col("line_id") == 1).orderBy("pos").collect()
    assert [(t.pos, t.word) for t in tokens] == [(0, "a"), (1, ""), (2, "b"), (3, "")]
    assert W.explode_words(lines).count() == sum(counts.values())


def test_full_filters_let_every_key_pass_without_hashing(spark):
    keys = spark.range(3000).select(F.concat(F.lit("k"), "id").alias("name"))
    full = B.fetched(B.bloom_build(keys))
    rows = spark.createDataFrame([("other",), ("k1",), (None,)], "name string")
    probed = B.bloom_probe(rows, full)
    assert sorted(r.name for r in probed.collect()) == ["k1", "other"]
    assert "md5" not in probed._jdf.queryExecution().executedPlan().toString()


def test_filters_sized_by_a_sketch_keep_their_rate(spark):
    keys = spark.range(20000).select(F.concat(F.lit("k"), F.col("id") % 5000).alias("name"))
    bloom = B.bloom_build_sized(keys, target_fp=0.02)
    others = spark.range(20000).select(F.concat(F.lit("o"), "id").alias("name"))
    assert B.false_positive_rate(others, bloom).first()["rate"] < 0.025
    assert B.bloom_probe(keys, bloom).count() == 20000
    assert B.bloom_build_sized(keys.limit(0)).count() == 1
