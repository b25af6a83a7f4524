"""Table queries against the DuckDB SQL stating their expected rows, on the small and odd tables."""

import os

import pytest

from quarry.operators import bloom as B
from quarry.operators import joins as J
from quarry.plans import tables as T
from tests.conftest import assert_matches_sql


def test_replicated_join_matches_sql(spark, odd_dir):
    pairs = J.replicated_join(T.users_of(spark, odd_dir), T.logs_of(spark, odd_dir))
    assert_matches_sql(pairs.select(*J.TYPED_PAIR_COLUMNS, "line"), J.LAST_USER_PAIRS_SQL, odd_dir)


def test_late_files_against_brute_force(spark, tmp_path):
    import datetime
    import random

    from quarry.plans.tables import late_files_report

    rng = random.Random(11)
    start = datetime.datetime(2026, 10, 1)
    # Made-up landing rows: 200 files with shuffled arrival times.
    arrivals = {f"in/activity/a-{i:04d}": start + datetime.timedelta(minutes=rng.randrange(5000))
                for i in range(200)}
    rows = [(i, f, 0, "x y z", at) for i, (f, at) in enumerate(arrivals.items())]
    df = spark.createDataFrame(rows, "line_id bigint, file string, line_no bigint, line string, "
                                     "arrived_at timestamp")
    df.write.parquet(str(tmp_path / "activity_lines.parquet"))
    got = {r.file: r.delay_seconds for r in late_files_report(spark, str(tmp_path)).collect()}
    names = sorted(arrivals)
    want = {}
    for k, f in enumerate(names):
        later = [arrivals[g] for g in names[k + 1:]]
        if later and arrivals[f] > min(later):
            want[f] = int((arrivals[f] - min(later)).total_seconds())
    assert got == want and want


def test_bloom_size_for_rate(spark, odd_dir):
    import math
    sized = T.bloom_size_for_rate(spark, odd_dir)
    assert_matches_sql(sized, B.CA_BLOOM_SIZE_FOR_ONE_PERCENT_SQL, odd_dir)
    row = sized.first()

    def rate(m):
        return (1 - math.exp(-5 * row.keys / m)) ** 5
    assert rate(row.num_bits) <= 0.01 < rate(row.num_bits - 1)


def test_hot_name_report(spark, odd_dir):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert_matches_sql(T.hot_name_report(spark, odd_dir), J.hot_names_sql(parts), odd_dir)
