"""Job-level behaviour: strict failures, output modes, saved filters and skew spreading."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from quarry.operators import joins as J
from quarry.operators import records as R
from quarry.plans import jobs, table_jobs
from quarry.sources import avro
from tests.conftest import rows_of
from tests.helpers import line_rows

# Made-up user and activity lines for the tests.
USERS = ["ada 31 CA", "bo 7 NY", "cy 28 CA"]
LOGS = ["ada login 10.0.0.1", "bo view 10.0.0.2", "cy click 10.0.0.3"]


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


def test_strict_job_fails_on_a_malformed_line(spark):
    users = line_rows(spark, USERS + ["broken"])
    out = os.path.join(scratch(), "pairs")
    with pytest.raises(Exception, match="malformed user line"):
        jobs.repartition_join_job(users, line_rows(spark, LOGS), out, strict=True)


def test_quarantine_holds_every_rejected_line(spark):
    users = line_rows(spark, USERS + ["broken", None, "x 1.5 CA"])
    work = scratch()
    pairs = jobs.repartition_join_job(users, line_rows(spark, LOGS), work + "/pairs",
                                      quarantine=work + "/bad")
    assert pairs.count() == 3
    reasons = sorted(r.reason for r in spark.read.parquet(work + "/bad/users").collect())
    assert reasons == ["bad_age", "null", "too_few_fields"]


def test_fail_if_exists_leaves_output_untouched(spark):
    folder = scratch()
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as fh:
        fh.write("x y\n")
    out = os.path.join(scratch(), "counts")
    jobs.word_count_job(spark, folder, out)
    before = sorted(os.listdir(out))
    with pytest.raises(Exception):
        jobs.word_count_job(spark, folder, out)
    assert sorted(os.listdir(out)) == before


def test_saved_filter_is_one_avro_record_and_reads_back(spark):
    users = line_rows(spark, USERS)
    out = os.path.join(scratch(), "bloom")
    saved = jobs.bloom_filter_build_job(users, out).first()
    assert avro.avro_bytes_scan(spark, out).count() == 1
    rebuilt = jobs.read_bloom_file(spark, out).first()
    assert tuple(saved) == tuple(rebuilt) and saved.num_bits == 1000


def test_salted_join_spreads_a_hot_name_over_tasks(spark):
    users = R.load_users(line_rows(spark, ["hot 1 CA", "cold 2 NY"]))
    logs = R.load_user_logs(line_rows(spark, [f"hot e{i} -" for i in range(4000)]))
    hot = spark.createDataFrame([("hot", 8)], "name string, _buckets int")
    pairs = J.repartition_join(users, logs, hot=hot, sample_fraction=None)
    # Adaptive execution would merge these tiny shuffle partitions into one task;
    # keep them apart to see where the salt sends the rows.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        per_task = pairs.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(r["count"] for r in per_task) == 4000
    assert len(per_task) > 1 and max(r["count"] for r in per_task) < 4000


def test_large_user_sides_take_the_sort_merge_join(spark):
    users = R.load_users(line_rows(spark, USERS))
    logs = R.load_user_logs(line_rows(spark, LOGS))
    assert J.hash_or_merge(users, 1 << 20) == "shuffle_hash"
    assert J.hash_or_merge(users, 0) == "merge"
    small = sorted(map(tuple, J.repartition_join(users, logs, sample_fraction=None).collect()))
    large = sorted(map(tuple, J.repartition_join(users, logs, sample_fraction=None,
                                                 max_build_bytes=0).collect()))
    assert small == large and len(small) == 3


@pytest.mark.parametrize("job", [
    table_jobs.load_users, table_jobs.bloom_filter_build_job, table_jobs.repartition_join_job,
    table_jobs.replicated_join_job, table_jobs.bloom_join_exact_job])
def test_strict_jobs_fail_on_malformed_lines(spark, odd_dir, job):
    with pytest.raises(Exception, match="malformed"):
        job(spark, odd_dir, strict=True).collect()


def test_join_job_returns_the_lines_it_wrote(spark, odd_dir, tmp_path):
    users, activity = (spark.read.parquet(f"{odd_dir}/{t}.parquet")
                       for t in ("user_lines", "activity_lines"))
    pairs = jobs.repartition_join_job(users, activity, str(tmp_path / "pairs"))
    written = spark.read.text(str(tmp_path / "pairs"), lineSep="\n")
    assert rows_of(written) == rows_of(pairs.selectExpr("concat(user_line, '\t', log_line)"))
