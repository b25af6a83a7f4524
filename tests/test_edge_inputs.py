"""Late files, index files, odd ages, repeated sample keys and outputs that exist."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from quarry.operators import bloom, records
from quarry.plans import jobs
from quarry.session import fresh_dir
from quarry.streaming import jobs as streams
from tests.helpers import line_rows


def write(folder, name, text, age_days=0.0):
    path = folder / name
    path.write_bytes(text.encode())
    at = time.time() - age_days * 86400
    os.utime(path, (at, at))


def test_stream_counts_a_file_much_older_than_the_newest(spark, tmp_path):
    landing = tmp_path / "in"
    landing.mkdir()
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "state")
    write(landing, "new.txt", "a b\n")
    streams.run_to_end(streams.word_count_stream(spark, str(landing), out, checkpoint))
    write(landing, "late.txt", "a\n", age_days=8)
    streams.run_to_end(streams.word_count_stream(spark, str(landing), out, checkpoint))
    counts = {r["word"]: r["count"] for r in streams.latest_word_counts(spark, out).collect()}
    assert counts == {"a": 2, "b": 1}


def test_age_ends_with_its_last_digit(spark):
    lines = line_rows(spark, ["ann 31 CA", "bob 31\u0085 CA", "cat 31"])
    assert [r["name"] for r in records.load_users(lines).collect()] == ["ann"]


def test_existing_output_keeps_the_quarantine(spark, tmp_path):
    users, logs = line_rows(spark, ["ann 31 CA", "bad"]), line_rows(spark, ["ann login 1.1.1.1"])
    out, aside = str(tmp_path / "out"), str(tmp_path / "aside")
    jobs.repartition_join_job(users, logs, out, quarantine=aside)
    with pytest.raises(FileExistsError):
        jobs.repartition_join_job(users.limit(1), logs, out, quarantine=aside)
    assert spark.read.parquet(aside + "/users").count() == 1


def test_returned_rows_are_those_of_the_part_files(spark):
    lines = spark.range(5000).select(F.concat_ws("\t", F.sha2(F.col("id").cast("string"), 256),
                                                 F.lit("x")).alias("line"))
    out = fresh_dir(spark, "people")
    rows = jobs.people_total_sort_job(lines, out, 4).orderBy("part", "pos").collect()
    files = spark.read.text(out).groupBy("_metadata.file_name").agg(F.count("*").alias("n"))
    written = [r["n"] for r in files.orderBy("file_name").collect()]
    parts = [r["part"] for r in rows]
    assert written == [parts.count(p) for p in sorted(set(parts))]


def test_large_bloom_filter_builds_and_joins(spark, tmp_path):
    users, logs = line_rows(spark, ["ann 31 CA", "bob 4 NY"]), line_rows(spark, ["ann in 1", "bob in 2"])
    path = str(tmp_path / "filter")
    built = jobs.bloom_filter_build_job(users, path, num_bits=1 << 20, num_hashes=3)
    assert bloom.filter_shape(built) == (1 << 20, 3)
    assert jobs.bloom_join_job(users, logs, path, str(tmp_path / "out")).count() == 1
