"""Streaming jobs stop and resume from their checkpoints without loss or repetition."""

import datetime
import os
import tempfile

from quarry.operators import bloom as B
from quarry.operators.bloom import bloom_build
from quarry.operators.logs import MARKER
from quarry.operators.records import load_users
from quarry.streaming import jobs as S


def write_text(folder: str, name: str, lines: list[str]) -> None:
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))


def test_word_count_stream_resumes(spark):
    work = tempfile.mkdtemp(prefix="run-")
    landing, out, ckpt = work + "/landing", work + "/counts", work + "/checkpoint"
    write_text(landing, "a.txt", ["x y", "x"])
    S.run_to_end(S.word_count_stream(spark, landing, out, ckpt))
    write_text(landing, "b.txt", ["y  z", ""])
    S.run_to_end(S.word_count_stream(spark, landing, out, ckpt))
    S.run_to_end(S.word_count_stream(spark, landing, out, ckpt))
    counts = {r.word: r["count"] for r in S.latest_word_counts(spark, out).collect()}
    assert counts == {"x": 2, "y": 2, "z": 1, "": 2}


def test_activity_load_stream_splits_valid_and_quarantined(spark):
    work = tempfile.mkdtemp(prefix="run-")
    landing = work + "/landing"
    schema = "line_id bigint, file string, line_no bigint, line string, arrived_at timestamp"
    at = datetime.datetime(2026, 10, 1)
    # Made-up activity rows for the test, one of them malformed on purpose.
    first = [(1, "f1", 0, "ada login 10.0.0.1", at), (2, "f1", 1, "bad", at),
             (2, "f1", 1, "bad", at)]
    second = [(3, "f2", 0, None, at), (4, "f2", 1, "bo view -", at)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(landing + "/p1")
    args = (spark, landing + "/*", work + "/valid", work + "/quarantine", work + "/checkpoint")
    S.run_to_end(S.activity_load_stream(*args))
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(landing + "/p2")
    S.run_to_end(S.activity_load_stream(*args))
    valid = sorted(r.line_id for r in S.read_batches(spark, work + "/valid").collect())
    rejected = sorted((r.line_id, r.reason)
                      for r in S.read_batches(spark, work + "/quarantine").collect())
    assert valid == [1, 4]
    assert rejected == [(2, "too_few_fields"), (2, "too_few_fields"), (3, "null")]


ACTIVITY = "line_id bigint, file string, line_no bigint, line string, arrived_at timestamp"


def small_files(spark, folder: str, count: int = 9) -> None:
    """``count`` files of one activity line each, made up for the test."""
    at = datetime.datetime(2026, 10, 1)
    rows = [(i, f"f{i}", 0, f"user{i} login 10.0.0.{i}", at) for i in range(count)]
    for row in rows:
        spark.createDataFrame([row], ACTIVITY).coalesce(1).write.mode("append").parquet(folder)


def batches(checkpoint: str) -> int:
    return sum(name.isdigit() for name in os.listdir(checkpoint + "/commits"))


def test_daily_activity_takes_small_files_together_and_keeps_its_ids_on_disk(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "daily", "checkpoint"))
    small_files(spark, landing)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    S.run_to_end(S.daily_activity_stream(spark, landing, out, str(tmp_path / "rejected"), ckpt))
    assert [tuple(r)[1:] for r in S.latest_daily_activity(spark, out).collect()] == [("login", 9, 9)]
    assert batches(ckpt) == 1
    assert "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    assert spark.conf.get(provider) == before


def test_word_count_takes_small_files_together(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "counts", "checkpoint"))
    for i in range(9):
        write_text(landing, f"{i}.txt", ["x y"])
    S.run_to_end(S.word_count_stream(spark, landing, out, ckpt))
    assert {tuple(r) for r in S.latest_word_counts(spark, out).collect()} == {("x", 9), ("y", 9)}
    assert batches(ckpt) == 1


def test_word_count_splits_large_input_into_batches(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "counts", "checkpoint"))
    for i in range(4):
        write_text(landing, f"{i}.txt", ["x" * 99])
    S.run_to_end(S.word_count_stream(spark, landing, out, ckpt, bytes_per_batch=200))
    assert [r["count"] for r in S.latest_word_counts(spark, out).collect()] == [4]
    assert batches(ckpt) == 2


def test_activity_join_takes_small_files_together(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "pairs", "checkpoint"))
    small_files(spark, landing)
    # Made-up users, one of them without activity.
    users = load_users(spark.createDataFrame(
        [(1, "u", 0, "user1 30 CA"), (2, "u", 1, "user20 30 CA")],
        "line_id bigint, file string, line_no bigint, line string"))
    S.run_to_end(S.activity_join_stream(spark, users, landing, out, ckpt))
    assert [r.log_line for r in S.read_batches(spark, out).collect()] == ["user1 login 10.0.0.1"]
    assert batches(ckpt) == 1


def test_activity_load_takes_small_files_together(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "valid", "checkpoint"))
    small_files(spark, landing)
    S.run_to_end(S.activity_load_stream(spark, landing, out, str(tmp_path / "rejected"), ckpt))
    assert sorted(r.line_id for r in S.read_batches(spark, out).collect()) == list(range(9))
    assert batches(ckpt) == 1


def test_bloom_probe_takes_small_files_together(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "passed", "checkpoint"))
    small_files(spark, landing)
    names = spark.createDataFrame([("user1",)], "name string")
    S.run_to_end(S.bloom_probe_stream(spark, bloom_build(names, "name"), landing, out, ckpt))
    assert "user1" in {r.name for r in spark.read.parquet(out).collect()}
    assert batches(ckpt) == 1


def test_bloom_probe_hashes_no_name_for_a_full_filter(spark, tmp_path, monkeypatch):
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "passed", "checkpoint"))
    small_files(spark, landing)
    full = spark.createDataFrame([(32, 5, [2 ** 32 - 1])],
                                 "num_bits int, num_hashes int, words array<bigint>")
    hashed, positions = [], B.bloom_positions
    monkeypatch.setattr(B, "bloom_positions", lambda *a: hashed.append(a) or positions(*a))
    S.run_to_end(S.bloom_probe_stream(spark, full, landing, out, ckpt))
    assert sorted(r.log_line_id for r in spark.read.parquet(out).collect()) == list(range(9))
    assert not hashed


def test_marked_log_takes_small_files_together(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / name) for name in ("landing", "marked", "checkpoint"))
    for i in range(9):      # made-up log lines
        spark.createDataFrame([(i, "app", f"f{i}", 0, f"x {MARKER}info {i}")],
                              S.TASK_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    S.run_to_end(S.marked_log_stream(spark, landing, out, ckpt))
    assert {r.info for r in spark.read.parquet(out).collect()} == {f"info {i}" for i in range(9)}
    assert batches(ckpt) == 1
