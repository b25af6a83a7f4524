"""Text, compressed text and Avro round trips, and the log marker."""

import os
import tempfile

import pytest

from quarry.operators import logs as L
from quarry.plans import jobs
from quarry.sources import avro
from tests.helpers import files_rows, line_rows


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-")


@pytest.mark.parametrize("codec", ["lzo", "lzop", "gzip", "bzip2", "deflate"])
def test_compressed_text_round_trip(spark, codec):
    kv = spark.createDataFrame([("k", "x\ty"), ("", "v"), ("k2", "")], "key string, value string")
    out = os.path.join(scratch(), "out")
    back = sorted(r.line for r in jobs.compressed_text_sink(kv, out, codec).collect())
    assert back == sorted(["\tv", "k2\t", "k\tx\ty"])


def test_tsv_modes(spark):
    kv = spark.createDataFrame([("a", "1")], "key string, value string")
    out = os.path.join(scratch(), "out")
    jobs.tsv_sink_job(kv, out)
    with pytest.raises(Exception):
        jobs.tsv_sink_job(kv, out)
    kv2 = spark.createDataFrame([("b", "2")], "key string, value string")
    assert [r.line for r in jobs.tsv_sink_job(kv2, out, "overwrite").collect()] == ["b\t2"]


def test_avro_bytes_round_trip(spark):
    payloads = spark.createDataFrame([(1, b""), (2, b"\x00\xff"), (3, None)],
                                     "payload_id bigint, b binary")
    folder = os.path.join(scratch(), "avro")
    back = sorted(bytes(r.b) for r in jobs.avro_bytes_sink_job(payloads, folder).collect())
    assert back == [b"", b"\x00\xff"]
    assert sorted(bytes(r.b) for r in avro.avro_bytes_scan(spark, folder).collect()) == back


def test_marker_extraction(spark):
    # Made-up task-log lines for the test.
    m = L.MARKER
    logs = line_rows(spark, ["x " + m + "hi", "plain", m, m + "a" + m + "b", m.strip() + "x",
                             m.upper() + "y", None])
    infos = sorted(r.info for r in L.extract_marked(logs).collect())
    assert infos == ["", "a" + m + "b", "hi"]


def test_lzop_roundtrip_keeps_line_order(spark):
    lines = spark.createDataFrame([("f1", i, f"l{i}") for i in range(50)] + [("f2", 0, None),
                                                                              ("f2", 1, "only")],
                                  "file string, line_no bigint, line string")
    work = scratch()
    back = jobs.lzop_roundtrip(lines, work + "/c", work + "/r").collect()
    assert sorted((r.file, r.line_no, r.line) for r in back) == sorted(
        [("f1", i, f"l{i}") for i in range(50)] + [("f2", 0, "only")])


@pytest.mark.parametrize("codec", ["gzip", "bzip2", "lzop"])
def test_word_counts_are_the_same_for_every_codec(spark, codec):
    lines = ["the cat  sat", "", "The cat.", "a\tb c\r", "x\ry"]
    df = spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1)
    plain, packed = scratch() + "/plain", scratch() + "/packed"
    jobs.write_lines(df, plain)
    jobs.write_lines(df, packed, codec=codec)
    counts = {r.word: r["count"] for r in jobs.word_count_of_folder(spark, plain).collect()}
    again = {r.word: r["count"] for r in jobs.word_count_of_folder(spark, packed).collect()}
    assert counts == again
    assert counts[""] == 2 and counts["cat"] == 1 and counts["cat."] == 1
    assert counts["x"] == 1 and counts["y"] == 1 and counts["a\tb"] == 1 and counts["c"] == 1


def test_large_files_are_compressed_in_blocks(spark, tmp_path):
    rows = files_rows(spark, {"a": [None if i % 9 == 4 else f"line {i}" for i in range(95)], "b": ["", "x"]})
    back = jobs.lzop_roundtrip(rows, str(tmp_path / "c"), str(tmp_path / "r"), block_lines=10)
    found = {}
    for r in sorted(back.collect()):
        found.setdefault(r.file, []).append((r.line_no, r.line))
    kept = [f"line {i}" for i in range(95) if i % 9 != 4]
    assert found == {"a": list(enumerate(kept)), "b": [(0, ""), (1, "x")]}
    assert len(list((tmp_path / "c").glob("file=a/block=*/*.lzo"))) == 10
