"""The written reports against SQL, and the cases that tables rarely hold."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import accounts, activity, logs, words
from quarry.operators.records import load_user_logs, load_users
from quarry.plans import reports
from quarry.streaming import jobs as streaming
from tests.conftest import assert_matches_sql, data_root, rows_of
from tests.helpers import files_rows, line_rows

CASES = [
    (reports.event_transitions_job, activity.EVENT_TRANSITIONS_SQL),
    (reports.linked_accounts_job, accounts.LINKED_ACCOUNTS_SQL),
    (reports.user_history_job, accounts.USER_HISTORY_SQL),
    (reports.unmatched_activity_report, activity.UNMATCHED_ACTIVITY_SQL),
    (reports.job_log_digest, logs.LOG_DIGEST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("report,sql", CASES, ids=[r.__name__ for r, _ in CASES])
def test_report_matches_sql(spark, folder, report, sql):
    tables_dir = os.path.join(data_root(), folder)
    assert_matches_sql(report(spark, tables_dir), sql, tables_dir)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_search_index_matches_sql(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    # Logarithms may differ in their last digit.
    index = reports.search_index_job(spark, tables_dir).withColumn("weight", F.round("weight", 9))
    assert_matches_sql(index, "SELECT * REPLACE (round(weight, 9) AS weight) FROM "
                       f"({words.SEARCH_INDEX_SQL})", tables_dir)


def test_repeated_delivery_adds_nothing_to_daily_activity(spark, odd_dir, tmp_path):
    lines = spark.read.parquet(f"{odd_dir}/activity_lines.parquet")
    landing, daily = str(tmp_path / "landing"), str(tmp_path / "daily")
    for _ in range(2):
        lines.repartition(3).write.mode("append").parquet(landing)
        streaming.run_to_end(streaming.daily_activity_stream(
            spark, landing, daily, str(tmp_path / "rejected"), str(tmp_path / "checkpoint")))
        assert_matches_sql(streaming.latest_daily_activity(spark, daily),
                           activity.DAILY_ACTIVITY_SQL, odd_dir)


def test_long_chain_of_accounts_is_one_group(spark, tmp_path):
    # Made-up names in an order that alternates along the chain, and one without an address.
    names = [f"n{(i * 37) % 101:03d}" for i in range(101)]
    lines = [f"{name} login {ip}" for i, name in enumerate(names) for ip in (f"a{i}", f"a{i + 1}")]
    rows = load_user_logs(line_rows(spark, [*lines, "alone login -", "apart login -"]))
    got = rows_of(accounts.linked_accounts(rows, str(tmp_path / "work")))
    assert got == rows_of(spark.createDataFrame(
        [(n, "n000", 101) for n in names] + [(n, n, 1) for n in ("alone", "apart")]))


def test_history_extended_file_by_file_equals_one_load(spark):
    files = {"f1": ["a 1 CA", "b 2 NY", "a 1 CA", "a 2 CA"], "f2": ["a 2 CA", "c 3 TX", "a 1 CA"],
             "f3": ["b 2 NY", "a 1 CA", "a 2 CA", "c 4 TX"]}
    users = load_users(files_rows(spark, files))
    whole = rows_of(accounts.user_history(users))
    history = None
    for name in files:
        history = accounts.user_history(users.where(users.file == name), history)
    assert rows_of(history) == whole
    assert ("a", 3, 1, "CA", 7, 10, 2) in whole


def test_long_chains_of_accounts_need_few_rounds(spark, tmp_path):
    # Made-up names in ascending order, each sharing an address with the next one.
    names = [f"n{i:04d}" for i in range(1601)]
    rows = spark.createDataFrame(
        [(n, f"10.0.{i // 200}.{i % 200}") for i, n in enumerate(names)]
        + [(n, f"10.0.{(i + 1) // 200}.{(i + 1) % 200}") for i, n in enumerate(names)],
        "name string, ip_address string")
    groups = accounts.linked_accounts(rows, str(tmp_path / "work"))
    assert {tuple(r) for r in groups.select("group_name", "group_size").distinct().collect()} == {("n0000", 1601)}
    assert len(list((tmp_path / "work").glob("moves-*"))) <= 3


def test_addresses_of_one_name_are_left_out_before_names_are_linked(spark, tmp_path):
    # Made-up names: two share an address, the others have one of their own.
    rows = spark.createDataFrame(
        [("a", "shared"), ("b", "shared"), ("a", "own"), ("a", "own")]
        + [(f"n{i}", f"own{i}") for i in range(20)], "name string, ip_address string")
    groups = accounts.linked_accounts(rows, str(tmp_path / "work"))
    assert {tuple(r) for r in groups.where("group_size > 1").collect()} == {("a", "a", 2), ("b", "a", 2)}
    assert groups.count() == 22
    tables = [spark.read.parquet(str(path)) for path in (tmp_path / "work").iterdir()]
    written = {r.ip_address for table in tables if "ip_address" in table.columns
               for r in table.collect()}
    assert written == {"shared"}
