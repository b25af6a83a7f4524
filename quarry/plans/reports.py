"""Reports on users, activity, texts and job logs, written as tables.

``report(spark, tables_dir) -> DataFrame``: each writes its table to a new folder below the
session's shared folder and returns it. Malformed lines go to a quarantine table beside it
with their reason; with ``strict`` they fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import accounts, activity, logs, records, words
from quarry.plans.jobs import load_logs_checked, load_users_checked
from quarry.session import fresh_dir, saved
from quarry.sources.tables import read_table


def event_transitions_job(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Which event follows which in the users' activity, how often and with what share."""
    out = fresh_dir(spark, "event-transitions")
    rows = load_logs_checked(read_table(spark, tables_dir, "activity_lines"), strict,
                             out + "/quarantine")
    return saved(activity.event_transitions(rows), out + "/transitions")


def linked_accounts_job(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Groups of account names that common IP addresses link, directly or through others."""
    out = fresh_dir(spark, "linked-accounts")
    rows = load_logs_checked(read_table(spark, tables_dir, "activity_lines"), strict,
                             out + "/quarantine")
    return saved(accounts.linked_accounts(rows, out + "/work"), out + "/groups")


def user_history_job(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every version of each user's age and state, with the lines where it starts and ends."""
    out = fresh_dir(spark, "user-history")
    users = load_users_checked(read_table(spark, tables_dir, "user_lines"), strict,
                               out + "/quarantine")
    return saved(accounts.user_history(users), out + "/history")


def unmatched_activity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity names without a valid user, why they have none, and names they may stand for."""
    user_lines = read_table(spark, tables_dir, "user_lines")
    rows = records.load_user_logs(read_table(spark, tables_dir, "activity_lines"))
    return saved(activity.unmatched_activity(
        rows, records.load_users(user_lines), records.validate_user_lines(user_lines)),
        fresh_dir(spark, "unmatched-activity"))


def search_index_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An index of the text files: the files that hold each word, with counts and weights."""
    out = fresh_dir(spark, "search-index")
    return saved(words.search_index(read_table(spark, tables_dir, "text_lines"), out + "/counts"),
                 out + "/index")


def job_log_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct message patterns in the logs of every job, with counts and times."""
    return saved(logs.log_digest(read_table(spark, tables_dir, "task_log_lines")),
                 fresh_dir(spark, "log-digest"))
