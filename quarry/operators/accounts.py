"""Accounts over time and accounts in common hands."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.records import PARSED_LOGS_SQL, PARSED_USERS_SQL
from quarry.session import saved

NO_ADDRESS = "-"


def _followed(moves: DataFrame, path: str) -> DataFrame:
    """``moves`` (group_name, to) led on to groups that stay, as the group that a group joins may
    itself join another. Each step doubles how far a move leads."""
    step = 0
    while True:
        onward = moves.select(F.col("group_name").alias("to"), F.col("to").alias("onward"))
        moved = saved(moves.join(onward, "to", "left").select(
            "group_name", F.coalesce("onward", "to").alias("to"),
            F.col("onward").isNotNull().alias("moved")), f"{path}-{step}")
        moves, step = moved.drop("moved"), step + 1
        if moved.where("moved").isEmpty():
            return moves


def linked_accounts(logs: DataFrame, work: str) -> DataFrame:
    """(name, group_name, group_size): names linked by common addresses, directly or in chains.

    Every round, each group joins the smallest group that it shares an address with, and
    the links shrink to those between groups; it ends when no address has two groups. An
    address links its names through their smallest one, so it costs one row per name; one with
    a single name links nothing and is left out before anything else is done. Tables of each
    round are written below the new folder ``work``.
    """
    groups = saved(logs.select("name", F.col("name").alias("group_name")).distinct(),
                   f"{work}/groups-0")
    links = logs.where(F.col("ip_address") != NO_ADDRESS).select(
        F.col("name").alias("group_name"), "ip_address")
    turn = 0
    while True:
        turn += 1
        shared = links.groupBy("ip_address").agg(
            F.min("group_name").alias("least"), F.max("group_name").alias("greatest")).where(
            "least < greatest").select("ip_address", "least")
        linked = saved(links.join(shared, "ip_address").distinct(), f"{work}/linked-{turn}")
        if linked.isEmpty():
            break
        moves = saved(linked.groupBy("group_name").agg(F.min("least").alias("to")).where(
            "to < group_name"), f"{work}/moves-{turn}")
        moves = _followed(moves, f"{work}/followed-{turn}")
        joined = F.coalesce("to", "group_name").alias("group_name")
        links = saved(linked.join(moves, "group_name", "left").select(joined, "ip_address"),
                      f"{work}/links-{turn}")
        groups = saved(groups.join(moves, "group_name", "left").select("name", joined),
                       f"{work}/groups-{turn}")
    sizes = groups.groupBy("group_name").agg(F.count("*").alias("group_size"))
    return groups.join(sizes, "group_name").select("name", "group_name", "group_size")


def user_history(users: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Every version of each user's age and state, in file order.

    A version is a longest run of successive rows of a name with equal age and state.
    Returns name, version (from 1), age, state, from_line_id, to_line_id (where the next
    version starts, null for the last) and line_count. With ``earlier``, a history that this
    function returned, ``users`` holds the rows of later files and the history is extended.
    """
    rows = users.select("name", "file", "line_no", "line_id", "age", "state",
                        F.lit(1).cast("bigint").alias("lines"),
                        F.lit(1).cast("bigint").alias("number"))
    if earlier is not None:
        # The current version goes on as one row before all files.
        rows = rows.unionByName(earlier.where("to_line_id is null").select(
            "name", F.lit("").alias("file"), F.lit(-1).cast("bigint").alias("line_no"),
            F.col("from_line_id").alias("line_id"), "age", "state",
            F.col("line_count").alias("lines"), F.col("version").alias("number")))
    rows = rows.withColumn("value", F.struct("age", "state"))
    in_file = Window.partitionBy("name", "file").orderBy("line_no", "line_id")
    by_file = Window.partitionBy("name").orderBy("file")
    place = F.struct("line_no", "line_id")

    # A file's first row is compared with the last value of the name in the file before.
    rows = rows.withColumn("before", F.lag("value").over(in_file)).withColumn(
        "starts", F.when(F.col("before").isNull() | (F.col("before") != F.col("value")),
                         F.col("number")).otherwise(0))
    files = rows.groupBy("name", "file").agg(
        F.min_by("value", place).alias("first"), F.max_by("value", place).alias("last"),
        F.sum("starts").alias("starts"))
    goes_on = F.coalesce(F.lag("last").over(by_file) == F.col("first"), F.lit(False)).cast("bigint")
    files = files.withColumn("goes_on", goes_on).select(
        "name", "file", (F.sum(F.col("starts") - F.col("goes_on")).over(by_file)
                         - F.col("starts")).alias("versions_before"))
    version = F.col("versions_before") + F.sum("starts").over(in_file)
    versions = rows.join(files, ["name", "file"]).withColumn("version", version).groupBy(
        "name", "version").agg(
        F.first("age").alias("age"), F.first("state").alias("state"),
        F.min_by("line_id", F.struct("file", "line_no", "line_id")).alias("from_line_id"),
        F.sum("lines").alias("line_count"))
    following = versions.select("name", (F.col("version") - 1).alias("version"),
                                F.col("from_line_id").alias("to_line_id"))
    history = versions.join(following, ["name", "version"], "left").select(
        "name", "version", "age", "state", "from_line_id", "to_line_id", "line_count")
    return history if earlier is None else history.unionByName(
        earlier.where("to_line_id is not null"))


# DuckDB SQL stating the expected rows over the landing tables.
LINKED_ACCOUNTS_SQL = f"""WITH RECURSIVE {PARSED_LOGS_SQL},
pairs AS MATERIALIZED (SELECT DISTINCT a.name, b.name AS other FROM logs a JOIN logs b
          ON a.ip_address = b.ip_address AND a.ip_address <> '{NO_ADDRESS}'),
reached AS (SELECT DISTINCT name, name AS other FROM logs
            UNION SELECT r.name, p.other FROM reached r JOIN pairs p ON r.other = p.name)
SELECT name, min(other) AS group_name, count(*) AS group_size FROM reached GROUP BY name"""

USER_HISTORY_SQL = f"""WITH {PARSED_USERS_SQL},
marked AS (SELECT *, CASE WHEN lag(age) OVER w = age AND lag(state) OVER w = state THEN 0 ELSE 1 END AS starts
           FROM users WINDOW w AS (PARTITION BY name ORDER BY file, line_no, line_id)),
numbered AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY name ORDER BY file, line_no, line_id)
                            AS BIGINT) AS version FROM marked),
versions AS (SELECT name, version, any_value(age) AS age, any_value(state) AS state,
                    arg_min(line_id, (file, line_no, line_id)) AS from_line_id, count(*) AS line_count
             FROM numbered GROUP BY name, version)
SELECT name, version, age, state, from_line_id,
       lead(from_line_id) OVER (PARTITION BY name ORDER BY version) AS to_line_id, line_count
FROM versions"""
