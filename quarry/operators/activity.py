"""What the activity of users says: event sequences and names without a user.

A name may hold a large share of all rows, so nothing here sorts a whole name in one task:
rows are ordered within each file, and one row per name and file links the files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.tokens import whitespace_tokens
from quarry.operators.records import PARSED_LOGS_SQL, PARSED_USERS_SQL

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def event_transitions(logs: DataFrame) -> DataFrame:
    """(event, next_event, steps, users, share): which event follows which, over all names.

    The activity of a name is ordered by file, line_no and line_id; copies of a row (equal
    line_id) count once. ``share`` is the part of all steps from ``event`` that lead to
    ``next_event``, and ``users`` the number of names that make the step.
    """
    in_file = Window.partitionBy("name", "file").orderBy("line_no", "line_id")
    copy = F.lag("line_id").over(in_file).eqNullSafe(F.col("line_id"))
    rows = logs.select("name", "file", "line_no", "line_id", "event", copy.alias("copy")).where(
        "not copy").withColumn("before", F.lag("event").over(in_file))
    place = F.struct("line_no", "line_id")
    files = rows.groupBy("name", "file").agg(F.min_by("event", place).alias("event"),
                                             F.max_by("event", place).alias("last"))
    between = files.withColumn("before", F.lag("last").over(
        Window.partitionBy("name").orderBy("file")))
    steps = rows.select("name", "before", "event").unionByName(
        between.select("name", "before", "event")).where(F.col("before").isNotNull())
    counted = (steps.groupBy("before", "event", "name").agg(F.count("*").alias("n"))
               .groupBy("before", "event").agg(F.sum("n").alias("steps"),
                                               F.count("*").alias("users")))
    from_event = F.sum("steps").over(Window.partitionBy("before"))
    return counted.select(F.col("before").alias("event"), F.col("event").alias("next_event"),
                          "steps", "users", (F.col("steps") / from_event).alias("share"))


def _folded(name: str) -> Column:
    return F.translate(name, UPPER, LOWER)


def unmatched_activity(logs: DataFrame, users: DataFrame, rejected_users: DataFrame) -> DataFrame:
    """(name, log_rows, reason, candidates) for every activity name without a valid user.

    ``candidates`` are the valid user names that differ from it in the case of A-Z only.
    ``reason`` is malformed_user if a rejected user line starts with the name, else
    case_differs if there are candidates, else unknown.
    """
    names = users.select("name").distinct()
    lost = logs.groupBy("name").agg(F.count("*").alias("log_rows")).join(names, "name", "left_anti")
    alike = names.groupBy(_folded("name").alias("folded")).agg(
        F.sort_array(F.collect_list("name")).alias("candidates"))
    malformed = rejected_users.select(F.get(whitespace_tokens("line"), 0).alias("name")).where(
        F.col("name").isNotNull()).distinct().withColumn("malformed", F.lit(True))
    found = lost.withColumn("folded", _folded("name")).join(alike, "folded", "left").join(
        malformed, "name", "left")
    reason = F.when(F.col("malformed"), "malformed_user").when(
        F.col("candidates").isNotNull(), "case_differs").otherwise("unknown")
    return found.select("name", "log_rows", reason.alias("reason"), F.coalesce(
        "candidates", F.array().cast("array<string>")).alias("candidates"))


# DuckDB SQL stating the expected rows over the landing tables.
EVENT_TRANSITIONS_SQL = f"""WITH {PARSED_LOGS_SQL},
once AS (SELECT DISTINCT line_id, file, line_no, name, event FROM logs),
steps AS (SELECT name, event, lead(event) OVER (
            PARTITION BY name ORDER BY file, line_no, line_id) AS next_event FROM once),
counted AS (SELECT event, next_event, count(*) AS steps, count(DISTINCT name) AS users
            FROM steps WHERE next_event IS NOT NULL GROUP BY ALL)
SELECT *, steps / sum(steps) OVER (PARTITION BY event) AS share FROM counted"""

UNMATCHED_ACTIVITY_SQL = f"""WITH {PARSED_USERS_SQL}, {PARSED_LOGS_SQL},
lost AS (SELECT name, translate(name, '{UPPER}', '{LOWER}') AS folded, count(*) AS log_rows
         FROM logs WHERE name NOT IN (SELECT name FROM users) GROUP BY name),
alike AS (SELECT translate(name, '{UPPER}', '{LOWER}') AS folded,
                 list_sort(list(DISTINCT name)) AS candidates FROM users GROUP BY 1)
SELECT name, log_rows,
       CASE WHEN name IN (SELECT tok[1] FROM checked_users WHERE reason IS NOT NULL AND len(tok) > 0)
              THEN 'malformed_user'
            WHEN candidates IS NOT NULL THEN 'case_differs' ELSE 'unknown' END AS reason,
       coalesce(candidates, []) AS candidates
FROM lost LEFT JOIN alike USING (folded)"""

DAILY_ACTIVITY_SQL = f"""WITH {PARSED_LOGS_SQL},
arrived AS (SELECT line_id, CAST(min(arrived_at) AT TIME ZONE 'UTC' AS DATE) AS day
            FROM activity_lines GROUP BY line_id)
SELECT day, event, count(DISTINCT line_id) AS events, count(DISTINCT name) AS users
FROM logs JOIN arrived USING (line_id) GROUP BY day, event"""
