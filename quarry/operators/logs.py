"""Marked messages and per-file reports of task logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.pinning import pin_columns

# The marker that tags a log message for extraction: 24 characters, ending in a space.
MARKER = "[ --- marked info --- ] "

# A log entry: time, level, [thread], source and message.
ENTRY = (r"(?s)\A([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) ([A-Z]+) "
         r"\[[^\]]*\] ([^ :]+): (.*)\z")


def extract_marked(logs: DataFrame, marker: str = MARKER, line: str = "line") -> DataFrame:
    """Rows of ``logs`` whose line contains ``marker``, with ``info`` after its first match.

    The marker is matched literally and case-sensitively; null lines never match.
    """
    start = F.instr(F.col(line), marker)
    return (logs.where(start > 0)
            .withColumn("info", F.substr(F.col(line), start + F.lit(len(marker))))
            .drop(line))


def select_app(logs: DataFrame, app_id: str | None) -> DataFrame:
    return logs if app_id is None else logs.where(F.col("app_id") == F.lit(app_id))


def report_lines(rows: DataFrame, all_files: DataFrame, text: str,
                 partitions: int | None = None) -> DataFrame:
    """The text of a per-file log report, one row per output line, in report order.

    For every (app_id, file) of ``all_files``: ``Log File: <file>``, then the
    ``text`` of its ``rows`` in line_no order, then an empty line.  The lines are
    range-partitioned on their report position, so the part files concatenated in
    order are the report and no single task holds a whole large job.
    """
    headers = all_files.select("app_id", "file", F.lit(0).alias("_kind"),
                               F.lit(0).cast("bigint").alias("_seq"),
                               F.concat(F.lit("Log File: "), F.col("file")).alias("value"))
    bodies = rows.select("app_id", "file", F.lit(1).alias("_kind"), F.col("line_no").alias("_seq"),
                         F.coalesce(F.col(text), F.lit("")).alias("value"))
    trailers = all_files.select("app_id", "file", F.lit(2).alias("_kind"),
                                F.lit(0).cast("bigint").alias("_seq"), F.lit("").alias("value"))
    order = ["app_id", "file", "_kind", "_seq"]
    partitions = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (headers.unionByName(bodies).unionByName(trailers)
            .repartitionByRange(partitions, *order).sortWithinPartitions(*order)
            .select("value"))


def log_digest(logs: DataFrame) -> DataFrame:
    """The distinct messages of every job, numbers written as #, with counts and times.

    Returns app_id, level, source, pattern, entries, files, first_time and last_time. Lines
    that are not log entries (file headers, wrapped text) are left out.
    """
    entries = logs.where(F.col("line").rlike(ENTRY))
    part = lambda i: F.regexp_extract("line", ENTRY, i)
    entries = pin_columns(entries.select("app_id", "file", "line"), time=part(1), level=part(2),
                          source=part(3), pattern=F.regexp_replace(part(4), "[0-9]+", "#"))
    return entries.groupBy("app_id", "level", "source", "pattern").agg(
        F.count("*").alias("entries"), F.count_distinct("file").alias("files"),
        F.min("time").alias("first_time"), F.max("time").alias("last_time"))


EXTRACTED_MARKED_LOGS_SQL = """
SELECT line_id, app_id, file, line_no,
       substr(line, strpos(line, '[ --- marked info --- ] ') + 24) AS info
FROM task_log_lines WHERE strpos(line, '[ --- marked info --- ] ') > 0"""

MARKED_LOG_REPORT_SQL = """
SELECT app_id, file, line_no,
       substr(line, strpos(line, '[ --- marked info --- ] ') + 24) AS info
FROM task_log_lines WHERE strpos(line, '[ --- marked info --- ] ') > 0"""

FULL_LOG_REPORT_SQL = "SELECT app_id, file, line_no, line FROM task_log_lines"

LOG_DIGEST_SQL = rf"""
WITH entries AS (SELECT app_id, file, regexp_extract(line, '{ENTRY}', ['time', 'level', 'source', 'message']) AS e
                 FROM task_log_lines WHERE regexp_matches(line, '{ENTRY}'))
SELECT app_id, e.level, e.source, regexp_replace(e.message, '[0-9]+', '#', 'g') AS pattern,
       count(*) AS entries, count(DISTINCT file) AS files, min(e.time) AS first_time,
       max(e.time) AS last_time
FROM entries GROUP BY ALL"""
