"""Inner equi-joins of users and activity logs on the exact (case-sensitive) name.

All joins return the same pairs for a name with u user rows and l log rows (u x l),
except ``replicated_join``, which first keeps only the last user row per name.  They
differ in how Spark runs them:

* ``repartition_join``  shuffles both sides and hashes the user side per task while
  it fits in memory (sort-merge otherwise);
* ``sort_merge_join``   shuffles and sorts both sides and streams the logs, holding
  only the user rows of one name at a time, so any number of logs per name fits;
* ``replicated_join``   broadcasts the (size-checked) user table and never shuffles
  the logs, falling back to a shuffle join when the users are too large;
* ``bloom_join``        drops rows on both sides through a Bloom filter before the
  shuffle, then joins as ``repartition_join``.

Shuffle joins salt the hot names of the log side (``operators.skew``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.bloom import bloom_probe, fetched
from quarry.operators.records import PARSED_LOGS_SQL, PARSED_USERS_SQL, sampled_names
from quarry.operators.skew import CELL_ROWS, held, hot_keys_of_sample, salted_join

TYPED_PAIR_COLUMNS = ["name", "user_line_id", "log_line_id", "age", "state", "event",
                      "ip_address"]
RAW_PAIR_COLUMNS = ["name", "user_line_id", "log_line_id", "user_line", "log_line"]

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
# Largest user side per shuffle partition that a hash join may hold in memory; a
# hash join's build side cannot spill, so beyond this the join sorts and merges.
DEFAULT_HASH_BUILD_BYTES = 128 * 1024 * 1024
ROW_BYTES = 64               # counted for each row besides its text


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hot_names(activity_lines: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Hot names of raw activity lines, from a sample drawn before parsing.

    At most 2 x shuffle-partitions names qualify; they are computed once and held
    as a local table.
    """
    partitions = _partitions(activity_lines)
    return held(hot_keys_of_sample(sampled_names(activity_lines, fraction), "name",
                                   partitions), 2 * partitions)


def _user_side(users: DataFrame) -> DataFrame:
    return users.select("name", F.col("line_id").alias("user_line_id"), "age", "state",
                        F.col("line").alias("user_line"))


def _log_side(logs: DataFrame) -> DataFrame:
    return logs.select("name", F.col("line_id").alias("log_line_id"), "event",
                       "ip_address", F.col("line").alias("log_line"),
                       F.xxhash64("line_id", "file", "line_no").alias("_spread"))


def _pairs(users: DataFrame, logs: DataFrame, hint: str, sample_fraction: float | None,
           hot: DataFrame | None = None, cell_rows: int | None = CELL_ROWS) -> DataFrame:
    log_side = _log_side(logs.where(F.col("name").isNotNull()))
    user_side = _user_side(users.where(F.col("name").isNotNull()))
    joined = salted_join(log_side, user_side, "name", F.col("_spread"),
                         _partitions(logs), hot=hot, sample_fraction=sample_fraction,
                         hint=hint, cell_rows=cell_rows)
    return joined.drop("_spread")


def repartition_join(users: DataFrame, logs: DataFrame, raw: bool = False,
                     sample_fraction: float | None = 0.01,
                     hot: DataFrame | None = None,
                     max_build_bytes: int = DEFAULT_HASH_BUILD_BYTES) -> DataFrame:
    """Every (user row, log row) pair with equal names, by a shuffled hash join.

    ``raw`` returns the raw lines instead of the typed fields.  ``hot`` gives the hot
    names to salt (see ``skew.hot_keys``); by default they are sampled from ``logs``.
    The users of one partition are hashed in memory only while an upper bound of
    their size stays under ``max_build_bytes``; larger inputs take the sort-merge
    join, which spills, with the same rows.
    """
    pairs = _pairs(users, logs, *_strategy(users, max_build_bytes, sample_fraction, hot))
    return pairs.select(*(RAW_PAIR_COLUMNS if raw else TYPED_PAIR_COLUMNS))


def sort_merge_join(users: DataFrame, logs: DataFrame, raw: bool = False,
                    sample_fraction: float | None = 0.01,
                    hot: DataFrame | None = None) -> DataFrame:
    """The rows of ``repartition_join`` through a sort-merge join.

    The logs are the streamed side and the users the buffered side, so a task holds
    the user rows of one (name, salt) at a time while any number of logs pass by.
    """
    pairs = _pairs(users, logs, "merge", sample_fraction, hot)
    return pairs.select(*(RAW_PAIR_COLUMNS if raw else TYPED_PAIR_COLUMNS))


def last_per_key(users: DataFrame, key: str = "name") -> DataFrame:
    """For each key, the user row last in file order: greatest (file, line_no).

    A partial ``max_by`` runs before the shuffle, so a key repeated on many lines
    sends one row per task, not one per line.
    """
    latest = F.max_by(F.struct("line_id", "age", "state", "line"),
                      F.struct("file", "line_no"))
    return (users.where(F.col(key).isNotNull()).groupBy(key).agg(latest.alias("u"))
            .select(key, "u.line_id", "u.age", "u.state", "u.line"))


def hash_or_merge(users: DataFrame, max_build_bytes: int, size: int | None = None) -> str:
    """``shuffle_hash`` when the users per shuffle partition fit ``max_build_bytes``,
    else ``merge``.  ``size`` is their ``size_bound`` where it is known."""
    if size is None:
        size = size_bound(users, ["name", "line"])
    return "shuffle_hash" if size <= max_build_bytes * _partitions(users) else "merge"


def _strategy(users: DataFrame, max_build_bytes: int, sample_fraction: float | None,
              hot: DataFrame | None) -> tuple:
    """The last arguments of ``_pairs`` by the size of ``users``: names that are hot among them
    too are only looked for where there are many."""
    size = size_bound(users, ["name", "line"])
    return (hash_or_merge(users, max_build_bytes, size), sample_fraction, hot,
            CELL_ROWS if size > ROW_BYTES * CELL_ROWS else None)


def size_bound(df: DataFrame, text_columns: list[str]) -> int:
    """An upper bound of the bytes of ``df``, computed on the cluster.

    It adds ROW_BYTES of overhead per row to the UTF-8 length of ``text_columns``.
    """
    size = F.sum(sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in text_columns),
                     F.lit(ROW_BYTES)))
    return int(df.agg(size.alias("bytes")).first()["bytes"] or 0)


def replicated_join(users: DataFrame, logs: DataFrame,
                    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
                    sample_fraction: float | None = 0.01,
                    hot_lines: DataFrame | None = None) -> DataFrame:
    """Each log row with the last user row of its name, without shuffling the logs.

    The last-user table is broadcast when an upper bound of its size (taken over the
    valid user rows) is at most ``max_broadcast_bytes``; otherwise the join is a
    salted shuffle join with the same result, whose hot names come from the raw
    ``hot_lines`` when given.  Columns are the typed pair columns plus
    ``user_line``, ``log_line`` and ``line`` (both records re-rendered).
    """
    kept = _user_side(last_per_key(users))
    log_side = _log_side(logs.where(F.col("name").isNotNull()))
    if size_bound(users, ["name", "state", "line"]) <= max_broadcast_bytes:
        joined = log_side.join(F.broadcast(kept), "name")
    else:
        hot = hot_names(hot_lines) if hot_lines is not None else None
        joined = salted_join(log_side, kept, "name", F.col("_spread"), _partitions(logs),
                             hot=hot, sample_fraction=sample_fraction, cell_rows=None)
    line = F.concat_ws("\t", "name", F.col("age").cast("string"), "state", "name",
                       "event", "ip_address")
    return joined.select(*TYPED_PAIR_COLUMNS, "user_line", "log_line", line.alias("line"))


def ca_user_activity(users: DataFrame, logs: DataFrame, state: str = "CA",
                     sample_fraction: float | None = 0.01,
                     hot: DataFrame | None = None) -> DataFrame:
    """Every pair of a user row with the given state and a log row of the same name."""
    chosen = users.where(F.col("state") == F.lit(state))
    return repartition_join(chosen, logs, raw=True, sample_fraction=sample_fraction, hot=hot)


def bloom_join(users: DataFrame, logs: DataFrame, bloom: DataFrame, raw: bool = False,
               recheck_state: str | None = None, shape: tuple[int, int] | None = None,
               sample_fraction: float | None = 0.01,
               hot: DataFrame | None = None) -> DataFrame:
    """Pairs of ``repartition_join`` whose name passes ``bloom``.

    The filter is built once (``bloom.fetched``) and both sides are probed before the
    shuffle.  The state is not rechecked unless ``recheck_state`` is given, so false
    positives and other users of a filtered name stay in; with it, only pairs whose
    user row has that state remain.
    """
    bloom = fetched(bloom)
    users_p = bloom_probe(users, bloom, "name", shape)
    logs_p = bloom_probe(logs, bloom, "name", shape)
    pairs = _pairs(users_p, logs_p, *_strategy(users, DEFAULT_HASH_BUILD_BYTES, sample_fraction, hot))
    if recheck_state is not None:
        pairs = pairs.where(F.col("state") == F.lit(recheck_state))
    return pairs.select(*(RAW_PAIR_COLUMNS if raw else TYPED_PAIR_COLUMNS))


def join_fanout(users: DataFrame, logs: DataFrame) -> DataFrame:
    """(name, user_rows, log_rows, pairs) for every name on either side.

    Both sides are counted per name before the shuffle, so only one row per name
    and task is exchanged however skewed the names are.
    """
    u = users.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("user_rows"))
    lg = logs.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("log_rows"))
    both = u.join(lg, "name", "full_outer")
    user_rows = F.coalesce("user_rows", F.lit(0)).cast("bigint")
    log_rows = F.coalesce("log_rows", F.lit(0)).cast("bigint")
    return both.select("name", user_rows.alias("user_rows"), log_rows.alias("log_rows"),
                       (user_rows * log_rows).alias("pairs"))


def tagged_union(users: DataFrame, logs: DataFrame) -> DataFrame:
    """(key, dataset, line_id, data): users tagged 0 and logs tagged 1, duplicates kept."""
    return (users.select(F.col("name").alias("key"), F.lit(0).alias("dataset"), "line_id",
                         F.col("line").alias("data"))
            .unionByName(logs.select(F.col("name").alias("key"), F.lit(1).alias("dataset"),
                                     "line_id", F.col("line").alias("data"))))


# DuckDB SQL stating the expected rows for the joins, over the views user_lines and activity_lines.
_WITH = f"WITH {PARSED_USERS_SQL}, {PARSED_LOGS_SQL}"

USER_LOG_PAIRS_SQL = f"""{_WITH}
SELECT u.name, u.line_id AS user_line_id, l.line_id AS log_line_id, u.age, u.state,
       l.event, l.ip_address
FROM users u JOIN logs l ON u.name = l.name"""

USER_LOG_RAW_PAIRS_SQL = f"""{_WITH}
SELECT u.name, u.line_id AS user_line_id, l.line_id AS log_line_id, u.line AS user_line,
       l.line AS log_line
FROM users u JOIN logs l ON u.name = l.name"""

CA_USER_ACTIVITY_SQL = USER_LOG_RAW_PAIRS_SQL + " WHERE u.state = 'CA'"

LAST_USER_PER_NAME_SQL = f"""WITH {PARSED_USERS_SQL}
SELECT name, line_id, age, state FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY file DESC, line_no DESC) AS rn
  FROM users) WHERE rn = 1"""

LAST_USER_PAIRS_SQL = f"""{_WITH},
kept AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY file DESC, line_no DESC) AS rn
  FROM users) WHERE rn = 1)
SELECT k.name, k.line_id AS user_line_id, l.line_id AS log_line_id, k.age, k.state,
       l.event, l.ip_address,
       k.name || chr(9) || CAST(k.age AS VARCHAR) || chr(9) || k.state || chr(9) ||
       l.name || chr(9) || l.event || chr(9) || l.ip_address AS line
FROM kept k JOIN logs l ON k.name = l.name"""

JOIN_FANOUT_SQL = f"""{_WITH},
u AS (SELECT name, count(*) AS user_rows FROM users GROUP BY name),
l AS (SELECT name, count(*) AS log_rows FROM logs GROUP BY name)
SELECT coalesce(u.name, l.name) AS name, coalesce(user_rows, 0) AS user_rows,
       coalesce(log_rows, 0) AS log_rows, coalesce(user_rows, 0) * coalesce(log_rows, 0) AS pairs
FROM u FULL OUTER JOIN l ON u.name = l.name"""

TAGGED_LINES_SQL = f"""{_WITH}
SELECT name AS key, 0 AS dataset, line_id, line AS data FROM users
UNION ALL
SELECT name AS key, 1 AS dataset, line_id, line AS data FROM logs"""

ACTIVITY_PER_STATE_SQL = f"""{_WITH},
kept AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY file DESC, line_no DESC) AS rn
  FROM users) WHERE rn = 1)
SELECT k.state, l.event, count(*) AS events, count(DISTINCT l.name) AS names
FROM kept k JOIN logs l ON k.name = l.name GROUP BY k.state, l.event"""

REPLICATED_PAIRS_SQL = f"""{_WITH},
kept AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY file DESC, line_no DESC) AS rn
  FROM users) WHERE rn = 1)
SELECT k.name, k.line_id AS user_line_id, l.line_id AS log_line_id, k.age, k.state,
       l.event, l.ip_address
FROM kept k JOIN logs l ON k.name = l.name"""

DUPLICATE_DELIVERIES_SQL = """
SELECT file, count(*) AS rows, count(DISTINCT line_id) AS distinct_lines,
       count(*) - count(DISTINCT line_id) AS repeated_rows
FROM activity_lines GROUP BY file HAVING count(*) > count(DISTINCT line_id)"""

LATE_FILES_SQL = """
WITH files AS (SELECT file, min(arrived_at) AS arrived_at FROM activity_lines GROUP BY file),
later AS (
  SELECT file, arrived_at,
         min(arrived_at) OVER (ORDER BY file DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS later_min
  FROM files)
SELECT file, arrived_at, later_min,
       CAST(epoch(arrived_at) - epoch(later_min) AS BIGINT) AS delay_seconds
FROM later WHERE arrived_at > later_min"""


def hot_names_sql(partitions: int) -> str:
    """DuckDB SQL for the names holding at least 1 / (2 x partitions) of the valid logs."""
    return f"""{_WITH},
counts AS (SELECT name, count(*) AS rows FROM logs WHERE name IS NOT NULL GROUP BY name),
total AS (SELECT sum(rows) AS t FROM counts)
SELECT name, rows, rows / t AS share,
       CAST(greatest(2, least({partitions}, ceil(rows / t * {partitions}))) AS INTEGER) AS buckets
FROM counts, total WHERE rows / t >= 1.0 / (2 * {partitions})"""
