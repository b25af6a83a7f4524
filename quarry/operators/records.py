"""Typed user and activity records parsed from raw whitespace-delimited lines.

A user line is ``name age state``; an activity line is ``name event ip_address``.
Fields are separated by any run of whitespace (see ``functions.tokens``), leading and
trailing blanks are ignored and fields after the third are dropped.  A line that
cannot be parsed is *malformed*: the loaders set it aside with a reason, so it can
be quarantined, or, in strict mode, fail the whole job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.pinning import pin_columns
from quarry.functions.tokens import whitespace_tokens

INT_MAX = 2147483647

# Reasons a line is rejected, in the order they are tested.
REASON_NULL = "null"
REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_AGE = "bad_age"


def _age_checks(token: Column) -> tuple[Column, Column]:
    """(is a 32-bit integer written as optional sign and ASCII digits, its value)."""
    shaped = token.rlike(r"\A[+-]?[0-9]+\z")
    magnitude = F.regexp_extract(token, r"\A[+-]?0*([0-9]*)\z", 1)
    negative = F.startswith(token, F.lit("-"))
    limit = F.when(negative, F.lit(INT_MAX + 1)).otherwise(F.lit(INT_MAX))
    in_range = (F.length(magnitude) <= 10) & (
        (magnitude == "") | (magnitude.cast("bigint") <= limit))
    ok = F.coalesce(shaped & in_range, F.lit(False))
    value = F.when(ok, F.coalesce(magnitude.try_cast("bigint"), F.lit(0)))
    value = F.when(negative, -value).otherwise(value).cast("int")
    return ok, value


def _strict(df: DataFrame, reason: Column, what: str) -> DataFrame:
    """Fail the query on the first row whose ``reason`` is set.

    The check is a filter on every row, so it holds however few columns are read.
    """
    failure = F.raise_error(F.concat(F.lit(f"malformed {what} line ("), reason,
                                     F.lit("): "), F.coalesce(F.col("line"), F.lit("<null>"))))
    return df.where(F.when(reason.isNotNull(), failure).isNull())


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """All user lines with parsed fields and ``reason`` (null for valid lines)."""
    tok = F.col("_tok")
    ok_age, age = _age_checks(F.get(tok, 1))
    reason = (F.when(F.col("line").isNull(), F.lit(REASON_NULL))
              .when(F.size(tok) < 3, F.lit(REASON_TOO_FEW_FIELDS))
              .when(~ok_age, F.lit(REASON_BAD_AGE)))
    lines = pin_columns(lines, _tok=whitespace_tokens("line"))
    return lines.select(
        "line_id", "file", "line_no",
        F.get(tok, 0).alias("name"), age.alias("age"), F.get(tok, 2).alias("state"),
        "line", reason.alias("reason"))


def parse_activity_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """All activity lines with parsed fields, ``reason`` (null for valid lines) and the
    columns ``keep``."""
    tok = F.col("_tok")
    reason = (F.when(F.col("line").isNull(), F.lit(REASON_NULL))
              .when(F.size(tok) < 3, F.lit(REASON_TOO_FEW_FIELDS)))
    lines = pin_columns(lines, _tok=whitespace_tokens("line"))
    return lines.select(
        "line_id", "file", "line_no",
        F.get(tok, 0).alias("name"), F.get(tok, 1).alias("event"),
        F.get(tok, 2).alias("ip_address"), "line", reason.alias("reason"), *keep)


USER_COLUMNS = ["line_id", "file", "line_no", "name", "age", "state", "line"]
LOG_COLUMNS = ["line_id", "file", "line_no", "name", "event", "ip_address", "line"]
REJECT_COLUMNS = ["line_id", "file", "line_no", "line", "reason"]


def sampled_names(lines: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """``name`` (the first field) of a random sample of raw lines.

    The sample is drawn before parsing, so only the sampled lines are tokenized; it
    serves to estimate which names are hot.
    """
    return (lines.select("line").sample(fraction=fraction, seed=seed)
            .where(F.col("line").isNotNull())
            .select(F.get(whitespace_tokens("line"), 0).alias("name")))


def load_users(user_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Valid user lines as (line_id, file, line_no, name, age, state, line).

    Malformed lines give no row; with ``strict`` the query fails on the first one.
    """
    parsed = parse_user_lines(user_lines)
    if strict:
        return _strict(parsed, F.col("reason"), "user").select(*USER_COLUMNS)
    return parsed.where(F.col("reason").isNull()).select(*USER_COLUMNS)


def validate_user_lines(user_lines: DataFrame) -> DataFrame:
    """User lines a strict load rejects, with the first reason that applies."""
    return (parse_user_lines(user_lines).where(F.col("reason").isNotNull())
            .select(*REJECT_COLUMNS))


def load_user_logs(activity_lines: DataFrame, strict: bool = False) -> DataFrame:
    """Valid activity lines as (line_id, file, line_no, name, event, ip_address, line).

    The address is not checked.  Rows of a file that landed twice stay twice.
    """
    parsed = parse_activity_lines(activity_lines)
    if strict:
        return _strict(parsed, F.col("reason"), "activity").select(*LOG_COLUMNS)
    return parsed.where(F.col("reason").isNull()).select(*LOG_COLUMNS)


def validate_activity_lines(activity_lines: DataFrame) -> DataFrame:
    """Activity lines a strict load rejects, with their reason."""
    return (parse_activity_lines(activity_lines).where(F.col("reason").isNotNull())
            .select(*REJECT_COLUMNS))


def render_user(name: Column, age: Column, state: Column) -> Column:
    """Canonical ``name TAB age TAB state`` with the age in plain decimal."""
    return F.concat_ws("\t", name, age.cast("string"), state)


def normalize_users(users: DataFrame) -> DataFrame:
    """(line_id, record) for loaded users: name, age and state joined by tabs."""
    return users.select("line_id", render_user(F.col("name"), F.col("age"),
                                               F.col("state")).alias("record"))


def normalize_user_logs(logs: DataFrame) -> DataFrame:
    """(line_id, record) for loaded logs: name, event and address joined by tabs."""
    return logs.select("line_id", F.concat_ws("\t", "name", "event", "ip_address")
                       .alias("record"))


def filter_equals(users: DataFrame, value: str = "CA", column: str = "state") -> DataFrame:
    """(line_id, name) of users whose ``column`` equals ``value`` code point by code point."""
    return users.where(F.col(column) == F.lit(value)).select("line_id", "name")


# DuckDB SQL stating the expected rows for the loaders.  Views user_lines and activity_lines
# hold the landing tables.
_TOKENS_SQL = (r"regexp_extract_all(line, '[^\t-\r\x{1c}-\x{20}\x{1680}\x{2000}-\x{2006}"
               r"\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]+', 0)")

PARSED_USERS_SQL = f"""
parsed_users AS (
  SELECT line_id, file, line_no, line, tok, tok[1] AS name, tok[3] AS state,
         regexp_full_match(coalesce(tok[2], ''), '[+-]?[0-9]+') AS shaped,
         ltrim(regexp_replace(coalesce(tok[2], ''), '^[+-]', ''), '0') AS mag,
         starts_with(coalesce(tok[2], ''), '-') AS neg
  FROM (SELECT *, {_TOKENS_SQL} AS tok FROM user_lines)
),
checked_users AS (
  SELECT *, CASE WHEN line IS NULL THEN 'null'
                 WHEN len(tok) < 3 THEN 'too_few_fields'
                 WHEN NOT shaped OR length(mag) > 10
                      OR (mag <> '' AND CAST(mag AS BIGINT) > CASE WHEN neg THEN 2147483648 ELSE 2147483647 END)
                   THEN 'bad_age' END AS reason
  FROM parsed_users
),
users AS (
  SELECT line_id, file, line_no, name,
         CAST(CASE WHEN neg THEN -CAST(CASE WHEN mag = '' THEN '0' ELSE mag END AS BIGINT)
                   ELSE CAST(CASE WHEN mag = '' THEN '0' ELSE mag END AS BIGINT) END AS INTEGER) AS age,
         state, line
  FROM checked_users WHERE reason IS NULL
)"""

PARSED_LOGS_SQL = f"""
parsed_logs AS (
  SELECT line_id, file, line_no, line, tok,
         CASE WHEN line IS NULL THEN 'null' WHEN len(tok) < 3 THEN 'too_few_fields' END AS reason
  FROM (SELECT *, {_TOKENS_SQL} AS tok FROM activity_lines)
),
logs AS (
  SELECT line_id, file, line_no, tok[1] AS name, tok[2] AS event, tok[3] AS ip_address, line
  FROM parsed_logs WHERE reason IS NULL
)"""

LOADED_USERS_SQL = f"WITH {PARSED_USERS_SQL} SELECT * FROM users"
REJECTED_USER_LINES_SQL = (f"WITH {PARSED_USERS_SQL} SELECT line_id, file, line_no, line, reason "
                           "FROM checked_users WHERE reason IS NOT NULL")
LOADED_LOGS_SQL = f"WITH {PARSED_LOGS_SQL} SELECT * FROM logs"
REJECTED_ACTIVITY_LINES_SQL = (f"WITH {PARSED_LOGS_SQL} SELECT line_id, file, line_no, line, reason "
                               "FROM parsed_logs WHERE reason IS NOT NULL")
USER_RECORDS_SQL = (f"WITH {PARSED_USERS_SQL} SELECT line_id, "
                    "name || chr(9) || CAST(age AS VARCHAR) || chr(9) || state AS record FROM users")
LOG_RECORDS_SQL = (f"WITH {PARSED_LOGS_SQL} SELECT line_id, "
                   "name || chr(9) || event || chr(9) || ip_address AS record FROM logs")
CA_USER_NAMES_SQL = f"WITH {PARSED_USERS_SQL} SELECT line_id, name FROM users WHERE state = 'CA'"
