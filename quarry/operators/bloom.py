"""Bloom filters over string keys, built, merged, saved and probed as DataFrames.

A filter is one row ``(num_bits INT, num_hashes INT, words ARRAY<BIGINT>)``.  Bit
``b`` lives in word ``b / 32`` at position ``b % 32``, so every word holds 32 bits
and fits a signed 64-bit value.  Hash ``i`` of a key is the first 15 hex digits of
md5 of ``'i:key'`` modulo the bit count (``functions.hashing``).  Building is a
partial-then-final ``bit_or`` per word, so only one row per word and task crosses
the shuffle; probing is a plain filter expression evaluated before any shuffle.
"""

from __future__ import annotations

import json
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.hashing import bloom_positions
from quarry.functions.pinning import pin_columns
from quarry.operators.records import PARSED_LOGS_SQL, PARSED_USERS_SQL

WORD_BITS = 32
DEFAULT_BITS = 1000
DEFAULT_HASHES = 5


def num_words(num_bits: int) -> int:
    return -(-num_bits // WORD_BITS)


def _assemble(word_values: DataFrame, num_bits: int, num_hashes: int,
              group: list[str] | None = None) -> DataFrame:
    """Collect (word, value) rows, at most ``num_words`` per group, into filter rows."""
    group = group or []
    collected = F.collect_list(F.when(F.col("word").isNotNull(), F.struct("word", "value")))
    agg = (word_values.groupBy(*group) if group else word_values).agg(collected.alias("m"))
    # A zero for every word sorts before the collected value; the last of each word stays.
    zeros = F.transform(F.sequence(F.lit(0), F.lit(num_words(num_bits) - 1)), lambda j: F.struct(
        j.cast("int").alias("word"), F.lit(0).cast("bigint").alias("value")))
    agg = pin_columns(agg, _all=F.sort_array(F.concat("m", zeros)))
    last = F.filter("_all", lambda x, i: ~x["word"].eqNullSafe(F.get("_all", i + 1)["word"]))
    words = F.transform(last, lambda x: x["value"])
    return agg.select(*group, F.lit(num_bits).cast("int").alias("num_bits"),
                      F.lit(num_hashes).cast("int").alias("num_hashes"),
                      words.alias("words"))


def _word_values(bits: DataFrame, group: list[str]) -> DataFrame:
    """OR bit positions into 32-bit words: one row per (group, word)."""
    mask = F.expr(f"shiftleft(CAST(1 AS BIGINT), CAST(bit % {WORD_BITS} AS INT))")
    return bits.groupBy(*group, (F.col("bit") / WORD_BITS).cast("int").alias("word")).agg(
        F.bit_or(mask).alias("value"))


def bloom_build(keys: DataFrame, key: str = "name", num_bits: int = DEFAULT_BITS,
                num_hashes: int = DEFAULT_HASHES) -> DataFrame:
    """One filter row holding every non-null ``key`` of ``keys``; all zeros without keys."""
    bits = keys.where(F.col(key).isNotNull()).select(
        F.explode(F.array(*bloom_positions(F.col(key), num_bits, num_hashes))).alias("bit"))
    return _assemble(_word_values(bits, []), num_bits, num_hashes)


def bits_for(keys: int, num_hashes: int = DEFAULT_HASHES, target_fp: float = 0.01) -> int:
    """The fewest bits that keep the expected false-positive rate of ``keys`` distinct keys at
    or below ``target_fp``."""
    return max(1, math.ceil(-num_hashes * keys / math.log(1 - target_fp ** (1 / num_hashes))))


def bloom_build_sized(keys: DataFrame, key: str = "name", target_fp: float = 0.01,
                      num_hashes: int = DEFAULT_HASHES) -> DataFrame:
    """One filter row over ``keys``, sized by a distinct-count sketch of them.

    The sketch is off by 2 % at a time, so room for 6 % more keys is left.
    """
    distinct = keys.agg(F.approx_count_distinct(key, 0.02)).first()[0]
    return bloom_build(keys, key, bits_for(math.ceil(1.06 * distinct), num_hashes, target_fp),
                       num_hashes)


def bloom_build_per_group(rows: DataFrame, group: str, is_key: Column, key: str = "name",
                          num_bits: int = DEFAULT_BITS,
                          num_hashes: int = DEFAULT_HASHES) -> DataFrame:
    """One filter per value of ``group`` over the keys of rows where ``is_key`` holds.

    Groups without a key get an all-zero filter.
    """
    positions = F.array(*bloom_positions(F.col(key), num_bits, num_hashes))
    keep = is_key & F.col(key).isNotNull()
    bits = rows.select(group, F.explode_outer(
        F.when(keep, positions).otherwise(F.array().cast("array<bigint>"))).alias("bit"))
    return _assemble(_word_values(bits, [group]), num_bits, num_hashes, [group])


def bloom_merge(filters: DataFrame, num_bits: int = DEFAULT_BITS,
                num_hashes: int = DEFAULT_HASHES) -> DataFrame:
    """OR filters of shape (num_bits, num_hashes) into one; any other shape fails.

    No input filters give the all-zero filter.
    """
    shape_ok = (F.col("num_bits") == num_bits) & (F.col("num_hashes") == num_hashes)
    checked = filters.where(F.when(~shape_ok, F.raise_error(F.lit(
        f"cannot merge Bloom filters of different shapes; expected {num_bits} bits "
        f"and {num_hashes} hashes"))).isNull())
    word_values = (checked.select(F.posexplode("words").alias("word", "value"))
                   .groupBy("word").agg(F.bit_or("value").alias("value")))
    return _assemble(word_values, num_bits, num_hashes)


def _bit_is_set(words: Column, bit: Column) -> Column:
    word = F.get(words, (bit / WORD_BITS).cast("int"))
    return F.getbit(word, (bit % WORD_BITS).cast("int")) == 1


def might_contain(words: Column, key: Column, num_bits: int, num_hashes: int) -> Column:
    """True when all ``num_hashes`` bits of ``key`` are set; a null key never passes.

    Use it in projections; to filter many rows prefer ``bloom_probe``, which
    computes each hash once per row.
    """
    tests = [_bit_is_set(words, pos) for pos in bloom_positions(key, num_bits, num_hashes)]
    return F.coalesce(key.isNotNull() & reduce(lambda a, b: a & b, tests), F.lit(False))


def _probe(rows: DataFrame, bloom: DataFrame, key: str, num_bits: int,
           num_hashes: int) -> tuple[DataFrame, Column, list[str]]:
    """Rows with pinned bit positions and the filter words, and the pass condition.

    A filter whose bits are all set lets every key pass, so nothing is hashed.
    """
    words = list(bloom.first()["words"]) if num_bits <= LITERAL_MAX_BITS else None
    if words and sum(map(int.bit_count, words)) == num_bits:
        return rows, F.col(key).isNotNull(), []
    # One literal keeps the probe free of per-reference subqueries, and the plan small.
    words = (bloom.select("words").scalar() if words is None
             else F.from_json(F.lit(json.dumps(words)), "array<bigint>"))
    positions = bloom_positions(F.col(key), num_bits, num_hashes)
    names = [f"_bloom_bit{i}" for i in range(num_hashes)]
    pinned = pin_columns(rows, **dict(zip(names, positions))).withColumn("_bloom_words", words)
    tests = [_bit_is_set(F.col("_bloom_words"), F.col(n)) for n in names]
    passes = F.coalesce(F.col(key).isNotNull() & reduce(lambda a, b: a & b, tests),
                        F.lit(False))
    return pinned, passes, names + ["_bloom_words"]


def filter_shape(bloom: DataFrame) -> tuple[int, int]:
    """(num_bits, num_hashes) of a one-row filter, read on the driver (two integers)."""
    row = bloom.select("num_bits", "num_hashes").first()
    if row is None:
        raise ValueError("the Bloom filter DataFrame has no row")
    return int(row[0]), int(row[1])


# Filters up to this many bits are fetched to the driver once and enter plans as a
# literal (8 MiB of words at most); larger ones are read by a scalar subquery.
LITERAL_MAX_BITS = 1 << 26


def fetched(bloom: DataFrame) -> DataFrame:
    """``bloom`` computed once and held as a one-row local table.

    Its size is fixed by its bit count, so fetching it is bounded; probes of several
    inputs then share one build instead of each re-running it.
    """
    small = F.when(F.col("num_bits") <= LITERAL_MAX_BITS, F.col("words")).alias("words")
    row = bloom.select("num_bits", "num_hashes", small).first()
    if row is None:
        raise ValueError("the Bloom filter DataFrame has no row")
    if row["words"] is None:
        return bloom
    return bloom.sparkSession.createDataFrame(
        [row], "num_bits int, num_hashes int, words array<bigint>")


def bloom_probe(rows: DataFrame, bloom: DataFrame, key: str = "name",
                shape: tuple[int, int] | None = None) -> DataFrame:
    """Rows whose ``key`` may be in ``bloom``: no false negatives, some false positives.

    The filter words enter the plan once, as a literal (bounded by the bit count) or
    for very large filters as a scalar subquery, so the probe is a plain filter below
    any later exchange.
    """
    num_bits, num_hashes = shape or filter_shape(bloom)
    pinned, passes, helpers = _probe(rows, bloom, key, num_bits, num_hashes)
    return pinned.where(passes).drop(*helpers)


def bloom_fill_report(bloom: DataFrame, keys: DataFrame, key: str = "name") -> DataFrame:
    """(num_bits, num_hashes, keys, bits_set, fill, expected_fp) of a filter."""
    n_keys = keys.where(F.col(key).isNotNull()).select(F.count_distinct(key)).scalar()
    bits_set = F.aggregate("words", F.lit(0), lambda acc, w: acc + F.bit_count(w))
    return bloom.select(
        "num_bits", "num_hashes", n_keys.cast("bigint").alias("keys"),
        bits_set.cast("int").alias("bits_set")).select(
        "num_bits", "num_hashes", "keys", "bits_set",
        (F.col("bits_set") / F.col("num_bits")).alias("fill"),
        F.pow(F.col("bits_set") / F.col("num_bits"), F.col("num_hashes")).alias("expected_fp"))


def false_positive_rate(candidates: DataFrame, bloom: DataFrame, key: str = "name",
                        shape: tuple[int, int] | None = None) -> DataFrame:
    """(tested, passed, rate) of distinct candidate keys, none of them in the filter."""
    num_bits, num_hashes = shape or filter_shape(bloom)
    pinned, passed, _ = _probe(candidates, bloom, key, num_bits, num_hashes)
    return pinned.agg(F.count(F.lit(1)).alias("tested"),
                          F.count_if(passed).alias("passed")).select(
        "tested", "passed",
        F.when(F.col("tested") > 0, F.col("passed") / F.col("tested")).alias("rate"))


def _hex32(value: Column) -> Column:
    """Eight hex digits of a value below 2**32."""
    return F.lpad(F.hex(value), 8, "0")


def _uint32_at(offset: Column) -> Column:
    """Big-endian unsigned 32-bit value of ``b`` at 1-based byte ``offset``."""
    return F.conv(F.hex(F.substring(F.col("b"), offset, F.lit(4))), 16, 10).cast("bigint")


def bloom_to_bytes(bloom: DataFrame) -> DataFrame:
    """Encode a filter as one binary value ``b``: big-endian 32-bit num_bits, num_hashes,
    then each word as a big-endian 32-bit value."""
    return bloom.select(F.unhex(F.concat(
        _hex32(F.col("num_bits").cast("bigint")), _hex32(F.col("num_hashes").cast("bigint")),
        F.array_join(F.transform("words", _hex32), ""))).alias("b"))


def bloom_from_bytes(encoded: DataFrame) -> DataFrame:
    """Decode rows written by ``bloom_to_bytes`` back to filter rows."""
    n = ((F.length("b") - 8) / 4).cast("int")
    return encoded.select(
        _uint32_at(F.lit(1)).cast("int").alias("num_bits"),
        _uint32_at(F.lit(5)).cast("int").alias("num_hashes"),
        F.transform(F.sequence(F.lit(0), n - 1), lambda j: _uint32_at(j * 4 + 9)).alias("words"))


# DuckDB SQL stating the expected rows for the CA-user filter of 1,000 bits and 5 hashes, over the
# view user_lines (and activity_lines for the probes).
def _bit_sql(key: str, i: int, num_bits: int) -> str:
    return (f"(CAST(('0x' || substr(md5('{i}:' || {key}), 1, 15)) AS BIGINT) % {num_bits})")


def _passes_sql(key: str, words: str, num_bits: int, num_hashes: int) -> str:
    tests = [f"(({words})[CAST({_bit_sql(key, i, num_bits)} // 32 AS INTEGER) + 1] "
             f">> CAST({_bit_sql(key, i, num_bits)} % 32 AS INTEGER)) & 1 = 1"
             for i in range(num_hashes)]
    return f"({key} IS NOT NULL AND " + " AND ".join(tests) + ")"


def _filter_sql(keys_sql: str, num_bits: int, num_hashes: int) -> str:
    bits = " UNION ALL ".join(f"SELECT {_bit_sql('name', i, num_bits)} AS bit FROM ({keys_sql})"
                              for i in range(num_hashes))
    return f"""
bits AS ({bits}),
word_values AS (SELECT bit // 32 AS word, bit_or(CAST(1 AS BIGINT) << CAST(bit % 32 AS INTEGER)) AS value
                FROM bits GROUP BY 1),
bloom AS (SELECT CAST({num_bits} AS INTEGER) AS num_bits, CAST({num_hashes} AS INTEGER) AS num_hashes,
                 list(coalesce(w.value, 0) ORDER BY g.word) AS words
          FROM (SELECT range AS word FROM range({num_words(num_bits)})) g
          LEFT JOIN word_values w ON g.word = w.word)"""


_CA_NAMES = "SELECT DISTINCT name FROM users WHERE state = 'CA'"
_CA_BLOOM_WITH = (f"WITH {PARSED_USERS_SQL}, {PARSED_LOGS_SQL}, "
                  + _filter_sql(_CA_NAMES, DEFAULT_BITS, DEFAULT_HASHES).lstrip())
_PASS = _passes_sql("{key}", "(SELECT words FROM bloom)", DEFAULT_BITS, DEFAULT_HASHES)

CA_USER_BLOOM_SQL = _CA_BLOOM_WITH + "\nSELECT * FROM bloom"

CA_BLOOM_PROBED_LOGS_SQL = (_CA_BLOOM_WITH + "\nSELECT line_id AS log_line_id, name, line FROM logs "
                            "WHERE " + _PASS.format(key="name"))

CA_BLOOM_JOINED_PAIRS_SQL = (_CA_BLOOM_WITH + """
SELECT u.name, u.line_id AS user_line_id, l.line_id AS log_line_id, u.age, u.state,
       l.event, l.ip_address
FROM users u JOIN logs l ON u.name = l.name WHERE """ + _PASS.format(key="u.name"))

CA_BLOOM_FILL_SQL = (_CA_BLOOM_WITH + f""",
counted AS (
  SELECT num_bits, num_hashes, (SELECT count(*) FROM ({_CA_NAMES})) AS keys,
         CAST((SELECT sum(bit_count(w)) FROM (SELECT unnest(words) AS w FROM bloom)) AS INTEGER) AS bits_set
  FROM bloom)
SELECT num_bits, num_hashes, keys, bits_set, bits_set / num_bits AS fill,
       pow(bits_set / num_bits, num_hashes) AS expected_fp
FROM counted""")

CA_BLOOM_FALSE_POSITIVES_SQL = (_CA_BLOOM_WITH + """,
candidates AS (SELECT DISTINCT name FROM logs WHERE name NOT IN (SELECT name FROM users WHERE state = 'CA'))
SELECT count(*) AS tested, count(*) FILTER (WHERE """ + _PASS.format(key="name") + """) AS passed,
       CASE WHEN count(*) > 0 THEN passed / tested END AS rate
FROM candidates""")

CA_BLOOM_SIZE_FOR_ONE_PERCENT_SQL = f"""WITH {PARSED_USERS_SQL},
keys AS (SELECT CAST(count(DISTINCT name) AS BIGINT) AS keys FROM users WHERE state = 'CA'),
sized AS (SELECT keys, CAST(greatest(1, ceil(-5.0 * keys / ln(1 - pow(0.01, 1 / 5.0)))) AS BIGINT)
                 AS num_bits FROM keys)
SELECT keys, CAST(5 AS INTEGER) AS num_hashes, CAST(0.01 AS DOUBLE) AS target_fp, num_bits,
       pow(1 - exp(-5.0 * keys / num_bits), 5) AS expected_fp
FROM sized"""
