"""Queries over the landing tables in a folder: ``query(spark, tables_dir) -> DataFrame``.

Each function is the ready-to-run form of an operator with its usual parameters;
call the operators directly for other parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import bloom as B
from quarry.operators import joins as J
from quarry.operators import logs as L
from quarry.operators import records as R
from quarry.operators import sampling as M
from quarry.operators import sorting as S
from quarry.operators import words as W
from quarry.sources.tables import read_table


def users_of(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    return R.load_users(read_table(spark, tables_dir, "user_lines"), strict)


def logs_of(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    return R.load_user_logs(read_table(spark, tables_dir, "activity_lines"), strict)


def hot_names_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hot activity names, estimated from a 1 % sample of the raw activity lines."""
    return J.hot_names(read_table(spark, tables_dir, "activity_lines"))


def ca_users_of(spark: SparkSession, tables_dir: str, state: str = "CA") -> DataFrame:
    return users_of(spark, tables_dir).where(F.col("state") == F.lit(state))


def ca_bloom(spark: SparkSession, tables_dir: str, num_bits: int = B.DEFAULT_BITS,
             num_hashes: int = B.DEFAULT_HASHES) -> DataFrame:
    """The Bloom filter of the names of valid users whose state is exactly CA."""
    return B.bloom_build(ca_users_of(spark, tables_dir), "name", num_bits, num_hashes)


# --- parsing -----------------------------------------------------------------------

def load_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid user lines as typed rows."""
    return users_of(spark, tables_dir)


def validate_user_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User lines that a strict load rejects, with the reason."""
    return R.validate_user_lines(read_table(spark, tables_dir, "user_lines"))


def load_user_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid activity lines as typed rows."""
    return logs_of(spark, tables_dir)


def validate_activity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity lines that a strict load rejects, with the reason."""
    return R.validate_activity_lines(read_table(spark, tables_dir, "activity_lines"))


def normalize_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical tab-separated user records."""
    return R.normalize_users(users_of(spark, tables_dir))


def normalize_user_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical tab-separated activity records."""
    return R.normalize_user_logs(logs_of(spark, tables_dir))


def filter_equals(spark: SparkSession, tables_dir: str, value: str = "CA") -> DataFrame:
    """Names of valid users whose state equals ``value`` exactly."""
    return R.filter_equals(users_of(spark, tables_dir), value)


# --- joins -------------------------------------------------------------------------

def repartition_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user-log pair of equal names, by a shuffled hash join."""
    return J.repartition_join(users_of(spark, tables_dir), logs_of(spark, tables_dir),
                  hot=hot_names_of(spark, tables_dir))


def sort_merge_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every user-log pair of equal names, by a sort-merge join streaming the logs."""
    return J.sort_merge_join(users_of(spark, tables_dir), logs_of(spark, tables_dir),
                  hot=hot_names_of(spark, tables_dir))


def replicated_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log row with the last user row of its name, by a broadcast lookup."""
    return J.replicated_join(
        users_of(spark, tables_dir), logs_of(spark, tables_dir),
        hot_lines=read_table(spark, tables_dir, "activity_lines")).select(*J.TYPED_PAIR_COLUMNS)


def last_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last valid user line in file order for every name."""
    return J.last_per_key(users_of(spark, tables_dir)).select("name", "line_id", "age", "state")


def ca_user_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What California users did: CA user lines paired with activity lines of their name."""
    return J.ca_user_activity(users_of(spark, tables_dir), logs_of(spark, tables_dir),
                  hot=hot_names_of(spark, tables_dir))


def join_fanout_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User rows, log rows and join pairs per name."""
    return J.join_fanout(users_of(spark, tables_dir), logs_of(spark, tables_dir))


def tagged_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid user and activity lines in one keyed dataset, tagged 0 and 1."""
    return J.tagged_union(users_of(spark, tables_dir), logs_of(spark, tables_dir))


# --- Bloom filters -----------------------------------------------------------------

def bloom_build(spark: SparkSession, tables_dir: str, num_bits: int = B.DEFAULT_BITS,
                num_hashes: int = B.DEFAULT_HASHES) -> DataFrame:
    """The CA-user Bloom filter as one row."""
    return ca_bloom(spark, tables_dir, num_bits, num_hashes)


def bloom_merge(spark: SparkSession, tables_dir: str, num_bits: int = B.DEFAULT_BITS,
                num_hashes: int = B.DEFAULT_HASHES) -> DataFrame:
    """One CA-user filter per users file, OR-ed into one filter."""
    users = users_of(spark, tables_dir)
    per_file = B.bloom_build_per_group(users, "file", F.col("state") == F.lit("CA"), "name",
                                       num_bits, num_hashes)
    return B.bloom_merge(per_file, num_bits, num_hashes)


def bloom_probe(spark: SparkSession, tables_dir: str, num_bits: int = B.DEFAULT_BITS,
                num_hashes: int = B.DEFAULT_HASHES) -> DataFrame:
    """Valid activity rows whose name may be a CA user name."""
    bloom = B.fetched(ca_bloom(spark, tables_dir, num_bits, num_hashes))
    probed = B.bloom_probe(logs_of(spark, tables_dir), bloom, "name", (num_bits, num_hashes))
    return probed.select(F.col("line_id").alias("log_line_id"), "name", "line")


def bloom_join(spark: SparkSession, tables_dir: str, num_bits: int = B.DEFAULT_BITS,
               num_hashes: int = B.DEFAULT_HASHES) -> DataFrame:
    """User-log pairs whose name passes the CA-user filter; the state is not rechecked."""
    bloom = ca_bloom(spark, tables_dir, num_bits, num_hashes)
    return J.bloom_join(users_of(spark, tables_dir), logs_of(spark, tables_dir), bloom,
                        shape=(num_bits, num_hashes), hot=hot_names_of(spark, tables_dir))


def bloom_join_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Bloom-filtered join rechecked for state CA: exactly the CA users' activity."""
    bloom = ca_bloom(spark, tables_dir)
    return J.bloom_join(users_of(spark, tables_dir), logs_of(spark, tables_dir), bloom,
                        raw=True, recheck_state="CA",
                        shape=(B.DEFAULT_BITS, B.DEFAULT_HASHES),
                        hot=hot_names_of(spark, tables_dir))


def bloom_fill_report(spark: SparkSession, tables_dir: str, num_bits: int = B.DEFAULT_BITS,
                      num_hashes: int = B.DEFAULT_HASHES) -> DataFrame:
    """Keys, set bits, fill and implied false-positive rate of the CA-user filter."""
    bloom = ca_bloom(spark, tables_dir, num_bits, num_hashes)
    return B.bloom_fill_report(bloom, ca_users_of(spark, tables_dir))


def bloom_false_positive_rate(spark: SparkSession, tables_dir: str,
                              num_bits: int = B.DEFAULT_BITS,
                              num_hashes: int = B.DEFAULT_HASHES) -> DataFrame:
    """Share of activity names without a CA user that still pass the CA-user filter."""
    bloom = ca_bloom(spark, tables_dir, num_bits, num_hashes)
    ca_names = ca_users_of(spark, tables_dir).select("name")
    candidates = (logs_of(spark, tables_dir).where(F.col("name").isNotNull())
                  .select("name").distinct().join(ca_names, "name", "left_anti"))
    return B.false_positive_rate(candidates, bloom, "name", (num_bits, num_hashes))


# --- words -------------------------------------------------------------------------

def explode_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per single-space token of every text line."""
    return W.explode_words(read_table(spark, tables_dir, "text_lines"))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every single-space token of the text lines."""
    return W.word_count(read_table(spark, tables_dir, "text_lines"))


# --- key/value lines, sorts and samples --------------------------------------------

def kv_lines(spark: SparkSession, tables_dir: str, table: str = "name_lines") -> DataFrame:
    """Non-null lines of ``table`` split at the first tab, keeping ids and files."""
    return S.split_key_value(read_table(spark, tables_dir, table))


def people_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Person lines as (last_name, first_name), split at the first tab."""
    return S.split_key_value(read_table(spark, tables_dir, "person_lines"),
                             key="last_name", value="first_name")


def kv_text_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name lines split at their first tab into key and value."""
    return kv_lines(spark, tables_dir).select("line_id", "key", "value")


def secondary_sort(spark: SparkSession, tables_dir: str, partitions: int = 1) -> DataFrame:
    """Person names grouped by last name into parts, each sorted by last then first name."""
    return S.secondary_sort(people_of(spark, tables_dir), partitions)


def people_total_sort(spark: SparkSession, tables_dir: str, partitions: int = 2) -> DataFrame:
    """Person names in global (last, first) order across range parts."""
    return S.people_total_sort(people_of(spark, tables_dir), partitions)


def total_order_sort(spark: SparkSession, tables_dir: str, partitions: int = 2) -> DataFrame:
    """Name lines in global key order across range parts."""
    return S.total_order_sort(kv_lines(spark, tables_dir), partitions)


def bounded_key_sample(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Keys sampled at rate 0.1 from at most 10 files, at most 10,000 of them."""
    return S.bounded_key_sample(kv_lines(spark, tables_dir), seed=seed)


def range_boundaries(spark: SparkSession, tables_dir: str, partitions: int = 2,
                     seed: int = 0) -> DataFrame:
    """n - 1 range boundaries picked from the bounded key sample."""
    return S.range_boundaries(bounded_key_sample(spark, tables_dir, seed), partitions)


def range_partition_counts(spark: SparkSession, tables_dir: str, partitions: int = 2,
                           seed: int = 0) -> DataFrame:
    """Rows and key extremes per range of the sampled boundaries."""
    bounds = S.boundary_list(range_boundaries(spark, tables_dir, partitions, seed))
    return S.range_counts(kv_lines(spark, tables_dir), bounds)


def reservoir_per_split(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Up to 10 of the first 100 lines of every names file."""
    return M.reservoir_per_split(read_table(spark, tables_dir, "name_lines"), 10, 100, seed)


def reservoir_total(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """A budget of 1,000 lines spread evenly over the names files."""
    return M.reservoir_total(read_table(spark, tables_dir, "name_lines"), 1000, 100000, seed)


def reservoir_exact_k(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Exactly 1,000 lines drawn from all names files."""
    return M.reservoir_exact_k(read_table(spark, tables_dir, "name_lines"), 1000, 100000, seed)


# --- task logs ---------------------------------------------------------------------

def extract_marked_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text after the first marker of every marked task-log line."""
    marked = L.extract_marked(read_table(spark, tables_dir, "task_log_lines"))
    return marked.select("line_id", "app_id", "file", "line_no", "info")


def marked_log_rows(spark: SparkSession, tables_dir: str,
                    app_id: str | None = None) -> DataFrame:
    logs = L.select_app(read_table(spark, tables_dir, "task_log_lines"), app_id)
    return L.extract_marked(logs).select("app_id", "file", "line_no", "info")


def full_log_rows(spark: SparkSession, tables_dir: str,
                  app_id: str | None = None) -> DataFrame:
    logs = L.select_app(read_table(spark, tables_dir, "task_log_lines"), app_id)
    return logs.select("app_id", "file", "line_no", "line")


# --- landing audits and activity summaries -----------------------------------------

def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity files delivered more than once: rows, distinct lines and repeated rows.

    A file that lands twice repeats every row with the same line id; counting per file
    (partially before the shuffle) shows which deliveries a loader must not double.
    """
    lines = read_table(spark, tables_dir, "activity_lines")
    per_file = lines.groupBy("file").agg(F.count(F.lit(1)).alias("rows"),
                                         F.count_distinct("line_id").alias("distinct_lines"))
    return (per_file.where(F.col("rows") > F.col("distinct_lines"))
            .select("file", "rows", "distinct_lines",
                    (F.col("rows") - F.col("distinct_lines")).alias("repeated_rows")))


def activity_per_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per user state and event: log rows and distinct names, by the last user row.

    Each valid activity row takes the state of the last valid user line of its name
    (the replicated join's lookup); rows of names without a user are not counted.
    """
    pairs = replicated_join(spark, tables_dir)
    return pairs.groupBy("state", "event").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("name").alias("names"))


def late_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity files that landed after a file later in name order, and by how much.

    For every file f: later_min = the earliest arrival of any file whose name sorts
    after f; f is late when it arrived after later_min.  The suffix minimum is taken
    in two steps so no task holds every file: files are sorted by name, saved and
    scanned per range, and a table of one row per range (bounded by the partition
    count) carries the minimum of all later ranges.
    """
    from pyspark.sql.window import Window

    lines = read_table(spark, tables_dir, "activity_lines")
    files = lines.groupBy("file").agg(F.min("arrived_at").alias("arrived_at"))
    ranged, _ = S.ranked(files, [F.col("file")])
    after = Window.partitionBy("_range").orderBy(F.col("file").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_min", F.min("arrived_at").over(after))
    per_range = ranged.groupBy("_range").agg(F.min("arrived_at").alias("_range_min"))
    later_ranges = Window.orderBy(F.col("_range").desc()).rowsBetween(
        Window.unboundedPreceding, -1)
    carried = per_range.select("_range", F.min("_range_min").over(later_ranges)
                               .alias("_carry"))
    joined = local.join(F.broadcast(carried), "_range")
    later_min = F.least("_local_min", "_carry")
    return (joined.withColumn("later_min", later_min)
            .where(F.col("arrived_at") > F.col("later_min"))
            .select("file", "arrived_at", "later_min",
                    (F.unix_timestamp("arrived_at") - F.unix_timestamp("later_min"))
                    .cast("bigint").alias("delay_seconds")))


def bloom_size_for_rate(spark: SparkSession, tables_dir: str, target_fp: float = 0.01,
                        num_hashes: int = B.DEFAULT_HASHES) -> DataFrame:
    """The smallest bit count whose CA-user filter keeps the expected false-positive
    rate at or below ``target_fp``.

    With n distinct keys and k hashes the expected rate at m bits is
    (1 - exp(-k n / m)) ^ k, which falls as m grows; the smallest m meeting the
    target is ceil(-k n / ln(1 - target ^ (1 / k))).
    """
    keys = ca_users_of(spark, tables_dir).agg(F.count_distinct("name").alias("keys"))
    k = F.lit(num_hashes).cast("double")
    bound = -k * F.col("keys") / F.log(1 - F.pow(F.lit(target_fp), 1 / k))
    bits = F.greatest(F.lit(1), F.ceil(bound)).cast("bigint")
    rate = F.pow(1 - F.exp(-k * F.col("keys") / F.col("num_bits")), k)
    return (keys.select(F.col("keys").cast("bigint").alias("keys"),
                        F.lit(num_hashes).cast("int").alias("num_hashes"),
                        F.lit(target_fp).alias("target_fp"), bits.alias("num_bits"))
            .withColumn("expected_fp", rate))


def hot_name_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names holding at least 1 / (2P) of the valid activity rows, counted exactly.

    P is the session's shuffle-partition count.  ``buckets`` is the number of salt
    buckets the shuffle joins give such a name, about share x P.  At most 2P names
    qualify.
    """
    logs = logs_of(spark, tables_dir).where(F.col("name").isNotNull())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = logs.groupBy("name").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    share = F.col("rows") / total
    buckets = F.greatest(F.lit(2), F.least(F.lit(parts), F.ceil(share * parts).cast("int")))
    return counts.where(share >= 1.0 / (2 * parts)).select(
        "name", "rows", share.alias("share"), buckets.alias("buckets"))
