"""Batch jobs that read text, Avro or tables and write part files.

Each job writes its output folder and returns a DataFrame of the rows it wrote (in
the job's columns), so callers can check or chain it.  Output folders are either
replaced (``overwrite``) or must not exist (``errorifexists``), as each job states.
Malformed input lines go to a quarantine folder when one is given, or fail the job
in ``strict`` mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.hashing import seeded_hash
from quarry.operators import bloom as B
from quarry.operators import joins as J
from quarry.operators import records as R
from quarry.operators import sorting as S
from quarry.operators import words as W
from quarry.session import fresh_dir, saved
from quarry.sources import avro
from quarry.sources.compression import READ_OPTIONS, write_options
from quarry.sources.sinks import require_absent, tab_join, write_lines
from quarry.sources.text import text_scan, text_scan_offsets


def _quarantine(rejected: DataFrame, path: str | None) -> None:
    if path is not None:
        rejected.write.mode("overwrite").parquet(path)


def load_users_checked(user_lines: DataFrame, strict: bool = False,
                       quarantine: str | None = None) -> DataFrame:
    """Valid users; malformed lines are written to ``quarantine`` or fail ``strict`` jobs."""
    if not strict:
        _quarantine(R.validate_user_lines(user_lines), quarantine)
    return R.load_users(user_lines, strict)


def load_logs_checked(activity_lines: DataFrame, strict: bool = False,
                      quarantine: str | None = None) -> DataFrame:
    """Valid activity rows; malformed lines are quarantined or fail ``strict`` jobs."""
    if not strict:
        _quarantine(R.validate_activity_lines(activity_lines), quarantine)
    return R.load_user_logs(activity_lines, strict)


# --- words -------------------------------------------------------------------------

def word_count_of_folder(spark: SparkSession, folder: str) -> DataFrame:
    """(word, count) over every line of every (possibly compressed) file in ``folder``."""
    return W.word_count(text_scan(spark, folder))


def word_count_job(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Count single-space tokens of the files in ``folder``; write ``word TAB count``.

    Fails without writing when ``output`` exists.
    """
    counts = word_count_of_folder(spark, folder)
    write_lines(counts.select(tab_join("word", "count").alias("value")), output,
                "errorifexists")
    return read_tsv(spark, output, "word", "count").select(
        "word", F.col("count").cast("bigint").alias("count"))


def read_tsv(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """``key TAB value`` lines split at their last tab (keys may hold tabs)."""
    lines = text_scan(spark, path)
    cut = F.length("line") - F.locate("\t", F.reverse("line")) + 1
    return lines.select(F.substr("line", F.lit(1), cut - 1).alias(key),
                        F.substr("line", cut + 1).alias(value))


def sorted_word_count_job(spark: SparkSession, lines: DataFrame, output: str,
                          partitions: int = 2) -> DataFrame:
    """Word counts in global word order across ``partitions`` range parts.

    Writes one key-ordered ``word TAB count`` file per part (replacing ``output``)
    and returns (part, pos, word, count).
    """
    ordered = S.global_sort(W.word_count(lines), partitions, [F.col("word")], "word", "count")
    return _write_parts(ordered, partitions, output)


# --- Bloom filter files ------------------------------------------------------------

def bloom_filter_build_job(user_lines: DataFrame, output: str, num_bits: int = B.DEFAULT_BITS,
                           num_hashes: int = B.DEFAULT_HASHES, state: str = "CA",
                           strict: bool = False, quarantine: str | None = None) -> DataFrame:
    """Build the filter of users with ``state`` and save it as one Avro ``Bytes`` record."""
    users = load_users_checked(user_lines, strict, quarantine)
    bloom = B.bloom_build(users.where(F.col("state") == F.lit(state)), "name", num_bits,
                          num_hashes)
    avro.avro_bytes_sink(B.bloom_to_bytes(bloom).coalesce(1), output, "overwrite")
    return read_bloom_file(user_lines.sparkSession, output, num_bits, num_hashes)


def read_bloom_file(spark: SparkSession, path: str, num_bits: int = B.DEFAULT_BITS,
                    num_hashes: int = B.DEFAULT_HASHES) -> DataFrame:
    """The filter saved under ``path`` (all records OR-ed, shapes checked)."""
    return B.bloom_merge(B.bloom_from_bytes(avro.avro_bytes_scan(spark, path)),
                         num_bits, num_hashes)


# --- joins -------------------------------------------------------------------------

def _write_pairs(pairs: DataFrame, output: str, mode: str) -> DataFrame:
    """Write the joined lines; the join runs once, as its rows are saved and returned."""
    pairs = saved(pairs, fresh_dir(pairs.sparkSession, "joined-rows"))
    write_lines(pairs.select(F.concat_ws("\t", "user_line", "log_line").alias("value")),
                output, mode)
    return pairs


def repartition_join_job(user_lines: DataFrame, activity_lines: DataFrame, output: str,
                         strict: bool = False, quarantine: str | None = None) -> DataFrame:
    """Every pair of valid user and activity lines of equal names, as raw lines.

    Writes ``user_line TAB log_line``; fails without writing when ``output`` exists.
    """
    require_absent(user_lines.sparkSession, output)
    users = load_users_checked(user_lines, strict, quarantine and quarantine + "/users")
    logs = load_logs_checked(activity_lines, strict, quarantine and quarantine + "/logs")
    pairs = J.repartition_join(users, logs, raw=True, hot=J.hot_names(activity_lines))
    return _write_pairs(pairs, output, "errorifexists")


def streaming_repartition_join_job(user_lines: DataFrame, activity_lines: DataFrame,
                                   output: str, strict: bool = False,
                                   quarantine: str | None = None) -> DataFrame:
    """The pairs of ``repartition_join_job`` by a sort-merge join that streams the logs."""
    require_absent(user_lines.sparkSession, output)
    users = load_users_checked(user_lines, strict, quarantine and quarantine + "/users")
    logs = load_logs_checked(activity_lines, strict, quarantine and quarantine + "/logs")
    pairs = J.sort_merge_join(users, logs, raw=True, hot=J.hot_names(activity_lines))
    return _write_pairs(pairs, output, "errorifexists")


def replicated_join_job(user_lines: DataFrame, activity_lines: DataFrame, output: str,
                        strict: bool = False, quarantine: str | None = None) -> DataFrame:
    """Each activity line with the last user line of its name, both re-rendered.

    Writes the re-rendered lines, replacing ``output``.
    """
    users = load_users_checked(user_lines, strict, quarantine and quarantine + "/users")
    logs = load_logs_checked(activity_lines, strict, quarantine and quarantine + "/logs")
    joined = saved(J.replicated_join(users, logs, hot_lines=activity_lines).select(
        *J.TYPED_PAIR_COLUMNS, "line"), fresh_dir(users.sparkSession, "joined-rows"))
    write_lines(joined, output, "overwrite", column="line")
    return joined


def bloom_join_job(user_lines: DataFrame, activity_lines: DataFrame, filter_path: str,
                   output: str, strict: bool = False, quarantine: str | None = None,
                   recheck_state: str | None = None) -> DataFrame:
    """Pairs whose name passes the saved filter, both sides probed before the shuffle.

    Writes ``user_line TAB log_line``, replacing ``output``.  With ``recheck_state``
    only pairs whose user has that state are kept.
    """
    spark = user_lines.sparkSession
    saved_filters = B.bloom_from_bytes(avro.avro_bytes_scan(spark, filter_path))
    bloom = B.fetched(read_bloom_file(spark, filter_path, *B.filter_shape(saved_filters)))
    shape = B.filter_shape(bloom)
    users = load_users_checked(user_lines, strict, quarantine and quarantine + "/users")
    logs = load_logs_checked(activity_lines, strict, quarantine and quarantine + "/logs")
    pairs = J.bloom_join(users, logs, bloom, raw=True, recheck_state=recheck_state,
                         shape=shape, hot=J.hot_names(activity_lines))
    return _write_pairs(pairs, output, "overwrite")


# --- sorts and samples -------------------------------------------------------------

def _write_parts(rows: DataFrame, partitions: int, output: str) -> DataFrame:
    """Write sorted rows (part, pos, key, value) as ``key TAB value``, one file per part.

    The sort has saved its rows, so both the files and the returned rows come from there.
    """
    ordered = rows.repartitionById(partitions, F.col("part")).sortWithinPartitions("pos")
    write_lines(ordered.select(tab_join(*rows.columns[2:]).alias("value")), output, "overwrite")
    return rows


def secondary_sort_job(person_lines: DataFrame, output: str, partitions: int = 1) -> DataFrame:
    """Person names sorted by (last, first) with each last name in one part.

    Writes ``last_name TAB first_name``, one file per part, replacing ``output``.
    """
    people = S.split_key_value(person_lines, key="last_name", value="first_name")
    return _write_parts(S.secondary_sort(people, partitions), partitions, output)


def people_total_sort_job(person_lines: DataFrame, output: str, partitions: int = 2) -> DataFrame:
    """Person names in global (last, first) order, one ordered file per range part."""
    people = S.split_key_value(person_lines, key="last_name", value="first_name")
    return _write_parts(S.people_total_sort(people, partitions), partitions, output)


def total_sort_job(name_lines: DataFrame, output: str, boundary_output: str,
                   partitions: int = 2, seed: int = 0) -> DataFrame:
    """Name lines sorted by key into range parts whose boundaries come from a key sample.

    The boundaries are saved as a ``boundary_id TAB key`` file; the parts are written
    as ``key TAB value`` files, both replacing earlier output.
    """
    kv = S.split_key_value(name_lines)
    bounds = S.range_boundaries(S.bounded_key_sample(kv, seed=seed), partitions)
    write_lines(bounds.orderBy("boundary_id").select(
        tab_join("boundary_id", "key").alias("value")).coalesce(1), boundary_output, "overwrite")
    ordered = S.total_order_sort(kv, partitions, S.boundary_list(bounds))
    return _write_parts(ordered, partitions, output)


def sampler_job(spark: SparkSession, folder: str, output: str, k: int = 10,
                max_lines: int = 100, seed: int = 0) -> DataFrame:
    """Up to ``k`` of the first ``max_lines`` lines of every file, with byte offsets.

    Writes ``offset TAB line`` in offset order per file, replacing ``output``.
    """
    lines = text_scan_offsets(spark, folder)
    first = Window.partitionBy("file").orderBy("offset")
    pick = Window.partitionBy("file").orderBy("_priority", "offset")
    sample = (lines.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= max_lines)
              .withColumn("_priority", seeded_hash(seed, F.concat_ws(":", "file", "offset")))
              .withColumn("_r", F.row_number().over(pick)).where(F.col("_r") <= k)
              .select("file", "offset", "line"))
    sample = saved(sample, fresh_dir(spark, "sampled-lines"))
    ordered = sample.repartition("file").sortWithinPartitions("file", "offset")
    write_lines(ordered.select(tab_join("offset", "line").alias("value")), output, "overwrite")
    return sample


# --- compressed text ---------------------------------------------------------------

def compressed_copy_job(spark: SparkSession, folder: str, output: str, codec: str = "lzo",
                        mode: str = "errorifexists", partitions: int | None = None) -> DataFrame:
    """Copy the lines of (compressed) text files as ``offset TAB line``, in offset order.

    Offsets are uncompressed byte positions.  The output is range-partitioned on the
    offset, so the parts concatenated are in offset order, and written in ``codec``.
    """
    rows = saved(text_scan_offsets(spark, folder), fresh_dir(spark, "lines-with-offsets"))
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(n, "offset", "file").sortWithinPartitions("offset", "file")
    write_lines(ordered.select(tab_join("offset", "line").alias("value")), output, mode, codec)
    return rows


def recompress_text(spark: SparkSession, folder: str, output: str, codec: str = "none",
                    mode: str = "errorifexists") -> DataFrame:
    """Rewrite the lines of ``folder`` in ``codec``; returns the lines read back."""
    write_lines(text_scan(spark, folder, keep_marks=True), output, mode, codec, column="line")
    return text_scan(spark, output, keep_marks=True).select("line")


def compressed_text_sink(kv: DataFrame, output: str, codec: str = "lzo") -> DataFrame:
    """Write ``key TAB value`` lines in ``codec`` (failing if ``output`` exists)."""
    spark = kv.sparkSession
    write_lines(kv.select(tab_join("key", "value").alias("value")), output, "errorifexists", codec)
    return text_scan(spark, output).select("line")


def compress_splittable(lines: DataFrame, output: str, codec: str = "bzip2",
                        max_records: int = 100000, column: str = "line") -> DataFrame:
    """Write lines in ``codec`` as files of at most ``max_records`` lines, then report
    (path, block_start, records) for every split Spark reads them in.

    bzip2 files split inside a file; LZOP files are each one split, so the bounded
    file size is what lets them be read in parallel.
    """
    spark = lines.sparkSession
    (lines.select(F.col(column).alias("value")).write.mode("errorifexists")
     .option("maxRecordsPerFile", max_records).options(**write_options(codec)).text(output))
    records = spark.read.options(**READ_OPTIONS, lineSep="\n").text(output).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"))
    return records.groupBy("path", "block_start").agg(F.count(F.lit(1)).alias("records"))


def tsv_sink_job(kv: DataFrame, output: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``key TAB value`` lines and return them as read back."""
    write_lines(kv.select(tab_join("key", "value").alias("value")), output, mode)
    return text_scan(kv.sparkSession, output).select("line")


def avro_bytes_sink_job(payloads: DataFrame, output: str, quarantine: str | None = None,
                        strict: bool = False) -> DataFrame:
    """Write non-null payloads as ``Bytes{b}`` Avro records; quarantine null ones."""
    rejected = avro.null_payloads(payloads)
    if strict:
        payloads = payloads.where(F.when(F.col("b").isNull(), F.raise_error(
            F.lit("payload without bytes"))).isNull())
    else:
        _quarantine(rejected, quarantine)
    avro.avro_bytes_sink(payloads, output, "errorifexists")
    return avro.avro_bytes_scan(payloads.sparkSession, output)


BLOCK_LINES = 100_000        # lines of a file that one task compresses


def lzop_roundtrip(lines: DataFrame, compressed: str, restored: str,
                   block_lines: int = BLOCK_LINES) -> DataFrame:
    """Compress each file of ``(file, line_no, line)`` rows to LZOP, then restore it.

    A file becomes a folder of numbered blocks of ``block_lines`` lines, one ``.lzo`` file and
    then one plain file each, so that several tasks share a large file.
    Returns (file, line_no, line) read from the restored files.
    """
    spark = lines.sparkSession
    blocks = lines.where(F.col("line").isNotNull()).select(
        "file", F.floor(F.col("line_no") / block_lines).alias("block"), "line_no",
        F.col("line").alias("value"))
    (blocks.repartition("file", "block").sortWithinPartitions("file", "block", "line_no")
     .drop("line_no").write.partitionBy("file", "block").options(**write_options("lzop")).text(compressed))
    unpacked = _block_lines(spark, compressed)
    (unpacked.sortWithinPartitions("file", "block", "_rid").drop("_start", "_rid")
     .write.partitionBy("file", "block").text(restored))
    back = _block_lines(spark, restored)
    sizes = back.groupBy("file", "block").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("file", "block", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_first"))
    in_block = Window.partitionBy("file", "block").orderBy("_start", "_rid")
    return back.withColumn("_n", F.row_number().over(in_block) - 1).join(starts, ["file", "block"]).select(
        "file", (F.col("_first") + F.col("_n")).alias("line_no"), F.col("value").alias("line"))


def _block_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a folder written with ``partitionBy("file", "block")``, in scan order."""
    return (spark.read.options(**READ_OPTIONS).schema("value string, file string, block bigint")
            .text(folder).select("file", "block", F.col("_metadata.file_block_start").alias("_start"),
                                 F.monotonically_increasing_id().alias("_rid"), "value"))
