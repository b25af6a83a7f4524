"""Jobs over the landing tables in a folder, writing under the session's shared folder.

``query(spark, tables_dir) -> DataFrame``: each runs its job into a new output
folder (``session.fresh_dir``) and returns the job's rows. With ``strict`` a malformed line fails
the job instead of going to its quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import logs as L
from quarry.operators import records as R
from quarry.operators import sorting as S
from quarry.plans import jobs
from quarry.plans.tables import full_log_rows, kv_lines, marked_log_rows
from quarry.session import fresh_dir
from quarry.sources.sinks import write_lines
from quarry.sources.tables import read_table


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def bloom_filter_build_job(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Save the CA-user Bloom filter as one Avro record and read it back."""
    (user_lines,) = _tables(spark, tables_dir, "user_lines")
    out = fresh_dir(spark, "bloom-filter")
    return jobs.bloom_filter_build_job(user_lines, out, strict=strict,
                                       quarantine=out + "-quarantine")


def saved_ca_filter(spark: SparkSession, tables_dir: str) -> str:
    """Run the filter build job into a new folder and return the folder."""
    (user_lines,) = _tables(spark, tables_dir, "user_lines")
    path = fresh_dir(spark, "bloom-filter")
    jobs.bloom_filter_build_job(user_lines, path)
    return path


def bloom_join_job(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Join users and activity through the saved CA-user filter; raw lines out."""
    user_lines, activity_lines = _tables(spark, tables_dir, "user_lines", "activity_lines")
    out = fresh_dir(spark, "bloom-join")
    return jobs.bloom_join_job(user_lines, activity_lines, saved_ca_filter(spark, tables_dir),
                               out, strict=strict, quarantine=out + "-quarantine")


def bloom_join_exact_job(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """The saved-filter join rechecked for state CA: exactly the CA users' activity."""
    user_lines, activity_lines = _tables(spark, tables_dir, "user_lines", "activity_lines")
    out = fresh_dir(spark, "bloom-join-exact")
    return jobs.bloom_join_job(user_lines, activity_lines, saved_ca_filter(spark, tables_dir),
                               out, strict=strict, recheck_state="CA")


def repartition_join_job(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """All user-log pairs of equal names written as raw line pairs."""
    user_lines, activity_lines = _tables(spark, tables_dir, "user_lines", "activity_lines")
    out = fresh_dir(spark, "repartition-join")
    return jobs.repartition_join_job(user_lines, activity_lines, out,
                                     strict=strict, quarantine=out + "-quarantine")


def streaming_repartition_join_job(spark: SparkSession, tables_dir: str,
                                   strict: bool = False) -> DataFrame:
    """The pairs of the repartition join by a sort-merge join that streams the logs."""
    user_lines, activity_lines = _tables(spark, tables_dir, "user_lines", "activity_lines")
    out = fresh_dir(spark, "sort-merge-join")
    return jobs.streaming_repartition_join_job(user_lines, activity_lines, out,
                                               strict=strict, quarantine=out + "-quarantine")


def replicated_join_job(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Each activity line with the last user of its name, re-rendered."""
    user_lines, activity_lines = _tables(spark, tables_dir, "user_lines", "activity_lines")
    out = fresh_dir(spark, "replicated-join")
    return jobs.replicated_join_job(user_lines, activity_lines, out,
                                    strict=strict, quarantine=out + "-quarantine")


def secondary_sort_job(spark: SparkSession, tables_dir: str, partitions: int = 1) -> DataFrame:
    """Person names sorted by last then first name, each last name in one part file."""
    (person_lines,) = _tables(spark, tables_dir, "person_lines")
    return jobs.secondary_sort_job(person_lines, fresh_dir(spark, "secondary-sort"), partitions)


def people_total_sort(spark: SparkSession, tables_dir: str, partitions: int = 2) -> DataFrame:
    """Person names in global order, written as one ordered file per range part."""
    (person_lines,) = _tables(spark, tables_dir, "person_lines")
    return jobs.people_total_sort_job(person_lines, fresh_dir(spark, "people-sort"), partitions)


def total_sort_job(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Name lines in key order over two parts split at a sampled boundary."""
    (name_lines,) = _tables(spark, tables_dir, "name_lines")
    out = fresh_dir(spark, "total-sort")
    return jobs.total_sort_job(name_lines, out, out + "-boundaries", 2, seed)


def sorted_word_count(spark: SparkSession, tables_dir: str, partitions: int = 2) -> DataFrame:
    """Word counts written in global word order over range parts."""
    (text_lines,) = _tables(spark, tables_dir, "text_lines")
    return jobs.sorted_word_count_job(spark, text_lines, fresh_dir(spark, "sorted-words"),
                                      partitions)


def marked_log_report(spark: SparkSession, tables_dir: str,
                      app_id: str | None = None) -> DataFrame:
    """Marked messages of every log file of a job (all jobs by default); writes the report."""
    rows = marked_log_rows(spark, tables_dir, app_id)
    files = L.select_app(read_table(spark, tables_dir, "task_log_lines"), app_id).select(
        "app_id", "file").distinct()
    write_lines(L.report_lines(rows, files, "info"), fresh_dir(spark, "marked-report"),
                "overwrite")
    return rows


def full_log_report(spark: SparkSession, tables_dir: str,
                    app_id: str | None = None) -> DataFrame:
    """Every line of every log file of a job (all jobs by default); writes the report."""
    rows = full_log_rows(spark, tables_dir, app_id)
    files = rows.select("app_id", "file").distinct()
    write_lines(L.report_lines(rows, files, "line"), fresh_dir(spark, "full-report"),
                "overwrite")
    return rows


def tsv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name lines split at the first tab, written back as key TAB value lines."""
    return jobs.tsv_sink_job(kv_lines(spark, tables_dir), fresh_dir(spark, "tsv"))


def compressed_text_sink(spark: SparkSession, tables_dir: str, codec: str = "lzo") -> DataFrame:
    """Key TAB value lines written compressed (raw LZO by default) and read back."""
    return jobs.compressed_text_sink(kv_lines(spark, tables_dir),
                                     fresh_dir(spark, f"text-{codec}"), codec)


def avro_bytes_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads written as Avro Bytes records and read back; null payloads quarantined."""
    (payloads,) = _tables(spark, tables_dir, "payloads")
    out = fresh_dir(spark, "avro-bytes")
    return jobs.avro_bytes_sink_job(payloads, out, quarantine=out + "-quarantine")


def compress_splittable(spark: SparkSession, tables_dir: str, codec: str = "bzip2",
                        max_records: int = 1000) -> DataFrame:
    """Name lines compressed into bounded files, with the splits they can be read in."""
    (name_lines,) = _tables(spark, tables_dir, "name_lines")
    lines = name_lines.where(F.col("line").isNotNull()).select("line")
    return jobs.compress_splittable(lines, fresh_dir(spark, f"split-{codec}"), codec, max_records)


def range_boundaries_file(spark: SparkSession, tables_dir: str, partitions: int = 2,
                          seed: int = 0) -> DataFrame:
    """Sampled range boundaries, saved as a ``boundary_id TAB key`` file."""
    bounds = S.range_boundaries(S.bounded_key_sample(kv_lines(spark, tables_dir), seed=seed),
                                partitions)
    write_lines(bounds.select(F.concat_ws("\t", "boundary_id", "key").alias("value"))
                .coalesce(1), fresh_dir(spark, "boundaries"), "overwrite")
    return bounds


def load_users(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Valid user rows; malformed lines are written with their reason to a quarantine table."""
    (user_lines,) = _tables(spark, tables_dir, "user_lines")
    return jobs.load_users_checked(user_lines, strict, fresh_dir(spark, "users-quarantine"))


def load_user_logs(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Valid activity rows; malformed lines are written with their reason to a quarantine table."""
    (activity_lines,) = _tables(spark, tables_dir, "activity_lines")
    return jobs.load_logs_checked(activity_lines,
                                  strict=strict, quarantine=fresh_dir(spark, "activity-quarantine"))


def validate_user_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected user lines, written to a quarantine table and read back from it."""
    (user_lines,) = _tables(spark, tables_dir, "user_lines")
    out = fresh_dir(spark, "users-quarantine")
    R.validate_user_lines(user_lines).write.parquet(out)
    return spark.read.parquet(out)


def validate_activity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected activity lines, written to a quarantine table and read back from it."""
    (activity_lines,) = _tables(spark, tables_dir, "activity_lines")
    out = fresh_dir(spark, "activity-quarantine")
    R.validate_activity_lines(activity_lines).write.parquet(out)
    return spark.read.parquet(out)
