"""Streaming versions of the batch jobs, resumable from their checkpoints.

Each function starts a query over files landing in a folder and returns the
``StreamingQuery``.  The file source remembers which files it has read and the
sinks commit each micro-batch once, so a query stopped and started again with the
same checkpoint neither loses nor repeats a file.  ``available_now=True`` processes
what has landed and stops, which suits scheduled runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quarry.operators import bloom as B
from quarry.operators import joins as J
from quarry.operators import logs as L
from quarry.operators import records as R
from quarry.operators import words as W
from quarry.session import fresh_dir, settings
from quarry.sources.compression import READ_OPTIONS

ACTIVITY_SCHEMA = ("line_id BIGINT, file STRING, line_no BIGINT, line STRING, "
                   "arrived_at TIMESTAMP")
TASK_LOG_SCHEMA = "line_id BIGINT, app_id STRING, file STRING, line_no BIGINT, line STRING"


# The file source skips files much older than the newest it has seen; a hundred years keeps
# every late one.
KEEP_LATE_FILES = {"maxFileAge": "36500d"}


# A state store that keeps its rows on the executors' disks, within a fixed amount of memory.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds")


# Every micro-batch has a fixed cost, however little it reads. Limited by size, it takes many
# small files or a few large ones, so there are only as many batches as the input needs.
BATCH_BYTES = 256 << 20


def landed_table(spark: SparkSession, folder: str, schema: str,
                 bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """Rows of Parquet files landing in ``folder``, oldest file first."""
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", bytes_per_batch)
            .options(**KEEP_LATE_FILES).parquet(folder))


def _batch_writer(output: str):
    """A foreachBatch function writing each micro-batch to its own batch folder.

    A batch re-run after a failure overwrites its own folder, so every batch lands
    exactly once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")
    return write


def read_batches(spark: SparkSession, output: str) -> DataFrame:
    """Everything written by a ``_batch_writer`` sink, without the batch column."""
    return spark.read.parquet(output).drop("batch_id")


def word_count_stream(spark: SparkSession, folder: str, output: str, checkpoint: str,
                      bytes_per_batch: int = BATCH_BYTES,
                      available_now: bool = True) -> StreamingQuery:
    """Running word counts of text files landing in ``folder``.

    The counts live in the checkpointed state store.  Each micro-batch appends only
    the words whose counts changed, in its own batch folder, so a batch costs what
    it changes rather than the whole vocabulary; ``latest_word_counts`` reads the
    current count of every word.
    """
    lines = (spark.readStream.option("maxBytesPerTrigger", bytes_per_batch)
             .options(**KEEP_LATE_FILES, **READ_OPTIONS).text(folder)
             .select(F.col("value").alias("line")))
    counts = W.word_count(lines)
    writer = (counts.writeStream.outputMode("update").foreachBatch(_batch_writer(output))
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now).start()


def latest_word_counts(spark: SparkSession, output: str) -> DataFrame:
    """(word, count): the count of each word in the latest batch that updated it."""
    updates = spark.read.parquet(output)
    return updates.groupBy("word").agg(
        F.max_by("count", "batch_id").cast("bigint").alias("count"))


def activity_load_stream(spark: SparkSession, folder: str, output: str, quarantine: str,
                         checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Parse landing activity files into valid rows and quarantined malformed lines."""
    landed = landed_table(spark, folder, ACTIVITY_SCHEMA)

    def split(batch: DataFrame, batch_id: int) -> None:
        parsed = R.parse_activity_lines(batch.drop("arrived_at"))
        parsed.where(F.col("reason").isNull()).select(*R.LOG_COLUMNS).write.mode(
            "overwrite").parquet(f"{output}/batch_id={batch_id}")
        parsed.where(F.col("reason").isNotNull()).select(*R.REJECT_COLUMNS).write.mode(
            "overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    writer = landed.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


def activity_join_stream(spark: SparkSession, users: DataFrame, folder: str, output: str,
                         checkpoint: str, quarantine: str | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Join landing activity files with a fixed table of valid users, as raw line pairs.

    Malformed activity lines of each micro-batch go to ``quarantine`` when given.
    Each micro-batch is joined with the salted shuffle join, so a hot name in a
    batch is spread over several tasks. ``users`` is saved before the stream starts, so
    later changes of its files do not reach it.
    """
    fixed = fresh_dir(spark, "stream-users")
    users.write.parquet(fixed)
    users = spark.read.parquet(fixed)
    landed = landed_table(spark, folder, ACTIVITY_SCHEMA)

    def join(batch: DataFrame, batch_id: int) -> None:
        parsed = R.parse_activity_lines(batch.drop("arrived_at"))
        if quarantine is not None:
            parsed.where(F.col("reason").isNotNull()).select(*R.REJECT_COLUMNS).write.mode(
                "overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        logs = parsed.where(F.col("reason").isNull()).select(*R.LOG_COLUMNS)
        hot = J.hot_names(batch)
        J.repartition_join(users, logs, raw=True, hot=hot).write.mode("overwrite").parquet(
            f"{output}/batch_id={batch_id}")

    writer = landed.writeStream.foreachBatch(join).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


DAILY_NAMES = "event STRING, name STRING, events BIGINT, batch_id BIGINT, day DATE"


def daily_activity_stream(spark: SparkSession, folder: str, output: str, quarantine: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Events and active users per day of landing activity files; a line counts only once.

    The stream remembers the id of every line, however long ago it was read, so a repeated
    delivery adds nothing; the ids are kept on disk. Each micro-batch writes the events per day, event and
    name that it adds, and the new figures of the days that it changes;
    ``latest_daily_activity`` reads the current ones.
    """
    landed = landed_table(spark, folder, ACTIVITY_SCHEMA).dropDuplicates(["line_id"])

    def count(batch: DataFrame, batch_id: int) -> None:
        parsed = R.parse_activity_lines(batch, "arrived_at").persist()
        parsed.where(F.col("reason").isNotNull()).select(*R.REJECT_COLUMNS).write.mode(
            "overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
        day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))
        parsed.where(F.col("reason").isNull()).groupBy(day.alias("day"), "event", "name").agg(
            F.count("*").alias("events")).write.mode("overwrite").partitionBy("day").parquet(
            f"{output}/names/batch_id={batch_id}")
        parsed.unpersist()
        names = spark.read.schema(DAILY_NAMES).parquet(f"{output}/names")
        changed = names.where(F.col("batch_id") == batch_id).select("day", "event").distinct()
        # Earlier counts lie in a folder per day; those of other days are not read.
        days = [r["day"] for r in changed.select("day").distinct().collect()]
        figures = (names.where((F.col("batch_id") <= batch_id) & F.col("day").isin(days))
                   .join(changed, ["day", "event"], "left_semi")
                   .groupBy("day", "event", "name").agg(F.sum("events").alias("events"))
                   .groupBy("day", "event").agg(F.sum("events").alias("events"),
                                                F.count("*").alias("users")))
        figures.write.mode("overwrite").parquet(f"{output}/days/batch_id={batch_id}")

    writer = landed.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    with settings(spark, STATE_ON_DISK):
        return _trigger(writer, available_now).start()


def latest_daily_activity(spark: SparkSession, output: str) -> DataFrame:
    """(day, event, events, users): the figures of the latest batch that changed them."""
    figures = spark.read.parquet(f"{output}/days").groupBy("day", "event").agg(
        F.max_by(F.struct("events", "users"), "batch_id").alias("latest"))
    return figures.select("day", "event", "latest.events", "latest.users")


def bloom_probe_stream(spark: SparkSession, bloom: DataFrame, folder: str, output: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep landing activity rows whose name passes ``bloom``, read once at start.

    The filter is fetched to the driver once (its size is fixed by its bit count,
    at most ``bloom.LITERAL_MAX_BITS``) and enters the streaming plan as a literal.
    """
    shape = B.filter_shape(bloom)
    if shape[0] > B.LITERAL_MAX_BITS:
        raise ValueError(f"streaming probes take filters of at most {B.LITERAL_MAX_BITS} bits")
    logs = R.load_user_logs(landed_table(spark, folder, ACTIVITY_SCHEMA).drop("arrived_at"))
    passed = B.bloom_probe(logs, bloom, shape=shape)
    out = passed.select(F.col("line_id").alias("log_line_id"), "name", "line")
    writer = (out.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now).start()


def marked_log_stream(spark: SparkSession, folder: str, output: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Extract marked messages from landing task-log rows into a Parquet table."""
    logs = landed_table(spark, folder, TASK_LOG_SCHEMA)
    out = L.extract_marked(logs).select("app_id", "file", "line_no", "info")
    writer = (out.writeStream.format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return _trigger(writer, available_now).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
