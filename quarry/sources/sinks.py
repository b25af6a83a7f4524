"""Writing text part files: plain lines, key TAB value lines and compressed text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.compression import write_options

WRITE_MODES = ("overwrite", "errorifexists")


def tab_join(*columns: Column | str) -> Column:
    """Columns joined by single tabs, a null written as the empty string.

    ``concat_ws`` alone would skip nulls and shift the later fields.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return F.concat_ws("\t", *[F.coalesce(c.cast("string"), F.lit("")) for c in cols])


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail if ``path`` exists, before a job writes anything else."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(at):
        raise FileExistsError(f"output {path} exists")


def write_lines(lines: DataFrame, path: str, mode: str = "errorifexists",
                codec: str = "none", column: str = "value") -> None:
    """Write one string column as text part files, in the row order of each partition.

    ``overwrite`` replaces earlier output; ``errorifexists`` fails and leaves an
    existing folder untouched.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    (lines.select(F.col(column).alias("value")).write.mode(mode)
     .options(**write_options(codec)).text(path))


def tsv_sink(df: DataFrame, path: str, key: str = "key", value: str = "value",
             mode: str = "errorifexists", codec: str = "none") -> None:
    """Write ``key TAB value`` lines with no quoting, escaping or header."""
    write_lines(df.select(tab_join(key, value).alias("value")), path, mode, codec)
