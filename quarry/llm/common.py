"""What the training-data operators share: word patterns, saved tables and column checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_dir, settings

# A word is a run of anything but the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"

# Python steps get their rows in batches of about this size. Counted in rows alone, a batch of
# long texts is many times as large, and each task holds several copies of it.
SMALL_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a new folder under the shared folder and read back.

    Cuts the lineage: later jobs, and retries after a lost executor, read the files.
    """
    path = fresh_dir(df.sparkSession, purpose)
    with settings(df.sparkSession, SMALL_BATCHES):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in ``text`` (null: 0)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
