"""Avro container files of one-field binary records ``Bytes{b: bytes}``."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The Avro data source, named by class: the short name ``avro`` is not registered
# in every Spark distribution.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Record schema of the envelope: a record named Bytes with one non-nullable field b.
BYTES_SCHEMA = json.dumps({"type": "record", "name": "Bytes",
                           "fields": [{"name": "b", "type": "bytes"}]})


def avro_bytes_sink(payloads: DataFrame, path: str, mode: str = "errorifexists",
                    column: str = "b") -> None:
    """Write the non-null payloads as Snappy-compressed ``Bytes{b}`` records.

    Null payloads cannot be written; callers quarantine them first
    (``null_payloads``).
    """
    (payloads.where(F.col(column).isNotNull()).select(F.col(column).alias("b"))
     .write.mode(mode).format(AVRO_FORMAT).option("avroSchema", BYTES_SCHEMA)
     .option("compression", "snappy").save(path))


def null_payloads(payloads: DataFrame, id_column: str = "payload_id",
                  column: str = "b") -> DataFrame:
    """Rows that cannot be written as ``Bytes{b}``: their ids, with the reason."""
    return payloads.where(F.col(column).isNull()).select(
        id_column, F.lit("null_payload").alias("reason"))


def avro_bytes_scan(spark: SparkSession, path: str) -> DataFrame:
    """Every ``Bytes{b}`` record of every Avro file under ``path`` as a row ``b``."""
    return (spark.read.format(AVRO_FORMAT).option("avroSchema", BYTES_SCHEMA)
            .option("recursiveFileLookup", "true").load(path).select("b"))
