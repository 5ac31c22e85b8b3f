"""Sinks: CSV exports, per-feed CSV state, JSON state saves and the message log.

Every sink replaces what it owns and nothing else: partitioned writes use
dynamic partition overwrite, so re-running a job (or a retried micro-batch)
rewrites the same partitions instead of appending duplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import CSV_STATE_HEADER
from .session import scratch_path

_EXACT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Nulls in saved state.  Text that starts with a backslash gets one more, so no text looks like a null.
_NULL = {"nullValue": "\\N"}


def dealt_by(rows: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with equal ``columns`` side by side, so that a partitioned write makes one file per folder, and more only for large ones."""
    return rows.hint("rebalance", *(F.col(c) for c in columns))


def staged(df: DataFrame, job: str) -> DataFrame:
    """Rows that are needed more than once: written to shared storage, and read from there instead of computed again."""
    path = scratch_path(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as CSV with a header (a header-only file when empty)."""
    (
        df.write.mode("overwrite")
        .options(**_EXACT)
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(path)
    )


def csv_state_frame(rows: DataFrame) -> DataFrame:
    """Cleaned records in the state file's column order and names."""
    return rows.withColumns({"location.latitude": F.col("latitude"), "location.longitude": F.col("longitude")}).select(
        "feed", *(F.col(f"`{c}`") for c in CSV_STATE_HEADER)
    )


def _texts(change) -> dict:
    return {f.name: change(F.col(f.name)) for f in CSV_STATE_SCHEMA if f.dataType == T.StringType()}


def write_state_csv_per_feed(rows: DataFrame, path: str) -> None:
    """One CSV location per feed (``feed=<name>``), each replaced whole."""
    (
        dealt_by(csv_state_frame(rows), "feed")
        .withColumns(_texts(lambda c: F.when(c.startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(c)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**_EXACT, **_NULL)
        .partitionBy("feed")
        .csv(path)
    )


CSV_STATE_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType() if c in ("location.latitude", "location.longitude", "price") else (T.BooleanType() if c == "isAdBlueAvailable" else T.StringType())) for c in CSV_STATE_HEADER]
)


def read_state_csv_dir(spark: SparkSession, path: str) -> DataFrame:
    """Read per-feed CSV state written by :func:`write_state_csv_per_feed`."""
    df = (
        spark.read.schema(T.StructType([*CSV_STATE_SCHEMA.fields, T.StructField("feed", T.StringType())]))
        .options(**_EXACT, **_NULL)
        .option("multiLine", True)
        .csv(path)
        .withColumns(_texts(lambda c: F.when(c.startswith("\\"), F.substring(c, F.lit(2), F.length(c))).otherwise(c)))
    )
    return df.select(
        "feed",
        "brandid",
        "stationid",
        "brand",
        "name",
        "address",
        F.col("`location.latitude`").alias("latitude"),
        F.col("`location.longitude`").alias("longitude"),
        "isAdBlueAvailable",
        "stationcode",
        "fueltype",
        "price",
        "lastupdated",
    )


def write_json_state(rows: DataFrame, path: str, partition: str = "topic") -> None:
    """Save state as JSON Lines per ``partition`` value, writing nulls explicitly; each save replaces it whole."""
    (
        dealt_by(rows, partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("ignoreNullFields", "false")
        .partitionBy(partition)
        .json(path)
    )


def append_to_log(messages: DataFrame, path: str) -> None:
    """Write messages to the log partitioned by topic and cycle; a rewritten cycle replaces its partition."""
    (
        dealt_by(messages, "topic", "batch_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("topic", "batch_id")
        .parquet(path)
    )


MESSAGE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("msg_seq", T.LongType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(MESSAGE_LOG_SCHEMA).parquet(path).select(
        "topic", "batch_id", "msg_seq", "published_at", "value"
    )
