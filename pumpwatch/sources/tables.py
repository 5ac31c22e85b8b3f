"""Readers for the feed tables.

A landed poll is described by one ``fuel_polls`` row; its two arrays are stored
flat in ``price_records`` and ``station_records``, one row per element.  A
retried landing repeats every row of a poll, so readers drop those copies by
``(poll_id, seq)``.  ``dropDuplicates`` plans a partial aggregate before the
shuffle, so copies collapse map-side and a poll that was retried many times
does not concentrate in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("fuel_polls", "price_records", "station_records", "feed_messages", "state_files")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fuel_polls")


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price rows with retried copies removed: one row per ``(poll_id, seq)``."""
    return read_table(spark, data_dir, "price_records").distinct()


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station rows with retried copies removed: one row per ``(poll_id, seq)``."""
    return read_table(spark, data_dir, "station_records").distinct()


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log with redelivered copies removed.

    Rows that agree on ``(topic, batch_id, msg_seq)`` are identical copies.
    """
    return read_table(spark, data_dir, "feed_messages").distinct()


def read_state_files(spark: SparkSession, data_dir: str, fmt: str | None = None) -> DataFrame:
    df = read_table(spark, data_dir, "state_files")
    if fmt is not None:
        df = df.where(F.col("format") == fmt)
    return df
