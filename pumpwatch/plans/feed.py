"""Shared access to one folder of feed tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators.polls import readable_polls, usable_polls
from ..sources import tables


class Feed:
    """The feed tables under ``data_dir``, with retried copies removed."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    @cached_property
    def polls(self) -> DataFrame:
        return tables.read_polls(self.spark, self.data_dir)

    @cached_property
    def prices(self) -> DataFrame:
        return tables.read_prices(self.spark, self.data_dir)

    @cached_property
    def stations(self) -> DataFrame:
        return tables.read_stations(self.spark, self.data_dir)

    @cached_property
    def landed_prices(self) -> DataFrame:
        """Price rows as they landed, copies included, for joins that leave copies out themselves."""
        return tables.read_table(self.spark, self.data_dir, "price_records")

    @cached_property
    def landed_stations(self) -> DataFrame:
        """Station rows as they landed, copies included."""
        return tables.read_table(self.spark, self.data_dir, "station_records")

    @cached_property
    def messages(self) -> DataFrame:
        return tables.read_messages(self.spark, self.data_dir)

    def state_files(self, fmt: str | None = None) -> DataFrame:
        return tables.read_state_files(self.spark, self.data_dir, fmt)

    @cached_property
    def readable(self) -> DataFrame:
        return readable_polls(self.polls)

    @cached_property
    def usable(self) -> DataFrame:
        # Existence of element rows only needs the poll id: read that one
        # column from the raw tables (copies do not change existence).
        return usable_polls(self.polls, self.landed_prices.select("poll_id"), self.landed_stations.select("poll_id"))
