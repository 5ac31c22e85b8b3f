"""Streams equal their batch counterparts, including across a restart."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pumpwatch.plans import ingest, prices
from pumpwatch.plans.feed import Feed
from tests.compare import diff, rows_of_spark


def same(a_df, b_df):
    a, b = rows_of_spark(a_df), rows_of_spark(b_df.select(*a_df.columns))
    assert a == b, diff(a, b)


def folders(path: str) -> int:
    return len(list(Path(path).glob("*/*/")))


def test_a_few_polls_are_landed_without_collecting_the_others(spark, sf001):
    feed = Feed(spark, sf001)
    few = ingest.envelopes(feed, few=F.col("batch_id") <= 3)
    same(few, ingest.envelopes(feed).where("batch_id <= 3"))
    assert few._jdf.queryExecution().optimizedPlan().toString().count("LeftSemi") == 2
