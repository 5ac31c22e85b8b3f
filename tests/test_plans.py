"""Plan shape: built-in expressions only, no cartesian products, pruned scans, partial aggregation."""

from __future__ import annotations

import re

import pytest

from pumpwatch.plans import ingest, prices
from pumpwatch.plans.feed import Feed


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(ingest.orphan_prices(spark, sf001))
    assert "ReadSchema: struct<poll_id:bigint,code:string>" in text or "struct<poll_id:bigint,code:string>" in text


def test_latest_price_reduces_before_the_shuffle(spark, sf001):
    text = plan_text(prices.latest_by_key(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2


def test_orphan_prices_shuffle_only_what_they_return(spark, sf001):
    assert "lastupdated" not in plan_text(ingest.orphan_prices(spark, sf001))


def test_envelopes_shuffle_each_table_once(spark, sf001):
    assert plan_text(ingest.envelopes(Feed(spark, sf001))).count("Exchange hashpartitioning(") == 2


def test_record_counts_count_positions(spark, sf001):
    assert plan_text(ingest.record_counts(spark, sf001)).count("ReadSchema: struct<poll_id:bigint,seq:int>") == 2


def test_envelopes_sort_their_arrays_without_a_lambda(spark, sf001):
    assert "array_sort(" not in plan_text(ingest.envelopes(Feed(spark, sf001)))


def test_stations_are_sent_in_station_order(spark, sf001):
    text = plan_text(prices.clean_usable_records(Feed(spark, sf001)))
    # A plan lists its last step first, so this sort runs before the shuffle.
    assert re.search(r"Exchange hashpartitioning\(poll_id.*Union.*Sort \[stationcode", text, re.S)
