"""What partitioned writes leave on disk."""

from __future__ import annotations

from pathlib import Path

from pumpwatch.sinks import append_to_log


def test_log_has_one_file_per_topic_and_cycle(spark, scratch):
    rows = spark.range(4000).selectExpr("concat('t', id % 2) AS topic", "id % 5 AS batch_id", "id AS msg_seq", "now() AS published_at", "'{}' AS value")
    append_to_log(rows.repartition(8), f"{scratch}/log")
    assert len(list(Path(scratch).rglob("*.parquet"))) == 10
    assert spark.read.parquet(f"{scratch}/log").count() == 4000
