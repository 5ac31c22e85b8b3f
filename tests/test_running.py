"""Running values carried over days, against one window over each whole key."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pumpwatch.operators.running import carry_over_days


def test_carried_maximum_equals_window_over_whole_key(spark):
    picked = random.Random(1)
    rows = [(picked.choice("aaab"), i, picked.choice([None, *range(0, 900_000, 20_000)]), picked.choice([None, 1, 5, 9, i])) for i in range(300)]
    table = spark.createDataFrame(rows, "k string, id int, second long, v int").withColumn("landed_at", F.timestamp_seconds("second"))
    before = Window.orderBy("landed_at", "id").rowsBetween(Window.unboundedPreceding, -1)
    whole = table.select("id", F.max("v").over(before.partitionBy("k")).alias("top"))
    split = carry_over_days(table, ["k"], F.max("v"), F.max)
    split = split.select("id", F.greatest(F.max("v").over(before.partitionBy("k", "day")), "carried").alias("top"))
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, whole.collect()))


def test_empty_table_stays_empty(spark):
    none = spark.createDataFrame([], "k string, landed_at timestamp, v int")
    assert carry_over_days(none, ["k"], F.max("v"), F.max).collect() == []
