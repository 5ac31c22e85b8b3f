"""Cleaning joined records, in the feed's fixed order.

1. drop records with a missing value (null, or NaN in a number) in any column;
   an empty string is a value and stays;
2. drop ``code`` (it equals ``stationcode`` on every joined record);
3. within each poll keep the first record per observation
   ``(brand, stationid, address, fueltype, lastupdated)``;
4. optionally parse ``lastupdated``;
5. keep prices greater than zero.

The order is part of the result: deduplication runs before the price filter,
so a first duplicate with a bad price hides its valid twin.  Catalyst keeps the
filter above the deduplication because it is not deterministic to move it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timeparse import parse_lastupdated
from ..functions.values import is_positive_price
from ..schemas import OBSERVATION, RECORD_COLUMNS
from .latest import keep_first


def complete(df: DataFrame, columns: list[str] = RECORD_COLUMNS):
    """Condition: no listed column is null and no listed number is NaN.

    Records joined without some station columns have ``whole_station`` in their place.
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = F.lit(True)
    if "whole_station" in types:
        cond = F.coalesce(F.col("whole_station"), F.lit(False))
        columns = [c for c in columns if c in types]
    for c in columns:
        cond = cond & F.col(c).isNotNull()
        if isinstance(types.get(c), (T.DoubleType, T.FloatType)):
            cond = cond & ~F.isnan(F.col(c))
    return cond


def drop_incomplete(df: DataFrame, columns: list[str] = RECORD_COLUMNS) -> DataFrame:
    return df.where(complete(df, columns)).drop("whole_station")


def drop_code(df: DataFrame) -> DataFrame:
    return df.drop("code")


def dedup_first_observation(df: DataFrame, scope: list[str] = ("poll_id",)) -> DataFrame:
    """Keep the lowest (seq, station_seq) per poll and observation; nulls are equal."""
    # By station first, so that records of one station stay together, which stores them in less space.
    return keep_first(df, ["stationid", *scope, *(c for c in OBSERVATION if c != "stationid")], ["seq", "station_seq"])


def keep_positive_prices(df: DataFrame) -> DataFrame:
    return df.where(is_positive_price("price"))


def clean(records: DataFrame, parse_time: bool = False, drop_code_column: bool = True) -> DataFrame:
    """Apply the cleaning steps in order to joined records (see module docstring)."""
    df = drop_incomplete(records)
    if drop_code_column:
        df = drop_code(df)
    df = dedup_first_observation(df)
    if parse_time:
        df = df.withColumn("lastupdated", parse_lastupdated("lastupdated"))
    return keep_positive_prices(df)


def all_equal(a: str, b: str):
    """Aggregate: every row has ``a = b`` (null counts as unequal); true on no rows."""
    return F.coalesce(F.bool_and(F.coalesce(F.col(a) == F.col(b), F.lit(False))), F.lit(True))


def drop_redundant_code(records: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Drop ``code`` when it equals ``stationcode`` on every record.

    The output schema depends on the data, so this runs one small aggregate
    first (a single boolean comes back to the driver).  ``codes`` may give the
    same records with fewer columns, which are computed with less data.
    """
    if "code" not in records.columns:
        return records
    same = (records if codes is None else codes).agg(all_equal("code", "stationcode").alias("same")).first()["same"]
    return records.drop("code") if same else records
