"""Intermediate results that several steps read, kept on the storage all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pumpwatch.session import scratch_path


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    The copy survives the loss of any executor and cuts the lineage, so later
    steps neither recompute ``df`` nor depend on shuffle files.
    """
    spark = df.sparkSession
    path = scratch_path(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
