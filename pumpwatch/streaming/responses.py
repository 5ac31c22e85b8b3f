"""Reading the price API's responses as they arrive, before anything is known about them.

Each response lands with its poll, HTTP status and body as received.  A stream
parses the bodies: stations and prices of good responses go to two tables with
their poll and position, every other response goes to the quarantine with its
reason and text.  Outputs are kept per micro-batch, and a micro-batch that is
replayed after a stop replaces its own, so no response is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.codec import json_shape
from ..schemas import PRICE, STATION
from .common import run_to_end

RESPONSE = "poll_id long, feed string, batch_id long, http_status int, body string"
OUTCOME = ["poll_id", "feed", "batch_id", "outcome", "n_stations", "n_prices"]
_BODY = T.StructType([T.StructField("stations", T.ArrayType(STATION)), T.StructField("prices", T.ArrayType(PRICE))])


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add the parsed arrays, their lengths and the outcome: the first fault that applies, or ``ok``.

    Faults are ``http_error``, ``unreadable`` (no JSON object), ``no_prices`` and
    ``no_stations``.  Lengths are null where nothing was read and 0 for an absent array.
    """
    answered = F.coalesce(F.col("http_status") == 200, F.lit(False))
    readable = answered & F.coalesce(json_shape("body") == "object", F.lit(False))
    parsed = responses.withColumns({"answered": answered, "readable": readable}).withColumn(
        "read", F.when(F.col("readable"), F.from_json("body", _BODY, {"allowNonNumericNumbers": "true"}))
    )
    counts = {f"n_{name}": F.when(F.col("readable"), F.coalesce(F.size(f"read.{name}"), F.lit(0)).cast("long")) for name in ("stations", "prices")}
    outcome = (
        F.when(~F.col("answered"), "http_error").when(~F.col("readable"), "unreadable")
        .when(F.col("n_prices") == 0, "no_prices").when(F.col("n_stations") == 0, "no_stations").otherwise("ok")
    )
    return parsed.withColumns(counts).withColumn("outcome", outcome)


def needed_of(classified: DataFrame) -> DataFrame:
    """What is written of each response: its arrays if it is good, else its text.  Both are large, so no row holds both."""
    good = F.col("outcome") == "ok"
    return classified.select(*OUTCOME, "http_status", F.when(~good, F.col("body")).alias("body"), F.when(good, F.col("read")).alias("read"))


def response_batch(responses: DataFrame, number: int, out: str) -> None:
    """Write one micro-batch: outcomes, stations and prices of good responses, and the quarantine."""
    read = needed_of(classify_responses(responses)).persist()
    good, poll = read.where("outcome = 'ok'"), ["poll_id", "feed", "batch_id"]
    tables = {
        "outcomes": read.select(*OUTCOME),
        "stations": good.select(*poll, F.posexplode("read.stations").alias("seq", "row")).select(*poll, "seq", "row.*"),
        "prices": good.select(*poll, F.posexplode("read.prices").alias("seq", "row")).select(*poll, "seq", "row.*"),
        "quarantine": read.where("outcome <> 'ok'").select(*poll, "http_status", "outcome", "body"),
    }
    for name, rows in tables.items():
        rows.write.mode("overwrite").parquet(f"{out}/{name}/part={number}")
    read.unpersist()


def run_response_stream(spark: SparkSession, landing: str, out: str, max_files: int = 100) -> None:
    """Read the responses that landed under ``landing`` since the last run."""
    stream = spark.readStream.schema(RESPONSE).option("maxFilesPerTrigger", max_files).parquet(landing)
    run_to_end(stream.writeStream.foreachBatch(lambda df, number: response_batch(df, number, out)), f"{out}/_checkpoints/responses")


def read_output(spark: SparkSession, out: str, table: str) -> DataFrame:
    """One of the stream's tables: ``outcomes``, ``stations``, ``prices`` or ``quarantine``."""
    return spark.read.parquet(f"{out}/{table}").drop("part")
