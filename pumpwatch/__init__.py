"""pumpwatch: keyed price-feed processing on Spark.

Fuel-station price feeds are polled for a station list and a price list.
This package turns the landed polls into joined, cleaned records, keeps the
current price per station and fuel, detects and publishes changes, encodes and
decodes change messages, and folds message logs into a latest-state view, in
batch jobs and in Structured Streaming.  Everything is expressed with the
DataFrame API so that Catalyst plans it and the work scales with the cluster.
"""

__all__ = ["schemas", "session"]
