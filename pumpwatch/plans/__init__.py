"""Jobs over the feed tables.  Each job takes ``(spark, data_dir, ...)`` and returns a DataFrame."""
