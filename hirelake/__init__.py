"""hirelake: a Spark-native lake for job-posting feeds.

Turns feeds of JSON posting records (paged API responses, message logs,
older JSON dump files) into a raw layer, a typed Parquet layer, a dead-letter
output and a deduplicated serving table kept current by replay-safe upserts,
in batch or as a stream, plus catalog views, skill tagging and reports.
Everything runs as DataFrame / Spark SQL / Structured Streaming jobs.
"""

__version__ = "0.1.0"
