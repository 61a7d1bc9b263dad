"""tagwise: shopper profiling on Spark.

Turns behavior events and profile readings, as tables or streams, into
per-user tags (age band, inferred gender, body metrics, zodiac sign), keeps
the latest tags per user, scores and compares users, and covers the data
work around it: message and JSON-line ingest, order and log enrichment,
sampling and delivery to files, databases, Kafka and key-value stores.
"""

__version__ = "0.1.0"
