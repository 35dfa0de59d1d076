"""triplake: a taxi-trip lakehouse on Spark.

Bronze trip files are published as JSON ride events, ingested by a
Structured Streaming job into a silver Parquet layer partitioned by
ingestion day, and summarised into gold weekly revenue reports. Quality
rules, a star schema and near-real-time aggregates sit on the same
DataFrame transforms, so batch and streaming share one code path.

Subpackages:

- ``functions``: column expressions (strict number parsing, ride dates,
  pickup timestamps, week labels, the city box).
- ``operators``: DataFrame -> DataFrame transforms (event codecs, trip
  filters, revenue, quality, star schema).
- ``sources``: readers and writers for the bronze folder, the event
  transport (Kafka or a topic folder) and the silver and gold layers.
- ``streaming``: the streaming ingest and live aggregate queries.
- ``plans``: end-to-end jobs and the named reports over a lake root.
"""

from triplake.schema import TRIP_FIELDS, TRIP_SCHEMA

__all__ = ["TRIP_FIELDS", "TRIP_SCHEMA"]
