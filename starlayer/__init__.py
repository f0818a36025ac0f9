"""starlayer: a Spark-native warehouse pipeline for a relational sales schema.

The package turns operational tables into a queryable star schema in three
layers: bronze (raw copies), silver (standardized dates and column names) and
gold (keyed dimensions, a calendar and fact tables), and publishes the gold
tables as SQL views. Around that pipeline it offers the reports, data-quality
checks, incremental loads and streaming jobs a data team runs on the same
tables.

Subpackages:

* ``functions``  column expressions (link keys, day text, labels, normalizers)
* ``operators``  DataFrame -> DataFrame building blocks (standardize, keys,
  dimensions, lookups, latest-row selection, graph and hierarchy walks)
* ``sources``    reading and writing tables, layers, catalogs and views
* ``plans``      the jobs and queries built from the above
* ``streaming``  Structured Streaming ingestion and aggregation jobs
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
