"""quarry: batch and streaming ETL and analytics on Spark DataFrames.

The library turns four kinds of raw input into tables and reports:

* air-quality station readings loaded in batches (``operators.air``),
* wide per-site sensor CSV exports (``operators.sensors``),
* web access-log lines (``operators.logs``),
* a flat, denormalised book-sales table (``operators.sales``).

Transforms are lazy ``DataFrame -> DataFrame`` functions built from Spark's own
expressions.  ``quarry.reports`` binds each transform to the Parquet tables of a
folder, ``quarry.plans`` holds the multi-step jobs that read and write storage,
and ``quarry.streaming`` the Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "reports"]
