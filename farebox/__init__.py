"""farebox: taxi-trip ELT and analytics on Spark.

The library ingests monthly trip files (Parquet or CSV text), loads them
idempotently, stages and deduplicates them into a star schema (trip fact,
zone and vendor dimensions, monthly rollup), refreshes the fact
incrementally, answers revenue and usage questions, and checks the
results with data-quality tests and a schema contract.

Sub-packages:

* ``farebox.functions``  column expressions (hashes, durations, casts, names)
* ``farebox.sources``    readers and writers (Parquet, CSV lines, tables)
* ``farebox.operators``  generic DataFrame operators (joins, merges, checks)
* ``farebox.plans``      the models, reports and jobs built from them
* ``farebox.streaming``  continuous file ingestion with Structured Streaming
"""

__version__ = "0.1.0"
