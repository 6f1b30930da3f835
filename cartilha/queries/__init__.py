"""Entry points for every job and report, each a function taking ``(spark, data_dir)``.

``data_dir`` is a read-only archive with one Parquet dataset per table, holding the Bronze history and the packed
files pending ingestion. A query that writes tables does so in a new lake under ``spark.checkpoint.dir`` and returns
the data read back from it.

The ``sql`` folder contains equivalent DuckDB queries, which the tests use as reference implementations.
"""

# The latest year with results at every grain.
REPORT_YEAR = 2024
