"""tillroll: retail sales analytics on Spark.

Three raw feeds of a store chain (sales lines, the product master and the
store master) are validated, typed, deduplicated, joined into an enriched
sales table and reported on.  Every step is a plain function from DataFrames
to a DataFrame, so Catalyst plans the whole chain at once; only the readers and
writers in ``tillroll.sources`` touch storage.

Sub-packages:

``functions``  column expressions (date rules, typing, text cleaning, bands)
``sources``    readers and writers for the raw tables, CSV and Parquet
``operators``  DataFrame operators (validation, dimensions, joins, reports,
               sketches, learning)
``plans``      whole jobs: ingest, exports, the end-to-end ETL, incremental
               merges, and one function per report taking a tables folder
``streaming``  Structured Streaming versions of the sales ingest
``cli``        command line: ``python -m tillroll``
"""

__version__ = "0.1.0"
