"""landwise: batch and streaming ETL for landed delimited files on Spark.

The library loads text files that land in a folder into typed tables, cleans
and routes records, validates each ingest with an audit trail and a byte-exact
archive, computes grouped totals and reports, and exports full or incremental
CSV extracts.  Every job is a composition of DataFrame operations so that the
same code runs on a laptop and on a large cluster.

Layout:

* ``landwise.sources``   - table, line-table and raw text-file readers
* ``landwise.functions`` - column expressions (field splitting, strict integer
  parsing, date parsing, text folding)
* ``landwise.operators`` - DataFrame-to-DataFrame building blocks (cleaning,
  validation, routing, ranking, deduplication, quantiles, components)
* ``landwise.sinks``     - table, CSV and file-copy sinks
* ``landwise.plans``     - the named jobs and reports over the project tables
* ``landwise.streaming`` - Structured Streaming versions of the landing jobs
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
