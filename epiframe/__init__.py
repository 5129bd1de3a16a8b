"""Epidemic panel analytics on Spark.

Case, death and vaccination reports arrive as panels keyed by location and
day.  This package loads them (typed tables and raw text feeds), computes
fatality, infection and vaccination metrics, audits data quality, merges
late report revisions and publishes dashboard extracts, all as Spark
DataFrame jobs that partition and shuffle the work across a cluster.

Layout:

* ``sources``   -- schemas, readers and feed ingestion with quarantine
* ``functions`` -- column expressions: continent scopes, guarded percentages,
                   tolerant count and date parsing
* ``operators`` -- reusable multi-step operators (skew-safe running totals,
                   latest-report selection, key-replacing merges, staging
                   tables, monotone fits)
* ``plans``     -- the analyses, each a function from DataFrames to a DataFrame
* ``streaming`` -- Structured Streaming jobs that keep results current
* ``jobs``      -- one entry point per analysis taking (spark, tables_dir)
"""

__all__ = ["jobs", "session"]
