"""shelfwise: lending-library analytics and relational integrity on Spark.

The library works on the twelve tables of a lending library (catalogue, members,
copies, loans, holds, fines, payments, staff and a transaction log) stored as
Parquet.  Every operator is a function from DataFrames to DataFrames built from
the DataFrame API, so Catalyst plans, prunes and pushes down the work.

Packages:

* ``shelfwise.model``      -- declared schema: columns, keys, rules, references.
* ``shelfwise.sources``    -- typed readers and catalog/folder writers.
* ``shelfwise.functions``  -- column expressions shared by the operators.
* ``shelfwise.operators``  -- reports, integrity checks, bulk writes, lookups,
  hierarchy, similarity, approximate and lending analytics.
* ``shelfwise.plans``      -- runnable jobs taking ``(spark, tables_dir)``.
* ``shelfwise.streaming``  -- Structured Streaming ingestion and running totals.
"""

__version__ = "0.1.0"
