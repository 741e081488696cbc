"""cartpulse: product analytics for a quick-commerce app, written as Spark jobs.

Every job takes a SparkSession and the folder that holds the raw tables
(one parquet dataset per table) and returns a lazy DataFrame. The heavy
lifting is declared with the DataFrame API so that Catalyst prunes columns,
pushes filters into the parquet scan and picks join strategies; adaptive
query execution handles skewed keys at run time.

Sub-packages:

* ``sources``   declared schemas, readers, CSV snapshots, sinks
* ``functions`` column expressions shared by the jobs (weeks, bands, ...)
* ``operators`` reusable DataFrame building blocks (first events, rolling
  distinct users, top-k, statistical tests, checks)
* ``plans``     the analytical jobs, one function per report
* ``streaming`` Structured Streaming jobs over the event and status logs
"""

__version__ = "0.1.0"
