"""cpgspark: Spark jobs for consumer-goods business data.

The library turns raw business extracts (store sales lines, distributor
sell-out files, retail-audit panels, cost and expense ledgers, loyalty
members, app events and questionnaires) into clean tables and reports.
Every job is a plain function over Spark DataFrames, so Catalyst plans
the joins, aggregations and windows and the work scales with the cluster.

Sub-packages:

* ``functions`` - reusable Column expressions (text folding, parsing, periods).
* ``operators`` - generic DataFrame-to-DataFrame building blocks
  (latest-version dedup, lookups with match status, as-of joins,
  allocation, equal-value scoring, connected components, profiling).
* ``sources`` - declared schemas, table readers and period-partitioned writers.
* ``plans`` - the business jobs and reports, one module per subject area.
* ``streaming`` - Structured Streaming forms of the load jobs.
"""

__version__ = "0.1.0"
