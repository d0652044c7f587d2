"""metricloom: product-analytics jobs on Spark.

The package turns raw product tables (marketplace orders, app event logs,
listening sessions, experiment assignments, property listings and start-up
funding exports) into cleaned tables, business metrics, reporting marts and
experiment readouts. Every job is a lazy DataFrame plan built from Spark's
own operators, so the optimizer prunes columns, pushes filters into the
Parquet scans and chooses join strategies at run time.

Layout:

* ``sources``   - reading the input tables, CSV/ZIP scans and table sinks.
* ``functions`` - column expressions (text normalisation, dates, p-values).
* ``operators`` - reusable DataFrame -> DataFrame building blocks
  (latest-version merge, quantiles, sessionisation, hypothesis tests,
  correlation, profiling, cleaning).
* ``plans``     - the named analytical jobs, each taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the event counters.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
