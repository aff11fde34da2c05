"""pickstar: warehouse order-picking analytics on Spark.

The package cleans raw picking logs, models them as a star schema of dates,
pickers, locations and tasks, audits that schema, and reports pick duration by
day, picker, location and volume. Every step is a DataFrame transformation, so
Catalyst plans it and Spark runs it on the cluster.

Layout:

* ``functions``  column expressions (parsing, calendar fields, exact means)
* ``sources``    readers and writers (Parquet, CSV export, JDBC, catalog)
* ``operators``  DataFrame-to-DataFrame building blocks
* ``plans``      runnable jobs over a folder of tables, one per report or step
* ``streaming``  the same cleaning and reports over a log read as a stream
"""

__version__ = "0.1.0"
