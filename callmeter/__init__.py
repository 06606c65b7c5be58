"""callmeter: telecom usage mediation, rating and billing on Apache Spark.

The package turns raw call detail records (voice calls, SMS and data sessions)
into validated usage records, per-subscriber usage totals, priced bills,
invoices and billing reports.  Every job is a chain of DataFrame operations, so
the same code runs on a laptop and on a large cluster.

Layout:

* ``sources``   - table readers with explicit schemas, table and object sinks.
* ``functions`` - column expressions shared by the operators (event time,
  subscriber keys, money formatting, HTML escaping).
* ``operators`` - DataFrame -> DataFrame building blocks: mediation, usage
  totals, tariff catalog, rating, reports, ranking, invoices.
* ``plans``     - the runnable jobs, each taking ``(spark, tables_dir)``.
* ``streaming`` - the continuous mediation job on Structured Streaming.
"""

__version__ = "0.1.0"
