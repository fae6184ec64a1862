"""kirana: retail ETL and analytics on Spark.

The library cleans raw customer, product and sales feeds, assigns surrogate
keys, loads normalized order tables, reports data quality, answers sales
questions, and queries and updates a nested product catalog with embedded
reviews. Every job is a DataFrame graph that Catalyst plans and Spark runs in
parallel; nothing is collected to the driver except bounded metadata.

Layout:

* ``functions``  column expressions (missing tokens, phones, dates, ...)
* ``operators``  reusable DataFrame operators (dedupe, keys, ranks, nesting)
* ``sources``    readers and writers for feeds, tables and catalog snapshots
* ``plans``      the batch jobs and reports built from the operators
* ``streaming``  Structured Streaming versions of the incremental jobs
* ``jobs``       one function per job taking ``(spark, source_dir)``
"""

__version__ = "0.1.0"
