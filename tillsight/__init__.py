"""tillsight: retail checkout analytics and customer segmentation on Spark.

The package turns supermarket till lines into audited sales lines, revenue
reports, one spending profile per customer and k-means customer segments.
Every step is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst can prune columns, push filters into the Parquet scan
and aggregate partially before each shuffle.

Layout:

* ``sources``    readers for checkout lines, the product master, till CSV exports
* ``functions``  column expressions: calendar dates, ISO weeks, exact rounding
* ``operators``  cleaning, audits, revenue reports, customer profiles, segments
* ``plans``      runnable jobs over a folder of tables, storage of their outputs
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
