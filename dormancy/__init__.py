"""dormancy: churn analytics for mobile-app event logs on Apache Spark.

The library turns raw, nested app event logs into a day-partitioned activity
table, derives per-user recency, frequency, gap and tenure features over an
observation window before a watch day, labels churn from the days that follow,
enriches features with app and device data, and trains and evaluates a random
forest churn model.  Every step is a DataFrame transformation or a Spark ML
pipeline, so the work is planned by Catalyst and runs on the cluster.

Layout:

* ``dormancy.functions`` - column expressions (dates, parsing, hashing).
* ``dormancy.sources``   - readers and writers (raw log, daily table, reports).
* ``dormancy.operators`` - DataFrame -> DataFrame building blocks.
* ``dormancy.plans``     - composed jobs over a folder of tables.
* ``dormancy.streaming`` - incremental daily extraction with Structured Streaming.
"""

__version__ = "0.1.0"
