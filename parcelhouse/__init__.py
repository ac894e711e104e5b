"""parcelhouse: a Spark-native logistics warehouse for marketplace orders.

Raw order, line, customer, seller, product, payment and review tables are
loaded unchanged into bronze, cleaned into silver, and shaped into a star schema
(gold) around an order-level fact with stage durations and an on-time flag.
Reports over the fact cover SLA breaches, seller rankings and scorecards, delay
segments, freight costs, the effect of late delivery on reviews, customer
retention, revenue trends and monthly KPIs.

Layout:

* ``sources``   declared raw schemas, Parquet and CSV readers and writers
* ``functions`` shared column expressions (exact decimal ratios, elapsed times)
* ``operators`` DataFrame-to-DataFrame steps: bronze, silver, gold, reports, audits
* ``plans``     stored layers, the warehouse build, and runnable jobs
* ``streaming`` Structured Streaming ingestion and running counts
"""

__version__ = "0.1.0"
