"""Unit economics of an online retail brand, computed as Spark DataFrame jobs.

The package turns raw order, refund, fee, cost, advertising and subscription
tables into order-line, daily and product profit and loss, customer lifetime
value against acquisition cost, cohort retention, advertising efficiency,
subscription churn, report marts and data-quality checks.

Layout:

- ``sources``    typed reads and writes of the raw tables and the JSON snapshot
- ``functions``  column helpers shared by every metric (ratios, money sums,
                 de-duplication, period starts, event lookup)
- ``operators``  the metric layer: order-line economics, daily and product
                 P&L, customer value, acquisition, cohorts, subscriptions,
                 table derivations and data checks
- ``plans``      report marts, dashboard and analyst figures, documented
                 metrics, the validation run and the published SQL layer
- ``streaming``  incremental upserts and streaming aggregates
- ``jobs``       one function per job, taking ``(spark, tables_dir)``
"""

__version__ = "0.1.0"
