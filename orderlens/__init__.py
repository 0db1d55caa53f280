"""Order analytics and data quality on Spark.

The library turns raw order and customer lines, as they land from an online
shop's feed, into typed staging tables, enriched orders and a per-customer
summary, and checks those tables with reusable quality rules.  Every step is a
DataFrame transformation, so the same code runs on a laptop and on a cluster.

Layout:

* ``functions``  column expressions (parsing, normalizing, exact money, time)
* ``sources``    reading raw inputs and reading or writing stored tables
* ``operators``  reusable DataFrame operators (dedupe, quality rules, ranks,
                 sampling, connected components)
* ``plans``      the order models and the reports built on them
* ``streaming``  incremental ingestion and streaming aggregates over landed files
"""

from orderlens.plans.staging import stage_customers, stage_orders
from orderlens.plans.enrichment import enrich_orders

__all__ = ["stage_orders", "stage_customers", "enrich_orders"]
