"""One record per real person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import exact_sum, to_double
from orderlens.operators.graph import connected_components
from orderlens.plans.audits import latest_customers, latest_orders, with_arrival
from orderlens.plans.identity import duplicate_customers, email_links
from orderlens.plans.staging import valid_amount
from orderlens.sources.tables import CatalogTableStore, TableStore


def master_ids(raw_customers: DataFrame, ledger: DataFrame) -> DataFrame:
    """``customer_id`` and ``master_id``, the least of all ids that belong to the same person.

    Ids belong together when they share an email address or look alike by name
    and signup day, also over several steps.
    """
    ids = raw_customers.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("id"))
    alike = duplicate_customers(raw_customers, ledger).select("customer_id_a", "customer_id_b")
    return connected_components(ids, email_links(raw_customers), alike).toDF("customer_id", "master_id")


def customer_master(members: DataFrame, raw_orders: DataFrame, raw_customers: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per person all ids, the newest known details, and completed orders with a valid amount.

    ``members`` comes from ``master_ids``.  Each detail is the newest one that is neither NULL nor empty.
    """
    def newest(column: str) -> Column:
        version = F.struct("arrived_at", "file_id", "customer_id", column)
        return F.max(F.when(F.col(column) != "", version))[column].alias(column)

    details = with_arrival(latest_customers(raw_customers, ledger), ledger)
    people = members.join(details, "customer_id", "left").groupBy("master_id").agg(
        F.sort_array(F.collect_set("customer_id")).alias("customer_ids"), newest("full_name"), newest("email"), newest("tier"))
    completed = latest_orders(raw_orders, ledger).where((F.col("status") == "completed") & valid_amount(F.col("order_amount")))
    # Summed per id first, so an id with very many orders is one row in the join.
    totals = completed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), exact_sum(F.col("order_amount")).alias("revenue"),
        F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    bought = members.join(totals, "customer_id").groupBy("master_id").agg(
        F.sum("orders").alias("completed_orders"), to_double(F.sum("revenue")).alias("total_revenue"),
        F.min("first").alias("first_order_date"), F.max("last").alias("last_order_date"))
    return people.join(bought, "master_id", "left").fillna({"completed_orders": 0, "total_revenue": 0.0})


def write_customer_master(raw_orders: DataFrame, raw_customers: DataFrame, ledger: DataFrame,
                          store: TableStore | CatalogTableStore) -> DataFrame:
    """Replace ``customer_master_ids``, each id's master id, and ``customer_master``; return the latter."""
    members = store.overwrite(master_ids(raw_customers, ledger), "customer_master_ids").table
    return store.overwrite(customer_master(members, raw_orders, raw_customers, ledger), "customer_master").table
