"""Customer identity: ids that share an email address, or look like one person by name and signup day."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from orderlens.functions import parse_iso_date
from orderlens.functions.text import strip_white_space
from orderlens.operators.dedupe import latest_per_key
from orderlens.operators.graph import connected_components
from orderlens.operators.similar import similar_texts
from orderlens.plans.audits import CUSTOMER_VERSION_ORDER, with_arrival
from orderlens.sources.tables import materialize


def normalized_email(col):
    """Email with surrounding white space removed and lower-cased; empty becomes NULL."""
    e = F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))
    return F.when(e != "", e)


def email_links(raw_customers: DataFrame) -> DataFrame:
    """``id`` and ``key`` of every customer line with an id and an email address."""
    return raw_customers.select(F.col("customer_id").alias("id"), normalized_email(F.col("email")).alias("key")).dropna()


def customer_identity_links(raw_customers: DataFrame) -> DataFrame:
    """Per customer id: ``entity_id`` (least id of its email-linked group) and ``entity_size``."""
    ids = raw_customers.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("id"))
    comp = connected_components(ids, email_links(raw_customers))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("entity_size"))
    return comp.join(sizes, "component").select(
        F.col("id").alias("customer_id"), F.col("component").alias("entity_id"), "entity_size")


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.str.normalize("NFC")


def comparable_name(first: Column, last: Column) -> Column:
    """Both names in lower case with single spaces, accents composed; NULL if either is missing or blank."""
    spaced = F.lower(strip_white_space(F.regexp_replace(F.concat(first, F.lit(" "), last), r"(?U)\s+", " ")))
    named = F.when(first.rlike(r"(?U)\S") & last.rlike(r"(?U)\S"), spaced)
    # Text in ASCII has one form only and need not leave the JVM.
    return F.coalesce(_composed(F.when(named.rlike(r"[^\x00-\x7F]"), named)), named)


def duplicate_customers(raw_customers: DataFrame, ledger: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of ids that signed up on one day under names at most ``max_edits`` apart.

    Each id counts with its latest line.  Ids without both names or a real
    signup date are in no pair.  Equal names are compared once, however many
    ids carry them.  ``shares_email`` tells whether any lines of the two ids
    have the same address.
    """
    lines = raw_customers.where(F.col("customer_id").isNotNull())
    latest = latest_per_key(with_arrival(lines, ledger), "customer_id", order=CUSTOMER_VERSION_ORDER,
                            payload=("first_name", "last_name", "signup_date"))
    people = materialize(latest.select(
        "customer_id", parse_iso_date(F.col("signup_date")).alias("day"),
        comparable_name(F.col("first_name"), F.col("last_name")).alias("name")).dropna())
    a = people.select("day", F.col("name").alias("text_a"), F.col("customer_id").alias("id_a"))
    b = people.select("day", F.col("name").alias("text_b"), F.col("customer_id").alias("id_b"))
    alike = similar_texts(people.select("day", "name").distinct(), "day", "name", max_edits)
    misspelled = alike.join(a, ["day", "text_a"]).join(b, ["day", "text_b"]).select("id_a", "id_b", "edits")
    same = a.join(b.withColumnRenamed("text_b", "text_a"), ["day", "text_a"]).where(F.col("id_a") < F.col("id_b"))
    pairs = materialize(misspelled.union(same.select("id_a", "id_b", F.lit(0))).select(
        F.least("id_a", "id_b").alias("customer_id_a"), F.greatest("id_a", "id_b").alias("customer_id_b"), "edits"))
    emails = email_links(raw_customers).toDF("customer_id", "address").distinct()
    sharing = pairs.drop("edits").join(emails.withColumnRenamed("customer_id", "customer_id_a"), "customer_id_a") \
        .join(emails.withColumnRenamed("customer_id", "customer_id_b"), ["customer_id_b", "address"]) \
        .select("customer_id_a", "customer_id_b", F.lit(True).alias("shares_email")).distinct()
    return pairs.join(sharing, ["customer_id_a", "customer_id_b"], "left").fillna(False, "shares_email")
