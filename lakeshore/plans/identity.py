"""Customer ids that are probably one person: shared email, or same name and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import normalize
from lakeshore.operators.components import components
from lakeshore.operators.latest import latest_customers, latest_orders
from lakeshore.sources import raw, storage


def identity_memberships(customers: DataFrame) -> DataFrame:
    """(customer_id, group): one group per normalized email, one per normalized (name, region)."""
    c = customers.select(
        "customer_id",
        normalize.email("email").alias("e"),
        normalize.person_name("customer_name").alias("n"),
        normalize.region("region").alias("r"),
    )
    by_email = c.where(F.col("e").isNotNull()).select(
        "customer_id", F.struct(F.lit("email").alias("kind"), F.col("e").alias("a"), F.lit(None).cast("string").alias("b")).alias("group")
    )
    by_name = c.where(F.col("n").isNotNull() & F.col("r").isNotNull()).select(
        "customer_id", F.struct(F.lit("name").alias("kind"), F.col("n").alias("a"), F.col("r").alias("b")).alias("group")
    )
    return by_email.unionByName(by_name)


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every current customer in a cluster of two or more, with the cluster's least id and size."""
    storage.checkpoint_dir(spark)
    current = latest_customers(raw.raw_customers(spark, folder))
    comp = components(identity_memberships(current), node="customer_id", group="group")
    return comp.where(F.col("size") >= 2).select(
        "customer_id", F.col("component").alias("cluster_id"), F.col("size").alias("cluster_size")
    )


def best_value(value: Column, updated_at: str = "updated_at", id_column: str = "customer_id") -> Column:
    """Aggregate: the value that is neither NULL nor empty of the row updated last (NULL lowest, ties to the smallest id)."""
    newest_first = F.struct(F.coalesce(-F.unix_micros(updated_at), F.lit(2**63 - 1)), F.col(id_column))
    return F.min_by(value, F.when(value != "", newest_first))


def golden_customers(spark: SparkSession, folder: str) -> DataFrame:
    """One master record per person: each field from the member that last had it, with the totals of all members' current orders.

    Orders are totalled per customer id before they meet the persons, so a busy customer travels as one row.
    """
    storage.checkpoint_dir(spark)
    current = latest_customers(raw.raw_customers(spark, folder))
    person = components(identity_memberships(current), node="customer_id", group="group").select("customer_id", "component")
    orders = latest_orders(raw.raw_orders(spark, folder)).groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("amount").alias("amount"))
    members = current.select(
        "customer_id",
        "updated_at",
        normalize.spaced_name("customer_name").alias("name"),
        normalize.email("email").alias("address"),
        normalize.region("region").alias("area"),
    )
    members = members.join(person, "customer_id", "left").join(orders, "customer_id", "left")
    return members.groupBy(F.coalesce("component", "customer_id").alias("person_id")).agg(
        F.count(F.lit(1)).alias("customer_ids"),
        best_value(F.col("name")).alias("customer_name"),
        best_value(F.col("address")).alias("email"),
        best_value(F.col("area")).alias("region"),
        F.coalesce(F.sum("orders"), F.lit(0)).cast("long").alias("order_count"),
        F.sum("amount").alias("total_amount"),
    )
