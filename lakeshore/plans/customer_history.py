"""Type-2 history of the customer master: every version of a customer with its validity interval.

A version is one (customer_id, updated_at); rows repeated or tied on the stamp
keep the greatest by customer_name, email, region, created_at (NULL lowest), the
same rule that picks the current row. Versions of a customer are numbered by
updated_at (a NULL stamp sorts first); a version is valid from its stamp until
the next version's stamp, and the last one is current. The current versions
are exactly the latest customer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.operators.asof import join_as_of
from lakeshore.operators.latest import latest_by, latest_orders
from lakeshore.sources import raw


def customer_versions(raw_customers: DataFrame) -> DataFrame:
    keyed = raw_customers.where(F.col("customer_id").isNotNull())
    versions = latest_by(keyed, ["customer_id", "updated_at"], ["customer_name", "email", "region", "created_at"], drop_null_keys=False)
    w = Window.partitionBy("customer_id").orderBy(F.col("updated_at").asc_nulls_first())
    return versions.select(
        "customer_id",
        F.row_number().over(w).cast("int").alias("version"),
        "customer_name", "email", "region", "created_at",
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(w).alias("valid_to"),
        F.lead(F.lit(1)).over(w).isNull().alias("is_current"),
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every customer with valid_from, valid_to and is_current."""
    return customer_versions(raw.raw_customers(spark, folder))


def orders_with_customer_at_the_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each current order with its customer as the master stood when the order last changed.

    Reports built on it stay the same when a customer is renamed or moves later.
    """
    versions = customer_versions(raw.raw_customers(spark, folder)).select(
        "customer_id", "customer_name", F.col("email").alias("customer_email"), F.col("region").alias("customer_region"), F.col("valid_from").alias("customer_since")
    )
    columns = ["customer_name", "customer_email", "customer_region", "customer_since"]
    return join_as_of(latest_orders(raw.raw_orders(spark, folder)), versions, "customer_id", "updated_at", "customer_since", columns)
