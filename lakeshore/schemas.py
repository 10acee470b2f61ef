"""Declared schemas of the raw tables, as the load jobs receive them."""

from pyspark.sql import types as T

RAW_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

RAW_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

RAW_SALES = T.StructType(
    [
        T.StructField("sale_id", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("sale_date", T.DateType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("region", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

ORDER_UPDATES = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        *RAW_ORDERS.fields,
    ]
)

EVENT_LOG = T.StructType(
    [
        T.StructField("app_id", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

DATA_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("partition_date", T.DateType()),
        T.StructField("file_size_bytes", T.LongType()),
        T.StructField("record_count", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("snapshot_id", T.LongType()),
    ]
)

# Declared schemas of the raw tables by table name.
DECLARED = {
    "raw_orders": RAW_ORDERS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_sales": RAW_SALES,
    "order_updates": ORDER_UPDATES,
    "event_log": EVENT_LOG,
    "data_files": DATA_FILES,
}

ORDER_COLUMNS = RAW_ORDERS.fieldNames()
CUSTOMER_COLUMNS = RAW_CUSTOMERS.fieldNames()
SALES_COLUMNS = RAW_SALES.fieldNames()


def with_columns(schema: T.StructType, **types: T.DataType) -> T.StructType:
    """A schema with more columns at its end."""
    return T.StructType([*schema.fields, *(T.StructField(name, kind) for name, kind in types.items())])
