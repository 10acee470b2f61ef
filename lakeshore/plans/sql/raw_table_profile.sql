-- Rows, NULLs and distinct values of every raw column.
WITH p AS (
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "order_id" IS NULL)::BIGINT AS null_count, count(DISTINCT "order_id")::BIGINT AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'customer_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "customer_id" IS NULL)::BIGINT AS null_count, count(DISTINCT "customer_id")::BIGINT AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_date' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "order_date" IS NULL)::BIGINT AS null_count, count(DISTINCT "order_date")::BIGINT AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'status' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "status" IS NULL)::BIGINT AS null_count, count(DISTINCT "status")::BIGINT AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'amount' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "amount" IS NULL)::BIGINT AS null_count, count(DISTINCT "amount")::BIGINT AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'currency' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "currency" IS NULL)::BIGINT AS null_count, count(DISTINCT "currency")::BIGINT AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'updated_at' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "updated_at" IS NULL)::BIGINT AS null_count, count(DISTINCT "updated_at")::BIGINT AS distinct_count FROM raw_orders
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "customer_id" IS NULL)::BIGINT AS null_count, count(DISTINCT "customer_id")::BIGINT AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'customer_name' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "customer_name" IS NULL)::BIGINT AS null_count, count(DISTINCT "customer_name")::BIGINT AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'email' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "email" IS NULL)::BIGINT AS null_count, count(DISTINCT "email")::BIGINT AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'region' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "region" IS NULL)::BIGINT AS null_count, count(DISTINCT "region")::BIGINT AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'created_at' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "created_at" IS NULL)::BIGINT AS null_count, count(DISTINCT "created_at")::BIGINT AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_customers' AS table_name, 'updated_at' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "updated_at" IS NULL)::BIGINT AS null_count, count(DISTINCT "updated_at")::BIGINT AS distinct_count FROM raw_customers
UNION ALL
SELECT 'raw_sales' AS table_name, 'sale_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "sale_id" IS NULL)::BIGINT AS null_count, count(DISTINCT "sale_id")::BIGINT AS distinct_count FROM raw_sales
UNION ALL
SELECT 'raw_sales' AS table_name, 'product_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "product_id" IS NULL)::BIGINT AS null_count, count(DISTINCT "product_id")::BIGINT AS distinct_count FROM raw_sales
UNION ALL
SELECT 'raw_sales' AS table_name, 'customer_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "customer_id" IS NULL)::BIGINT AS null_count, count(DISTINCT "customer_id")::BIGINT AS distinct_count FROM raw_sales
UNION ALL
SELECT 'raw_sales' AS table_name, 'sale_date' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "sale_date" IS NULL)::BIGINT AS null_count, count(DISTINCT "sale_date")::BIGINT AS distinct_count FROM raw_sales
UNION ALL
SELECT 'raw_sales' AS table_name, 'quantity' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "quantity" IS NULL)::BIGINT AS null_count, count(DISTINCT "quantity")::BIGINT AS distinct_count FROM raw_sales
UNION ALL
SELECT 'raw_sales' AS table_name, 'unit_price' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "unit_price" IS NULL)::BIGINT AS null_count, count(DISTINCT "unit_price")::BIGINT AS distinct_count FROM raw_sales
UNION ALL
SELECT 'raw_sales' AS table_name, 'total_amount' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "total_amount" IS NULL)::BIGINT AS null_count, count(DISTINCT "total_amount")::BIGINT AS distinct_count FROM raw_sales
UNION ALL
SELECT 'raw_sales' AS table_name, 'region' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "region" IS NULL)::BIGINT AS null_count, count(DISTINCT "region")::BIGINT AS distinct_count FROM raw_sales
UNION ALL
SELECT 'raw_sales' AS table_name, 'updated_at' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "updated_at" IS NULL)::BIGINT AS null_count, count(DISTINCT "updated_at")::BIGINT AS distinct_count FROM raw_sales
UNION ALL
SELECT 'order_updates' AS table_name, 'batch_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "batch_id" IS NULL)::BIGINT AS null_count, count(DISTINCT "batch_id")::BIGINT AS distinct_count FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'loaded_at' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "loaded_at" IS NULL)::BIGINT AS null_count, count(DISTINCT "loaded_at")::BIGINT AS distinct_count FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'order_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "order_id" IS NULL)::BIGINT AS null_count, count(DISTINCT "order_id")::BIGINT AS distinct_count FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'customer_id' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "customer_id" IS NULL)::BIGINT AS null_count, count(DISTINCT "customer_id")::BIGINT AS distinct_count FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'order_date' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "order_date" IS NULL)::BIGINT AS null_count, count(DISTINCT "order_date")::BIGINT AS distinct_count FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'status' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "status" IS NULL)::BIGINT AS null_count, count(DISTINCT "status")::BIGINT AS distinct_count FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'amount' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "amount" IS NULL)::BIGINT AS null_count, count(DISTINCT "amount")::BIGINT AS distinct_count FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'currency' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "currency" IS NULL)::BIGINT AS null_count, count(DISTINCT "currency")::BIGINT AS distinct_count FROM order_updates
UNION ALL
SELECT 'order_updates' AS table_name, 'updated_at' AS column_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE "updated_at" IS NULL)::BIGINT AS null_count, count(DISTINCT "updated_at")::BIGINT AS distinct_count FROM order_updates
)
SELECT *, CASE WHEN rows > 0 THEN null_count / rows END AS null_share FROM p
