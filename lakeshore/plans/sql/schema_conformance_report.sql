-- Each raw table's columns against its declared schema: ok, missing, extra or mismatch.
WITH declared(table_name, column_name, declared_type) AS (VALUES
  ('raw_orders', 'order_id', 'string'), ('raw_orders', 'customer_id', 'string'), ('raw_orders', 'order_date', 'date'),
  ('raw_orders', 'status', 'string'), ('raw_orders', 'amount', 'double'), ('raw_orders', 'currency', 'string'),
  ('raw_orders', 'updated_at', 'timestamp'),
  ('raw_customers', 'customer_id', 'string'), ('raw_customers', 'customer_name', 'string'), ('raw_customers', 'email', 'string'),
  ('raw_customers', 'region', 'string'), ('raw_customers', 'created_at', 'timestamp'), ('raw_customers', 'updated_at', 'timestamp'),
  ('raw_sales', 'sale_id', 'string'), ('raw_sales', 'product_id', 'string'), ('raw_sales', 'customer_id', 'string'),
  ('raw_sales', 'sale_date', 'date'), ('raw_sales', 'quantity', 'int'), ('raw_sales', 'unit_price', 'double'),
  ('raw_sales', 'total_amount', 'double'), ('raw_sales', 'region', 'string'), ('raw_sales', 'updated_at', 'timestamp'),
  ('order_updates', 'batch_id', 'bigint'), ('order_updates', 'loaded_at', 'timestamp'), ('order_updates', 'order_id', 'string'),
  ('order_updates', 'customer_id', 'string'), ('order_updates', 'order_date', 'date'), ('order_updates', 'status', 'string'),
  ('order_updates', 'amount', 'double'), ('order_updates', 'currency', 'string'), ('order_updates', 'updated_at', 'timestamp')),
found AS (
  SELECT table_name, column_name,
         CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date' WHEN 'DOUBLE' THEN 'double'
                        WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'BOOLEAN' THEN 'boolean'
                        WHEN 'FLOAT' THEN 'float' ELSE lower(data_type) END AS found_type
  FROM information_schema.columns
  WHERE table_name IN ('raw_orders', 'raw_customers', 'raw_sales', 'order_updates'))
SELECT coalesce(d.table_name, f.table_name) AS table_name, coalesce(d.column_name, f.column_name) AS column_name,
       d.declared_type, f.found_type,
       CASE WHEN f.found_type IS NULL THEN 'missing' WHEN d.declared_type IS NULL THEN 'extra'
            WHEN d.declared_type = f.found_type THEN 'ok' ELSE 'mismatch' END AS status
FROM declared d FULL OUTER JOIN found f ON d.table_name = f.table_name AND lower(d.column_name) = lower(f.column_name)
