-- Sales rows with a NULL sale_id, product_id or customer_id, naming those columns.
SELECT *, concat_ws(',', CASE WHEN sale_id IS NULL THEN 'sale_id' END, CASE WHEN product_id IS NULL THEN 'product_id' END,
                    CASE WHEN customer_id IS NULL THEN 'customer_id' END) AS null_columns
FROM raw_sales WHERE sale_id IS NULL OR product_id IS NULL OR customer_id IS NULL
