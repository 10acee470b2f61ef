-- Compaction keeps exactly the rows of raw_sales.
SELECT * FROM raw_sales
