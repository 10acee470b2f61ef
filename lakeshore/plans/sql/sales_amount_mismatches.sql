-- Sales rows whose total is more than half a cent from quantity * unit_price.
SELECT sale_id, quantity, unit_price, total_amount,
       round(CAST(quantity * unit_price AS DECIMAL(38, 10)), 2)::DOUBLE AS expected_amount,
       total_amount - round(CAST(quantity * unit_price AS DECIMAL(38, 10)), 2)::DOUBLE AS difference
FROM raw_sales
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_amount IS NOT NULL
  AND abs(total_amount - quantity * unit_price) > 0.005
