-- Raw sales with updated_at rounded to the nearest millisecond, half up.
SELECT sale_id, product_id, customer_id, sale_date, quantity, unit_price, total_amount, region,
       updated_at + to_microseconds(((epoch_us(updated_at) + 500) // 1000) * 1000 - epoch_us(updated_at)) AS updated_at
FROM raw_sales
