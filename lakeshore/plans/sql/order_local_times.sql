-- Each order's update instant as wall-clock time and date in Asia/Ho_Chi_Minh.
SELECT order_id, updated_at, timezone('Asia/Ho_Chi_Minh', updated_at) AS local_time,
       CAST(timezone('Asia/Ho_Chi_Minh', updated_at) AS DATE) AS local_date
FROM raw_orders
