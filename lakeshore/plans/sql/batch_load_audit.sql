-- Per update batch of the incremental load: received, quarantined, repeated, new, changed and late keys.
WITH lo AS (
  SELECT order_id, customer_id, order_date, status, amount, currency, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST,
      amount DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST) AS rn
    FROM raw_orders WHERE order_id IS NOT NULL) WHERE rn = 1),
bl AS (
  SELECT batch_id, order_id, updated_at, row_number() OVER (PARTITION BY batch_id, order_id ORDER BY updated_at DESC NULLS LAST,
         status DESC NULLS LAST, amount DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
         currency DESC NULLS LAST) AS r, count(*) OVER (PARTITION BY batch_id, order_id) AS n
  FROM order_updates WHERE order_id IS NOT NULL),
bk AS (SELECT batch_id, order_id, n, updated_at AS upd FROM bl WHERE r = 1),
seq AS (
  SELECT bk.*, lag(upd) OVER (PARTITION BY order_id ORDER BY batch_id) AS prev_upd,
         row_number() OVER (PARTITION BY order_id ORDER BY batch_id) AS k
  FROM bk),
flags AS (
  SELECT s.batch_id, s.n, s.upd,
         (s.k > 1 OR lo.order_id IS NOT NULL) AS present,
         CASE WHEN s.k > 1 THEN s.prev_upd ELSE lo.updated_at END AS prev
  FROM seq s LEFT JOIN lo ON s.order_id = lo.order_id),
ks AS (
  SELECT batch_id, count(*)::BIGINT AS keys, count(*) FILTER (WHERE n > 1)::BIGINT AS repeated_keys,
         count(*) FILTER (WHERE NOT present)::BIGINT AS new_keys, count(*) FILTER (WHERE present)::BIGINT AS updated_keys,
         count(*) FILTER (WHERE present AND prev IS NOT NULL AND (upd IS NULL OR upd < prev))::BIGINT AS late_keys
  FROM flags GROUP BY batch_id),
rs AS (
  SELECT batch_id, max(loaded_at) AS loaded_at, count(*)::BIGINT AS rows, count(*) FILTER (WHERE order_id IS NULL)::BIGINT AS null_keys
  FROM order_updates GROUP BY batch_id)
SELECT rs.batch_id, rs.loaded_at, rs.rows, rs.null_keys, coalesce(ks.keys, 0)::BIGINT AS keys,
       coalesce(ks.repeated_keys, 0)::BIGINT AS repeated_keys, coalesce(ks.new_keys, 0)::BIGINT AS new_keys,
       coalesce(ks.updated_keys, 0)::BIGINT AS updated_keys, coalesce(ks.late_keys, 0)::BIGINT AS late_keys
FROM rs LEFT JOIN ks ON rs.batch_id = ks.batch_id
