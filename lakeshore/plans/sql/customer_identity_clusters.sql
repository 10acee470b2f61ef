-- Customers linked by shared normalized email, or same normalized name and region, transitively.
WITH RECURSIVE lc AS (
  SELECT customer_id, customer_name, email, region FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, customer_name DESC NULLS LAST,
      email DESC NULLS LAST, region DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM raw_customers WHERE customer_id IS NOT NULL) WHERE rn = 1),
n AS (
  SELECT customer_id,
         CASE WHEN length(lower(trim(email))) - length(replace(lower(trim(email)), '@', '')) = 1 THEN lower(trim(email)) END AS e,
         lower(trim(regexp_replace(nfc_normalize(customer_name), '\s+', ' ', 'g'))) AS nm,
         upper(trim(region)) AS r
  FROM lc),
m AS (
  SELECT customer_id, 'email:' || e AS g FROM n WHERE e IS NOT NULL
  UNION ALL
  SELECT customer_id, 'name:' || nm || chr(1) || r FROM n WHERE nm IS NOT NULL AND r IS NOT NULL),
edges AS (SELECT a.customer_id AS src, b.customer_id AS dst FROM m a JOIN m b ON a.g = b.g),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src)
SELECT src AS customer_id, min(dst) AS cluster_id, count(DISTINCT dst)::BIGINT AS cluster_size
FROM reach GROUP BY src HAVING count(DISTINCT dst) >= 2
