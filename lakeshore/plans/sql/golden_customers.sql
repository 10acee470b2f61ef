-- One record per person: each field from the member updated last that has it, and the totals of the members' current orders.
WITH RECURSIVE lc AS (
  SELECT customer_id, customer_name, email, region, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, customer_name DESC NULLS LAST,
      email DESC NULLS LAST, region DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
    FROM raw_customers WHERE customer_id IS NOT NULL) WHERE rn = 1),
n AS (
  SELECT customer_id, updated_at, trim(regexp_replace(nfc_normalize(customer_name), '\s+', ' ', 'g')) AS full_name,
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
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
persons AS (SELECT n.*, coalesce(p.person_id, n.customer_id) AS person_id FROM n LEFT JOIN (SELECT src, min(dst) AS person_id FROM reach GROUP BY src) p ON p.src = n.customer_id),
totals AS (SELECT customer_id, count(*) AS orders, sum(amount) AS amount FROM (
  SELECT * FROM raw_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, status DESC NULLS LAST, amount DESC NULLS LAST,
    customer_id DESC NULLS LAST, order_date DESC NULLS LAST, currency DESC NULLS LAST) = 1) GROUP BY customer_id)
SELECT person_id, count(*) AS customer_ids,
  (list(full_name ORDER BY updated_at DESC NULLS LAST, customer_id) FILTER (full_name <> ''))[1] AS customer_name,
  (list(e ORDER BY updated_at DESC NULLS LAST, customer_id) FILTER (e <> ''))[1] AS email,
  (list(r ORDER BY updated_at DESC NULLS LAST, customer_id) FILTER (r <> ''))[1] AS region,
  coalesce(sum(orders), 0)::BIGINT AS order_count, sum(amount) AS total_amount
FROM persons LEFT JOIN totals USING (customer_id) GROUP BY person_id
