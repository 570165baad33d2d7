"""Plain SQL statements of the loyalty insights, for checking them; see :mod:`casebook.plans.loyalty_insights`."""

POINTS_BALANCE_AT = """
SELECT p.customer_id,
  CAST(coalesce(sum(price * CASE WHEN p.product_id = 1 THEN 20 ELSE 10 END) FILTER (order_date <= DATE '2021-01-31'), 0) AS BIGINT) AS points,
  CAST(coalesce(sum(price * CASE WHEN p.product_id = 1 OR order_date - join_date BETWEEN 0 AND 7 THEN 20 ELSE 10 END)
    FILTER (order_date <= DATE '2021-01-31'), 0) AS BIGINT) AS promo_points
FROM purchases p LEFT JOIN menu USING (product_id) LEFT JOIN members m ON m.customer_id = p.customer_id
GROUP BY p.customer_id
"""

MEMBER_RETENTION = """
WITH cohorts AS (
  SELECT CAST(date_trunc('month', join_date) AS DATE) AS cohort_month, count(*) AS members
  FROM members WHERE join_date IS NOT NULL GROUP BY 1
), calendar AS (
  SELECT cohort_month, members, CAST(unnest(generate_series(
    CAST(cohort_month AS TIMESTAMP), (SELECT date_trunc('month', max(order_date)) FROM purchases), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM cohorts
), active AS (
  SELECT CAST(date_trunc('month', join_date) AS DATE) AS cohort_month, CAST(date_trunc('month', order_date) AS DATE) AS month,
    count(DISTINCT customer_id) AS active
  FROM members JOIN purchases USING (customer_id) WHERE order_date >= join_date GROUP BY 1, 2
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, members,
  coalesce(active, 0) AS active, coalesce(active, 0) / members AS retention
FROM calendar LEFT JOIN active USING (cohort_month, month)
"""

PRODUCT_PAIRS = """
WITH bought AS (
  SELECT DISTINCT customer_id, order_date, product_id FROM purchases WHERE order_date IS NOT NULL AND product_id IS NOT NULL
), single AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, order_date FROM bought)),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.order_date = b.order_date AND a.product_id < b.product_id
  GROUP BY 1, 2
)
SELECT product_a, product_b, ma.product_name AS name_a, mb.product_name AS name_b, baskets,
  baskets * total.n / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM pairs JOIN single sa ON sa.product_id = product_a JOIN single sb ON sb.product_id = product_b, total
LEFT JOIN menu ma ON ma.product_id = product_a LEFT JOIN menu mb ON mb.product_id = product_b
"""

SALES_SUBTOTALS = """
WITH priced AS (
  SELECT customer_id, p.product_id, CAST(date_trunc('month', order_date) AS DATE) AS month, price
  FROM purchases p LEFT JOIN menu USING (product_id)
), levels AS (
  SELECT 'customer' AS level, customer_id, NULL::INTEGER AS product_id, NULL::DATE AS month, price FROM priced
  UNION ALL SELECT 'product', NULL, product_id, NULL, price FROM priced
  UNION ALL SELECT 'month', NULL, NULL, month, price FROM priced
  UNION ALL SELECT 'product_month', NULL, product_id, month, price FROM priced
  UNION ALL SELECT 'total', NULL, NULL, NULL, price FROM priced
)
SELECT level, customer_id, product_id, month, count(*) AS items, CAST(sum(price) AS BIGINT) AS revenue
FROM levels GROUP BY ALL
"""

RFM_SCORES = """
WITH customers AS (
  SELECT customer_id, max(order_date) AS last_visit, count(DISTINCT order_date) AS visit_days, CAST(sum(price) AS BIGINT) AS total_spent
  FROM purchases LEFT JOIN menu USING (product_id) GROUP BY 1
)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_visit NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY visit_days NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY total_spent NULLS FIRST) - 1) // count(*) OVER () AS INTEGER) AS money_score
FROM customers
"""
