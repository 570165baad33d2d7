"""Plain SQL statements of the delivery insights, for checking them; see :mod:`casebook.plans.delivery_insights`."""

from casebook.plans.delivery_sql import CLEANED

_ORDERS = CLEANED + """, orders AS (
  SELECT order_id, count(*) AS pizzas, min(order_time) AS ordered_at,
    CAST(sum(coalesce(len(list_filter(string_split(extras, ','), lambda x: TRY_CAST(trim(x) AS INTEGER) IS NOT NULL)), 0)) AS BIGINT) AS extras
  FROM lines GROUP BY 1
), delivered AS (SELECT * FROM runs JOIN orders USING (order_id) WHERE cancellation IS NULL)
"""

RUNNER_RATINGS = _ORDERS + """
SELECT order_id, runner_id, rating, pizzas,
  CAST(trunc(date_diff('microsecond', ordered_at, pickup_time) / 1000000) AS BIGINT) AS wait_seconds, distance_km, duration_min,
  count(rating) OVER (PARTITION BY runner_id) AS runner_ratings, avg(rating) OVER (PARTITION BY runner_id) AS runner_avg_rating
FROM delivered LEFT JOIN ratings USING (order_id)
"""

PEAK_LOAD = CLEANED + """, road AS (
  SELECT row_number() OVER () AS run, pickup_time AS start, pickup_time + duration_min * INTERVAL 1 MINUTE AS stop
  FROM runs WHERE cancellation IS NULL AND pickup_time IS NOT NULL AND duration_min > 0
), days AS (
  SELECT run, greatest(start, day) AS start, least(stop, day + INTERVAL 1 DAY) AS stop, CAST(day AS DATE) AS day
  FROM (SELECT *, unnest(generate_series(date_trunc('day', start), stop - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS day FROM road)
), loads AS (
  SELECT a.day, a.start AS moment, count(DISTINCT b.run) AS load
  FROM days a JOIN days b ON a.day = b.day AND b.start <= a.start AND b.stop > a.start GROUP BY a.day, a.start
)
SELECT day, (SELECT count(*) FROM days d WHERE d.day = loads.day) AS runs, max(load) AS peak_runs, arg_min(moment, (-load, moment)) AS peak_at
FROM loads GROUP BY day
"""

MONTHLY_PROFIT = _ORDERS + """
SELECT CAST(date_trunc('month', ordered_at) AS DATE) AS month, count(*) AS orders, CAST(sum(pizzas) AS BIGINT) AS pizzas,
  CAST(sum(extras) AS BIGINT) AS extras, CAST(sum(12 * pizzas + extras) AS BIGINT) AS revenue,
  coalesce(sum(distance_km), 0) * 0.30 AS courier_pay, sum(12 * pizzas + extras) - coalesce(sum(distance_km), 0) * 0.30 AS profit
FROM delivered GROUP BY 1
"""

ORDER_STATUS = _ORDERS + """
SELECT order_id, ordered_at, pizzas, runner_id,
  CASE WHEN cancellation IS NOT NULL THEN 'cancelled' WHEN pickup_time IS NOT NULL THEN 'picked up' ELSE 'waiting' END AS status,
  CASE WHEN cancellation IS NULL THEN CAST(trunc(date_diff('microsecond', ordered_at, pickup_time) / 1000000) AS BIGINT) END AS wait_seconds
FROM orders LEFT JOIN runs USING (order_id)
"""
