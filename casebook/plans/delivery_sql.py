"""Plain SQL statements of the delivery analyses, for checking them.

Each constant is a DuckDB query over the raw tables (``customer_orders``,
``runner_orders``, ``runners``, ``pizza_names``, ``pizza_recipes``,
``pizza_toppings``) returning what the function of the same name in
:mod:`casebook.plans.delivery` returns.  The cleaning views are repeated as
common table expressions so every statement stands alone.
"""

CLEANED = """
WITH lines AS (
  SELECT order_id, customer_id, pizza_id,
    CASE WHEN trim(exclusions) IN ('', 'null') THEN NULL ELSE trim(exclusions) END AS exclusions,
    CASE WHEN trim(extras) IN ('', 'null') THEN NULL ELSE trim(extras) END AS extras,
    order_time
  FROM customer_orders
), runs AS (
  SELECT DISTINCT order_id, runner_id,
    TRY_CAST(NULLIF(NULLIF(trim(pickup_time), ''), 'null') AS TIMESTAMP) AS pickup_time,
    TRY_CAST(NULLIF(regexp_replace(NULLIF(NULLIF(trim(distance), ''), 'null'), '[^0-9.]', '', 'g'), '')
      AS DECIMAL(18,3)) AS distance_km,
    TRY_CAST(NULLIF(regexp_replace(NULLIF(NULLIF(trim(duration), ''), 'null'), '[^0-9]', '', 'g'), '')
      AS INTEGER) AS duration_min,
    NULLIF(NULLIF(trim(cancellation), ''), 'null') AS cancellation
  FROM runner_orders
), dl AS (
  SELECT * FROM lines
  WHERE order_id IN (SELECT order_id FROM runs WHERE cancellation IS NULL)
)
"""


def _rounded(numerator: str, denominator: str, places: int) -> str:
    """SQL for numerator / denominator rounded half away from zero, from whole numbers."""
    scale = 10 ** places
    return (
        f"CASE WHEN ({denominator}) > 0 THEN CAST(sign({numerator}) * "
        f"((2 * abs({numerator}) * {scale} + ({denominator})) // (2 * ({denominator}))) AS DOUBLE)"
        f" / CAST({scale} AS DOUBLE) END"
    )


CLEAN_LINES = CLEANED + "SELECT * FROM lines"

CLEAN_RUNS = CLEANED + "SELECT * FROM runs"

ITEM_COUNT = "SELECT COUNT(pizza_id) AS pizzas_ordered FROM customer_orders"

ORDER_COUNT = "SELECT COUNT(DISTINCT order_id) AS customer_orders FROM customer_orders"

BY_COURIER = CLEANED + """
SELECT runner_id, COUNT(*) AS orders_delivered FROM runs WHERE cancellation IS NULL GROUP BY runner_id
"""

BY_ITEM = CLEANED + "SELECT pizza_id, COUNT(*) AS delivered FROM dl GROUP BY pizza_id"

CUSTOMER_MIX = CLEANED + """
SELECT l.customer_id, n.pizza_name, COUNT(*) AS pizzas_ordered
FROM lines l LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id
GROUP BY l.customer_id, n.pizza_name
"""

LARGEST_ORDER = CLEANED + """
SELECT order_id, COUNT(*) AS delivered FROM dl GROUP BY order_id
ORDER BY delivered DESC, order_id ASC LIMIT 1
"""

CHANGED_ITEMS = CLEANED + """
SELECT customer_id,
  COUNT(*) FILTER (WHERE exclusions IS NOT NULL OR extras IS NOT NULL) AS changed,
  COUNT(*) FILTER (WHERE exclusions IS NULL AND extras IS NULL) AS unchanged
FROM dl GROUP BY customer_id
"""

BOTH_CHANGES = CLEANED + """
SELECT COUNT(*) FILTER (WHERE exclusions IS NOT NULL AND extras IS NOT NULL)
  AS pizzas_w_exclusions_and_extras
FROM dl
"""

DURATION_RANGE = CLEANED + """
SELECT MAX(duration_min) AS longest_min, MIN(duration_min) AS shortest_min,
  MAX(duration_min) - MIN(duration_min) AS difference_min
FROM runs
"""

HOURLY_PROFILE = """
SELECT h.range AS hour_of_day, COALESCE(c.n, 0) AS pizzas_ordered
FROM range(8, 24) h
LEFT JOIN (SELECT hour(order_time) AS hr, COUNT(*) AS n FROM customer_orders GROUP BY 1) c
  ON h.range = c.hr
ORDER BY hour_of_day
"""

WEEKDAY_PROFILE = """
WITH d AS (
  SELECT * FROM (VALUES (0, 'Sun'), (1, 'Mon'), (2, 'Tue'), (3, 'Wed'), (4, 'Thu'), (5, 'Fri'),
    (6, 'Sat')) t(day, day_name)
), c AS (
  SELECT dayofweek(order_time) AS day, COUNT(DISTINCT order_id) AS n FROM customer_orders GROUP BY 1
)
SELECT d.day_name, COALESCE(c.n, 0) AS pizzas_ordered
FROM d LEFT JOIN c ON d.day = c.day ORDER BY d.day
"""

SIGNUP_WEEKS = """
SELECT CAST(floor(date_diff('day', DATE '2021-01-01', registration_date) / 7) AS BIGINT) AS week,
  COUNT(*) AS runners_registered
FROM runners GROUP BY 1
"""

PICKUP_MINUTES = CLEANED + f"""
, w AS (
  SELECT r.runner_id, date_diff('second', l.order_time, r.pickup_time) AS s
  FROM lines l JOIN runs r ON l.order_id = r.order_id
  WHERE r.pickup_time IS NOT NULL
)
SELECT runner_id, {_rounded("SUM(s)", "60 * COUNT(s)", 2)} AS avg_pickup_time
FROM w GROUP BY runner_id
"""

PREP_BY_SIZE = CLEANED + f"""
, o AS (
  SELECT order_id, COUNT(*) AS pizzas, MIN(order_time) AS order_time FROM dl GROUP BY order_id
), w AS (
  SELECT o.pizzas, date_diff('second', o.order_time, r.pickup_time) AS s
  FROM o JOIN runs r ON o.order_id = r.order_id
)
SELECT pizzas, {_rounded("SUM(s)", "60 * COUNT(s)", 1)} AS average_pickup_time
FROM w GROUP BY pizzas
"""

CUSTOMER_DISTANCE = CLEANED + f"""
, x AS (
  SELECT l.customer_id, CAST(r.distance_km * 1000 AS BIGINT) AS metres
  FROM lines l LEFT JOIN runs r ON l.order_id = r.order_id
)
SELECT customer_id, {_rounded("SUM(metres)", "1000 * COUNT(metres)", 1)} AS avg_distance_km
FROM x GROUP BY customer_id
"""

RECIPE_COMPONENTS = """
WITH pieces AS (
  SELECT pizza_id, unnest(string_split(replace(toppings, ' ', ''), ',')) AS piece FROM pizza_recipes
), named AS (
  SELECT p.pizza_id, t.topping_name
  FROM pieces p JOIN pizza_toppings t ON TRY_CAST(p.piece AS INTEGER) = t.topping_id
)
SELECT r.pizza_id, n.pizza_name,
  (SELECT string_agg(topping_name, ', ' ORDER BY topping_name) FROM named x WHERE x.pizza_id = r.pizza_id)
    AS toppings
FROM pizza_recipes r LEFT JOIN pizza_names n ON r.pizza_id = n.pizza_id
"""


def _top_component(column: str) -> str:
    return CLEANED + f"""
, ids AS (
  SELECT TRY_CAST(trim(piece) AS INTEGER) AS topping_id
  FROM (SELECT unnest(string_split({column}, ',')) AS piece FROM lines WHERE {column} IS NOT NULL)
), c AS (
  SELECT topping_id, COUNT(*) AS cnt FROM ids WHERE topping_id IS NOT NULL GROUP BY topping_id
)
SELECT c.topping_id, t.topping_name, c.cnt AS count
FROM c LEFT JOIN pizza_toppings t ON c.topping_id = t.topping_id
ORDER BY c.cnt DESC, c.topping_id ASC LIMIT 1
"""


TOP_EXTRA = _top_component("extras")

TOP_EXCLUSION = _top_component("exclusions")

COMPONENT_USAGE = CLEANED + """
, ids AS (
  SELECT TRY_CAST(trim(piece) AS INTEGER) AS topping_id, 1 AS extra, 0 AS excluded
  FROM (SELECT unnest(string_split(extras, ',')) AS piece FROM lines WHERE extras IS NOT NULL)
  UNION ALL
  SELECT TRY_CAST(trim(piece) AS INTEGER), 0, 1
  FROM (SELECT unnest(string_split(exclusions, ',')) AS piece FROM lines WHERE exclusions IS NOT NULL)
), c AS (
  SELECT topping_id, SUM(extra) AS times_extra, SUM(excluded) AS times_excluded
  FROM ids WHERE topping_id IS NOT NULL GROUP BY topping_id
)
SELECT COALESCE(t.topping_id, c.topping_id) AS topping_id, t.topping_name,
  CAST(COALESCE(c.times_extra, 0) AS BIGINT) AS times_extra,
  CAST(COALESCE(c.times_excluded, 0) AS BIGINT) AS times_excluded
FROM pizza_toppings t FULL OUTER JOIN c ON t.topping_id = c.topping_id
"""

ORDER_FACT = CLEANED + """
SELECT l.order_id, l.customer_id, l.pizza_id, l.exclusions, l.extras, l.order_time, n.pizza_name,
  r.runner_id, r.pickup_time, r.distance_km, r.duration_min, r.cancellation,
  (r.order_id IS NOT NULL AND r.cancellation IS NULL) AS delivered,
  date_diff('second', l.order_time, r.pickup_time) AS wait_seconds
FROM lines l
LEFT JOIN runs r ON l.order_id = r.order_id
LEFT JOIN pizza_names n ON l.pizza_id = n.pizza_id
"""

COURIER_SCORECARD = CLEANED + """
, pl AS (SELECT order_id, COUNT(*) AS n FROM lines GROUP BY order_id),
s AS (
  SELECT r.runner_id, COUNT(*) AS orders,
    COUNT(*) FILTER (WHERE r.cancellation IS NULL) AS delivered,
    COUNT(*) FILTER (WHERE r.cancellation IS NOT NULL) AS cancelled,
    CAST(COALESCE(SUM(pl.n) FILTER (WHERE r.cancellation IS NULL), 0) AS BIGINT) AS lines_delivered,
    CAST(SUM(r.distance_km) FILTER (WHERE r.cancellation IS NULL) AS DOUBLE)
      / COUNT(r.distance_km) FILTER (WHERE r.cancellation IS NULL) AS avg_distance_km,
    AVG(CAST(r.distance_km AS DOUBLE) * 60 / r.duration_min) FILTER (
      WHERE r.cancellation IS NULL AND r.distance_km IS NOT NULL AND r.duration_min > 0)
      AS avg_speed_kmh
  FROM runs r LEFT JOIN pl ON r.order_id = pl.order_id
  GROUP BY r.runner_id
)
SELECT s.*, x.registration_date FROM s LEFT JOIN runners x ON s.runner_id = x.runner_id
"""

RUNS_VALIDATION = """
WITH r AS (SELECT DISTINCT * FROM runner_orders)
SELECT order_id, 'pickup_time' AS field, pickup_time AS raw_value FROM r
WHERE trim(pickup_time) NOT IN ('', 'null') AND TRY_CAST(trim(pickup_time) AS TIMESTAMP) IS NULL
UNION ALL
SELECT order_id, 'distance', distance FROM r
WHERE trim(distance) NOT IN ('', 'null')
  AND TRY_CAST(NULLIF(regexp_replace(trim(distance), '[^0-9.]', '', 'g'), '') AS DECIMAL(18,3)) IS NULL
UNION ALL
SELECT order_id, 'duration', duration FROM r
WHERE trim(duration) NOT IN ('', 'null')
  AND TRY_CAST(NULLIF(regexp_replace(trim(duration), '[^0-9]', '', 'g'), '') AS INTEGER) IS NULL
"""

LOAD_TABLES = """
SELECT 'customer_orders' AS table_name, COUNT(*) AS row_count FROM customer_orders
UNION ALL SELECT 'runner_orders', COUNT(*) FROM runner_orders
UNION ALL SELECT 'runners', COUNT(*) FROM runners
UNION ALL SELECT 'pizza_names', COUNT(*) FROM pizza_names
UNION ALL SELECT 'pizza_recipes', COUNT(*) FROM pizza_recipes
UNION ALL SELECT 'pizza_toppings', COUNT(*) FROM pizza_toppings
"""

# The streamed runs table must end up equal to the cleaned runs.
RUNS_TABLE = CLEAN_RUNS

HOURLY_COUNTS = """
SELECT CAST(order_time AS DATE) AS order_date, CAST(hour(order_time) AS INTEGER) AS hour_of_day,
  COUNT(*) AS pizzas_ordered
FROM customer_orders GROUP BY 1, 2
"""

_IDS = "list_filter(list_transform(string_split({c}, ','), lambda p: TRY_CAST(trim(p) AS INTEGER)), lambda v: v IS NOT NULL)"

ITEM_LABELS = CLEANED + f"""
, numbered AS (
  SELECT *, row_number() OVER () AS rid FROM lines
), listed AS (
  SELECT rid, 'x' AS kind, unnest(l) AS id, generate_subscripts(l, 1) AS pos
  FROM (SELECT rid, {_IDS.format(c="exclusions")} AS l FROM numbered)
  UNION ALL
  SELECT rid, 'e', unnest(l), generate_subscripts(l, 1)
  FROM (SELECT rid, {_IDS.format(c="extras")} AS l FROM numbered)
), named AS (
  SELECT l.rid, l.kind,
    string_agg(COALESCE(t.topping_name, CAST(l.id AS VARCHAR)), ', ' ORDER BY l.pos) AS names
  FROM listed l LEFT JOIN pizza_toppings t ON l.id = t.topping_id
  GROUP BY l.rid, l.kind
)
SELECT n.order_id, n.customer_id, n.pizza_id, n.exclusions, n.extras,
  COALESCE(p.pizza_name, 'Pizza ' || CAST(n.pizza_id AS VARCHAR), 'Unknown pizza')
  || COALESCE(' - Exclude ' || x.names, '') || COALESCE(' - Extra ' || e.names, '') AS item_label
FROM numbered n
LEFT JOIN pizza_names p ON n.pizza_id = p.pizza_id
LEFT JOIN named x ON x.rid = n.rid AND x.kind = 'x'
LEFT JOIN named e ON e.rid = n.rid AND e.kind = 'e'
"""

INGREDIENT_TOTALS = CLEANED + f"""
, uses AS (
  SELECT unnest(list_concat(
      list_filter(COALESCE({_IDS.format(c="replace(r.toppings, ' ', '')")}, []),
                  lambda v: NOT list_contains(COALESCE({_IDS.format(c="d.exclusions")}, []), v)),
      COALESCE({_IDS.format(c="d.extras")}, []))) AS topping_id
  FROM dl d LEFT JOIN pizza_recipes r ON d.pizza_id = r.pizza_id
), c AS (
  SELECT topping_id, COUNT(*) AS quantity FROM uses GROUP BY topping_id
)
SELECT COALESCE(t.topping_id, c.topping_id) AS topping_id, t.topping_name,
  CAST(COALESCE(c.quantity, 0) AS BIGINT) AS quantity
FROM pizza_toppings t FULL OUTER JOIN c ON t.topping_id = c.topping_id
ORDER BY quantity DESC, topping_id ASC
"""
