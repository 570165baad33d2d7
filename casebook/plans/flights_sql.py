"""Plain SQL statements of the flight analyses, for checking them.

Each constant is a DuckDB query over ``flights``, ``airports`` and ``planes``
returning what the function of the same name in :mod:`casebook.plans.flights`
returns.
"""

_COLUMNS = (
    "year, month, day, dep_time, dep_delay, arr_time, arr_delay, carrier, tailnum, flight, "
    "origin, dest, air_time, distance, hour, minute"
)

ADD_METRICS = f"""
SELECT {_COLUMNS},
  arr_delay - dep_delay AS gain,
  CAST(air_time AS DOUBLE) / 60 AS hours,
  CASE WHEN air_time <> 0 THEN (arr_delay - dep_delay) / (CAST(air_time AS DOUBLE) / 60) END
    AS gain_per_hour
FROM flights
"""

METRICS_ONLY = """
SELECT arr_delay - dep_delay AS gain,
  CAST(air_time AS DOUBLE) / 60 AS hours,
  CASE WHEN air_time <> 0 THEN (arr_delay - dep_delay) / (CAST(air_time AS DOUBLE) / 60) END
    AS gain_per_hour
FROM flights
"""

MOST_DELAYED = f"""
SELECT {_COLUMNS} FROM flights
ORDER BY arr_delay DESC NULLS LAST, dep_delay DESC NULLS LAST,
  year NULLS LAST, month NULLS LAST, day NULLS LAST, dep_time NULLS LAST, arr_time NULLS LAST,
  carrier NULLS LAST, tailnum NULLS LAST, flight NULLS LAST, origin NULLS LAST, dest NULLS LAST,
  air_time NULLS LAST, distance NULLS LAST, hour NULLS LAST, minute NULLS LAST
LIMIT 10
"""

MEAN_DELAY = "SELECT AVG(dep_delay) AS delay FROM flights"

DAILY_DELAY = """
SELECT year, month, day, AVG(dep_delay) AS delay FROM flights
GROUP BY year, month, day ORDER BY year, month, day
"""

NULL_PROFILE = "SELECT " + ", ".join(
    f"COUNT(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _COLUMNS.split(", ")
) + " FROM flights"

ENRICHED = f"""
SELECT {", ".join("f." + c for c in _COLUMNS.split(", "))},
  a.name, a.lat, a.lon, a.alt, a.tzone,
  p.year AS plane_year, p.manufacturer, p.model, p.engines, p.seats, p.engine
FROM flights f
LEFT JOIN airports a ON f.dest = a.faa
LEFT JOIN planes p ON f.tailnum = p.tailnum
"""

DEST_DELAY_SUMMARY = """
SELECT f.dest, a.name, COUNT(*) AS flights,
  COUNT(*) FILTER (WHERE f.dep_time IS NULL) AS cancelled,
  AVG(f.arr_delay) AS mean_arr_delay,
  AVG(f.arr_delay - f.dep_delay) AS mean_gain
FROM flights f LEFT JOIN airports a ON f.dest = a.faa
GROUP BY f.dest, a.name
"""

MONTHLY_CARRIER_RANK = """
WITH g AS (
  SELECT year, month, carrier, COUNT(*) AS flights, AVG(arr_delay) AS mean_arr_delay
  FROM flights GROUP BY year, month, carrier
)
SELECT *, RANK() OVER (PARTITION BY year, month ORDER BY mean_arr_delay ASC NULLS LAST) AS rank
FROM g
"""

DELAY_FIT = """
WITH p AS (
  SELECT carrier,
    CASE WHEN dep_delay IS NOT NULL AND arr_delay IS NOT NULL THEN dep_delay END AS x,
    CASE WHEN dep_delay IS NOT NULL AND arr_delay IS NOT NULL THEN arr_delay END AS y
  FROM flights
), m AS (
  SELECT carrier, COUNT(x) AS n, var_pop(x) AS vx, var_pop(y) AS vy, covar_pop(x, y) AS cxy,
    AVG(x) AS mx, AVG(y) AS my
  FROM p GROUP BY carrier
)
SELECT carrier, n,
  CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
  CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
  CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM m
"""

LOAD_TABLES = """
SELECT 'flights' AS table_name, COUNT(*) AS row_count FROM flights
UNION ALL SELECT 'airports', COUNT(*) FROM airports
UNION ALL SELECT 'planes', COUNT(*) FROM planes
"""

# The streamed daily table must end up equal to this batch answer.
DAILY_DELAY_COUNTS = """
SELECT year, month, day, COUNT(*) AS flights, AVG(dep_delay) AS delay
FROM flights GROUP BY year, month, day
"""

ROUTE_DELAYS = """
SELECT origin, dest, COUNT(*) AS flights, COUNT(*) FILTER (WHERE dep_time IS NULL) AS cancelled,
  AVG(dep_delay) AS mean_dep_delay, AVG(arr_delay) AS mean_arr_delay
FROM flights GROUP BY origin, dest
"""
