"""Plain SQL statements of the flight operations analyses, for checking them; see :mod:`casebook.plans.flight_operations`."""

KNOCK_ON_DELAY = """
WITH f AS (SELECT *, row_number() OVER () AS id, hour * 60 + minute AS scheduled FROM flights WHERE tailnum IS NOT NULL),
followed AS (
  SELECT a.id, a.carrier, a.dep_delay, arg_max(b.arr_delay, (b.scheduled, b.arr_delay)) AS previous
  FROM f a JOIN f b ON a.tailnum = b.tailnum AND a.year = b.year AND a.month = b.month AND a.day = b.day AND b.scheduled < a.scheduled
  WHERE a.dep_delay IS NOT NULL AND b.arr_delay IS NOT NULL GROUP BY ALL
)
SELECT carrier, count(*) FILTER (previous > 0) AS after_late, count(*) FILTER (previous <= 0) AS after_on_time,
  avg(dep_delay) FILTER (previous > 0) AS delay_after_late, avg(dep_delay) FILTER (previous <= 0) AS delay_after_on_time
FROM followed GROUP BY carrier
"""

DISRUPTION_DAYS = """
WITH daily AS (
  SELECT origin, TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) AS day, count(*) AS flights,
    count(*) FILTER (dep_time IS NULL OR dep_delay > 15) AS disrupted
  FROM flights GROUP BY ALL
), known AS (
  SELECT a.*, (SELECT sum(flights) FROM daily b WHERE b.origin = a.origin AND a.day - b.day BETWEEN 1 AND 28) AS f,
    (SELECT sum(disrupted) FROM daily b WHERE b.origin = a.origin AND a.day - b.day BETWEEN 1 AND 28) AS d
  FROM daily a WHERE day IS NOT NULL
)
SELECT origin, day, flights, disrupted, disrupted / flights AS share, d / f AS usual_share,
  coalesce(disrupted > 0 AND disrupted * f >= 2 * d * flights, false) AS alert
FROM known
"""
