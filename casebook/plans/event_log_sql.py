"""Plain SQL statement of the visits in an event log, for checking it; see :mod:`casebook.plans.event_log`."""

VISITS = """
WITH marked AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS events, count(DISTINCT event_type) AS event_types
FROM numbered GROUP BY user_id, visit
"""
