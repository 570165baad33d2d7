"""Plain SQL statement of the link audit, for checking it; see :mod:`casebook.plans.links`."""

from casebook.plans.links import LINKS

AUDIT = "\nUNION ALL\n".join(f"""
SELECT '{link.table}' AS table_name, '{link.column}' AS column_name, '{link.target}' AS target_table, count(*) AS row_count,
  count(*) FILTER ({link.column} IS NULL) AS null_rows, count(*) FILTER ({link.column} IS NOT NULL AND NOT known) AS orphan_rows,
  count(DISTINCT {link.column}) FILTER (NOT known) AS orphan_values
FROM (SELECT {link.column}, {link.column} IN (
  SELECT {link.target_column} FROM {link.target} WHERE {link.target_column} IS NOT NULL) AS known FROM {link.table})""" for link in LINKS)
