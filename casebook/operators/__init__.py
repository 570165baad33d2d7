"""Reusable relational operators composed from Spark's built-in ones."""

from casebook.operators.lists import (
    ordered_value_lists,
    repeat_rows,
    repeat_rows_in_order,
    repeated_join,
    sorted_entries,
)
from casebook.operators.ranking import rows_at_max, seeded_sample, single_winner, top_k
from casebook.operators.relational import null_profile, star_join, zero_filled
from casebook.operators.stats import approx_quantiles, least_squares

__all__ = [
    "approx_quantiles",
    "least_squares",
    "null_profile",
    "ordered_value_lists",
    "repeat_rows",
    "repeat_rows_in_order",
    "repeated_join",
    "rows_at_max",
    "seeded_sample",
    "single_winner",
    "sorted_entries",
    "star_join",
    "top_k",
    "zero_filled",
]
