"""Cleaning hand-typed text columns into values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of "nothing" in hand-typed columns, compared after trimming spaces
# and case-sensitively: an empty field and the lower-case word null.
NULL_TOKENS = ("", "null")


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_tokens(c: Column | str, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Trim outer spaces and turn the spellings in ``tokens`` into NULL.

    Anything else is returned trimmed, inner spacing kept; applying it twice
    changes nothing.
    """
    trimmed = F.trim(as_column(c))
    return F.when(~trimmed.isin(*tokens), trimmed)


def decimal_from_text(c: Column | str, precision: int = 18, scale: int = 3) -> Column:
    """Keep only digits and dots, then read a decimal; NULL when unreadable.

    Units are dropped, not converted: ``'13.4km'`` and ``'13.4 kms'`` give
    13.4, ``'NaN'`` and ``'1.2.3'`` give NULL.
    """
    kept = F.regexp_replace(as_column(c), r"[^0-9.]", "")
    return F.when(kept != "", kept.try_cast(f"decimal({precision},{scale})"))


def int_from_text(c: Column | str) -> Column:
    """Keep only digits, then read an integer; NULL when no digit is left."""
    kept = F.regexp_replace(as_column(c), r"[^0-9]", "")
    return F.when(kept != "", kept.try_cast("int"))


def timestamp_from_text(c: Column | str) -> Column:
    """Read ``'YYYY-MM-DD HH:MM:SS'`` text as a zone-less timestamp; NULL for anything else.

    The seconds may have a fraction of up to six digits.
    """
    text = as_column(c)
    whole = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$")
    return F.when(whole, text.try_cast("timestamp_ntz"))


def id_list(c: Column | str, delimiter: str = ",") -> Column:
    """Split a delimited id list into an array of ints.

    Pieces are trimmed and read as integers; pieces that are not integers
    are dropped, repeats are kept.  NULL input gives NULL.
    """
    pieces = F.split(as_column(c), F.lit(_quote(delimiter)))
    ids = F.transform(pieces, lambda p: F.trim(p).try_cast("int"))
    return F.filter(ids, lambda x: x.isNotNull())


def _quote(literal: str) -> str:
    """Regex matching ``literal`` exactly (``split`` takes a pattern)."""
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in literal)
