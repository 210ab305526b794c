"""Cleanup of hand-typed codes: board codes, statuses, kinds, severities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(text: Column | str) -> Column:
    """The text without white space of any kind at both ends."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def board(meter_code: Column | str) -> Column:
    """Board code for comparison: trimmed, upper-cased, dashes removed (' db-3 ' -> 'DB3')."""
    return F.regexp_replace(F.upper(trimmed(meter_code)), "-", "")


def norm_upper(text: Column | str) -> Column:
    """Trimmed and upper-cased; null stays null."""
    return F.upper(trimmed(text))


def norm_lower(text: Column | str) -> Column:
    """Trimmed and lower-cased; null stays null."""
    return F.lower(trimmed(text))
