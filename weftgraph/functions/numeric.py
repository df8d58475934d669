"""Numeric helpers: null-safe division and stable ordering keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scores are compared after rounding to this many places, so that engines
# which add in a different order still agree on rankings and thresholds.
ORDER_PLACES = 9


def safe_divide(num: Column, den: Column) -> Column:
    """``num / den``, null when ``den`` is zero or null."""
    return F.when(den != 0, num / den)


def order_key(score: Column | str) -> Column:
    """A score rounded for ranking, thresholds and arg-max decisions only."""
    col = F.col(score) if isinstance(score, str) else score
    return F.round(col, ORDER_PLACES)
