"""Money expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fare(distance: Column | str, rate: float) -> Column:
    """``distance × rate`` rounded to cents, halves away from zero; null stays null."""
    col = F.col(distance) if isinstance(distance, str) else distance
    return F.round(col * F.lit(float(rate)), 2)
