"""Aggregates that follow the reporting conventions: empty sums are 0, and money stays decimal."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

MONEY_TOTAL_TYPE = "decimal(24,2)"


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def money_total(amount: Column | str) -> Column:
    """Return the exact decimal sum, or 0.00 if there are no non-null amounts."""
    return total(amount).cast(MONEY_TOTAL_TYPE)
