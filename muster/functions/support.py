"""Support scores on contact rows, from 1 (supportive) to 5 (opposed)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

SCORES = (1, 2, 3, 4, 5)
SUPPORTIVE_SCORES = (1, 2)
OPPOSED_SCORES = (4, 5)


def is_scored() -> Column:
    """Check whether ``support_int`` is a valid score; null if the question was not asked."""
    return col("support_int").isin(*SCORES)


def is_supportive() -> Column:
    """Check whether ``support_int`` indicates support; null if the question was not asked."""
    return col("support_int").isin(*SUPPORTIVE_SCORES)


def is_opposed() -> Column:
    """Check whether ``support_int`` indicates opposition; null if the question was not asked."""
    return col("support_int").isin(*OPPOSED_SCORES)
