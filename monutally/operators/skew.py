"""Joins whose hot keys Spark can split."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def same_text(left: Column, right: Column) -> Column:
    """``left == right`` for a join with a side that is already grouped by its key.

    Such a side is not shuffled again, and adaptive execution splits a hot key only where both sides have a shuffle
    of the join's own. Comparing the lengths as well changes no result, but is a key that the grouping did not have.
    """
    return (left == right) & (F.length(left) == F.length(right))
