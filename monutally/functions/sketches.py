"""Estimated distinct counts with a fixed-size state.

Spark's built-in HyperLogLog++ (``approx_count_distinct``) has no sparse mode, so two
of only a handful of values can share a register and a count of 4 comes out as 3. The
DataSketches HLL sketch keeps exact coupons while a set is small and switches to HLL
registers as it grows, so small counts stay exact and large ones keep the requested
relative standard deviation. Its state per group has a fixed upper bound, which is what
an unbounded stream needs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Relative standard error of an HLL sketch with 2**lg_k registers: 1.04 / sqrt(2**lg_k).
HLL_ERROR_CONSTANT = 1.04


def sketch_size_for(relative_sd: float) -> int:
    """Smallest lg_k (4..21) whose relative standard error is at most ``relative_sd``."""
    lg_k = math.ceil(math.log2((HLL_ERROR_CONSTANT / relative_sd) ** 2))
    return max(4, min(21, lg_k))


def estimated_count_distinct(column: Column | str, relative_sd: float = 0.05) -> Column:
    """Estimated number of distinct non-null values; 0 when all are null."""
    c = F.col(column) if isinstance(column, str) else column
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, sketch_size_for(relative_sd)))
