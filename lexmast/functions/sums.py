"""Numerically stable means of coordinates.

A naive sum of many millions of doubles loses enough precision to shift the mean of identical
positions, by an amount that depends on the partitioning. To avoid this, each value is split into a
coarse part, which sums exactly, and a residual small enough that its rounding error is negligible.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nanvl

# Adding and then subtracting this rounds a coordinate to a multiple of 2 ** -18. Those sum exactly
# for over a hundred million rows, which is more than any single task processes.
COARSE_SHIFT = 1.5 * 2.0**34


def stable_mean(column: str, weight: str | None = None) -> Column:
    """Compute the optionally weighted mean of a non-null column; NaN and infinity propagate."""
    coarse = col(column) + COARSE_SHIFT - COARSE_SHIFT
    residual = nanvl(col(column) - coarse, lit(0.0))
    weights = col(weight) if weight else lit(1)
    total_weight = F.sum(weights)
    return (
        F.sum(weights * coarse) / total_weight
        + F.sum(weights * residual) / total_weight
    )
