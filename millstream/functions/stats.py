"""Sample-adjusted moments from Spark's population moments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sample_skewness(value, n) -> Column:
    """Adjusted Fisher-Pearson skewness g1*sqrt(n(n-1))/(n-2); null for n < 3 or no spread."""
    v = F.col(value) if isinstance(value, str) else value
    g1 = F.skewness(v)
    return F.when((n >= 3) & (F.stddev_samp(v) > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def sample_excess_kurtosis(value, n) -> Column:
    """((n+1)*g2 + 6)*(n-1)/((n-2)*(n-3)), g2 the population excess kurtosis.

    Null when all values are equal or n < 4.
    """
    v = F.col(value) if isinstance(value, str) else value
    g2 = F.kurtosis(v)
    return F.when((n >= 4) & (F.stddev_samp(v) > 0),
                  ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))
