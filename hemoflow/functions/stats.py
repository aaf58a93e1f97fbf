"""Exact moments for decimal values.

Spark's ``avg`` on a decimal keeps six places and ``stddev_samp``
accumulates in floating point, so both drift in the last digits.  These
aggregates sum values exactly as decimals (hundredths for a decimal(10,2)
column) and round once when converting to double, giving the correctly
rounded mean and sample deviation whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _cents(value: str | Column, scale: int) -> Column:
    v = F.col(value) if isinstance(value, str) else value
    return (v * F.lit(10 ** scale)).cast(_EXACT)


def exact_moment_aggs(value: str | Column, scale: int = 2, prefix: str = "_m") -> list[Column]:
    """Partial sums needed by ``exact_mean`` and ``exact_stddev``: the count of
    non-NULL values, their sum and their sum of squares, in units of
    10^-scale."""
    c = _cents(value, scale)
    return [F.count(c).alias(f"{prefix}_n"), F.sum(c).alias(f"{prefix}_s"),
            F.sum(c * c).alias(f"{prefix}_q")]


def exact_mean(scale: int = 2, prefix: str = "_m") -> Column:
    n, s = F.col(f"{prefix}_n"), F.col(f"{prefix}_s")
    return F.when(n > 0, s.cast("double") / (n.cast("double") * F.lit(10.0 ** scale)))


def exact_stddev(scale: int = 2, prefix: str = "_m") -> Column:
    """Sample standard deviation (divides by n - 1); NULL below two values."""
    n, s, q = F.col(f"{prefix}_n"), F.col(f"{prefix}_s"), F.col(f"{prefix}_q")
    numerator = (n.cast(_EXACT) * q - s * s).cast("double")
    denominator = n.cast("double") * (n - 1).cast("double")
    return F.when(n > 1, F.sqrt(F.greatest(numerator, F.lit(0.0)) / denominator)
                  / F.lit(10.0 ** scale))
