"""Statistical expressions that handle constant series and zero denominators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, stddev_samp, when

# Differences below this threshold are treated as floating-point error.
FLOAT_EPSILON = 1e-12

# Means within this tolerance are treated as ties when selecting a minimum or maximum.
TIE_TOLERANCE = 1e-9


def has_multiple_values(column: Column | str) -> Column:
    """Aggregate function: return whether the group has at least two distinct values."""
    return F.min(column) < F.max(column)


def sample_stddev(column: Column | str) -> Column:
    """Aggregate function: return the sample standard deviation, or null for fewer than two values.

    Constant series return exactly 0, whereas ``stddev_samp`` can be slightly positive after merging partial aggregates.
    """
    return when(has_multiple_values(column), stddev_samp(column)).when(
        count(column) > 1, 0.0
    )


def percent_change(base: Column, value: Column) -> Column:
    """Return the percent change of ``value`` relative to the signed ``base``, or null if ``base`` is effectively 0."""
    return when(F.abs(base) > FLOAT_EPSILON, 100 * (value - base) / base)
