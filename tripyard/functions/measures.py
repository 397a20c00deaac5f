"""Order-independent aggregates of money and distance.

Sums of doubles depend on the order rows meet in, which varies with
partitioning.  Money is summed as DECIMAL(38,12), exact for values of up
to twelve decimals, so a report is the same on every run; a mean is that
exact sum divided by the count of values.  Values too large for that to hold
their sum are added as doubles, so none is left out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "decimal(38,12)"
#: Values below this are summed as decimals; a hundred billion of them fit.
LARGE = 1e15


def nan_to_null(c: Column) -> Column:
    """A double with NaN read as null."""
    return F.nanvl(c, F.lit(None).cast("double"))


def ordinary(c: Column) -> Column:
    """The value as a decimal, null if it is large."""
    return F.when(F.abs(c) < LARGE, c).try_cast(EXACT)


def large(c: Column) -> Column:
    """The value as it is, null unless it is large."""
    return F.when(F.abs(c) >= LARGE, c)


def exact_sum(c: Column) -> Column:
    """Sum of non-null values as DOUBLE; null when there are none."""
    total = F.coalesce(F.sum(ordinary(c)).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(large(c)), F.lit(0.0))
    return F.when(F.count(c) > 0, total)


def exact_total(c: Column) -> Column:
    """Sum of non-null values as DOUBLE; 0 when there are none."""
    return F.coalesce(exact_sum(c), F.lit(0.0))


def exact_mean(c: Column) -> Column:
    """Mean of non-null values; null when there are none."""
    return exact_sum(c) / F.count(c)
