"""Display text for the dashboard's headline cards.

``format_number`` rounds the exact binary value half-to-even, so 2.675
shows as 2.67 and 0.125 as 0.12.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(count: Column) -> Column:
    """``1,234``."""
    return F.format_number(count, 0)


def dollars(amount: Column) -> Column:
    """``$1,234.50``; a negative amount is ``$-1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def miles(distance: Column) -> Column:
    """``3.10 miles``."""
    return F.concat(F.format_number(distance, 2), F.lit(" miles"))
