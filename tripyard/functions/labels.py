"""Code-to-label lookups and distance bands as inline expressions.

The code tables have six entries each, so they are written into the
plan as literal maps: no join, no broadcast, nothing that grows with data.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.schema import DISTANCE_BANDS, PAYMENT_LABELS, RATE_CODE_LABELS


def _label(code: Column, table: dict[int, str]) -> Column:
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in table.items()))
    return F.try_element_at(mapping, code.cast("int"))


def payment_label(code: Column) -> Column:
    """Label of a payment type code; null for an unknown or missing code."""
    return _label(code, PAYMENT_LABELS)


def rate_code_label(code: Column) -> Column:
    """Label of a rate code; null for an unknown or missing code."""
    return _label(code, RATE_CODE_LABELS)


def distance_band(distance: Column) -> Column:
    """Right-closed distance band label; null for zero, negative, NaN or missing.

    Spark orders NaN above every number, so NaN is read as missing first.
    """
    distance = F.nanvl(distance, F.lit(None).cast("double"))
    expr = None
    for label, lo, hi in DISTANCE_BANDS:
        cond = distance > F.lit(lo)
        if hi is not None:
            cond = cond & (distance <= F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def distance_band_order(band: Column) -> Column:
    """Position 0..4 of a band label, for ordering bands."""
    labels = [label for label, _, _ in DISTANCE_BANDS]
    return F.array_position(F.array(*[F.lit(x) for x in labels]), band) - 1


BAND_LABELS = [label for label, _, _ in DISTANCE_BANDS]
