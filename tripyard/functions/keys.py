"""Content-derived keys.

A key is the MD5 of the JSON form of its natural values, so equal values
give equal keys in every run and under every partitioning, and no
shuffle is needed to assign them.  JSON keeps field names, so
``(x, null)`` and ``(null, x)`` differ.  Times are rendered as text
first (JSON alone keeps milliseconds only) and ``0.0`` is added to
doubles so that ``-0.0`` and ``0.0`` share a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def key_part(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.TimestampNTZType, T.TimestampType)):
        return c.cast("string")
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return c + F.lit(0.0)
    return c


def content_key(parts: list[tuple[str, Column, T.DataType]]) -> Column:
    """32-character hex key of named natural values."""
    fields = [key_part(c, dt).alias(name) for name, c, dt in parts]
    return F.md5(F.to_json(F.struct(*fields)))


def content_fingerprint(parts: list[tuple[str, Column, T.DataType]]) -> Column:
    """16-byte binary form of :func:`content_key`, for narrow join keys."""
    return F.unhex(content_key(parts))


def columns_key(df_schema: T.StructType, names: list[str]) -> Column:
    """Key of the named columns of a frame, typed by its schema."""
    types = {f.name: f.dataType for f in df_schema.fields}
    return content_key([(n, F.col(n), types[n]) for n in names])


def columns_fingerprint(df_schema: T.StructType, names: list[str]) -> Column:
    types = {f.name: f.dataType for f in df_schema.fields}
    return content_fingerprint([(n, F.col(n), types[n]) for n in names])
