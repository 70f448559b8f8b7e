"""Column expressions shared by every operator: validity, currency and value equality.

All are built-in Spark expressions, so they stay inside whole-stage code generation and
plain comparisons such as ``end IS NULL OR end = m`` reach the Parquet scan as filters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPEN_END = _dt.date(9999, 12, 31)


def date_lit(value: _dt.date | None) -> Column:
    """A date literal; None becomes a typed NULL (a bare NULL literal has no type)."""
    return F.lit(value).cast("date") if value is not None else F.lit(None).cast("date")


def is_current(end: str | Column, marker: _dt.date | None) -> Column:
    """A version is current when its end is NULL or equals the open-end marker.

    With a NULL marker only NULL ends are current.  Never NULL itself.
    """
    e = F.col(end) if isinstance(end, str) else end
    if marker is None:
        return e.isNull()
    return e.isNull() | (e == date_lit(marker))


def is_tombstone(start: str | Column, end: str | Column) -> Column:
    """A version that ends before it starts (valid on no day).  NULL-safe: never NULL."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.coalesce(e < s, F.lit(False))


def valid_on(day: Column | _dt.date, start: str = "start_date", end: str = "end_date") -> Column:
    """True when the version covers ``day``: NULL start or start <= day, NULL end or end >= day,
    and the version is not a tombstone."""
    d = date_lit(day) if isinstance(day, _dt.date) else day
    s, e = F.col(start), F.col(end)
    return (s.isNull() | (s <= d)) & (e.isNull() | (e >= d)) & ~is_tombstone(s, e)


def comparable(col: Column, dtype: T.DataType) -> Column:
    """Rewrite a column so that null-safe equality compares it by value.

    Maps have no equality in Spark; they compare as their entries sorted by key, applied
    recursively through arrays and structs.
    """
    if isinstance(dtype, T.MapType):
        entries = F.map_entries(col)
        return F.array_sort(
            F.transform(
                entries,
                lambda e: F.struct(
                    comparable(e["key"], dtype.keyType).alias("key"),
                    comparable(e["value"], dtype.valueType).alias("value"),
                ),
            )
        )
    if isinstance(dtype, T.ArrayType) and has_map(dtype.elementType):
        return F.transform(col, lambda x: comparable(x, dtype.elementType))
    if isinstance(dtype, T.StructType) and has_map(dtype):
        return F.struct(*[comparable(col[f.name], f.dataType).alias(f.name) for f in dtype.fields])
    return col


def has_map(dtype: T.DataType) -> bool:
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.ArrayType):
        return has_map(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(has_map(f.dataType) for f in dtype.fields)
    return False


def values_struct(df: DataFrame, columns: list[str], prefix: str = "") -> Column:
    """The tracked values of a row as one struct, ready for null-safe comparison.

    ``<=>`` on structs treats NULL as equal to NULL field by field, NaN as equal to NaN and
    0.0 as equal to -0.0; arrays compare element by element in order.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return F.struct(*[comparable(F.col(prefix + c), types[prefix + c]).alias(c) for c in columns])
