"""One row per key by a multi-column order, as a skew-safe aggregate.

``DISTINCT ON (key) ... ORDER BY key, a DESC, b ...`` keeps the first row of
each key.  A window with ``row_number`` would do the same but needs every row
of a key in one task, and a single tracker id can hold a tenth of all visits.
Instead the order is encoded into a struct whose natural ordering is the
requested one, and ``min`` of that struct is taken per key.  ``min`` is a
partial aggregate: each map task reduces its rows to one per key before the
shuffle, so a hot key costs one row per map task, not one task for all rows.

Struct ordering puts NULL fields first, so every order column contributes a
NULL flag followed by the value.  Descending order on numbers, dates and
timestamps is expressed by negating the value; text can only be ordered
ascending, which is all the attribution rules need.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adtrail.functions.expressions import ntz_micros


@dataclass(frozen=True)
class Order:
    """One sort column: name, direction and NULL placement."""

    column: str
    descending: bool = False
    nulls_last: bool = True

    @staticmethod
    def asc(column: str, nulls_last: bool = True) -> "Order":
        return Order(column, False, nulls_last)

    @staticmethod
    def desc(column: str, nulls_last: bool = False) -> "Order":
        return Order(column, True, nulls_last)


def sort_columns(order: list[Order], backwards: bool = False) -> list[Column]:
    """``order`` as sort columns; ``backwards`` puts the first row last."""
    return [getattr(F, f"{'desc' if o.descending != backwards else 'asc'}_nulls_"
                       f"{'last' if o.nulls_last != backwards else 'first'}")(o.column)
            for o in order]


def _negated(c: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.TimestampNTZType):
        return -ntz_micros(c)
    if isinstance(data_type, T.TimestampType):
        return -F.unix_micros(c)
    if isinstance(data_type, T.DateType):
        return F.datediff(F.lit("1970-01-01").cast("date"), c)
    if isinstance(data_type, T.NumericType):
        return -c
    raise TypeError(f"descending order is not supported for {data_type.simpleString()}")


def order_struct(df: DataFrame, order: list[Order], payload: list[str]) -> Column:
    """A struct whose ascending order is ``order``, carrying ``payload`` columns."""
    types = {f.name: f.dataType for f in df.schema.fields}
    fields = []
    for i, o in enumerate(order):
        c = F.col(o.column)
        flag = c.isNull() if o.nulls_last else c.isNotNull()
        value = _negated(c, types[o.column]) if o.descending else c
        fields += [flag.alias(f"_o{i}f"), value.alias(f"_o{i}v")]
    fields += [F.col(p).alias(f"_p_{p}") for p in payload]
    return F.struct(*fields)


def pick_first(df: DataFrame, keys: list[str], order: list[Order],
               payload: list[str] | None = None, last: bool = False) -> DataFrame:
    """Keep, per distinct ``keys`` (NULL is a key value), the first row by ``order``.

    Returns ``keys`` followed by ``payload`` (default: every other column).
    Rows equal in all order columns are broken by the payload columns, so the
    result is deterministic.  ``last`` keeps the last row by ``order`` instead.
    """
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    pick = F.max if last else F.min
    # Ascending columns stand in the order as they are and aren't sent twice.
    sent = {o.column: f"_o{i}v" for i, o in enumerate(order) if not o.descending}
    others = [p for p in payload if p not in sent]
    best = df.groupBy(*keys).agg(pick(order_struct(df, order, others)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{sent.get(p, f'_p_{p}')}").alias(p) for p in payload])
