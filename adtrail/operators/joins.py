"""Join helpers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that are broadcast at most: some twenty megabytes of visitor ids.
LISTED_KEYS = 200_000


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str],
                   how: str = "inner", extra=None) -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; keeps the left key columns.

    Group keys in reports treat NULL as a value of its own, so matching a
    report row back to its group needs ``<=>`` rather than ``=``.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    conds = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    if extra is not None:
        conds.append(extra(left, renamed))
    cond = reduce(lambda a, b: a & b, conds) if conds else None
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def drop_unlisted(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Leave out rows whose ``key`` isn't in ``listed``, as far as that is cheap.

    Use it before a lookup by ``key`` that ignores such rows anyway.  If the list is too long
    to broadcast, all rows are returned: a join would bring a busy key's rows into one task.
    """
    keys = listed.select(key).distinct()
    if keys.count() > LISTED_KEYS:
        return rows
    return rows.join(F.broadcast(keys), key, "left_semi")
