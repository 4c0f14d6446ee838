"""Ordered rule chains: the first condition that holds gives the status."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(rules: Sequence[tuple[Column, str]], default: str) -> Column:
    """Build ``CASE WHEN c1 THEN s1 WHEN c2 THEN s2 ... ELSE default END``.

    A condition that evaluates to NULL does not hold, exactly as in SQL.
    """
    if not rules:
        return F.lit(default)
    cond, status = rules[0]
    expr = F.when(cond, F.lit(status))
    for cond, status in rules[1:]:
        expr = expr.when(cond, F.lit(status))
    return expr.otherwise(F.lit(default))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time, however often ``use`` mentions it.

    Spark evaluates an expression anew at each mention inside conditions and lambda functions.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
