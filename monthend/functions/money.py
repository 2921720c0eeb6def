"""Exact decimal arithmetic for money columns.

Ratios multiply before they divide, so the quotient Spark rounds is already
the final value, and Spark's decimal ``round`` rounds half away from zero.
NULL inputs give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from monthend.functions.rules import NET_REVENUE_RATIO, ShareRatio

MONEY = T.DecimalType(18, 2)
WHOLE_MONEY = T.DecimalType(18, 0)
MONEY_TOTAL = T.DecimalType(28, 2)
WHOLE_MONEY_TOTAL = T.DecimalType(28, 0)


def _int_literal(value: int) -> Column:
    digits = max(1, len(str(abs(value))))
    return F.lit(value).cast(T.DecimalType(digits, 0))


def apply_ratio(amount: Column, ratio: ShareRatio, scale: int = 2) -> Column:
    """``amount * numerator / denominator`` rounded half away from zero to ``scale`` places."""
    exact = amount * _int_literal(ratio.numerator) / _int_literal(ratio.denominator)
    return F.round(exact, scale).cast(T.DecimalType(18, scale))


def net_revenue(revenue: Column) -> Column:
    """Revenue without its included 5 percent, rounded half away from zero to whole units."""
    return apply_ratio(revenue, NET_REVENUE_RATIO, scale=0)


def money_sum(c: Column) -> Column:
    """SUM of a money column as ``decimal(28,2)``; NULLs skipped, NULL when all are NULL."""
    return F.sum(c).cast(MONEY_TOTAL)
