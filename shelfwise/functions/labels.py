"""Business labels for prices and ratings.

The bands follow the catalog's rules: a price below 20 is ``budget``, 20 to
100 inclusive ``mid-range`` and above 100 ``premium``; a rating below 3 is
``low``, from 3 up to but not including 4 ``medium`` and otherwise ``high``.
Neither label checks its range, so a negative price is ``budget`` and
Infinity ``premium``.  Null and NaN give null: Spark orders NaN above every
number, so a bare ``otherwise`` would label it silently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUDGET_BELOW = 20.0
MID_RANGE_UP_TO = 100.0
LOW_BELOW = 3.0
MEDIUM_BELOW = 4.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _missing(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def price_tier(col: Column | str) -> Column:
    p = _col(col).cast("double")
    return (
        F.when(_missing(p), F.lit(None).cast("string"))
        .when(p < BUDGET_BELOW, "budget")
        .when(p <= MID_RANGE_UP_TO, "mid-range")
        .otherwise("premium")
    )


def rating_label(col: Column | str) -> Column:
    r = _col(col).cast("double")
    return (
        F.when(_missing(r), F.lit(None).cast("string"))
        .when(r < LOW_BELOW, "low")
        .when(r < MEDIUM_BELOW, "medium")
        .otherwise("high")
    )


def price_tier_sql(expr: str) -> str:
    """The price tier as a SQL CASE, for reference queries on clean input."""
    return (f"CASE WHEN {expr} < 20 THEN 'budget' WHEN {expr} <= 100 THEN 'mid-range' "
            f"ELSE 'premium' END")


def rating_label_sql(expr: str) -> str:
    """The rating label as a SQL CASE, for reference queries on clean input."""
    return f"CASE WHEN {expr} < 3 THEN 'low' WHEN {expr} < 4 THEN 'medium' ELSE 'high' END"
