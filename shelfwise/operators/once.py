"""Evaluate expensive column expressions once per row.

Catalyst pushes a filter below the projection that defines the columns it
tests, copying the defining expression into the filter; it also inlines an
expression into every place a later projection uses it.  For a cheap
expression that is harmless, but for parsing a whole JSON document it means
parsing it several times.  Columns added through ``with_once`` are produced
by a one-row ``inline`` generator: later filters and projections refer to its
output and cannot copy the expression past it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` with the given columns added, each expression evaluated once per row."""
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    keep = [F.col(f"`{c}`") for c in df.columns if c not in columns]
    return df.select(*keep, F.inline(F.array(packed)))
