"""Generic cleaning steps that apply to any table.

Every step is a pure ``DataFrame -> DataFrame`` function that only extends
the logical plan; chained together they collapse into one projection and one
filter, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.text import clean_column_name, strip_ws
from shelfwise.functions.time import ingestion_stamp

STAMP_COLUMN = "ingestion_timestamp"


def q(name: str) -> Column:
    """Reference a column by its exact name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Replace every struct column by its leaves, in place and in order.

    A nested field ``dimensions.width`` becomes ``dimensions<sep>width``;
    lists and scalars stay whole; an empty struct gives no column.  Raises
    when two leaves would get the same name.
    """
    cols: list[Column] = []
    names: list[str] = []

    def walk(path: list[str], dtype: T.DataType) -> None:
        if isinstance(dtype, T.StructType):
            for field in dtype.fields:
                walk(path + [field.name], field.dataType)
            return
        expr = q(path[0])
        for part in path[1:]:
            expr = expr.getField(part)
        name = sep.join(path)
        cols.append(expr.alias(name))
        names.append(name)

    for field in df.schema.fields:
        walk([field.name], field.dataType)
    dupes = sorted({n for n in names if names.count(n) > 1})
    if dupes:
        raise ValueError(f"flattening gives duplicate column names: {dupes}")
    return df.select(*cols)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Clean every column name (see ``clean_column_name``).

    Names are metadata, so they are computed on the Spark driver from the
    schema and no job runs.  Two columns that clean to the same name raise.
    """
    new = [clean_column_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, clean in zip(df.columns, new):
        if clean in seen:
            raise ValueError(
                f"columns {seen[clean]!r} and {old!r} both clean to {clean!r}"
            )
        seen[clean] = old
    return df.toDF(*new)


def trim_strings(df: DataFrame, null_text: str | None = None) -> DataFrame:
    """Strip Python whitespace from both ends of every string column.

    Numeric and boolean columns are untouched.  Nulls stay null unless
    ``null_text`` is given, in which case they become that text.
    """
    out = []
    for field in df.schema.fields:
        c = q(field.name)
        if isinstance(field.dataType, T.StringType):
            c = strip_ws(c)
            if null_text is not None:
                c = F.coalesce(c, F.lit(null_text))
        out.append(c.alias(field.name))
    return df.select(*out)


def stamp_ingestion(
    df: DataFrame, at: datetime | str | None = None, name: str = STAMP_COLUMN
) -> DataFrame:
    """Set ``name`` to one ISO-8601 UTC text for the whole batch.

    ``at`` may be a datetime or a ready stamp text; by default the time is
    taken now, once.  An existing column of that name is replaced.
    """
    stamp = at if isinstance(at, str) else ingestion_stamp(at)
    return df.withColumn(name, F.lit(stamp))


def drop_columns(
    df: DataFrame, names: Iterable[str], include_children: bool = False, sep: str = "_"
) -> DataFrame:
    """Drop the columns whose exact, case-sensitive name is listed.

    Absent names are ignored.  With ``include_children`` the flattened
    leaves of a listed struct (``meta<sep>barcode`` or ``meta.barcode``) go too.
    """
    names = set(names)

    def dropped(c: str) -> bool:
        if c in names:
            return True
        if include_children:
            return any(c.startswith(n + sep) or c.startswith(n + ".") for n in names)
        return False

    return df.select(*[q(c) for c in df.columns if not dropped(c)])


def incomplete_condition(df: DataFrame, columns: Iterable[str]) -> Column:
    """True for rows where every listed column present is neither null nor NaN."""
    types = {f.name: f.dataType for f in df.schema.fields}
    cond = F.lit(True)
    for name in columns:
        if name not in types:
            continue
        c = q(name)
        ok = c.isNotNull()
        if isinstance(types[name], (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(c)
        cond = cond & ok
    return cond


def drop_incomplete(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove rows where any listed column that exists is null or NaN.

    Empty strings survive.  ``isNotNull`` reaches a Parquet scan as a pushed
    filter, unlike ``na.drop``.
    """
    return df.where(incomplete_condition(df, columns))


def cleanse_table(
    df: DataFrame,
    at: datetime | str | None = None,
    passthrough_empty: bool = False,
    null_text: str | None = None,
) -> DataFrame:
    """Clean any table: normalise names, trim strings, stamp the batch.

    The row count never changes.  With ``passthrough_empty`` an empty table
    is returned as it came (raw names, no stamp); checking costs one job.
    """
    if passthrough_empty and df.isEmpty():
        return df
    return stamp_ingestion(trim_strings(normalize_column_names(df), null_text), at)
