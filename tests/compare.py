"""Compare a Spark result with SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duck(sql: str, root: str):
    """Run ``sql`` in DuckDB with every table of ``root`` as a view.

    Returns (column names, rows) with NULL as None and NaN as NaN.
    """
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat()
    if hasattr(v, "asDict"):
        return tuple((k, _canon(x)) for k, x in v.asDict().items())
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _canon(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _canon(x)) for k, x in v.asDict().items())
    if isinstance(v, (bool,)):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (int,)) or type(v).__name__.startswith(("int", "uint")):
        return int(v)
    if type(v).__name__.startswith("float"):
        return _canon(float(v))
    if type(v).__name__ == "bool_":
        return bool(v)
    return v


def rows_of_spark(df, ignore=()):
    cols = [c for c in df.columns if c not in ignore]
    return cols, [tuple(_canon(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(result, ignore=()):
    names, rows = result
    keep = [i for i, c in enumerate(names) if c not in ignore]
    return [names[i] for i in keep], [tuple(_canon(r[i]) for i in keep) for r in rows]


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def assert_same(spark_df, sql: str, root: str, ignore=()):
    """Rows of ``spark_df`` equal the rows of ``sql``, as multisets."""
    scols, srows = rows_of_spark(spark_df, ignore)
    dcols, drows = rows_of_duck(duck(sql, root), ignore)
    assert scols == dcols, (scols, dcols)
    srows.sort(key=_key)
    drows.sort(key=_key)
    assert len(srows) == len(drows), (len(srows), len(drows))
    for a, b in zip(srows, drows):
        assert a == b, (a, b)
    return len(srows)
