"""Text cleaning that matches Python's ``str.strip`` and ``re`` rules.

Spark's one-argument ``trim`` removes only U+0020, while the feeds and
warehouse files carry tabs, newlines, no-break spaces and U+001F around
values.  ``strip_ws`` trims the full set of code points Python treats as
whitespace, entirely inside the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 code points Python's str.strip() removes:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f\x20"
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Java regex character class of the same whitespace set.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def strip_ws(col: Column | str) -> Column:
    """Remove Python whitespace from both ends of a string column."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def normalize_category(col: Column | str) -> Column:
    """Strip whitespace at both ends, then lower-case; null stays null."""
    return F.lower(strip_ws(col))


def clean_column_name(name: str) -> str:
    """Clean one column name: strip, lower-case, whitespace runs to ``_``,
    then every other non-word character to ``_``.

    ``Unit Price ($)`` becomes ``unit_price____``; ``Prénom`` keeps its
    accent because word characters are Unicode-aware.
    """
    out = name.strip().lower()
    out = re.sub(r"\s+", "_", out)
    return re.sub(r"[^\w]", "_", out)


def clean_name_expr(col: Column | str) -> Column:
    """Spark form of :func:`clean_column_name` for names held as data.

    Word characters are the Unicode letters, digits and the underscore.
    """
    c = F.lower(strip_ws(col))
    c = F.regexp_replace(c, WHITESPACE_CLASS + "+", "_")
    return F.regexp_replace(c, "[^\\p{L}\\p{N}_]", "_")


# The same whitespace set as a DuckDB expression, for SQL reference queries.
WHITESPACE_SQL = "||".join(f"chr({ord(ch)})" for ch in WHITESPACE)
