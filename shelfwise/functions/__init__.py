"""Column expressions shared by the jobs: text cleaning, labels and time."""

from shelfwise.functions.labels import price_tier, rating_label
from shelfwise.functions.text import (
    WHITESPACE,
    clean_column_name,
    clean_name_expr,
    normalize_category,
    strip_ws,
)
from shelfwise.functions.time import hours_between, ingestion_stamp, utc_date

__all__ = [
    "WHITESPACE",
    "clean_column_name",
    "clean_name_expr",
    "hours_between",
    "ingestion_stamp",
    "normalize_category",
    "price_tier",
    "rating_label",
    "strip_ws",
    "utc_date",
]
