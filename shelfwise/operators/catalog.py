"""Curating product catalogs from either feed shape.

Two feed shapes reach the catalog:

* the flat-rating feed, whose records carry ``rating`` as a number and
  ``stock`` as a count, with pictures in ``thumbnail`` and ``images``;
* the nested-rating feed, whose records carry ``rating`` as an object
  ``{rate, count}`` and a picture in ``image``.

``curate_catalog`` harmonises either shape to ``product_id``, ``rating_rate``
and ``rating_count``, prunes unwanted columns, keeps complete rows only,
normalises the category and adds the price tier, rating label and the run's
ingestion stamp.  The plan is one filter and one projection over the scan:
no shuffle, and no Python in the data path.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.labels import price_tier, price_tier_sql, rating_label, rating_label_sql
from shelfwise.functions.text import WHITESPACE_SQL as _WS
from shelfwise.functions.text import normalize_category
from shelfwise.functions.time import ingestion_stamp
from shelfwise.operators.cleaning import (
    STAMP_COLUMN,
    drop_columns,
    drop_incomplete,
    flatten_structs,
    q,
)
from shelfwise.sources.feeds import CATALOG_FEED, FEEDS, STORE_FEED, FeedSpec

# Columns the curated catalog never carries (exact, case-sensitive names).
CATALOG_DROP_COLUMNS = (
    "thumbnail",
    "images",
    "image",
    "reviews",
    "meta",
    "dimensions",
    "tags",
    "warrantyInformation",
    "shippingInformation",
    "returnPolicy",
    "availabilityStatus",
    "minimumOrderQuantity",
    "sku",
    "weight",
)

# A catalog row is complete when these hold a value.
REQUIRED_COLUMNS = ("price", "category", "rating_rate")

# Columns both feed shapes share after curation, in output order.
SHARED_COLUMNS = (
    "run_id",
    "fetched_at",
    "product_id",
    "title",
    "description",
    "category",
    "price",
    "rating_rate",
    "rating_count",
    "price_tier",
    "rating_label",
    STAMP_COLUMN,
)

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
            T.DoubleType, T.DecimalType)


def harmonize_products(df: DataFrame, feed: FeedSpec = CATALOG_FEED, sep: str = "_") -> DataFrame:
    """Give a feed's flattened fields the catalog's names, in place.

    ``feed.columns`` says which field becomes which column; fields it doesn't
    name keep theirs.  Names are exact.  Two fields that end up as one column raise.
    """
    names = {field.replace(".", sep): column for field, column in feed.columns.items()}
    renamed = df.select(*[q(c).alias(names.get(c, c)) for c in df.columns])
    repeated = sorted({c for c in renamed.columns if renamed.columns.count(c) > 1})
    if repeated:
        raise ValueError(f"several fields of the feed become {repeated}")
    return renamed


def check_catalog_columns(df: DataFrame) -> None:
    """Fail before any write unless price, category and rating_rate exist
    and price and rating_rate are numeric.  Reads the schema only."""
    types = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c in REQUIRED_COLUMNS if c not in types]
    if missing:
        raise ValueError(f"catalog feed lacks required columns: {missing}")
    for name in ("price", "rating_rate"):
        if not isinstance(types[name], _NUMERIC):
            raise TypeError(f"catalog column {name!r} is {types[name].simpleString()}, "
                            "not numeric")


def curate_catalog(
    df: DataFrame,
    at: datetime | str | None = None,
    sep: str = "_",
    drop: tuple[str, ...] = CATALOG_DROP_COLUMNS,
    include_children: bool = False,
    feed: FeedSpec = CATALOG_FEED,
) -> DataFrame:
    """Curate the records of a feed, as its specification names them, into the catalog.

    Output: the surviving input columns in their order (category cleaned in
    place), then ``price_tier``, ``rating_label`` and ``ingestion_timestamp``.
    Only rows with price and rating_rate neither null nor NaN and category
    not null remain; repeated rows stay.  Struct leaves of ``meta`` and
    ``dimensions`` are kept unless ``include_children`` is set.
    """
    stamp = at if isinstance(at, str) else ingestion_stamp(at)
    flat = harmonize_products(flatten_structs(df, sep), feed, sep)
    pruned = drop_columns(flat, drop, include_children=include_children, sep=sep)
    check_catalog_columns(pruned)
    kept = drop_incomplete(pruned, REQUIRED_COLUMNS)
    out = [
        normalize_category(q(c)).alias(c) if c == "category" else q(c)
        for c in kept.columns
        if c != STAMP_COLUMN
    ]
    return kept.select(
        *out,
        price_tier("price").alias("price_tier"),
        rating_label("rating_rate").alias("rating_label"),
        F.lit(stamp).alias(STAMP_COLUMN),
    )


def curate_product_records(records: DataFrame, at: datetime | str | None = None) -> DataFrame:
    """Curate landed flat-rating catalog records (one row per kept record)."""
    return curate_catalog(records, at)


def curate_store_records(records: DataFrame, at: datetime | str | None = None) -> DataFrame:
    """Curate landed nested-rating store records (one row per kept record)."""
    return curate_catalog(records, at, feed=STORE_FEED)


def curate_all_feeds(
    product_records: DataFrame,
    store_records: DataFrame,
    at: datetime | str | None = None,
) -> DataFrame:
    """Curate both feed shapes separately and union them by name.

    Each shape keeps its own rules; the result has ``source`` ('catalog' or
    'store') and the columns both shapes share.  One stamp covers the run.
    The union is a plain ``Union`` node: both scans run side by side.
    """
    stamp = at if isinstance(at, str) else ingestion_stamp(at)
    parts = []
    for source, records in (("catalog", product_records), ("store", store_records)):
        curated = curate_catalog(records, stamp, feed=FEEDS[source])
        parts.append(curated.select(F.lit(source).alias("source"),
                                    *[q(c) for c in SHARED_COLUMNS]))
    return parts[0].unionByName(parts[1])


# Reference SQL (DuckDB) for the curated catalog records, all columns but the
# run stamp, which is the time of the run.
CURATED_PRODUCT_RECORDS_SQL = f"""
SELECT run_id, page, position, fetched_at, landed_at, id AS product_id, title, description,
       lower(trim(category, {_WS})) AS category, price, discountPercentage,
       rating AS rating_rate, stock AS rating_count, brand,
       dimensions.width AS dimensions_width, dimensions.height AS dimensions_height,
       dimensions.depth AS dimensions_depth, meta.createdAt AS meta_createdAt,
       meta.updatedAt AS meta_updatedAt, meta.barcode AS meta_barcode,
       meta.qrCode AS meta_qrCode,
       {price_tier_sql('price')} AS price_tier, {rating_label_sql('rating')} AS rating_label
FROM product_records
WHERE price IS NOT NULL AND NOT isnan(price) AND category IS NOT NULL
  AND rating IS NOT NULL AND NOT isnan(rating)
"""

CURATED_STORE_RECORDS_SQL = f"""
SELECT run_id, position, fetched_at, id AS product_id, title, price, description,
       lower(trim(category, {_WS})) AS category, rating.rate AS rating_rate,
       rating.count AS rating_count,
       {price_tier_sql('price')} AS price_tier, {rating_label_sql('rating.rate')} AS rating_label
FROM store_records
WHERE price IS NOT NULL AND NOT isnan(price) AND category IS NOT NULL
  AND rating.rate IS NOT NULL AND NOT isnan(rating.rate)
"""

CURATED_ALL_FEEDS_SQL = f"""
SELECT 'catalog' AS source, run_id, fetched_at, product_id, title, description, category,
       price, rating_rate, rating_count, price_tier, rating_label
FROM ({CURATED_PRODUCT_RECORDS_SQL})
UNION ALL
SELECT 'store' AS source, run_id, fetched_at, product_id, title, description, category,
       price, rating_rate, rating_count, price_tier, rating_label
FROM ({CURATED_STORE_RECORDS_SQL})
"""
