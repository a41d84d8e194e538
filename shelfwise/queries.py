"""Ready-made queries over a dataset folder: each takes (spark, root).

``root`` is a folder holding one ``<table>.parquet`` per input table.  These
wrappers only read the tables a job needs and call the library function,
so the same jobs run unchanged on any folder laid out that way.
"""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfwise.checkpoints import checkpoint_dir
from shelfwise.operators import (
    approx,
    catalog,
    graph,
    privacy,
    products,
    quality,
    reports,
    reviews,
    similarity,
)
from shelfwise.plans import  night_recovery, publish, table_load
from shelfwise.sources import csv_objects, feeds, targets
from shelfwise.tables import read_table, table_path


def curate_product_records(spark: SparkSession, root: str) -> DataFrame:
    """Curate landed flat-rating catalog records (one row per kept record)."""
    return catalog.curate_product_records(read_table(spark, root, "product_records"))


def curate_store_records(spark: SparkSession, root: str) -> DataFrame:
    """Curate landed nested-rating store records (one row per kept record)."""
    return catalog.curate_store_records(read_table(spark, root, "store_records"))


def curate_all_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Curate both feed shapes separately and union them by name."""
    return catalog.curate_all_feeds(read_table(spark, root, "product_records"),
                                    read_table(spark, root, "store_records"))


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_records")


def _curated(spark: SparkSession, root: str) -> DataFrame:
    return catalog.curate_product_records(_records(spark, root))


def _latest(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return products.latest_product_state(_records(spark, root), extra)


def dedup_landed_rows(spark, root):
    """One row per (run_id, page, position): exact repeated landings go."""
    return products.dedup_landed_rows(_records(spark, root))


def latest_product_state(spark, root):
    """Each catalog product's latest fetched record, with cleaned category and labels."""
    return _latest(spark, root)


def price_change_events(spark, root):
    """Nights on which an id's nightly price differs from its previous priced night."""
    return products.price_change_events(_records(spark, root))


def tier_migrations(spark, root):
    """Nights on which an id's nightly price tier differs from its previous priced night."""
    return products.tier_migrations(_records(spark, root))


def rolling_price_average(spark, root):
    """Each id's nightly price with its mean over the last seven priced nights."""
    return products.rolling_price_average(_records(spark, root))


def product_history_scd2(spark, root):
    """Versioned history of each product's (category, price)."""
    return products.product_history_scd2(_records(spark, root))


def category_price_index(spark, root):
    """Chained nightly price index per cleaned category, from matched products."""
    return products.category_price_index(_records(spark, root))


def product_lifecycle(spark, root):
    """First and last listed night, nights listed and disappearances per product."""
    return products.product_lifecycle(_records(spark, root))


def catalog_daily_diff(spark, root):
    """Per night: products listed, new, removed and repriced against the previous night."""
    return products.catalog_daily_diff(_records(spark, root))


def stock_out_nights(spark, root):
    """Out-of-stock nights and the longest unbroken stretch of them per product."""
    return products.stock_out_nights(_records(spark, root))


def duplicate_listings(spark, root):
    """(run_id, product_id) holding two or more distinct (page, position) places."""
    return products.duplicate_listings(_records(spark, root))


def tier_counts_by_category(spark, root):
    """Rows and distinct products per night, cleaned category and price tier."""
    return reports.tier_counts_by_category(_curated(spark, root))


def rating_label_counts(spark, root):
    """Rows and mean rating per night and rating label."""
    return reports.rating_label_counts(_curated(spark, root))


def premium_share_trend(spark, root):
    """Nightly share of premium rows and its trailing mean over seven nights present."""
    return reports.premium_share_trend(_curated(spark, root))


def store_tier_counts(spark, root):
    """Curated store rows and distinct products per night, category and tier."""
    return reports.store_tier_counts(
        catalog.curate_store_records(read_table(spark, root, "store_records")))


def run_row_counts(spark, root):
    """Rows read, kept by curation and dropped as incomplete, per landed run."""
    return reports.run_row_counts(_records(spark, root))


def late_landing_report(spark, root):
    """Per fetch night: all rows, rows landed 24 hours or more late, worst delay."""
    return reports.late_landing_report(_records(spark, root))


def availability_mismatch(spark, root):
    """Records whose availability status contradicts their stock level."""
    return reports.availability_mismatch(_records(spark, root))


def tag_product_counts(spark, root):
    """Per tag: distinct products that ever carried it and rows carrying it."""
    return reports.tag_product_counts(_records(spark, root))


def category_price_summary(spark, root):
    """Count, min, max, mean and exact median of current prices per category."""
    return reports.category_price_summary(_latest(spark, root))


def top_rated_per_category(spark, root):
    """The five best-rated current products of each category (rating desc, id asc)."""
    return reports.top_rated_per_category(_latest(spark, root))


def tier_rollup(spark, root):
    """Products per (category, tier), per category and in total (ROLLUP)."""
    return reports.tier_rollup(_latest(spark, root))


def brand_category_cube(spark, root):
    """Products and mean price over every grouping set of (brand, category)."""
    return reports.brand_category_cube(_latest(spark, root, ("brand",)))


def price_outliers_by_category(spark, root):
    """Current products whose robust z-score of price exceeds 3.5 in absolute value."""
    return reports.price_outliers_by_category(_latest(spark, root))


def category_spelling_variants(spark, root):
    """Raw category spellings behind each cleaned category, with row counts."""
    return reports.category_spelling_variants(_records(spark, root))


def explode_reviews(spark, root):
    """Distinct (product_id, review_date, rating, comment, reviewer_name, reviewer_email)."""
    return reviews.explode_reviews(_records(spark, root))


def review_vs_listed_rating(spark, root):
    """Listed rating of each current product against the mean of its reviews."""
    return reviews.review_vs_listed_rating(reviews.explode_reviews(_records(spark, root)),
                                           _latest(spark, root))


def reviewer_activity(spark, root):
    """Per normalised reviewer e-mail: reviews, products, first and last review."""
    return reviews.reviewer_activity(reviews.explode_reviews(_records(spark, root)))


def reviews_per_day(spark, root):
    """Distinct reviews and their mean rating per UTC day written."""
    return reviews.reviews_per_day(reviews.explode_reviews(_records(spark, root)))


def review_rating_by_category(spark, root):
    """Distinct reviews averaged per current cleaned category of the product."""
    return reviews.review_rating_by_category(reviews.explode_reviews(_records(spark, root)),
                                             _latest(spark, root))


def column_null_profile(spark, root):
    """Per top-level column: rows, nulls, NaNs (doubles) and blank strings."""
    return quality.column_null_profile(_records(spark, root))


def sku_conflicts(spark, root):
    """Stock-keeping codes carried by two or more distinct products."""
    return quality.sku_conflicts(_records(spark, root))


def barcode_conflicts(spark, root):
    """Barcodes carried by two or more distinct products."""
    return quality.barcode_conflicts(_records(spark, root))


def duplicate_product_clusters(spark, root):
    """Product ids linked, directly or through others, by a shared sku or barcode."""
    return graph.duplicate_product_clusters(_records(spark, root))


# Feed pages.

def _pages(spark, root):
    return read_table(spark, root, "feed_pages")


def quarantine_feed_pages(spark, root):
    """Every page that cannot yield records, with the first reason that applies."""
    return feeds.quarantine_feed_pages(feeds.read_bodies(_pages(spark, root)))


def land_feed_records(spark, root):
    """Usable catalog pages unwrapped and flattened, one row per record."""
    return feeds.land_feed_records(feeds.read_bodies(_pages(spark, root)))


def pagination_completeness(spark, root):
    """Per run: pages, failed pages, records received and the total the feed claims."""
    return feeds.pagination_completeness(feeds.read_bodies(_pages(spark, root)))


def fetch_run_outcomes(spark, root):
    """Per feed and UTC day of a run's start: runs, failed runs, first passing and last run."""
    return feeds.fetch_run_outcomes(feeds.read_bodies(_pages(spark, root)))


def feed_column_order(spark, root):
    """First-seen flattened column order of every catalog run whose pages all pass."""
    return feeds.record_key_order(_pages(spark, root))


def feed_schema_drift(spark, root):
    """Record keys that appear or vanish in a passing run against the previous passing run."""
    return feeds.feed_schema_drift(_pages(spark, root))


def _published(spark, root, feed):
    """Publish a feed into the checkpoint folder and read the file back."""
    bucket = f"{checkpoint_dir(spark)}/publish-{uuid.uuid4().hex}"
    result = publish.publish_feed(spark, _pages(spark, root), bucket, feed)
    return publish.read_published(spark, result.uri, feed)


def publish_catalog_feed(spark, root):
    """The published file of the latest fully passing catalog run."""
    return _published(spark, root, "catalog")


def publish_store_feed(spark, root):
    """The published file of the latest fully passing store run."""
    return _published(spark, root, "store")


# Inventory objects.

def _objects(spark, root):
    return read_table(spark, root, "inventory_files")


def csv_cells(spark, root):
    """One row per field of every data record, with the raw header of its position."""
    return csv_objects.csv_cells(_objects(spark, root))


def infer_csv_column_types(spark, root):
    """Inferred type per object and header position, from that object's values."""
    return csv_objects.infer_csv_column_types(_objects(spark, root))


def inventory_header_variants(spark, root):
    """How raw header spellings map to clean names, with the objects using each."""
    return csv_objects.inventory_header_variants(_objects(spark, root))


def detect_header_collisions(spark, root):
    """Objects where two header positions clean to the same name, with those positions."""
    return csv_objects.detect_header_collisions(_objects(spark, root))


def quarantine_inventory_rows(spark, root):
    """Zero-byte objects and records with more fields than their header."""
    return csv_objects.quarantine_inventory_rows(_objects(spark, root))


def inventory_load_audit(spark, root):
    """Per object: data records, quarantined records, rows loaded, and emptiness."""
    return csv_objects.inventory_load_audit(_objects(spark, root))


def duplicate_inventory_objects(spark, root):
    """Objects whose non-empty body is identical to another object's body."""
    return csv_objects.duplicate_inventory_objects(_objects(spark, root))


def inventory_type_drift(spark, root):
    """Objects whose values in a column do not fit the type that column usually holds."""
    return csv_objects.inventory_type_drift(_objects(spark, root))


def resolve_db_targets(spark, root):
    """Host, port, table and address each configured target connects to."""
    return targets.resolve_db_targets(read_table(spark, root, "db_targets"))


# Catalog jobs.


# Approximate, similarity and learned queries.

def approx_distinct_products_by_category(spark, root):
    """Estimated distinct products per night and category (HyperLogLog++, 1% error)."""
    return approx.approx_distinct_products_by_category(_curated(spark, root))


def approx_price_quantiles(spark, root):
    """Estimated median, 90th and 99th percentile price per category, exact row count."""
    return approx.approx_price_quantiles(_curated(spark, root))


def near_duplicate_titles(spark, root):
    """Pairs of products (product_a < product_b) whose title word sets have Jaccard >=
    threshold.
    """
    return similarity.near_duplicate_titles(_latest(spark, root))


def recover_feed_nights(spark, root):
    """The newest passing page of every url and night from all attempts."""
    return night_recovery.recover_nights(spark, _pages(spark, root), f"{checkpoint_dir(spark)}/nights-{uuid.uuid4().hex}")
