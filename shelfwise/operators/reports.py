"""Counts, summaries and rankings over the curated catalog.

All reports aggregate with ``groupBy``/``rollup``/``cube``, which combine
partially on the map side, so skewed categories and the featured product are
reduced before the shuffle.  Windows run only over already-aggregated rows
(one per night, or the few candidates of a salted top-k).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import WHITESPACE_SQL as _WS
from shelfwise.functions.text import normalize_category
from shelfwise.functions.time import hours_between, utc_date
from shelfwise.operators.catalog import CURATED_PRODUCT_RECORDS_SQL, CURATED_STORE_RECORDS_SQL
from shelfwise.operators.products import LANDING_KEY, LATEST_PRODUCT_STATE_SQL, finite_positive
from shelfwise.operators.topk import top_k_per_group

_NIGHT_SQL = "CAST(timezone('UTC', fetched_at) AS DATE)"
_CURATED_ONCE_SQL = f"SELECT DISTINCT ON (run_id, page, position) * FROM ({CURATED_PRODUCT_RECORDS_SQL})"


def curated_once(curated: DataFrame, columns: tuple[str, ...] = ()) -> DataFrame:
    """Curated rows with exact repeated landings counted once, keeping ``columns``.

    Copies of one landing key are identical, so a ``distinct`` over the key
    and the few needed columns removes them with a hash aggregation that
    combines map-side, instead of carrying whole rows through a sort.
    """
    if not columns:
        return curated.dropDuplicates(list(LANDING_KEY))
    return curated.select(*LANDING_KEY, *columns).distinct()


def tier_counts_by_category(curated: DataFrame) -> DataFrame:
    """Rows and distinct products per night, cleaned category and price tier."""
    return (curated_once(curated, ("fetched_at", "category", "price_tier", "product_id"))
            .groupBy(utc_date("fetched_at").alias("night"), "category", "price_tier")
            .agg(F.count("*").alias("n_rows"),
                 F.countDistinct("product_id").alias("n_products")))


TIER_COUNTS_BY_CATEGORY_SQL = f"""
SELECT {_NIGHT_SQL} AS night, category, price_tier, count(*) AS n_rows,
       count(DISTINCT product_id) AS n_products
FROM ({_CURATED_ONCE_SQL}) GROUP BY ALL
"""


def rating_label_counts(curated: DataFrame) -> DataFrame:
    """Rows and mean rating per night and rating label."""
    return (curated_once(curated, ("fetched_at", "rating_label", "rating_rate"))
            .groupBy(utc_date("fetched_at").alias("night"), "rating_label")
            .agg(F.count("*").alias("n_rows"), F.avg("rating_rate").alias("avg_rating")))


RATING_LABEL_COUNTS_SQL = f"""
SELECT {_NIGHT_SQL} AS night, rating_label, count(*) AS n_rows, avg(rating_rate) AS avg_rating
FROM ({_CURATED_ONCE_SQL}) GROUP BY ALL
"""


def premium_share_trend(curated: DataFrame, nights: int = 7) -> DataFrame:
    """Nightly share of premium rows and its trailing mean over ``nights`` nights present."""
    per_night = (curated_once(curated, ("fetched_at", "price_tier"))
                 .groupBy(utc_date("fetched_at").alias("night"))
                 .agg(F.count("*").alias("n_rows"),
                      F.avg((F.col("price_tier") == "premium").cast("double")).alias("premium_share")))
    # One row per calendar night: the global window is small by construction.
    w = Window.orderBy("night").rowsBetween(-(nights - 1), 0)
    return per_night.select("night", "n_rows", "premium_share",
                            F.avg("premium_share").over(w).alias("share_avg_7"),
                            F.count("premium_share").over(w).cast("int").alias("n_window"))


PREMIUM_SHARE_TREND_SQL = f"""
WITH n AS (SELECT {_NIGHT_SQL} AS night, count(*) AS n_rows,
                  avg(CASE WHEN price_tier = 'premium' THEN 1.0 ELSE 0.0 END) AS premium_share
           FROM ({_CURATED_ONCE_SQL}) GROUP BY ALL)
SELECT night, n_rows, premium_share, avg(premium_share) OVER w AS share_avg_7,
       CAST(count(*) OVER w AS INTEGER) AS n_window
FROM n WINDOW w AS (ORDER BY night ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def store_tier_counts(curated_store: DataFrame) -> DataFrame:
    """Curated store rows and distinct products per night, category and tier."""
    return (curated_store.groupBy(utc_date("fetched_at").alias("night"), "category", "price_tier")
            .agg(F.count("*").alias("n_rows"), F.countDistinct("product_id").alias("n_products")))


STORE_TIER_COUNTS_SQL = f"""
SELECT {_NIGHT_SQL} AS night, category, price_tier, count(*) AS n_rows,
       count(DISTINCT product_id) AS n_products
FROM ({CURATED_STORE_RECORDS_SQL}) GROUP BY ALL
"""


def run_row_counts(records: DataFrame) -> DataFrame:
    """Rows read, kept by curation and dropped as incomplete, per landed run."""
    kept = (F.col("price").isNotNull() & ~F.isnan("price") & F.col("category").isNotNull()
            & F.col("rating").isNotNull() & ~F.isnan("rating"))
    counts = records.groupBy("run_id").agg(F.count("*").alias("rows_read"),
                                           F.count_if(kept).alias("rows_kept"))
    return counts.withColumn("rows_dropped", F.col("rows_read") - F.col("rows_kept"))


RUN_ROW_COUNTS_SQL = """
SELECT run_id, count(*) AS rows_read,
       count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price) AND category IS NOT NULL
                        AND rating IS NOT NULL AND NOT isnan(rating)) AS rows_kept,
       count(*) - count(*) FILTER (WHERE price IS NOT NULL AND NOT isnan(price)
                        AND category IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating))
         AS rows_dropped
FROM product_records GROUP BY run_id
"""


def late_landing_report(records: DataFrame, late_hours: float = 24.0) -> DataFrame:
    """Per fetch night: all rows, rows landed ``late_hours`` or more late, worst delay."""
    delay = hours_between("fetched_at", "landed_at")
    return records.groupBy(utc_date("fetched_at").alias("night")).agg(
        F.count("*").alias("n_rows"),
        F.count_if(delay >= late_hours).alias("late_rows"),
        F.max(delay).alias("max_delay_hours"))


LATE_LANDING_REPORT_SQL = f"""
SELECT {_NIGHT_SQL} AS night, count(*) AS n_rows,
       count(*) FILTER (WHERE landed_at >= fetched_at + INTERVAL 24 HOUR) AS late_rows,
       max(epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0 AS max_delay_hours
FROM product_records GROUP BY ALL
"""


def availability_mismatch(records: DataFrame) -> DataFrame:
    """Records whose availability status contradicts their stock level.

    The filter runs before de-duplication, so only flagged rows shuffle.
    """
    status, stock = F.col("availabilityStatus"), F.col("stock")
    bad = stock.isNotNull() & (
        ((status == "Out of Stock") & (stock > 0))
        | (status.isin("In Stock", "Low Stock") & (stock == 0)))
    return (records.where(bad)
            .select("run_id", "page", "position", F.col("id").alias("product_id"),
                    "availabilityStatus", "stock")
            .distinct())


AVAILABILITY_MISMATCH_SQL = """
SELECT DISTINCT ON (run_id, page, position) run_id, page, position, id AS product_id,
       availabilityStatus, stock
FROM product_records
WHERE stock IS NOT NULL AND ((availabilityStatus = 'Out of Stock' AND stock > 0)
   OR (availabilityStatus IN ('In Stock', 'Low Stock') AND stock = 0))
"""


def tag_product_counts(records: DataFrame) -> DataFrame:
    """Per tag: distinct products that ever carried it and rows carrying it."""
    tagged = (records.where(F.col("id").isNotNull() & F.col("tags").isNotNull())
              .select("id", "run_id", "page", "position", F.explode("tags").alias("tag"))
              .where(F.col("tag").isNotNull()))
    return tagged.groupBy("tag").agg(
        F.countDistinct("id").alias("n_products"),
        F.countDistinct("run_id", "page", "position").alias("n_rows"))


TAG_PRODUCT_COUNTS_SQL = """
SELECT tag, count(DISTINCT id) AS n_products, count(DISTINCT (run_id, page, position)) AS n_rows
FROM (SELECT id, run_id, page, position, unnest(tags) AS tag
      FROM product_records WHERE id IS NOT NULL AND tags IS NOT NULL)
WHERE tag IS NOT NULL GROUP BY tag
"""


def _priced_current(latest: DataFrame) -> DataFrame:
    return latest.where(finite_positive(F.col("price")) & F.col("category").isNotNull())


def category_price_summary(latest: DataFrame) -> DataFrame:
    """Count, min, max, mean and exact median of current prices per category.

    ``median`` keeps a value-to-count map per group and merges it map-side,
    so a large category never collects its raw rows in one task.
    """
    return _priced_current(latest).groupBy("category").agg(
        F.count("*").alias("n_products"), F.min("price").alias("min_price"),
        F.max("price").alias("max_price"), F.avg("price").alias("avg_price"),
        F.median("price").alias("median_price"))


_PRICED_CURRENT_SQL = f"""
SELECT * FROM ({LATEST_PRODUCT_STATE_SQL})
WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0 AND price < 'Infinity'::DOUBLE
  AND category IS NOT NULL
"""

CATEGORY_PRICE_SUMMARY_SQL = f"""
SELECT category, count(*) AS n_products, min(price) AS min_price, max(price) AS max_price,
       avg(price) AS avg_price, median(price) AS median_price
FROM ({_PRICED_CURRENT_SQL}) GROUP BY category
"""


def top_rated_per_category(latest: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-rated current products of each category (rating desc, id asc)."""
    rated = latest.where(F.col("rating").isNotNull() & ~F.isnan("rating")
                         & F.col("category").isNotNull())
    top = top_k_per_group(rated, ["category"], [F.col("rating").desc(), F.col("product_id").asc()], k)
    return top.select("category", "rank", "product_id", "title", "rating")


TOP_RATED_PER_CATEGORY_SQL = f"""
SELECT category, rank, product_id, title, rating FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY rating DESC, product_id)
                 AS INTEGER) AS rank
  FROM ({LATEST_PRODUCT_STATE_SQL})
  WHERE rating IS NOT NULL AND NOT isnan(rating) AND category IS NOT NULL)
WHERE rank <= 5
"""


def _complete_current(latest: DataFrame) -> DataFrame:
    return latest.where(F.col("price_tier").isNotNull() & F.col("rating_label").isNotNull()
                        & F.col("category").isNotNull())


def tier_rollup(latest: DataFrame) -> DataFrame:
    """Products per (category, tier), per category and in total (ROLLUP)."""
    rolled = _complete_current(latest).rollup("category", "price_tier").agg(
        F.count("*").alias("n_products"), F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "category")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "category", "price_tier", "n_products")


_COMPLETE_CURRENT_SQL = f"""
SELECT * FROM ({LATEST_PRODUCT_STATE_SQL})
WHERE price_tier IS NOT NULL AND rating_label IS NOT NULL AND category IS NOT NULL
"""

TIER_ROLLUP_SQL = f"""
SELECT CASE grouping(category, price_tier) WHEN 0 THEN 'detail' WHEN 1 THEN 'category'
       ELSE 'all' END AS level, category, price_tier, count(*) AS n_products
FROM ({_COMPLETE_CURRENT_SQL}) GROUP BY ROLLUP (category, price_tier)
"""


def brand_category_cube(latest_with_brand: DataFrame) -> DataFrame:
    """Products and mean price over every grouping set of (brand, category)."""
    cubed = _complete_current(latest_with_brand).cube("brand", "category").agg(
        F.grouping("brand").cast("boolean").alias("brand_all"),
        F.grouping("category").cast("boolean").alias("category_all"),
        F.count("*").alias("n_products"), F.avg("price").alias("avg_price"))
    return cubed.select("brand", "category", "brand_all", "category_all", "n_products", "avg_price")


BRAND_CATEGORY_CUBE_SQL = f"""
WITH latest AS (
  SELECT l.*, r.brand FROM ({_COMPLETE_CURRENT_SQL}) l
  JOIN (SELECT id, brand FROM (
          SELECT id, brand, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC,
                                                page DESC, position DESC) AS rn
          FROM product_records WHERE id IS NOT NULL) WHERE rn = 1) r ON r.id = l.product_id)
SELECT brand, category, grouping(brand) = 1 AS brand_all, grouping(category) = 1 AS category_all,
       count(*) AS n_products, avg(price) AS avg_price
FROM latest GROUP BY CUBE (brand, category)
"""


def price_outliers_by_category(latest: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Current products whose robust z-score of price exceeds ``threshold``.

    robust_z = 0.6745 * (price - median) / MAD per category; categories with
    MAD 0 give no rows.  Medians are exact map-side-merged aggregates; the
    per-category statistics join back on category.
    """
    priced = _priced_current(latest)
    med = priced.groupBy("category").agg(F.median("price").alias("median_price"))
    dev = priced.join(med, "category").withColumn(
        "abs_dev", F.abs(F.col("price") - F.col("median_price")))
    mad = dev.groupBy("category").agg(F.median("abs_dev").alias("mad"))
    scored = dev.join(mad, "category").where(F.col("mad") != 0).withColumn(
        "robust_z", F.lit(0.6745) * (F.col("price") - F.col("median_price")) / F.col("mad"))
    return scored.where(F.abs("robust_z") > threshold).select(
        "product_id", "category", "price", "median_price", "robust_z")


PRICE_OUTLIERS_BY_CATEGORY_SQL = f"""
WITH p AS ({_PRICED_CURRENT_SQL}),
m AS (SELECT category, median(price) AS median_price FROM p GROUP BY category),
d AS (SELECT p.*, m.median_price, abs(p.price - m.median_price) AS abs_dev
      FROM p JOIN m USING (category)),
a AS (SELECT category, median(abs_dev) AS mad FROM d GROUP BY category)
SELECT product_id, category, price, median_price,
       0.6745 * (price - median_price) / mad AS robust_z
FROM d JOIN a USING (category)
WHERE mad <> 0 AND abs(0.6745 * (price - median_price) / mad) > 3.5
"""


def category_spelling_variants(records: DataFrame) -> DataFrame:
    """Raw category spellings behind each cleaned category, with row counts."""
    once = (records.where(F.col("category").isNotNull())
            .select(*LANDING_KEY, "category").distinct())
    return once.groupBy(normalize_category("category").alias("category"),
                        F.col("category").alias("raw_category")).agg(F.count("*").alias("n_rows"))


CATEGORY_SPELLING_VARIANTS_SQL = f"""
SELECT lower(trim(category, {_WS})) AS category, category AS raw_category, count(*) AS n_rows
FROM (SELECT DISTINCT ON (run_id, page, position) * FROM product_records
      WHERE category IS NOT NULL)
GROUP BY ALL
"""
