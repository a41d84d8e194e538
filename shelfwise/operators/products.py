"""Per-product state and history derived from landed catalog records.

Landed records repeat: a product appears once per night it is listed, a page
may land twice, and one featured product fills a tenth of all rows.  The
jobs here therefore reduce rows with aggregations that combine map-side
(``max`` of a struct, ``min`` of a price) before any window runs, so a hot
product never sends its raw rows to a single task: windows only ever see one
row per product and night.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.labels import price_tier, price_tier_sql, rating_label, rating_label_sql
from shelfwise.functions.text import WHITESPACE_SQL as _WS
from shelfwise.functions.text import normalize_category
from shelfwise.functions.time import utc_date

LANDING_KEY = ("run_id", "page", "position")


def finite_positive(c: Column) -> Column:
    """Price usable for history: not null, not NaN, above zero, below Infinity."""
    return c.isNotNull() & ~F.isnan(c) & (c > 0) & (c < F.lit(float("inf")))


def dedup_landed_rows(records: DataFrame) -> DataFrame:
    """One row per (run_id, page, position): exact repeated landings go.

    Rows sharing the landing key are identical, so any copy is the answer.
    The shuffle is keyed on all three columns, which spreads even the
    featured product evenly, and map-side partial aggregation drops most
    copies before they are shuffled.
    """
    return records.dropDuplicates(list(LANDING_KEY))


DEDUP_LANDED_ROWS_SQL = """
SELECT DISTINCT ON (run_id, page, position) * FROM product_records
"""


def latest_records(records: DataFrame, columns: list[str]) -> DataFrame:
    """Each non-null id's most recently fetched record, by (fetched_at, page, position).

    Implemented as ``max`` of a struct ordered by those keys: an aggregate
    that combines map-side, so skewed ids are reduced before the shuffle.
    """
    keyed = records.where(F.col("id").isNotNull()).select(
        "id",
        F.struct("fetched_at", "page", "position",
                 *[F.col(c) for c in columns if c not in ("fetched_at", "page", "position")]
                 ).alias("r"),
    )
    best = keyed.groupBy("id").agg(F.max("r").alias("r"))
    return best.select(F.col("id").alias("product_id"), "r.*")


def latest_product_state(records: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Each catalog product's latest record, with cleaned category and labels.

    Complete or not, the newest row wins.  ``extra`` adds record columns
    (``description``, ``brand``) for jobs that need them.
    """
    base = ["run_id", "title", "category", "price", "rating", "stock", *extra]
    latest = latest_records(records, base)
    return latest.select(
        "product_id", "run_id", "fetched_at", "title",
        normalize_category("category").alias("category"),
        "price", "rating", "stock",
        price_tier("price").alias("price_tier"),
        rating_label("rating").alias("rating_label"),
        *extra,
    )


LATEST_PRODUCT_STATE_SQL = f"""
SELECT id AS product_id, run_id, fetched_at, title,
       lower(trim(category, {_WS})) AS category, price, rating, stock,
       CASE WHEN price IS NULL OR isnan(price) THEN NULL ELSE {price_tier_sql('price')} END
         AS price_tier,
       CASE WHEN rating IS NULL OR isnan(rating) THEN NULL ELSE {rating_label_sql('rating')} END
         AS rating_label
FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, page DESC,
                                             position DESC) AS rn
  FROM product_records WHERE id IS NOT NULL
) WHERE rn = 1
"""


def nightly_prices(records: DataFrame) -> DataFrame:
    """(product_id, night, price): the smallest finite price above zero an id
    had among its rows fetched on that UTC date; nights without one are absent."""
    return (
        records.where(F.col("id").isNotNull() & finite_positive(F.col("price")))
        .groupBy(F.col("id").alias("product_id"), utc_date("fetched_at").alias("night"))
        .agg(F.min("price").alias("price"))
    )


_NIGHTLY_SQL = """
SELECT id AS product_id, CAST(timezone('UTC', fetched_at) AS DATE) AS night, min(price) AS price
FROM product_records
WHERE id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 0
  AND price < 'Infinity'::DOUBLE
GROUP BY ALL
"""


def price_change_events(records: DataFrame) -> DataFrame:
    """Nights on which an id's nightly price differs from its previous priced night."""
    w = Window.partitionBy("product_id").orderBy("night")
    prices = nightly_prices(records).withColumn("old_price", F.lag("price").over(w))
    return prices.where(F.col("old_price").isNotNull() & (F.col("price") != F.col("old_price"))
                        ).select(
        "product_id", "night", "old_price", F.col("price").alias("new_price"),
        ((F.col("price") - F.col("old_price")) / F.col("old_price") * 100).alias("change_pct"),
    )


PRICE_CHANGE_EVENTS_SQL = f"""
SELECT product_id, night, old_price, price AS new_price,
       (price - old_price) / old_price * 100 AS change_pct
FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY night) AS old_price
      FROM ({_NIGHTLY_SQL}))
WHERE old_price IS NOT NULL AND price <> old_price
"""


def tier_migrations(records: DataFrame) -> DataFrame:
    """Nights on which an id's nightly price tier differs from its previous priced night."""
    w = Window.partitionBy("product_id").orderBy("night")
    tiers = nightly_prices(records).select("product_id", "night",
                                           price_tier("price").alias("new_tier"))
    tiers = tiers.withColumn("old_tier", F.lag("new_tier").over(w))
    return tiers.where(F.col("old_tier").isNotNull() & (F.col("old_tier") != F.col("new_tier"))
                       ).select("product_id", "night", "old_tier", "new_tier")


TIER_MIGRATIONS_SQL = f"""
SELECT product_id, night, old_tier, new_tier FROM (
  SELECT product_id, night, tier AS new_tier,
         lag(tier) OVER (PARTITION BY product_id ORDER BY night) AS old_tier
  FROM (SELECT *, {price_tier_sql('price')} AS tier FROM ({_NIGHTLY_SQL})))
WHERE old_tier IS NOT NULL AND old_tier <> new_tier
"""


def rolling_price_average(records: DataFrame, nights: int = 7) -> DataFrame:
    """Each id's nightly price with its mean over the last ``nights`` priced nights."""
    w = Window.partitionBy("product_id").orderBy("night").rowsBetween(-(nights - 1), 0)
    return nightly_prices(records).select(
        "product_id", "night", "price",
        F.avg("price").over(w).alias("avg_7"),
        F.count("price").over(w).cast("int").alias("n_window"),
    )


ROLLING_PRICE_AVERAGE_SQL = f"""
SELECT product_id, night, price,
       avg(price) OVER w AS avg_7, CAST(count(price) OVER w AS INTEGER) AS n_window
FROM ({_NIGHTLY_SQL})
WINDOW w AS (PARTITION BY product_id ORDER BY night ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def nightly_listings(records: DataFrame, require_rating: bool = False) -> DataFrame:
    """(product_id, night, r): the id's row of that night with a finite price above
    zero and a category, as a struct whose smallest (page, position) comes first."""
    cond = F.col("id").isNotNull() & finite_positive(F.col("price")) & F.col("category").isNotNull()
    if require_rating:
        cond = cond & F.col("rating").isNotNull() & ~F.isnan("rating")
    fields = [F.col("page"), F.col("position"), F.col("run_id"),
              normalize_category("category").alias("category"), F.col("price")]
    if require_rating:
        fields.append(F.col("rating"))
    return (
        records.where(cond)
        .groupBy(F.col("id").alias("product_id"), utc_date("fetched_at").alias("night"))
        .agg(F.min(F.struct(*fields)).alias("r"))
    )


def nightly_versions_input(records: DataFrame, require_rating: bool = False) -> DataFrame:
    """(product_id, night, category, price[, rating]) of ``nightly_listings``."""
    cols = ["product_id", "night", "r.category", "r.price"] + (["r.rating"] if require_rating else [])
    return nightly_listings(records, require_rating).select(*cols)


def product_history_scd2(records: DataFrame) -> DataFrame:
    """Versioned history of each product's (category, price).

    A version is a maximal run of consecutive nights with equal values:
    gaps-and-islands over one row per product and night.
    """
    w = Window.partitionBy("product_id").orderBy("night")
    nightly = nightly_versions_input(records)
    changed = (
        (F.lag("category").over(w).isNull())
        | (F.lag("category").over(w) != F.col("category"))
        | (F.lag("price").over(w) != F.col("price"))
    )
    marked = nightly.withColumn("new_version", changed.cast("int"))
    marked = marked.withColumn("version", F.sum("new_version").over(
        w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = marked.groupBy("product_id", "version").agg(
        F.min("night").alias("valid_from"), F.first("category").alias("category"),
        F.first("price").alias("price"))
    wv = Window.partitionBy("product_id").orderBy("valid_from")
    return versions.select(
        "product_id", "valid_from",
        F.lead("valid_from").over(wv).alias("valid_to"),
        "category", "price",
        F.lead("valid_from").over(wv).isNull().alias("is_current"),
    )


NIGHTLY_VERSION_INPUT_SQL = f"""
SELECT id AS product_id, CAST(timezone('UTC', fetched_at) AS DATE) AS night,
       arg_min(lower(trim(category, {_WS})), (page, position, run_id)) AS category,
       arg_min(price, (page, position, run_id)) AS price,
       arg_min(rating, (page, position, run_id)) AS rating
FROM product_records
WHERE id IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND price > 0
  AND price < 'Infinity'::DOUBLE AND category IS NOT NULL {{extra}}
GROUP BY ALL
"""

PRODUCT_HISTORY_SCD2_SQL = f"""
WITH n AS ({NIGHTLY_VERSION_INPUT_SQL.format(extra='')}),
m AS (
  SELECT *, CASE WHEN lag(category) OVER w IS NULL OR lag(category) OVER w <> category
                   OR lag(price) OVER w <> price THEN 1 ELSE 0 END AS nv
  FROM n WINDOW w AS (PARTITION BY product_id ORDER BY night)),
v AS (SELECT *, sum(nv) OVER (PARTITION BY product_id ORDER BY night) AS version FROM m),
g AS (SELECT product_id, version, min(night) AS valid_from, any_value(category) AS category,
             any_value(price) AS price FROM v GROUP BY ALL)
SELECT product_id, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
       category, price,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) IS NULL AS is_current
FROM g
"""


def table_nights(records: DataFrame) -> DataFrame:
    """Distinct UTC fetch dates of all records, with their 1-based ordinal.

    One row per calendar night, so the global ordering window is tiny.
    """
    nights = records.select(utc_date("fetched_at").alias("night")).distinct()
    return nights.withColumn("night_no", F.row_number().over(Window.orderBy("night")))


def listings(records: DataFrame) -> DataFrame:
    """Distinct (product_id, night) pairs: the id had a row fetched that night."""
    return records.where(F.col("id").isNotNull()).select(
        F.col("id").alias("product_id"), utc_date("fetched_at").alias("night")).distinct()


def product_lifecycle(records: DataFrame) -> DataFrame:
    """First and last listed night, nights listed and disappearances per product."""
    nights = table_nights(records)
    listed = listings(records).join(nights, "night")
    w = Window.partitionBy("product_id").orderBy("night_no")
    gaps = listed.withColumn("gap", ((F.col("night_no") - F.lag("night_no").over(w)) > 1).cast("int"))
    return gaps.groupBy("product_id").agg(
        F.min("night").alias("first_night"), F.max("night").alias("last_night"),
        F.count("*").alias("n_nights"),
        F.coalesce(F.sum("gap"), F.lit(0)).cast("bigint").alias("n_gaps"),
    )


PRODUCT_LIFECYCLE_SQL = """
WITH nights AS (
  SELECT night, row_number() OVER (ORDER BY night) AS night_no
  FROM (SELECT DISTINCT CAST(timezone('UTC', fetched_at) AS DATE) AS night FROM product_records)),
l AS (SELECT DISTINCT id AS product_id, CAST(timezone('UTC', fetched_at) AS DATE) AS night
      FROM product_records WHERE id IS NOT NULL),
j AS (SELECT l.*, night_no,
             CASE WHEN night_no - lag(night_no) OVER (PARTITION BY product_id ORDER BY night_no) > 1
                  THEN 1 ELSE 0 END AS gap
      FROM l JOIN nights USING (night))
SELECT product_id, min(night) AS first_night, max(night) AS last_night,
       count(*) AS n_nights, CAST(sum(gap) AS BIGINT) AS n_gaps
FROM j GROUP BY product_id
"""


def catalog_daily_diff(records: DataFrame) -> DataFrame:
    """Per night: products listed, new, removed and repriced against the previous night.

    Tonight's listings are matched to last night's by a full outer join on
    (product_id, night) after shifting last night's listings one table night
    forward; nightly prices join in on the same key.
    """
    nights = table_nights(records)
    listed = listings(records).join(nights, "night")
    shifted = (listed.select("product_id", (F.col("night_no") + 1).alias("night_no"))
               .withColumn("was_listed", F.lit(True)))
    now = listed.select("product_id", "night_no").withColumn("is_listed", F.lit(True))
    prices = nightly_prices(records).join(nights, "night").select("product_id", "night_no", "price")
    prev_prices = prices.select("product_id", (F.col("night_no") + 1).alias("night_no"),
                                F.col("price").alias("prev_price"))
    both = (now.join(shifted, ["product_id", "night_no"], "full")
            .join(prices, ["product_id", "night_no"], "left")
            .join(prev_prices, ["product_id", "night_no"], "left"))
    per_night = both.groupBy("night_no").agg(
        F.count_if(F.col("is_listed")).alias("n_listed"),
        F.count_if(F.col("is_listed") & F.col("was_listed").isNull()).alias("n_new"),
        F.count_if(F.col("was_listed") & F.col("is_listed").isNull()).alias("n_removed"),
        F.count_if(F.col("is_listed") & F.col("was_listed") & (F.col("price") != F.col("prev_price"))
                   ).alias("n_repriced"),
    )
    first = F.col("night_no") == 1
    out = nights.join(per_night, "night_no", "left")
    return out.select(
        "night",
        F.coalesce("n_listed", F.lit(0)).alias("n_listed"),
        *[F.when(first, F.lit(None).cast("bigint")).otherwise(F.coalesce(c, F.lit(0)))
          .alias(c) for c in ("n_new", "n_removed", "n_repriced")],
    )


CATALOG_DAILY_DIFF_SQL = f"""
WITH nights AS (
  SELECT night, lag(night) OVER (ORDER BY night) AS prev
  FROM (SELECT DISTINCT CAST(timezone('UTC', fetched_at) AS DATE) AS night FROM product_records)),
l AS (SELECT DISTINCT id AS product_id, CAST(timezone('UTC', fetched_at) AS DATE) AS night
      FROM product_records WHERE id IS NOT NULL),
p AS ({_NIGHTLY_SQL})
SELECT n.night,
  (SELECT count(*) FROM l WHERE l.night = n.night) AS n_listed,
  CASE WHEN n.prev IS NULL THEN NULL ELSE (SELECT count(*) FROM l WHERE l.night = n.night
     AND product_id NOT IN (SELECT product_id FROM l l2 WHERE l2.night = n.prev)) END AS n_new,
  CASE WHEN n.prev IS NULL THEN NULL ELSE (SELECT count(*) FROM l WHERE l.night = n.prev
     AND product_id NOT IN (SELECT product_id FROM l l2 WHERE l2.night = n.night)) END AS n_removed,
  CASE WHEN n.prev IS NULL THEN NULL ELSE (SELECT count(*) FROM p p1 JOIN p p0
     ON p1.product_id = p0.product_id AND p1.night = n.night AND p0.night = n.prev
     WHERE p1.price <> p0.price) END AS n_repriced
FROM nights n
"""


def stock_out_nights(records: DataFrame) -> DataFrame:
    """Out-of-stock nights and the longest unbroken stretch of them per product.

    Nightly stock is the smallest non-null stock of the id that night; a
    night without stock is skipped and does not break a stretch.
    """
    nightly = (records.where(F.col("id").isNotNull() & F.col("stock").isNotNull())
               .groupBy(F.col("id").alias("product_id"), utc_date("fetched_at").alias("night"))
               .agg(F.min("stock").alias("stock")))
    w = Window.partitionBy("product_id").orderBy("night")
    flagged = nightly.select(
        "product_id", "night", (F.col("stock") == 0).alias("is_out"),
        F.row_number().over(w).alias("seq"))
    outs = flagged.where("is_out")
    w_out = Window.partitionBy("product_id").orderBy("night")
    islands = outs.withColumn("island", F.col("seq") - F.row_number().over(w_out))
    streaks = islands.groupBy("product_id", "island").agg(F.count("*").alias("len"),
                                                          F.min("night").alias("start"),
                                                          F.max("night").alias("end"))
    return streaks.groupBy("product_id").agg(
        F.sum("len").cast("bigint").alias("n_out_nights"),
        F.max("len").alias("longest_streak"),
        F.min("start").alias("first_out"),
        F.max("end").alias("last_out"),
    )


STOCK_OUT_NIGHTS_SQL = """
WITH n AS (SELECT id AS product_id, CAST(timezone('UTC', fetched_at) AS DATE) AS night,
                  min(stock) AS stock
           FROM product_records WHERE id IS NOT NULL AND stock IS NOT NULL GROUP BY ALL),
s AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY night) AS seq FROM n),
o AS (SELECT *, seq - row_number() OVER (PARTITION BY product_id ORDER BY night) AS island
      FROM s WHERE stock = 0),
i AS (SELECT product_id, island, count(*) AS len, min(night) AS st, max(night) AS en
      FROM o GROUP BY ALL)
SELECT product_id, CAST(sum(len) AS BIGINT) AS n_out_nights, max(len) AS longest_streak,
       min(st) AS first_out, max(en) AS last_out
FROM i GROUP BY product_id
"""


def duplicate_listings(records: DataFrame) -> DataFrame:
    """(run_id, product_id) holding two or more distinct (page, position) places."""
    places = (records.where(F.col("id").isNotNull())
              .select("run_id", F.col("id").alias("product_id"), "page", "position").distinct())
    return (places.groupBy("run_id", "product_id").agg(F.count("*").alias("n_listings"))
            .where(F.col("n_listings") >= 2))


DUPLICATE_LISTINGS_SQL = """
SELECT run_id, id AS product_id, count(DISTINCT (page, position)) AS n_listings
FROM product_records WHERE id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT (page, position)) >= 2
"""


def category_price_index(records: DataFrame) -> DataFrame:
    """Chained nightly price index per cleaned category, from matched products.

    A product is matched on a night when it has a night row (as in the
    versioned history: finite price above zero, category set, smallest
    page and position) on that night and on the table night just before,
    with the same category on both.  Per (category, night): ``n_matched``,
    ``price_ratio`` the geometric mean of price ratios (a Jevons index), and
    ``chained_index``, 100 times the product of the ratios of that category
    up to the night.  Comparing only matched products keeps changes in the
    assortment out of the index.  Windows see one row per product and night,
    then one row per category and night.
    """
    nights = table_nights(records)
    rows = nightly_versions_input(records).join(nights, "night")
    prev = rows.select("product_id", (F.col("night_no") + 1).alias("night_no"),
                       F.col("category").alias("prev_category"), F.col("price").alias("prev_price"))
    matched = rows.join(prev, ["product_id", "night_no"]).where(
        F.col("category") == F.col("prev_category"))
    per = matched.groupBy("category", "night").agg(
        F.count("*").alias("n_matched"),
        F.avg(F.log(F.col("price") / F.col("prev_price"))).alias("log_ratio"))
    w = Window.partitionBy("category").orderBy("night").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("category", "night", "n_matched",
                      F.exp("log_ratio").alias("price_ratio"),
                      (F.lit(100.0) * F.exp(F.sum("log_ratio").over(w))).alias("chained_index"))


CATEGORY_PRICE_INDEX_SQL = f"""
WITH nights AS (
  SELECT night, row_number() OVER (ORDER BY night) AS night_no
  FROM (SELECT DISTINCT CAST(timezone('UTC', fetched_at) AS DATE) AS night FROM product_records)),
r AS (SELECT n.*, night_no FROM ({NIGHTLY_VERSION_INPUT_SQL.format(extra='')}) n JOIN nights USING (night)),
m AS (SELECT r.category, r.night, ln(r.price / p.price) AS lr
      FROM r JOIN r p ON p.product_id = r.product_id AND p.night_no = r.night_no - 1
      WHERE p.category = r.category),
g AS (SELECT category, night, count(*) AS n_matched, avg(lr) AS lr FROM m GROUP BY ALL)
SELECT category, night, n_matched, exp(lr) AS price_ratio,
       100.0 * exp(sum(lr) OVER (PARTITION BY category ORDER BY night
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS chained_index
FROM g
"""
