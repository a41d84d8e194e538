"""Reviews carried inside catalog records, one row per distinct review.

The same review list is repeated on every night a product is listed, so the
explode is followed at once by a ``distinct`` that combines map-side: the
shuffle carries distinct reviews per task, not the nightly repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import WHITESPACE_SQL as _WS
from shelfwise.functions.text import strip_ws
from shelfwise.functions.time import utc_date
from shelfwise.operators.products import LATEST_PRODUCT_STATE_SQL


def explode_reviews(records: DataFrame) -> DataFrame:
    """Distinct (product_id, review_date, rating, comment, reviewer_name, reviewer_email).

    The e-mail is stripped and lower-cased so case and padding variants of
    one review collapse; null lists and null elements are skipped.
    """
    exploded = (records.where(F.col("id").isNotNull())
                .select(F.col("id").alias("product_id"), F.explode("reviews").alias("r"))
                .where(F.col("r").isNotNull()))
    return exploded.select(
        "product_id",
        F.col("r.date").alias("review_date"),
        F.col("r.rating").alias("rating"),
        F.col("r.comment").alias("comment"),
        F.col("r.reviewerName").alias("reviewer_name"),
        F.lower(strip_ws(F.col("r.reviewerEmail"))).alias("reviewer_email"),
    ).distinct()


EXPLODE_REVIEWS_SQL = f"""
SELECT DISTINCT product_id, r.date AS review_date, r.rating AS rating, r.comment AS comment,
       r.reviewerName AS reviewer_name, lower(trim(r.reviewerEmail, {_WS})) AS reviewer_email
FROM (SELECT id AS product_id, unnest(reviews) AS r FROM product_records
      WHERE id IS NOT NULL AND reviews IS NOT NULL)
WHERE r IS NOT NULL
"""


def review_vs_listed_rating(reviews: DataFrame, latest: DataFrame) -> DataFrame:
    """Listed rating of each current product against the mean of its reviews."""
    per_product = (reviews.where(F.col("rating").isNotNull()).groupBy("product_id")
                   .agg(F.count("*").alias("n_reviews"), F.avg("rating").alias("avg_review")))
    listed = latest.where(F.col("rating").isNotNull() & ~F.isnan("rating")).select(
        "product_id", F.col("rating").alias("listed_rating"))
    return listed.join(per_product, "product_id").select(
        "product_id", "listed_rating", "n_reviews", "avg_review",
        (F.col("listed_rating") - F.col("avg_review")).alias("gap"))


REVIEW_VS_LISTED_RATING_SQL = f"""
WITH r AS (SELECT product_id, count(*) AS n_reviews, avg(rating) AS avg_review
           FROM ({EXPLODE_REVIEWS_SQL}) WHERE rating IS NOT NULL GROUP BY product_id)
SELECT l.product_id, l.rating AS listed_rating, n_reviews, avg_review,
       l.rating - avg_review AS gap
FROM ({LATEST_PRODUCT_STATE_SQL}) l JOIN r USING (product_id)
WHERE l.rating IS NOT NULL AND NOT isnan(l.rating)
"""


def reviewer_activity(reviews: DataFrame) -> DataFrame:
    """Per normalised reviewer e-mail: reviews, products, first and last review."""
    return (reviews.where(F.col("reviewer_email").isNotNull()).groupBy("reviewer_email")
            .agg(F.count("*").alias("n_reviews"),
                 F.countDistinct("product_id").alias("n_products"),
                 F.min("review_date").alias("first_review"),
                 F.max("review_date").alias("last_review")))


REVIEWER_ACTIVITY_SQL = f"""
SELECT reviewer_email, count(*) AS n_reviews, count(DISTINCT product_id) AS n_products,
       min(review_date) AS first_review, max(review_date) AS last_review
FROM ({EXPLODE_REVIEWS_SQL}) WHERE reviewer_email IS NOT NULL GROUP BY reviewer_email
"""


def reviews_per_day(reviews: DataFrame) -> DataFrame:
    """Distinct reviews and their mean rating per UTC day written."""
    return (reviews.where(F.col("review_date").isNotNull())
            .groupBy(utc_date("review_date").alias("review_day"))
            .agg(F.count("*").alias("n_reviews"), F.avg("rating").alias("avg_rating")))


REVIEWS_PER_DAY_SQL = f"""
SELECT CAST(timezone('UTC', review_date) AS DATE) AS review_day, count(*) AS n_reviews,
       avg(rating) AS avg_rating
FROM ({EXPLODE_REVIEWS_SQL}) WHERE review_date IS NOT NULL GROUP BY ALL
"""


def review_rating_by_category(reviews: DataFrame, latest: DataFrame) -> DataFrame:
    """Distinct reviews averaged per current cleaned category of the product."""
    cats = latest.select("product_id", "category")
    return (reviews.join(cats, "product_id").groupBy("category")
            .agg(F.count("*").alias("n_reviews"),
                 F.countDistinct("product_id").alias("n_products"),
                 F.avg("rating").alias("avg_rating")))


REVIEW_RATING_BY_CATEGORY_SQL = f"""
SELECT l.category, count(*) AS n_reviews, count(DISTINCT r.product_id) AS n_products,
       avg(r.rating) AS avg_rating
FROM ({EXPLODE_REVIEWS_SQL}) r JOIN ({LATEST_PRODUCT_STATE_SQL}) l USING (product_id)
GROUP BY l.category
"""
