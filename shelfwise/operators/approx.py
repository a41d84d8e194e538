"""Approximate distinct counts and quantiles over the curated catalog.

Both use sketches that merge map-side (HyperLogLog++ and the Greenwald-Khanna
summary behind ``percentile_approx``), so memory per group is bounded no
matter how large a category grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.time import utc_date
from shelfwise.operators.reports import curated_once


def approx_distinct_products_by_category(curated: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct products per night and category (HyperLogLog++, ``rsd`` error)."""
    return (curated.where(F.col("product_id").isNotNull())
            .groupBy(utc_date("fetched_at").alias("night"), "category")
            .agg(F.approx_count_distinct("product_id", rsd).cast("double").alias("approx_products")))


def approx_price_quantiles(curated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median, 90th and 99th percentile price per category, exact row count.

    The rank error of ``percentile_approx`` is at most ``n / accuracy``.
    """
    finite = F.col("price").isNotNull() & ~F.isnan("price") & (F.abs("price") < float("inf"))
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return (curated_once(curated, ("category", "price")).where(finite).groupBy("category")
            .agg(F.count("*").alias("n_rows"), q.alias("q"))
            .select("category", "n_rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))
