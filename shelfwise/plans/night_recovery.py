"""Completing a night's feed from the pages of all its attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions.time import utc_date
from shelfwise.sources.feeds import PAGE_REASONS_SQL, parse_pages, read_bodies, record_variants

NIGHT = ("feed", "fetch_day")


def recovered_pages(pages: DataFrame) -> DataFrame:
    """One row per feed, fetch day and url: attempts, and the newest passing page with its number of records.

    A page belongs to the UTC date on which its run started.  It counts even if
    its run failed elsewhere, so a night may combine several runs; a url without
    a passing page has a null response_id.
    """
    parsed = parse_pages(read_bodies(pages))
    read = parsed.select("feed", "run_id", "url", "requested_at", "response_id", F.when(F.col("reason").isNull(), F.size(record_variants(parsed))).cast("bigint").alias("n_records"))
    days = pages.groupBy("run_id").agg(utc_date(F.min("requested_at")).alias("fetch_day"))
    best = F.max(F.when(F.col("n_records").isNotNull(), F.struct("requested_at", "response_id", "run_id", "n_records"))).alias("best")
    return read.join(days, "run_id").groupBy(*NIGHT, "url").agg(F.count("*").alias("n_attempts"), best).select(
        *NIGHT, "url", "n_attempts", "best.response_id", "best.run_id", "best.n_records")


RECOVER_FEED_NIGHTS_SQL = f"""
WITH p AS (SELECT *, CASE WHEN reason IS NOT NULL THEN NULL WHEN json_type(body) = 'ARRAY' THEN json_array_length(body)
                          WHEN json_type(body, '$.products') = 'OBJECT' THEN 1 ELSE json_array_length(body, '$.products') END AS n
           FROM ({PAGE_REASONS_SQL})),
d AS (SELECT *, CAST(timezone('UTC', min(requested_at) OVER (PARTITION BY run_id)) AS DATE) AS fetch_day FROM p)
SELECT feed, fetch_day, url, count(*) AS n_attempts,
       arg_max(response_id, (requested_at, response_id)) FILTER (WHERE reason IS NULL) AS response_id,
       arg_max(run_id, (requested_at, response_id)) FILTER (WHERE reason IS NULL) AS run_id,
       CAST(arg_max(n, (requested_at, response_id)) FILTER (WHERE reason IS NULL) AS BIGINT) AS n_records
FROM d GROUP BY feed, fetch_day, url
"""


def recover_nights(spark: SparkSession, pages: DataFrame, path: str) -> DataFrame:
    """Write the nights of ``pages`` to the tables ``urls`` and ``records`` below ``path``; return the rows of ``urls``.

    ``urls`` has the rows of ``recovered_pages``, ``records`` the chosen pages'
    records as VARIANT.  Both are split by feed and day, and a rerun replaces
    the nights it is given.  See ``to_fetch_again``.
    """
    def write(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*NIGHT).parquet(f"{path}/{name}")

    chosen = recovered_pages(pages)
    write(chosen, "urls")
    # Read back, so that pages are not parsed again to find what was chosen.
    nights = spark.read.parquet(f"{path}/urls")
    parsed = parse_pages(read_bodies(pages.join(nights.where(F.col("response_id").isNotNull()).select("response_id", "fetch_day"), "response_id")))
    write(parsed.select(*NIGHT, "url", "response_id", F.posexplode(record_variants(parsed)).alias("position", "record")), "records")
    return nights.select(*chosen.columns)


def to_fetch_again(spark: SparkSession, path: str) -> DataFrame:
    """(feed, fetch_day, url) of the pages that no attempt has brought."""
    return spark.read.parquet(f"{path}/urls").where(F.col("response_id").isNull()).select(*NIGHT, "url")
