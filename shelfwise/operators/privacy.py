"""Catalog records that can be shared without naming reviewers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import strip_ws
from shelfwise.operators.products import dedup_landed_rows

_BLOCK = 64


def keyed_hash(text: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text in hexadecimal, by Spark's own functions; null stays null."""
    if len(secret) < 16:
        raise ValueError("the secret needs at least 16 bytes")
    if len(secret) > _BLOCK:
        raise ValueError(f"the secret may have at most {_BLOCK} bytes")
    key = secret.ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))), 256)


def pseudonymize_reviewers(records: DataFrame, secret: bytes) -> DataFrame:
    """``records`` with each review's name and e-mail replaced by ``reviewer``; all else stays.

    A reviewer's pseudonym depends on the e-mail, whatever its case and the white
    space around it, and on the secret: without it nobody can work out whose a
    pseudonym is.  It is null if the e-mail is null or blank.  The secret is part
    of the query's plan, so keep plans and event logs where you keep the secret.
    """
    def named(review: Column) -> Column:
        email = F.nullif(F.lower(strip_ws(review.reviewerEmail)), F.lit(""))
        return F.when(review.isNotNull(), F.struct(review.rating.alias("rating"), review.comment.alias("comment"), review.date.alias("date"),
                                                   keyed_hash(email, secret).alias("reviewer")))

    return records.withColumn("reviews", F.transform("reviews", named))


def shared_reviews(shared: DataFrame) -> DataFrame:
    """One row per review of pseudonymised records, each landed record once, with the review's place in its list."""
    rows = dedup_landed_rows(shared.select("run_id", "page", "position", F.col("id").alias("product_id"), "reviews"))
    return rows.select("run_id", "page", "position", "product_id", F.posexplode("reviews").alias("at", "r")).where(F.col("r").isNotNull()).select(
        "run_id", "page", "position", (F.col("at") + 1).alias("review_no"), "product_id", "r.rating", "r.comment", F.col("r.date").alias("review_date"), "r.reviewer")
