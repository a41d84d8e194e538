"""Top-k rows per group that stays balanced when one group is huge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
    salt_col: str = "product_id",
    buckets: int = 64,
) -> DataFrame:
    """Keep the first ``k`` rows of each group under ``order``, ranked 1..k.

    A single window over a group that holds a third of the table would sort
    that third in one task.  Rows are first spread over ``buckets`` salted
    sub-groups (by a hash of ``salt_col``), each keeps its own top ``k``, and
    the final ranking only sees at most ``k * buckets`` rows per group.  The
    order must be total (end with a unique column) so ranks are unique.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(buckets))
    local = (df.withColumn("_salt", salt)
             .withColumn("_local", F.row_number().over(
                 Window.partitionBy(*group_cols, "_salt").orderBy(*order)))
             .where(F.col("_local") <= k).drop("_local", "_salt"))
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return local.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= k)
