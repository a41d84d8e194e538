"""Exact near-duplicate titles by prefix filtering.

For a Jaccard threshold ``t`` two word sets can only reach it if they share
a word among their first ``|A| - ceil(t * |A|) + 1`` words, once every set
is ordered by the same global order.  Ordering words from rarest to most
common keeps those prefixes made of rare words, so the candidate join on
prefix words stays small, and every candidate is then verified exactly: the
result holds every true pair and nothing else.  A length filter
(``t * |A| <= |B|``) prunes candidates inside the join.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD_SPLIT = "[^\\p{L}\\p{N}_]+"


def title_words(latest: DataFrame) -> DataFrame:
    """(product_id, words): the distinct lower-cased words of each non-null title."""
    words = F.array_distinct(F.filter(F.split(F.lower("title"), WORD_SPLIT), lambda w: w != ""))
    return (latest.where(F.col("title").isNotNull())
            .select("product_id", words.alias("words")).where(F.size("words") > 0))


def near_duplicate_titles(latest: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of products (product_a < product_b) whose title word sets have Jaccard >= threshold."""
    t = Fraction(threshold).limit_denominator(1000)
    num, den = t.numerator, t.denominator
    sets = title_words(latest)
    exploded = sets.select("product_id", F.size("words").alias("n"), F.explode("words").alias("w"))
    freq = exploded.groupBy("w").agg(F.count("*").alias("df"))
    ranked = exploded.join(freq, "w")
    w = Window.partitionBy("product_id").orderBy("df", "w")
    # prefix length |A| - ceil(t|A|) + 1, with ceil(t|A|) = floor((num*|A| + den - 1) / den)
    prefix_len = F.col("n") - F.floor((F.col("n") * num + den - 1) / den) + 1
    prefixes = (ranked.withColumn("rank", F.row_number().over(w))
                .where(F.col("rank") <= prefix_len).select("product_id", "n", "w"))
    a, b = prefixes.alias("a"), prefixes.alias("b")
    cands = (a.join(b, (F.col("a.w") == F.col("b.w"))
                    & (F.col("a.product_id") < F.col("b.product_id"))
                    & (F.least("a.n", "b.n") * den >= F.greatest("a.n", "b.n") * num))
             .select(F.col("a.product_id").alias("product_a"),
                     F.col("b.product_id").alias("product_b")).distinct())
    sa, sb = sets.alias("sa"), sets.alias("sb")
    pairs = (cands.join(sa, F.col("product_a") == F.col("sa.product_id"))
             .join(sb, F.col("product_b") == F.col("sb.product_id"))
             .select("product_a", "product_b",
                     F.size(F.array_intersect("sa.words", "sb.words")).alias("inter"),
                     F.size(F.array_union("sa.words", "sb.words")).alias("union")))
    return (pairs.where(F.col("inter") * den >= F.col("union") * num)
            .select("product_a", "product_b",
                    (F.col("inter") / F.col("union")).alias("jaccard")))
