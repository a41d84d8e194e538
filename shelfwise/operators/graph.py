"""Connected components, and the products that shared codes link."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.checkpoints import checkpoint_dir


def code_links(records: DataFrame) -> DataFrame:
    """Distinct (key, id) pairs: a product carried a stock-keeping code or barcode.

    Keys are prefixed by their kind so a sku never matches a barcode.
    """
    base = records.where(F.col("id").isNotNull())
    sku = base.where(F.col("sku").isNotNull()).select(
        F.concat(F.lit("sku:"), F.col("sku")).alias("key"), "id")
    bar = base.where(F.col("meta.barcode").isNotNull()).select(
        F.concat(F.lit("barcode:"), F.col("meta.barcode")).alias("key"), "id")
    return sku.unionByName(bar).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every id of ``edges`` (columns src, dst), component being the smallest id reachable.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to the smallest node it knows, then its smaller ones.  Each
    pair of steps shortens paths by a constant factor, so a chain of n links
    needs about log(n) rounds.  Both steps are a grouped minimum joined back
    to the edges: a node with very many neighbours is never gathered in one
    task, and adaptive execution can split its side of the join.  Every round
    is checkpointed to the shared folder.  Null ends and self-links are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    nodes = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    pairs = _ordered(nodes.where(F.col("src") != F.col("dst")), "src", "dst").checkpoint()
    before = _content(pairs)
    while before[0]:
        pairs = _small_star(_large_star(pairs)).checkpoint()
        after = _content(pairs)
        if after == before:
            break
        before = after
    # The links are now stars around each component's smallest id.
    ends = pairs.select(F.col("high").alias("id"), F.col("low").alias("component"))
    alone = nodes.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return alone.join(ends, "id", "left").select(
        "id", F.coalesce("component", "id").alias("component"))


def _ordered(edges: DataFrame, a: str, b: str) -> DataFrame:
    return edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("other")),
        F.struct(F.col("low").alias("node"), F.col("high").alias("other")))).alias("e")).select("e.*")
    smallest = both.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("node", "least").alias("least"))
    return _ordered(both.where(F.col("other") > F.col("node")).join(smallest, "node"), "other", "least")


def _small_star(pairs: DataFrame) -> DataFrame:
    smallest = pairs.groupBy("high").agg(F.min("low").alias("least"))
    moved = pairs.join(smallest, "high").where(F.col("low") != F.col("least"))
    return _ordered(moved.select(F.col("low").alias("a"), F.col("least").alias("b")).unionByName(
        smallest.select(F.col("high").alias("a"), F.col("least").alias("b"))), "a", "b")


def _content(pairs: DataFrame) -> tuple[int, int]:
    """Row count and an order-free checksum: equal for equal sets of pairs."""
    row = pairs.agg(F.count("*"), F.coalesce(F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")),
                                             F.lit(0))).first()
    return int(row[0]), int(row[1])


def duplicate_product_clusters(records: DataFrame) -> DataFrame:
    """Product ids linked, directly or through others, by a shared sku or barcode.

    One row per id in a cluster of two or more; cluster_id is the smallest id.
    """
    links = code_links(records)
    hubs = links.groupBy("key").agg(F.min("id").alias("hub"))
    labels = connected_components(
        links.join(hubs, "key").select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    ).withColumnRenamed("component", "label")
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return (labels.join(sizes, "label").where(F.col("cluster_size") >= 2)
            .select(F.col("id").alias("product_id"), F.col("label").alias("cluster_id"),
                    "cluster_size"))


# Reference SQL (DuckDB): clusters by recursive reachability over shared codes.
DUPLICATE_PRODUCT_CLUSTERS_SQL = """
WITH RECURSIVE links AS (
  SELECT DISTINCT 'sku:' || sku AS key, id FROM product_records
  WHERE id IS NOT NULL AND sku IS NOT NULL
  UNION
  SELECT DISTINCT 'barcode:' || meta.barcode AS key, id FROM product_records
  WHERE id IS NOT NULL AND meta.barcode IS NOT NULL),
edges AS (SELECT DISTINCT a.id AS src, b.id AS dst FROM links a JOIN links b USING (key)),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
comp AS (SELECT src AS product_id, min(dst) AS cluster_id FROM reach GROUP BY src),
sized AS (SELECT product_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
          FROM comp)
SELECT product_id, cluster_id, cluster_size FROM sized WHERE cluster_size >= 2
"""
