"""Streams over catalog records as they land.

``records`` is a streaming DataFrame of landed catalog records, e.g.
``spark.readStream.schema(schema).parquet(landing_folder)``.  Late rows
update old nights and never overwrite newer state: every result equals the
batch job run over everything that has arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfwise.functions.labels import price_tier, rating_label
from shelfwise.functions.text import normalize_category
from shelfwise.functions.time import hours_between, ingestion_stamp, utc_date
from shelfwise.operators.catalog import curate_product_records
from shelfwise.operators.products import LANDING_KEY, LATEST_PRODUCT_STATE_SQL
from shelfwise.operators.reports import TIER_COUNTS_BY_CATEGORY_SQL
from shelfwise.streaming.common import (
    BATCH_COLUMN,
    log_since_snapshot,
    start,
    write_batch_partition,
    write_snapshot,
)


def stream_curate_product_records(records: DataFrame, target: str, checkpoint: str,
                                  available_now: bool = True) -> StreamingQuery:
    """Curate records as they land and append them to the table at ``target``.

    Each micro-batch gets its own ingestion stamp and is written as its own
    partition, so a replayed batch replaces its rows.  Repeated input rows
    stay repeated, as in the batch curation.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(curate_product_records(batch, ingestion_stamp()), target, batch_id)

    return start(records, checkpoint, sink=sink, available_now=available_now)


def stream_dedup_records(records: DataFrame, target: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Pass each (run_id, page, position) on once, however far apart its copies land.

    Seen keys live in the checkpointed state store; the file sink commits
    each batch exactly once.
    """
    unique = records.dropDuplicates(list(LANDING_KEY))
    return start(unique, checkpoint, path=target, available_now=available_now)


def stream_late_rows(records: DataFrame, target: str, checkpoint: str, late_hours: float = 24.0,
                     available_now: bool = True) -> StreamingQuery:
    """Emit one alert per record landed ``late_hours`` or more after it was fetched."""
    delay = hours_between("fetched_at", "landed_at")
    late = (records.where(delay >= late_hours)
            .select(*LANDING_KEY, F.col("id").alias("product_id"), "fetched_at", "landed_at",
                    delay.alias("delay_hours"))
            .dropDuplicates(list(LANDING_KEY)))
    return start(late, checkpoint, path=target, available_now=available_now)


def stream_latest_state(records: DataFrame, target: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep each product's latest fetched record in the upsert log at ``target``.

    A landed row replaces the held one only if its (fetched_at, page,
    position) is greater: the state holds ``max`` of that struct per id, so
    late rows never overwrite newer ones.  Each micro-batch appends only the
    products whose record changed (update mode), as its own replay-safe
    partition; ``read_latest_state`` reads the current table.
    """
    keyed = records.where(F.col("id").isNotNull()).select(
        F.col("id").alias("product_id"),
        F.struct("fetched_at", "page", "position", "run_id", "title", "category", "price",
                 "rating", "stock").alias("r"))
    latest = keyed.groupBy("product_id").agg(F.max("r").alias("r"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, target, batch_id)

    return start(latest, checkpoint, sink=sink, mode="update", available_now=available_now)


def _latest_log(spark: SparkSession, target: str) -> DataFrame:
    log = log_since_snapshot(spark, target)
    return log.groupBy("product_id").agg(F.max("r").alias("r"))


def compact_latest_state(spark: SparkSession, target: str) -> str | None:
    """Snapshot the current latest records so readers skip the batches before it."""
    upto = spark.read.parquet(target).agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None:
        return None
    current = log_since_snapshot(spark, target).where(F.col(BATCH_COLUMN) <= upto)
    return write_snapshot(spark, target, current.groupBy("product_id").agg(
        F.max("r").alias("r")), upto)


def read_latest_state(spark: SparkSession, target: str) -> DataFrame:
    """The current latest-record table from the upsert log of ``stream_latest_state``.

    Later entries of a product are never older, so ``max`` of the record
    struct per product (combined map-side) gives the current row.
    """
    best = _latest_log(spark, target)
    return best.select(
        "product_id", "r.run_id", "r.fetched_at", "r.title",
        normalize_category("r.category").alias("category"), "r.price", "r.rating", "r.stock",
        price_tier("r.price").alias("price_tier"), rating_label("r.rating").alias("rating_label"))


def stream_tier_counts_by_night(records: DataFrame, target: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Maintain per-night rows and distinct products by category and price tier.

    State holds the repeated-landing keys already counted and one counter
    per (night, category, tier, product).  Each micro-batch appends the
    counters it changed (update mode) as its own replay-safe partition;
    ``read_tier_counts`` rolls the newest counter of every key up, so a
    restart never double counts.
    """
    curated = curate_product_records(records, "").drop("ingestion_timestamp")
    per_product = (curated.dropDuplicates(list(LANDING_KEY))
                   .groupBy(utc_date("fetched_at").alias("night"), "category", "price_tier",
                            "product_id").agg(F.count("*").alias("n")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, target, batch_id)

    return start(per_product, checkpoint, sink=sink, mode="update", available_now=available_now)


def _newest_counters(spark: SparkSession, target: str, keys: list[str],
                     upto: int | None = None) -> DataFrame:
    log = log_since_snapshot(spark, target)
    if upto is not None:
        log = log.where(F.col(BATCH_COLUMN) <= upto)
    return log.groupBy(*keys).agg(F.max_by("n", BATCH_COLUMN).alias("n"))


def compact_tier_counts(spark: SparkSession, target: str) -> str | None:
    """Snapshot the newest counter of every key so readers skip the batches before it."""
    upto = spark.read.parquet(target).agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None:
        return None
    keys = ["night", "category", "price_tier", "product_id"]
    return write_snapshot(spark, target, _newest_counters(spark, target, keys, upto), upto)


def read_tier_counts(spark: SparkSession, target: str) -> DataFrame:
    """Rows and distinct products per (night, category, price_tier) from the counter log."""
    keys = ["night", "category", "price_tier", "product_id"]
    newest = _newest_counters(spark, target, keys)
    return newest.groupBy("night", "category", "price_tier").agg(
        F.sum("n").alias("n_rows"), F.count("product_id").alias("n_products"))




# Reference SQL (DuckDB) for the final results of the streams, once every
# row has arrived: they equal the batch statements over the whole table.
STREAM_DEDUP_RECORDS_SQL = """
SELECT DISTINCT ON (run_id, page, position) run_id, page, position, fetched_at, landed_at, id,
       title, category, price, rating, stock
FROM product_records
"""

STREAM_LATE_ROWS_SQL = """
SELECT DISTINCT ON (run_id, page, position) run_id, page, position, id AS product_id, fetched_at,
       landed_at, (epoch_us(landed_at) - epoch_us(fetched_at)) / 3600000000.0 AS delay_hours
FROM product_records
WHERE landed_at >= fetched_at + INTERVAL 24 HOUR
"""

STREAM_LATEST_STATE_SQL = LATEST_PRODUCT_STATE_SQL

STREAM_TIER_COUNTS_BY_NIGHT_SQL = TIER_COUNTS_BY_CATEGORY_SQL
