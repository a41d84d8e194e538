"""Publishing a feed's curated catalog as one CSV object.

Runs of a feed apply in the order they started; a run with any failed page
writes nothing, so the published object always holds the records of the
latest fully successful run.  Records keep feed order (the url's ``skip`` or
``page`` number, then position in the page) and columns keep the order in
which their keys were first seen, with nested keys written ``parent.child``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.catalog import curate_catalog
from shelfwise.operators.cleaning import q
from shelfwise.plans.run_files import stage_runs, write_runs
from shelfwise.sinks.csv import write_csv_object
from shelfwise.sources import feeds
from shelfwise.sources.feeds import FEEDS
from shelfwise.sources.http import fetch_feed_pages

DEFAULT_PREFIX = "products/processed"
DEFAULT_FILE_NAME = "catalog.csv"

ORDER_COLUMNS = ("_page_no", "position")


@dataclass
class PublishResult:
    uri: str | None
    run_id: int | None
    rows_fetched: int
    rows_written: int


def latest_passing_run(pages: DataFrame, feed: str) -> int | None:
    """The run that started last among those of ``feed`` whose pages all pass.

    Runs are ordered by their small columns and tried from the newest on, so
    only the bodies of the newest runs are parsed, however long the history.
    """
    mine = pages.where(F.col("feed") == feed)
    runs = mine.groupBy("run_id").agg(F.min("requested_at").alias("started_at")).orderBy(
        F.desc("started_at"), F.desc("run_id"))
    for run in runs.toLocalIterator():
        if failures(mine.where(F.col("run_id") == run["run_id"])).first() is None:
            return run["run_id"]
    return None


def failures(pages: DataFrame) -> DataFrame:
    """(url, status, reason) of the pages that can't yield records."""
    return feeds.quarantine_feed_pages(feeds.read_bodies(pages)).select("url", "status", "reason")


def published_catalog(pages: DataFrame, feed: str = "catalog", at: datetime | str | None = None,
                      with_order: bool = False) -> DataFrame:
    """Curated rows of the latest passing run of ``feed``, with the fields of the feed's specification as typed columns.

    With ``with_order`` the rows keep ``_page_no`` and ``position`` for
    sorting.  Fields that no record has are null.  Without a passing run, or
    with one that lists no product, the catalog is empty.
    """
    run_id = F.lit(latest_passing_run(pages, feed)).cast("bigint")
    curated = _typed_rows(pages.where((F.col("feed") == feed) & (F.col("run_id") == run_id)), feed, at)
    return curated if with_order else curated.drop(*ORDER_COLUMNS)


def _typed_rows(run_pages: DataFrame, feed: str, at: datetime | str | None) -> DataFrame:
    placed = feeds.read_bodies(run_pages).withColumn("_page_no", feeds.url_number(FEEDS[feed].page_param))
    records = feeds.flatten_records(feeds.unwrap_records(placed, keep=("_page_no",)), FEEDS[feed].schema)
    return curate_catalog(records, at, feed=FEEDS[feed])


def publish_feed(
    spark: SparkSession,
    pages: DataFrame,
    bucket: str,
    feed: str = "catalog",
    prefix: str = DEFAULT_PREFIX,
    file_name: str = DEFAULT_FILE_NAME,
    at: datetime | str | None = None,
) -> PublishResult:
    """Write the latest passing run's curated catalog to ``<bucket>/<prefix>/<file_name>``.

    ``bucket`` is a file-system root such as ``s3a://bucket`` or a local
    folder.  The file has every key that the run's records carry, whatever its
    name.  When no run passed nothing is written and the previous object stays;
    only the target object is replaced, never other files under the prefix.  A
    run without products gives a file with the specified columns and no rows; a
    run whose records all lack a needed field raises.  Returns the object URI,
    the run, and the rows fetched and written.
    """
    run_id = latest_passing_run(pages, feed)
    if run_id is None:
        return PublishResult(None, None, 0, 0)
    path = f"{prefix.strip('/')}/{file_name}"
    target = f"{bucket.rstrip('/')}/{path}"
    chosen = pages.where(F.col("run_id") == run_id)
    report = write_runs(stage_runs(chosen, feed), feed, bucket, lambda run: path, at).first()
    if not report["published"]:
        rows = published_catalog(chosen, feed, at)
        if not rows.isEmpty() or feeds.unwrap_records(feeds.read_bodies(chosen)).take(1):
            raise ValueError(f"run {run_id} lacks a field that every catalog row needs")
        write_csv_object(rows, spark, target)
    return PublishResult(target, run_id, report["rows_read"] or 0, report["rows_written"] or 0)


def read_published(spark: SparkSession, uri: str | None, feed: str = "catalog") -> DataFrame:
    """A published file read back, with the typed columns of ``published_catalog``; other columns are left out.

    Without a file (``uri`` is null) there are no rows.
    """
    nothing = spark.createDataFrame([], "run_id bigint, response_id bigint, feed string, url string, requested_at timestamp, status int, body string")
    typed = _typed_rows(nothing, feed, "").drop(*ORDER_COLUMNS).schema
    if uri is None:
        return spark.createDataFrame([], typed)
    # An empty field is null, a quoted one empty text.
    rows = spark.read.csv(uri, header=True, multiLine=True, escape='"', encoding="UTF-8", nullValue="\0")
    written = {name.replace(".", "_"): name for name in rows.columns}
    return rows.select(*[(q(written[f.name]) if f.name in written else F.lit(None)).cast(f.dataType).alias(f.name) for f in typed.fields])


def publish_catalog_feed(spark: SparkSession, pages: DataFrame, bucket: str,
                         prefix: str = DEFAULT_PREFIX, file_name: str = DEFAULT_FILE_NAME,
                         at: datetime | str | None = None) -> PublishResult:
    """Publish the flat-rating catalog feed (wrapped pages ordered by ``skip``)."""
    return publish_feed(spark, pages, bucket, "catalog", prefix, file_name, at)


def publish_store_feed(spark: SparkSession, pages: DataFrame, bucket: str,
                       prefix: str = DEFAULT_PREFIX, file_name: str = DEFAULT_FILE_NAME,
                       at: datetime | str | None = None) -> PublishResult:
    """Publish the nested-rating store feed (bare lists ordered by ``page``)."""
    return publish_feed(spark, pages, bucket, "store", prefix, file_name, at)


def fetch_and_publish(
    spark: SparkSession,
    urls: list[str],
    landing_path: str,
    bucket: str,
    feed: str = "catalog",
    prefix: str = DEFAULT_PREFIX,
    file_name: str = DEFAULT_FILE_NAME,
    timeout: float = 30.0,
    transport=None,
    at: datetime | str | None = None,
) -> PublishResult:
    """Fetch a feed's pages once, land them, and publish this run if every page passed.

    The responses are written to ``landing_path`` (a feed-pages table, one
    row per request) before anything parses them, so no URL is requested
    twice even if Spark recomputes a stage.  A failed run is landed for the
    record, publishes nothing and raises with the first page that failed and
    why; the previous object stays.
    """
    started = datetime.now(timezone.utc)
    run_id = int(started.timestamp() * 1_000_000)
    url_df = spark.createDataFrame([(u,) for u in urls], "url string").repartition(
        max(1, min(len(urls), spark.sparkContext.defaultParallelism)))
    fetched = fetch_feed_pages(url_df, timeout, transport)
    landed = fetched.select(
        F.xxhash64(F.lit(run_id), "url").alias("response_id"), F.lit(run_id).alias("run_id"),
        F.lit(feed).alias("feed"), "url", "requested_at",
        F.coalesce("status", F.lit(599)).alias("status"), "content_type", "body", "error")
    landed.write.mode("append").parquet(landing_path)
    pages = spark.read.parquet(landing_path).where(F.col("run_id") == run_id)
    failed = failures(pages).first()
    if failed is not None:
        raise RuntimeError(f"{failed['url']} failed: {failed['reason']} (status {failed['status']})")
    return publish_feed(spark, pages, bucket, feed, prefix, file_name, at)
