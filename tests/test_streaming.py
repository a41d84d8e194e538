"""Streams equal their batch jobs, and survive a stop and restart."""

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import products, reports
from shelfwise.operators.catalog import curate_product_records
from shelfwise.streaming import records as rec_streams
from shelfwise.tables import read_table
from tests.compare import assert_same, rows_of_spark

AT = "2024-01-02T03:04:05+00:00"


def _land(spark, df, order_col, folder, files=8, per_batch=2):
    df.repartitionByRange(files, order_col).write.parquet(folder)
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", per_batch).parquet(folder)


def _rows(df, drop=()):
    return sorted(rows_of_spark(df.drop(*drop))[1], key=repr)


@pytest.fixture()
def records(spark, small):
    return read_table(spark, small, "product_records")


def _run(job, stream, base, **kw):
    q = job(stream, f"{base}/out", f"{base}/cp", **kw)
    q.awaitTermination()
    return q


def test_stream_dedup_equals_batch(spark, records, scratch_dir, small):
    base = f"{scratch_dir}/dedup"
    _run(rec_streams.stream_dedup_records, _land(spark, records, "landed_at", f"{base}/in"), base)
    got = spark.read.parquet(f"{base}/out")
    assert _rows(got) == _rows(products.dedup_landed_rows(records))
    cols = ["run_id", "page", "position", "fetched_at", "landed_at", "id", "title", "category",
            "price", "rating", "stock"]
    assert_same(got.select(*cols), rec_streams.STREAM_DEDUP_RECORDS_SQL, small)


def test_stream_late_rows(spark, records, scratch_dir, small):
    base = f"{scratch_dir}/late"
    _run(rec_streams.stream_late_rows, _land(spark, records, "landed_at", f"{base}/in"), base)
    got = spark.read.parquet(f"{base}/out")
    late = products.dedup_landed_rows(records).where(
        F.col("landed_at") >= F.col("fetched_at") + F.expr("INTERVAL 24 HOURS"))
    assert sorted(tuple(r) for r in got.select("run_id", "page", "position").collect()) == sorted(
        tuple(r) for r in late.select("run_id", "page", "position").collect())
    assert got.where("delay_hours < 24").count() == 0
    assert_same(got, rec_streams.STREAM_LATE_ROWS_SQL, small)


def test_stream_latest_state_equals_batch(spark, records, scratch_dir):
    base = f"{scratch_dir}/latest"
    # Land newest rows first so late rows must not overwrite newer ones.
    stream = _land(spark, records.withColumn("_k", -F.unix_micros("landed_at")), "_k",
                   f"{base}/in").drop("_k")
    _run(rec_streams.stream_latest_state, stream, base)
    got = rec_streams.read_latest_state(spark, f"{base}/out")
    assert _rows(got) == _rows(products.latest_product_state(records))


def test_stream_tier_counts_equals_batch_after_restart(spark, records, scratch_dir):
    base = f"{scratch_dir}/tiers"
    stream = _land(spark, records, "landed_at", f"{base}/in", files=6, per_batch=1)
    q = rec_streams.stream_tier_counts_by_night(stream, f"{base}/out", f"{base}/cp",
                                                available_now=False)
    while len(q.recentProgress) < 2:
        q.awaitTermination(0.5)
    q.stop()
    again = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(
        f"{base}/in")
    _run(rec_streams.stream_tier_counts_by_night, again, base)
    got = rec_streams.read_tier_counts(spark, f"{base}/out")
    want = reports.tier_counts_by_category(curate_product_records(records, AT))
    assert _rows(got) == _rows(want)


def test_streams_on_odd_tables_equal_batch(spark, data_dir, scratch_dir):
    records = read_table(spark, f"{data_dir}/odd", "product_records")
    stream = _land(spark, records, "landed_at", f"{scratch_dir}/in", files=5, per_batch=1)
    _run(rec_streams.stream_dedup_records, stream, f"{scratch_dir}/dedup")
    assert _rows(spark.read.parquet(f"{scratch_dir}/dedup/out")) == _rows(
        products.dedup_landed_rows(records))
    stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(
        f"{scratch_dir}/in")
    _run(rec_streams.stream_latest_state, stream, f"{scratch_dir}/latest")
    assert _rows(rec_streams.read_latest_state(spark, f"{scratch_dir}/latest/out")) == _rows(
        products.latest_product_state(records))
    stream = spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(
        f"{scratch_dir}/in")
    _run(rec_streams.stream_tier_counts_by_night, stream, f"{scratch_dir}/tiers")
    assert _rows(rec_streams.read_tier_counts(spark, f"{scratch_dir}/tiers/out")) == _rows(
        reports.tier_counts_by_category(curate_product_records(records, AT)))


def test_compacted_logs_equal_batch_as_data_keeps_arriving(spark, records, scratch_dir):
    cut = records.selectExpr("percentile_approx(unix_micros(landed_at), 0.5)").first()[0]
    first = records.where(F.unix_micros("landed_at") <= cut)
    later = records.where(F.unix_micros("landed_at") > cut)
    first.repartitionByRange(3, "landed_at").write.parquet(f"{scratch_dir}/in")

    def stream():
        return spark.readStream.schema(records.schema).option("maxFilesPerTrigger", 1).parquet(
            f"{scratch_dir}/in")

    _run(rec_streams.stream_latest_state, stream(), f"{scratch_dir}/latest")
    _run(rec_streams.stream_tier_counts_by_night, stream(), f"{scratch_dir}/tiers")
    assert rec_streams.compact_latest_state(spark, f"{scratch_dir}/latest/out")
    assert rec_streams.compact_tier_counts(spark, f"{scratch_dir}/tiers/out")
    assert _rows(rec_streams.read_latest_state(spark, f"{scratch_dir}/latest/out")) == _rows(
        products.latest_product_state(first))
    later.repartitionByRange(3, "landed_at").write.mode("append").parquet(f"{scratch_dir}/in")
    _run(rec_streams.stream_latest_state, stream(), f"{scratch_dir}/latest")
    _run(rec_streams.stream_tier_counts_by_night, stream(), f"{scratch_dir}/tiers")
    assert _rows(rec_streams.read_latest_state(spark, f"{scratch_dir}/latest/out")) == _rows(
        products.latest_product_state(records))
    assert _rows(rec_streams.read_tier_counts(spark, f"{scratch_dir}/tiers/out")) == _rows(
        reports.tier_counts_by_category(curate_product_records(records, AT)))
