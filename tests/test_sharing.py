"""Master records, late corrections, recovered nights and pseudonyms."""

import hashlib
import hmac
import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from shelfwise.operators.privacy import keyed_hash
from shelfwise.plans import night_recovery


def test_keyed_hash_is_hmac(spark):
    texts = ["a@b.example", "é" * 200, ""]
    for secret in (b"a made-up secret", bytes(range(64))):
        df = spark.createDataFrame([(t,) for t in [*texts, None]], "t string")
        got = [r[0] for r in df.select(keyed_hash(F.col("t"), secret)).collect()]
        assert got == [hmac.new(secret, t.encode(), hashlib.sha256).hexdigest() for t in texts] + [None]
    with pytest.raises(ValueError):
        keyed_hash(F.col("t"), b"short")


def test_nights_are_completed_from_all_attempts(spark, scratch_dir):
    """Made-up runs of one night: each lacks another page, and one page never came."""
    at = datetime(2026, 3, 1, 2)
    good = lambda *ids: json.dumps({"products": [{"id": i} for i in ids]})
    rows = [(1, 1, "catalog", "u?skip=0", at, 200, good(1, 2)), (2, 1, "catalog", "u?skip=2", at, 500, "down"), (3, 1, "catalog", "u?skip=4", at, 200, None),
            (4, 2, "catalog", "u?skip=0", at + timedelta(hours=1), 200, "{"), (5, 2, "catalog", "u?skip=2", at + timedelta(hours=1), 200, '{"products": {"id": 3, "id": 4}}')]
    pages = spark.createDataFrame(rows, "response_id bigint, run_id bigint, feed string, url string, requested_at timestamp, status int, body string")
    for _ in range(2):
        got = {r.url: (r.n_attempts, r.response_id, r.run_id, r.n_records) for r in night_recovery.recover_nights(spark, pages, f"{scratch_dir}/n").collect()}
        assert got == {"u?skip=0": (2, 1, 1, 2), "u?skip=2": (2, 5, 2, 1), "u?skip=4": (1, None, None, None)}
        records = spark.read.parquet(f"{scratch_dir}/n/records")
        assert sorted(r[0] for r in records.select(F.variant_get("record", "$.id", "int")).collect()) == [1, 2, 4]
        assert [r.url for r in night_recovery.to_fetch_again(spark, f"{scratch_dir}/n").collect()] == ["u?skip=4"]
