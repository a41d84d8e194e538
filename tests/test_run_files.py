"""Files of feed runs, read back and compared with a plain version of the same rules."""

import csv
import json
import os
from datetime import datetime, timedelta

from shelfwise.plans.publish import publish_catalog_feed

SCHEMA = "response_id bigint, run_id bigint, feed string, url string, requested_at timestamp, status int, body string"
START = datetime(2026, 3, 1)


def pages(spark, *runs):
    """``runs``: one list of (skip, body) each."""
    rows = [(100 * r + p, r, "catalog", f"u?skip={skip}", START + timedelta(hours=r), 200, body if isinstance(body, str) else json.dumps(body))
            for r, own in enumerate(runs, 1) for p, (skip, body) in enumerate(own)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def read(path):
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


def product(number, **more):
    return {"id": number, "title": f"Lamp {number}", "price": 10 + number, "category": " Home\t", "rating": 4.5} | more


def test_published_keys(spark, scratch_dir):
    result = publish_catalog_feed(spark, pages(spark, [(0, [product(1, position=3, Price=9)])]), scratch_dir)
    assert result.rows_written == 1 and {"position", "Price"} <= set(read(result.uri)[0])
    empty = publish_catalog_feed(spark, pages(spark, [(0, [product(1)])], [(0, {"products": []})]), scratch_dir)
    assert (empty.run_id, empty.rows_written, len(read(empty.uri))) == (2, 0, 1) and "price_tier" in read(empty.uri)[0]
