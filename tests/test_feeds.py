"""Feed pages: shapes, failure reasons, records and key order, checked by brute force."""

import json
from collections import defaultdict

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shelfwise.sources import feeds
from shelfwise.tables import read_table

PAGE_SCHEMA = "response_id bigint, run_id bigint, feed string, url string, status int, body string"


def _page(rid, body, status=200, run=1, feed="catalog", skip=0):
    return (rid, run, feed, f"https://feed.example/p?limit=30&skip={skip}", status, body)


@pytest.mark.parametrize("body,status,reason", [
    ('{"products": [{"id": 1}], "total": 1}', 200, None),
    ('[{"id": 1}, {"id": 2}]', 200, None),
    ('{"products": {"id": 5}}', 200, None),
    ("[]", 200, None),
    ("<html>oops</html>", 503, "http_error"),
    ('{"products": []}', 404, "http_error"),
    (None, 200, "no_body"),
    ('{"products": [{"id": 1}', 200, "invalid_json"),
    ('{"products": [{"id": 1}]} trailing', 200, "invalid_json"),
    ('[{"id": 1}] 2', 200, "invalid_json"),
    ('"maintenance" page', 200, "invalid_json"),
    (' \n[{"id": 1}]\n', 200, None),
    ('{"total": 0}', 200, "bad_shape"),
    ("7", 200, "bad_shape"),
    ('"maintenance"', 200, "bad_shape"),
    ("[1, 2]", 200, "bad_shape"),
    ('{"products": [1, 2]}', 200, "bad_shape"),
    ('{"products": null, "total": 3}', 200, "null_products"),
])
def test_failure_reason(spark, body, status, reason):
    df = spark.createDataFrame([_page(1, body, status)], PAGE_SCHEMA)
    got = feeds.parse_pages(df).select("reason").first()[0]
    assert got == reason


def test_unwrap_positions_and_lone_object(spark):
    rows = [_page(1, '{"products": [{"id": 10}, {"id": 11}]}'),
            _page(2, '{"products": {"id": 12, "title": " Padded "}}'),
            _page(3, '[{"id": 13}]'), _page(4, "7")]
    out = feeds.land_feed_records(spark.createDataFrame(rows, PAGE_SCHEMA))
    got = sorted((r.response_id, r.position, r.id, r.title) for r in out.collect())
    assert got == [(1, 0, 10, None), (1, 1, 11, None), (2, 0, 12, " Padded "), (3, 0, 13, None)]


def _brute_records(pages):
    out = []
    for p in pages:
        if p.feed != "catalog" or p.status >= 400 or p.body is None:
            continue
        try:
            doc = json.loads(p.body)
        except ValueError:
            continue
        if isinstance(doc, list) and all(isinstance(x, dict) for x in doc):
            recs = doc
        elif isinstance(doc, dict) and "products" in doc:
            v = doc["products"]
            if isinstance(v, dict):
                recs = [v]
            elif isinstance(v, list) and all(isinstance(x, dict) for x in v):
                recs = v
            else:
                continue
        else:
            continue
        for i, r in enumerate(recs):
            out.append((p.response_id, i, r.get("id"), r.get("price"), r.get("category"),
                        (r.get("dimensions") or {}).get("width"),
                        (r.get("meta") or {}).get("barcode")))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_land_feed_records_matches_python(spark, data_dir, folder):
    pages = read_table(spark, f"{data_dir}/{folder}", "feed_pages")
    got = feeds.land_feed_records(pages).select(
        "response_id", "position", "id", "price", "category", "dimensions_width",
        "meta_barcode").collect()
    assert sorted([tuple(r) for r in got], key=repr) == _brute_records(pages.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pagination_matches_python(spark, data_dir, folder):
    pages = read_table(spark, f"{data_dir}/{folder}", "feed_pages")
    runs = defaultdict(lambda: [0, 0, 0, None])
    reasons = {r.response_id: r.reason for r in feeds.parse_pages(pages).collect()}
    for p in pages.where("feed = 'catalog'").collect():
        run = runs[p.run_id]
        run[0] += 1
        if reasons[p.response_id] is not None:
            run[1] += 1
            continue
        doc = json.loads(p.body)
        if isinstance(doc, list):
            run[2] += len(doc)
        else:
            v = doc["products"]
            run[2] += 1 if isinstance(v, dict) else len(v)
            t = doc.get("total")
            if isinstance(t, int) and not isinstance(t, bool):
                run[3] = t if run[3] is None else max(run[3], t)
    want = {k: (v[0], v[1], v[2], v[3], v[1] == 0 and v[3] is not None and v[2] == v[3])
            for k, v in runs.items()}
    got = {r.run_id: (r.n_pages, r.n_failed, r.records_received, r.total_claimed, r.complete)
           for r in feeds.pagination_completeness(pages).collect()}
    assert got == want


def _flatten_order(records):
    names = []
    for rec in records:
        top = [k for k, v in rec.items() if not isinstance(v, dict)]
        nested = [f"{k}.{c}" for k, v in rec.items() if isinstance(v, dict) for c in v]
        for n in top + nested:
            if n not in names:
                names.append(n)
    return names


def test_key_order_is_first_seen(spark):
    bodies = [
        _page(1, '{"products": [{"z": 1, "n": {"y": 2, "b": 1}, "a": 3}], "total": 2}', skip=0),
        _page(2, '{"products": [{"q": 1, "z": 2, "e": {}, "n": {"c": 0}}], "total": 2}', skip=30),
    ]
    df = spark.createDataFrame(bodies, PAGE_SCHEMA)
    got = [r.column_name for r in feeds.record_key_order(df).orderBy("ordinal").collect()]
    want = _flatten_order([{"z": 1, "n": {"y": 2, "b": 1}, "a": 3},
                           {"q": 1, "z": 2, "e": {}, "n": {"c": 0}}])
    assert got == want == ["z", "a", "n.y", "n.b", "q", "n.c"]


def test_key_order_of_real_runs_matches_python(spark, small):
    pages = read_table(spark, small, "feed_pages")
    got = defaultdict(list)
    for r in feeds.record_key_order(pages).orderBy("run_id", "ordinal").collect():
        got[r.run_id].append(r.column_name)
    reasons = {r.response_id: r.reason for r in feeds.parse_pages(pages).collect()}
    by_run = defaultdict(list)
    for p in pages.where("feed = 'catalog'").collect():
        by_run[p.run_id].append(p)
    want = {}
    for run, ps in by_run.items():
        if any(reasons[p.response_id] for p in ps):
            continue
        recs = []
        for p in sorted(ps, key=lambda p: int(p.url.split("skip=")[1])):
            doc = json.loads(p.body)
            v = doc if isinstance(doc, list) else doc["products"]
            recs.extend([v] if isinstance(v, dict) else v)
        want[run] = _flatten_order(recs)
    assert dict(got) == want


def test_run_outcomes(spark, small):
    pages = read_table(spark, small, "feed_pages")
    out = {(r.feed, r.fetch_day): r for r in feeds.fetch_run_outcomes(pages).collect()}
    failed = {r.run_id for r in feeds.quarantine_feed_pages(pages).collect()}
    starts = defaultdict(lambda: None)
    feed_of = {}
    for p in pages.collect():
        feed_of[p.run_id] = p.feed
        if starts[p.run_id] is None or p.requested_at < starts[p.run_id]:
            starts[p.run_id] = p.requested_at
    groups = defaultdict(list)
    for run, t in starts.items():
        groups[(feed_of[run], t.date())].append((t, run))
    assert set(out) == set(groups)
    for key, runs in groups.items():
        runs.sort()
        passing = [r for _, r in runs if r not in failed]
        row = out[key]
        assert row.n_runs == len(runs)
        assert row.n_failed == len([r for _, r in runs if r in failed])
        assert row.first_passing_run == (passing[0] if passing else None)
        assert row.last_run == runs[-1][1]


def test_schema_drift_between_runs(spark):
    rows = [
        (1, 10, "catalog", "https://f/p?skip=0", "2026-03-01 02:00:00", 200,
         '{"products": [{"id": 1, "a": 1, "m": {"x": 1}}]}'),
        (2, 11, "catalog", "https://f/p?skip=0", "2026-03-02 02:00:00", 500, "<html/>"),
        (3, 12, "catalog", "https://f/p?skip=0", "2026-03-03 02:00:00", 200,
         '{"products": [{"id": 2, "b": 1, "m": {"x": 1, "y": 2}}]}'),
    ]
    df = spark.createDataFrame(rows, "response_id bigint, run_id bigint, feed string, url string, "
                                     "requested_at string, status int, body string").withColumn(
        "requested_at", F.to_timestamp("requested_at"))
    got = sorted(tuple(r) for r in feeds.feed_schema_drift(df).collect())
    assert got == [(12, 10, "a", "removed"), (12, 10, "b", "added"), (12, 10, "m.y", "added")]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_page_queries_match_reference_sql(spark, data_dir, folder):
    from tests.compare import assert_same

    root = f"{data_dir}/{folder}"
    pages = read_table(spark, root, "feed_pages")
    assert_same(feeds.quarantine_feed_pages(pages), feeds.QUARANTINE_FEED_PAGES_SQL, root)
    assert_same(feeds.fetch_run_outcomes(pages), feeds.FETCH_RUN_OUTCOMES_SQL, root)
    assert_same(feeds.pagination_completeness(pages), feeds.PAGINATION_COMPLETENESS_SQL, root)
    assert_same(feeds.land_feed_records(pages), feeds.LAND_FEED_RECORDS_SQL, root)
    assert_same(feeds.record_key_order(pages), feeds.FEED_COLUMN_ORDER_SQL, root)
    assert_same(feeds.feed_schema_drift(pages), feeds.FEED_SCHEMA_DRIFT_SQL, root)


@pytest.mark.parametrize("body,reason", [
    ("[null]", "bad_shape"), ('[{"id":1},null]', "bad_shape"), ('{"products":[null]}', "bad_shape"),
    ('{"products":[{"id":1},2]}', "bad_shape"), ("[]", None), ("[{}]", None), ('{"products":[]}', None),
    ('[{"id":1}] [{"id":2}]', "invalid_json"), ("[[1]] , [[2]]", "invalid_json"), ("1,2", "invalid_json"),
    ("", "invalid_json"), (" ", "invalid_json"), ('[{"id":1}', "invalid_json"), ('[{"id":1}]]', "invalid_json"),
    (' [{"id":1}]\n', None), ("7", "bad_shape"), ('"text"', "bad_shape")])
def test_whole_text_is_validated(spark, body, reason):
    pages = spark.createDataFrame([(1, 1, "catalog", "u", 200, body)],
                                  "response_id bigint, run_id bigint, feed string, url string, status int, body string")
    assert feeds.parse_pages(pages).first()["reason"] == reason


@pytest.mark.parametrize("body, records", [
    # Made-up bodies that a parser of whole documents refuses or misreads.
    ('[{"id":1,"id":2,"title":"a"}]', [(2, "a")]), ('{"products":[{"title":"b","id":1,"title":"c"}],"total":1}', [(1, "c")]),
    ('{"products":{"id":3,"id":4}}', [(4, None)]), ('[{"id":1}],0]', None), ('[{"id":1,"id":2}] x', None), ('1,0]', None)])
def test_repeated_keys_and_trailing_text(spark, body, records):
    pages = spark.createDataFrame([(1, 1, "catalog", "u", 200, body)],
                                  "response_id bigint, run_id bigint, feed string, url string, status int, body string")
    reason = feeds.parse_pages(feeds.read_bodies(pages)).first()["reason"]
    assert reason == (None if records else "invalid_json")
    assert [(r["id"], r["title"]) for r in feeds.land_feed_records(feeds.read_bodies(pages)).collect()] == (records or [])


def test_publishing_an_empty_run_gives_an_empty_catalog(spark):
    """Made-up runs: one without products, and none that passes."""
    from shelfwise.plans.publish import published_catalog

    schema = "response_id bigint, run_id bigint, feed string, url string, requested_at timestamp, status int, body string"
    when = datetime(2026, 3, 1)
    empty = spark.createDataFrame([(1, 1, "catalog", "u?skip=0", when, 200, '{"products": []}')], schema)
    for pages in (empty, empty.where("false")):
        rows = published_catalog(pages)
        assert rows.count() == 0 and {"product_id", "price", "category", "rating_rate", "brand"} <= set(rows.columns)
