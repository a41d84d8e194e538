"""End-to-end jobs: sinks, restartable loads, publishing, exports and merges."""

import math
import os
import uuid
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import graph, similarity
from shelfwise.operators.approx import approx_distinct_products_by_category, approx_price_quantiles
from shelfwise.operators.catalog import curate_product_records
from shelfwise.operators.products import latest_product_state
from shelfwise.plans import  publish
from shelfwise.sinks.jdbc import append_jdbc
from shelfwise.sources.targets import RESOLVE_DB_TARGETS_SQL, DbTarget, resolve_db_targets
from shelfwise.tables import read_table
from tests.compare import assert_same

AT = "2024-01-02T03:04:05+00:00"


def _derby_url():
    return f"jdbc:derby:memory:shelfwise_{uuid.uuid4().hex};create=true"


DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_rows_of_repeated_tasks_arrive_once(spark):
    """Task 0 was run twice and both runs reached the database; made-up rows."""
    from shelfwise.sinks.jdbc import move_rows

    url = _derby_url()
    staged = spark.createDataFrame([("a", 0, 11), ("b", 0, 11), ("b", 0, 12), ("a", 0, 12), ("a", 1, 5), (None, 1, 5)],
                                   "`Odd name` string, load_part int, load_attempt bigint")
    staged.write.jdbc(url, "goods_load", properties=DERBY)
    staged.select("Odd name").limit(0).write.jdbc(url, "goods", properties=DERBY)
    assert move_rows(spark, url, "goods_load", "goods", ["Odd name"], DERBY) == 4
    assert sorted(str(r[0]) for r in spark.read.jdbc(url, "goods", properties=DERBY).collect()) == ["None", "a", "a", "b"]
    with pytest.raises(Exception, match="(?i)goods_load"):
        spark.read.jdbc(url, "goods_load", properties=DERBY)


def test_failed_load_leaves_the_table_alone(spark):
    url = _derby_url()
    append_jdbc(spark.range(5), url, "goods", DERBY)
    broken = spark.range(100).select(F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error("stopped")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        append_jdbc(broken, url, "goods", DERBY)
    assert spark.read.jdbc(url, "goods", properties=DERBY).count() == 5
    assert append_jdbc(spark.range(0), url, "goods", DERBY) == 0


@pytest.mark.parametrize("host,port,want", [("localhost", None, "localhost:5432"),
                                            ("localhost", "5433", "localhost:5433"),
                                            ("localhost:5432", None, "localhost:5432")])
def test_target_host_and_port(host, port, want):
    t = DbTarget(host=host, db_name="d", user="u", port=port)
    assert f"{t.resolved_host}:{t.resolved_port}" == want


def test_resolve_db_targets(spark, small):
    out = resolve_db_targets(read_table(spark, small, "db_targets"))
    assert assert_same(out, RESOLVE_DB_TARGETS_SQL, small) == 12
    assert "db_user" not in out.columns


def test_publish_writes_one_object_in_feed_order(spark, small, scratch_dir):
    pages = read_table(spark, small, "feed_pages")
    with open(os.path.join(scratch_dir, "neighbour.csv"), "w") as fh:
        fh.write("keep")
    os.makedirs(os.path.join(scratch_dir, "products/processed"), exist_ok=True)
    with open(os.path.join(scratch_dir, "products/processed/other.csv"), "w") as fh:
        fh.write("keep too")
    res = publish.publish_catalog_feed(spark, pages, scratch_dir, at=AT)
    assert res.uri == f"{scratch_dir}/products/processed/catalog.csv"
    assert open(os.path.join(scratch_dir, "products/processed/other.csv")).read() == "keep too"
    header = open(res.uri, encoding="utf-8").readline().strip().split(",")
    assert header[:4] == ["product_id", "title", "description", "category"]
    assert "dimensions.width" in header and header[-1] == "ingestion_timestamp"
    back = spark.read.csv(res.uri, header=True, multiLine=True, escape='"')
    assert back.count() == res.rows_written
    rows = publish.published_catalog(pages, "catalog", AT, with_order=True)
    expected = [r.product_id for r in rows.orderBy("_page_no", "position").collect()]
    assert [int(r[0]) for r in back.select("product_id").collect()] == expected
    # Publishing again replaces only the object.
    publish.publish_catalog_feed(spark, pages, scratch_dir, at=AT)
    assert sorted(os.listdir(os.path.join(scratch_dir, "products/processed")))[-2:] == [
        "catalog.csv", "other.csv"]


def test_publish_store_feed(spark, small, scratch_dir):
    pages = read_table(spark, small, "feed_pages")
    res = publish.publish_store_feed(spark, pages, scratch_dir, at=AT)
    header = open(res.uri, encoding="utf-8").readline().strip()
    assert header == ("product_id,title,price,description,category,rating_rate,rating_count,"
                      "price_tier,rating_label,ingestion_timestamp")


def test_publish_with_no_passing_run_writes_nothing(spark, scratch_dir):
    pages = spark.createDataFrame(
        [(1, 1, "catalog", "https://x/p?skip=0", None, 500, "text/html", "<html/>")],
        "response_id bigint, run_id bigint, feed string, url string, requested_at timestamp, "
        "status int, content_type string, body string")
    res = publish.publish_catalog_feed(spark, pages, scratch_dir)
    assert res.uri is None and not os.path.exists(f"{scratch_dir}/products")


def test_export_survives_awkward_text(spark, scratch_dir):
    from shelfwise.sinks.csv import read_csv_folder, write_csv_folder

    df = spark.createDataFrame([(" p ", 'a"b', "x,y", "l1\nl2", "Crème", float("nan"),
                                 float("inf"), None)],
                               "a string, b string, c string, d string, e string, f double, "
                               "g double, h string")
    write_csv_folder(df, f"{scratch_dir}/o", quote_all=True)
    assert read_csv_folder(spark, f"{scratch_dir}/o", df.schema).collect()[0][:5] == (
        " p ", 'a"b', "x,y", "l1\nl2", "Crème")


def _brute_components(records):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    keys = {}
    for r in records:
        if r.id is None:
            continue
        find(r.id)
        for k in (("s", r.sku), ("b", r.meta.barcode if r.meta else None)):
            if k[1] is None:
                continue
            if k in keys:
                a, b = find(keys[k]), find(r.id)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                keys[k] = r.id
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() if len(g) > 1 for x in g}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_match_union_find(spark, data_dir, folder):
    records = read_table(spark, f"{data_dir}/{folder}", "product_records")
    got = {r.product_id: (r.cluster_id, r.cluster_size)
           for r in graph.duplicate_product_clusters(records).collect()}
    assert got == _brute_components(records.select("id", "sku", "meta").collect())


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_clusters_match_reference_sql(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    records = read_table(spark, root, "product_records")
    assert_same(graph.duplicate_product_clusters(records),
                graph.DUPLICATE_PRODUCT_CLUSTERS_SQL, root)


def test_clusters_follow_chains(spark):
    # Made-up codes: 5-4 share a sku, 4-3 a barcode, 3-1 a sku; 9 stands alone.
    rows = [(5, "A", None), (4, "A", "B1"), (3, "C", "B1"), (1, "C", None), (9, "Z", "Q")]
    df = spark.createDataFrame(rows, "id bigint, sku string, barcode string").select(
        "id", "sku", F.struct(F.col("barcode").alias("barcode")).alias("meta"))
    got = sorted(tuple(r) for r in graph.duplicate_product_clusters(df).collect())
    assert got == [(1, 1, 4), (3, 1, 4), (4, 1, 4), (5, 1, 4)]


def test_near_duplicates_match_all_pairs(spark):
    # Made-up titles with shared and differing words.
    titles = ["Red Wireless Earbuds Pro Max", "Red Wireless Earbuds Pro", "red wireless earbuds pro",
              "Blue Desk Lamp", "Blue Desk Lamp LED", "Blue  Desk-Lamp", "Solo", "Crème Brûlée Set",
              "crème brûlée set", "A B C D E", "A B C D F", "A B C D E F", None, "!!!"]
    df = spark.createDataFrame(list(enumerate(titles, 1)), "product_id bigint, title string")
    got = {(r.product_a, r.product_b): r.jaccard
           for r in similarity.near_duplicate_titles(df).collect()}
    import re

    sets = {i: set(w for w in re.split(r"[^\w]+", t.lower()) if w)
            for i, t in enumerate(titles, 1) if t}
    want = {}
    for a, b in combinations(sorted(sets), 2):
        if not sets[a] or not sets[b]:
            continue
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            want[(a, b)] = j
    assert got.keys() == want.keys() and len(want) >= 4
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)


def test_approx_within_bounds(spark, medium):
    records = read_table(spark, medium, "product_records")
    curated = curate_product_records(records, AT)
    approx = {(r.night, r.category): r.approx_products
              for r in approx_distinct_products_by_category(curated).collect()}
    from shelfwise.functions.time import utc_date

    exact = {(r.night, r.category): r.n for r in curated.where("product_id is not null").groupBy(
        utc_date("fetched_at").alias("night"), "category").agg(
        F.countDistinct("product_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    once = curated.dropDuplicates(["run_id", "page", "position"]).where(
        ~F.isnan("price") & (F.abs("price") < float("inf")))
    prices = {}
    for r in once.select("category", "price").collect():
        prices.setdefault(r.category, []).append(r.price)
    for r in approx_price_quantiles(curated).collect():
        vals = sorted(prices[r.category])
        n = len(vals)
        assert r.n_rows == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ok = [i for i in range(1, n + 1) if vals[i - 1] == got]
            assert any(abs(i - target) <= 0.01 * n for i in ok), (r.category, q)


def test_fetch_and_publish_fetches_each_url_once(spark, scratch_dir):
    from shelfwise.plans.publish import fetch_and_publish

    # Made-up feed pages served from files; the transport counts its calls.
    bodies = {
        f"file://{scratch_dir}/p0.json":
            '{"products": [{"id": 31, "title": "Copper kettle", "price": 20.0, '
            '"category": "Kitchen", "rating": 3.0, "stock": 6, "colour": "red"}], "total": 2, "skip": 0}',
        f"file://{scratch_dir}/p1.json":
            '{"products": [{"id": 7, "title": "Lamp", "price": 120.0, "category": " Home ", '
            '"rating": 2.0, "stock": 3}], "total": 2, "skip": 1}',
    }
    for url, body in bodies.items():
        with open(url[len("file://"):], "w") as fh:
            fh.write(body)
    calls = f"{scratch_dir}/calls"
    os.makedirs(calls)

    def transport(url, timeout):
        with open(f"{calls}/{uuid.uuid4().hex}", "w") as fh:
            fh.write(url)
        with open(url[len("file://"):].split("?")[0]) as fh:
            return 200, "application/json", fh.read()

    urls = [f"{u}?skip={i}" for i, u in enumerate(bodies)]
    res = fetch_and_publish(spark, urls, f"{scratch_dir}/landing", f"{scratch_dir}/bucket",
                            transport=transport, at=AT)
    assert len(os.listdir(calls)) == 2
    text = open(res.uri, encoding="utf-8").read()
    assert "product_id,title,price,category,rating_rate,rating_count,colour,price_tier,rating_label" in text
    assert "31,Copper kettle,20.0,kitchen,3.0,6,red,mid-range,medium" in text
    assert "7,Lamp,120.0,home,2.0,3,,premium,low" in text


def test_fetch_failure_publishes_nothing(spark, scratch_dir):
    from shelfwise.plans.publish import fetch_and_publish

    def transport(url, timeout):
        return 500, "text/html", "<html>down</html>"

    with pytest.raises(RuntimeError, match="http_error"):
        fetch_and_publish(spark, ["https://feed.example/products"], f"{scratch_dir}/landing",
                          f"{scratch_dir}/bucket", transport=transport)
    assert not os.path.exists(f"{scratch_dir}/bucket")
    assert spark.read.parquet(f"{scratch_dir}/landing").count() == 1


def test_write_csv_single_file_keeps_order(spark, scratch_dir):
    from shelfwise.sinks.csv import write_csv

    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "k int, v string").withColumn(
        "_o", F.col("k"))
    target = write_csv(df, f"{scratch_dir}/out/one.csv", single_file=True, order_by=["_o"])
    assert open(target, encoding="utf-8").read().splitlines() == ["k,v", "1,a", "2,b", "3,c"]


def test_csv_object_sink_row(spark, scratch_dir):
    from shelfwise.sinks.csv import write_csv_object

    df = spark.createDataFrame([(1, 10.0)], "product_id bigint, price double")
    uri = write_csv_object(df, spark, f"{scratch_dir}/bucket/products/processed/catalog.csv")
    assert uri.endswith("products/processed/catalog.csv")
    text = open(uri, encoding="utf-8").read()
    assert "product_id,price" in text and "1,10.0" in text


def test_nested_feed_end_to_end(spark, scratch_dir):
    from shelfwise.plans.publish import fetch_and_publish

    # A made-up bare-list page with a nested rating.
    body = ('[{"id": 31, "title": "Copper kettle", "price": 20.0, "category": "Kitchen", '
            '"rating": {"rate": 3.0, "count": 6}}]')

    def transport(url, timeout):
        return 200, "application/json", body

    res = fetch_and_publish(spark, ["https://store.example/api/products?page=1"],
                            f"{scratch_dir}/landing", f"{scratch_dir}/bucket", feed="store",
                            transport=transport, at=AT)
    assert res.uri == f"{scratch_dir}/bucket/products/processed/catalog.csv"
    text = open(res.uri, encoding="utf-8").read()
    assert "product_id,title,price,category,rating_rate,rating_count,price_tier,rating_label" in text
    assert "31,Copper kettle,20.0,kitchen,3.0,6,mid-range,medium" in text
