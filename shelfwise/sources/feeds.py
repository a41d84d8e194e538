"""Feed pages: validate, classify, unwrap and flatten JSON responses.

A feed page is one HTTP response.  Catalog feeds wrap their records as
``{"products": [...], "total", "skip", "limit"}``; store feeds send a bare
list.  A body is parsed into a VARIANT with ``try_parse_json``; the page's
shape, its failure reason and its records are all read from that value inside
the JVM.  Bodies that no VARIANT can hold are read by ``read_bodies``, which the
jobs apply first.  Records become rows with ``posexplode`` and typed
columns with one ``variant_get`` cast, so the work is split by page across the
cluster with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.time import utc_date
from shelfwise.operators.cleaning import flatten_structs
from shelfwise.operators.once import with_once
from shelfwise.sources.bodies import record_fields, record_texts

S, D, L = T.StringType(), T.DoubleType(), T.LongType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


# Record fields of the flat-rating catalog feed, nested objects last.
CATALOG_RECORD_SCHEMA = _struct(
    ("id", L), ("title", S), ("description", S), ("category", S), ("price", D),
    ("discountPercentage", D), ("rating", D), ("stock", L), ("tags", T.ArrayType(S)),
    ("brand", S), ("sku", S), ("weight", D), ("warrantyInformation", S),
    ("shippingInformation", S), ("availabilityStatus", S),
    ("reviews", T.ArrayType(_struct(("rating", L), ("comment", S), ("date", S),
                                    ("reviewerName", S), ("reviewerEmail", S)))),
    ("returnPolicy", S), ("minimumOrderQuantity", L), ("images", T.ArrayType(S)),
    ("thumbnail", S),
    ("dimensions", _struct(("width", D), ("height", D), ("depth", D))),
    ("meta", _struct(("createdAt", S), ("updatedAt", S), ("barcode", S), ("qrCode", S))),
)

# Record fields of the nested-rating store feed.
STORE_RECORD_SCHEMA = _struct(
    ("id", L), ("title", S), ("price", D), ("description", S), ("category", S),
    ("image", S), ("rating", _struct(("rate", D), ("count", L))),
)

@dataclass(frozen=True)
class FeedSpec:
    """What sets one product feed apart."""

    #: Fields of a record, nested objects as structs.
    schema: T.StructType
    #: Field (nested: parent.child) -> column of the curated catalog.
    columns: Mapping[str, str]
    #: URL parameter that orders a run's pages.
    page_param: str


CATALOG_FEED = FeedSpec(CATALOG_RECORD_SCHEMA, {
    "id": "product_id", "rating": "rating_rate", "stock": "rating_count"}, "skip")
STORE_FEED = FeedSpec(STORE_RECORD_SCHEMA, {
    "id": "product_id", "rating.rate": "rating_rate", "rating.count": "rating_count"}, "page")
FEEDS = {"catalog": CATALOG_FEED, "store": STORE_FEED}

# The parser stops after the first complete value.  Put into a list before a
# closing mark, a body is one whole value exactly if the list has two elements
# and the second is the mark.
_MARK = "end of the response body"
WHOLE_VALUE = f"try_parse_json(CASE WHEN octet_length(body) < {1 << 27} THEN concat('[', body, '\\n,\"{_MARK}\"]') END)"

FAILURE_REASONS = ("http_error", "no_body", "invalid_json", "bad_shape", "null_products")


def _list_of_objects(value: str) -> Column:
    """Whether a VARIANT is a list whose every element is an object; an empty list is one."""
    return F.coalesce(F.expr(
        f"forall(try_variant_get({value}, '$', 'array<variant>'), x -> coalesce(schema_of_variant(x), '') LIKE 'OBJECT<%')"), F.lit(False))


_CUT = "struct<reason: string, shape: string, other: string, records: array<string>>"


def _whole_bodies(pages: DataFrame) -> DataFrame:
    """``pages`` with ``doc``, each body parsed as one VARIANT; null if it can't be."""
    parsed = with_once(pages, _listed=F.expr(WHOLE_VALUE))
    return with_once(parsed, doc=F.expr(
        f"CASE WHEN size(variant_get(_listed, '$', 'array<variant>')) = 2 AND try_variant_get(_listed, '$[1]', 'string') = '{_MARK}' "
        "THEN variant_get(_listed, '$[0]') END")).drop("_listed")


def read_bodies(pages: DataFrame) -> DataFrame:
    """``pages`` with all bodies read, for any function here that takes pages.

    A VARIANT can't hold a body over 128 MiB or an object that repeats a key.
    Such bodies are read record by record, in Python; without this step they
    count as invalid and everything stays in the JVM.  New columns are ``doc``
    and ``cut``, which has the records of those bodies as JSON texts.
    """
    parsed = _whole_bodies(pages)
    unread = F.col("doc").isNull() & (F.coalesce("status", F.lit(0)) < 400)
    parsed = parsed.withColumn("cut", record_texts()(F.when(unread, F.col("body"))))
    return with_once(parsed, doc=F.coalesce("doc", F.try_parse_json("cut.other")))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body), ``cut``, ``shape`` and ``reason`` to every page.

    ``reason`` is the first failure that applies, null for a usable page:
    http_error (status 400 or more), no_body, invalid_json (not one JSON
    value), bad_shape (neither a list of objects nor an object with key
    ``products`` holding an object or a list of objects), null_products.
    ``shape`` is 'list', 'wrapped_list' or 'wrapped_object' for usable pages.
    Pages of ``read_bodies`` are taken as they were read there.
    """
    parsed = pages if "cut" in pages.columns else _whole_bodies(pages).withColumn("cut", F.lit(None).cast(_CUT))
    parsed = with_once(parsed, _top=F.expr("schema_of_variant(doc)"),
                       _products=F.expr("variant_get(doc, '$.products')"))
    parsed = with_once(parsed, _inner=F.expr("schema_of_variant(_products)"), _list=_list_of_objects("doc"),
                       _inner_list=_list_of_objects("_products"),
                       _null_products=F.expr("is_variant_null(_products)"))
    top, inner, products = F.col("_top"), F.col("_inner"), F.col("_products")
    is_object = top.startswith("OBJECT<")
    shape = (
        F.when(F.col("cut").isNotNull(), F.col("cut.shape"))
        .when(F.col("_list"), "list")
        .when(is_object & products.isNotNull() & inner.startswith("OBJECT<"), "wrapped_object")
        .when(is_object & products.isNotNull() & F.col("_inner_list"), "wrapped_list")
    )
    reason = (
        F.when(F.col("status") >= 400, "http_error")
        .when(F.col("body").isNull(), "no_body")
        .when(F.col("cut").isNotNull(), F.col("cut.reason"))
        .when(F.col("doc").isNull(), "invalid_json")
        .when(is_object & products.isNotNull() & F.col("_null_products"), "null_products")
        .when(shape.isNull(), "bad_shape")
    )
    return (parsed.withColumn("shape", shape).withColumn("reason", reason)
            .drop("_top", "_products", "_inner", "_list", "_inner_list", "_null_products"))


def quarantine_feed_pages(pages: DataFrame) -> DataFrame:
    """Every page that cannot yield records, with the first reason that applies."""
    return (parse_pages(pages).where(F.col("reason").isNotNull())
            .select("response_id", "run_id", "feed", "url", "status", "reason"))


def record_variants(parsed: DataFrame) -> Column:
    """The page's records as ARRAY<VARIANT>; a lone wrapped object is one record."""
    return (
        F.when(F.col("cut.records").isNotNull(), F.transform("cut.records", F.parse_json))
        .when(F.col("shape") == "list", F.expr("variant_get(doc, '$', 'array<variant>')"))
        .when(F.col("shape") == "wrapped_list",
              F.expr("variant_get(doc, '$.products', 'array<variant>')"))
        .when(F.col("shape") == "wrapped_object",
              F.array(F.expr("variant_get(doc, '$.products')")))
    )


def unwrap_records(pages: DataFrame, keep: tuple[str, ...] = ("response_id", "run_id")) -> DataFrame:
    """One row per record of every usable page: ``keep`` columns, ``position``, ``record``.

    ``position`` is the 0-based index within the page; ``record`` a VARIANT.
    """
    parsed = parse_pages(pages).where(F.col("reason").isNull())
    return parsed.select(*keep, F.posexplode(record_variants(parsed)).alias("position", "record")
                         ).withColumn("position", F.col("position").cast("int"))


def flatten_records(records: DataFrame, schema: T.StructType | None = None, sep: str = "_",
                    record_col: str = "record") -> DataFrame:
    """Cast each VARIANT record to ``schema`` and flatten nested objects.

    Without a schema, one pass infers it from the records themselves.
    Absent keys and JSON nulls become null; values keep their text (no
    trimming or case change).  A value that cannot be cast fails the job
    rather than turning silently into null.
    """
    if schema is None:
        schema = infer_record_schema(records, record_col)
    others = [c for c in records.columns if c != record_col]
    typed = with_once(records, _r=F.expr(
        f"variant_get({record_col}, '$', '{schema.simpleString()}')")).drop(record_col)
    return flatten_structs(typed.select(*others, "_r.*"), sep)


def land_feed_records(pages: DataFrame, schema: T.StructType = CATALOG_RECORD_SCHEMA,
                      feed: str = "catalog") -> DataFrame:
    """Usable pages of ``feed`` unwrapped and flattened, one row per record.

    Columns: response_id, run_id, position, then the record's fields with
    nested objects as ``parent_field`` leaves.  A page fetched by several
    runs gives rows for each run.
    """
    mine = pages.where(F.col("feed") == feed)
    return flatten_records(unwrap_records(mine), schema)


def url_number(param: str) -> Column:
    """Integer value of a query parameter of the page url, e.g. ``skip`` or ``page``;
    0 when the url has none."""
    text = F.regexp_extract(F.col("url"), f"[?&]{param}=([0-9]+)", 1)
    return F.when(text != "", text.cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def run_outcomes(pages: DataFrame) -> DataFrame:
    """One row per run: feed, start (first request), pages and failed pages."""
    parsed = parse_pages(pages)
    return parsed.groupBy("run_id").agg(
        F.first("feed").alias("feed"),
        F.min("requested_at").alias("started_at"),
        F.count("*").alias("n_pages"),
        F.count_if(F.col("reason").isNotNull()).alias("n_failed"),
    )


def latest_passing_run(pages: DataFrame, feed: str) -> DataFrame:
    """A one-row DataFrame holding the run_id of the latest fully passing run of ``feed``.

    Runs apply in the order they started; the latest passing one is what a
    publisher leaves in place.  Empty when no run passed.
    """
    outcomes = run_outcomes(pages.where(F.col("feed") == feed)).where(F.col("n_failed") == 0)
    return outcomes.agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id")
                        ).where(F.col("run_id").isNotNull())


def pagination_completeness(pages: DataFrame, feed: str = "catalog") -> DataFrame:
    """Per run: pages, failed pages, records received and the total the feed claims."""
    parsed = parse_pages(pages.where(F.col("feed") == feed))
    ok = F.col("reason").isNull()
    n_records = F.size(record_variants(parsed))
    total = F.expr("try_variant_get(doc, '$.total', 'bigint')")
    numeric_total = F.expr("schema_of_variant(variant_get(doc, '$.total'))").isin(
        "BIGINT", "INT", "SMALLINT", "TINYINT") | F.expr(
        "schema_of_variant(variant_get(doc, '$.total'))").rlike("DECIMAL|DOUBLE|FLOAT")
    per_run = parsed.groupBy("run_id").agg(
        F.count("*").alias("n_pages"),
        F.count_if(~ok).alias("n_failed"),
        F.coalesce(F.sum(F.when(ok, n_records)), F.lit(0)).cast("bigint").alias("records_received"),
        F.max(F.when(ok & numeric_total, total)).alias("total_claimed"),
    )
    complete = ((F.col("n_failed") == 0) & F.col("total_claimed").isNotNull()
                & (F.col("records_received") == F.col("total_claimed")))
    return per_run.withColumn("complete", F.coalesce(complete, F.lit(False)))


def fetch_run_outcomes(pages: DataFrame) -> DataFrame:
    """Per feed and UTC day of a run's start: runs, failed runs, first passing and last run."""
    runs = run_outcomes(pages).withColumn("fetch_day", utc_date("started_at"))
    passing = F.col("n_failed") == 0
    order = F.struct("started_at", "run_id")
    return runs.groupBy("feed", "fetch_day").agg(
        F.count("*").alias("n_runs"),
        F.count_if(~passing).alias("n_failed"),
        F.min_by(F.when(passing, F.col("run_id")),
                 F.when(passing, order)).alias("first_passing_run"),
        F.max_by("run_id", order).alias("last_run"),
    )


def record_key_order(pages: DataFrame, feed: str = "catalog", order_param: str = "skip") -> DataFrame:
    """(run_id, column_name, ordinal) for every run of ``feed`` whose pages all pass.

    Names follow the rules of a flattening that keeps first-seen order:
    records are taken by the url's ``order_param`` then position; within a
    record, top-level keys holding scalars, lists or null come first in
    document order, then leaves of nested objects as ``parent.child``.  A
    name takes the place where it is first seen.  Each page is reduced to its
    distinct names before anything is shuffled.
    """
    read = pages.where(F.col("feed") == feed).select(
        "run_id", url_number(order_param).alias("page_no"),
        record_fields(values=False)(F.when(F.coalesce("status", F.lit(0)) < 400, F.col("body"))).alias("read"))
    # A page that can't yield records gives one row without a name.
    failed = F.col("read").isNull() | F.col("read.reason").isNotNull()
    names = F.when(failed, F.array(F.lit(None).cast("struct<name: string, position: int, place: int, kinds: int>"))).otherwise(F.col("read.keys"))
    first = read.select("run_id", "page_no", F.explode(names).alias("key")).groupBy("run_id", F.col("key.name").alias("column_name")).agg(
        F.min(F.struct("page_no", "key.position", "key.place")).alias("first_seen"))
    of_run = Window.partitionBy("run_id")
    return first.withColumn("complete", F.count_if(F.col("column_name").isNull()).over(of_run) == 0).where("complete").select(
        "run_id", "column_name", F.row_number().over(of_run.orderBy("first_seen")).cast("int").alias("ordinal"))


def _variant_schema_to_ddl(text: str) -> str:
    """Turn a ``schema_of_variant_agg`` result into a castable Spark type.

    Objects become structs; JSON numbers with a fraction are read as DOUBLE
    (the variant schema would give DECIMAL(p, s)); a field seen only as
    null becomes STRING.
    """
    out = text.replace("OBJECT<", "STRUCT<")
    out = re.sub(r"DECIMAL\(\d+,\s*\d+\)", "DOUBLE", out)
    return re.sub(r"\bVOID\b", "STRING", out)


def infer_record_schema(records: DataFrame, record_col: str = "record") -> T.StructType:
    """The merged schema of all VARIANT records, from one aggregation pass.

    Only the schema text reaches the Spark driver.  Field order is
    alphabetical; use ``record_key_order`` for document order.
    """
    text = records.select(F.expr(f"schema_of_variant_agg({record_col})")).first()[0]
    parsed = T.StructType.fromDDL(_variant_schema_to_ddl(text)) if text.startswith(
        "OBJECT<") else None
    if parsed is None:
        raise ValueError(f"records are not objects: {text}")
    return parsed


def feed_schema_drift(pages: DataFrame, feed: str = "catalog", order_param: str = "skip"
                      ) -> DataFrame:
    """Record keys that appear or vanish in a passing run against the previous passing run.

    Runs are ordered by their first request; keys are the flattened names of
    ``record_key_order``.  One row per (run_id, column_name) with ``change``
    'added' or 'removed' and the run compared against.  A new key changes the
    header of the next published file, so this warns before it is written.
    """
    keys = record_key_order(pages, feed, order_param).select("run_id", "column_name")
    runs = keys.select("run_id").distinct().join(
        run_outcomes(pages.where(F.col("feed") == feed)).select("run_id", "started_at"), "run_id")
    # One row per passing run: the ordering window is small by construction.
    w = Window.orderBy("started_at", "run_id")
    pairs = runs.select("run_id", F.lag("run_id").over(w).alias("previous_run_id")
                        ).where(F.col("previous_run_id").isNotNull())
    now = keys.join(pairs, "run_id").withColumn("_now", F.lit(True))
    before = (keys.withColumnRenamed("run_id", "previous_run_id").join(pairs, "previous_run_id")
              .withColumn("_before", F.lit(True)))
    both = now.join(before, ["run_id", "previous_run_id", "column_name"], "full")
    change = (F.when(F.col("_before").isNull(), "added")
              .when(F.col("_now").isNull(), "removed"))
    return both.select("run_id", "previous_run_id", "column_name", change.alias("change")
                       ).where(F.col("change").isNotNull())


# Reference SQL (DuckDB): the first failure reason of every feed page.
_LIST_OF_OBJECTS_SQL = ("coalesce(list_bool_and(list_transform(json_extract({doc}, '{path}'), "
                        "lambda x: json_type(x) = 'OBJECT')), true)")

PAGE_REASONS_SQL = f"""
SELECT *, CASE
  WHEN status >= 400 THEN 'http_error'
  WHEN body IS NULL THEN 'no_body'
  WHEN NOT json_valid(body) THEN 'invalid_json'
  WHEN json_type(body) = 'ARRAY'
    THEN CASE WHEN {_LIST_OF_OBJECTS_SQL.format(doc='body', path='$[*]')} THEN NULL
              ELSE 'bad_shape' END
  WHEN json_type(body) = 'OBJECT' AND json_exists(body, '$.products') THEN
    CASE json_type(body, '$.products')
      WHEN 'NULL' THEN 'null_products'
      WHEN 'OBJECT' THEN NULL
      WHEN 'ARRAY' THEN CASE WHEN {_LIST_OF_OBJECTS_SQL.format(doc='body', path='$.products[*]')}
                             THEN NULL ELSE 'bad_shape' END
      ELSE 'bad_shape' END
  ELSE 'bad_shape' END AS reason
FROM feed_pages
"""

QUARANTINE_FEED_PAGES_SQL = f"""
SELECT response_id, run_id, feed, url, status, reason FROM ({PAGE_REASONS_SQL})
WHERE reason IS NOT NULL
"""

FETCH_RUN_OUTCOMES_SQL = f"""
WITH runs AS (
  SELECT run_id, any_value(feed) AS feed, min(requested_at) AS started_at,
         count(*) FILTER (WHERE reason IS NOT NULL) AS n_failed
  FROM ({PAGE_REASONS_SQL}) GROUP BY run_id)
SELECT feed, CAST(timezone('UTC', started_at) AS DATE) AS fetch_day, count(*) AS n_runs,
       count(*) FILTER (WHERE n_failed > 0) AS n_failed,
       arg_min(run_id, (started_at, run_id)) FILTER (WHERE n_failed = 0) AS first_passing_run,
       arg_max(run_id, (started_at, run_id)) AS last_run
FROM runs GROUP BY ALL
"""

PAGINATION_COMPLETENESS_SQL = f"""
WITH p AS (
  SELECT *, CASE WHEN reason IS NOT NULL THEN 0
                 WHEN json_type(body) = 'ARRAY' THEN json_array_length(body)
                 WHEN json_type(body, '$.products') = 'OBJECT' THEN 1
                 ELSE json_array_length(body, '$.products') END AS n_records,
            CASE WHEN reason IS NULL AND json_type(body, '$.total') IN ('UBIGINT', 'BIGINT')
                 THEN CAST(json_extract(body, '$.total') AS BIGINT) END AS total
  FROM ({PAGE_REASONS_SQL}) WHERE feed = 'catalog')
SELECT run_id, count(*) AS n_pages, count(*) FILTER (WHERE reason IS NOT NULL) AS n_failed,
       CAST(sum(n_records) AS BIGINT) AS records_received, max(total) AS total_claimed,
       coalesce(count(*) FILTER (WHERE reason IS NOT NULL) = 0
                AND sum(n_records) = max(total), false) AS complete
FROM p GROUP BY run_id
"""

LAND_FEED_RECORDS_SQL = f"""
WITH p AS (SELECT * FROM ({PAGE_REASONS_SQL}) WHERE feed = 'catalog' AND reason IS NULL),
r AS (
  SELECT response_id, run_id,
         CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
              WHEN json_type(body, '$.products') = 'OBJECT' THEN [json_extract(body, '$.products')]
              ELSE json_extract(body, '$.products[*]') END AS recs
  FROM p),
e AS (SELECT response_id, run_id, generate_subscripts(recs, 1) - 1 AS position,
             unnest(recs) AS rec FROM r)
SELECT response_id, run_id, CAST(position AS INTEGER) AS position,
       CAST(rec->>'id' AS BIGINT) AS id, rec->>'title' AS title,
       rec->>'description' AS description, rec->>'category' AS category,
       CAST(rec->>'price' AS DOUBLE) AS price,
       CAST(rec->>'discountPercentage' AS DOUBLE) AS discountPercentage,
       CAST(rec->>'rating' AS DOUBLE) AS rating, CAST(rec->>'stock' AS BIGINT) AS stock,
       CAST(json_extract(rec, '$.tags') AS VARCHAR[]) AS tags, rec->>'brand' AS brand,
       rec->>'sku' AS sku, CAST(rec->>'weight' AS DOUBLE) AS weight,
       rec->>'warrantyInformation' AS warrantyInformation,
       rec->>'shippingInformation' AS shippingInformation,
       rec->>'availabilityStatus' AS availabilityStatus,
       CAST(json_extract(rec, '$.reviews') AS STRUCT(rating BIGINT, "comment" VARCHAR,
            date VARCHAR, reviewerName VARCHAR, reviewerEmail VARCHAR)[]) AS reviews,
       rec->>'returnPolicy' AS returnPolicy,
       CAST(rec->>'minimumOrderQuantity' AS BIGINT) AS minimumOrderQuantity,
       CAST(json_extract(rec, '$.images') AS VARCHAR[]) AS images,
       rec->>'thumbnail' AS thumbnail,
       CAST(rec->'dimensions'->>'width' AS DOUBLE) AS dimensions_width,
       CAST(rec->'dimensions'->>'height' AS DOUBLE) AS dimensions_height,
       CAST(rec->'dimensions'->>'depth' AS DOUBLE) AS dimensions_depth,
       rec->'meta'->>'createdAt' AS meta_createdAt, rec->'meta'->>'updatedAt' AS meta_updatedAt,
       rec->'meta'->>'barcode' AS meta_barcode, rec->'meta'->>'qrCode' AS meta_qrCode
FROM e
"""

# Reference SQL (DuckDB): first-seen flattened key order of each passing catalog run.
FEED_COLUMN_ORDER_SQL = f"""
WITH p AS (SELECT * FROM ({PAGE_REASONS_SQL}) WHERE feed = 'catalog'),
ok AS (SELECT * FROM p WHERE run_id NOT IN (SELECT run_id FROM p WHERE reason IS NOT NULL)),
r AS (
  SELECT run_id, coalesce(TRY_CAST(regexp_extract(url, '[?&]skip=([0-9]+)', 1) AS BIGINT), 0)
           AS page_no,
         CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
              WHEN json_type(body, '$.products') = 'OBJECT' THEN [json_extract(body, '$.products')]
              ELSE json_extract(body, '$.products[*]') END AS recs
  FROM ok),
e AS (SELECT run_id, page_no, generate_subscripts(recs, 1) AS position, unnest(recs) AS rec
      FROM r),
k AS (SELECT run_id, page_no, position, rec, generate_subscripts(json_keys(rec), 1) AS k,
             unnest(json_keys(rec)) AS key FROM e),
top AS (SELECT run_id, page_no, position, 0 AS grp, k, 0 AS k2, key AS column_name
        FROM k WHERE json_type(rec, '$."' || key || '"') <> 'OBJECT'),
obj AS (SELECT run_id, page_no, position, k, key, json_extract(rec, '$."' || key || '"') AS val
        FROM k WHERE json_type(rec, '$."' || key || '"') = 'OBJECT'),
nested AS (SELECT run_id, page_no, position, 1 AS grp, k,
                  generate_subscripts(json_keys(val), 1) AS k2,
                  key || '.' || unnest(json_keys(val)) AS column_name FROM obj),
seen AS (SELECT * FROM top UNION ALL SELECT * FROM nested),
firsts AS (SELECT run_id, column_name, min((page_no, position, grp, k, k2)) AS first_seen
           FROM seen GROUP BY ALL)
SELECT run_id, column_name,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY first_seen) AS INTEGER) AS ordinal
FROM firsts
"""

FEED_SCHEMA_DRIFT_SQL = f"""
WITH k AS (SELECT run_id, column_name FROM ({FEED_COLUMN_ORDER_SQL})),
runs AS (SELECT run_id, min(requested_at) AS started_at FROM feed_pages
         WHERE feed = 'catalog' GROUP BY run_id),
pairs AS (SELECT run_id, lag(run_id) OVER (ORDER BY started_at, run_id) AS previous_run_id
          FROM (SELECT DISTINCT run_id FROM k) JOIN runs USING (run_id))
SELECT p.run_id, p.previous_run_id, k.column_name, 'added' AS change
FROM pairs p JOIN k USING (run_id)
WHERE p.previous_run_id IS NOT NULL
  AND k.column_name NOT IN (SELECT column_name FROM k k2 WHERE k2.run_id = p.previous_run_id)
UNION ALL
SELECT p.run_id, p.previous_run_id, k.column_name, 'removed' AS change
FROM pairs p JOIN k ON k.run_id = p.previous_run_id
WHERE k.column_name NOT IN (SELECT column_name FROM k k2 WHERE k2.run_id = p.run_id)
"""
