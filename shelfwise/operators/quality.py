"""Data-quality profiles and identifier conflicts in landed catalog records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.text import WHITESPACE_SQL as _WS
from shelfwise.functions.text import strip_ws
from shelfwise.operators.cleaning import q


def column_null_profile(df: DataFrame) -> DataFrame:
    """Per top-level column: rows, nulls, NaNs (doubles) and blank strings.

    All counts come from one aggregation pass; the wide result row is then
    turned into one row per column with ``stack``.
    """
    aggs = [F.count("*").alias("n_rows")]
    for i, field in enumerate(df.schema.fields):
        c = q(field.name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(F.isnan(c)).alias(f"a{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"a{i}"))
        if isinstance(field.dataType, T.StringType):
            aggs.append(F.count_if(c.isNotNull() & (strip_ws(c) == "")).alias(f"b{i}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"b{i}"))
    wide = df.agg(*aggs)
    parts = []
    for i, field in enumerate(df.schema.fields):
        parts.append(F.struct(F.lit(field.name).alias("column_name"), F.col("n_rows"),
                              F.col(f"n{i}").alias("n_null"), F.col(f"a{i}").alias("n_nan"),
                              F.col(f"b{i}").alias("n_blank")))
    return wide.select(F.explode(F.array(*parts)).alias("p")).select("p.*")


def column_null_profile_sql(columns: list[tuple[str, str]], table: str = "product_records") -> str:
    """Reference SQL for ``column_null_profile`` given (name, type) pairs."""
    parts = []
    for name, kind in columns:
        nan = f"count(*) FILTER (WHERE isnan(\"{name}\"))" if kind == "double" else "0"
        blank = (f"count(*) FILTER (WHERE \"{name}\" IS NOT NULL AND trim(\"{name}\", {_WS}) = '')"
                 if kind == "string" else "0")
        parts.append(f"SELECT '{name}' AS column_name, count(*) AS n_rows, "
                     f"count(*) - count(\"{name}\") AS n_null, CAST({nan} AS BIGINT) AS n_nan, "
                     f"CAST({blank} AS BIGINT) AS n_blank FROM {table}")
    return "\nUNION ALL\n".join(parts)


PRODUCT_RECORDS_COLUMNS = [
    ("run_id", "bigint"), ("page", "int"), ("position", "int"), ("fetched_at", "timestamp"),
    ("landed_at", "timestamp"), ("id", "bigint"), ("title", "string"),
    ("description", "string"), ("category", "string"), ("price", "double"),
    ("discountPercentage", "double"), ("rating", "double"), ("stock", "bigint"),
    ("tags", "array"), ("brand", "string"), ("sku", "string"), ("weight", "double"),
    ("dimensions", "struct"), ("warrantyInformation", "string"),
    ("shippingInformation", "string"), ("availabilityStatus", "string"), ("reviews", "array"),
    ("returnPolicy", "string"), ("minimumOrderQuantity", "bigint"), ("meta", "struct"),
    ("images", "array"), ("thumbnail", "string"),
]

# Reference SQL for the profile of the landed catalog records.
COLUMN_NULL_PROFILE_SQL = column_null_profile_sql(PRODUCT_RECORDS_COLUMNS)


def code_conflicts(records: DataFrame, code: str, name: str) -> DataFrame:
    """Codes carried by two or more distinct product ids, with those ids ascending.

    (code, id) pairs are de-duplicated first, map-side, so only one row per
    pair reaches the grouping however often a product was listed.
    """
    pairs = (records.where(F.col("id").isNotNull() & F.col(code).isNotNull())
             .select(F.col(code).alias(name), F.col("id")).distinct())
    grouped = pairs.groupBy(name).agg(F.count("*").alias("n_products"),
                                      F.sort_array(F.collect_list("id")).alias("product_ids"))
    return grouped.where(F.col("n_products") >= 2)


def sku_conflicts(records: DataFrame) -> DataFrame:
    return code_conflicts(records, "sku", "sku")


def barcode_conflicts(records: DataFrame) -> DataFrame:
    return code_conflicts(records, "meta.barcode", "barcode")


SKU_CONFLICTS_SQL = """
SELECT sku, count(*) AS n_products, list_sort(list(id)) AS product_ids
FROM (SELECT DISTINCT sku, id FROM product_records WHERE id IS NOT NULL AND sku IS NOT NULL)
GROUP BY sku HAVING count(*) >= 2
"""

BARCODE_CONFLICTS_SQL = """
SELECT barcode, count(*) AS n_products, list_sort(list(id)) AS product_ids
FROM (SELECT DISTINCT meta.barcode AS barcode, id FROM product_records
      WHERE id IS NOT NULL AND meta.barcode IS NOT NULL)
GROUP BY barcode HAVING count(*) >= 2
"""
