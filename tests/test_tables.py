"""Reading CSV files and cleansing any table, then loading it."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.cleaning import cleanse_table, normalize_column_names, trim_strings
from shelfwise.plans.table_load import load_csv_to_table
from shelfwise.sinks.csv import write_csv_folder
from shelfwise.sources.csv_files import read_csv
from shelfwise.sources.targets import DbTarget
from shelfwise.tables import read_table

AT = "2024-01-02T03:04:05+00:00"
DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _write(folder, name, text):
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_minimal_csv(spark, scratch_dir):
    df = read_csv(spark, _write(scratch_dir, "m.csv", "shelf,goods,aisle\ntop,kettles,C\nlow,lamps,D\n"))
    assert df.columns == ["shelf", "goods", "aisle"]
    assert sorted(map(tuple, df.collect())) == [("low", "lamps", "D"), ("top", "kettles", "C")]


def test_types_and_nulls(spark, scratch_dir):
    path = _write(scratch_dir, "t.csv",
                  'n,d,f,b,s\n1,2024-01-02,1d,yes,"x ""q"", y"\nNA,2024-01-03,2.5,no,"a\nb"\n'
                  "3,,,,\n   \n4\n")
    df = read_csv(spark, path)
    assert [f.dataType.simpleString() for f in df.schema] == ["bigint"] + ["string"] * 4
    assert [r.n for r in df.collect()] == [1, None, 3, 4]
    assert df.collect()[0].s == 'x "q", y' and df.collect()[1].s == "a\nb"


def test_long_row_and_empty_file_raise(spark, scratch_dir):
    with pytest.raises(ValueError):
        read_csv(spark, _write(scratch_dir, "l.csv", "a,b\n1,2\n3,4,5\n"))
    with pytest.raises(Exception):
        read_csv(spark, _write(scratch_dir, "z.csv", ""))


def test_padded_strings_are_trimmed(spark):
    df = spark.createDataFrame([("  oak  desk", 7), ("lamp\t", -1), (" ", 0)], "goods string, shelf bigint")
    out = trim_strings(df)
    assert [tuple(r) for r in out.collect()] == [("oak  desk", 7), ("lamp", -1), ("", 0)]
    tabs = spark.createDataFrame([("\t\n\xa0x\x1f ", None)], "a string, b string")
    assert trim_strings(tabs).first() == ("x", None)
    assert trim_strings(tabs, null_text="nan").first() == ("x", "nan")


def test_name_collision_raises(spark):
    with pytest.raises(ValueError):
        normalize_column_names(spark.createDataFrame([(1, 2)], "`A b` int, `a-b` int"))


def _dirty_customer(spark, root):
    c = read_table(spark, root, "customer")
    return c.select(
        F.col("c_custkey").alias(" Cust Key "),
        F.concat(F.lit("\t"), "c_name", F.lit("  ")).alias("Full-Name"),
        F.col("c_nationkey").alias("Nation.Key"),
        F.col("c_acctbal").alias("Balance ($)"),
        F.when(F.col("c_custkey") % 13 != 0, F.concat(F.lit(" "), "c_mktsegment")).alias(
            "Market  Segment"))


def test_cleanse_dirty_table(spark, small):
    dirty = _dirty_customer(spark, small)
    out = cleanse_table(dirty, AT)
    assert out.columns == ["cust_key", "full_name", "nation_key", "balance____", "market_segment",
                           "ingestion_timestamp"]
    assert out.count() == dirty.count()
    assert out.where(F.col("full_name").rlike("^\\s|\\s$")).count() == 0
    assert dict(out.dtypes)["cust_key"] == "bigint"
    assert out.where("market_segment is null").count() == dirty.where(
        "`Market  Segment` is null").count()
    empty = dirty.limit(0)
    assert cleanse_table(empty, AT).columns == out.columns
    assert cleanse_table(empty, AT, passthrough_empty=True).columns == dirty.columns


def test_csv_to_database_job(spark, small, scratch_dir):
    dirty = _dirty_customer(spark, small)
    folder = f"{scratch_dir}/customer_csv"
    write_csv_folder(dirty.coalesce(1), folder)
    url = f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"
    target = DbTarget(host="db:6000", db_name="etl", user="app")
    n = load_csv_to_table(spark, folder, target, url=url, properties=DERBY, at=AT)
    again = load_csv_to_table(spark, folder, target, url=url, properties=DERBY, at=AT)
    back = spark.read.jdbc(url, "etl_output", properties=DERBY)
    assert n == again == dirty.count()
    assert back.count() == 2 * n
    types = {k.lower(): v for k, v in back.dtypes}
    assert types["cust_key"] == "bigint" and types["market_segment"] == "string"
    assert load_csv_to_table(spark, None, target) == 0


def test_orders_round_trip_through_csv(spark, small, scratch_dir):
    orders = read_table(spark, small, "orders").drop("o_orderdate")
    write_csv_folder(orders, f"{scratch_dir}/orders")
    back = read_csv(spark, f"{scratch_dir}/orders")
    assert [f.dataType.simpleString() for f in back.schema] == [
        "bigint", "bigint", "string", "double", "string"]
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, orders.collect()))


def test_documents_round_trip_through_csv(spark, small, scratch_dir):
    docs = read_table(spark, small, "documents").select("doc_id", "text")
    write_csv_folder(docs, f"{scratch_dir}/docs")
    back = read_csv(spark, f"{scratch_dir}/docs")
    got = {r.doc_id: r.text for r in back.collect()}
    want = {r.doc_id: r.text for r in docs.collect()}
    assert got == {k: (v if v != "" else None) for k, v in want.items()}


def test_blank_and_repeated_headers(spark, scratch_dir):
    from shelfwise.sources.csv_files import header_names

    assert header_names(["a", None, "a", "b", "a", ""]) == [
        "a", "Unnamed: 1", "a.1", "b", "a.2", "Unnamed: 5"]
    df = read_csv(spark, _write(scratch_dir, "h.csv", "a,,a\n1,2,3\n"))
    assert df.columns == ["a", "Unnamed: 1", "a.1"]
    assert normalize_column_names(df).columns == ["a", "unnamed__1", "a_1"]


def test_header_only_csv(spark, scratch_dir):
    df = read_csv(spark, _write(scratch_dir, "e.csv", "First Name,Qty\n"))
    assert df.count() == 0
    assert cleanse_table(df, AT).columns == ["first_name", "qty", "ingestion_timestamp"]
    assert cleanse_table(df, AT, passthrough_empty=True).columns == ["First Name", "Qty"]


def test_files_are_read_by_header_name(spark, scratch_dir):
    folder = f"{scratch_dir}/two exports"
    os.makedirs(folder)
    _write(folder, "a.csv", "id,name\n1,x\n")
    _write(folder, "b.csv", "name,id\ny,2\n")
    assert sorted(map(tuple, read_csv(spark, folder).select("id", "name").collect())) == [(1, "x"), (2, "y")]
