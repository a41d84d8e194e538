"""Appending rows to a relational table over JDBC, each exactly once."""

from __future__ import annotations

import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART, ATTEMPT = "load_part", "load_attempt"


def _attempt(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """One random number for all rows that one run of a task writes."""
    number = secrets.randbits(62)
    for part in parts:
        yield pa.array([number] * len(part), pa.int64())


def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    num_partitions: int | None = None,
) -> int:
    """Append every row of ``df`` to ``table`` (created if absent); return the row count.

    Tasks write side by side to a table of their own, ``<table>_load_<id>``,
    each row marked with its task and that task's attempt.  One statement then
    moves one attempt of every task over, so rows of a task that ran twice
    arrive once, and a load that stops earlier leaves ``table`` as it was.  The
    load's own table is dropped afterwards.  ``num_partitions`` bounds the
    connections.  Credentials travel in ``properties`` and never in the URL or
    the logs.
    """
    props = dict(properties or {})
    staged = f"{table}_load_{secrets.token_hex(6)}"
    _attempt.__annotations__ = {"parts": Iterator[pa.Array], "return": Iterator[pa.Array]}
    marked = df.withColumn(PART, F.spark_partition_id()).withColumn(ATTEMPT, F.arrow_udf(_attempt, "bigint").asNondeterministic()(PART))
    writer = marked.write.mode("append").option("batchsize", str(batch_size))
    if num_partitions is not None:
        writer = writer.option("numPartitions", str(num_partitions))
    writer.jdbc(url, staged, properties=props)
    df.limit(0).write.mode("append").jdbc(url, table, properties=props)
    return move_rows(df.sparkSession, url, staged, table, df.columns, props)


def move_rows(spark: SparkSession, url: str, staged: str, table: str, columns: list[str], properties: dict[str, str]) -> int:
    """Move one attempt of every task from ``staged`` to ``table`` in one transaction and drop ``staged``; return the rows moved."""
    jvm = spark._jvm
    given = jvm.java.util.Properties()
    for name, value in properties.items():
        given.setProperty(name, value)
    if "driver" in properties:
        loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
        connection = loader.loadClass(properties["driver"]).newInstance().connect(url, given)
    else:
        connection = jvm.java.sql.DriverManager.getConnection(url, given)
    quote = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
    names = ", ".join(map(quote, columns))
    try:
        connection.setAutoCommit(False)
        statement = connection.createStatement()
        moved = statement.executeUpdate(
            f"INSERT INTO {table} ({names}) SELECT {names} FROM {staged} WHERE {quote(ATTEMPT)} IN "
            f"(SELECT MIN({quote(ATTEMPT)}) FROM {staged} GROUP BY {quote(PART)})")
        connection.commit()
        statement.executeUpdate(f"DROP TABLE {staged}")
        connection.commit()
    finally:
        connection.rollback()
        connection.close()
    return moved
