"""Loading a headed CSV file into a database table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from shelfwise.operators.cleaning import cleanse_table
from shelfwise.operators.metrics import observe_rows
from shelfwise.sinks.jdbc import append_jdbc
from shelfwise.sources.csv_files import read_csv
from shelfwise.sources.targets import DbTarget


def load_csv_to_table(
    spark: SparkSession,
    input_path: str | None,
    target: DbTarget,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    at: datetime | str | None = None,
    passthrough_empty: bool = False,
) -> int:
    """Read the CSV at ``input_path``, cleanse it and append it to the target table.

    Names are cleaned, strings trimmed and the batch stamped (see
    ``cleanse_table``); the row count is returned.  Without an input
    location nothing is loaded.  A rerun appends the same rows again.
    """
    if not input_path:
        return 0
    clean = cleanse_table(read_csv(spark, input_path), at, passthrough_empty=passthrough_empty)
    props = {"user": target.user, "password": target.password, "connectTimeout": "10",
             **(properties or {})}
    return append_jdbc(clean, url or target.postgres_url(), target.table_name, props)


def load_csv_to_lake(spark: SparkSession, input_path: str | None, database: str, table: str = "etl_output",
                     schema: T.StructType | None = None, at: datetime | str | None = None) -> int:
    """``load_csv_to_table`` for a table kept as Parquet files in the folder ``<database>/<table>``.

    ``schema`` gives the types of columns by their raw header names; without
    it they are inferred.  Headers that clean to the same name stop the load
    before anything is written.
    """
    if not input_path:
        return 0
    rows, written = observe_rows(cleanse_table(read_csv(spark, input_path, schema), at))
    rows.write.mode("append").parquet(f"{database}/{table}")
    return int(written.get["rows"])


def load_curated_export(spark: SparkSession, export_path: str, schema: T.StructType, database: str,
                        table: str = "etl_output", at: datetime | str | None = None) -> int:
    """Append exported catalog files to a table; ``schema`` is the exported rows' and their times stay text."""
    texts = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.TimestampType) else f.dataType)
                          for f in schema.fields])
    return load_csv_to_lake(spark, export_path, database, table, texts, at)
