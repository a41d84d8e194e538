"""CSV output that reads back to the same values.

Spark's CSV writer trims values, escapes quotes with a backslash and prints
timestamps to the millisecond by default.  ``CSV_OPTIONS`` fixes all three:
quotes are doubled, edge spaces are kept and timestamps carry microseconds
and their offset, so text with commas, quotes, newlines, padding and
accents, NaN and Infinity, and timestamps all survive a round trip through
``read_csv_folder``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
}


def _writable(df: DataFrame) -> DataFrame:
    """CSV holds no lists or structs: those columns are written as JSON text."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv_folder(df: DataFrame, path: str, quote_all: bool = False) -> str:
    """Write ``df`` as a folder of UTF-8 CSV part files, each with a header.

    Parts are written in parallel, one per partition; a rerun replaces the
    folder.  With ``quote_all`` every field is quoted, so values with edge
    spaces are quoted as well.
    """
    (_writable(df).write.mode("overwrite").options(**CSV_OPTIONS)
     .option("quoteAll", str(quote_all).lower()).csv(path))
    return path


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by ``write_csv_folder`` back with its column types."""
    read_options = {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}
    return (spark.read.options(**read_options).option("multiLine", "true")
            .option("mode", "FAILFAST").schema(schema).csv(path))


def write_csv_object(
    df: DataFrame,
    spark: SparkSession,
    target: str,
    order_by: Sequence[str] = (),
    header: Sequence[str] | None = None,
) -> str:
    """Write ``df`` as exactly one CSV object at ``target``, rows in ``order_by`` order.

    Upstream work stays parallel; the rows are shuffled into one partition,
    sorted there and written by that task to a fresh folder beside the
    target, and the single part file is copied over ``target``; only that
    object is replaced, never its neighbours.  The sort columns are dropped
    from the output; ``header`` renames the output columns.  One task writes
    the object, so this suits one run's catalog, not a whole history.
    """
    data = df.repartition(1)
    if order_by:
        data = data.sortWithinPartitions(*order_by)
    keep = [c for c in df.columns if c not in set(order_by)]
    data = data.select(*[f"`{c}`" for c in keep])
    if header is not None:
        data = data.toDF(*header)
    jvm = spark._jvm
    hconf = spark._jsc.hadoopConfiguration()
    target_path = jvm.org.apache.hadoop.fs.Path(target)
    fs = target_path.getFileSystem(hconf)
    staging = f"{target.rsplit('/', 1)[0]}/_staging-{uuid.uuid4().hex}"
    _writable(data).write.mode("overwrite").options(**CSV_OPTIONS).csv(staging)
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    fs.mkdirs(target_path.getParent())
    # Overwrite the object in place with the single part file; the part file
    # and the staging folder are this call's own and are removed afterwards.
    copied = jvm.org.apache.hadoop.fs.FileUtil.copy(fs, parts[0], fs, target_path, True, True, hconf)
    if not copied:
        raise RuntimeError(f"could not copy {parts[0]} to {target}")
    fs.delete(staging_path, True)
    return target


def write_csv(df: DataFrame, path: str, single_file: bool = False,
              order_by: Sequence[str] = (), quote_all: bool = False) -> str:
    """Write ``df`` as CSV: a folder of part files, or with ``single_file`` one
    object at exactly ``path`` with rows in ``order_by`` order."""
    if single_file:
        return write_csv_object(df, df.sparkSession, path, order_by=order_by)
    return write_csv_folder(df, path, quote_all=quote_all)
