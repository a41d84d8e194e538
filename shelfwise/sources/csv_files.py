"""Reading headed CSV files with pandas-compatible nulls and types.

Spark's own ``inferSchema`` turns dates into timestamps, picks 32-bit ints and
types a numeric column holding ``NA`` as text.  ``read_csv`` instead reads
every column as text, nulls the default missing-value tokens, chooses each
column's type in one aggregation pass over the data (BIGINT, DOUBLE, BOOLEAN
or STRING; dates stay text) and casts.  Only the chosen types reach the Spark
driver.  A caller that knows the schema passes it and skips the extra pass.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.cleaning import q
from shelfwise.sources.csv_objects import BLANK_PATTERN, NULL_TOKENS, infer_type_aggs

_TYPES = {"BIGINT": T.LongType(), "DOUBLE": T.DoubleType(), "BOOLEAN": T.BooleanType(),
          "STRING": T.StringType()}

_OVERFLOW = "_overflow"


def _choose(row, i: int) -> str:
    if row["_n"] == 0:
        return "STRING"
    if row[f"n_values_{i}"] == 0:
        return "DOUBLE"
    if row[f"n_not_int_{i}"] == 0:
        return "BIGINT"
    if row[f"n_not_double_{i}"] == 0:
        return "DOUBLE"
    if row[f"n_not_bool_{i}"] == 0:
        return "BOOLEAN"
    return "STRING"


def header_names(raw: list[str | None]) -> list[str]:
    """Column names from a raw header row: a blank name becomes ``Unnamed: <i>``
    and a repeated one gets ``.1``, ``.2`` ... in order of appearance."""
    names: list[str] = []
    seen: dict[str, int] = {}
    for i, h in enumerate(raw):
        name = h if h not in (None, "", "\u0000") else f"Unnamed: {i}"
        base = name
        while name in seen:
            seen[base] += 1
            name = f"{base}.{seen[base]}"
        seen.setdefault(base, 0)
        seen.setdefault(name, 0)
        names.append(name)
    return names


def _files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files at ``path`` in groups of equal first lines; one group with ``path`` itself if there is only one."""
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), place.alias("place"))
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("header")
    if groups.count() < 2:
        return [[path]]
    return [[unquote(f) for f in r["files"]] for r in groups.collect()]


def _read_texts(spark: SparkSession, paths: list[str], multiline: bool) -> DataFrame:
    """Files with one header as text columns, missing values as null, and whether a row is too long."""
    reader = (spark.read.option("header", "true").option("escape", '"')
              .option("multiLine", str(multiline).lower()).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", "false")
              .option("ignoreTrailingWhiteSpace", "false")
              .option("nullValue", "\u0000"))
    first = reader.option("header", "false").csv(paths).first()
    if first is None:
        raise ValueError(f"{paths[0]} holds no header")
    names = header_names(list(first))
    # One spare column catches rows longer than the header, which Spark would
    # otherwise truncate silently.
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in names]
                               + [T.StructField(_OVERFLOW, T.StringType())])
    raw = (reader.option("header", "true").schema(text_schema)
           .option("enforceSchema", "true").csv(paths))
    # A whitespace-only line parses as one blank field followed by missing ones.
    blank = q(names[0]).rlike(BLANK_PATTERN)
    for c in names[1:]:
        blank = blank & q(c).isNull()
    return raw.where(~blank).select(
        *[F.when(q(c).isin(*NULL_TOKENS), None).otherwise(q(c)).alias(c) for c in names],
        q(_OVERFLOW).isNotNull().alias(_OVERFLOW))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             multiline: bool = True) -> DataFrame:
    """Read headed, comma-separated files at ``path``.

    Quoted fields may hold commas, doubled quotes and (with ``multiline``)
    newlines; short rows are padded with nulls; whitespace-only lines are
    skipped.  Values go to columns by header name, so files may order their
    columns differently; a column that a file lacks is null in its rows.
    ``schema`` names columns as the headers do.  ``multiline`` stops Spark
    from splitting a file, so a caller with one huge file and no embedded
    newlines should pass ``False``.
    """
    parts = [_read_texts(spark, files, multiline) for files in _files_by_header(spark, path)]
    texts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    names = [c for c in texts.columns if c != _OVERFLOW]
    overflow = _OVERFLOW
    if schema is not None:
        long_row = texts.where(overflow).select(F.lit(1)).first()
        if long_row is not None:
            raise ValueError(f"{path} has a row with more fields than its header")
        return texts.select(*[q(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    aggs = [F.count("*").alias("_n"), F.count_if(overflow).alias("_long")]
    for i, c in enumerate(names):
        for a in infer_type_aggs(q(c)):
            label = a._jc.toString().split(" AS ")[-1].strip("`")
            aggs.append(a.alias(f"{label}_{i}"))
    row = texts.agg(*aggs).first()
    if row["_long"]:
        raise ValueError(f"{path} has {row['_long']} rows with more fields than the header")
    cols = []
    for i, c in enumerate(names):
        kind = _choose(row, i)
        v = q(c)
        if kind == "BOOLEAN":
            v = F.when(v.isNotNull(), F.lower(v) == "true")
        else:
            v = v.cast(_TYPES[kind])
        cols.append(v.alias(c))
    return texts.select(*cols)
