"""Warehouse CSV objects held as text: tokenise, type, clean and load.

Each inventory object is one row whose ``body`` is a whole CSV file.  The
body is split into records and fields inside the JVM with two regular
expressions, so parsing runs in whole-stage code on every executor, one
object per row, with no shuffle:

* a field that begins with a quote is quoted up to the closing one and may
  hold commas, newlines and doubled quotes; any other field runs to the next
  comma or line end, and a quote inside it is ordinary text;
* a record is fields parted by commas up to LF or CRLF.

Possessive quantifiers keep the regex engine from recursing per character,
so long quoted texts do not exhaust its stack.  The first non-blank record
is the header; whitespace-only lines are skipped; a leading byte-order mark
is removed.  A field equal to one of pandas' default null tokens is null.
A quote that is never closed swallows the rest of its object; that record is
quarantined and never loaded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.text import WHITESPACE_CLASS, WHITESPACE_SQL, clean_name_expr, strip_ws
from shelfwise.operators.once import with_once

# The tokens pandas reads as missing by default.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Clean names and types of the warehouse exports.
INVENTORY_TYPES = {
    "product_id": "BIGINT",
    "product_name": "STRING",
    "unit_price____": "DOUBLE",
    "category": "STRING",
    "qty_on_hand": "BIGINT",
    "warehouse": "STRING",
    "last_updated": "STRING",
}

_QUOTED = '"(?:[^"]++|"")*+'
_FIELD = '(?:' + _QUOTED + '(?:"[^,\\n]*+|\\z)|(?!")[^,\\n]*+)'
_RECORD = _FIELD + "(?:," + _FIELD + ")*+"
RECORD_PATTERN = "(" + _RECORD + ")(?:\\n|\\z)"
# Fields follow a comma; one is put before the first.
FIELD_PATTERN = ",(" + _FIELD + ")"
UNCLOSED_PATTERN = "^(?:" + _FIELD + ",)*+" + _QUOTED + "\\z"
BLANK_PATTERN = "^" + WHITESPACE_CLASS + "*$"
# Blank lines, then the first record.
HEADER_PATTERN = ("^(?:" + WHITESPACE_CLASS.replace("\\n", "") + "*\\n)*+"
                  + "(" + _RECORD + ")")

BIGINT_PATTERN = "^[+-]?[0-9]+$"
DOUBLE_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
BOOLEAN_VALUES = ("True", "False", "TRUE", "FALSE", "true", "false")


def _records(body: Column) -> Column:
    """Non-blank records of a body, CR of CRLF endings removed."""
    text = F.regexp_replace(body, "^\uFEFF", "")
    recs = F.regexp_extract_all(text, F.lit(RECORD_PATTERN), 1)
    recs = F.transform(recs, lambda r: F.regexp_replace(r, "\r$", ""))
    return F.filter(recs, lambda r: ~r.rlike(BLANK_PATTERN))


def _fields(record: Column) -> Column:
    """Unquoted fields of one record (a trailing comma gives a final empty field)."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(FIELD_PATTERN), 1)
    return F.transform(raw, _unquote_field)


def _unquote_field(f: Column) -> Column:
    """A quoted field's text, followed by whatever stands after its closing quote."""
    parts = "(?s)^" + _QUOTED.replace('"', '"(', 1) + ')"?(.*)$'
    inner = F.replace(F.regexp_extract(f, parts, 1), F.lit('""'), F.lit('"'))
    return F.when(f.startswith('"'), F.concat(inner, F.regexp_extract(f, parts, 2))).otherwise(f)


def _nullify(value: Column) -> Column:
    return F.when(value.isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(value)


def parse_objects(objects: DataFrame, keep: Sequence[str] = ("object_id",)) -> DataFrame:
    """Per object: ``keep`` columns, ``empty``, ``unclosed``, ``header`` (raw names) and ``records``.

    ``records`` is an array of field arrays, one per data record in order;
    ``empty`` marks a zero-byte body, which has no header, and ``unclosed``
    one whose last record has a quote that is never closed.
    """
    base = objects.select(*keep, (F.length("body") == 0).alias("empty"), "body")
    parsed = with_once(base, _recs=_records(F.col("body"))).drop("body")
    rest = F.slice(F.col("_recs"), F.lit(2), F.greatest(F.size("_recs") - 1, F.lit(0)))
    return with_once(
        parsed,
        header=F.when(F.size("_recs") > 0, _fields(F.element_at("_recs", 1))),
        records=F.transform(rest, _fields),
        unclosed=F.coalesce(F.get("_recs", F.size("_recs") - 1).rlike(UNCLOSED_PATTERN), F.lit(False)),
    ).drop("_recs")


def _accepted(position: Column, fields: Column) -> Column:
    """Whether a data record, by its 0-based position, is whole and no longer than the header."""
    cut_off = F.col("unclosed") & (position == F.size("records") - 1)
    return ~cut_off & (F.size(fields) <= F.size("header"))


def csv_cells(objects: DataFrame) -> DataFrame:
    """One row per field of every data record, with the raw header of its position."""
    parsed = parse_objects(objects)
    recs = parsed.select("object_id", "header", F.posexplode("records").alias("r", "fields"))
    cells = recs.select("object_id", "header", (F.col("r") + 1).cast("bigint").alias("record_no"),
                        F.posexplode("fields").alias("f", "value"))
    return cells.select(
        "object_id", "record_no", (F.col("f") + 1).cast("int").alias("field_no"),
        F.get(F.col("header"), F.col("f")).alias("header"),
        _nullify(F.col("value")).alias("value"),
    )


def _header_record(body: Column) -> Column:
    """The first non-blank record of a body, or null: reads no further than the header."""
    text = F.regexp_replace(body, "^\\uFEFF", "")
    first = F.regexp_extract(text, HEADER_PATTERN, 1)
    first = F.regexp_replace(first, "\r$", "")
    return F.when(~first.rlike(BLANK_PATTERN), first)


def header_fields(objects: DataFrame) -> DataFrame:
    """(object_id, field_no, raw_header, clean_name) for every object with a header."""
    parsed = objects.select("object_id", _fields(_header_record(F.col("body"))).alias("header")
                            ).where(F.col("header").isNotNull())
    return parsed.select("object_id", F.posexplode("header").alias("f", "raw_header")).select(
        "object_id", (F.col("f") + 1).cast("int").alias("field_no"), "raw_header",
        clean_name_expr("raw_header").alias("clean_name"))


def infer_type_aggs(value: Column) -> list[Column]:
    """Aggregates whose combination gives a column's inferred type."""
    v = value
    return [
        F.count(v).alias("n_values"),
        F.count_if(v.isNotNull() & ~v.rlike(BIGINT_PATTERN)).alias("n_not_int"),
        F.count_if(v.isNotNull() & ~v.rlike(DOUBLE_PATTERN)).alias("n_not_double"),
        F.count_if(v.isNotNull() & ~v.isin(*BOOLEAN_VALUES)).alias("n_not_bool"),
    ]


def inferred_type(has_records: Column) -> Column:
    """Type name from the flags of ``infer_type_aggs``.

    BIGINT when every value is an optional sign and digits; else DOUBLE when
    every value is a decimal or exponent number, or the column has no values
    in an object with records; else BOOLEAN for True/False spellings; else
    STRING.  Dates stay STRING.
    """
    return (
        F.when(~has_records, "STRING")
        .when(F.col("n_values") == 0, "DOUBLE")
        .when(F.col("n_not_int") == 0, "BIGINT")
        .when(F.col("n_not_double") == 0, "DOUBLE")
        .when(F.col("n_not_bool") == 0, "BOOLEAN")
        .otherwise("STRING")
    )


def infer_csv_column_types(objects: DataFrame) -> DataFrame:
    """Inferred type per object and header position, from that object's values."""
    return column_type_stats(objects).select("object_id", "field_no", "raw_header",
                                             "clean_name", "inferred_type")


def column_type_stats(objects: DataFrame) -> DataFrame:
    """Per object and header position: names, count of non-null values and inferred type."""
    headers = header_fields(objects)
    cells = csv_cells(objects)
    per_col = cells.groupBy("object_id", "field_no").agg(*infer_type_aggs(F.col("value")))
    has_records = (objects.select("object_id", F.size(_records(F.col("body"))).alias("n")))
    out = (headers.join(per_col, ["object_id", "field_no"], "left")
           .join(has_records, "object_id")
           .fillna(0, ["n_values", "n_not_int", "n_not_double", "n_not_bool"]))
    return out.select("object_id", "field_no", "raw_header", "clean_name", "n_values",
                      inferred_type(F.col("n") > 1).alias("inferred_type"))


def inventory_type_drift(objects: DataFrame) -> DataFrame:
    """Objects whose values in a column do not fit the type that column usually holds.

    The usual type of a clean column is the most common inferred type among
    objects with values in it (ties go to the wider type).  An object is
    flagged when its own type differs, except whole numbers in a column that
    usually holds decimals.  Such an object forces the whole batch load to
    read the column as text, so it is worth catching at the source.
    """
    stats = column_type_stats(objects).where(F.col("n_values") > 0)
    width = (F.when(F.col("inferred_type") == "STRING", 3)
             .when(F.col("inferred_type") == "DOUBLE", 2)
             .when(F.col("inferred_type") == "BOOLEAN", 1).otherwise(0))
    counts = stats.groupBy("clean_name", "inferred_type").agg(
        F.count("*").alias("n"), F.max(width).alias("w"))
    usual = counts.groupBy("clean_name").agg(
        F.max_by("inferred_type", F.struct("n", "w")).alias("usual_type"))
    keys = objects.select("object_id", "object_key")
    flagged = stats.join(usual, "clean_name").where(
        (F.col("inferred_type") != F.col("usual_type"))
        & ~((F.col("usual_type") == "DOUBLE") & (F.col("inferred_type") == "BIGINT")))
    return flagged.join(keys, "object_id").select(
        "object_id", "object_key", "field_no", "clean_name", "inferred_type", "usual_type")


def inventory_header_variants(objects: DataFrame) -> DataFrame:
    """How raw header spellings map to clean names, with the objects using each."""
    return (header_fields(objects).groupBy("clean_name", "raw_header")
            .agg(F.countDistinct("object_id").alias("n_objects")))


def detect_header_collisions(objects: DataFrame) -> DataFrame:
    """Objects where two header positions clean to the same name, with those positions."""
    return (header_fields(objects).groupBy("object_id", "clean_name")
            .agg(F.sort_array(F.collect_list("field_no")).alias("field_nos"))
            .where(F.size("field_nos") >= 2))


def quarantine_inventory_rows(objects: DataFrame) -> DataFrame:
    """Zero-byte objects, records with more fields than their header, and records cut off by an unclosed quote."""
    parsed = parse_objects(objects, keep=("object_id", "object_key"))
    empty = parsed.where("empty").select(
        "object_id", "object_key", F.lit(None).cast("bigint").alias("record_no"),
        F.lit(None).cast("int").alias("field_count"), F.lit(None).cast("int").alias("header_count"),
        F.lit("empty_object").alias("reason"))
    recs = parsed.where(F.col("header").isNotNull()).select(
        "object_id", "object_key", F.size("header").alias("header_count"), "unclosed",
        F.size("records").alias("n"), F.posexplode("records").alias("r", "fields"))
    cut_off = F.col("unclosed") & (F.col("r") == F.col("n") - 1)
    extra = recs.where(cut_off | (F.size("fields") > F.col("header_count"))).select(
        "object_id", "object_key", (F.col("r") + 1).cast("bigint").alias("record_no"),
        F.size("fields").cast("int").alias("field_count"),
        F.col("header_count").cast("int").alias("header_count"), F.when(cut_off, "unclosed_quote").otherwise("extra_fields").alias("reason"))
    return empty.unionByName(extra)


def inventory_load_audit(objects: DataFrame) -> DataFrame:
    """Per object: data records, quarantined records, rows loaded, and emptiness."""
    parsed = parse_objects(objects, keep=("object_id", "object_key"))
    n_extra = F.size(F.filter("records", lambda r, i: ~_accepted(i, r)))
    return parsed.select(
        "object_id", "object_key",
        F.size("records").cast("bigint").alias("n_records"),
        F.coalesce(n_extra, F.lit(0)).cast("bigint").alias("n_quarantined"),
        (F.size("records") - F.coalesce(n_extra, F.lit(0))).cast("bigint").alias("n_loaded"),
        F.col("empty").alias("empty"),
    )


def duplicate_inventory_objects(objects: DataFrame) -> DataFrame:
    """Objects whose non-empty body is identical to another object's body.

    Bodies are grouped by their SHA-256 digest, so the shuffle carries 32
    bytes per object instead of the whole text.
    """
    keyed = objects.where(F.length("body") > 0).select(
        "object_id", "object_key", F.sha2("body", 256).alias("digest"))
    groups = keyed.groupBy("digest").agg(F.min("object_id").alias("first_object_id"),
                                         F.count("*").alias("n_copies"))
    return (keyed.join(groups.where(F.col("n_copies") >= 2), "digest")
            .select("object_id", "object_key", "first_object_id", "n_copies"))


def data_records(objects: DataFrame, keep: Sequence[str] = ("object_id",)) -> DataFrame:
    """Accepted data records: ``keep`` columns, ``record_no``, clean ``names`` and ``fields``.

    Records with more fields than the header are left out (they are
    quarantined); short records keep their own fields and read as padded.
    """
    parsed = parse_objects(objects, keep=keep).where(F.col("header").isNotNull())
    names = F.transform("header", clean_name_expr)
    accepted = F.filter(F.transform("records", lambda r, i: F.when(_accepted(i, r), F.struct(i.alias("r"), r.alias("fields")))),
                        lambda r: r.isNotNull())
    recs = parsed.select(*keep, names.alias("names"), F.inline(accepted))
    return recs.select(
        *keep, (F.col("r") + 1).cast("bigint").alias("record_no"), "names",
        F.transform("fields", _nullify).alias("fields"))


def column_value(name: str) -> Column:
    """Field of clean column ``name`` in a data record; null when absent or short."""
    pos = F.array_position("names", F.lit(name))
    return F.when(pos > 0, F.get(F.col("fields"), (pos - 1).cast("int")))


def check_no_collisions(objects: DataFrame) -> None:
    """Stop the load when two header positions of one object clean to the same name."""
    clash = detect_header_collisions(objects).first()
    if clash is not None:
        raise ValueError(f"object {clash['object_id']}: header positions {clash['field_nos']} "
                         f"all clean to {clash['clean_name']!r}")


def typed_rows(records: DataFrame, types: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """One typed, trimmed column per clean name; strings lose edge whitespace."""
    cols = []
    for name, kind in types.items():
        v = column_value(name)
        if kind == "STRING":
            c = strip_ws(v)
        elif kind == "BOOLEAN":
            c = F.lower(v) == "true"
            c = F.when(v.isNotNull(), c)
        else:
            c = v.try_cast(kind.lower())
        cols.append(c.alias(name))
    return records.select(*keep, *cols)


def profile_batch(objects: DataFrame) -> tuple[list[str], dict[str, str], bool]:
    """Clean column names in header order, their inferred types and whether any
    object has colliding header names, all from one Spark job.

    Header statistics (per clean name: the most positions one object gives
    it, and where it is first seen) and value statistics (the type flags of
    ``infer_type_aggs`` over every accepted record) are aggregated per clean
    name and collected together; only one row per clean name reaches the
    Spark driver.
    """
    headers = header_fields(objects)
    per_object = headers.groupBy("object_id", "clean_name").agg(
        F.count("*").alias("dup"), F.min("field_no").alias("field_no"))
    head = per_object.groupBy("clean_name").agg(
        F.max("dup").alias("max_dup"),
        F.min(F.struct("field_no", "object_id")).alias("first_seen"))
    recs = data_records(objects)
    cells = recs.select("names", F.posexplode("fields").alias("p", "value")).select(
        F.get(F.col("names"), F.col("p")).alias("clean_name"), "value")
    values = cells.groupBy("clean_name").agg(*infer_type_aggs(F.col("value")))
    total = recs.agg(F.count("*").alias("n_rec"))
    stats = head.join(values, "clean_name", "left").select(
        "*", F.lit(None).cast("bigint").alias("n_rec"))
    rows = stats.unionByName(total.select(
        F.lit(None).cast("string").alias("clean_name"), F.lit(None).cast("bigint").alias("max_dup"),
        F.lit(None).cast(stats.schema["first_seen"].dataType).alias("first_seen"),
        *[F.lit(None).cast("bigint").alias(c) for c in
          ("n_values", "n_not_int", "n_not_double", "n_not_bool")], "n_rec")).collect()
    n_rec = next(r["n_rec"] for r in rows if r["clean_name"] is None and r["n_rec"] is not None)
    named = sorted((r for r in rows if r["clean_name"] is not None), key=lambda r: r["first_seen"])
    types = {}
    for r in named:
        if n_rec == 0:
            kind = "STRING"
        elif not r["n_values"]:
            kind = "DOUBLE"
        elif r["n_not_int"] == 0:
            kind = "BIGINT"
        elif r["n_not_double"] == 0:
            kind = "DOUBLE"
        elif r["n_not_bool"] == 0:
            kind = "BOOLEAN"
        else:
            kind = "STRING"
        types[r["clean_name"]] = kind
    collision = any(r["max_dup"] and r["max_dup"] > 1 for r in named)
    return [r["clean_name"] for r in named], types, collision


def load_rows(objects: DataFrame, types: dict[str, str] | None = None,
              keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned, typed rows of every accepted record of every object.

    ``keep`` may name object columns (object_id, object_key, uploaded_at)
    and ``record_no`` to carry along.  Column names come from the headers
    (or ``types``); types are inferred over the batch unless given.  Raises
    on a header collision before anything is read for loading.
    """
    if types is None:
        _, types, collision = profile_batch(objects)
        if collision:
            check_no_collisions(objects)
    else:
        check_no_collisions(objects)
    object_cols = tuple(dict.fromkeys(("object_id", *[k for k in keep if k != "record_no"])))
    recs = data_records(objects, keep=object_cols)
    return typed_rows(recs, types, keep=keep)


# Reference SQL (DuckDB).  One CTE tokenises every object the same way:
# records split on LF outside quotes, CR of CRLF dropped, blank lines skipped,
# fields split on commas outside quotes and unquoted.
_WS_RE2 = ("[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
           "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")
_NULL_LIST_SQL = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)

CSV_RECORDS_SQL = f"""
WITH o AS (
  SELECT object_id, object_key, body = '' AS empty,
         list_filter(
           list_transform(
             regexp_extract_all(regexp_replace(body, '^\\x{{FEFF}}', ''),
                                '((?:"[^"]*"|[^"\\n])*)(?:\\n|$)', 1),
             lambda r: regexp_replace(r, '\\r$', '')),
           lambda r: NOT regexp_full_match(r, '{_WS_RE2}*')) AS recs
  FROM inventory_files),
f AS (
  SELECT object_id, object_key, empty,
         list_transform(recs, lambda r: list_transform(
           regexp_extract_all(r || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda v: CASE WHEN length(v) >= 2 AND starts_with(v, '"') AND ends_with(v, '"')
                          THEN replace(v[2:length(v) - 1], '""', '"') ELSE v END)) AS recs
  FROM o)
SELECT object_id, object_key, empty, recs[1] AS header, recs[2:] AS records FROM f
"""

CSV_CELLS_SQL = f"""
WITH p AS ({CSV_RECORDS_SQL}),
r AS (SELECT object_id, header, generate_subscripts(records, 1) AS record_no,
             unnest(records) AS fields FROM p),
c AS (SELECT object_id, header, record_no, generate_subscripts(fields, 1) AS field_no,
             unnest(fields) AS value FROM r)
SELECT object_id, CAST(record_no AS BIGINT) AS record_no, CAST(field_no AS INTEGER) AS field_no,
       header[field_no] AS header,
       CASE WHEN value IN ({_NULL_LIST_SQL}) THEN NULL ELSE value END AS value
FROM c
"""


def _clean_sql(h: str) -> str:
    return (f"regexp_replace(regexp_replace(lower(trim({h}, {WHITESPACE_SQL})), '{_WS_RE2}+', '_', "
            "'g'), '[^\\p{L}\\p{N}_]', '_', 'g')")


INVENTORY_HEADER_FIELDS_SQL = f"""
WITH p AS ({CSV_RECORDS_SQL})
SELECT object_id, CAST(generate_subscripts(header, 1) AS INTEGER) AS field_no,
       unnest(header) AS raw_header
FROM p WHERE header IS NOT NULL
"""

INVENTORY_HEADER_VARIANTS_SQL = f"""
SELECT {_clean_sql('raw_header')} AS clean_name, raw_header, count(DISTINCT object_id) AS n_objects
FROM ({INVENTORY_HEADER_FIELDS_SQL}) GROUP BY ALL
"""

DETECT_HEADER_COLLISIONS_SQL = f"""
SELECT object_id, {_clean_sql('raw_header')} AS clean_name, list_sort(list(field_no)) AS field_nos
FROM ({INVENTORY_HEADER_FIELDS_SQL}) GROUP BY ALL HAVING count(*) >= 2
"""

QUARANTINE_INVENTORY_ROWS_SQL = f"""
WITH p AS ({CSV_RECORDS_SQL})
SELECT object_id, object_key, NULL::BIGINT AS record_no, NULL::INTEGER AS field_count,
       NULL::INTEGER AS header_count, 'empty_object' AS reason
FROM p WHERE empty
UNION ALL
SELECT object_id, object_key, CAST(record_no AS BIGINT), CAST(len(fields) AS INTEGER),
       CAST(len(header) AS INTEGER), 'extra_fields'
FROM (SELECT object_id, object_key, header, generate_subscripts(records, 1) AS record_no,
             unnest(records) AS fields FROM p WHERE header IS NOT NULL)
WHERE len(fields) > len(header)
"""

INVENTORY_LOAD_AUDIT_SQL = f"""
WITH p AS ({CSV_RECORDS_SQL})
SELECT object_id, object_key, CAST(coalesce(len(records), 0) AS BIGINT) AS n_records,
       CAST(coalesce(len(list_filter(records, lambda r: len(r) > len(header))), 0) AS BIGINT)
         AS n_quarantined,
       CAST(coalesce(len(records), 0)
            - coalesce(len(list_filter(records, lambda r: len(r) > len(header))), 0) AS BIGINT)
         AS n_loaded,
       empty
FROM p
"""

DUPLICATE_INVENTORY_OBJECTS_SQL = """
SELECT object_id, object_key, min(object_id) OVER (PARTITION BY body) AS first_object_id,
       count(*) OVER (PARTITION BY body) AS n_copies
FROM inventory_files WHERE body <> ''
QUALIFY count(*) OVER (PARTITION BY body) >= 2
"""

INFER_CSV_COLUMN_TYPES_SQL = f"""
WITH h AS ({INVENTORY_HEADER_FIELDS_SQL}),
c AS ({CSV_CELLS_SQL}),
s AS (SELECT object_id, field_no, count(value) AS n_values,
             count(*) FILTER (WHERE value IS NOT NULL
                              AND NOT regexp_full_match(value, '[+-]?[0-9]+')) AS n_not_int,
             count(*) FILTER (WHERE value IS NOT NULL AND NOT regexp_full_match(
                   value, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) AS n_not_double,
             count(*) FILTER (WHERE value IS NOT NULL AND value NOT IN
                   ('True', 'False', 'TRUE', 'FALSE', 'true', 'false')) AS n_not_bool
      FROM c GROUP BY ALL),
n AS (SELECT object_id, coalesce(len(records), 0) AS n_records FROM ({CSV_RECORDS_SQL}))
SELECT h.object_id, h.field_no, h.raw_header, {_clean_sql('h.raw_header')} AS clean_name,
       CASE WHEN n.n_records = 0 THEN 'STRING'
            WHEN coalesce(s.n_values, 0) = 0 THEN 'DOUBLE'
            WHEN s.n_not_int = 0 THEN 'BIGINT'
            WHEN s.n_not_double = 0 THEN 'DOUBLE'
            WHEN s.n_not_bool = 0 THEN 'BOOLEAN'
            ELSE 'STRING' END AS inferred_type
FROM h JOIN n USING (object_id) LEFT JOIN s USING (object_id, field_no)
"""


def inventory_rows_sql(types: dict[str, str] = INVENTORY_TYPES) -> str:
    """Reference SQL (DuckDB) for the cleaned, typed rows of accepted records,
    with object_id, uploaded_at and record_no."""
    cols = []
    for name, kind in types.items():
        v = f"fields[list_position(names, '{name}')]"
        if kind == "STRING":
            cols.append(f"trim({v}, {WHITESPACE_SQL}) AS {name}")
        else:
            cols.append(f"CAST({v} AS {kind}) AS {name}")
    return f"""
WITH p AS ({CSV_RECORDS_SQL}),
r AS (SELECT object_id, list_transform(header, lambda h: {_clean_sql('h')}) AS names,
             generate_subscripts(records, 1) AS record_no, unnest(records) AS fields
      FROM p WHERE header IS NOT NULL),
a AS (SELECT object_id, names, record_no,
             list_transform(fields, lambda v: CASE WHEN v IN ({_NULL_LIST_SQL}) THEN NULL
                                                   ELSE v END) AS fields
      FROM r WHERE len(fields) <= len(names))
SELECT a.object_id, f.uploaded_at, CAST(a.record_no AS BIGINT) AS record_no, {", ".join(cols)}
FROM a JOIN inventory_files f USING (object_id)
"""

INVENTORY_TYPE_DRIFT_SQL = f"""
WITH t AS ({INFER_CSV_COLUMN_TYPES_SQL.replace("AS inferred_type", "AS inferred_type, coalesce(s.n_values, 0) AS n_values")}),
v AS (SELECT * FROM t WHERE n_values > 0),
c AS (SELECT clean_name, inferred_type, count(*) AS n,
             max(CASE inferred_type WHEN 'STRING' THEN 3 WHEN 'DOUBLE' THEN 2
                                    WHEN 'BOOLEAN' THEN 1 ELSE 0 END) AS w
      FROM v GROUP BY ALL),
u AS (SELECT clean_name, arg_max(inferred_type, (n, w)) AS usual_type FROM c GROUP BY clean_name)
SELECT v.object_id, f.object_key, v.field_no, v.clean_name, v.inferred_type, u.usual_type
FROM v JOIN u USING (clean_name) JOIN inventory_files f USING (object_id)
WHERE v.inferred_type <> u.usual_type
  AND NOT (u.usual_type = 'DOUBLE' AND v.inferred_type = 'BIGINT')
"""
