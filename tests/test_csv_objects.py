"""Warehouse CSV objects: parsing, typing and cleaning checked against Python's csv module."""

import csv
import io
import random
import re

import pytest

from shelfwise.functions.text import clean_column_name
from shelfwise.sources import csv_objects as C
from shelfwise.tables import read_table

OBJ_SCHEMA = "object_id bigint, object_key string, body string"
NULLS = set(C.NULL_TOKENS)


def _records(body):
    text = body[1:] if body.startswith("﻿") else body
    rows = list(csv.reader(io.StringIO(text, newline="")))
    out = []
    for row in rows:
        if not row or all(not f.strip() for f in row) and len(row) == 1:
            continue
        out.append(row)
    return out


def _brute_cells(objects):
    out = []
    for o in objects:
        recs = _records(o.body)
        if not recs:
            continue
        header, data = recs[0], recs[1:]
        for i, rec in enumerate(data, 1):
            for j, v in enumerate(rec, 1):
                out.append((o.object_id, i, j, header[j - 1] if j <= len(header) else None,
                            None if v in NULLS else v))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cells_match_python_csv(spark, data_dir, folder):
    objs = read_table(spark, f"{data_dir}/{folder}", "inventory_files")
    got = sorted([tuple(r) for r in C.csv_cells(objs).collect()], key=repr)
    assert got == _brute_cells(objs.collect())


def test_csv_syntax_cases(spark):
    # Made-up objects covering quoting, line endings and ragged rows.
    bodies = [
        (1, "k1", '﻿a,b,c\r\n"x ""q"", y","line1\nline2",3\r\n\r\n   \n4,,NA\n5\n6,7,8,9'),
        (2, "k2", ""),
        (3, "k3", "a,b\n"),
    ]
    objs = spark.createDataFrame(bodies, OBJ_SCHEMA)
    cells = sorted(tuple(r) for r in C.csv_cells(objs).collect())
    assert cells == [
        (1, 1, 1, "a", 'x "q", y'), (1, 1, 2, "b", "line1\nline2"), (1, 1, 3, "c", "3"),
        (1, 2, 1, "a", "4"), (1, 2, 2, "b", None), (1, 2, 3, "c", None),
        (1, 3, 1, "a", "5"),
        (1, 4, 1, "a", "6"), (1, 4, 2, "b", "7"), (1, 4, 3, "c", "8"), (1, 4, 4, None, "9"),
    ]
    quarantine = sorted((r.object_id, r.reason, r.record_no, r.field_count, r.header_count)
                        for r in C.quarantine_inventory_rows(objs).collect())
    assert quarantine == [(1, "extra_fields", 4, 4, 3), (2, "empty_object", None, None, None)]
    audit = {r.object_id: (r.n_records, r.n_quarantined, r.n_loaded, r.empty)
             for r in C.inventory_load_audit(objs).collect()}
    assert audit == {1: (4, 1, 3, False), 2: (0, 0, 0, True), 3: (0, 0, 0, False)}


@pytest.mark.parametrize("raw,clean", [
    (" First  Name ", "first_name"), ("Unit Price ($)", "unit_price____"), ("Prénom", "prénom"),
    ("QTY ON-HAND", "qty_on_hand"), ("Product\tID", "product_id"), ("\x1fLast Updated ", "last_updated"),
    ("2nd col", "2nd_col"), ("", ""),
])
def test_header_cleaning_matches_python(spark, raw, clean):
    from shelfwise.functions.text import clean_name_expr

    assert clean_column_name(raw) == clean
    df = spark.createDataFrame([(raw,)], "h string")
    assert df.select(clean_name_expr("h")).first()[0] == clean


def _brute_type(values, has_records):
    vals = [v for v in values if v is not None]
    if not has_records:
        return "STRING"
    if not vals:
        return "DOUBLE"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) for v in vals):
        return "BIGINT"
    if all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in vals):
        return "DOUBLE"
    if all(v in ("True", "False", "TRUE", "FALSE", "true", "false") for v in vals):
        return "BOOLEAN"
    return "STRING"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_inferred_types_match_python(spark, data_dir, folder):
    objs = read_table(spark, f"{data_dir}/{folder}", "inventory_files")
    want = {}
    for o in objs.collect():
        recs = _records(o.body)
        if not recs:
            continue
        header, data = recs[0], recs[1:]
        for j, h in enumerate(header, 1):
            vals = [(r[j - 1] if j <= len(r) else None) for r in data]
            vals = [None if v in NULLS else v for v in vals]
            want[(o.object_id, j)] = (h, clean_column_name(h), _brute_type(vals, bool(data)))
    got = {(r.object_id, r.field_no): (r.raw_header, r.clean_name, r.inferred_type)
           for r in C.infer_csv_column_types(objs).collect()}
    assert got == want


def test_collisions_detected_and_load_stops(spark):
    objs = spark.createDataFrame([(1, "k", "A b,a-b,c\n1,2,3\n"), (2, "k2", "x,y\n1,2\n")],
                                 OBJ_SCHEMA)
    got = [(r.object_id, r.clean_name, r.field_nos)
           for r in C.detect_header_collisions(objs).collect()]
    assert got == [(1, "a_b", [1, 2])]
    with pytest.raises(ValueError):
        C.load_rows(objs)


def test_load_rows_types_trims_and_pads(spark):
    objs = spark.createDataFrame([
        (1, "k", "Product ID,Name,Price\n1, \tWidget ,2.50\nNA,Gadget\n3,Thing,1e2,EXTRA\n"),
    ], OBJ_SCHEMA)
    rows = C.load_rows(objs, keep=("object_id", "record_no"))
    assert [f.dataType.simpleString() for f in rows.schema.fields] == [
        "bigint", "bigint", "bigint", "string", "double"]
    assert sorted(tuple(r) for r in rows.collect()) == [
        (1, 1, 1, "Widget", 2.5), (1, 2, None, "Gadget", None)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_duplicate_objects_match_python(spark, data_dir, folder):
    objs = read_table(spark, f"{data_dir}/{folder}", "inventory_files")
    groups = {}
    for o in objs.collect():
        if o.body:
            groups.setdefault(o.body, []).append(o.object_id)
    want = sorted((oid, min(ids), len(ids)) for ids in groups.values() if len(ids) > 1
                  for oid in ids)
    got = sorted((r.object_id, r.first_object_id, r.n_copies)
                 for r in C.duplicate_inventory_objects(objs).collect())
    assert got == want


def test_type_drift_flags_text_in_numeric_column(spark):
    # Made-up exports: object 3 sends text where the others send whole numbers.
    objs = spark.createDataFrame([
        (1, "a", "id,qty,price\n1,5,2.5\n2,6,3\n"),
        (2, "b", "ID,Qty,Price\n3,7,1.25\n"),
        (3, "c", "id,qty,price\n4,seven,2\n"),
        (4, "d", "id,qty,price\n5,,\n"),
    ], OBJ_SCHEMA)
    got = [(r.object_id, r.clean_name, r.inferred_type, r.usual_type)
           for r in C.inventory_type_drift(objs).collect()]
    assert got == [(3, "qty", "STRING", "BIGINT")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_type_drift_matches_reference_sql(spark, data_dir, folder):
    from tests.compare import assert_same

    root = f"{data_dir}/{folder}"
    objs = read_table(spark, root, "inventory_files")
    assert_same(C.inventory_type_drift(objs), C.INVENTORY_TYPE_DRIFT_SQL, root)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_object_queries_match_reference_sql(spark, data_dir, folder):
    from tests.compare import assert_same

    root = f"{data_dir}/{folder}"
    objs = read_table(spark, root, "inventory_files")
    assert_same(C.csv_cells(objs), C.CSV_CELLS_SQL, root)
    assert_same(C.inventory_header_variants(objs), C.INVENTORY_HEADER_VARIANTS_SQL, root)
    assert_same(C.detect_header_collisions(objs), C.DETECT_HEADER_COLLISIONS_SQL, root)
    assert_same(C.quarantine_inventory_rows(objs), C.QUARANTINE_INVENTORY_ROWS_SQL, root)
    assert_same(C.inventory_load_audit(objs), C.INVENTORY_LOAD_AUDIT_SQL, root)
    assert_same(C.duplicate_inventory_objects(objs), C.DUPLICATE_INVENTORY_OBJECTS_SQL, root)
    assert_same(C.infer_csv_column_types(objs), C.INFER_CSV_COLUMN_TYPES_SQL, root)


def test_type_drift_sql_on_made_up_objects(spark, scratch_dir):
    import pandas as pd

    from tests.compare import assert_same

    # Made-up exports: object 3 sends text where the others send whole numbers.
    pdf = pd.DataFrame({
        "object_id": [1, 2, 3, 4],
        "object_key": ["a", "b", "c", "d"],
        "body": ["id,qty,price\n1,5,2.5\n2,6,3\n", "ID,Qty,Price\n3,7,1.25\n",
                 "id,qty,price\n4,seven,2\n", "id,qty,price\n5,,\n"],
    })
    pdf.to_parquet(f"{scratch_dir}/inventory_files.parquet")
    objs = read_table(spark, scratch_dir, "inventory_files")
    assert assert_same(C.inventory_type_drift(objs), C.INVENTORY_TYPE_DRIFT_SQL, scratch_dir) == 1
    assert_same(C.infer_csv_column_types(objs), C.INFER_CSV_COLUMN_TYPES_SQL, scratch_dir)
    assert_same(C.csv_cells(objs), C.CSV_CELLS_SQL, scratch_dir)


def test_quoted_blank_line_is_a_record(spark):
    objs = spark.createDataFrame([(1, "k", 'a,b\r\n""\r\n"  "\r\n   \r\n1,2\r\n')], OBJ_SCHEMA)
    got = sorted(tuple(r) for r in C.csv_cells(objs).collect())
    assert got == [(1, 1, 1, "a", None), (1, 2, 1, "a", "  "), (1, 3, 1, "a", "1"),
                   (1, 3, 2, "b", "2")]


def test_random_objects_match_python_csv(spark):
    import random

    rng = random.Random(20260301)
    alphabet = ["a", "B", "7", " ", ",", '"', "\n", "é", "-", "NA", "\t", "x y"]

    def field():
        return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6)))

    rows = []
    for oid in range(1, 301):
        width = rng.randint(2, 5)
        buf = io.StringIO()
        writer = csv.writer(buf, lineterminator=rng.choice(["\n", "\r\n"]))
        writer.writerow([f"col {i}" for i in range(width)])
        for _ in range(rng.randint(0, 6)):
            row = [field() for _ in range(rng.randint(1, width + 1))]
            if len(row) == 1 and not row[0].strip():
                # csv.reader cannot tell this quoted blank field from a blank line.
                row[0] += "z"
            writer.writerow(row)
        body = buf.getvalue()
        if rng.random() < 0.2:
            body = "﻿" + body
        if rng.random() < 0.3:
            body = body.rstrip("\r\n")
        rows.append((oid, f"k{oid}", body))
    objs = spark.createDataFrame(rows, OBJ_SCHEMA)
    got = sorted([tuple(r) for r in C.csv_cells(objs).collect()], key=repr)
    assert got == _brute_cells(objs.collect())


@pytest.mark.parametrize("seed", range(3))
def test_bare_quotes_match_python_csv(spark, seed):
    """Made-up objects whose quotes stand anywhere: in plain fields, after closing quotes, doubled."""
    rng = random.Random(seed)
    bodies = []
    for i in range(250):
        lines = ["a,b,c"]
        for _ in range(rng.randrange(1, 5)):
            fields = []
            for _ in range(3):
                plain = "".join(rng.choices(['x', '12"', ' ruler', '""', ' ', "é"], k=rng.randrange(1, 4)))
                inner = "".join(rng.choices(["y", ",", "\n", '""', " "], k=rng.randrange(0, 5)))
                fields.append(rng.choice([plain.lstrip('"') or "p", f'"{inner}"', f'"{inner}"{rng.choice(["t", " u", "v" + chr(34) + "w"])}']))
            lines.append(",".join(fields))
        bodies.append((i, "k", rng.choice(["\n", "\r\n"]).join(lines)))
    objs = spark.createDataFrame(bodies, OBJ_SCHEMA)
    assert sorted([tuple(r) for r in C.csv_cells(objs).collect()], key=repr) == _brute_cells(objs.collect())


def test_unclosed_quote_is_quarantined(spark):
    objs = spark.createDataFrame([(1, "k", 'a,b\n1,2\n3,"never closed\n5,6\n')], OBJ_SCHEMA)
    assert [(r.reason, r.record_no) for r in C.quarantine_inventory_rows(objs).collect()] == [("unclosed_quote", 2)]
    assert [(r.n_records, r.n_quarantined, r.n_loaded) for r in C.inventory_load_audit(objs).collect()] == [(2, 1, 1)]
    assert [r.record_no for r in C.data_records(objs).collect()] == [1]


def test_bad_cell_becomes_null_and_keeps_its_row(spark):
    objs = spark.createDataFrame([(1, "k", "product id,qty on-hand\n1,five\n99999999999999999999,2\n3,4\n")], OBJ_SCHEMA)
    rows = C.load_rows(objs, types={"product_id": "BIGINT", "qty_on_hand": "BIGINT"})
    assert [tuple(r) for r in rows.collect()] == [(1, None), (None, 2), (3, 4)]
