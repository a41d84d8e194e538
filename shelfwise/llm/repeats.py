"""Removal of long passages that occur more than once, by suffix arrays.

Every window of ``length`` bytes belongs to the smallest hash of a short run of
bytes in it, so equal windows always meet under the same key.  Neighbouring
windows of one key travel as one piece of text.  Pieces that are equal as a
whole are repeated and are counted, not compared; where one key has different
pieces, a task sorts the suffixes of their texts, and neighbours in that order
with ``length`` bytes in common mark repeated windows.

Suffixes are sorted in two stages: only those smaller than their successor are
sorted directly, the others follow from them in one scan over the buckets of
first bytes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.checkpoints import checkpoint_dir
from shelfwise.llm.rows import PLACE, free_name, placed, text_bytes

_RUN = 16
#: A byte that UTF-8 never uses.
_END = 0xFF
_VALUES = np.random.default_rng(41).integers(0, 1 << 63, 256, np.uint64)
#: Bytes looked at together; longer texts are cut into overlapping parts.
_PART = 1 << 18


def pieces(text: bytes, length: int) -> Iterator[tuple[int, int, int, bool]]:
    """(start, windows, key, inside) of each piece of a text; windows begin at neighbouring bytes.

    ``inside`` tells whether the piece may hold equal windows itself.
    """
    for part in range(0, len(text) - length + 1, _PART):
        data = np.frombuffer(text, np.uint8)[part:part + _PART + length - 1]
        runs = _VALUES[data]
        width, factor = 1, 0x9E3779B97F4A7C15
        while width < _RUN:
            runs = runs[:-width] * np.uint64(factor) + runs[width:]
            width, factor = 2 * width, factor * factor % (1 << 64)
        runs ^= runs >> np.uint64(31)
        runs *= np.uint64(0xD6E8FEB86659FD93)
        runs ^= runs >> np.uint64(32)
        single, span, width = runs, length - _RUN + 1, 1
        while 2 * width <= span:
            runs = np.minimum(runs[:-width], runs[width:])
            width *= 2
        if width < span:
            runs = np.minimum(runs[:width - span], runs[span - width:])
        heads = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1]])
        keys = runs[heads]
        for start, count, key, signed in zip(heads.tolist(), np.diff(np.r_[heads, len(runs)]).tolist(), keys, keys.view(np.int64).tolist()):
            yield start + part, count, signed, np.count_nonzero(single[start:start + count + span - 1] == key) > 1


def _words(data: np.ndarray) -> np.ndarray:
    """A view of the eight bytes from each place on, as a number that sorts like them."""
    return np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes, ordered by at least their first ``depth`` bytes."""
    n = len(data)
    change = np.r_[data[1:] != data[:-1], True]
    until = np.minimum.accumulate(np.where(change, np.arange(n), n)[::-1])[::-1]
    small = np.r_[data[1:] > data[:-1], False][until]
    words = _words(np.r_[data, np.zeros(depth + 16, np.uint8)])
    order = np.flatnonzero(small)
    order = order[np.argsort(words[order].astype(np.uint64), kind="stable")]
    word = words[order]
    group = np.cumsum(np.r_[False, word[1:] != word[:-1]]) if len(order) else order
    for at in range(8, depth + 8, 8):
        tied = np.zeros(len(order), bool)
        same = group[1:] == group[:-1]
        tied[1:] |= same
        tied[:-1] |= same
        places = np.flatnonzero(tied)
        if not len(places):
            break
        some = order[places]
        word = words[some + at].astype(np.uint64)
        by = np.lexsort((word, group[places]))
        order[places], word = some[by], word[by]
        new = np.zeros(len(order), np.int64)
        own = group[places]
        new[places[1:]] = (own[1:] == own[:-1]) & (word[1:] != word[:-1])
        group = group + np.cumsum(new)
    buckets: list[list[np.ndarray]] = [[] for _ in range(256)]

    def induce(found: np.ndarray, own: int) -> np.ndarray:
        """Put the predecessors that are larger into their buckets; return those of the bucket being read."""
        before = found[found > 0] - 1
        before = before[~small[before]]
        first = data[before]
        by = np.argsort(first, kind="stable")
        before, first = before[by], first[by]
        cuts = np.flatnonzero(np.r_[True, first[1:] != first[:-1]]) if len(first) else []
        here = before[:0]
        for a, b in zip(cuts, [*cuts[1:], len(first)]):
            if first[a] == own:
                here = before[a:b]
            else:
                buckets[first[a]].append(before[a:b])
        return here

    if n:
        buckets[data[-1]].append(np.array([n - 1]))
    firsts = np.searchsorted(data[order], np.arange(257))
    out = []
    for byte in range(256):
        found = np.concatenate(buckets[byte]) if buckets[byte] else order[:0]
        while len(found):
            out.append(found)
            found = induce(found, byte)
        direct = order[firsts[byte]:firsts[byte + 1]]
        out.append(direct)
        induce(direct, byte)
    return np.concatenate(out)


def repeated_windows(data: np.ndarray, length: int) -> np.ndarray:
    """For each place, whether the ``length`` bytes from there occur at another place too. ``length`` is a multiple of 8."""
    order = suffix_array(data, length)
    words = _words(np.r_[data, np.zeros(length + 16, np.uint8)])
    equal = np.arange(len(order) - 1)
    for at in range(0, length, 8):
        equal = equal[words[order[equal] + at] == words[order[equal + 1] + at]]
    found = np.zeros(len(data), bool)
    found[order[equal]] = found[order[equal + 1]] = True
    return found


def _compare(rows: pa.Table, length: int) -> pa.RecordBatch:
    """Repeated runs of windows in pieces whose keys are complete: row, begin, end in bytes."""
    texts = [t.as_py() for t in rows.column("piece")]
    data = np.frombuffer(b"".join(t + b"\xff" for t in texts), np.uint8)
    found = repeated_windows(data, length)
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    # A separator ends every piece, and windows that hold one don't count.
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(data)) - starts[owner]
    found &= place + length < sizes[owner]
    edge = np.flatnonzero(np.diff(np.r_[0, found.astype(np.int8), 0]))
    begin, end = edge[::2], edge[1::2]
    own = owner[begin]
    at = np.asarray(rows.column("at"))[own] + place[begin]
    return pa.record_batch([rows.column("row").take(pa.array(own)).combine_chunks(), pa.array(at), pa.array(at + (end - begin) + length - 1)],
                           names=["row", "begin", "end"])


def _numbered(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows with their place, and id and text as one column, so that all joins share one shuffle of the texts."""
    row = free_name("row", docs)
    return placed(docs, row).select(F.col(row).alias("row"), F.struct(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).alias("doc"))


def repeated_spans(rows: DataFrame, length: int) -> DataFrame:
    """(row, begin, end): bytes covered by a window that occurs elsewhere too; spans may overlap."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[int]] = [[], [], [], [], [], []]
            for row, text in enumerate(text_bytes(batch.column(1))):
                for start, windows, key, inside in pieces(text, length):
                    for column, value in zip(out, (row, start, windows, key, int(inside), xxhash.xxh64_intdigest(text[start:start + windows + length - 1]) >> 1)):
                        column.append(value)
            rows = batch.column(0).take(pa.array(out[0], pa.int64()))
            yield pa.record_batch([rows, *(pa.array(c, pa.int64()) for c in out[1:])], names=["row", "at", "windows", "key", "inside", "said"])

    spark = rows.sparkSession
    folder = f"{checkpoint_dir(spark)}/pieces-{uuid.uuid4().hex}"
    rows.select("row", F.col("doc.text").alias("text")).mapInArrow(
        cut, f"row {PLACE}, at bigint, windows bigint, key bigint, inside bigint, said bigint").write.parquet(f"{folder}/all")
    found = spark.read.parquet(f"{folder}/all")
    # Most keys come once and hold nothing repeated; only small rows are shuffled to find the others.
    keys = found.groupBy("key").agg(F.count("*").alias("n"), F.max("inside").alias("inside")).where(
        (F.col("n") > 1) | (F.col("inside") > 0)).select("key")
    found.join(keys, "key", "left_semi").write.parquet(f"{folder}/met")
    found = spark.read.parquet(f"{folder}/met")
    distinct = found.groupBy("key", "said").agg(
        F.count("*").alias("copies"), F.max("inside").alias("inside"), F.min(F.struct("row", "at", "windows")).alias("place"))
    kinds = distinct.groupBy("key").agg(F.count("*").alias("kinds"))
    whole = distinct.where(F.col("copies") > 1).select("key", "said")
    everywhere = found.join(whole, ["key", "said"]).select("row", F.col("at").alias("begin"), (F.col("at") + F.col("windows") + length - 1).alias("end"))
    unsettled = distinct.join(kinds, "key").where((F.col("kinds") > 1) | (F.col("inside") > 0)).select("key", "place.*")

    def texts_of(docs: pa.Array, places: pa.Array) -> pa.Array:
        out = [[text[p["at"]:p["at"] + p["windows"] + length - 1] for p in own]
               for text, own in zip(text_bytes(docs.field("text")), places.to_pylist())]
        return pa.array(out, pa.list_(pa.binary()))

    texts_of.__annotations__ = {"docs": pa.Array, "places": pa.Array, "return": pa.Array}
    places = unsettled.groupBy("row").agg(F.collect_list(F.struct("key", "at", "windows")).alias("places"))
    joined = rows.join(places, "row").select("row", "places", F.arrow_udf(texts_of, "array<binary>")("doc", "places").alias("texts")).select(
        "row", F.explode(F.arrays_zip("places", "texts")).alias("p")).select(
        "p.places.key", "row", "p.places.at", F.col("p.texts").alias("piece"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > 8_000_000:
                rows = pa.Table.from_batches(held)
                keys = np.asarray(rows.column("key"))
                end = int(np.searchsorted(keys, keys[-1]))
                if end:
                    yield _compare(rows.slice(0, end), length)
                held, size = rows.slice(end).to_batches(), rows.slice(end).nbytes
        if held:
            yield _compare(pa.Table.from_batches(held), length)

    apart = joined.repartition("key").sortWithinPartitions("key").mapInArrow(compare, f"row {PLACE}, begin bigint, end bigint")
    return everywhere.unionByName(apart)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """One row per row of ``docs``: doc_id, kept (binary), n_bytes, n_removed, n_spans.

    Every byte covered by a string of ``length`` UTF-8 bytes that also starts
    anywhere else is removed, judged on the input; n_spans counts the maximal
    removed runs.  Null texts are empty; repeated rows repeat each other;
    other columns are ignored.
    """
    rows = _numbered(docs, id_col, text_col)
    spans = repeated_spans(rows, length).groupBy("row").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    def run(docs: pa.Array, spans: pa.Array) -> pa.Array:
        columns: tuple[list, ...] = ([], [], [], [])
        for text, own in zip(text_bytes(docs.field("text")), spans.to_pylist()):
            parts, done, runs = [], 0, 0
            for begin, end in sorted((s["begin"], s["end"]) for s in own or ()):
                if begin > done or not runs:
                    runs += 1
                    parts.append(text[done:begin])
                done = max(done, end)
            kept = b"".join([*parts, text[done:]])
            for column, value in zip(columns, (kept, len(text), len(text) - len(kept), runs)):
                column.append(value)
        return pa.StructArray.from_arrays(
            [docs.field("doc_id"), pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])],
            names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    run.__annotations__ = {"docs": pa.Array, "spans": pa.Array, "return": pa.Array}
    id_type = rows.schema["doc"].dataType["doc_id"].dataType.simpleString()
    cut = F.arrow_udf(run, f"struct<doc_id: {id_type}, kept: binary, n_bytes: bigint, n_removed: bigint, n_spans: bigint>")
    return rows.join(spans, "row", "left").select(cut("doc", "spans").alias("r")).select("r.*")
