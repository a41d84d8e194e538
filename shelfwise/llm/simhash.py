"""Near-duplicate documents by SimHash fingerprints in a Gray-ordered hierarchical index.

A document's fingerprint has bit b set if more than half of its word
shingles' XXH64 hashes have it set.  Two fingerprints are linked if they
differ in at most ``max_distance`` bits; groups are the connected components.

The index has its upper nodes in Spark and its lower nodes inside tasks.  An
upper node is a masked bit pattern: fingerprints within the distance agree on
at least one of ``max_distance + 1`` blocks of bits, and on one of as many
blocks of what remains, so each fingerprint goes to one node per pair of
blocks and no link can be missed.  Below each upper node, fingerprints are
sorted by Gray rank and grouped into nodes that hold their shared bits; a
search walks pairs of nodes, drops a pair as soon as the differences between
its shared bits exceed the distance, and links a pair as a whole once even all
remaining bits could not exceed it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.checkpoints import checkpoint_dir
from shelfwise.llm.rows import free_name, per_text, placed, text_bytes
from shelfwise.operators.graph import connected_components

BITS = 64
FAN_OUT = 8
#: Node pairs expanded at a time, which bounds a search's memory.
FRONTIER = 200_000


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """The unsigned 64-bit SimHash of a UTF-8 text.

    A-Z are lower-cased, words end at ASCII white space, and repeated
    shingles count each time.  A text with fewer words than a shingle is one
    shingle; a text without words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [e - 1 for e in accumulate(len(w) + 1 for w in words)]
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed)
                       for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])], np.uint64)
    # Eight one-byte counters share a word; 255 additions cannot overflow them.
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(bits), 255):
        counts += np.add.reduce(bits[i:i + 255], axis=0).view(np.uint8)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(shingle_words: int = 3, seed: int = 42):
    """Column function: the fingerprint of a text as a signed 64-bit number (null: 0)."""

    def start():
        return lambda texts: pa.array(
            np.array([fingerprint(t, shingle_words, seed) for t in text_bytes(texts)], np.uint64).view(np.int64))

    return per_text(start, "bigint")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """One row per row of ``docs``: its id, fingerprint (bigint) and component_id.

    component_id is the smallest id among all documents reachable over
    links.  Null and empty texts have the fingerprint 0 and are linked like
    any other; repeated rows stay repeated; rows with a null id take part in
    linking but never name a component unless every member's id is null.
    Other columns are ignored.
    """
    checkpoint_dir(docs.sparkSession)
    marked = docs.select(
        F.col(id_col).alias("doc_id"),
        fingerprints(shingle_words)(F.col(text_col)).alias("fingerprint")).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(links(distinct, max_distance))
    placed = distinct.join(groups, distinct.fingerprint == groups.id, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")).checkpoint()
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return marked.join(placed.join(names, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the smallest id, then the first by its place in the stored files."""
    row = free_name("row", docs)
    own = placed(docs, row)
    groups = near_duplicate_groups(
        own.select(F.struct(F.col(id_col).isNull().alias("n"), F.col(id_col).alias("i"), F.col(row).alias("r")).alias("doc_id"),
                   F.col(text_col).alias("text")),
        "doc_id", "text", shingle_words, max_distance)
    first = groups.select(F.col("component_id.r").alias(row)).distinct()
    return own.join(first, row, "left_semi").drop(row)


def links(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Links (src, dst) that connect all distinct fingerprints within ``max_distance`` bits of each other.

    Of the links inside one upper node only a spanning forest is returned, so
    a large group of near copies yields about as many links as fingerprints.
    """
    fp = F.col("fingerprint")
    keyed = distinct.select(
        F.explode(F.array(*_upper_nodes(fp, max_distance))).alias("node"), fp, gray_rank(fp).alias("rank"))
    ordered = keyed.repartition("node").sortWithinPartitions("node", "rank").select("node", "fingerprint")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, values in _whole_nodes(batches):
            a, b = linked(nodes, values, max_distance)
            yield pa.record_batch([pa.array(values[a].view(np.int64)), pa.array(values[b].view(np.int64))],
                                  names=["src", "dst"])

    return ordered.mapInArrow(search, "src bigint, dst bigint").distinct()


def gray_rank(fp: Column) -> Column:
    """Place of a bit pattern in the Gray code's sequence, in which neighbours differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        fp = fp.bitwiseXOR(F.shiftrightunsigned(fp, shift))
    return fp


def _upper_nodes(fp: Column, max_distance: int) -> list[Column]:
    """One key per pair of (block, block of the other bits), made of both blocks' numbers and bits."""
    def blocks(width: int) -> list[tuple[int, int]]:
        edges = [width * i // (max_distance + 1) for i in range(max_distance + 2)]
        return list(zip(edges, edges[1:]))

    def cut(value: Column, low: int, high: int) -> Column:
        return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << (high - low)) - 1))

    keys = []
    for i, (low, high) in enumerate(blocks(BITS)):
        above = F.shiftleft(F.shiftrightunsigned(fp, high), low) if high < BITS else F.lit(0).cast("bigint")
        rest = above.bitwiseOR(cut(fp, 0, low)) if low else above
        for j, (a, b) in enumerate(blocks(BITS - (high - low))):
            keys.append(F.xxhash64(F.lit(i), F.lit(j), cut(fp, low, high), cut(rest, a, b)))
    return keys


def _whole_nodes(batches: Iterator[pa.RecordBatch], rows: int = 200_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted (node, fingerprint) rows in pieces that never cut a node in two."""
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)))
        size += batch.num_rows
        if size >= rows:
            nodes, values = (np.concatenate(x) for x in zip(*held))
            cut = int(np.searchsorted(nodes, nodes[-1]))
            if cut:
                yield nodes[:cut], values[:cut]
            held, size = [(nodes[cut:], values[cut:])], len(nodes) - cut
    if size:
        yield tuple(np.concatenate(x) for x in zip(*held))


def linked(nodes: np.ndarray, values: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs spanning the links between values of the same upper node; rows come in node and Gray order."""
    starts = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])
    sizes = np.diff(np.r_[starts, len(nodes)])
    levels = _levels(starts[sizes > 1], sizes[sizes > 1], values)
    forest = np.arange(len(values))
    roots = np.arange(len(levels[-1][0]))
    stack = [(len(levels) - 1, roots, roots)]
    while stack:
        level, a, b = stack.pop()
        if len(a) > FRONTIER:
            half = len(a) // 2
            stack += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
            continue
        first, count, shared, child, children = levels[level]
        va, vb = values[first[a]], values[first[b]]
        both = shared[a] & shared[b]
        apart = np.bitwise_count((va ^ vb) & both)
        a, b, both, apart = (x[apart <= max_distance] for x in (a, b, both, apart))
        whole = apart + np.bitwise_count(~both) <= max_distance
        _join(forest, first[a[whole]], count[a[whole]], first[b[whole]], count[b[whole]])
        if level:
            a, b = a[~whole], b[~whole]
            i, j = np.divmod(np.arange(FAN_OUT * FAN_OUT), FAN_OUT)
            ok = (i < children[a][:, None]) & (j < children[b][:, None]) & ((a != b)[:, None] | (i <= j))
            stack.append((level - 1, (child[a][:, None] + i)[ok], (child[b][:, None] + j)[ok]))
    moved = np.flatnonzero(forest != np.arange(len(forest)))
    return moved, forest[moved]


def _levels(starts: np.ndarray, sizes: np.ndarray, values: np.ndarray) -> list[tuple]:
    """Nodes from single values up to one per upper node: first row, rows, shared bits, first child, children."""
    group = np.repeat(np.arange(len(starts)), sizes)
    first = (np.arange(len(group)) - np.repeat(np.cumsum(sizes) - sizes, sizes)) + np.repeat(starts, sizes)
    full = np.full(len(first), ~np.uint64(0))
    levels = [(first, np.ones(len(first), np.int64), full, None, None)]
    while len(group) > len(starts):
        first, count, shared, _, _ = levels[-1]
        n = np.bincount(group, minlength=len(starts))
        place = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
        heads = np.flatnonzero(place % FAN_OUT == 0)
        children = np.diff(np.r_[heads, len(group)])
        own = np.repeat(values[first[heads]], children)
        differ = np.bitwise_or.reduceat((values[first] ^ own) | ~shared, heads)
        levels.append((first[heads], np.add.reduceat(count, heads), ~differ, heads, children))
        group = group[heads]
    return levels


def _join(forest: np.ndarray, a: np.ndarray, a_count: np.ndarray, b: np.ndarray, b_count: np.ndarray) -> None:
    """Put all rows of each pair of nodes into one tree of ``forest`` (row -> smaller row)."""
    def members(first: np.ndarray, count: np.ndarray) -> np.ndarray:
        return np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)

    x = np.r_[members(a, a_count), members(b, b_count)]
    y = np.r_[np.repeat(b, a_count), np.repeat(a, b_count)]
    while len(x):
        fx, fy = forest[x], forest[y]
        open_ = fx != fy
        x, y, fx, fy = x[open_], y[open_], fx[open_], fy[open_]
        np.minimum.at(forest, np.maximum(fx, fy), np.minimum(fx, fy))
        while not np.array_equal(up := forest[forest], forest):
            forest[:] = up
