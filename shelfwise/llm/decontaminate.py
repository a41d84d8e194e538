"""Benchmark items inside documents: size-partitioned MinHash containment search.

A short item hides in a long document's MinHash, so the search compares like
sizes.  Items are partitioned by their number of word shingles; for each
partition, documents are cut into overlapping windows about as large as its
items, and a window that shares any MinHash value with an item is a candidate.
Candidates are verified by exact containment of the item's shingles in the
whole document.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.rows import per_text, slices, words_of

SHINGLE_WORDS = 5
#: With windows of at most four times an item's size and four fifths of its shingles, one in 25,000 is missed.
HASHES = 48
_FACTORS = np.random.default_rng(17).integers(1, 1 << 63, (HASHES, 2), np.uint64) | np.uint64(1)


def _shingles(codes: np.ndarray, words: int) -> np.ndarray:
    """A hash of each run of ``words`` word codes."""
    out = np.zeros(max(0, len(codes) - words + 1), np.uint64)
    for i in range(words):
        out = (out ^ codes[i:i + len(out)]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def _codes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(zlib.crc32, words), np.uint64, len(words))


def _minhash(shingles: np.ndarray, k: int) -> np.ndarray:
    return (shingles * _FACTORS[k, 0] + _FACTORS[k, 1]) >> np.uint64(32)


class Index:
    """Items by size partition and MinHash value."""

    def __init__(self, items: list[tuple[int | None, str | None]]) -> None:
        self.items = []
        self.short: dict[int, dict[tuple[bytes, ...], list[int]]] = defaultdict(lambda: defaultdict(list))
        sized = defaultdict(list)
        for item_id, text in dict.fromkeys(items):
            words = words_of(text)
            if 0 < len(words) < SHINGLE_WORDS:
                self.short[len(words)][tuple(words)].append(len(self.items))
            elif words:
                sized[(len(words) - SHINGLE_WORDS + 1).bit_length()].append((len(self.items), _shingles(_codes(words), SHINGLE_WORDS)))
            self.items.append((item_id, {tuple(words[i:i + SHINGLE_WORDS]) for i in range(max(1, len(words) - SHINGLE_WORDS + 1))}))
        #: By partition: its upper size, and for each hash the items' sorted values, their items and a bit table.
        self.partitions = []
        for bits, members in sorted(sized.items()):
            tables = []
            width = max(16, (64 * len(members)).bit_length())
            for k in range(HASHES):
                values = np.array([_minhash(s, k).min() for _, s in members])
                order = np.argsort(values, kind="stable")
                seen = np.zeros(1 << width, bool)
                seen[values & np.uint64((1 << width) - 1)] = True
                tables.append((values[order], np.array([members[i][0] for i in order]), seen))
            self.partitions.append((1 << bits, np.uint64((1 << width) - 1), tables))

    def search(self, texts: list[str | None], threshold: float) -> list[list[tuple[int | None, float]]]:
        """For each text, the items it holds and their containment, by item."""
        words = [words_of(t) for t in texts]
        counts = np.array([max(0, len(w) - SHINGLE_WORDS + 1) for w in words])
        candidates: list[set[int]] = [set() for _ in texts]
        if self.partitions and counts.any():
            all_shingles = np.concatenate([_shingles(_codes(w), SHINGLE_WORDS) for w in words])
            starts = np.cumsum(counts) - counts
            cuts = [self._blocks(starts, counts, size) for size, _, _ in self.partitions]
            for k in range(HASHES):
                values = _minhash(all_shingles, k)
                for (_, mask, tables), (begins, owner) in zip(self.partitions, cuts):
                    known, items, seen = tables[k]
                    blocks = np.minimum.reduceat(values, begins)
                    # A window is two neighbouring blocks of one document.
                    windows = np.where(np.r_[owner[1:] == owner[:-1], False], np.minimum(blocks, np.r_[blocks[1:], blocks[-1:]]), blocks)
                    for at in np.flatnonzero(seen[windows & mask]):
                        low, high = np.searchsorted(known, windows[at], "left"), np.searchsorted(known, windows[at], "right")
                        candidates[owner[at]].update(items[low:high].tolist())
        return [self._verified(w, c, threshold) for w, c in zip(words, candidates)]

    @staticmethod
    def _blocks(starts: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Begins of blocks of ``size`` shingles that don't cross documents, and each block's document."""
        n = -(-counts // size)
        owner = np.repeat(np.arange(len(counts)), n)
        return starts[owner] + size * (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)), owner

    def _verified(self, words: list[bytes], candidates: set[int], threshold: float) -> list[tuple[int | None, float]]:
        found = []
        if candidates:
            own = {tuple(words[i:i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)}
            for item_id, shingles in map(self.items.__getitem__, sorted(candidates)):
                contained = len(shingles & own) / len(shingles)
                if contained >= threshold:
                    found.append((item_id, contained))
        for length, items in self.short.items():
            for run in items.keys() & set(zip(*(words[i:] for i in range(length)))):
                found += [(self.items[i][0], 1.0) for i in items[run]]
        return found


def leaked_items(items: list[tuple[int | None, str | None]], threshold: float = 0.8):
    """Column function: array of (item_id, containment) of the items that a whole text holds.

    An item is held if at least ``threshold`` of its distinct five-word
    shingles occur in the text; items of fewer words must occur whole.  Items
    without words are never held, and neither holds a null text anything.
    Items repeated with the same id and text count once.
    """

    def start():
        index = Index(items)

        def of_batch(texts: pa.Array) -> pa.Array:
            texts = texts.to_pylist()
            found = []
            for a, b in slices([len(t or "") for t in texts], 4_000_000):
                found += index.search(texts[a:b], threshold)
            return pa.array([[{"item_id": i, "containment": c} for i, c in f] for f in found],
                            pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))

        return of_batch

    return per_text(start, "array<struct<item_id: bigint, containment: double>>")


def _blocks_of(benchmark: DataFrame, item_col: str, text_col: str, size: int) -> Iterator[list[tuple[int | None, str | None]]]:
    block: list[tuple[int | None, str | None]] = []
    for row in benchmark.select(item_col, text_col).distinct().toLocalIterator():
        block.append((row[0], row[1]))
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def leaks(benchmark: DataFrame, text: Column, item_col: str = "item_id", item_text_col: str = "text",
          threshold: float = 0.8, block_items: int = 10_000) -> Column:
    """Array column of the benchmark items that ``text`` holds.

    The benchmark is a stated set of queries: it is searched in blocks of
    ``block_items`` items, each small enough to go to every task.
    """
    found = [leaked_items(block, threshold)(text) for block in _blocks_of(benchmark, item_col, item_text_col, block_items)]
    return F.concat(*found) if found else F.array().cast("array<struct<item_id: bigint, containment: double>>")


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """(doc_id, item_id, containment) for each benchmark item that a row of ``docs`` holds; other columns are ignored."""
    found = leaks(benchmark, F.col(text_col), **options)
    return docs.select(F.col(id_col).alias("doc_id"), found.alias("found")).select("doc_id", F.inline("found"))
