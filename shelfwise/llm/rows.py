"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping
from types import MappingProxyType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.checkpoints import checkpoint_dir


#: ASCII letters and digits and all bytes of other characters; the rest parts words.
_WORDS = bytes(c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words; punctuation and white space part them."""
    return (text or "").lower().encode("utf-8", "replace").translate(_WORDS).split()


def text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text, empty for null, without decoding them."""
    for value in texts.cast(pa.large_binary()):
        yield value.as_py() or b""


_PART_BYTES = 4_000_000


def in_parts(of_batch: Callable[[pa.Array], pa.Array], batch: pa.Array) -> pa.Array:
    rows = max(1, len(batch) * _PART_BYTES // max(batch.nbytes, 1))
    return pa.concat_arrays([of_batch(batch.slice(i, rows)) for i in range(0, max(len(batch), 1), rows)])


def per_text(function: Callable[[], Callable[[pa.Array], pa.Array]], returns: str) -> Callable[[Column], Column]:
    """A column function over whole texts, evaluated on Arrow batches.

    ``function()`` is called once per task and returns what maps one batch of
    texts to one batch of results; models are unpacked there once.  Large
    batches are handed over in parts of about ``_PART_BYTES``, which bounds what
    a worker holds besides the batch itself.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of_batch = function()
        for batch in batches:
            yield in_parts(of_batch, batch)
            pa.default_memory_pool().release_unused()

    run.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(run, returnType=returns)


def free_name(name: str, df: DataFrame) -> str:
    """A column name starting with ``name`` that ``df`` does not have yet."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


PLACE = "struct<file: bigint, row: bigint>"


def placed(df: DataFrame, name: str) -> DataFrame:
    """``df`` with a column of type ``PLACE`` that tells its rows apart, each time they are read.

    It is the row's place in the stored file, so it doesn't depend on how Spark
    deals the files out.  Rows that don't come from files are written to the
    checkpoint folder first, and so must be those of which several come from one
    stored row.
    """
    def with_place(df: DataFrame) -> DataFrame:
        file = df.metadataColumn("_metadata")
        return df.withColumn(name, F.struct(F.xxhash64(file.getField("file_path")).alias("file"), file.getField("row_index").alias("row")))

    try:
        return with_place(df)
    except AnalysisException:
        path = f"{checkpoint_dir(df.sparkSession)}/rows-{uuid.uuid4().hex}"
        df.write.parquet(path)
        return with_place(df.sparkSession.read.parquet(path))


def about(df: DataFrame, rows: int, id_col: str) -> DataFrame:
    """About ``rows`` rows of ``df`` (all, if it has fewer), picked by a hash of the id, whatever its size."""
    total = df.count()
    share = int((1 << 30) * min(1.0, rows / max(total, 1)))
    return df.where(F.pmod(F.xxhash64(F.col(id_col), F.lit(11)), F.lit(1 << 30)) < share)


def slices(sizes: list[int], most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows of at most ``most`` bytes together; a larger row gets a range of its own."""
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > most:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def among_first(groups: np.ndarray, k: int) -> np.ndarray:
    """Which rows are among the first ``k`` of their group; groups come in one piece each."""
    heads = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else groups
    return np.arange(len(groups)) - np.repeat(heads, np.diff(np.r_[heads, len(groups)])) < k


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Rows sorted by ``key`` in tables of about ``rows`` rows that never cut a group in two."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= rows:
            table = pa.Table.from_batches(held)
            last = pc.index(table.column(key), table.column(key)[-1]).as_py()
            if last:
                yield table.slice(0, last)
            held, size = table.slice(last).to_batches(), table.num_rows - last
    if size:
        yield pa.Table.from_batches(held)


class WordTable(dict):
    """Token ids of words that keep coming, as bytes of 32-bit numbers; other words are forgotten.

    Words live in two generations.  When the younger is full it becomes the
    older, from which words that come again move over.  ``letters`` bounds the
    length of all words of one generation, each counted with 16 letters more.
    """

    def __init__(self, encode: Callable[[set[str]], Iterable[tuple[str, bytes]]], letters: int) -> None:
        self.encode, self.letters = encode, letters
        self.older: dict[str, bytes] = {}
        self.held = 0

    def need(self, words: set[str]) -> None:
        """Make sure that all of ``words`` are in the table; ``words`` is used up."""
        if self.held > self.letters:
            self.older, self.held = dict(self), 0
            self.clear()
        words.difference_update(self)
        self.held += sum(map(len, words)) + 16 * len(words)
        again = words.intersection(self.older)
        self.update(zip(again, map(self.older.__getitem__, again)))
        words -= again
        if words:
            self.update(self.encode(words))

    def ids(self, words: pa.ListArray, own: Mapping[int, bytes] = MappingProxyType({})) -> pa.ListArray:
        """For each list of words, the ids of all its words; ``own`` has those of some rows' first word instead."""
        listed = words.flatten().dictionary_encode()
        known = listed.dictionary.to_numpy(zero_copy_only=False).tolist()
        self.need(set(known))
        ids = pa.array([*map(self.__getitem__, known), *own.values()], pa.large_binary())
        ends = np.cumsum(np.r_[0, words.value_lengths()])
        word = listed.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        word[ends[list(own)]] = np.arange(len(known), len(ids))
        _, offsets, joined = ids.take(pa.array(word)).buffers()
        return pa.ListArray.from_arrays((np.frombuffer(offsets, np.int64)[ends] // 4).astype(np.int32), np.frombuffer(joined, np.int32))


def id_bytes(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()
