"""Token ids of a corpus as compressed files, in order of document.

The ids are coded by a static range asymmetric numeral system: one table of
frequencies, counted over the whole corpus, serves all files.  Every ``LANES``
neighbouring ids are coded side by side, each by a number of its own, and after
``STEPS`` such rows a block ends.  Blocks don't depend on each other: a block's
checkpoint says where its words begin and which numbers decoding starts from,
so any block can be read alone, and many are coded together here.

Files are Parquet.  A row holds whole documents with their ids, lengths and
checksums, and the blocks of their ids; reading compares the checksums.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.checkpoints import checkpoint_dir
from shelfwise.llm.rows import WordTable, id_bytes, in_parts, slices

#: Letters of the words kept in each table of a worker.
_KEPT = 2_500_000
#: All ASCII punctuation but the apostrophe, which may belong to a word.
_PUNCTUATION = punctuation.replace("'", "")

LANES, STEPS = 64, 256
#: All frequencies add up to this power of two.
_BITS = 20
#: Numbers stay at or above this; 32 bits leave or enter at a time.
_LEAST = np.uint64(1 << 31)
#: Ids after which a row of a file ends; a longer document still is one row.
_ROW_IDS = 1 << 18


def read_tokenizer(path: str) -> str:
    """Content of a tokenizer file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class Words:
    """Encodes texts word by word.

    It is made for tokenizers that part words at white space and punctuation,
    and that merge a word of the letters a to z as it stands.
    """

    def __init__(self, content: str) -> None:
        # Spark runs a task for each core; the library need not start threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.encode_special_tokens = True
        #: Whether case makes no difference.
        self.lowers = self.tokenizer.encode("ABC").ids == self.tokenizer.encode("abc").ids
        self.bare = WordTable(self._encode, _KEPT)
        self.words = WordTable(self._punctuated, _KEPT)

    def _encode(self, words: set[str]) -> Iterator[tuple[str, bytes]]:
        merge = self.tokenizer.model.tokenize
        others = []
        for word in words:
            if word.isascii() and word.isalpha() and word.islower():
                # Such words skip the steps before merging, which take longer than that.
                yield word, id_bytes([token.id for token in merge(word)])
            else:
                others.append(word)
        yield from zip(others, (id_bytes(e.ids) for e in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)))

    def _punctuated(self, words: set[str]) -> Iterator[tuple[str, bytes]]:
        """Encode a word apart from the punctuation around it, if what is left begins and ends with a letter or digit."""
        parted = {}
        for word in words:
            same = word.lower() if self.lowers and word.isascii() else word
            bare = same.strip(_PUNCTUATION)
            if len(bare) < len(word) and bare[:1].isalnum() and bare[-1].isalnum():
                at = same.index(bare)
                parted[word] = same[:at], bare, same[at + len(bare):]
            else:
                parted[word] = same,
        self.bare.need({part for parts in parted.values() for part in parts})
        ids = self.bare.__getitem__
        return ((word, b"".join(map(ids, parts))) for word, parts in parted.items())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; null is empty."""
        # Only these two are taken for white space by all; other kinds stay inside a word and are left to the tokenizer.
        return self.words.ids(pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " "))


@lru_cache(1)
def _words(content: str) -> Words:
    """One table of words per worker process, so that what it has learnt serves later tasks."""
    return Words(content)


def tokens(content: str, end_id: int | None = None) -> Callable[[Column], Column]:
    """Column function: array of the ids of a whole text, none for null, then ``end_id`` if given.

    ``content`` is that of a tokenizer file; see ``Words`` for which kind.  No
    special tokens are added, and their strings in a text are ordinary text.
    """
    def run(texts: pa.Array) -> pa.Array:
        return in_parts(_words(content).encode if end_id is None else ended, texts)

    def ended(texts: pa.Array) -> pa.ListArray:
        found = _words(content).encode(texts)
        ends, ids = np.asarray(found.offsets), np.asarray(found.values)
        return pa.ListArray.from_arrays(ends + np.arange(len(ends), dtype=np.int32), np.insert(ids, ends[1:], end_id))

    # A function of one array at a time shares its worker with the one that packs the ids.
    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<int>")


def _packed(ids: pa.Array) -> pa.Array:
    """Each row's ids as bytes, two for each if that is enough and else four, after one byte that tells; null is empty."""
    out = []
    for own in ids:
        numbers = np.asarray(own.values) if own.is_valid else np.zeros(0, np.int32)
        wide = len(numbers) and numbers.max() >= 1 << 16
        out.append((b"\4" if wide else b"\2") + numbers.astype("<u4" if wide else "<u2").tobytes())
    return pa.array(out, pa.binary())


def _unpacked(packed: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(own, f"<u{own[0]}", offset=1).astype("<u4") for own in packed.to_pylist()]


class Coder:
    """Codes ids by a shared table of frequencies."""

    def __init__(self, frequencies: np.ndarray) -> None:
        """``frequencies`` by id add up to 2**20; ids of frequency 0 can't be coded."""
        self.frequencies = frequencies.astype(np.uint64)
        self.below = np.cumsum(self.frequencies) - self.frequencies
        self.ids = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))
        self.filler = int(frequencies.argmax()) if len(frequencies) else 0

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(words, places, numbers): the coded blocks, and each block's checkpoint."""
        blocks = -(-len(ids) // (LANES * STEPS))
        padded = np.full(blocks * LANES * STEPS, self.filler, np.int64)
        padded[:len(ids)] = ids
        padded = padded.reshape(blocks, STEPS, LANES)
        x = np.full((blocks, LANES), _LEAST)
        words, owners = [], []
        for step in range(STEPS - 1, -1, -1):
            frequency, below = self.frequencies[padded[:, step]], self.below[padded[:, step]]
            full = x >= frequency << np.uint64(63 - _BITS)
            words.append(x[full].astype(np.uint32))
            owners.append(np.nonzero(full)[0])
            x = np.where(full, x >> np.uint64(32), x)
            times, rest = np.divmod(x, frequency)
            x = (times << np.uint64(_BITS)) + rest + below
        owner = np.concatenate([*owners[::-1], np.zeros(0, np.int64)])
        words = np.concatenate([*words[::-1], np.zeros(0, np.uint32)])[np.argsort(owner, kind="stable")]
        sizes = np.bincount(owner, minlength=blocks)
        return words, np.cumsum(sizes) - sizes, x

    def decode(self, words: np.ndarray, places: np.ndarray, numbers: np.ndarray) -> np.ndarray:
        """The ids of the blocks whose checkpoints are given; the last one may end with fillers."""
        x, at = numbers.reshape(-1, LANES), places.astype(np.int64)
        words = np.r_[words, np.uint32(0)]
        out = np.empty((len(x), STEPS, LANES), np.uint32)
        for step in range(STEPS):
            slot = x & np.uint64((1 << _BITS) - 1)
            ids = out[:, step] = self.ids[slot]
            x = self.frequencies[ids] * (x >> np.uint64(_BITS)) + slot - self.below[ids]
            low = x < _LEAST
            read = np.cumsum(low, axis=1)
            word = words[np.where(low, at[:, None] + read - 1, -1)]
            x = np.where(low, (x << np.uint64(32)) | word, x)
            at = at + read[:, -1]
        return out.reshape(-1)


def shared_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies in proportion to the counts, at least 1 for each id that occurs, adding up to 2**20."""
    total, room = int(counts.sum()), 1 << _BITS
    if not total:
        return np.zeros(len(counts), np.int64)
    if np.count_nonzero(counts) > room:
        raise ValueError(f"more than {room} different ids")
    exact = counts * ((room - np.count_nonzero(counts)) / total)
    out = np.floor(exact).astype(np.int64) + (counts > 0)
    # What rounding left over goes to the ids that lost most by it.
    out[np.argsort(np.floor(exact) - exact, kind="stable")[:room - out.sum()]] += 1
    return out


def _counts(stored: DataFrame) -> np.ndarray:
    """How often each id occurs; the result has one row per id of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            own = np.bincount(np.concatenate(_unpacked(batch.column(0))), minlength=len(total))
            own[:len(total)] += total
            total = own
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], names=["id", "n"])

    rows = stored.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(max((r.id for r in rows), default=-1) + 1, np.int64)
    for r in rows:
        out[r.id] = r.n
    return out


def write_token_files(docs: DataFrame, path: str, id_col: str = "doc_id", ids_col: str = "ids") -> None:
    """Write each row's array of ids to new files under ``path``, in ascending order of ``id_col``.

    Ids are whole numbers from 0.  Null arrays count as empty; rows that share
    an id come in order of their ids' checksum; a null id comes first; other
    columns are ignored.  The files are found under ``blocks``, the shared
    frequencies under ``frequencies``.
    """
    spark = docs.sparkSession
    staged = f"{checkpoint_dir(spark)}/ids-{uuid.uuid4().hex}"
    # The ids are worked out once: they are counted, put in order and coded from here.
    _packed.__annotations__ = {"ids": pa.Array, "return": pa.Array}
    docs.select(F.col(id_col).alias("doc_id"), F.arrow_udf(_packed, "binary")(ids_col).alias("ids")).write.parquet(staged)
    stored = spark.read.parquet(staged)
    frequencies = shared_frequencies(_counts(stored))
    spark.createDataFrame([(i, int(n)) for i, n in enumerate(frequencies)], "id int, frequency int").coalesce(1).write.parquet(f"{path}/frequencies")
    id_type = stored.schema["doc_id"].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        before = 0
        for batch in batches:
            listed = _unpacked(batch.column("ids"))
            lengths = np.array([len(own) for own in listed])
            for a, b in slices(lengths.tolist(), _ROW_IDS):
                ids = np.concatenate(listed[a:b])
                words, places, numbers = coder.encode(ids)
                sums = [zlib.crc32(own.tobytes()) for own in listed[a:b]]
                yield pa.record_batch(
                    [batch.column("shard")[a:a + 1], pa.array([before]), pa.array([len(ids)]),
                     pa.ListArray.from_arrays([0, b - a], batch.column("doc_id")[a:b]), pa.array([lengths[a:b].tolist()], pa.list_(pa.int32())),
                     pa.array([sums], pa.list_(pa.int64())), pa.array([places.tolist()], pa.list_(pa.int32())),
                     pa.array([numbers.astype("<u8").tobytes()]), pa.array([words.astype("<u4").tobytes()])],
                    names=["shard", "before", "n_ids", "doc_ids", "lengths", "checksums", "places", "numbers", "words"])
                before += len(ids)

    order = stored.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("ids"))
    order.withColumn("shard", F.spark_partition_id()).mapInArrow(
        pack, f"shard int, before bigint, n_ids bigint, doc_ids array<{id_type}>, lengths array<int>, checksums array<bigint>, "
              "places array<int>, numbers binary, words binary").write.parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """(doc_id, start, n_ids, ids_crc32, ids) of every document in the files.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    checksum of its ids as little-endian 32-bit numbers.  Ids that don't have
    the checksum they were written with are an error.  Without ``with_ids`` all
    is decoded and checked just so, but the ids themselves are not returned.
    """
    rows = spark.read.parquet(f"{path}/blocks")
    stored = {r.id: r.frequency for r in spark.read.parquet(f"{path}/frequencies").collect()}
    frequencies = np.array([stored[i] for i in range(len(stored))], np.int64)
    # One row per file.
    shards = rows.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("earlier"))
    id_type = rows.schema["doc_ids"].dataType.elementType.simpleString()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(frequencies)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                ids = coder.decode(np.frombuffer(row["words"].as_py(), "<u4"), np.asarray(row["places"].values), np.frombuffer(row["numbers"].as_py(), "<u8"))
                lengths = np.asarray(row["lengths"].values)
                ends = np.cumsum(lengths)
                sums = [zlib.crc32(ids[end - n:end].tobytes()) for n, end in zip(lengths, ends)]
                if sums != row["checksums"].as_py():
                    raise ValueError(f"damaged token file: {path}, shard {row['shard']}, id {row['before']}")
                columns = {"doc_id": row["doc_ids"].values, "start": ends - lengths + row["first"].as_py(), "n_ids": lengths.astype(np.int64), "ids_crc32": pa.array(sums, pa.int64())}
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(np.r_[0, ends].astype(np.int32), ids[:ends[-1]].astype(np.int32))
                yield pa.RecordBatch.from_pydict(columns)

    return rows.join(F.broadcast(shards), "shard").withColumn("first", F.col("before") + F.col("earlier")).mapInArrow(
        unpack, f"doc_id {id_type}, start bigint, n_ids bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids)
