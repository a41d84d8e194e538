"""Spelling variants: rare words grouped with the frequent word one edit away.

Two words one edit apart agree before and after that edit.  So words are dealt
out by all their letters but those of one segment; a pair meets under the
segment that holds its edit, and segments of too many words are halved again.

Under one segment the words are sorted.  The edit matrix of a word against the
sorted list is worked out prefix by prefix: adjacent words share the rows of
their common prefix, only the three cells of a row that one edit can reach are
kept, and once all three exceed one edit the whole range of words with that
prefix is skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.checkpoints import checkpoint_dir
from shelfwise.llm.rows import whole_groups

LETTERS = r"[A-Za-z\x{C0}-\x{FF}]+"
#: Queries that are looked up together.
_TOGETHER = 50_000


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n): runs of Latin letters, A-Z in lower case, with how often they occur in all texts.

    Shorter and rarer words are left out; null and empty texts have none.
    """
    runs = docs.select(F.explode(F.regexp_extract_all(text_col, F.lit(LETTERS), F.lit(0))).alias("run")).groupBy("run").count()
    return runs.where(F.length("run") >= min_letters).groupBy(
        F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")).agg(F.sum("count").alias("n")).where(F.col("n") >= min_count)


def _segments(words: DataFrame, most: int) -> Iterator[DataFrame]:
    """Words by the letters outside one segment: key, word, free (those inside), n, extra, last.

    A pair meets in the frame of its shorter word, so each word is dealt out by
    its own length and, with one ``extra`` letter, by one less.  Each DataFrame
    holds the groups of at most ``most`` words; larger ones come again with
    their segments halved, until only one letter is free.
    """
    open_ = words.select("word", "n", F.explode(F.array(F.lit(0), F.lit(1))).alias("extra")).select(
        "word", "n", "extra", (F.length("word") - F.col("extra")).alias("frame"), F.lit(0).alias("a"), (F.length("word") - F.col("extra")).alias("b"))
    while True:
        middle = ((F.col("a") + F.col("b")) / 2).cast("int")
        halves = F.explode(F.array(F.struct(F.col("a"), middle.alias("b")), F.struct(middle.alias("a"), F.col("b")))).alias("half")
        keyed = open_.select("word", "n", "extra", "frame", halves).select("word", "n", "extra", "frame", "half.*").where("a < b").withColumn(
            "key", F.concat_ws(" ", "frame", "a", "b", F.expr("left(word, a)"), F.expr("substr(word, b + extra + 1)"))).checkpoint()
        large = keyed.where(F.col("b") - F.col("a") > 1).groupBy("key").count().where(F.col("count") > most).select("key").checkpoint()
        again = large.count()
        yield (keyed.join(large, "key", "left_anti") if again else keyed).select(
            "key", "word", F.expr("substr(word, a + 1, b - a + extra)").alias("free"), "n", "extra", (F.col("b") == F.col("frame")).alias("last"))
        if not again:
            return
        open_ = keyed.join(large, "key", "left_semi")


class SortedWords:
    """Sorted lists of words, one per group, with the common prefixes of neighbours."""

    def __init__(self, groups: np.ndarray, words: list[str]) -> None:
        """``groups`` numbers the groups in ascending order; ``words`` are sorted and distinct within each."""
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.letters = np.r_[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.uint32(0)]
        heads = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
        self.first = np.repeat(heads, np.diff(np.r_[heads, len(words)]))
        self.end = np.repeat(np.r_[heads[1:], len(words)], np.diff(np.r_[heads, len(words)]))
        #: Letters that a word shares with the one before it; -1 at the head of a group.
        self.shared = self.common(np.arange(len(words)) - 1, np.arange(len(words)))
        self.shared[heads] = -1

    def letter(self, word: np.ndarray, at: int) -> np.ndarray:
        """The letter at a place of each word; 0 outside of it."""
        inside = (at < self.sizes[word]) & (at >= 0)
        return self.letters[np.where(inside, self.starts[word] + at, -1)]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many letters words ``a`` and ``b`` share from the start."""
        out = np.zeros(len(a), np.int64)
        open_ = np.arange(len(a))
        at = 0
        while len(open_):
            x = self.letter(a[open_], at)
            open_ = open_[(x == self.letter(b[open_], at)) & (x > 0)]
            at += 1
            out[open_] = at
        return out

    def near(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (word asked, other word of its group) exactly one edit apart."""
        found: list[tuple[np.ndarray, np.ndarray]] = []
        # Each word asked meets ranges [low, high) of the list that share their first letters.
        word, low, high = asked, self.first[asked], self.end[asked]
        # Edits between that prefix and one letter less, as many and one more of the word asked.
        less, same, more = (np.full(len(asked), x, np.int8) for x in (2, 0, 1))
        at = 0
        while len(word):
            ends = self.sizes[low] == at
            longer = self.sizes[word] - at
            edits = np.select([longer == -1, longer == 0, longer == 1], [less, same, more], np.int8(2))
            hit = ends & (edits == 1)
            found.append((word[hit], low[hit]))
            low = low + ends
            # A range parts where its next letter changes.
            edges = np.r_[np.flatnonzero(self.shared <= at), len(self.sizes)]
            begin = np.searchsorted(edges, low)
            parts = np.searchsorted(edges, high) - begin
            own = np.repeat(np.arange(len(word)), parts)
            part = np.arange(len(own)) - np.repeat(np.cumsum(parts) - parts, parts) + begin[own]
            word, low, high = word[own], edges[part], edges[part + 1]
            letter = self.letter(low, at)
            above = less[own], same[own], more[own]
            less = np.minimum(above[0] + (self.letter(word, at - 1) != letter), above[1] + 1)
            same = np.minimum(np.minimum(above[1] + (self.letter(word, at) != letter), above[2] + 1), less + 1)
            more = np.minimum(above[2] + (self.letter(word, at + 1) != letter), same + 1)
            kept = np.minimum(np.minimum(less, same), more) <= 1
            word, low, high, less, same, more = (x[kept] for x in (word, low, high, less, same, more))
            at += 1
        return tuple(map(np.concatenate, zip(*found))) if found else (asked, asked)


def _links(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """(word, near, near_n), both ways, for the near words of complete groups; every pair is found under one segment only."""
    keys = rows.column("key").combine_chunks().dictionary_encode().indices.to_numpy()
    listed = SortedWords(keys, rows.column("free").to_pylist())
    extra, last = np.asarray(rows.column("extra")), np.asarray(rows.column("last"))
    asked = np.flatnonzero(extra == 0)
    for i in range(0, len(asked), _TOGETHER):
        a, b = listed.near(asked[i:i + _TOGETHER])
        # A letter added at the very end of a segment counts as the beginning of the next.
        own = (extra[b] == 0) | last[a] | (listed.common(a, b) < listed.sizes[a])
        a, b = a[own], b[own]
        back = extra[b] == 1
        to, near = np.r_[a, b[back]], np.r_[b, a[back]]
        yield pa.record_batch([rows.column("word").take(to).combine_chunks(), rows.column("word").take(near).combine_chunks(),
                               rows.column("n").take(near).combine_chunks()], names=["word", "near", "near_n"])


def near_words(words: DataFrame, most: int = 20_000) -> DataFrame:
    """(word, n_near, best): for words with near ones, how many, and the one of largest n as (n, word).

    ``words`` has word and n; each word comes once.  No task compares more than
    ``most`` words with each other, however many share their beginning or end.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "key", 200_000):
            yield from _links(rows)

    found = None
    for dealt in _segments(words, most):
        links = dealt.repartition("key").sortWithinPartitions("key", "free").mapInArrow(search, "word string, near string, near_n bigint")
        found = links if found is None else found.unionByName(links)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word")))
    return found.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct((-F.col("best.less")).alias("n"), "best.word").alias("best"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of each word end; each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if not roots.where("moved").take(1):
            return roots.select("word", "root")
        roots = roots.drop("moved")


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = 5, min_count: int = 3,
                      dominance: int = 2, most: int = 20_000) -> DataFrame:
    """One row per word of ``word_counts``: word, form, root, n, n_near, form_n.

    Near words differ by one inserted, deleted or replaced letter.  ``form`` is
    the near word of largest n (of equal ones the first in code-point order)
    if it comes at least ``dominance`` times as often as the word; else form
    and form_n are null.  ``root`` is where following the forms ends, the word
    itself if it has none.  Other columns of ``docs`` are ignored; a table
    without words gives no rows.  ``dominance`` must be above 1.
    """
    checkpoint_dir(docs.sparkSession)
    words = word_counts(docs, text_col, min_letters, min_count).checkpoint()
    near = words.join(near_words(words, most), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("best.n") >= dominance * F.col("n"), F.col("best")).alias("best")).checkpoint()
    roots = _roots(near.where(F.col("best").isNotNull()).select("word", F.col("best.word").alias("form")))
    return near.join(roots, "word", "left").select(
        "word", F.col("best.word").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("best.n").alias("form_n"))
