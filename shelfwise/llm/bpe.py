"""Byte-level BPE: encoding by a lazily determinised transducer, and streaming decoding.

A sequence of tokens is what the merges make of a text exactly if each
neighbouring pair is what they make of its own bytes.  That turns the merges
into a finite-state transducer: its automaton follows the longest suffix of the
bytes read that can begin a token, and at each byte exactly one token can end,
given the token that ended where it begins.  Steps are determinised the first
time a text needs them.  A token is certain once every place where a later
token could begin comes after it, which is at most one longest token later.
"""

from __future__ import annotations

import base64
import codecs
import gc
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from shelfwise.llm.rows import WordTable, id_bytes, per_text

#: Texts are first split into these pieces; no token crosses them.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NEVER = 1 << 60
#: Letters of the words and pieces kept in each table of a worker.
_KEPT = 2_000_000
#: Bytes of one piece after which the certain tokens leave.
_SPAN = 65_536


def read_ranks(path: str) -> bytes:
    """Content of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


class Vocabulary:
    """The tokens of a rank file, and the transducer made from them."""

    def __init__(self, ranks: bytes) -> None:
        self.ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.prefixes = {token[:n] for token in self.ids for n in range(1, len(token) + 1)}
        #: Automaton: state by suffix, suffix by state, tokens that can end there, next state by state and byte.
        self.states = {b"": 0}
        self.suffixes = [b""]
        self.endings: list[tuple[tuple[int, int, dict[int, bool]], ...]] = [()]
        self.steps: dict[int, int] = {}
        self.spines: dict[int, tuple[list, list]] = {}
        #: By token: whether it can follow another.
        self.follows: dict[int, dict[int, bool]] = {}
        self.pieces = WordTable(self._pieces, _KEPT)
        self.words = WordTable(self._words, _KEPT)

    def _spines(self, token: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]]:
        """How merging builds a token: its first part over time, and its last, each with the rank that ends it.

        Both lists are empty if merging the token's bytes makes something else.
        """
        known = self.spines.get(token)
        if known is None:
            text = self.tokens[token]
            parts = [text[i:i + 1] for i in range(len(text))]
            first, last = [], []
            while len(parts) > 1:
                rank, i = min((self.ids.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == _NEVER:
                    break
                if i == 0:
                    first.append((parts[0], rank))
                if i == len(parts) - 2:
                    last.append((parts[-1], rank))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            whole = parts == [text]
            known = self.spines[token] = ([*first, (text, _NEVER)], [*last, (text, _NEVER)]) if whole else ([], [])
        return known

    def _follows(self, before: int, token: int) -> bool:
        """Whether merging keeps ``token`` whole, and apart from the token ``before`` (-1: none)."""
        right = self._spines(token)[0]
        if before < 0 or not right:
            return bool(right)
        left = self._spines(before)[1]
        i = j = 0
        while True:
            (a, a_ends), (b, b_ends) = left[i], right[j]
            rank = self.ids.get(a + b, _NEVER)
            # Of equal ranks the leftmost pair merges first.
            if rank < a_ends and rank <= b_ends and rank != _NEVER:
                return False
            if a_ends == b_ends == _NEVER:
                return True
            if a_ends <= b_ends:
                i += 1
            else:
                j += 1

    def _step(self, state: int, byte: int) -> int:
        """Determinise one step: the longest suffix that can still begin a token."""
        suffix = self.suffixes[state] + bytes((byte,))
        while suffix not in self.prefixes:
            suffix = suffix[1:]
        if suffix not in self.states:
            self.states[suffix] = len(self.suffixes)
            self.suffixes.append(suffix)
            ends = (suffix[i:] for i in range(len(suffix)))
            self.endings.append(tuple(
                (len(e), token, self.follows.setdefault(token, {})) for e in ends
                if (token := self.ids.get(e)) is not None and self._spines(token)[0]))
        found = self.steps[state << 8 | byte] = self.states[suffix]
        return found

    def _read(self, text: bytes, states: list[int], last: list[int]) -> None:
        """Read on: add the state and the token that ends at each further byte."""
        steps, endings, state = self.steps, self.endings, states[-1]
        for i, byte in enumerate(text, len(last)):
            state = steps.get(state << 8 | byte) or self._step(state, byte)
            states.append(state)
            for length, token, follows in endings[state]:
                before = last[i - length]
                fits = follows.get(before)
                if fits is None:
                    fits = follows[before] = self._follows(before, token)
                if fits:
                    last.append(token)
                    break

    def piece(self, text: bytes) -> list[int]:
        """Token ids of one piece of the split."""
        whole = self.ids.get(text)
        if whole is not None:
            return [whole]
        out: list[int] = []
        states, last = [0], [-1]
        for start in range(0, len(text), _SPAN):
            self._read(text[start:start + _SPAN], states, last)
            if start + _SPAN < len(text):
                # Every later token begins after one of these places; what their paths share is certain.
                end = len(last)
                paths = [self._path(last, e) for e in range(end - 1 - len(self.suffixes[states[-1]]), end)]
                certain = paths[0][:max(0, len(commonprefix(paths)) - 1)]
                out += certain
                done = sum(len(self.tokens[t]) for t in certain)
                states, last = states[done:], last[done:]
        return out + self._path(last, len(last) - 1)

    def _pieces(self, pieces: set[str]) -> Iterator[tuple[str, bytes]]:
        """Encode pieces in alphabetical order, reading what neighbours share only once."""
        states, last, before = [0], [-1], b""
        for text, piece in sorted((p.encode("utf-8", "replace"), p) for p in pieces):
            whole = self.ids.get(text)
            if whole is not None:
                yield piece, id_bytes((whole,))
            elif len(text) > _SPAN:
                yield piece, id_bytes(self.piece(text))
            else:
                same, most = 0, min(len(text), len(before))
                while same < most and text[same] == before[same]:
                    same += 1
                del states[same + 1:], last[same + 1:]
                self._read(text[same:], states, last)
                yield piece, id_bytes(self._path(last, len(text)))
                before = text

    def _words(self, words: set[str]) -> Iterator[tuple[str, bytes]]:
        split = _splitter().findall
        parted = {w: split(w) for w in words}
        self.pieces.need({p for own in parted.values() for p in own})
        ids = self.pieces.__getitem__
        for word, own in parted.items():
            yield word, ids(own[0]) if len(own) == 1 else b"".join(map(ids, own))

    def _path(self, last: list[int], end: int) -> list[int]:
        """The tokens up to a place, read back from the token that ends there."""
        found = []
        while end:
            found.append(last[end])
            end -= len(self.tokens[last[end]])
        return found[::-1]

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text."""
        return self.encode_all(pa.array([text], pa.string()))[0].as_py()

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Token ids of whole texts; null is empty.

        A single space always begins a piece, so most texts are looked up word
        by word; those with two spaces in a row are split as a whole.
        """
        texts = texts.fill_null("")
        odd = pc.match_substring_regex(texts, "  |\\x00")
        whole = {}
        for i in np.flatnonzero(odd):
            pieces = _splitter().findall(texts[i].as_py())
            self.pieces.need(set(pieces))
            whole[i] = b"".join(map(self.pieces.__getitem__, pieces))
        words = pc.split_pattern(pc.replace_substring(pc.if_else(odd, "", texts), " ", "\0 "), "\0")
        return self.words.ids(words, whole)

    def decode(self, ids: list[int], chunk: int = 65_536) -> str:
        """The text of token ids, decoded as a stream; bytes that are no UTF-8 become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        token = self.tokens.__getitem__
        out = [machine.decode(b"".join(map(token, ids[i:i + chunk]))) for i in range(0, len(ids), chunk)]
        return "".join([*out, machine.decode(b"", True)])


@lru_cache(1)
def _splitter():
    return regex.compile(SPLIT_PATTERN)


@lru_cache(2)
def vocabulary(ranks: bytes) -> Vocabulary:
    """One vocabulary per worker process, so that what it has learnt serves later tasks."""
    return Vocabulary(ranks)


def encode(ranks: bytes):
    """Column function: array of the token ids of a whole text; empty for a null or empty text.

    Control strings such as ``<|endoftext|>`` are ordinary text.
    """

    def start():
        words = vocabulary(ranks)

        def of_batch(texts: pa.Array) -> pa.Array:
            # Encoding makes no reference cycles, and searching its large tables for them is slow.
            searched = gc.isenabled()
            gc.disable()
            try:
                return words.encode_all(texts)
            finally:
                if searched:
                    gc.enable()

        return of_batch

    return per_text(start, "array<int>")


def decode(ranks: bytes):
    """Column function: the text of an array of token ids; empty for null."""

    def start():
        words = vocabulary(ranks)
        return lambda ids: pa.array([words.decode(i.values.to_pylist() if i.is_valid else []) for i in ids], pa.string())

    return per_text(start, "string")
