"""Language identification by compression.

Every language has a zstandard dictionary of raw text.  A text belongs to the
language whose dictionary compresses it to the fewest bytes; where the best two
sizes lie too close together the text is rejected.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.rows import per_text

UNDETERMINED = "und"
#: ASCII letters and all bytes of other characters stay; the rest parts words.
_LETTERS = bytes(c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
_LEVEL = 6
#: Below what unseen clean texts in a learnt language score, short or long; most long texts in other languages score less.
MIN_MARGIN = 0.02
RESULT = "lang string, score double, accepted boolean"


def learn_dictionaries(labelled: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
                       excerpts: int = 128, excerpt_chars: int = 512) -> dict[str, bytes]:
    """A raw dictionary for each language of ``labelled``.

    Each is made from about ``excerpts`` excerpts of at most ``excerpt_chars``
    characters, taken from rows and places that a hash of the id picks, so
    what reaches the driver doesn't grow with the table.  Rows with a null
    text or language are left out; repeated rows count once each.
    """
    rows = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.lit(7)).alias("pick"))
    counts = rows.groupBy("lang").count().collect()
    if not counts:
        return {}
    draw = F.pmod("pick", F.lit(1 << 30))
    chosen = reduce(Column.__or__, (
        (F.col("lang") == r["lang"]) & (draw <= int((1 << 30) * min(1.0, excerpts / r["count"]))) for r in counts))
    start = F.lit(1) + F.pmod("pick", F.greatest(F.length("text") - excerpt_chars, F.lit(1)))
    found: dict[str, list[bytes]] = {r["lang"]: [] for r in counts}
    for r in rows.where(chosen).select(
            "lang", F.col("text").substr(start.cast("int"), F.lit(excerpt_chars)).alias("text")).orderBy("lang", "pick").collect():
        found[r["lang"]].append(_plain(r["text"]))
    return {lang: b"\n".join(texts) for lang, texts in sorted(found.items()) if any(texts)}


def language(dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN, block_bytes: int = 4096):
    """Column function: struct of the nearest language, its score and whether it is accepted.

    Whole texts are compressed, in blocks of ``block_bytes`` so that a long
    text can't serve as its own dictionary.  score is 1 - best / second best
    size, 0 to 1.  Texts that are null or hold no letter give ('und', 0,
    false).  Texts whose score is below ``min_margin`` keep the nearest
    language but are not accepted; equal sizes go to the language first in
    alphabetical order.  With a single language every text with a letter is accepted.
    """
    dictionaries = dict(sorted(dictionaries.items()))

    def start():
        sizes = [_sizer(content) for content in dictionaries.values()]

        def of_batch(texts: pa.Array) -> pa.Array:
            found = [_nearest(t, list(dictionaries), sizes, block_bytes) for t in texts.to_pylist()]
            return pa.StructArray.from_arrays(
                [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
                 pa.array([f[0] != UNDETERMINED and f[1] >= (min_margin if len(sizes) > 1 else 0) for f in found], pa.bool_())],
                names=["lang", "score", "accepted"])

        return of_batch

    return per_text(start, RESULT)


def identify_languages(docs: DataFrame, dictionaries: Mapping[str, bytes], id_col: str = "doc_id",
                       text_col: str = "text", **options) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang, score, accepted. Other columns are ignored."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       language(dictionaries, **options)(F.col(text_col)).alias("found")).select("doc_id", "found.*")


def _plain(text: str) -> bytes:
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())


def _sizer(content: bytes):
    params = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False)
    held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(dict_data=held, compression_params=params).compress
    return lambda pieces: sum(len(compress(p)) for p in pieces)


def _nearest(text: str | None, langs: list[str], sizes: list, block_bytes: int) -> tuple[str, float]:
    if not text or not sizes or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0
    plain = _plain(text)
    found = [size([plain[i:i + block_bytes] for i in range(0, len(plain), block_bytes)]) for size in sizes]
    best, second = sorted(found)[:2] if len(found) > 1 else (0, 1)
    if best == second:
        # Whole bytes are too coarse for a few words: add up all runs of three words.
        words = plain.split()
        runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
        found = [a + size(runs) for a, size in zip(found, sizes)]
        best, second = sorted(found)[:2]
    return langs[found.index(min(found))], 1 - best / second
