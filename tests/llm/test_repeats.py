"""Repeated passages against a dictionary of all windows."""

import random
from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import repeats


@pytest.mark.parametrize("letters", ["ab", "a", "abcdefgh\xfe"])
def test_suffix_order(letters):
    rng = random.Random(1)
    for n in (1, 2, 3, 50, 700):
        text = "".join(rng.choices(letters, k=n)).encode("latin-1")
        assert repeats.suffix_array(np.frombuffer(text, np.uint8), 2000).tolist() == sorted(range(n), key=lambda i: text[i:])


def plain(texts, length):
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = True
        yield bytes(b for b, g in zip(t, gone) if not g), int(gone.sum()), int((np.diff(gone.astype(int)) == -1).sum())


def test_same_as_all_windows(spark, scratch_dir):
    """Invented prose with shared passages around the limit, copies, periodic and long texts."""
    rng = random.Random(5)
    prose = lambda n: "".join(rng.choices(["la", "kö", "mi ", "tu", "re", "so. "], k=n))
    shared = [prose(n) for n in (60, 85, 95, 110, 300)]
    texts = [None, "", "x", "é" * 150, "ab" * 400, "x" * 199, "y" * 200, "z" * 201, prose(200_000)]
    texts += [prose(rng.randrange(0, 300)) + rng.choice(shared)[rng.randrange(0, 30):] + prose(rng.randrange(0, 300)) for _ in range(120)]
    texts += [texts[20], texts[20], texts[8][1000:3000] + texts[21]]
    spark.createDataFrame([(i % 50, t, 7) for i, t in enumerate(texts)], "doc_id bigint, text string, row int").repartition(5).write.parquet(f"{scratch_dir}/d")
    docs = spark.read.parquet(f"{scratch_dir}/d")
    got = sorted((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.without_repeats(docs).collect())
    data = [(t or "").encode() for t in texts]
    want = sorted((i % 50, len(t), gone, spans, kept) for i, (t, (kept, gone, spans)) in enumerate(zip(data, plain(data, 200))))
    assert got == want


def test_same_bytes_on_a_changing_cluster(spark, scratch_dir, changing_cluster):
    rng = random.Random(6)
    prose = lambda n: "".join(rng.choices(["la", "kö", "mi ", "tu", "re", "so. "], k=n))
    shared = prose(150)
    texts = [prose(200 + i % 50) + (shared if i % 3 == 0 else "") for i in range(300)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(9).write.parquet(f"{scratch_dir}/d")
    got = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(spark.read.parquet(f"{scratch_dir}/d")).collect()}
    assert got == {i: kept for i, (kept, _, _) in enumerate(plain([t.encode() for t in texts], 200))}


def test_empty_table(spark, scratch_dir):
    spark.createDataFrame([], "doc_id bigint, text string").write.parquet(f"{scratch_dir}/d")
    assert repeats.without_repeats(spark.read.parquet(f"{scratch_dir}/d")).count() == 0
