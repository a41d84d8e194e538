"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

import pytest

from shelfwise.llm.spelling import near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(counts, dominance=2):
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: next((v for v in near[w][:1] if counts[v] >= dominance * counts[w]), None) for w in counts}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts)


@pytest.mark.parametrize("most", [2, 7, 20_000])
def test_all_pairs(spark, most):
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(400)} | {"a" * n for n in range(1, 30)}
    df = spark.createDataFrame([(w, n) for n, w in enumerate(sorted(words))], "word string, n bigint")
    got = {r.word: r.n_near for r in near_words(df, most).collect()}
    want = {w: sum(one_edit(w, v) for v in words) for w in words}
    assert got == {w: n for w, n in want.items() if n}


def test_forms_and_roots(spark):
    rng = random.Random(8)
    said = [w for n, w in enumerate(["silver", "silvers", "silber", "sliver", "gölden", "golden", "golde", "oldest", "coldest", "boldest", "coldes"])
            for _ in range(3 * 2 ** (n % 5))] * 2
    rng.shuffle(said)
    # Made-up texts: runs are parted by anything but Latin letters, and only A-Z is lower-cased.
    texts = [" ".join(said[:100]), "-".join(w.upper() if w.isascii() else w for w in said[100:]), None, "", "1 2 \n", "ГОРОД" * 3, "GÖLDEN GÖLDEN GÖLDEN"]
    df = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, word int, n string")
    counts = Counter(said) + Counter({"gÖlden": 3})
    got = sorted(map(tuple, spelling_variants(df).collect()))
    assert got == variants({w: n for w, n in counts.items() if n >= 3 and len(w) >= 5})
    assert spelling_variants(df.limit(0)).collect() == []
