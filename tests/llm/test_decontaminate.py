"""Containment search against a comparison of every text with every item."""

import random

from shelfwise.llm import decontaminate as d


def shingles(text, n=5):
    words = "".join(c if c.isalnum() else " " for c in (text or "").lower()).split()
    n = min(n, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def test_same_as_all_pairs(spark):
    """Invented items, whole, shortened, changed and scattered in longer invented documents."""
    rng = random.Random(8)
    vocabulary = [f"wort{i}ä" for i in range(900)]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(prose(rng.randrange(5, 70)))) for i in range(60)] + [(70, "two Words"), (71, ""), (72, None), (None, " ".join(prose(9))), (73, "solo")]
    items.append(items[0])
    docs = [(1, None), (2, ""), (3, "Two, words!"), (None, items[5][1].upper()), (4, "x solo y"), (4, "x solo y")]
    for i in range(250):
        words = items[i % 60][1].split()
        if i % 3 == 1:
            words[rng.randrange(len(words))] = "changed"
        if i % 3 == 2:
            words = words[:rng.randrange(len(words) // 2, len(words) + 1)]
        docs.append((10 + i, " ".join(prose(rng.randrange(0, 400)) + words + prose(rng.randrange(0, 400)))))
    docs.append((999, " ".join(prose(60_000) + items[7][1].split())))
    got = d.contaminated(spark.createDataFrame([(*r, 0) for r in docs], "doc_id bigint, text string, found int"),
                         spark.createDataFrame(items, "item_id bigint, text string"), block_items=25).collect()
    want = []
    for doc_id, text in docs:
        own = {n: shingles(text, n) for n in (1, 2, 5)}
        for item_id, item in dict.fromkeys(items):
            s = shingles(item)
            if s and (share := len(s & own[len(next(iter(s)))]) / len(s)) >= 0.8:
                want.append((doc_id, item_id, round(share, 9)))
    assert len(want) > 100
    assert sorted(((r.doc_id, r.item_id, round(r.containment, 9)) for r in got), key=str) == sorted(want, key=str)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id bigint, text string")
    assert d.contaminated(docs, none).count() == 0
    assert d.contaminated(docs.limit(0), spark.createDataFrame([(1, "a b c d e")], "item_id bigint, text string")).count() == 0
