"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash

from shelfwise.llm import simhash


def plain_fingerprint(text):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ")
             .replace("\n", " ").replace("\r", " ").replace("\x0b", " ").replace("\x0c", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, distance):
    label = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance and label[i] != label[j]:
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("seed", range(4))
def test_index_links_what_all_pairs_link(seed):
    rng = random.Random(seed)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for base in list(prints)[:5]:
        for _ in range(80):
            prints.add(base ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(1, 7))) & (2**64 - 1))
    values = np.array(sorted(prints, key=lambda v: (v % 3, v)), np.uint64)
    nodes = np.array([int(v) % 3 for v in values])
    a, b = simhash.linked(nodes, values, 3)
    forest = list(range(len(values)))

    def root(x):
        while forest[x] != x:
            x = forest[x]
        return x

    for x, y in zip(a, b):
        forest[max(root(x), root(y))] = min(root(x), root(y))
    for part in range(3):
        rows = [i for i in range(len(values)) if nodes[i] == part]
        want = plain_components([int(values[i]) for i in rows], 3)
        assert [root(i) for i in rows] == [rows[w] for w in want]


def made_up_rows(seed=3):
    """Invented texts: near copies, exact copies, nulls, blanks, odd white space, repeated rows, a long text."""
    rng = random.Random(seed)
    words = [f"w{i}é" for i in range(400)]
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "One"), (5, "one"), (6, "a b"), (7, "A b C\x0bd e"), (None, "one")]
    for k in range(12):
        base = [rng.choice(words) for _ in range(300)]
        for n in range(8):
            changed = list(base)
            for _ in range(rng.randrange(0, 6)):
                changed[rng.randrange(len(base))] = "changed"
            rows.append((100 + 10 * k + n, " ".join(changed)))
    return [*rows, rows[20], (900, " ".join(rng.choice(words) for _ in range(30_000)))]


def test_groups_match_all_pairs(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id bigint, text string, fingerprint string, component_id string")
    got = sorted(((r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(df).collect()), key=str)
    prints = [plain_fingerprint(t) for _, t in rows]
    label = plain_components(prints, 3)
    smallest = {w: min((rows[i][0] for i in range(len(rows)) if label[i] == w and rows[i][0] is not None), default=None) for w in set(label)}
    want = sorted(((rows[i][0], p - 2**64 if p >> 63 else p, smallest[label[i]]) for i, p in enumerate(prints)), key=str)
    assert got == want
    assert len(set(label)) < len(rows)


def test_one_row_of_each_group_stays(spark, scratch_dir):
    rows = made_up_rows()
    spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id bigint, text string, row int").write.parquet(f"{scratch_dir}/d")
    kept = simhash.keep_one_per_group(spark.read.parquet(f"{scratch_dir}/d"))
    assert kept.columns == ["doc_id", "text", "row"]
    label = plain_components([plain_fingerprint(t) for _, t in rows], 3)
    smallest = {w: min((rows[i][0] for i in range(len(rows)) if label[i] == w and rows[i][0] is not None), default=None) for w in set(label)}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(smallest.values())


def test_distinct_rows_stay_on_a_changing_cluster(spark, scratch_dir, changing_cluster):
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(800)]
    spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts[:50])], "doc_id bigint, text string").repartition(11).write.parquet(f"{scratch_dir}/d")
    kept = simhash.keep_one_per_group(spark.read.parquet(f"{scratch_dir}/d"))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(800))


def test_rows_of_no_file(spark):
    df = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (2, "e f g h i")], "doc_id bigint, text string")
    assert sorted(map(tuple, simhash.keep_one_per_group(df).collect())) == [(1, "a b c d"), (2, "e f g h i")]


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicate_groups(df).count() == 0
