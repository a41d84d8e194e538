"""Personal data: fixed patterns against plain regular expressions, and what the network learns. All data are made up."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import pii

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits))) % 10 == 0
            if [True, kind == 1 and all(int(p) <= 255 for p in m[0].split(".")), 14 <= len(digits) <= 19 and luhn, 10 <= len(digits) <= 15][kind]:
                out.append((m.start(), m.end(), kind))
    return sorted(out, key=lambda s: (s[0], s[2]))


@settings(max_examples=1500, deadline=None)
@given(st.one_of(st.text("a0.@-+ é", max_size=40), st.text("0123456789.+-() ", max_size=60)))
def test_patterns(text):
    assert pii.pattern_spans(text) == plain_spans(text)


def test_patterns_on_known_numbers():
    text = "x a.b@c.de, +1 (555) 010-0199, 4111 1111 1111 1111, 10.0.0.255 1.2.3.999 0004.0.0.1"
    assert [s[2] for s in pii.pattern_spans(text)] == [0, 3, 2, 1, 1] and pii.pattern_spans(text) == plain_spans(text)


def made_up(rng, plus=True):
    """An invented sentence that may hold an invented phone number or address."""
    words = lambda: " ".join("".join(rng.choices("abcdefghinorst", k=rng.randrange(2, 8))) for _ in range(rng.randrange(1, 4)))
    number = ("+" if plus else "") + f"{rng.randrange(1, 9)} ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    return f"{words()} {rng.choice([number, f'{words()[:5].strip()}@mail.example.org'] if plus else [number])} {words()}", number


@pytest.fixture(scope="module")
def weights(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng)[0] if i % 4 else f"only {i} words here") for i in range(900)] + [(None, None)]
    return pii.learn(spark.createDataFrame(rows, "doc_id bigint, text string"))


def test_training_does_not_depend_on_the_order_of_rows(spark):
    rng = random.Random(5)
    df = spark.createDataFrame([(i, made_up(rng)[0]) for i in range(400)], "doc_id bigint, text string")
    one, other = (pii.learn(d, windows=150) for d in (df.repartition(2), df.orderBy("text")))
    assert one.keys() == other.keys() and all((one[k] == other[k]).all() for k in one)


def test_network_leaves_other_numbers_alone(weights):
    texts = [f"in {n} they sold {7 * n} lamps for {n}.50 each" for n in range(1000, 1200)]
    assert sum(bool(spans) for _, spans in pii.find_spans(weights, texts)) <= 4


def test_network_finds_numbers_without_plus(weights):
    rng = random.Random(4)
    texts = [made_up(rng, plus=False) for _ in range(200)]
    found = pii.find_spans(weights, [t for t, _ in texts])
    hits = sum((t.index(n), t.index(n) + len(n), 3) in spans for (t, n), (_, spans) in zip(texts, found))
    assert hits >= 160


def test_columns(spark, weights):
    long = "word " * 30_000 + "me@home.example " + "word " * 10
    rows = [(1, None), (2, ""), (3, "no data"), (4, "a@b.co a@b.co"), (5, long), (5, long)]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id bigint, text string, spans int")
    got = df.select("doc_id", pii.personal_data(weights)("text").alias("f"), pii.masked(weights)("text").alias("m")).orderBy("doc_id").collect()
    assert [len(r.f.base) for r in got] == [0, 0, 0, 2, 1, 1]
    assert all(set(r.f.base) <= set(r.f.spans) for r in got)
    assert [r.m for r in got][:4] == [None, "", "no data", "<email> <email>"] and "home" not in got[4].m
    assert df.limit(0).select(pii.masked(None)("text")).count() == 0
