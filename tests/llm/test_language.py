"""Language identification: accuracy on unseen made-up text, and odd rows."""

import random

import pytest

from shelfwise.llm import language

SOUNDS = {"aa": ["ba", "lo", "ki", "mu"], "bb": ["sch", "ung", "er", "ei"], "cc": ["ció", "ñe", "los", "da"]}


def made_up(lang, rng, words=40):
    """Invented prose from a language's own syllables."""
    return " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randint(1, 3))) for _ in range(words))


@pytest.fixture(scope="module")
def dictionaries(spark):
    rng = random.Random(1)
    rows = [(i, made_up(lang, rng), lang) for i, lang in enumerate(list(SOUNDS) * 60)]
    rows += [(900, None, "aa"), (901, "x", None), (None, "", "bb")]
    return language.learn_dictionaries(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))


def test_unseen_texts(spark, dictionaries):
    assert set(dictionaries) == set(SOUNDS)
    rng = random.Random(2)
    rows = [(i, made_up(lang, rng, words), lang, "s") for i, (lang, words) in
            enumerate((lang, words) for lang in SOUNDS for words in [6, 30, 300, 20_000] * 5)]
    df = spark.createDataFrame([(i, t.upper() if i % 2 else t, lang, s) for i, t, lang, s in rows],
                               "doc_id bigint, text string, lang string, score string")
    got = {r.doc_id: r for r in language.identify_languages(df, dictionaries).collect()}
    assert all(got[i].lang == lang and got[i].accepted and 0 < got[i].score <= 1 for i, _, lang, _ in rows)


def test_texts_in_an_unlearnt_language_are_rejected(spark, dictionaries):
    """Invented words of a language without a dictionary, which shares a sound with each learnt one."""
    rng = random.Random(3)
    sounds = ["wy", "szcz", "ow", "prz", "nie", "ja", "zd", "rok", "tu", "gę", "er", "ba", "da"]
    rows = [(i, " ".join("".join(rng.choices(sounds, k=rng.randint(1, 3))) for _ in range(n))) for i, n in enumerate([12, 40, 200] * 20)]
    got = language.identify_languages(spark.createDataFrame(rows, "doc_id bigint, text string"), dictionaries).collect()
    assert sum(r.accepted for r in got) <= len(rows) // 10


def test_odd_rows(spark, dictionaries):
    rows = [(1, None), (2, ""), (3, " 12 -- \n"), (4, "…€"), (None, "bablo"), (5, "é"), (5, "é")]
    got = language.identify_languages(spark.createDataFrame(rows, "doc_id bigint, text string"), dictionaries)
    by_id = sorted(got.collect(), key=lambda r: (r.doc_id or 0, r.lang))
    assert [r.lang == "und" for r in by_id] == [False, True, True, True, True, False, False]
    assert not any(r.accepted for r in by_id if r.lang == "und")


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert language.learn_dictionaries(df) == {}
    one = spark.createDataFrame([(1, "abc")], "doc_id bigint, text string")
    assert [tuple(r) for r in language.identify_languages(one, {}).collect()] == [(1, "und", 0.0, False)]
