"""Formatted chat windows against a plain reading of the turns."""

import hashlib
import random

from shelfwise.llm import chat

SCHEMA = "conv_id bigint, turn bigint, role string, text string, window string"


def made_up():
    """Invented turns with control strings, nulls, blanks, long texts, repeated rows and ties."""
    rng = random.Random(6)
    rows = [(1, 0, "system", "be <|end> brief"), (1, 1, "user", None), (1, 2, "assistant", ""), (2, 0, "system", "only this"),
            (3, 0, None, "<.<|turn>x<|says>"), (3, 0, None, "<.<|turn>x<|says>"), (3, None, "assistant", "a\\b$1"), (None, 0, "assistant", "né 😀"),
            (4, 0, "user", "w " * 5000), (4, 1, "assistant", "<" * 50)]
    for conv in (5, 6, 7):
        rows += [(conv, 0, "system", "stay kind")] if conv > 5 else []
        rows += [(conv, n, ["user", "assistant"][n % 2], "word, " * rng.randrange(0, 60)) for n in range(1, 90)]
    return [(*r, "x") for r in rows]


def test_windows_read_back(spark):
    rows = made_up()
    windows = chat.chat_windows(spark.createDataFrame(rows, SCHEMA), budget=200, history_turns=2, history_tokens=60).cache()
    got = {r.conv_id: r for r in chat.conversation_digests(windows).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in {r[0] for r in rows}:
        turns = sorted(((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv))
        loss = "".join(t for _, _, role, t in turns if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{role}\n{t}\n" for _, _, role, t in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))
    for w in chat.read_turns(windows.withColumn("tokens", chat.token_count(chat.F.array_join(
            chat.F.transform("segments", lambda s: chat.F.when(~s.text.startswith("<|"), s.text).otherwise("")), " ")))).collect():
        assert w.tokens <= 200 or len(w.new_turns) == 1
        if w.conv_id in (6, 7):
            assert w.formatted.startswith("<|turn>system<|says>stay kind<|end>")
        assert w.formatted.count("<|end>") == w.repeated + len(w.new_turns)
    later = [w for w in windows.collect() if w.conv_id == 5 and w.window]
    assert later and max(w.repeated for w in later) == 2


def test_equal_turns_keep_to_the_budget(spark):
    rows = [(1, 3, "user", "word " * 100, "x")] * 60
    windows = chat.read_turns(chat.chat_windows(spark.createDataFrame(rows, SCHEMA), budget=2048)).collect()
    assert sum(len(w.new_turns) for w in windows) == 60
    assert max(len(w.new_turns) + w.repeated for w in windows) <= 20


def test_empty_table(spark):
    assert chat.conversation_digests(chat.chat_windows(spark.createDataFrame([], SCHEMA))).count() == 0
