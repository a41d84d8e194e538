"""Conversations formatted as training windows, with DataFrame functions only.

A window holds new turns of one conversation within a token budget.  Which
turns go together follows from prefix sums of their tokens, so turns are never
cut.  Each later window begins with the conversation's system turn and a few
turns of history; these are repeated and carry no loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A turn is TURN role SAYS text END.  Texts never hold "<" followed by "|", see ``escape``.
TURN, SAYS, END = "<|turn>", "<|says>", "<|end>"
_SYSTEM, _HISTORY, _NEW = 0, 1, 2


def escape(text: Column) -> Column:
    """Text in which no control string can occur: every "<" is followed by a dot."""
    return F.replace(text, F.lit("<"), F.lit("<."))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<."), F.lit("<"))


def token_count(text: Column) -> Column:
    """Tokens by a simple rule: each run of letters and digits, and each other visible character."""
    return F.regexp_count(text, F.lit(r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]")).cast("bigint")


def chat_windows(turns: DataFrame, budget: int = 2048, history_turns: int = 2, history_tokens: int = 512) -> DataFrame:
    """One row per window: conv_id, window (ascending), repeated, segments.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``segments`` is an array of (text, loss) whose texts joined are the
    formatted window; loss is true for the texts of new assistant turns, so
    over all windows each bears loss once.  The first ``repeated`` turns of a
    window were new in an earlier one.  A window stays within ``budget``
    tokens unless its system turn or its only new turn is longer.  Null roles
    and texts count as empty; turns of equal number are ordered by role and
    text; repeated rows are repeated turns; a null conv_id is a conversation
    of its own.
    """
    w = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("pos", F.row_number().over(w)).withColumn("tokens", token_count(F.col("text")))
    rows = rows.withColumn("led", (F.col("pos") == 1) & (F.col("role") == "system"))
    first = {name: F.first(name).over(w) for name in ("led", "text", "tokens")}
    rows = rows.withColumns({
        "system": F.when(first["led"], first["text"]),
        "room": F.greatest(F.lit(1), F.lit(budget - history_tokens) - F.when(first["led"], first["tokens"]).otherwise(0)),
        # Equal turns count one by one.
        "end": F.sum(F.when(F.col("led"), 0).otherwise(F.col("tokens"))).over(w.rowsBetween(Window.unboundedPreceding, 0))})
    rows = rows.withColumn("begin", F.col("end") - F.when(F.col("led"), 0).otherwise(F.col("tokens")))
    # A turn that crosses a multiple of the room gets a window of its own; those between two multiples share one.
    part = F.floor(F.col("begin") / F.col("room"))
    rows = rows.withColumn("window", 2 * part + (F.col("end") > (part + 1) * F.col("room")).cast("bigint"))
    rows = rows.withColumn("opens", F.col("window") != F.lag("window").over(w))
    places = [_place(F.lit(True), F.col("window"), _NEW, F.col("pos"), F.col("role"), F.col("text")),
              _place(F.col("opens") & F.col("system").isNotNull(), F.col("window"), _SYSTEM, F.lit(0), F.lit("system"), F.col("system"))]
    for ahead in range(1, history_turns + 1):
        near = F.lead("begin", ahead).over(w) - F.col("begin") <= history_tokens
        places.append(_place(~F.col("led") & near & F.lead("opens", ahead).over(w), F.lead("window", ahead).over(w),
                             _HISTORY, F.col("pos"), F.col("role"), F.col("text")))
    placed = rows.select("conv_id", F.array(*places).alias("places")).select(
        "conv_id", F.explode(F.filter("places", lambda p: p.isNotNull())).alias("p"))
    windows = placed.groupBy("conv_id", F.col("p.window").alias("window")).agg(
        F.array_sort(F.collect_list(F.struct("p.kind", "p.pos", "p.role", "p.text"))).alias("turns"))
    return windows.select(
        "conv_id", "window", F.size(F.filter("turns", lambda t: t.kind != _NEW)).alias("repeated"),
        F.flatten(F.transform("turns", lambda t: F.array(
            _segment(F.concat(F.lit(TURN), escape(t.role), F.lit(SAYS)), F.lit(False)),
            _segment(escape(t.text), (t.kind == _NEW) & (t.role == "assistant")),
            _segment(F.lit(END), F.lit(False))))).alias("segments"))


def _place(when: Column, window: Column, kind: int, pos: Column, role: Column, text: Column) -> Column:
    return F.when(when, F.struct(window.alias("window"), F.lit(kind).alias("kind"), pos.alias("pos"),
                                 role.alias("role"), text.alias("text")))


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """``windows`` with new columns read back from the formatted text.

    ``formatted`` is the joined text, ``new_turns`` an array of (role, text)
    without the repeated turns, ``learnt`` all text under the loss mask.
    """
    formatted = F.array_join("segments.text", "")
    return windows.withColumn("formatted", formatted).withColumn(
        "new_turns", F.transform(
            F.expr("slice(split(formatted, '<[|]end>'), repeated + 1, greatest(size(split(formatted, '<[|]end>')) - 1 - repeated, 0))"),
            lambda t: F.struct(
                unescape(F.substring_index(F.substring(t, len(TURN) + 1, 2**31 - 1), SAYS, 1)).alias("role"),
                unescape(F.substring_index(t, SAYS, -1)).alias("text")))).withColumn(
        "learnt", F.array_join(F.transform(F.filter("segments", lambda s: s.loss), lambda s: unescape(s.text)), ""))


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, from the formatted windows: turns, loss text and formatted length, with checksums."""
    read = read_turns(windows).select(
        "conv_id", "window", F.size("new_turns").alias("n"), F.length("formatted").alias("chars"), "learnt",
        F.array_join(F.transform("new_turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "").alias("said"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
        F.array_sort(F.collect_list(F.struct("window", "said", "learnt"))).alias("all"))
    said, learnt = F.array_join("all.said", ""), F.array_join("all.learnt", "")
    return whole.select("conv_id", "n_turns", F.sha2(said, 256).alias("turns_sha256"),
                        F.length(learnt).cast("bigint").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
                        "formatted_chars")
