"""Toxicity of texts by a bidirectional gated recurrent network with attention pooling.

Each word is read as what its spelling and its characters say: how much more
often the word, and its runs of four bytes, occur in toxic than in clean
labelled texts.  The network, trained in numpy, reads overlapping windows of
words; a text is as toxic as its worst window, so one remark in a long text
counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.nn import Adam, Weights, random_weights, sigmoid
from shelfwise.llm.rows import per_text, slices, words_of

WINDOW, STRIDE = 40, 20
_HIDDEN, _INPUTS, _GRAM = 8, 4, 4
#: Words a task keeps the inputs of.
_KEPT = 150_000


class Inputs(dict):
    """Word -> row of ``table``, filled as words come up. Row 0 stands for no word."""

    def __init__(self, words: dict[bytes, float], grams: dict[bytes, float]) -> None:
        super().__init__()
        self.words, self.grams = words, grams
        self.rows = [(0.0,) * _INPUTS]

    def __missing__(self, word: bytes) -> int:
        held = b"<" + word + b">"
        grams = [self.grams.get(held[i:i + _GRAM], 0.0) for i in range(max(1, len(held) - _GRAM + 1))]
        self.rows.append((self.words.get(word, 0.0), max(grams), sum(grams) / len(grams), 1.0))
        self[word] = found = len(self.rows) - 1
        return found


def _evidence(toxic: list[set], clean: list[set], least: int = 3, prior: float = 2.5) -> dict[bytes, float]:
    """Smoothed log-odds of each thing that ``least`` texts hold."""
    bad, good = (Counter(x for held in texts for x in held) for texts in (toxic, clean))
    share = len(toxic) / max(1, len(clean))
    odds = {x: float(np.log((bad[x] + prior) / (good[x] * share + prior))) for x in bad.keys() | good.keys() if bad[x] + good[x] >= least}
    return {x: v for x, v in odds.items() if abs(v) > 0.3}


def _windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of each window; every text has one at least, and its last window reaches its end."""
    n = 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE))
    owner = np.repeat(np.arange(len(counts)), n)
    starts = np.cumsum(counts) - counts
    return starts[owner] + STRIDE * (np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)), owner


def _gather(words: np.ndarray, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """(WINDOW, windows) rows of the input table; 0 after a text's end."""
    place = firsts + np.arange(WINDOW)[:, None]
    return np.where(place < ends, np.r_[words, 0][np.minimum(place, len(words))], 0)


def _gru(x: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, keep: list | None = None) -> np.ndarray:
    h = np.zeros((x.shape[1], _HIDDEN), np.float32)
    out = np.empty((*x.shape[:2], _HIDDEN), np.float32)
    given = x @ w + b
    for t in range(len(x)):
        gates = sigmoid(given[t, :, :2 * _HIDDEN] + h @ u[:, :2 * _HIDDEN])
        z, r = gates[:, :_HIDDEN], gates[:, _HIDDEN:]
        new = np.tanh(given[t, :, 2 * _HIDDEN:] + (r * h) @ u[:, 2 * _HIDDEN:])
        if keep is not None:
            keep.append((h, z, r, new))
        h = h + z * (new - h)
        out[t] = h
    return out


def _gru_back(x: np.ndarray, u: np.ndarray, kept: list, d_out: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    d_given = np.empty((*x.shape[:2], 3 * _HIDDEN), np.float32)
    du, dh = np.zeros_like(u), 0.0
    for t in reversed(range(len(x))):
        h, z, r, new = kept[t]
        dh = dh + d_out[t]
        d_new = dh * z * (1 - new * new)
        d_rh = d_new @ u[:, 2 * _HIDDEN:].T
        d_gates = np.c_[dh * (new - h) * z * (1 - z), d_rh * h * r * (1 - r)]
        du += np.c_[h.T @ d_gates, (r * h).T @ d_new]
        dh = dh * (1 - z) + d_rh * r + d_gates @ u[:, :2 * _HIDDEN].T
        d_given[t] = np.c_[d_gates, d_new]
    return np.einsum("tnx,tnz->xz", x, d_given), du, d_given.sum((0, 1))


def _logits(weights: Weights, rows: np.ndarray, table: np.ndarray, keep: dict | None = None) -> np.ndarray:
    x = table[rows]
    ahead, back = ([], []) if keep is not None else (None, None)
    both = np.concatenate([_gru(x, weights["wf"], weights["uf"], weights["bf"], ahead),
                           _gru(x[::-1], weights["wb"], weights["ub"], weights["bb"], back)[::-1]], 2)
    call = both @ weights["call"] - 1e9 * ((rows == 0) & (rows != rows[:1]))[..., None]
    share = np.exp(call - call.max(0))
    share /= share.sum(0)
    pooled = (share * both).sum(0)
    if keep is not None:
        keep.update(x=x, ahead=ahead, back=back, both=both, share=share, pooled=pooled)
    return (pooled @ weights["out"] + weights["bias"])[:, 0]


def _step(weights: Weights, adam: Adam, rows: np.ndarray, table: np.ndarray, toxic: np.ndarray) -> None:
    k: dict = {}
    d = ((sigmoid(_logits(weights, rows, table, k)) - toxic) / len(toxic))[:, None].astype(np.float32)
    d_pooled = d @ weights["out"].T
    d_share = (k["both"] * d_pooled).sum(2, keepdims=True)
    d_call = k["share"] * (d_share - (k["share"] * d_share).sum(0))
    d_both = k["share"] * d_pooled + d_call * weights["call"][:, 0]
    wf, uf, bf = _gru_back(k["x"], weights["uf"], k["ahead"], d_both[..., :_HIDDEN])
    wb, ub, bb = _gru_back(k["x"][::-1], weights["ub"], k["back"], d_both[::-1, :, _HIDDEN:])
    adam.step({"wf": wf, "uf": uf, "bf": bf, "wb": wb, "ub": ub, "bb": bb, "out": k["pooled"].T @ d, "bias": d.sum(0),
               "call": np.einsum("tnx,tnz->xz", k["both"], d_call)})


class Model:
    """The trained network and its inputs."""

    def __init__(self, weights: Weights | None, words: dict[bytes, float], grams: dict[bytes, float], blank: float = 0.0) -> None:
        """``blank`` is the score of texts without words."""
        self.weights, self.words, self.grams, self.blank = weights, words, grams, blank

    def scores(self, texts: Iterable[list[bytes]], inputs: Inputs) -> np.ndarray:
        """The worst window's probability for each text; ``blank`` for a text without words."""
        texts = list(texts)
        counts = np.array([len(t) for t in texts])
        if self.weights is None or not counts.any():
            return np.where(counts > 0, 0.0, self.blank)
        words = np.array([i for t in texts for i in map(inputs.__getitem__, t)])
        table = np.array(inputs.rows, np.float32)
        firsts, owner = _windows(counts)
        ends = np.cumsum(counts)[owner]
        logits = np.concatenate([_logits(self.weights, _gather(words, firsts[i:i + 4096], ends[i:i + 4096]), table)
                                 for i in range(0, len(firsts), 4096)])
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(worst, owner, logits)
        return np.where(counts > 0, sigmoid(worst), self.blank)


def train(toxic: list[list[bytes]], clean: list[list[bytes]], rounds: int = 6, batch: int = 128, seed: int = 9) -> Model:
    """Fit to texts (as words) of which only the whole is labelled.

    In every round each text is learnt from its worst window so far: for a
    toxic text the one that most likely is why, for a clean one the one most
    easily mistaken.
    """
    if not toxic or not clean:
        return Model(None, {}, {})
    words = _evidence([set(t) for t in toxic], [set(t) for t in clean])
    def grams(text: list[bytes]) -> set[bytes]:
        return {h[i:i + _GRAM] for w in set(text) for h in (b"<" + w + b">",) for i in range(max(1, len(h) - _GRAM + 1))}
    model = Model(None, words, _evidence([grams(t) for t in toxic], [grams(t) for t in clean]))
    inputs = Inputs(model.words, model.grams)
    texts = [t for t in toxic + clean if t]
    labels = np.r_[np.ones(sum(map(bool, toxic))), np.zeros(sum(map(bool, clean)))]
    rows = np.array([i for t in texts for i in map(inputs.__getitem__, t)])
    table = np.array(inputs.rows, np.float32)
    counts = np.array([len(t) for t in texts])
    firsts, owner = _windows(counts)
    ends = np.cumsum(counts)[owner]
    rng = np.random.default_rng(seed)
    gates = 3 * _HIDDEN
    weights = random_weights(rng, wf=(_INPUTS, gates), uf=(_HIDDEN, gates), bf=(gates,), wb=(_INPUTS, gates), ub=(_HIDDEN, gates),
                             bb=(gates,), call=(2 * _HIDDEN, 1), out=(2 * _HIDDEN, 1), bias=(1,))
    adam = Adam(weights, 0.01)
    judged = np.concatenate([table[_gather(rows, firsts[i:i + 4096], ends[i:i + 4096])][..., :2].sum(2).max(0)
                             for i in range(0, len(firsts), 4096)])
    for _ in range(rounds):
        order = np.lexsort((-judged, owner))
        worst = order[np.r_[True, owner[order][1:] != owner[order][:-1]]]
        for _ in range(2):
            shuffled = rng.permutation(worst)
            for i in range(0, len(shuffled), batch):
                pick = shuffled[i:i + batch]
                _step(weights, adam, _gather(rows, firsts[pick], ends[pick]), table, labels[owner[pick]])
        judged = np.concatenate([_logits(weights, _gather(rows, firsts[i:i + 4096], ends[i:i + 4096]), table)
                                 for i in range(0, len(firsts), 4096)])
    model.weights = weights
    return model


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          texts: int = 2500, max_chars: int = 20_000) -> Model:
    """Train on about ``texts`` toxic and as many clean texts of at most ``max_chars`` characters.

    Labels that are null, or whose id is null or has no document, are left
    out.  Without any toxic or clean text the model gives every text 0.  Texts
    without words score the share of toxic ones among all such labelled texts.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) == 1).alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    draw = F.pmod(F.xxhash64("id", F.lit(13)), F.lit(1 << 30)) / F.lit(1 << 30)
    chosen = known.where(draw < F.when(F.col("toxic"), texts / counts.get(True, 1)).otherwise(texts / counts.get(False, 1)))
    # About twice ``texts`` small rows, whatever the size of the tables.
    rows = docs.where(F.length(text_col) <= max_chars).select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "id").orderBy(F.xxhash64("id", "text")).select("toxic", "text").toLocalIterator()
    found: dict[bool, list[list[bytes]]] = {True: [], False: []}
    for toxic, text in rows:
        found[toxic].append(words_of(text))
    model = train(found[True], found[False])
    blank = docs.where(~F.coalesce(text_col, F.lit("")).rlike(r"[0-9A-Za-z]|[^\x00-\x7F]")).select(F.col(id_col).alias("id")).join(known, "id")
    model.blank = blank.agg(F.avg(F.col("toxic").cast("int"))).first()[0] or 0.0
    return model


def toxicity(model: Model):
    """Column function: the toxicity of a whole text, 0 to 1; null counts as empty."""
    def start():
        inputs = Inputs(model.words, model.grams)

        def of_batch(texts: pa.Array) -> pa.Array:
            nonlocal inputs
            texts = texts.to_pylist()
            found = [np.zeros(0)]
            for a, b in slices([len(t or "") for t in texts], 2_000_000):
                if len(inputs) > _KEPT:
                    inputs = Inputs(model.words, model.grams)
                found.append(model.scores(map(words_of, texts[a:b]), inputs))
            return pa.array(np.concatenate(found), pa.float64())

        return of_batch

    return per_text(start, "double")
