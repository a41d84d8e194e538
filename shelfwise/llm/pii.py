"""Personal data in text: patterns with checks, and a character network that adds what they miss.

The network is a bidirectional LSTM over characters with a linear-chain CRF on
top, trained in numpy from labelled spans.  It reads overlapping windows; each
character takes its label from the window in which it lies most central, so the
spans of a text don't depend on where windows begin.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.nn import Adam, Weights, random_weights, sigmoid
from shelfwise.llm.rows import about, per_text

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, end, number of the kind

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Possessive, and begun only at a digit run's start, so that long runs of digits take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

WINDOW = 64
_HIDDEN, _EMBEDDED, _TAGS = 16, 12, 1 + 2 * len(KINDS)  # outside, then begin and inside of each kind
#: Characters: printable ASCII with all letters of a case alike, white space, anything else.
_CODES = np.full(256, 1, np.int64)
_CODES[33:127] = np.arange(2, 96)
_CODES[ord("a"):ord("z") + 1], _CODES[ord("A"):ord("Z") + 1], _CODES[ord("0"):ord("9") + 1] = 96, 97, 98
_CODES[[9, 10, 13, 32]] = 99, 99, 99, 100
_MAY_HOLD = re.compile(r"[0-9@]")


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns whose numbers pass their checks, by start, then kind."""
    if not _MAY_HOLD.search(text):
        return []
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            found.append((start, done, 0))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split(".")):
            found.append((m.start(), m.end(), 1))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), m.end(), 2))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


# The network. Arrays are (time, windows, features).

def _encode(texts: list[str]) -> np.ndarray:
    """(WINDOW, texts) character codes; 0 after a text's end."""
    out = np.zeros((len(texts), WINDOW), np.int64)
    for row, text in zip(out, texts):
        codes = np.frombuffer(text.encode("latin-1", "replace"), np.uint8)
        row[:len(codes)] = _CODES[codes]
    return out.T


def _lstm(x: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, keep: list | None = None) -> np.ndarray:
    h = c = np.zeros((x.shape[1], _HIDDEN), np.float32)
    out = np.empty((*x.shape[:2], _HIDDEN), np.float32)
    given = x @ w + b
    for t in range(len(x)):
        z = given[t] + h @ u
        gates, new = sigmoid(z[:, :3 * _HIDDEN]), np.tanh(z[:, 3 * _HIDDEN:])
        i, f, o = gates[:, :_HIDDEN], gates[:, _HIDDEN:2 * _HIDDEN], gates[:, 2 * _HIDDEN:]
        before, c = (h, c), f * c + i * new
        squashed = np.tanh(c)
        h = o * squashed
        out[t] = h
        if keep is not None:
            keep.append((before, i, f, o, new, squashed))
    return out


def _lstm_back(x: np.ndarray, w: np.ndarray, u: np.ndarray, kept: list, d_out: np.ndarray) -> tuple[np.ndarray, ...]:
    dz_all = np.empty((*x.shape[:2], 4 * _HIDDEN), np.float32)
    du, dh, dc = np.zeros_like(u), 0.0, 0.0
    for t in reversed(range(len(x))):
        (h0, c0), i, f, o, new, squashed = kept[t]
        dh = dh + d_out[t]
        dc = dc + dh * o * (1 - squashed * squashed)
        dz = np.concatenate([dc * new * i * (1 - i), dc * c0 * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new * new)], 1)
        du += h0.T @ dz
        dh, dc = dz @ u.T, dc * f
        dz_all[t] = dz
    return np.einsum("tnx,tnz->xz", x, dz_all), du, dz_all.sum((0, 1)), dz_all @ w.T


def _emissions(weights: Weights, codes: np.ndarray, keep: dict | None = None) -> np.ndarray:
    x = weights["letters"][codes]
    ahead, back = ([], []) if keep is not None else (None, None)
    both = np.concatenate([_lstm(x, weights["wf"], weights["uf"], weights["bf"], ahead),
                           _lstm(x[::-1], weights["wb"], weights["ub"], weights["bb"], back)[::-1]], 2)
    if keep is not None:
        keep.update(x=x, ahead=ahead, back=back, both=both)
    return both @ weights["out"] + weights["bias"]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


def _crf_gradient(scores: np.ndarray, steps: np.ndarray, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the mean negative log-likelihood of ``tags`` for the scores and the transitions."""
    n = scores.shape[1]
    ahead, back = [scores[0]], [np.zeros_like(scores[0])]
    for t in range(1, len(scores)):
        ahead.append(scores[t] + _log_sum(ahead[-1][:, :, None] + steps, 1))
        back.append(_log_sum((back[-1] + scores[-t])[:, None, :] + steps, 2))
    back.reverse()
    total = _log_sum(ahead[-1], 1)[:, None]
    d_scores = np.stack([np.exp(a + b - total) for a, b in zip(ahead, back)])
    d_steps = np.zeros_like(steps)
    for t in range(1, len(scores)):
        d_steps += np.exp(ahead[t - 1][:, :, None] + steps + (scores[t] + back[t])[:, None, :] - total[:, :, None]).sum(0)
    np.subtract.at(d_steps, (tags[:-1], tags[1:]), 1)
    d_scores[np.arange(len(tags))[:, None], np.arange(n), tags] -= 1
    return d_scores / n, d_steps / n


def _decode(scores: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The best tags of each window (Viterbi)."""
    best, came = scores[0], []
    for s in scores[1:]:
        reached = best[:, :, None] + steps
        came.append(reached.argmax(1))
        best = reached.max(1) + s
    tags = [best.argmax(1)]
    for c in reversed(came):
        tags.append(c[np.arange(len(c)), tags[-1]])
    return np.stack(tags[::-1])


def train(examples: Iterable[tuple[str, list[Span]]], epochs: int = 8, batch: int = 64, seed: int = 5) -> Weights:
    """Fit the network to texts with labelled spans; only each text's first window is read."""
    rng = np.random.default_rng(seed)
    examples = list(examples)
    codes = _encode([text[:WINDOW] for text, _ in examples])
    tags = np.zeros_like(codes)
    for n, (_, spans) in enumerate(examples):
        for start, end, kind in spans:
            tags[start:end, n] = 2 + 2 * kind
            tags[start:start + 1, n] = 1 + 2 * kind
    gates = 4 * _HIDDEN
    weights = random_weights(
        rng, letters=(101, _EMBEDDED), wf=(_EMBEDDED, gates), uf=(_HIDDEN, gates), bf=(gates,), wb=(_EMBEDDED, gates),
        ub=(_HIDDEN, gates), bb=(gates,), out=(2 * _HIDDEN, _TAGS), bias=(_TAGS,), steps=(_TAGS, _TAGS))
    weights["letters"] *= 10
    adam = Adam(weights, 0.01)
    for _ in range(epochs if examples else 0):
        order = rng.permutation(len(examples))
        for i in range(0, len(order), batch):
            pick = order[i:i + batch]
            held: dict = {}
            scores = _emissions(weights, codes[:, pick], held)
            d_scores, d_steps = _crf_gradient(scores, weights["steps"], tags[:, pick])
            d_both = d_scores @ weights["out"].T
            wf, uf, bf, dx = _lstm_back(held["x"], weights["wf"], weights["uf"], held["ahead"], d_both[..., :_HIDDEN])
            wb, ub, bb, dx_back = _lstm_back(held["x"][::-1], weights["wb"], weights["ub"], held["back"], d_both[::-1, :, _HIDDEN:])
            letters = np.zeros_like(weights["letters"])
            np.add.at(letters, codes[:, pick], dx + dx_back[::-1])
            adam.step({"letters": letters, "wf": wf, "uf": uf, "bf": bf, "wb": wb, "ub": ub, "bb": bb, "steps": d_steps,
                       "out": np.einsum("tnx,tnz->xz", held["both"], d_scores), "bias": d_scores.sum((0, 1))})
    return weights


def network_spans(weights: Weights, texts: list[str]) -> list[list[Span]]:
    """Spans that the network finds in whole texts.

    Windows overlap by half.  A span of any kind holds a digit or an "@", so
    windows without either are known to be empty and are not read.
    """
    half = WINDOW // 2
    places = [(n, at) for n, text in enumerate(texts) if _MAY_HOLD.search(text)
              for at in range(0, max(1, len(text) - half), half) if _MAY_HOLD.search(text, at, at + WINDOW)]
    tags: dict[int, np.ndarray] = {}
    for i in range(0, len(places), 2048):
        some = places[i:i + 2048]
        found = _decode(_emissions(weights, _encode([texts[n][at:at + WINDOW] for n, at in some])), weights["steps"])
        for (n, at), own in zip(some, found.T):
            text_tags = tags.setdefault(n, np.zeros(len(texts[n]), np.int8))
            # The middle half of each window counts, and the margins at a text's ends.
            low = at and at + half // 2
            high = len(text_tags) if at + WINDOW >= len(text_tags) else at + WINDOW - half // 2
            text_tags[low:high] = own[low - at:high - at]
    out: list[list[Span]] = [[] for _ in texts]
    for n, own in tags.items():
        kinds = (own + 1) // 2
        starts = np.flatnonzero((kinds > 0) & ((np.r_[0, kinds[:-1]] != kinds) | (own % 2 == 1)))
        for start in starts.tolist():
            end = start + 1
            while end < len(own) and own[end] == 2 * kinds[start]:
                end += 1
            out[n].append((start, end, int(kinds[start]) - 1))
    return out


def _plausible(text: str, span: Span) -> bool:
    """What the network adds has to hold an address sign between words, or as many digits as its kind at least."""
    start, end, kind = span
    part = text[start:end]
    return "@" in part[1:-1] if kind == 0 else sum(map(str.isdigit, part)) >= (4, 4, 14, 9)[kind]


def find_spans(weights: Weights | None, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text its pattern spans, and all spans: the network adds those that touch no other."""
    added = network_spans(weights, texts) if weights else [[] for _ in texts]
    out = []
    for text, more in zip(texts, added):
        base = pattern_spans(text)
        taken = np.zeros(len(text) + 1, bool) if more else None
        for start, end, _ in base if more else ():
            taken[start:end] = True
        more = [s for s in more if not taken[s[0]:s[1]].any() and _plausible(text, s)]
        out.append((base, sorted(base + more, key=lambda s: (s[0], s[2]))))
    return out


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = 20_000, windows: int = 3000) -> Weights:
    """Train on spans that the patterns label in about ``rows`` rows of ``docs``, and on variants of them.

    At most ``windows`` windows around digits and "@" reach the driver, chosen
    and ordered by a hash, so that equal rows always give equal weights.  In
    every second phone number the plus sign is left out, which the patterns miss.
    """
    found = F.regexp_extract_all(F.col(text_col), F.lit(r"(?s).{0,24}[0-9@](?:.{0,39})"), F.lit(0))
    some = about(docs, rows, id_col).where(F.col(text_col).rlike("[0-9@]")).select(F.explode(found).alias("part"))
    examples = []
    for n, row in enumerate(some.orderBy(F.xxhash64("part"), "part").limit(windows).collect()):
        text = row["part"]
        spans = pattern_spans(text)
        phone = next((s for s in spans if s[2] == 3), None)
        if phone and n % 2:
            at = phone[0]
            text = text[:at] + text[at + 1:]
            spans = [(s - (s > at), e - (e > at), k) for s, e, k in spans]
        examples.append((text, spans))
    return train(examples)


def personal_data(weights: Weights | None):
    """Column function: struct of ``base`` and ``spans``, arrays of (kind, start, end) in code points, end exclusive.

    Whole texts are read; a null text counts as empty.  ``base`` has the
    spans of the fixed patterns, ``spans`` also those the network adds; both
    are ordered by start, then by kind as in ``KINDS``.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def start():
        def of_batch(texts: pa.Array) -> pa.Array:
            found = find_spans(weights, [t or "" for t in texts.to_pylist()])
            named = ([[{"kind": KINDS[k], "start": s, "end": e} for s, e, k in f[part]] for f in found] for part in (0, 1))
            return pa.StructArray.from_arrays([pa.array(n, span) for n in named], names=["base", "spans"])

        return of_batch

    one = "array<struct<kind: string, start: int, end: int>>"
    return per_text(start, f"base {one}, spans {one}")


def masked(weights: Weights | None):
    """Column function: the text with every span replaced by its kind in angle brackets; null stays null."""
    def start():
        def of_batch(texts: pa.Array) -> pa.Array:
            texts = texts.to_pylist()
            out = []
            for text, (_, spans) in zip(texts, find_spans(weights, [t or "" for t in texts])):
                parts, done = [], 0
                for s, e, kind in spans:
                    if s >= done:
                        parts += [text[done:s], f"<{KINDS[kind]}>"]
                    done = max(done, e)
                out.append("".join([*parts, text[done:]]) if spans else text)
            return pa.array(out, pa.string())

        return of_batch

    return per_text(start, "string")
