"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Inputs are windows of character codes (0 pads the end), outputs one tag per
character.  Windows are handled many at a time, so each step over the
characters is one matrix product for all of them.
"""

from __future__ import annotations

import numpy as np

CODES = 98


def char_codes(text: str) -> np.ndarray:
    """Codes of characters: printable ASCII each its own, other control characters 96, all others 97."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    return np.where(points < 32, 96, np.where(points < 127, points - 31, 97)).astype("u1")


def new_model(tags: int, hidden: int = 16, seed: int = 5) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.15).astype("f4")
    return {"in_f": draw(CODES, 4 * hidden), "in_b": draw(CODES, 4 * hidden), "rec_f": draw(hidden, 4 * hidden),
            "rec_b": draw(hidden, 4 * hidden), "out": draw(2 * hidden, tags), "bias": np.zeros(tags, "f4"),
            "move": np.zeros((tags, tags), "f4")}


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(codes: np.ndarray, table: np.ndarray, rec: np.ndarray, keep: bool):
    """States of one direction, (steps, windows, hidden); with ``keep`` also what the backward pass needs."""
    steps, n, h = codes.shape[1], codes.shape[0], rec.shape[0]
    state, cell, states, cache = np.zeros((n, h), "f4"), np.zeros((n, h), "f4"), np.empty((steps, n, h), "f4"), []
    for t in range(steps):
        z = table[codes[:, t]] + state @ rec
        gates, new = _sigmoid(z[:, :3 * h]), np.tanh(z[:, 3 * h:])
        before, cell = cell, gates[:, h:2 * h] * cell + gates[:, :h] * new
        squashed = np.tanh(cell)
        if keep:
            cache.append((gates, new, before, squashed, state))
        state = gates[:, 2 * h:] * squashed
        states[t] = state
    return states, cache


def _lstm_back(codes, grads, cache, rec):
    """Gradients of the input table and the recurrent matrix."""
    n, h = grads.shape[1], rec.shape[0]
    d_gates, d_rec = np.empty((len(cache), n, 4 * h), grads.dtype), np.zeros_like(rec)
    d_state, d_cell = np.zeros((n, h), "f4"), np.zeros((n, h), "f4")
    for t in range(len(cache) - 1, -1, -1):
        gates, new, before, squashed, state = cache[t]
        i, f, o = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:]
        d = grads[t] + d_state
        d_cell = d_cell + d * o * (1 - squashed ** 2)
        dz = np.concatenate([d_cell * new * i * (1 - i), d_cell * before * f * (1 - f), d * squashed * o * (1 - o),
                             d_cell * i * (1 - new ** 2)], axis=1)
        d_gates[t] = dz
        d_rec += state.T @ dz
        d_state, d_cell = dz @ rec.T, d_cell * f
    which = (codes.T.reshape(-1, 1) == np.arange(CODES)).astype(grads.dtype)
    return which.T @ d_gates.reshape(-1, 4 * h), d_rec


def _emissions(model, codes, keep=False):
    back = codes[:, ::-1]
    f, cf = _lstm(codes, model["in_f"], model["rec_f"], keep)
    b, cb = _lstm(back, model["in_b"], model["rec_b"], keep)
    both = np.concatenate([f, b[::-1]], axis=2)
    return both @ model["out"] + model["bias"], both, cf, cb


def gradients(model: dict[str, np.ndarray], codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean negative log likelihood per window of the tag sequences, and its gradients."""
    emit, both, cf, cb = _emissions(model, codes, keep=True)
    steps, n, k = emit.shape
    move, rows = model["move"], np.arange(n)
    # Forward and backward sums, scaled at each step to stay within range.
    top = emit.max(axis=2, keepdims=True)
    weight, ways = np.exp(emit - top), np.exp(move)
    alpha, beta, scale = np.empty_like(emit), np.ones_like(emit), np.empty((steps, n, 1), emit.dtype)
    for t in range(steps):
        alpha[t] = weight[t] if t == 0 else (alpha[t - 1] @ ways) * weight[t]
        scale[t] = alpha[t].sum(axis=1, keepdims=True)
        alpha[t] /= scale[t]
    for t in range(steps - 2, -1, -1):
        beta[t] = (weight[t + 1] * beta[t + 1] / scale[t + 1]) @ ways.T
    total = np.log(scale).sum() + top.sum()
    d_emit = alpha * beta
    d_move = ways * (alpha[:-1].reshape(-1, k).T @ (weight[1:] * beta[1:] / scale[1:]).reshape(-1, k))
    order = tags.T
    np.subtract.at(d_move, (order[:-1], order[1:]), 1)
    gold = emit[np.arange(steps)[:, None], rows, order].sum() + move[order[:-1], order[1:]].sum()
    d_emit[np.arange(steps)[:, None], rows, order] -= 1
    d_both = d_emit @ model["out"].T
    h = model["rec_f"].shape[0]
    in_f, rec_f = _lstm_back(codes, d_both[:, :, :h], cf, model["rec_f"])
    in_b, rec_b = _lstm_back(codes[:, ::-1], d_both[::-1, :, h:], cb, model["rec_b"])
    grads = {"in_f": in_f, "in_b": in_b, "rec_f": rec_f, "rec_b": rec_b, "move": d_move, "bias": d_emit.sum(axis=(0, 1)),
             "out": both.reshape(-1, 2 * h).T @ d_emit.reshape(-1, k)}
    return float(total - gold) / n, {name: g / n for name, g in grads.items()}


def train(codes: np.ndarray, tags: np.ndarray, n_tags: int, steps: int = 240, batch: int = 32, rate: float = 0.02,
          seed: int = 5) -> dict[str, np.ndarray]:
    """Fit a model to labelled windows with Adam."""
    model, rng = new_model(n_tags, seed=seed), np.random.default_rng(seed)
    first = {k: np.zeros_like(v) for k, v in model.items()}
    second = {k: np.zeros_like(v) for k, v in model.items()}
    for step in range(1, steps + 1 if len(codes) else 1):
        chosen = rng.integers(0, len(codes), batch)
        _, grads = gradients(model, codes[chosen], tags[chosen])
        for k, g in grads.items():
            g = np.clip(g, -5, 5)
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            move = first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)
            model[k] = (model[k] - rate * (1 - step / (steps + 1)) * move).astype("f4")
    return model


def decode(model: dict[str, np.ndarray], codes: np.ndarray, at_once: int = 1024) -> np.ndarray:
    """The likeliest tag sequence of every window."""
    out = np.empty(codes.shape, "u1")
    for start in range(0, len(codes), at_once):
        emit = _emissions(model, codes[start:start + at_once])[0]
        emit = np.ascontiguousarray(emit.transpose(0, 2, 1))  # windows last: long rows are fast
        best, came = emit[0], []
        for t in range(1, len(emit)):
            top, source = best[0] + model["move"][0][:, None], np.zeros(emit[t].shape, "u1")
            for k in range(1, len(best)):
                way = best[k] + model["move"][k][:, None]
                source[way > top] = k
                top = np.maximum(top, way)
            came.append(source)
            best = emit[t] + top
        tag = best.argmax(axis=0)
        rows = np.arange(len(tag))
        out[start:start + at_once, -1] = tag
        for t in range(len(emit) - 2, -1, -1):
            tag = came[t][tag, rows]
            out[start:start + at_once, t] = tag
    return out
