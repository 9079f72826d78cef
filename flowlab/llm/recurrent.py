"""A small gated recurrent language model in NumPy: class-factored softmax, truncated backpropagation.

Documents lie end to end in parallel lanes; a lane's state starts at zero with
every document and is carried from one window of steps to the next, so a text
of any length is read whole.
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 16
CLASS_WORDS = 64
# Steps that gradients flow back through, and lanes trained or scored side by side.
WINDOW, TRAIN_LANES, SCORE_LANES = 32, 128, 256
BLOCK = 512


def new_weights(counts: np.ndarray, words: int, seed: int = 0) -> dict[str, np.ndarray]:
    """Weights that predict by frequency alone until trained.

    ``counts`` has how often each output is seen: the first ``words`` outputs
    are words, in classes of ``CLASS_WORDS``; every other output is a class of its own.
    """
    rng, h = np.random.default_rng(seed), HIDDEN
    share = counts + 0.5
    classes = np.concatenate([np.add.reduceat(share[:words], np.arange(0, words, CLASS_WORDS)), share[words:]])
    inside = share[:words] / np.repeat(classes, CLASS_WORDS)[:words]
    weights = {"input": rng.normal(0, 0.3, (len(counts), 3 * h)), "state": rng.normal(0, h ** -0.5, (h, 3 * h)),
               "class": np.zeros((h, len(classes))), "class_bias": np.log(classes / classes.sum()),
               "word": np.zeros((words, h)), "word_bias": np.log(inside)}
    return {k: v.astype(np.float32) for k, v in weights.items()}


def lay_out(lengths: np.ndarray, lanes: int) -> list[list[int]]:
    """Share sequences out among lanes, the longest first and each to the emptiest lane."""
    filled, out = [(0, i) for i in range(lanes)], [[] for _ in range(lanes)]
    for i in np.argsort(-lengths, kind="stable"):
        total, lane = heapq.heappop(filled)
        out[lane].append(int(i))
        heapq.heappush(filled, (total + int(lengths[i]), lane))
    return out


def _lanes(texts: list[np.ndarray], lanes: int, start: int):
    """Steps by lanes: inputs, targets, the text each step belongs to (-1: none) and where texts begin."""
    order = lay_out(np.array([len(x) for x in texts], np.int64), max(1, min(lanes, len(texts))))
    steps = max(sum(len(texts[i]) for i in lane) for lane in order)
    target = np.zeros((steps, len(order)), np.int32)
    owner = np.full((steps, len(order)), -1, np.int32)
    first = np.zeros((steps, len(order)), bool)
    for b, lane in enumerate(order):
        if lane:
            row = np.concatenate([texts[i] for i in lane])
            target[:len(row), b] = row
            owner[:len(row), b] = np.repeat(lane, [len(texts[i]) for i in lane])
            first[np.cumsum([0, *(len(texts[i]) for i in lane[:-1])]), b] = True
    given = np.concatenate([np.full((1, len(order)), start, np.int32), target[:-1]])
    given[first] = start
    return given, target, owner, ~first


def _states(w, given, carry, state, keep=None):
    """Hidden states of a window; ``keep`` collects what the way back needs.

    Units come before lanes in every step, so that each gate is one piece of memory.
    """
    h, out = HIDDEN, np.empty((len(given), HIDDEN, given.shape[1]), w["input"].dtype)
    inputs = np.ascontiguousarray(w["input"][given].transpose(0, 2, 1))
    # The logistic function is a hyperbolic tangent of half the value.
    inputs[:, :2 * h] *= 0.5
    weights = w["state"].T.copy()
    weights[:2 * h] *= 0.5
    state = np.ascontiguousarray(state.T)
    for t in range(len(given)):
        if not carry[t].all():
            state = state * carry[t]
        both = weights @ state
        gates, candidate = both[:2 * h], both[2 * h:]
        gates += inputs[t, :2 * h]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        update, reset = gates[:h], gates[h:]
        fresh = reset * candidate
        fresh += inputs[t, 2 * h:]
        np.tanh(fresh, out=fresh)
        if keep is not None:
            keep.append((state, candidate, update, reset, fresh))
        state = np.subtract(state, fresh, out=out[t])
        state *= update
        state += fresh
    return out.transpose(0, 2, 1), state.T


def _softmax(x):
    # Only values that could leave the range of the exponential are moved first.
    if x.size and max(x.max(), -x.min()) > 80:
        x -= x.max(1, keepdims=True)
    np.exp(x, out=x)
    x *= (1 / (x @ np.ones(x.shape[1], np.float32)))[:, None]
    return x


def _chosen(hidden, weights, bias, at):
    """Log probabilities of one output per row, block by block so that the work stays in the cache."""
    found = np.empty(len(hidden), np.float32)
    for a in range(0, len(hidden), BLOCK):
        x = hidden[a:a + BLOCK] @ weights
        x += bias
        found[a:a + BLOCK] = x[np.arange(len(x)), at[a:a + BLOCK]]
        np.exp(x, out=x)
        found[a:a + BLOCK] -= np.log(x @ np.ones(x.shape[1], np.float32))
    return found


def _by_class(target: np.ndarray, words: int):
    """Rows whose target is a word, class after class: (class, rows)."""
    at = np.flatnonzero(target < words)
    own = (target[at] // CLASS_WORDS).astype(np.uint16)
    order = np.argsort(own, kind="stable")
    at, own = at[order], own[order]
    cuts = np.flatnonzero(np.diff(own)) + 1
    return [(int(own[a]), at[a:b]) for a, b in zip([0, *cuts], [*cuts, len(at)]) if b > a]


def _classes(target, words):
    return np.where(target < words, target // CLASS_WORDS, target - words + -(-words // CLASS_WORDS))


def score(w: dict[str, np.ndarray], texts: list[np.ndarray], start: int) -> np.ndarray:
    """Log probability (natural) of each sequence of outputs, from its first to its last."""
    total, words = np.zeros(len(texts)), len(w["word"])
    if not texts:
        return total
    given, target, owner, carry = _lanes(texts, SCORE_LANES, start)
    state = np.zeros((given.shape[1], HIDDEN), np.float32)
    for at in range(0, len(given), WINDOW):
        cut = slice(at, at + WINDOW)
        hidden, state = _states(w, given[cut], carry[cut], state)
        live = owner[cut].ravel() >= 0
        hidden, y, own = hidden.reshape(-1, HIDDEN)[live], target[cut].ravel()[live], owner[cut].ravel()[live]
        found = _chosen(hidden, w["class"], w["class_bias"], _classes(y, words))
        for c, rows in _by_class(y, words):
            span = slice(c * CLASS_WORDS, (c + 1) * CLASS_WORDS)
            found[rows] += _chosen(hidden[rows], w["word"][span].T, w["word_bias"][span], y[rows] - span.start)
        total += np.bincount(own, found, len(texts))
    return total


def gradients(w, given, target, live, carry, state):
    """Gradients of the mean loss over a window, the state after it and the loss."""
    h, words, keep = HIDDEN, len(w["word"]), []
    out, after = _states(w, given, carry, state, keep)
    hidden, y, n = out.reshape(-1, h)[live.ravel()], target[live], max(1, int(live.sum()))
    grads = {k: np.zeros_like(v) for k, v in w.items()}
    p = _softmax(hidden @ w["class"] + w["class_bias"])
    own = (np.arange(len(y)), _classes(y, words))
    loss = -np.log(p[own] + 1e-30).sum()
    p[own] -= 1
    grads["class"], grads["class_bias"], back = hidden.T @ p, p.sum(0), p @ w["class"].T
    for c, rows in _by_class(y, words):
        span = slice(c * CLASS_WORDS, (c + 1) * CLASS_WORDS)
        p = _softmax(hidden[rows] @ w["word"][span].T + w["word_bias"][span])
        own = (np.arange(len(rows)), y[rows] - span.start)
        loss -= np.log(p[own] + 1e-30).sum()
        p[own] -= 1
        grads["word"][span], grads["word_bias"][span] = p.T @ hidden[rows], p.sum(0)
        back[rows] += p @ w["word"][span]
    into = np.zeros((live.size, h), np.float32)
    into[live.ravel()] = back
    into = np.ascontiguousarray(into.reshape(*live.shape, h).transpose(0, 2, 1))
    # What a state's gradient is multiplied by for each gate is known before the way back.
    before, candidate, update, reset, fresh = map(np.stack, zip(*keep))
    to_fresh = (1 - update) * (1 - fresh * fresh)
    slopes = np.stack([(before - fresh) * update * (1 - update), to_fresh * candidate * reset * (1 - reset), to_fresh * reset], 1)
    both, later = np.empty_like(slopes), np.zeros_like(into[0])
    for t in range(len(given) - 1, -1, -1):
        d = into[t]
        d += later
        np.multiply(slopes[t], d, out=both[t])
        later = w["state"] @ both[t].reshape(3 * h, -1)
        later += d * update[t]
        later *= carry[t]
    grads["state"] = np.tensordot(before, both.reshape(len(given), 3 * h, -1), ((0, 2), (0, 2)))
    np.multiply(into, to_fresh, out=both[:, 2])
    inputs = both.reshape(len(given), 3 * h, -1).transpose(0, 2, 1).reshape(-1, 3 * h)
    seen = given.ravel().astype(np.uint16 if len(w["input"]) <= 1 << 16 else np.int64)
    order = np.argsort(seen, kind="stable")
    seen = seen[order]
    starts = np.flatnonzero(np.append(True, seen[1:] != seen[:-1]))
    grads["input"][seen[starts]] = np.add.reduceat(inputs[order], starts)
    return {k: v / n for k, v in grads.items()}, after, loss / n


def train(w: dict[str, np.ndarray], texts: list[np.ndarray], start: int, rate: float, moments: dict) -> float:
    """One pass over the texts by truncated backpropagation (Adam); ``w`` and ``moments`` change in place."""
    # Few texts still make many steps: fewer lanes then, but each long enough to fill some windows.
    lanes = min(TRAIN_LANES, 1 + sum(map(len, texts)) // (16 * WINDOW))
    given, target, owner, carry = _lanes(texts, lanes, start)
    state, losses = np.zeros((given.shape[1], HIDDEN), np.float32), []
    for at in range(0, len(given), WINDOW):
        # Lanes that have ended take no more part.
        cut, busy = slice(at, at + WINDOW), owner[at] >= 0
        grads, state[busy], loss = gradients(w, given[cut, busy], target[cut, busy], owner[cut, busy] >= 0,
                                             carry[cut, busy], state[busy])
        losses.append(loss)
        step = moments["step"] = moments.get("step", 0) + 1
        for k, g in grads.items():
            m, v, change = moments.setdefault(k, (np.zeros_like(g), np.zeros_like(g), np.empty_like(g)))
            np.multiply(g, g, out=change)
            change -= v
            change *= 0.01
            v += change
            g -= m
            g *= 0.1
            m += g
            np.multiply(v, 1 / (1 - 0.99 ** step), out=change)
            np.sqrt(change, out=change)
            change += 1e-6
            np.divide(m, change, out=change)
            change *= rate / (1 - 0.9 ** step)
            w[k] -= change
    return float(np.mean(losses))
