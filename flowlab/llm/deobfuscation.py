"""Noisy-channel restoration of disguised words: leetspeak, spelled-out letters and stretched letters."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lower-case letters of Latin-1; symbol 0 is a word boundary, and so is every other character.
LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
SYMBOLS = len(LETTERS) + 1
# Letters that a digit or sign can stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "bg", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
              "*": LETTERS[:26], "#": LETTERS[:26], "%": LETTERS[:26]}
# Costs of the channel in nats: a look-alike, any letter behind a mask, a dropped sign, a dropped repeat, a word end.
LOOKALIKE, MASKED, DROPPED, REPEAT, WORD_END = 1.0, 3.0, 4.0, 0.3, 3.0
# A disguised word mixes letters with signs inside it, or stretches a letter. Longer strings are keys and addresses.
LONGEST_WORD = 32
MIXED = re.compile(r"[^\W\d_][\d@$!|+(€£*#%]+[^\W\d_]|^[\d@$!|(€£][^\W\d_]{2}|[^\W\d_]{2}[\d@$|]$")
STRETCHED = re.compile(r"([^\W\d_])\1\1")
SPELLED = re.compile(r"(?<!\w)[^\W\d_](?:[ .\-_*][^\W_]){3,}(?!\w)")
# Punctuation around a word. Before it, "!" and "(" may be its first letter.
EDGES = ".,;:!?\"'()[]{}<>*#&%~-_=/\\"
OPENING = EDGES.replace("!", "").replace("(", "")

_CODES = np.zeros(256, np.int64)
for _i, _c in enumerate(LETTERS, 1):
    _CODES[ord(_c)] = _i


def letter_trigrams(docs: DataFrame, text_col: str) -> np.ndarray:
    """Log probabilities of a letter after two others, counted over every text of ``docs``.

    Tasks count whole batches; only sums per trigram (at most ``SYMBOLS ** 3``
    rows, whatever the corpus) reach the driver. An empty table gives uniform
    probabilities.
    """
    def count(batches):
        total = np.zeros(SYMBOLS ** 3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                if text:
                    x = np.frombuffer(f"  {text} ".lower().encode("latin-1", "replace"), np.uint8)
                    x = _CODES[x]
                    total += np.bincount((x[:-2] * SYMBOLS + x[1:-1]) * SYMBOLS + x[2:], minlength=SYMBOLS ** 3)
        at = np.flatnonzero(total)
        yield pd.DataFrame({"trigram": at, "n": total[at]})

    rows = (docs.select(F.col(text_col).cast("string").alias("text")).mapInPandas(count, "trigram long, n long")
            .groupBy("trigram").agg(F.sum("n").alias("n")).toPandas())
    counts = np.full(SYMBOLS ** 3, 0.0)
    counts[rows["trigram"].to_numpy(np.int64)] = rows["n"].to_numpy(np.float64)
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    pairs = counts.sum(0) + 0.1
    shorter = pairs / pairs.sum(1, keepdims=True)
    return np.log((counts + 5 * shorter) / (counts.sum(2, keepdims=True) + 5)).astype(np.float32)


def decode(surface: str, trigrams: np.ndarray, spelled: bool = False) -> str:
    """The likeliest plain spelling of a disguised word (Viterbi over the lattice of its readings).

    A state is the last two letters. ``spelled`` says that single letters are
    set apart, so a separator may be dropped freely or end a word. Letters that
    the language model does not know stay as they are; repeats of them are dropped.
    """
    states = {(0, 0): (0.0, "")}
    for i, c in enumerate(surface):
        code = int(_CODES[ord(c)]) if ord(c) < 256 else 0
        letter, moves = code or c.isalpha(), []
        if letter:
            moves.append((0.0, code, c))
        elif c in LOOKALIKES:
            cost = MASKED if len(LOOKALIKES[c]) > 2 else LOOKALIKE
            moves += [(cost, LETTERS.index(x) + 1, x) for x in LOOKALIKES[c]]
        drop = REPEAT if letter and i and surface[i - 1] == c else (0.0 if spelled else DROPPED) if not letter else None
        after: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, word) in states.items():
            steps = [(cost + extra - float(trigrams[a, b, x]), (b, x), word + y) for extra, x, y in moves]
            if drop is not None:
                steps.append((cost + drop, (a, b), word))
            if spelled and not letter and b:
                steps.append((cost + WORD_END - float(trigrams[a, b, 0]), (b, 0), word + " "))
            for step, state, path in steps:
                if state not in after or step < after[state][0]:
                    after[state] = (step, path)
        states = after
    return min((cost - float(trigrams[a, b, 0]), word) for (a, b), (cost, word) in states.items())[1]


def restored(token: str, trigrams: np.ndarray) -> str:
    """A lower-case token without its outer punctuation, read as a plain word if it looks disguised."""
    word = token.rstrip(EDGES).lstrip(OPENING)
    if len(word) <= LONGEST_WORD and (MIXED.search(word) or STRETCHED.search(word)):
        return decode(word, trigrams)
    return word


def restore(text: str, trigrams: np.ndarray) -> str:
    """A text in lower case with its disguised words restored."""
    text = SPELLED.sub(lambda m: decode(m[0], trigrams, spelled=True), text.lower())
    return re.sub(r"\S+", lambda m: restored(m[0], trigrams), text)
