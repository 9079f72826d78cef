"""Toxicity scores of whole documents, learned from labels and robust to disguised words."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.llm.deobfuscation import SPELLED, decode, letter_trigrams, restored
from flowlab.session import cut_lineage, ship_package

STEM_LENGTHS = (4, 5, 6, 7)
WORDS = re.compile(r"[^\W\d_]+")
# Tokens a worker remembers as harmless before it starts afresh; bounds its memory, not its results.
REMEMBERED = 400_000


@dataclass(frozen=True)
class ToxicityModel:
    """Toxic word stems with the share of toxic documents among those that use them.

    A stem with a plus sign counts only where two different words begin with it.
    """

    stems: dict[str, float]
    base: float
    trigrams: np.ndarray


def _stems(word: str) -> set[str]:
    return {part[:n] for part in WORDS.findall(word) for n in STEM_LENGTHS if len(part) >= n}


def _tokens(text: str | None, trigrams: np.ndarray) -> tuple[set[str], set[str]]:
    """The distinct raw tokens of a text, and the words spelled out letter by letter in it."""
    text = (text or "").lower()
    spelled = {w for s in set(SPELLED.findall(text)) for w in decode(s, trigrams, spelled=True).split()}
    return set(text.split()), spelled


def _features(stems: Counter) -> set[str]:
    return {*stems, *(s + "+" for s, n in stems.items() if n > 1)}


def document_stems(text: str | None, trigrams: np.ndarray) -> set[str]:
    """Stems of all words of a text after restoring the disguised ones."""
    plain, spelled = _tokens(text, trigrams)
    return _features(Counter(s for w in {restored(t, trigrams) for t in plain} | spelled for s in _stems(w)))


def _choose(toxic: list[tuple[int, list[str]]], precision: dict[str, float], min_documents: int,
            min_families: int) -> dict[str, float]:
    """Pick the stems that explain why documents are toxic.

    ``toxic`` has a family and the candidate stems of each toxic document;
    copies of a document are of one family and share all their words, harmless
    ones too. So a stem is taken if it is found in ``min_families`` families.
    Rarer stems are taken one by one, always the one in most documents not yet
    explained, while it explains at least ``min_documents``.
    """
    where: dict[str, set[int]] = {}
    for i, (_, stems) in enumerate(toxic):
        for s in stems:
            where.setdefault(s, set()).add(i)
    chosen, explained = {}, set()
    for s, documents in where.items():
        if len({toxic[i][0] for i in documents}) >= min_families:
            chosen[s] = precision[s]
            explained |= documents
    while where := {s: left for s, documents in where.items() if (left := documents - explained)}:
        best = max(where, key=lambda s: (len(where[s]), len(s), s))
        if len(where[best]) < min_documents:
            break
        chosen[best] = precision[best]
        explained |= where[best]
    return chosen


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_documents: int = 20_000, max_stems: int = 5_000,
                 min_documents: int = 2, min_families: int = 6,
                 min_precision: float = 0.95) -> ToxicityModel:
    """Learn toxic stems from labelled documents.

    Letter statistics for restoring words cover all of ``docs``. The classifier
    is fitted on all labelled rows, or on about ``max_documents`` chosen by a hash
    of their id if there are more; of their stems, the ``max_stems`` most frequent in toxic documents
    are weighed. Rows without a label or id teach nothing. Without toxic
    documents the model has no stems and scores every text alike, near zero.
    """
    ship_package(docs.sparkSession)
    trigrams = letter_trigrams(docs, text_col)
    known = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.col(label_col) > 0).alias("toxic")).distinct()
    draws = 1 << 31
    taught = known.where(F.pmod(F.xxhash64("id"), F.lit(draws)) < draws * max_documents // max(1, known.count()))

    @F.pandas_udf("array<string>")
    def stems_of(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(document_stems(x, trigrams)) for x in texts])

    # Bounded by max_documents, so it can go to every task.
    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).join(
        F.broadcast(taught), "id").select("id", "toxic", stems_of("text").alias("stems")))
    counts = rows.select("toxic", F.explode("stems").alias("stem")).groupBy("stem").agg(
        F.count(F.when(F.col("toxic"), 1)).alias("t"), F.count(F.when(~F.col("toxic"), 1)).alias("c"))
    # Precision is smoothed by the share of toxic documents, so that a few sightings don't make a stem toxic.
    sizes = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    share = sizes.get(True, 0) / max(1, sum(sizes.values()))
    precise = ((F.col("t") + share) / (F.col("t") + F.col("c") + 1)).alias("precision")
    top = counts.select("stem", "t", precise).where((F.col("t") >= min_documents) & (
        F.col("t") >= min_precision * (F.col("t") + F.col("c")))).orderBy(F.desc("t"), "stem").limit(max_stems).toPandas()
    wanted = F.array(*[F.lit(s) for s in top["stem"]]) if len(top) else F.array().cast("array<string>")
    family = F.array_min(F.transform("stems", lambda s: F.xxhash64(s)))
    toxic = [(r["family"], r["stems"]) for r in rows.where("toxic").select(
        family.alias("family"), F.array_intersect("stems", wanted).alias("stems")).toLocalIterator()]
    stems = _choose(toxic, dict(zip(top["stem"], top["precision"])), min_documents, min_families)
    missed = sum(not stems.keys() & set(x) for _, x in toxic)
    return ToxicityModel(stems, (missed + 0.5) / (missed + sizes.get(False, 0) + 10), trigrams)


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Score a text column: a struct of ``score`` (0 to 1) and ``evidence`` (the toxic stems found).

    Every word of the whole text is considered, in its restored spelling. The
    score is the chance that at least one of the stems marks a toxic document.
    Null, empty and stem-free texts get the model's base score.
    """
    harmless: set[str] = set()
    found: dict[str, str] = {}
    sought = {s.rstrip("+") for s in model.stems}

    def evidence(text: str | None) -> set[str]:
        plain, spelled = _tokens(text, model.trigrams)
        words = set()
        for token in plain - harmless:
            if token not in found:
                word = restored(token, model.trigrams)
                if not _stems(word) & sought:
                    harmless.add(token)
                    continue
                found[token] = word
            words.add(found[token])
        stems = Counter(s for w in words | spelled for s in _stems(w) & sought)
        if len(harmless) + len(found) > REMEMBERED:
            harmless.clear()
            found.clear()
        return _features(stems) & model.stems.keys()

    @F.pandas_udf("score double, evidence array<string>")
    def score(texts: pd.Series) -> pd.DataFrame:
        stems = [sorted(evidence(x)) for x in texts]
        clean = [(1 - model.base) * float(np.prod([1 - model.stems[s] for s in x])) for x in stems]
        return pd.DataFrame({"score": [1 - c for c in clean], "evidence": stems})

    return score(text.cast("string"))
