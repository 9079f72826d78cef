"""Document log-likelihoods under a gated recurrent language model trained on the corpus itself."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlab.llm import recurrent
from flowlab.session import cut_lineage, ship_package

END = ""
# The recurrent model names this many words; any other word is one of the groups, told by its last byte.
VOCABULARY, GROUPS = 2048, 16
# Counts of words that make up at least this share of all tokens go to every task, which are at most its inverse;
# counts of all other words are joined.
SHARED = 1e-6
# Every text is read whole in one of the rounds; the models of all tasks are averaged after each.
ROUNDS, RATE = 2, 0.01
PRIOR = 0.1


@dataclass
class LanguageModel:
    """Word counts of the training texts and the weights trained on them."""

    counts: DataFrame
    total: int
    distinct: int
    shared: dict[bytes, int]
    log_counts: np.ndarray
    group_totals: np.ndarray
    weights: dict[str, np.ndarray]


def tokens(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").lower().split()


def _outputs(shared: dict[bytes, int], words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    at = np.fromiter(map(shared.get, words, repeat(-1)), np.int64, len(words))
    outputs = np.zeros(len(words) + 1, np.int32)
    outputs[:-1] = at + 1
    for i in np.flatnonzero((at < 0) | (at >= VOCABULARY - 1)).tolist():
        outputs[i] = VOCABULARY + words[i][-1] % GROUPS
    return at, outputs


def _group(word: Column) -> Column:
    last = F.substring(F.encode(word, "UTF-8"), -1, 1)
    return F.conv(F.hex(last), 16, 10).cast("long") % GROUPS


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """How often each word occurs in all texts: ``word`` and ``n``; the end of a text is the empty word."""
    def count(batches):
        for batch in batches:
            found: Counter = Counter()
            for text in batch["text"]:
                found.update(tokens(text))
            found[b""] = len(batch)
            yield pd.DataFrame({"word": [w.decode() for w in found], "n": list(found.values())})

    return (docs.select(F.col(text_col).cast("string").alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def _trained(texts: DataFrame, shared, weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Train a copy of the weights in each task on whole texts and average them, each by the tokens it has read.

    The average is taken by a grouped sum, so only one set of weights reaches the driver.
    """
    shapes = {k: v.shape for k, v in weights.items()}
    given = texts.sparkSession.sparkContext.broadcast(weights)

    def train(batches):
        own, moments, read = {k: v.copy() for k, v in given.value.items()}, {}, 0
        for batch in batches:
            sequences = [_outputs(shared.value, tokens(text))[1] for text in batch["text"]]
            if sequences:
                recurrent.train(own, sequences, 0, RATE, moments)
                read += sum(map(len, sequences))
        if read:
            flat = np.concatenate([own[k].ravel() for k in shapes]).astype(np.float64)
            yield pd.DataFrame({"at": np.arange(len(flat)), "n": read, "value": flat * read})

    rows = (texts.mapInPandas(train, "at long, n long, value double").groupBy("at")
            .agg((F.sum("value") / F.sum("n")).alias("value")).toPandas())
    if not len(rows):
        return weights
    flat, out, start = np.empty(len(rows), np.float32), {}, 0
    flat[rows["at"]] = rows["value"]
    for k, shape in shapes.items():
        size = int(np.prod(shape))
        out[k], start = flat[start:start + size].reshape(shape), start + size
    return out


def fit_language_model(docs: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count the words of all texts and train the recurrent model on them.

    Both cover every token. Training carries its state through each text, from
    the first word to the end. An empty table gives a model that knows no word.
    """
    spark = docs.sparkSession
    ship_package(spark)
    counts = cut_lineage(count_words(docs, text_col))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where((F.col("word") != END) & (F.col("n") >= SHARED * total)).toPandas().sort_values(
        ["n", "word"], ascending=[False, True])
    ends = counts.where(F.col("word") == END).first()
    shared = {w.encode(): i for i, w in enumerate(top["word"])}
    n = top["n"].to_numpy(np.float64)
    groups = np.zeros((2, GROUPS))
    for g, words, tokens_ in counts.where(F.col("word") != END).groupBy(_group(F.col("word"))).agg(
            F.count("*"), F.sum("n")).collect():
        groups[:, g] = words, tokens_
    for w, c in zip(top["word"][:VOCABULARY - 1], n):
        groups[:, w.encode()[-1] % GROUPS] -= 1, c
    outputs = np.zeros(VOCABULARY + GROUPS)
    outputs[0] = ends["n"] if ends else 0
    outputs[1:1 + len(n[:VOCABULARY - 1])] = n[:VOCABULARY - 1]
    outputs[VOCABULARY:] = groups[1]
    weights = recurrent.new_weights(outputs, VOCABULARY)
    texts, known = docs.select(F.col(text_col).cast("string").alias("text")), spark.sparkContext.broadcast(shared)
    for i in range(ROUNDS):
        weights = _trained(texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == i), known, weights)
    log_counts = np.log10(np.append(n, outputs[0]) + PRIOR)
    return LanguageModel(counts, int(total), int(distinct), shared, log_counts,
                         np.log10(groups[1] + PRIOR * (groups[0] + 1)), weights)


def score_documents(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text under the model and under word frequencies alone.

    Returns one row per row of ``docs``: ``id_col``, ``n_tokens`` (words and one
    end), ``n_known`` (tokens seen in training), ``base_score`` (frequencies
    smoothed by ``PRIOR``) and ``score``. The recurrent model gives the
    probability of each frequent word, or of a group of rarer words; within a
    group, frequencies decide. A null text counts as empty and has only an end.
    Other columns are not read, whatever their names.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(
        (model.shared, model.log_counts, model.group_totals, model.weights, int(model.log_counts[-1] > 0)))

    @F.pandas_udf("n_tokens long, n_known long, base double, inside double, rare array<string>, model double")
    def score(texts: pd.Series) -> pd.DataFrame:
        places, logs, groups, weights, end_known = shared.value
        sequences, rows = [], []
        for text in texts:
            words = tokens(text)
            at, outputs = _outputs(places, words)
            sequences.append(outputs)
            found, grouped = at[at >= 0], outputs >= VOCABULARY
            inside = logs[at[(at >= 0) & grouped[:-1]]].sum() - groups[outputs[grouped] - VOCABULARY].sum()
            rows.append((len(words) + 1, len(found) + end_known, logs[found].sum() + logs[-1], inside,
                         [words[i].decode() for i in np.flatnonzero(at < 0)]))
        out = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "inside", "rare"])
        out["model"] = recurrent.score(weights, sequences, 0) / np.log(10)
        return out

    rows = cut_lineage(docs.select(F.col(id_col).alias("id"), score(F.col(text_col).cast("string")).alias("s"))
                       .select(F.monotonically_increasing_id().alias("row"), "id", "s.*"))
    # Only words outside the shared counts travel to meet theirs.
    rare = rows.select("row", F.explode("rare").alias("word")).join(model.counts, "word", "left")
    sums = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + PRIOR)).alias("logs"),
                                   F.count("n").alias("known"))
    logs, known = F.coalesce("logs", F.lit(0.0)), F.coalesce("known", F.lit(0))
    size = float(np.log10(model.total + PRIOR * (model.distinct + 1)))
    return rows.drop("rare").join(sums, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + known).alias("n_known"),
        (F.col("base") + logs - F.col("n_tokens") * size).alias("base_score"),
        (F.col("model") + F.col("inside") + logs).alias("score"))
