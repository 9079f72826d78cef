import math
import random
from collections import Counter

import numpy as np
import pytest

from flowlab.llm import recurrent
from flowlab.llm.deobfuscation import letter_trigrams, restore
from flowlab.llm.language_model import fit_language_model, score_documents
from flowlab.llm.toxicity import fit_toxicity, toxicity

WORDS = "garden window people morning river bread letter simple summer yellow market father wonder little planet".split()


@pytest.fixture(scope="module")
def corpus(spark):
    """Made-up sentences; the toxic ones have an insult, sometimes disguised."""
    rng, rows = random.Random(5), []
    for i in range(600):
        words = rng.choices(WORDS, k=rng.randint(5, 30))
        toxic = i % 5 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["idiot", "moron", "Idiot,"])
        rows.append((i, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_disguised_words_are_restored(spark, corpus):
    trigrams = letter_trigrams(corpus, "text")
    assert restore("You 1d10t! What an id*ot, a m0r0n; i d i o t.", trigrams).split()[1] == "idiot"
    for disguised in ("1d10t", "id1ot", "idiiiiot", "i.d.i.o.t", "i d i o t", "!diot"):
        assert "idiot" in restore(f"the {disguised} people", trigrams)
    plain = "the yellow river is 25 miles long"
    assert restore(plain, trigrams) == plain


def test_letters_of_other_alphabets_survive_restoring(spark, corpus):
    trigrams = letter_trigrams(corpus, "text")
    assert restore("длиннннный głłłupi", trigrams) == "длиный głupi"
    word = restore("при3ет", trigrams)
    assert word.startswith("при") and word.endswith("ет")


def test_toxicity(spark, corpus):
    model = fit_toxicity(corpus.drop("toxic"), corpus.where("doc_id >= 100").select("doc_id", "toxic"))
    scored = corpus.where("doc_id < 100").select("toxic", toxicity(model, corpus["text"])["score"].alias("score")).collect()
    assert all((r.score >= 0.5) == bool(r.toxic) for r in scored)
    odd = spark.createDataFrame([(None,), ("",), ("bread " * 100_000,), ("what an 1d10t he is",)], "text string")
    scores = [r.score for r in odd.select(toxicity(model, odd["text"])["score"].alias("score")).collect()]
    assert [0 <= s < 0.5 for s in scores] == [True, True, True, False]
    nothing = fit_toxicity(corpus.select("doc_id", "text").limit(0), corpus.select("doc_id", "toxic").limit(0))
    assert odd.select(toxicity(nothing, odd["text"])["score"].alias("s")).where("s < 0.5").count() == 4


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    w = {k: v.astype(np.float64) for k, v in recurrent.new_weights(np.ones(70), 66).items()}
    w["class"] += rng.normal(0, 0.3, w["class"].shape)
    w["word"] += rng.normal(0, 0.3, w["word"].shape)
    target = rng.integers(0, 70, (5, 3)).astype(np.int32)
    given, live, carry = np.roll(target, 1, 0), np.ones((5, 3), bool), np.ones((5, 3), bool)
    live[4, 2], carry[2, 1] = False, False
    state = rng.normal(size=(3, recurrent.HIDDEN))
    grads, _, _ = recurrent.gradients(w, given, target, live, carry, state)
    for name in w:
        for at in np.argsort(-np.abs(grads[name]).ravel())[:3]:
            place, step = np.unravel_index(at, w[name].shape), 1e-2
            losses = []
            for side in (step, -step):
                moved = {k: v.copy() for k, v in w.items()}
                moved[name][place] += side
                losses.append(recurrent.gradients(moved, given, target, live, carry, state)[2])
            assert grads[name][place] == pytest.approx((losses[0] - losses[1]) / (2 * step), rel=0.05, abs=1e-3)


def test_window_and_lanes_do_not_change_a_score():
    rng = np.random.default_rng(1)
    w = recurrent.new_weights(np.ones(130), 128)
    w["class"] += rng.normal(0, 0.3, w["class"].shape).astype(np.float32)
    texts = [rng.integers(0, 130, n).astype(np.int32) for n in (1, 500, 3, 77)]
    together = recurrent.score(w, texts, 0)
    assert together == pytest.approx([recurrent.score(w, [t], 0)[0] for t in texts], rel=1e-4)
    assert recurrent.score(w, [], 0).shape == (0,)


def test_training_reuses_its_working_space():
    rng = np.random.default_rng(4)
    texts = [rng.integers(0, 70, n).astype(np.int32) for n in rng.integers(1, 200, 400)]
    w, moments = recurrent.new_weights(np.ones(70), 66), {}
    first = recurrent.train(w, texts, 0, 0.01, moments)
    space = {k: a[2] for k, a in moments.items() if k != "step"}
    assert recurrent.train(w, texts, 0, 0.01, moments) < first
    assert all(moments[k][2] is a for k, a in space.items())


def test_likelihoods(spark):
    rng = random.Random(2)
    halves = WORDS[:7], WORDS[7:]
    texts = [" ".join(rng.choices(halves[i % 2], k=40)) for i in range(6000)]
    train = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_language_model(train)
    counts = Counter(w for t in texts for w in [*t.lower().split(), ""])
    size = sum(counts.values())
    assert (model.total, model.distinct) == (size, len(counts))
    asked = [*(" ".join(rng.choices(halves[i % 2], k=40)) for i in range(50)), "", None, "Unseen WINDOW\x0bword", "window " * 30_000]
    rows = score_documents(spark.createDataFrame(
        [(i, t, 0) for i, t in enumerate(asked)] + [(None, "x", 0)], "doc_id long, text string, n_tokens int"), model).collect()
    by_id = {r.doc_id: r for r in rows}
    for i, text in enumerate(asked):
        words = [*(text or "").replace("\x0b", " ").lower().split(), ""]
        base = sum(math.log10((counts[w] + 0.1) / (size + 0.1 * (len(counts) + 1))) for w in words)
        assert by_id[i].base_score == pytest.approx(base)
        assert (by_id[i].n_tokens, by_id[i].n_known) == (len(words), sum(w in counts for w in words))
    # The two kinds of text share no word, which frequencies alone can't know.
    assert sum(by_id[i].score for i in range(50)) > 0.8 * sum(by_id[i].base_score for i in range(50))
    assert len(rows) == len(asked) + 1
    assert score_documents(train.limit(0), fit_language_model(train.limit(0))).count() == 0


def test_the_middle_of_a_text_is_not_taken_for_its_beginning(spark):
    rng = random.Random(3)
    texts = ["opening " + " ".join(rng.choices(WORDS, k=rng.randint(130, 200))) for _ in range(8000)]
    model = fit_language_model(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1))
    first = np.array([model.shared[b"opening"] + 1], np.int32)
    assert recurrent.score(model.weights, [first], 0)[0] > math.log(0.6)
