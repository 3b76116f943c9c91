"""Decoding, the label model and the fits against plain versions on small data."""

import math
from itertools import product

import numpy as np

from cuadra.llm.language_codes import LanguageModel, codewords
from cuadra.llm.pairwise_quality import PENALTY, fit_pairs
from cuadra.llm.weak_toxicity import PENALTY as TERM_PENALTY
from cuadra.llm.weak_toxicity import fit_linear, label_model


def test_codewords_differ_in_many_places():
    for n in (2, 3, 4, 5, 9, 20):
        code = codewords(n)
        apart = [int((code[i] != code[j]).sum()) for i in range(n) for j in range(i)]
        assert min(apart) >= (code.shape[1] // 2 if n <= 5 else code.shape[1] // 4)


def test_decoding_finds_the_least_weighted_loss():
    random = np.random.default_rng(4)
    for n in (1, 2, 4, 7):
        code = codewords(n)
        trust = random.random(code.shape[1]) + 0.1
        model = LanguageModel([str(i) for i in range(n)], code, trust, np.zeros((1, 1)))
        margins = random.normal(size=(50, code.shape[1])) * 3
        best, score, _ = model.decode(margins)
        for row, i, s in zip(margins, best, score, strict=True):
            losses = [sum(t * math.log(1 + math.exp(-m * c)) for t, m, c in zip(trust, row, word, strict=True)) for word in code]
            assert losses[i] == min(losses) or math.isclose(losses[i], min(losses))
            assert math.isclose(s, 1 / sum(math.exp(min(losses) - x) for x in losses))


def test_wrong_bits_are_outvoted():
    code = codewords(5)
    model = LanguageModel(list("abcde"), code, np.ones(code.shape[1]), np.zeros((1, 1)))
    for lang in range(5):
        flipped = code[lang] * 2
        flipped[:3] *= -1
        assert model.decode(flipped[None])[0][0] == lang


def test_label_model_recovers_hidden_labels():
    """Voters made up for the test fire at known rates; the best guess from these rates is the yardstick."""
    random = np.random.default_rng(8)
    hidden = random.random(4000) < 0.2
    toxic, clean = random.uniform(0.3, 0.6, 12), random.uniform(0.005, 0.03, 12)
    votes = (random.random((4000, 12)) < np.where(hidden[:, None], toxic, clean)).astype(np.uint8)
    ideal = np.log(0.2 / 0.8) + votes @ np.log(toxic / clean) + (1 - votes) @ np.log((1 - toxic) / (1 - clean)) > 0
    found = label_model(votes, np.full(12, 0.4), np.full(12, 0.02), 0.2)
    assert (found > 0.5).astype(int)[hidden].mean() > 0.9
    assert ((found > 0.5) == hidden).mean() >= (ideal == hidden).mean() - 0.02

    copied = np.hstack([votes, *[votes[:, :1]] * 8])  # one voter nine times is still one witness
    alone = copied[:, 0].astype(bool) & (votes[:, 1:].sum(1) == 0)
    many = label_model(copied, np.full(20, 0.4), np.full(20, 0.02), 0.2)
    assert alone.any() and abs(many[alone].mean() - found[alone].mean()) < 0.35


def test_linear_fit_has_no_slope_left():
    random = np.random.default_rng(6)
    votes = (random.random((300, 6)) < 0.3).astype(np.uint8)
    target = random.random(300)
    weights, bias = fit_linear(votes, target)
    for j in range(7):
        column = votes[:, j] if j < 6 else np.ones(300)
        slope = sum(x * (t - 1 / (1 + math.exp(-bias - row @ weights))) for x, t, row in zip(column, target, votes, strict=True))
        assert abs(slope - (TERM_PENALTY * weights[j] if j < 6 else 1e-6 * bias)) < 1e-3


def test_pair_fit_matches_gradient_descent_over_all_pairs():
    random = np.random.default_rng(2)
    rows = random.normal(size=(80, 4))
    good = rows @ [2.0, -1.0, 0.5, 0.0] + random.normal(size=80) > 0
    model = fit_pairs(rows, good)
    scaled = (rows - model.centre) / model.scale
    apart = np.array([a - b for a, b in product(scaled[good], scaled[~good])])
    weights = np.zeros(4)
    for _ in range(5000):
        weights += 0.5 * ((1 / (1 + np.exp(apart @ weights))) @ apart / len(apart) - PENALTY * weights)
    assert np.abs(weights - model.weights).max() < 0.1 * np.abs(weights).max()
    rejected = model.score(rows) < 0.5
    assert abs(rejected.mean() - (~good).mean()) <= 1 / 80


def test_pair_fit_leaves_no_slope_over_all_pairs():
    random = np.random.default_rng(5)
    rows = random.normal(size=(500, 3))
    good = rows @ [1.0, -1.0, 0.3] + random.normal(size=500) > 0.8
    model = fit_pairs(rows, good)
    scaled = (rows - model.centre) / model.scale
    apart = (scaled[good][:, None] - scaled[~good]).reshape(-1, 3)
    slope = (1 / (1 + np.exp(apart @ model.weights))) @ apart / len(apart) - PENALTY * model.weights
    assert np.abs(slope).max() < 2e-4
    assert (model.score(rows) < 0.5).sum() == (~good).sum()


def test_pair_fit_with_one_kind_only():
    rows = np.random.default_rng(1).normal(size=(5, 3))
    assert (fit_pairs(rows, np.ones(5, bool)).score(rows) > 0.5).all()
    assert (fit_pairs(rows, np.zeros(5, bool)).score(rows) < 0.5).all()
