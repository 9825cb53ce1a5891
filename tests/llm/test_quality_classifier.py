from __future__ import annotations

import numpy as np

from cohortwise.llm import quality_classifier
from cohortwise.llm.quality_classifier import BUCKETS, Learner, chance, document_quality_scores


def test_updates_follow_the_regularised_leader():
    """Each step's weights minimise the sum of all past losses' linear parts, their
    proximal terms and the penalties."""
    rng = np.random.default_rng(3)
    one, at = Learner(), np.array([4, 9])
    g_sum, sigma_w, sigma_sum, squares = (np.zeros(3) for _ in range(4))
    for _ in range(40):
        x, label = rng.random(2), int(rng.integers(0, 2))
        w = one.weights(np.append(at, BUCKETS))
        linear, rate = g_sum - sigma_w, sigma_sum + quality_classifier.L2 + quality_classifier.BETA / quality_classifier.ALPHA
        want = np.where(np.abs(linear) <= quality_classifier.L1, 0, -(linear - np.sign(linear) * quality_classifier.L1) / rate)
        assert np.allclose(w, want)
        g = (chance(w @ np.append(x, 1)) - label) * np.append(x, 1)
        sigma = (np.sqrt(squares + g * g) - np.sqrt(squares)) / quality_classifier.ALPHA
        g_sum, sigma_w, sigma_sum, squares = g_sum + g, sigma_w + sigma * w, sigma_sum + sigma, squares + g * g
        one.learn(at, x, label)
