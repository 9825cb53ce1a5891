from __future__ import annotations

import numpy as np

from cohortwise.llm.decontamination import benchmark_matches, edit_distance


def _distance(a, b):
    """Fewest edits between ``a`` and any part of ``b``, by the full table."""
    row = [0] * (len(b) + 1)
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return min(row)


def test_banded_distance_matches_the_full_table():
    rng = np.random.default_rng(6)
    for _ in range(300):
        a = bytes(rng.integers(97, 100, 12).tolist())
        b = bytes(rng.integers(97, 100, rng.integers(0, 20)).tolist())
        if rng.random() < 0.5:
            b = b[:4] + a[:5] + b"z" + a[6:] + b[4:]
        assert edit_distance(a, b, 3) == min(_distance(a, b), 4)
