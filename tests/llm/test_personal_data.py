from __future__ import annotations

import re

import numpy as np

from cohortwise.llm import personal_data
from cohortwise.llm.personal_data import document_personal_data


def _digits(s):
    return re.sub("[^0-9]", "", s)


def _luhn(digits):
    total = 0
    for place, d in enumerate(map(int, reversed(digits))):
        total += d if place % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


PLAIN = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    ("card", r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(_digits(s)) <= 19 and _luhn(_digits(s))),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(_digits(s)) <= 15),
)


# Made-up contact data.
WORDS = ("+49", "30", "1234567", "(030)", "a@b.example", "10.0.0.1", "4111", "1111", "555-0100", "7")


def _every_segmentation(n):
    if not n:
        yield []
    for size in range(1, min(n, personal_data.MOST_WORDS) + 1):
        for rest in _every_segmentation(n - size):
            yield [*rest, (n - size, n)]


def test_chosen_segmentation_is_the_best_of_all():
    rng = np.random.default_rng(2)
    for _ in range(40):
        text = " ".join(rng.choice(WORDS, rng.integers(1, 9)))
        group, = personal_data._groups(text)
        lattice = personal_data._lattice(text, group)
        weights = rng.normal(size=(len(personal_data.KINDS) + 1, len(personal_data.FEATURES)))
        score = dict(zip([(i, j) for i, j, *_ in lattice], personal_data._scores(lattice, weights)))
        top = max(sum(score[part].max() for part in parts) for parts in _every_segmentation(len(group)))
        found = personal_data._best(len(group), lattice, weights)
        covered = {w for i, j, _ in found for w in range(i, j)}
        total = sum(score[i, j][kind] for i, j, kind in found) + sum(score[w, w + 1][0] for w in range(len(group)) if w not in covered)
        assert np.isclose(total, top)


def test_long_text_is_searched_whole():
    weights = np.zeros((len(personal_data.KINDS) + 1, len(personal_data.FEATURES)))
    one = "10.0.0.1 a@b.example "  # neighbours throughout, so all words form one group
    spans = personal_data.all_spans(one * 20_000, weights)
    assert len(spans) == 40_000 and spans[-1] == (1, 19_999 * len(one), 19_999 * len(one) + 8)
