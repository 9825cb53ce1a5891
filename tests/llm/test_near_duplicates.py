from __future__ import annotations

import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cohortwise.llm import near_duplicates
from cohortwise.llm.components import connected_components
from cohortwise.llm.near_duplicates import document_groups, near_links


def _fingerprint(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("pairwise", [0, 64])
def test_links_join_all_fingerprints_within_two_bits(spark, pairwise, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PAIRWISE", pairwise)
    rng = np.random.default_rng(2)
    values = set()
    for _ in range(40):  # chains of fingerprints, each one to four bits from the one before
        value = int(rng.integers(0, 1 << 63)) * 2
        for _ in range(8):
            values.add(value)
            for bit in rng.choice(64, rng.integers(1, 5), replace=False):
                value ^= 1 << int(bit)
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    links = [tuple(r) for r in near_links(spark.createDataFrame([(v,) for v in signed], "fp long")).select("a", "b").collect()]
    assert _components(signed, links) == _components(signed, near)
    assert near


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 501), (501, 500)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(201)} | {500: 500, 501: 500}
