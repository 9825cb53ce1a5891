from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cohortwise.llm.token_alignment import PerfectHash, Vocabularies, document_alignment


def test_perfect_hash_gives_every_key_its_own_place():
    rng = np.random.default_rng(1)
    for n in (0, 1, 2, 63, 1000, 50_000):
        keys = rng.choice(1 << 40, n, replace=False)
        assert sorted(PerfectHash(keys)(keys)) == [*range(n)]


def _by_definition(rows):
    """Both public encoders, and every pair of tokens that end together."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    words, counts, aligned = Vocabularies.load(), Counter(), []
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts = [[words.a_bytes[i] for i in a], [words.b_bytes[i] for i in b]]
        if text and any(b"".join(p) != f" {text}".encode() for p in parts):
            a, b, parts = [], [], [[], []]
        ends = {len(b"".join(parts[0][: k + 1])): k for k in range(len(a))}
        last = [len(b"".join(parts[1][: k + 1])) for k in range(len(b))]
        links = [(ends[end], k) for k, end in enumerate(last) if end in ends]
        counts.update((a[i], b[j]) for i, j in links)
        aligned.append((doc_id, a, b, links))
    highest = defaultdict(int)
    for (_, j), n in counts.items():
        highest[j] = max(highest[j], n)
    out = []
    for doc_id, a, b, links in aligned:
        starts = [(0, 0), *((i + 1, j + 1) for i, j in links)]
        groups = (",".join(map(str, a[x : i + 1])) + "|" + ",".join(map(str, b[y : j + 1])) for (x, y), (i, j) in zip(starts, links))
        n = [counts[a[i], b[j]] for i, j in links]
        best = sum(highest[b[j]] == c for c, (_, j) in zip(n, links))
        out.append((doc_id, len(a), len(b), len(links), len(links), best, sum(n), sha256(";".join(groups).encode()).hexdigest() if a else ""))
    return sorted(out, key=str)
