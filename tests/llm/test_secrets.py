from __future__ import annotations

import re

from cohortwise.llm.secrets import document_secrets, trigram_query

PLAIN = (
    ("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)


def test_trigram_queries():
    assert trigram_query("abcd?") == {frozenset({"abc"}), frozenset({"abc", "bcd"})}
    assert trigram_query("(foo|bar)[0-9]+") == {frozenset({"foo"}), frozenset({"bar"})}
    assert trigram_query("[a-z]+x") is None
    assert trigram_query("(abc)*") is None
