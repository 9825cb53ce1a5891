"""License scan by conditional compression.

Passages around words that speak of licences or rights are candidate blocks, over
line ends, as notices are often wrapped. Each is compressed alone and with every
known notice as a raw zstandard dictionary. Notices that save enough of what a copy of
their own would save are the candidates, and those that save most come first. Each copy
is confirmed word by word: it may differ from the notice in small words, not in a name
or a number. Of licences that open alike, the clauses that follow tell which it is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.llm.blocks import read_documents

MIT_OPENING = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
GNU_HEADER = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
#: Identifiers that source files name in a line of their own; GNU ones also end in
#: "-only" or "-or-later".
NAMED = ("Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "MPL-2.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "Unlicense")
NAMED_GNU = ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
#: (SPDX expression, wording of a common notice).
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", MIT_OPENING),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-2-Clause OR BSD-3-Clause", BSD_OPENING),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
    ("reserved", "All rights reserved."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("GPL-2.0", GNU_HEADER.format("General Public License", "2")),
    ("GPL-3.0", GNU_HEADER.format("General Public License", "3")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General Public License", "3")),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", "3")),
    *((name, f"SPDX-License-Identifier: {name}") for name in NAMED + NAMED_GNU),
    *((name, f"SPDX-License-Identifier: {name}-{end}") for name in NAMED_GNU for end in ("only", "or-later")),
)
#: Of openings that several licences share: clauses that follow, and the licence that
#: has each. The first clause found decides.
CLAUSES = {
    BSD_OPENING: (
        ("the end-user documentation included with the redistribution", "Apache-1.1"),
        ("advertising materials mentioning features or use of this software must display", "BSD-4-Clause"),
        ("to endorse or promote products derived from this software without", "BSD-3-Clause"),
        ("binary form must reproduce the above copyright notice", "BSD-2-Clause"),
    ),
    MIT_OPENING: (
        ("the software shall be used for good not evil", "JSON"),
        ("redistributions of source code must retain the above copyright notice", "NCSA"),
        ("except as contained in this notice the name", "X11"),
        ("furnished to do so the software is provided", "MIT-0"),
    ),
}
#: Characters after an opening in which its clauses stand.
CLAUSES_REACH = 2500
#: What a candidate block mentions.
MENTIONS = r"(?i)licen[sc]e|copyright|permission|public domain|rights reserved|redistribution"
#: Characters read on both sides of a mention.
REACH = 400
#: Longest block; a longer stretch of mentions is read in blocks that overlap by more
#: than any notice.
BLOCK = 2400
OVERLAP = 800
#: Share of what a notice saves on its own copy that it must save on a block.
LEAST_SAVED = 0.25
#: Letters in no order, put after each block: zstandard codes very short texts in other
#: ways, which would hide what a notice saves.
FILLER = np.random.default_rng(0).integers(97, 123, 300).astype(np.uint8).tobytes()
#: Most small words that may differ, as a share of the notice's words.
MOST_CHANGED = 0.25

FOUND = "array<struct<license:string,start:int,end:int,saved:double,changed:array<string>>>"
_MENTION = re.compile(MENTIONS)
_WORD = re.compile(r"[\w.-]*\w")


def _blocks(text: str) -> list[tuple[int, int, int]]:
    """(start, end, where the next block takes over) of the text around each mention.
    Neighbouring blocks that overlap become one, up to ``BLOCK`` characters."""
    joint: list[tuple[int, int]] = []
    for m in _MENTION.finditer(text):
        start, end = max(m.start() - REACH, 0), min(m.end() + REACH, len(text))
        if joint and start < joint[-1][1]:
            joint[-1] = (joint[-1][0], end)
        else:
            joint.append((start, end))
    out = []
    for start, end in joint:
        while end - start > BLOCK:
            out.append((start, start + BLOCK, start + BLOCK - OVERLAP))
            start += BLOCK - OVERLAP
        out.append((start, end, end))
    return out


def _differences(words: list[str], seen: list[str]) -> tuple[list[str], int, int] | None:
    """(changed words, place of the notice ``words`` among the words ``seen``), or
    None if a name or a number differs or too much does."""
    runs = [r for r in SequenceMatcher(None, [w.lower() for w in words], [w.lower() for w in seen], autojunk=False).get_matching_blocks() if r.size]
    kept = {i for r in runs for i in range(r.a, r.a + r.size)}
    if not runs:
        return None
    missing = [w for i, w in enumerate(words) if i not in kept]
    first, last = runs[0].b, runs[-1].b + runs[-1].size
    held = {i for r in runs for i in range(r.b, r.b + r.size)}
    added = [seen[i] for i in range(first, last) if i not in held]
    telling = [w for w in missing if w != words[0] and (w[0].isupper() or w[0].isdigit())] + [w for w in added if w[0].isupper() or w[0].isdigit()]
    if telling or len(missing) + len(added) > MOST_CHANGED * len(words):
        return None
    return missing + added, first, last


class _Notice:
    """A notice with the runs of words of which every confirmed copy holds one."""

    def __init__(self, license: str, wording: str) -> None:
        self.license, self.words, self.clauses = license, _WORD.findall(wording), CLAUSES.get(wording, ())
        self.changes = int(MOST_CHANGED * len(self.words))
        # So many changes leave a run of at least this length whole.
        self.run = -(-(len(self.words) - self.changes) // (self.changes + 1))
        self.places: dict[tuple[str, ...], list[int]] = {}
        lower = [w.lower() for w in self.words]
        for i in range(len(lower) - self.run + 1):
            self.places.setdefault(tuple(lower[i : i + self.run]), []).append(i)

    def copies(self, seen: list[str], lower: list[str]) -> Iterator[tuple[list[str], int, int]]:
        """All confirmed copies among a block's words, from left to right."""
        done, tried = 0, -1
        for j in range(len(seen) - self.run + 1):
            for i in self.places.get(tuple(lower[j : j + self.run]), ()):
                if j < done or j - i == tried:
                    continue
                tried = j - i
                start = max(done, j - i - self.changes)
                checked = _differences(self.words, seen[start : j - i + len(self.words) + self.changes])
                if checked:
                    done = start + checked[2]
                    yield checked[0], start + checked[1], done

    def told_by(self, after: str) -> str:
        """The licence, given the text from the notice on to the next."""
        if not self.clauses:
            return self.license
        after = " ".join(_WORD.findall(after)).lower()
        return next((license for clause, license in self.clauses if clause in after), self.license)


class _Scanner:
    def __init__(self, notices) -> None:
        self.notices = [_Notice(*notice) for notice in notices]
        setup = {"level": 3, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self.alone = zstandard.ZstdCompressor(**setup)
        self.given = [zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(n.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT), **setup) for _, n in notices]
        wordings = [n.encode() + FILLER for _, n in notices]
        self.least = [LEAST_SAVED * (len(self.alone.compress(n)) - len(c.compress(n))) for n, c in zip(wordings, self.given)]

    def ranked(self, block: str) -> list[tuple[float, int]]:
        """(share of the compressed size saved, notice) of the likely notices, the
        most helpful first."""
        data = block.encode("utf-8", "replace") + FILLER
        alone = len(self.alone.compress(data))
        saved = [alone - len(c.compress(data)) for c in self.given]
        likely = [k for k, (n, least) in enumerate(zip(saved, self.least)) if n >= least]
        return [(saved[k] / alone, k) for k in sorted(likely, key=lambda k: (-saved[k], k))]

    def scan(self, text: str) -> list[dict]:
        found, done = [], 0
        for start, end, until in _blocks(text):
            block = text[start:end]
            places = [m.span() for m in _WORD.finditer(block)]
            seen = [block[a:b] for a, b in places]
            lower = [w.lower() for w in seen]
            taken = np.array([start + a < done for a, _ in places], bool)
            for saved, k in self.ranked(block):
                for changed, first, last in self.notices[k].copies(seen, lower):
                    if not taken[first:last].any() and start + places[first][0] < until:
                        taken[first:last] = True
                        found.append({"license": self.notices[k], "start": start + places[first][0], "end": start + places[last - 1][1], "saved": saved, "changed": changed})
            done = max([done, *(f["end"] for f in found)])
        found.sort(key=lambda f: f["start"])
        for f, stop in zip(found, [*(f["start"] for f in found[1:]), len(text)]):
            f["license"] = f["license"].told_by(text[f["start"] : min(stop, f["end"] + CLAUSES_REACH)])
        return found


def find_licenses(text: Column | str, notices=NOTICES) -> Column:
    """Confirmed notices in each text by place (code points, end exclusive), with
    the compressed size saved and the words that differ. Null texts hold none."""
    scanners = []

    @F.arrow_udf(FOUND)
    def run(texts: pa.Array) -> pa.Array:
        if not scanners:
            scanners.append(_Scanner(notices))
        likely = pc.fill_null(pc.match_substring_regex(texts, MENTIONS), False).to_pylist()
        kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("saved", pa.float64()), ("changed", pa.list_(pa.string()))]))
        return pa.array([scanners[0].scan(t.as_py()) if is_likely else [] for t, is_likely in zip(texts, likely)], kind)

    return run(text)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each licence notice found in a document."""
    return read_documents(spark, data_dir).select("doc_id", F.explode(find_licenses("text")).alias("f")).select("doc_id", "f.*")
