from __future__ import annotations

import numpy as np

from cohortwise.llm.licenses import BLOCK, NOTICES, _Scanner, document_licenses, find_licenses


_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
_BSD_2 = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 *
 * 1. Redistributions of source code must retain the above copyright notice, this
 *    list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice,
 *    this list of conditions and the following disclaimer in the documentation
 *    and/or other materials provided with the distribution."""
_BSD_3 = _BSD_2 + """
 * 3. Neither the name of Example Inc. nor the names of its contributors may be
 *    used to endorse or promote products derived from this software without
 *    specific prior written permission."""
_MPL = """# This Source Code Form is subject to the terms of the Mozilla Public
# License, v. 2.0. If a copy of the MPL was not distributed with this
# file, You can obtain one at https://mozilla.org/MPL/2.0/."""


def test_wrapped_notices_and_those_that_open_alike(spark):
    texts = {
        0: _MIT, 1: _BSD_2, 2: _BSD_3, 3: _MPL, 4: " ".join(_BSD_2.replace(" *", "").split()), 5: _BSD_2.split(":")[0],
        6: "Released under the MIT License.\n\nOther parts:\n" + _BSD_2 + "\n\n" + _BSD_3,
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: [f.license for f in r.found] for r in docs.select("doc_id", find_licenses("text").alias("found")).collect()}
    assert got == {
        0: ["MIT"], 1: ["BSD-2-Clause"], 2: ["BSD-3-Clause"], 3: ["MPL-2.0"], 4: ["BSD-2-Clause"], 5: ["BSD-2-Clause OR BSD-3-Clause"],
        6: ["MIT", "BSD-2-Clause", "BSD-3-Clause"],
    }


def test_every_copy_of_a_notice_is_found(spark):
    """Copies close together in a text without line breaks."""
    notice = "Released under the MIT License."
    text = " some words between ".join([notice] * 5 + ["All rights reserved."] * 2 + [notice])
    found = spark.createDataFrame([(text,)], "text string").select(find_licenses("text").alias("found")).first().found
    assert [text[f.start : f.end] + "." for f in found] == [notice] * 5 + ["All rights reserved."] * 2 + [notice]


_GPL = """/* This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation; either version 2 of the License, or
 * (at your option) any later version. */"""
_ISC = """// Permission to use, copy, modify, and distribute this software for any
// purpose with or without fee is hereby granted, provided that the above
// copyright notice and this permission notice appear in all copies."""


def test_headers_and_identifier_lines(spark):
    affero = _GPL.replace("GNU General", "GNU Affero General").replace("version 2", "version 3").replace("program", "library")
    texts = {
        0: _GPL, 1: _ISC, 2: affero, 3: "# SPDX-License-Identifier: MIT\nimport os", 4: "// SPDX-License-Identifier: GPL-3.0-or-later",
        5: "                Apache License\n          Version 2.0, January 2004\n   http://www.apache.org/licenses/", 6: "SPDX-License-Identifier: OwnLicense-7",
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: [f.license for f in r.found] for r in docs.select("doc_id", find_licenses("text").alias("found")).collect()}
    assert got == {0: ["GPL-2.0"], 1: ["ISC"], 2: ["AGPL-3.0"], 3: ["MIT"], 4: ["GPL-3.0"], 5: ["Apache-2.0"], 6: []}


def test_compression_keeps_every_notice_that_a_block_holds():
    """Each notice among made-up words: it must be a candidate, and few others are."""
    rng, scanner, candidates = np.random.default_rng(2), _Scanner(NOTICES), []
    word = lambda: "".join(rng.choice(list("abcdefghilmnoprstu"), rng.integers(2, 9)))
    for k, (_, wording) in enumerate(NOTICES):
        for size in (0, 4, 120):
            words = [word() for _ in range(size)]
            ranked = [n for _, n in scanner.ranked(" ".join([*words[: size // 2], wording, *words[size // 2 :]]))]
            assert k in ranked, wording
            candidates.append(len(ranked))
    assert np.mean(candidates) < len(NOTICES) / 2


def test_many_mentions_without_a_gap_are_read_in_bounded_blocks(spark):
    notices = ["Released under the MIT License.", "Licensed under CC BY 4.0.", _ISC]
    text = " a license of some kind ".join(notices[i % 3] for i in range(6 * BLOCK // 100))
    (row,) = spark.createDataFrame([(text,)], "text string").select(find_licenses("text").alias("found")).collect()
    assert [f.license for f in row.found] == [("MIT", "CC-BY-4.0", "ISC")[i % 3] for i in range(6 * BLOCK // 100)]
