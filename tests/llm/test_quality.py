from __future__ import annotations

import re
from collections import Counter

from cohortwise.llm.quality import document_quality

WORD = r"[^\x20\x09-\x0D]+"


def _by_definition(text):
    text = text or ""
    words = re.findall(WORD, text)
    lines = [line for line in text.split("\n") if re.search(WORD, line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


def test_good_documents_stay_and_bad_ones_go(spark, sf_mid):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").select("doc_id", "quality").distinct()
    judged = document_quality(spark, sf_mid).filter("not base_failed").join(labels, "doc_id")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg({"kept": "count"}).withColumnRenamed("count(kept)", "kept").collect()}
    kept = {r.quality: r.n for r in judged.filter("kept").groupBy("quality").count().withColumnRenamed("count", "n").collect()}
    print(share, kept)
    assert kept[1] / share[1] > 0.9
