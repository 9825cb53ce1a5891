from __future__ import annotations

import re
import zlib

from pyspark.sql import functions as F

from cohortwise.llm.language_id import document_languages, make_codewords


def test_held_out_accuracy(spark, sf_mid):
    lang = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    held = document_languages(spark, sf_mid).filter("held_out").join(lang, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_codewords_differ_in_several_bits():
    for n in (2, 3, 5, 6, 20):
        code = make_codewords(n)
        apart = [(code[a] != code[b]).sum() for a in range(n) for b in range(a)]
        assert min(apart) >= min(code.shape[1], 2 ** max(0, min(n, 5) - 2))
