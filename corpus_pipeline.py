"""Preparing a text corpus for training: every stage filters or rewrites what the
stages before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortwise.llm.blocks import read_documents
from cohortwise.llm.decontamination import drop_contaminated
from cohortwise.llm.language_id import keep_identified
from cohortwise.llm.near_duplicates import keep_first_of_group
from cohortwise.llm.personal_data import mask_documents
from cohortwise.llm.pieces import encode_stage
from cohortwise.session import scratch_path

#: (name, function of the session, the documents so far and the data folder), in order.
STAGES = [
    ("language_id", keep_identified),
    ("near_duplicates", keep_first_of_group),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_documents),
    ("pieces", encode_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table. Each stage's result is written to
    the shared scratch folder, so a lost executor never sets the work back by
    more than a stage."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
