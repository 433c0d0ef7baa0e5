"""From raw documents to training tokens, in five stages.

Each stage reads all that the one before it kept: low-quality documents go, then
near copies, then passages that earlier documents have; sources are mixed to
their target weights, and the texts are cut into tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.merge_dropout import tokenize_documents
from shelfmark.llm.minhash import drop_near_duplicates
from shelfmark.llm.mixing import mix_documents
from shelfmark.llm.quality import keep_good_documents
from shelfmark.llm.substrings import drop_repeated_passages
from shelfmark.session import run_dir

STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixture", mix_documents),
    ("tokens", tokenize_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; returns the tokens.

    Every stage's result is written to the shared folder and read again, so a lost
    executor costs at most the stage that is running.
    """
    docs, written = spark.read.parquet(f"{folder}/documents.parquet"), run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = os.path.join(written, f"{number}-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
