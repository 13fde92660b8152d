"""Turn raw documents into token ids for training, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps. ``run`` writes
every stage's result to the shared folder and reads it back for the next one, so a lost
executor repeats no more than the stage it was in.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pesoflow.llm.benchmark_overlap import without_benchmark_documents
from pesoflow.llm.near_duplicates import without_near_duplicates
from pesoflow.llm.personal_data import redact
from pesoflow.llm.quality_rules import good_documents
from pesoflow.llm.shared import stored
from pesoflow.llm.tokenizing import decode_ids, encode_texts


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the base rules or rules learned from the labels reject."""
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark question or answer."""
    return without_benchmark_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode the texts, and decode the ids again for a look at what a model sees."""
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return decode_ids(encode_texts(docs, file), file).drop("text", "n_chars")


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicate removal", drop_copies),
    ("benchmark decontamination", drop_benchmarks),
    ("personal data", hide_personal_data),
    ("token ids", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
