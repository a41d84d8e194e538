"""Prepares documents for training a language model.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame; all
but the last keep the columns of documents.  ``run`` writes every stage's
result to the shared folder and reads it back for the next, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.checkpoints import checkpoint_dir
from shelfwise.llm import bpe, decontaminate, language, pii, simhash
from shelfwise.llm.queries import learnable
from shelfwise.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    dictionaries = language.learn_dictionaries(docs.where(learnable()))
    return docs.where(language.language(dictionaries)(F.col("text")).accepted)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return docs.where(F.size(decontaminate.leaks(read_table(spark, root, "benchmark"), F.col("text"))) == 0)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    text = pii.masked(pii.learn(docs))(F.col("text"))
    return docs.withColumns({"text": text}).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenised(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' token ids in place of their texts."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return docs.select("doc_id", "lang", "source", bpe.encode(ranks)(F.col("text")).alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("personal data", without_personal_data),
    ("tokens", tokenised),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
