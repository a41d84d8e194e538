"""Each corpus job as a function of (spark, folder of <table>.parquet files)."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.checkpoints import checkpoint_dir
from shelfwise.llm import bpe, decontaminate, html_text, language, neighbours, pii, repeats, simhash, token_files, toxicity
from shelfwise.tables import read_table


def _remainder() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5


def held_out() -> Column:
    """True for the fifth of the documents, by a checksum of the id, that shows how well a model does."""
    return F.coalesce(_remainder() == 0, F.lit(False))


def learnable() -> Column:
    """True for the rows that models learn from: those with an id that are not held out."""
    return F.coalesce(_remainder() != 0, F.lit(False))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate component."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's language, by dictionaries learnt from the rows that are not held out."""
    docs = read_table(spark, root, "documents")
    found = language.identify_languages(docs, language.learn_dictionaries(docs.where(learnable())))
    return found.select("doc_id", held_out().alias("held_out"), F.col("lang").alias("lang_pred"), "score", "accepted")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every document's token count, and checksums of its token ids and of the text decoded from them.

    The ranks come from the multilingual file in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = read_table(spark, root, "documents").select("doc_id", bpe.encode(ranks)(F.col("text")).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(ranks)(F.col("ids")), 256).alias("decoded_sha256"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return neighbours.nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return decontaminate.contaminated(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Every document's personal data: counts by kind, a checksum of the pattern spans, and all spans."""
    docs = read_table(spark, root, "documents")
    found = docs.select("doc_id", pii.personal_data(pii.learn(docs))(F.col("text")).alias("f"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("f.base", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    counts = map(number, pii.KINDS)
    return found.select("doc_id", *counts, F.sha2(listed("f.base"), 256).alias("base_sha256"), listed("f.spans").alias("spans"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text and its length."""
    texts = html_text.extract_text(read_table(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learnt from labelled documents that are not held out."""
    docs = read_table(spark, root, "documents")
    model = toxicity.learn(docs, read_table(spark, root, "labels").where(learnable()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 200-byte strings that occur more than once: sizes and a checksum of what is left."""
    left = repeats.without_repeats(read_table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Every document's ids as read back from compressed token files: where they start, how many, their checksum.

    The tokenizer is the word BPE in the folder that TOKENIZER_DIR names; id 2
    ends each document.  The files stay in the checkpoint folder.
    """
    tokenizer = token_files.read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path = f"{checkpoint_dir(spark)}/token-files-{uuid.uuid4().hex}"
    encoded = read_table(spark, root, "documents").select("doc_id", token_files.tokens(tokenizer, end_id=2)(F.col("text")).alias("ids"))
    token_files.write_token_files(encoded, path)
    return token_files.read_token_files(spark, path, with_ids=False).withColumnRenamed("n_ids", "n_tokens")
