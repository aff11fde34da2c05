"""Turn raw documents into token ids for training, one written stage after the other.

Poor texts go first, so that later stages have less to do. Then one document
of each group of near duplicates stays, documents with benchmark items go,
secrets are blotted out, and what is left is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickstar.llm import bpe, decontamination, near_duplicates, quality, secrets
from pickstar.llm.tables import read_table
from pickstar.session import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; rows without an id stay."""
    scored = quality.score_quality(docs, read_table(spark, folder, "labels"), F.lit(True))
    # Written first, so that Spark knows the size of the list and broadcasts it where it is small.
    rejected = materialize(scored.where("score < 0.5").select("doc_id").distinct(), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return near_duplicates.keep_first_of_component(docs).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also an edited one."""
    return decontamination.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def blot_out_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials inside the texts, and keep the stated lengths right."""
    clean = secrets.redact_secrets(docs)
    return clean.withColumn("n_chars", F.length("text").cast(dict(docs.dtypes)["n_chars"])) if "n_chars" in docs.columns else clean


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    tokenizer = bpe.read_tokenizer()
    return bpe.encode_and_decode(docs, tokenizer)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", blot_out_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written before the next one starts."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
