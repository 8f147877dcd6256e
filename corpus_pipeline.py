"""Preparation of a training corpus from the ``documents`` table, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before it kept. Its result is written as Parquet and read again as the
next stage's documents.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm import bpe, jaccard_join, mixing, quality_model, secrets
from crawlframe.llm.storage import stored
from crawlframe.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality_model.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked at 80 percent of common five-word runs."""
    return jaccard_join.keep_one_per_group(docs, words=5, percent=80)


def documents_without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return secrets.mask_secrets(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document once, and documents of smaller sources again until their source reaches its weight.

    The rows come in the order of the mixture, so every file holds the sources at their weights.
    """
    packed = docs.select("doc_id", "source", "text", F.struct("*").alias("document"))
    mixed = mixing.mix_sources(packed, max_repeats=2.0).select("document", "mix_place")
    return mixed.repartitionByRange("mix_place").sortWithinPartitions("mix_place").select("document.*")


def token_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text they decode to."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("secret scans", documents_without_secrets),
    ("mixing sources to target weights", mixed_documents),
    ("BPE encoding and decoding", token_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
