"""From raw documents to training tokens, in five stages.

Each stage works on all documents that the one before it kept.  Stages that only choose documents
return the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from housefeed.llm.byte_bpe import encode_documents, vocabulary
from housefeed.llm.exact_dedup import without_exact_duplicates
from housefeed.llm.language_id import in_a_known_language
from housefeed.llm.near_dedup import without_near_duplicates
from housefeed.llm.source_mix import mixed_documents
from housefeed.llm.texts import checkpoint_folder, read_documents


def known_languages(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; text without letters goes."""
    return in_a_known_language(documents, vocabulary())


def distinct_texts(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_duplicates(documents)


def distinct_contents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(documents)


def mixed_sources(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in the wanted proportions of their sources, some of them twice."""
    return mixed_documents(documents)


def tokens(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document."""
    return encode_documents(documents, vocabulary())


STAGES = [
    ("language identification", known_languages),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("source mix", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; what each returns is stored in the shared checkpoint folder."""
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    documents = read_documents(spark, tables_dir)
    for place, (_, stage) in enumerate(STAGES):
        stored = f"{folder}/{place}"
        stage(spark, documents, tables_dir).write.parquet(stored)
        documents = spark.read.parquet(stored)
    return documents
