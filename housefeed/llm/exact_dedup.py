"""Exact duplicates, found by reading as little of the texts as possible.

Groups are refined step by step: documents of equal length first, of those the ones whose opening
characters hash alike, and only in groups that still have two members is the whole text read and
hashed.  Texts are equal when they are identical after lower-casing A to Z.  Groups are counted before
they are shuffled, and only ids and hashes are, so that a text with very many copies stays cheap.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from housefeed.llm.texts import read_documents

OPENING = 256


def normalised(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def _sharing(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows that share ``key`` with another row."""
    shared = rows.groupBy(*key).count().where("count > 1").select(*[F.col(k).alias(f"shared_{k}") for k in key])
    same = [F.col(k) == F.col(f"shared_{k}") for k in key]
    return rows.join(shared, same, "left_semi")


def _open_ids(documents: DataFrame) -> DataFrame:
    """``open_id`` of the documents that share both length and opening with another."""
    openings = documents.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).alias("size"),
                                F.xxhash64(normalised(F.substring(F.coalesce("text", F.lit("")), 1, OPENING))).alias("opening"))
    return _sharing(_sharing(openings, ["size"]), ["size", "opening"]).select(F.col("doc_id").alias("open_id")).distinct()


def exact_duplicates(documents: DataFrame, digest_all: bool = False) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Of equal texts the row with the largest ``doc_id`` stays, and a null ``doc_id`` is the smallest; of
    rows that repeat both id and text one stays.  A null text counts as empty.  ``text_sha256`` is null
    for texts that an earlier step has shown to be unique, unless ``digest_all`` asks for every digest.
    """
    ids = _open_ids(documents)
    is_open = F.col("doc_id").eqNullSafe(F.col("open_id"))
    digest = F.sha2(normalised(F.col("text")), 256).alias("text_sha256")
    if digest_all:  # a column of the result, whatever the steps before have shown
        digests = documents.select("doc_id", digest)
        refined, alone = (digests.join(ids, is_open, how) for how in ("left_semi", "left_anti"))
    else:
        refined = documents.select("doc_id", "text").join(ids, is_open, "left_semi").select("doc_id", digest)
        alone = documents.select("doc_id").join(ids, is_open, "left_anti").withColumn(
            "text_sha256", F.lit(None).cast("string"))
    rows = refined.groupBy("doc_id", "text_sha256").agg(F.count(F.lit(1)).alias("rows"))
    groups = rows.groupBy(F.col("text_sha256").alias("group")).agg(
        F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size"))
    copies = rows.join(groups, F.col("text_sha256") == F.col("group")).select(
        "*", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("copy"))
    return copies.select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        "text_sha256").unionByName(alone.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
                                                F.lit(True).alias("kept"), "text_sha256"))


def without_exact_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group of equal texts, all columns as they were.

    The row with the largest ``doc_id`` stays.  Only texts that share length and opening with another are digested.
    """
    rows = documents.select(documents["doc_id"].alias("id"),
                            F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("document"))
    ids = _open_ids(documents)
    is_open = F.col("id").eqNullSafe(F.col("open_id"))
    kept = rows.join(ids, is_open, "left_semi").groupBy(F.sha2(normalised(F.col("document.text")), 256)).agg(
        F.max_by("document", F.struct("id")).alias("document"))
    return rows.join(ids, is_open, "left_anti").select("document").unionByName(kept.select("document")).select("document.*")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(read_documents(spark, tables_dir), digest_all=True)
