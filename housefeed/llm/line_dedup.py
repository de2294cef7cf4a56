"""Lines that repeat across documents: the first stays, the others go.

Every line is normalised to its words and hashed.  Digests are grouped over the whole corpus, each
task counting its own lines first, and the occurrence of lowest rank (smaller document id, then earlier
line) is the one to keep.  A line in very many documents is therefore one small row per task on its
way to the group, and the join that marks its repeats can be split by Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housefeed.llm.texts import map_texts, read_documents

_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))


def units(text: str, separator: str, min_words: int) -> Iterator[tuple[int, int, bytes]]:
    """``(start, end, digest)`` of the units with enough words; offsets in code points, without separators."""
    start = 0
    for unit in text.split(separator):
        words = unit.encode().translate(_TO_WORDS).split()
        if len(words) >= min_words:
            yield start, start + len(unit), hashlib.blake2b(b" ".join(words), digest_size=16).digest()
        start += len(unit) + len(separator)


def without_repeated_units(documents: DataFrame, separator: str = "\n", min_words: int = 1) -> DataFrame:
    """One row per document: ``doc_id, n_units, n_repeats, n_removed, removed, text_sha256, text``.

    ``n_repeats`` counts the units taken out and ``n_removed`` the bytes that the text lost with them.
    ``removed`` lists their spans, in code points of the source text; ``text`` is what is left.
    ``separator`` ends a unit: a line break for lines, two of them for paragraphs.  Units of fewer than
    ``min_words`` words are never removed; units without a word always stay.  A null text counts
    as empty.
    Rows that share a ``doc_id`` rank by the digest of their text; rows equal in both rank alike, and
    keep or lose the same units.
    """
    def find_units():
        return lambda texts: [(list(units(text, separator, min_words)),) for text in texts]

    keyed = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    found = map_texts(keyed, ["doc_id", "version"], "units array<struct<start: int, end: int, digest: binary>>", find_units)
    ranked = found.select("doc_id", "version", F.explode("units").alias("unit")).select(
        F.col("unit.digest").alias("digest"),
        F.struct("doc_id", "version", F.col("unit.start").alias("start"), F.col("unit.end").alias("end")).alias("place"))
    first = ranked.groupBy("digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("times")).where(
        "times > 1").select(F.col("digest").alias("repeated"), "first")
    repeats = ranked.join(first, F.col("digest") == F.col("repeated")).where("place != first").select(
        F.col("place.doc_id").alias("id"), F.col("place.version").alias("of_version"),
        F.struct("place.start", "place.end").alias("span"))
    spans = repeats.groupBy("id", "of_version").agg(F.array_sort(F.collect_set("span")).alias("removed"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("of_version"))
    cut = keyed.join(spans, same, "left_outer").select(
        "doc_id", "text", F.coalesce("removed", F.expr("CAST(array() AS array<struct<start: int, end: int>>)")).alias("removed"))

    def clean(doc_text: F.Column, removed: F.Column) -> F.Column:
        """What stands between the removed spans, the separators after them left out."""
        step = len(separator)
        starts = F.concat(F.array(F.lit(0)), F.transform(removed, lambda s: s["end"] + step))
        ends = F.concat(F.transform(removed, lambda s: s["start"]), F.array(F.length(doc_text) + step))
        parts = F.zip_with(starts, ends, lambda a, b: F.substring(doc_text, a + 1, F.greatest(b - a, F.lit(0))))
        return F.array_join(parts, "")

    left = F.when(F.size("removed") == 0, F.col("text")).otherwise(clean(F.col("text"), F.col("removed")))
    return cut.withColumn("left", left).select(
        "doc_id", F.size(F.split("text", separator)).cast("long").alias("n_units"),
        F.size("removed").cast("long").alias("n_repeats"),
        (F.octet_length("text") - F.octet_length("left")).cast("long").alias("n_removed"), "removed",
        F.sha2("left", 256).alias("text_sha256"), F.col("left").alias("text"))


def document_line_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines, however short, that stand earlier in the corpus."""
    return without_repeated_units(read_documents(spark, tables_dir))
