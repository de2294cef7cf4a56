"""Collocations: phrases whose words stand together more often than their parts explain.

Phrases are found by partitioning.  The corpus falls into a few shards, and each is mined completely at a
support lowered in proportion: of the occurrences of a phrase that is frequent overall, at least one shard
must hold its share.  This first pass counts 64-bit fingerprints only, so the many phrases that occur once or
twice cost eight bytes each and never travel as text.  What is frequent in some shard becomes a candidate,
marked in a bitmap of fixed size, and a second pass counts all candidates exactly, by their text, over the
whole corpus.  Fingerprints that collide only add candidates; they change no count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from housefeed.llm.texts import checkpointed, read_documents, text_bytes, text_slices

LONGEST = 3
SHARDS = 4
BITMAP_BITS = 27  # 16 MB, whatever the size of the corpus
SLICE_BYTES = 8 << 20
BUCKET_BYTES = 8 << 20
UNKNOWN_LANGUAGE = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORD, _SPACE, _BREAK = range(3)
_KIND = np.full(256, _WORD, np.uint8)
_KIND[list(b" \t")] = _SPACE
_KIND[list(b".,;:!?\n\v\f\r")] = _BREAK
_MIX = [np.uint64(m) for m in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


@dataclass(frozen=True)
class Words:
    """The words of some texts in order: numbers into ``vocabulary``, and the piece that each word stands in."""

    vocabulary: pa.Array
    numbers: np.ndarray
    pieces: np.ndarray

    def phrases(self, length: int) -> np.ndarray:
        """Where phrases of ``length`` words start: all in one piece."""
        starts = max(len(self.numbers) - length + 1, 0)
        return np.flatnonzero(self.pieces[:starts] == self.pieces[length - 1:length - 1 + starts])


def words_of(texts: pa.Array) -> Words:
    """The words of ``texts``, A to Z in lower case.  Pieces end at punctuation, line breaks and ends of texts."""
    data, offsets = text_bytes(texts)
    data = _LOWER[data]
    kind = _KIND[data]
    inside = kind == _WORD
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    letters = data[inside]
    places = np.append((np.cumsum(inside) - 1)[starts], len(letters)).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(places), pa.py_buffer(letters)])
    coded = words.dictionary_encode()
    # Both terms never fall, so their sum is equal only within one piece of one text.
    pieces = np.cumsum(kind == _BREAK)[starts] + np.searchsorted(offsets, starts, "right")
    return Words(coded.dictionary, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), pieces)


def fingerprints(words: Words, starts: np.ndarray, length: int, seed: np.ndarray) -> np.ndarray:
    """64-bit fingerprints of phrases; ``seed`` holds those of the vocabulary."""
    mixed = np.full(len(starts), length, np.uint64)
    for place in range(length):
        mixed = (mixed ^ seed[words.numbers[starts + place]]) * _MIX[place]
        mixed ^= mixed >> np.uint64(32)
    return mixed * _MIX[0]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Words, np.ndarray]]:
    """Language, words and fingerprints of the vocabulary, for slices of the texts."""
    for batch in batches:
        for part in text_slices(batch, limit=SLICE_BYTES):
            languages = part.column("lang")
            for language in pc.unique(languages).to_pylist():
                words = words_of(part.column("text").filter(pc.equal(languages, language)))
                salt = xxhash.xxh3_64_intdigest(language.encode())
                seed = np.fromiter((xxhash.xxh3_64_intdigest(w, salt) for w in words.vocabulary.to_pylist()), np.uint64,
                                   len(words.vocabulary))
                yield language, words, seed


def _counted(values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values and the sums of their counts."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    heads = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.empty(0, np.int64)
    return values[heads], np.add.reduceat(counts[order], heads) if len(heads) else counts


def _shard_bitmap(texts: DataFrame, min_count: int, shards: int) -> np.ndarray:
    """A bitmap by the leading bits of fingerprints, set where a shard has a phrase often enough."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bucket_bits = min(max(math.ceil(math.log2(size / BUCKET_BYTES + 1)), 4), BITMAP_BITS - 3)
    support = math.ceil(min_count / shards)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fingerprints and counts of a slice's phrases, cut by leading bits."""
        shard = TaskContext.get().partitionId() % shards
        for _, words, seed in _by_language(batches):
            found = np.concatenate([fingerprints(words, words.phrases(n), n, seed) for n in range(1, LONGEST + 1)])
            found, counts = np.unique(found, return_counts=True)
            counts = np.minimum(counts, support).astype(np.uint32)
            cuts = np.searchsorted(found >> np.uint64(64 - bucket_bits), np.arange(2 ** bucket_bits + 1, dtype=np.uint64))
            filled = np.flatnonzero(np.diff(cuts))
            yield pa.RecordBatch.from_arrays([
                pa.array(filled, pa.int32()), pa.array(np.full(len(filled), shard), pa.int32()),
                pa.array([found[cuts[b]:cuts[b + 1]].tobytes() for b in filled], pa.binary()),
                pa.array([counts[cuts[b]:cuts[b + 1]].tobytes() for b in filled], pa.binary())], names=["bucket", "shard", "found", "counts"])

    def mark(rows: pd.DataFrame) -> pd.DataFrame:
        """The part of the bitmap that belongs to one bucket."""
        bits = np.zeros(2 ** (BITMAP_BITS - bucket_bits), bool)
        for _, of_shard in rows.groupby("shard"):
            values, counts = _counted(np.frombuffer(b"".join(of_shard["found"]), np.uint64),
                                      np.frombuffer(b"".join(of_shard["counts"]), np.uint32).astype(np.int64))
            frequent = values[counts >= support]
            bits[(frequent >> np.uint64(64 - BITMAP_BITS)) & np.uint64(len(bits) - 1)] = True
        return pd.DataFrame({"bucket": [rows["bucket"].iloc[0]], "bits": [np.packbits(bits).tobytes()]})

    parts = texts.mapInArrow(emit, "bucket int, shard int, found binary, counts binary").groupBy("bucket").applyInPandas(
        mark, "bucket int, bits binary").collect()  # the bitmap, 16 MB in all
    bitmap = np.zeros(2 ** (BITMAP_BITS - 3), np.uint8)
    width = 2 ** (BITMAP_BITS - bucket_bits - 3)
    for row in parts:
        bitmap[row["bucket"] * width:(row["bucket"] + 1) * width] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def phrase_counts(documents: DataFrame, min_count: int = 10, shards: int = SHARDS) -> DataFrame:
    """``lang, phrase, words, f`` of all words and phrases of up to three words that occur ``min_count`` times.

    Counts are per language.  One more row per language, with no phrase, has the number of all its words.
    """
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                             F.coalesce("text", F.lit("")).alias("text"))
    bitmap = texts.sparkSession.sparkContext.broadcast(_shard_bitmap(texts, min_count, shards))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Candidates with their counts in a slice."""
        marked = bitmap.value
        for language, words, seed in _by_language(batches):
            texts_found, lengths, counts = [pa.nulls(1, pa.large_binary())], [np.zeros(1, np.int64)], [np.array([len(words.numbers)])]
            for length in range(1, LONGEST + 1):
                starts = words.phrases(length)
                place = fingerprints(words, starts, length, seed) >> np.uint64(64 - BITMAP_BITS)
                starts = starts[(marked[place >> np.uint64(3)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8))) & 1 == 1]
                # Number the phrases pair by pair, so that no product grows beyond 64 bits.
                key, firsts = words.numbers[starts], None
                for step in range(1, length):
                    key = np.unique(key, return_inverse=True)[1] * len(words.vocabulary) + words.numbers[starts + step]
                _, firsts, times = np.unique(key, return_index=True, return_counts=True)
                parts = [words.vocabulary.take(pa.array(words.numbers[starts[firsts] + step])) for step in range(length)]
                texts_found.append(parts[0] if length == 1 else pc.binary_join_element_wise(
                    *parts, pa.scalar(b" ", pa.large_binary())))
                lengths.append(np.full(len(firsts), length))
                counts.append(times)
            phrases = pa.concat_arrays(texts_found).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(phrases), pa.string()), phrases,
                 pa.array(np.concatenate(lengths), pa.int32()), pa.array(np.concatenate(counts), pa.int64())],
                names=["lang", "phrase", "words", "f"])

    found = texts.mapInArrow(count, "lang string, phrase string, words int, f long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("f").alias("f")).where(
        (F.col("f") >= min_count) | F.col("phrase").isNull())


def _score(a: str, left: str, right: str) -> Column:
    """floor(1000000 * a * a / (left * right)), in decimals of 38 digits, so exact for counts below 10^15."""
    def wide(name: str) -> str:
        return f"CAST({name} AS DECIMAL(15, 0))"

    return F.expr(f"CAST(1000000 AS DECIMAL(7, 0)) * ({wide(a)} * {wide(a)}) DIV ({wide(left)} * {wide(right)})")


def _part(first: str, count: str) -> Column:
    """``count`` words of a phrase from word number ``first`` on."""
    return F.expr(f"array_join(slice(split(phrase, ' '), {first}, {count}), ' ')")


def collocations(documents: DataFrame, top: int = 2000, min_count: int = 10, absorbed_percent: int = 50,
                 shards: int = SHARDS) -> DataFrame:
    """The best ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase of two or three words is a candidate if it occurs ``min_count`` times or more: ``a``.  Its score is
    a million times a * a / (l * r), where l and r count the parts on both sides of the cut that gives the
    lowest score.  ``n`` is the number of words in the language.  A candidate within a longer one that makes up
    ``absorbed_percent`` of its occurrences goes.  A null text counts as empty, a null language as ``und``;
    repeated documents count each time.  No documents, or none with a frequent phrase, give no rows.
    """
    counts = checkpointed(phrase_counts(documents, min_count, shards))
    known = counts.where("phrase IS NOT NULL")
    candidates = known.where("words > 1")

    cuts = candidates.select("lang", "phrase", "words", F.col("f").alias("a"),
                             F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part("1", "k").alias("left"), _part("k + 1", "words - k").alias("right"))
    lefts = known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    rights = known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    scored = cuts.join(lefts, ["lang", "left"]).join(rights, ["lang", "right"]).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct(_score("a", "l", "r").alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.where("words > 2").select("lang", F.col("f").alias("longer"), F.explode(F.array(
        _part("1", "words - 1"), _part("2", "words - 1"))).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))

    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = counts.where("phrase IS NULL").select("lang", F.col("f").alias("n"))
    return kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 best collocations of every language in the documents."""
    return collocations(read_documents(spark, tables_dir))
