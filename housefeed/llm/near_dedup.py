"""Near-duplicate documents by weighted MinHash: signatures, banded joining, and linked groups.

A text is the weighted set of its runs of five words; the weight is how often a run occurs.  Darts are
thrown at a board on which every element owns a region as wide as its weight, level by level of rank.
Which darts land where depends on the element alone, so two texts see the same darts where their sets
agree.  Each coordinate of the signature keeps its earliest dart; two signatures agree in a coordinate
with the probability of the sets' weighted Jaccard similarity.  A text takes a few thousand darts,
however many coordinates times elements it has.

Texts with the same signature are one node.  Nodes that agree in a band of coordinates meet in a
bucket, where each is first compared with the least and the greatest node there; a chain of links is
enough to join alike nodes, so this settles most of a bucket with about two comparisons for each node.
Where nodes of a bucket are still in different groups, all pairs across groups are compared, in blocks
of bounded size.  No two alike nodes that share a band therefore end in different groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from housefeed.llm.components import connected_components
from housefeed.llm.grams import joined, mix
from housefeed.llm.texts import checkpointed, keep_documents, map_texts, read_documents

SHINGLE = 5
COORDINATES = 256
BANDS = 32
PARTS = 16
BLOCK = 512  # so many nodes of a bucket are compared with as many others at a time
SIMILARITY = 0.8
FIRST_LEVEL = 2.0 ** -20
LEVELS = 40
UNSET = np.uint64(2**64 - 1)

# ASCII letters become lower case, every other ASCII character but a digit becomes a space.
_TO_WORDS = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                      for b in range(256)], np.uint8)
_LETTER_HASHES = mix(np.arange(1, 64 * 256 + 1, dtype=np.uint64))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word of all texts, and the text it is in."""
    raws = [text.encode() for text in texts]
    data = _TO_WORDS[np.frombuffer(b" ".join([*raws, b""]), np.uint8)]
    ends = np.cumsum([len(raw) + 1 for raw in raws])
    letter = data != 32
    start = np.flatnonzero(letter & ~np.concatenate([[False], letter[:-1]]))
    if not len(start):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    size = np.diff(np.append(start, len(data)))
    place = (np.arange(start[0], len(data)) - np.repeat(start, size)) & 63
    hashes = np.where(letter[start[0]:], _LETTER_HASHES[place * 256 + data[start[0]:]], np.uint64(0))
    return mix(np.add.reduceat(hashes, start - start[0])), np.searchsorted(ends, start, "right")


def elements(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The unit-wide regions of all texts, and their texts.

    A run of words that occurs w times owns w regions.  A text of fewer words is one run; a text
    without a word has none.
    """
    words, text = word_hashes(texts)
    many = np.bincount(text, minlength=len(texts)) >= SHINGLE
    long_ = many[text]
    runs, owner = words[long_], text[long_]
    if len(runs):
        whole = owner[SHINGLE - 1:] == owner[:len(owner) - SHINGLE + 1]
        shingle = runs[:len(runs) - SHINGLE + 1]
        for i in range(1, SHINGLE):
            shingle = joined(shingle, runs[i:len(runs) - SHINGLE + 1 + i])
        runs, owner = shingle[whole], owner[:len(whole)][whole]
    short: dict[int, np.uint64] = {}
    for word, i in zip(words[~long_], text[~long_].tolist(), strict=True):
        short[i] = joined(np.array([short.get(i, np.uint64(1))]), np.array([word]))[0]
    runs = np.concatenate([runs, np.array(list(short.values()), np.uint64)])
    owner = np.concatenate([owner, np.array(list(short), np.int64)])
    own = joined(runs, owner.astype(np.uint64))
    ordered = np.sort(own)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if len(twice):  # the second, third and further region of one element
        at = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own)
        at = at[np.argsort(own[at], kind="stable")]
        new = np.append(True, own[at][1:] != own[at][:-1])
        nth = np.arange(len(at)) - np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))
        runs[at] = np.where(nth > 0, joined(runs[at], nth.astype(np.uint64)), runs[at])
    return runs, owner


def _dart_counts(mean: float) -> np.ndarray:
    """Bounds on a 64-bit hash: as many as it reaches, so many darts land (a Poisson number)."""
    most = int(mean + 12 * mean ** 0.5 + 12)
    n = np.arange(most)
    below = np.cumsum(np.exp(n * np.log(mean) - mean - np.cumsum(np.log(np.maximum(n, 1)))))
    return (np.minimum(below[below < 1 - 2.0 ** -50], 1 - 2.0 ** -50) * 2.0 ** 64).astype(np.uint64)


# The ranks of level 0 reach from 0 to FIRST_LEVEL, and each further level doubles the reach.
_COUNTS = [_dart_counts(COORDINATES * FIRST_LEVEL * 2.0 ** max(0, level - 1)) for level in range(LEVELS - 8)]


def signatures(texts: list[str]) -> list[bytes | None]:
    """COORDINATES 16-bit values for each text, or none for a text without a word."""
    element, owner = elements(texts)
    earliest = np.full((len(texts), COORDINATES), UNSET)
    some = np.bincount(owner, minlength=len(texts)) > 0
    for level, bounds in enumerate(_COUNTS):
        thrown = joined(element, np.full(1, level, np.uint64))
        hit = np.flatnonzero(thrown >= bounds[0])
        count = np.searchsorted(bounds, thrown[hit], "right")
        nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        dart = joined(np.repeat(thrown[hit], count), nth.astype(np.uint64))
        coordinate = np.repeat(owner[hit], count) * COORDINATES + (dart >> np.uint64(56)).astype(np.int64)
        rank = np.uint64(level << 56) | dart & np.uint64(2**56 - 1)
        np.minimum.at(earliest.reshape(-1), coordinate, rank)
        open_ = (earliest == UNSET).any(1) & some
        if not open_.any():
            break
        stay = open_[owner]
        element, owner = element[stay], owner[stay]
    values = (mix(earliest) >> np.uint64(48)).astype("<u2")
    return [row.tobytes() if full else None for row, full in zip(values, some, strict=True)]


def _alike(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """``node, leader, alike`` for each pair."""
    def compare(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            one, two = (np.frombuffer(b"".join(part[c]), "<u2").reshape(-1, COORDINATES) for c in ("one", "two"))
            yield pd.DataFrame({"node": part["node"], "leader": part["leader"], "alike": (one == two).mean(1) >= least})

    ones = nodes.select(F.col("node").alias("id_one"), F.col("signature").alias("one"))
    twos = nodes.select(F.col("node").alias("id_two"), F.col("signature").alias("two"))
    both = pairs.join(ones, F.col("node") == F.col("id_one")).join(twos, F.col("leader") == F.col("id_two"))
    return both.select("node", "leader", "one", "two").mapInPandas(compare, "node long, leader long, alike boolean")


def _meetings(nodes: DataFrame) -> DataFrame:
    """``bucket, node, members`` for nodes that share a band with others."""
    width = 2 * COORDINATES // BANDS
    buckets = nodes.select("node", F.explode(F.expr(
        f"transform(sequence(0, {BANDS - 1}), b -> xxhash64(b, substring(signature, 1 + {width} * b, {width})))"))
        .alias("bucket"))
    shared = buckets.groupBy(F.col("bucket").alias("of")).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    return checkpointed(buckets.join(shared, F.col("bucket") == F.col("of")).select("bucket", "node", "members"))


def _links(meetings: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """``node, leader`` for alike nodes, one of them at an end of a bucket or of its part."""
    buckets = meetings.select("bucket", "node", F.pmod(F.xxhash64("node"), F.lit(PARTS)).alias("part"))
    # Every node meets the first and the last of its part of the bucket, and the parts' firsts meet each other's first.
    part = Window.partitionBy("bucket", "part")
    whole = Window.partitionBy("bucket")
    heads = buckets.groupBy("bucket", "part").agg(F.min("node").alias("node"))
    crowded = buckets.withColumns({"first": F.min("node").over(part), "last": F.max("node").over(part)}).where("first < last")
    pairs = [crowded.where("node > first").select("node", F.col("first").alias("leader")),
             crowded.where("node < last").select("node", F.col("last").alias("leader"))]
    for end in (F.min, F.max):
        met = heads.withColumn("leader", end("node").over(whole)).where("node != leader")
        pairs.append(met.select("node", "leader"))
    met = reduce(DataFrame.unionByName, pairs).select(
        F.greatest("node", "leader").alias("node"), F.least("node", "leader").alias("leader")).distinct()
    return _alike(met, nodes, least).where("alike").select("node", "leader")


def _missed_links(meetings: DataFrame, nodes: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """``one, two`` for groups that hold alike nodes of the same bucket.

    The largest group of a bucket needs no comparison within itself, so only the other nodes meet all.
    """
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        signature = np.frombuffer(b"".join(block["signature"]), "<u2").reshape(-1, COORDINATES)
        group, asks = block["group"].to_numpy(), block["asks"].to_numpy()
        met, met_group = signature[~asks], group[~asks]
        found = {(one, two) for one, row in zip(group[asks].tolist(), signature[asks], strict=True)
                 for two in met_group[(met == row).mean(1) >= least].tolist() if one != two}
        return pd.DataFrame(sorted(found), columns=["one", "two"], dtype="int64")

    # In a bucket of two, both have been compared.
    placed = checkpointed(meetings.where("members > 2").join(groups, F.col("node") == F.col("member"), "left_outer").select(
        "bucket", "node", "members", F.coalesce("component", "node").alias("group")))
    mixed = placed.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("size")).groupBy(F.col("bucket").alias("of")).agg(
        F.max(F.struct("size", "group")).alias("largest"), F.count(F.lit(1)).alias("groups")).where("groups > 1")
    open_ = placed.join(mixed, F.col("bucket") == F.col("of")).withColumns({
        "asking": F.ceil((F.col("members") - F.col("largest.size")) / BLOCK), "asked": F.ceil(F.col("members") / BLOCK)})

    def dealt(own: str, other: str) -> F.Column:
        """A node's own block, with each block of the other side."""
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col(other) - 1), lambda i: F.struct(
            F.pmod(F.xxhash64("node"), F.col(own)).alias(own), i.alias(other)))

    asks = open_.where(F.col("group") != F.col("largest.group")).select(
        "bucket", "node", "group", F.lit(True).alias("asks"), F.explode(dealt("asking", "asked")).alias("block"))
    asked = open_.select("bucket", "node", "group", F.lit(False).alias("asks"), F.explode(dealt("asked", "asking")).alias("block"))
    both = asks.select("*", "block.asking", "block.asked").drop("block").unionByName(
        asked.select("*", "block.asking", "block.asked").drop("block"))
    signed = both.join(nodes.select(F.col("node").alias("id"), "signature"), F.col("node") == F.col("id"))
    return signed.select("bucket", "asking", "asked", "asks", "group", "signature").groupBy(
        "bucket", "asking", "asked").applyInPandas(compare, "one long, two long")


def near_duplicates(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``doc_id, class_id, class_size, kept``.

    A class is a group of documents linked by near-duplicate pairs; ``class_id`` is its smallest
    ``doc_id``, and the row with that id is kept.  Pairs count from ``similarity`` on, less one standard
    error of the estimate, so that a pair right at the border is found.  A text without a word is a
    class of its own, and so is each such row.  Rows that repeat an id are ordinary members.
    """
    sketches = checkpointed(map_texts(documents, ["doc_id"], "signature binary",
                                      lambda: lambda texts: [(s,) for s in signatures(texts)])
                            .withColumn("node", F.when(F.col("signature").isNotNull(), F.xxhash64("signature"))))
    nodes = checkpointed(sketches.where("node IS NOT NULL").select("node", "signature").dropDuplicates(["node"]))
    error = (similarity * (1 - similarity) / COORDINATES) ** 0.5
    meetings = _meetings(nodes)
    groups = connected_components(_links(meetings, nodes, similarity - error))
    joined_groups = connected_components(_missed_links(meetings, nodes, groups, similarity - error)).select(
        F.col("member").alias("group"), F.col("component").alias("whole"))
    members = sketches.select("doc_id", "node").join(groups, F.col("node") == F.col("member"), "left_outer").select(
        "doc_id", F.coalesce("component", "node").alias("part")).join(
        joined_groups, F.col("part") == F.col("group"), "left_outer").select(
        "doc_id", F.coalesce("whole", "part").alias("component"))
    classes = members.where("component IS NOT NULL").groupBy(F.col("component").alias("class")).agg(
        F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("class_size"))
    return members.join(classes, F.col("component") == F.col("class"), "left_outer").select(
        "doc_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one document of each near-duplicate class, all columns as they were."""
    return keep_documents(documents, near_duplicates(documents).where("kept"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicates(read_documents(spark, tables_dir))
