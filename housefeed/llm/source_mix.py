"""A mix of sources in wanted proportions: how often each document is taken.

A source's target divided by its size is the number of copies of each of its documents.  The whole
part is certain; the fractions are settled by pivotal rounding.  Two documents with open fractions
meet, and words move from one to the other, in a direction drawn so that neither gains on average,
until one fraction is 0 or 1.  The words taken stay the same throughout.  Each leaf of a tree settles
its documents down to one open document per source, and the nodes above settle what their children
left, so a source misses its target by less than one document.  Where there are very many sources, the
nodes above the leaves are split by source, so that none holds more rows than a leaf.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from housefeed.llm.texts import checkpointed, read_documents
from housefeed.operators.keys import dense_keys

WEIGHTS = (5.0, 2.0, 1.0)
LEAF_ROWS = 20_000
CHILDREN = 64
CLOSED = 1e-9


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` for every source of ``sized`` (``source, size``).

    Sources take the weights in turn, in order of their names, null last.  Together they get ``share``
    times all words; a target stops at ``most`` times its source's size, and the others share the rest.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    keys = dense_keys(sizes, ["source"], "place").select(F.col("source").alias("name"), "place")
    ranked = checkpointed(sizes.join(keys, F.col("source").eqNullSafe(F.col("name"))).drop("name"))
    first = ranked.agg(F.count("*").alias("n"), F.count("source").alias("named"), F.sum("source_size").alias("words")).first()
    unnamed = first.n - first.named  # the null source is numbered first, and comes last here
    place = F.when(F.col("source").isNull(), first.n - 1).otherwise(F.col("place") - 1 - unnamed)
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    cap = F.lit(float(most)) * F.col("source_size")
    full, rate = -1, 0.0
    while True:  # words per unit of weight, until no further source is full
        is_full = F.col("weight") * F.lit(rate) > F.col("cap")
        now = ranked.select(weight.alias("weight"), cap.alias("cap")).agg(
            F.count_if(is_full).alias("full"), F.coalesce(F.sum(F.when(is_full, F.col("cap"))), F.lit(0.0)).alias("capped"),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0)).alias("open")).first()
        if now.full == full or not now.open:
            break
        full, rate = now.full, (share * (first.words or 0) - now.capped) / now.open
    return ranked.select("source", "source_size", F.least(cap, weight * F.lit(rate)).alias("target"))


def settle(open_rows: pd.DataFrame, seed: Sequence[int]) -> pd.DataFrame:
    """Pivotal rounding of ``fraction``, source by source; at most one row of each source stays open."""
    rows = open_rows.sort_values(["source", "size", "doc_id"], ascending=[True, False, True], kind="stable",
                                 ignore_index=True)
    size, fraction = rows["size"].tolist(), rows["fraction"].tolist()
    source, draw = rows["source"].fillna("\0").tolist(), np.random.default_rng(seed).random(len(rows)).tolist()
    held = None
    for i in range(len(rows)):
        if fraction[i] < CLOSED or fraction[i] > 1 - CLOSED:
            continue
        if held is None or source[held] != source[i]:
            held = i
            continue
        a, b = size[held], size[i]
        up = min((1 - fraction[held]) * a, fraction[i] * b)  # words that can move to the held row
        down = min(fraction[held] * a, (1 - fraction[i]) * b)
        moved = up if draw[i] * (up + down) < down else -down
        fraction[held] += moved / a
        fraction[i] -= moved / b
        if CLOSED <= fraction[i] <= 1 - CLOSED:
            held = i
        elif not CLOSED <= fraction[held] <= 1 - CLOSED:
            held = None
    rows["fraction"] = [round(f) if f < CLOSED or f > 1 - CLOSED else f for f in fraction]
    return rows


def mix_sources(sized: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0,
                seed: int = 7) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every row of ``sized`` (``doc_id, source, size``).

    Null ids, null sources and repeated rows are ordinary rows; a row of size 0 is taken as often as a
    whole part says.  The same rows give the same mix, however they are stored.
    """
    targets = source_targets(sized, weights, share, most).withColumnRenamed("source", "name")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    leaves = max(1, -(-sized.count() // LEAF_ROWS))
    rows = sized.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_size", "target", F.floor(rate).alias("whole"),
        F.when(F.col("size") > 0, rate - F.floor(rate)).otherwise(F.lit(0.0)).alias("fraction"),
        F.pmod(F.xxhash64("doc_id", "size"), F.lit(leaves)).alias("node"), F.lit(0).cast("long").alias("slice"))
    slices = 1 if leaves == 1 else -(-targets.count() * CHILDREN // LEAF_ROWS)
    done, level = [], 0
    while True:
        def at_node(node: tuple, part: pd.DataFrame) -> pd.DataFrame:
            return settle(part, [seed, level, *map(int, node)])

        settled = checkpointed(rows.groupBy("node", "slice").applyInPandas(at_node, rows.schema))
        is_open = (F.col("fraction") > 0) & (F.col("fraction") < 1)
        if leaves == 1:
            done.append(settled)
            break
        done.append(settled.where(~is_open))
        leaves = -(-leaves // CHILDREN)
        rows = settled.where(is_open).withColumns({
            "node": F.pmod("node", F.lit(leaves)), "slice": F.pmod(F.xxhash64("source"), F.lit(slices))})
        level += 1
    mixed = done[0]
    for part in done[1:]:
        mixed = mixed.unionByName(part)
    last = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20)) < F.col("fraction")
    return mixed.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("whole") + last.cast("long")).alias("copies"))


def document_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size``: a document's size is its number of words; a null text has none."""
    return documents.select("doc_id", F.col("source").cast("string").alias("source"), F.coalesce(
        F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """``documents`` in the mix: rows that are not taken go, and rows that are taken twice stand twice."""
    copies = mix_sources(checkpointed(document_sizes(documents))).groupBy(F.col("doc_id").alias("taken_id")).agg(
        F.max("copies").alias("copies"))
    rows = documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("document"),
                            documents["doc_id"].alias("id"))
    return rows.join(copies.where("copies > 0"), F.col("id").eqNullSafe(F.col("taken_id"))).select(
        "document", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("document.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted."""
    sized = checkpointed(document_sizes(read_documents(spark, tables_dir)))
    return mix_sources(sized).select("doc_id", "size", "source_size", "target",
                                     (F.col("copies") * F.col("size")).alias("taken"))
