"""Strings of 100 bytes that occur earlier in the corpus, found exactly and removed.

Equal strings have to meet in one task.  Each string of the wanted length is named by its anchor, the
least hash of the short strings in it, so equal strings have equal anchors wherever they stand, and
neighbouring strings mostly share theirs.  Anchors that occur once are dropped; the stretches of text
behind the others are dealt out by anchor, and a Burrows-Wheeler transform of each block of stretches
shows which of their strings are equal.

An anchor with more text than one block holds belongs to a passage in a large part of the corpus.  Its
strings are compared one by one instead, by hashes that every task reduces to the earliest place
before they are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from housefeed.llm.burrows_wheeler import shared_prefixes
from housefeed.llm.grams import gram_hashes, joined, window_minima
from housefeed.llm.texts import checkpointed, map_text_parts, read_documents, text_bytes

LENGTH = 100
GRAM = 16
LONGEST_RUN = 512
RUNS_AT_ONCE = 1 << 10
PART_BYTES = 1 << 15
GROUP_BYTES = 1_200_000
BLOCK_BYTES = 100_000
NO_ID = -(1 << 63)


def string_anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every short string, and the least of those in every string of ``length`` bytes;
    computed in parts that a processor's cache holds."""
    least = np.empty(max(0, len(data) - length + 1), np.uint64)
    hashes = np.empty(len(least) + length - GRAM, np.uint64)
    for at in range(0, len(least), PART_BYTES):
        part = gram_hashes(data[at:at + PART_BYTES + length - 1], GRAM)
        hashes[at:at + len(part)] = part
        least[at:at + PART_BYTES] = window_minima(part, length - GRAM + 1)
    return hashes, least


def anchored_runs(least: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: their text, first and last start in it (end
    exclusive), and anchor.  ``least`` has the anchor of every string."""
    if not len(least):
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),)
    turns = np.flatnonzero(least[1:] != least[:-1]) + 1
    edges = np.concatenate([offsets, offsets[1:] - length + 1])
    start = np.unique(np.concatenate([[0], turns, edges[(edges > 0) & (edges < len(least))]]))
    end = np.append(start[1:], len(least))
    parts = -(-(end - start) // LONGEST_RUN)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, end = np.repeat(start, parts) + nth * LONGEST_RUN, np.repeat(end, parts)
    end = np.minimum(end, start + LONGEST_RUN)
    text = np.searchsorted(offsets, start, "right") - 1
    whole = start + length <= offsets[text + 1]
    text, start, end = text[whole], start[whole], end[whole]
    return text, start - offsets[text], end - offsets[text], least[start]


def places_of_anchor(hashes: np.ndarray, least: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """1 for each run that holds its anchor once, 2 for those that repeat it and so may repeat themselves."""
    width = len(hashes) - len(least) + 1
    last = end - 1
    # Where the string before has a greater anchor, this run's has just come in, as the last short string;
    # where the string after has a greater one, it was the first short string of the run's last string.
    leftmost, rightmost = start + width - 1, last.copy()
    inner = np.flatnonzero((start == 0) | (least[start - 1] <= least[start]))
    outer = np.flatnonzero((end == len(least)) | (least[np.minimum(end, len(least) - 1)] <= least[last]))
    for at in range(0, max(len(inner), len(outer)), RUNS_AT_ONCE):
        windows = np.lib.stride_tricks.sliding_window_view(hashes, width)
        one, two = inner[at:at + RUNS_AT_ONCE], outer[at:at + RUNS_AT_ONCE]
        leftmost[one] = start[one] + windows[start[one]].argmin(1)
        rightmost[two] = last[two] + width - 1 - windows[last[two]][:, ::-1].argmin(1)
    return 1 + (leftmost != rightmost).astype(np.int32)


def find_anchors(documents: DataFrame, length: int) -> DataFrame:
    """``id, anchor, size, places`` for every run: the bytes of text behind it, and places_of_anchor."""
    def anchors(part: pa.RecordBatch) -> tuple[np.ndarray, list]:
        data, offsets = text_bytes(part.column("text"))
        hashes, least = string_anchors(data, length)
        text, start, end, anchor = anchored_runs(least, offsets, length)
        places = places_of_anchor(hashes, least, start + offsets[text], end + offsets[text])
        return text, [anchor.view(np.int64), (end - start + length - 1).astype(np.int32), places]

    return map_text_parts(documents.select("id", "text"), ["id"], "anchor long, size int, places int", anchors)


def _wanted_runs(part: pa.RecordBatch, column: str, length: int) -> tuple[np.ndarray, ...]:
    """The runs whose anchor is in the text's own list."""
    data, offsets = text_bytes(part.column("text"))
    text, start, end, anchor = anchored_runs(string_anchors(data, length)[1], offsets, length)
    lists = part.column(column)
    owner = pc.list_parent_indices(lists).to_numpy().astype(np.uint64)
    listed = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    wanted = np.isin(joined(anchor, text.astype(np.uint64)), joined(listed, owner))
    return data, offsets, text[wanted], start[wanted], end[wanted], anchor[wanted]


def cut_stretches(marked: DataFrame, length: int) -> DataFrame:
    """``id, version, anchor, start, stretch`` for the runs with an anchor in ``anchors``."""
    def stretches(part: pa.RecordBatch) -> tuple[np.ndarray, list]:
        data, offsets, text, start, end, anchor = _wanted_runs(part, "anchors", length)
        raw, first = data.tobytes(), (start + offsets[text]).tolist()
        last = (end + offsets[text] + length - 1).tolist()
        return text, [anchor.view(np.int64), start, [raw[a:b] for a, b in zip(first, last, strict=True)]]

    return map_text_parts(marked, ["id", "version"], "anchor long, start long, stretch binary", stretches)


def repeats_in_block(block: pa.Table, length: int) -> pa.Table:
    """``id, version, start, end`` of the spans that occur earlier, for stretches in order of their place."""
    coded = block.column("stretch").combine_chunks().dictionary_encode()
    codes = coded.indices.to_numpy()
    first = np.unique(codes, return_index=True)[1]  # the codes count up in order of appearance
    column = {name: block.column(name).to_numpy() for name in ("id", "version", "start")}
    data, offsets = text_bytes(coded.dictionary)
    sizes = np.diff(offsets)
    # Every other occurrence of a whole stretch repeats its first one.
    later = np.ones(len(codes), bool)
    later[first] = False
    rows, start, end = np.flatnonzero(later), column["start"][later], column["start"][later] + sizes[codes[later]]
    # The different stretches, with a symbol of its own after each, are one text.
    owner = np.repeat(np.arange(len(sizes)), sizes)
    symbols = np.zeros(len(data) + len(sizes), np.uint16)
    place = np.arange(len(data)) + owner
    symbols[place] = data.astype(np.uint16) + 1
    order, differs = shared_prefixes(symbols, length)
    document = np.empty(len(first), np.int64)
    by_document = np.lexsort((column["version"][first], column["id"][first]))
    ids, versions = column["id"][first][by_document], column["version"][first][by_document]
    document[by_document] = np.concatenate([[0], np.cumsum((ids[1:] != ids[:-1]) | (versions[1:] != versions[:-1]))])
    inside = np.arange(len(data)) - offsets[owner]
    rank = np.full(len(symbols), np.iinfo(np.int64).max)  # smaller: earlier in the corpus
    complete = inside + length <= sizes[owner]
    rank[place[complete]] = (document[owner] << 40 | column["start"][first][owner] + inside)[complete]
    groups = np.flatnonzero(differs)
    ranked = rank[order]
    earliest = np.repeat(np.minimum.reduceat(ranked, groups), np.diff(np.append(groups, len(ranked))))
    repeated = np.zeros(len(symbols) + 1, bool)
    repeated[order] = (ranked > earliest) & (ranked < np.iinfo(np.int64).max)
    edge = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0))
    begin, stop = edge[::2], edge[1::2]
    which = np.searchsorted(offsets[1:] + np.arange(1, len(sizes) + 1), begin, "right")
    shift = column["start"][first][which] - offsets[which] - which
    source = np.concatenate([rows, first[which]])
    return pa.table({"id": column["id"][source], "version": column["version"][source],
                     "start": np.concatenate([start, begin + shift]),
                     "end": np.concatenate([end, stop + shift + length - 1])})


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by anchor, cut between anchors into tables of about BLOCK_BYTES."""
    held: pa.Table | None = None
    for batch in batches:
        fresh = pa.Table.from_batches([batch])
        held = fresh if held is None else pa.concat_tables([held, fresh])
        while True:
            anchor = held.column("anchor").to_numpy()
            size = np.cumsum(pc.binary_length(held.column("stretch")).to_numpy() + 1, dtype=np.int64)
            turns = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
            if not len(turns) or size[-1] < BLOCK_BYTES:
                break
            cut = turns[max(0, np.searchsorted(size[turns - 1], BLOCK_BYTES, "right") - 1)]
            yield held.slice(0, cut)
            held = held.slice(cut)
    if held is not None and held.num_rows:
        yield held


def _repeats_by_anchor(stretches: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            place = [block.column(c).to_numpy() for c in ("anchor", "id", "version", "start")]
            again = np.logical_and.reduce([c[1:] == c[:-1] for c in place])  # a row that the table holds twice
            if again.any():
                block = block.filter(pa.array(np.append(True, ~again)))
            yield from repeats_in_block(block, length).to_batches()

    dealt = stretches.repartition("anchor").sortWithinPartitions("anchor", "id", "version", "start")
    return dealt.mapInArrow(run, "id long, version long, start long, end long")


def _repeats_by_string(marked: DataFrame, length: int) -> DataFrame:
    """The repeats among strings of frequent anchors, one row for each string."""
    def strings(part: pa.RecordBatch) -> tuple[np.ndarray, list]:
        data, offsets, text, start, end, _ = _wanted_runs(part, "frequent", length)
        size = end - start
        which = np.repeat(np.arange(len(start)), size)
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + start[which]
        place = at + offsets[text[which]]
        one, two = gram_hashes(data, length), gram_hashes(data ^ np.uint8(255), length)
        return text[which], [at, one[place].view(np.int64), two[place].view(np.int64)]

    found = map_text_parts(marked.where("size(frequent) > 0"), ["id", "version"], "start long, one long, two long", strings)
    place = F.struct("id", "version", "start")
    first = found.groupBy("one", "two").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("times")).where(
        "times > 1").select(F.col("one").alias("first_one"), F.col("two").alias("first_two"), "first")
    repeats = found.join(first, (F.col("one") == F.col("first_one")) & (F.col("two") == F.col("first_two")))
    return repeats.where(place != F.col("first")).select("id", "version", "start", (F.col("start") + length).alias("end"))


def repeated_spans(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``id, spans`` with ``spans`` an array of ``version, start, end``: bytes covered by an earlier string.

    ``documents`` has ``id`` (never null), ``version`` (a hash of the text) and ``text``.  All its columns
    are read here, so that Spark can use one shuffle of the texts for this and for a later join by ``id``.
    """
    anchors = find_anchors(documents, length)
    same = Window.partitionBy("anchor")
    repeated = anchors.withColumns({"places": F.sum("places").over(same), "bytes": F.sum("size").over(same)}).where("places > 1")
    is_frequent = F.col("bytes") > GROUP_BYTES
    marks = checkpointed(repeated.groupBy(F.col("id").alias("of")).agg(
        F.collect_set(F.when(~is_frequent, F.col("anchor"))).alias("anchors"),
        F.collect_set(F.when(is_frequent, F.col("anchor"))).alias("frequent")))
    none = F.expr("CAST(array() AS array<bigint>)")
    marked = documents.join(marks, F.col("id") == F.col("of"), "left_outer").where("of IS NOT NULL").select(
        *documents.columns, F.coalesce("anchors", none).alias("anchors"), F.coalesce("frequent", none).alias("frequent"))
    spans = _repeats_by_anchor(cut_stretches(marked, length), length)
    if not marks.where("size(frequent) > 0").isEmpty():
        spans = spans.unionByName(_repeats_by_string(marked, length))
    return spans.groupBy(F.col("id").alias("of")).agg(F.collect_list(F.struct("version", "start", "end")).alias("spans"))


def cut_spans(raw: bytes, spans: list[dict], version: int) -> tuple[bytes, list[tuple[int, int]]]:
    """What is left of a text, and the maximal runs of removed bytes."""
    runs: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], s["end"]) for s in spans if s["version"] == version):
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(end, runs[-1][1])
        else:
            runs.append((start, end))
    edges = [0, *(edge for run in runs for edge in run), len(raw)]
    return b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)), runs


def without_repeated_strings(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed``.

    Each byte goes that lies in a string of ``length`` bytes which also starts earlier: in a document
    with a smaller id, or further up in the same one.  ``removed`` lists the spans, in bytes.  A null
    text counts as empty and a null id is the smallest.  Rows that share an id rank by a hash of their
    texts; rows equal in both are one document, and repeat nothing of each other.
    """
    rows = documents.select("doc_id", F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("id"),
                            F.coalesce("text", F.lit("")).alias("text")).withColumn("version", F.xxhash64("text"))
    spans = repeated_spans(rows, length)
    marked = rows.join(spans, F.col("id") == F.col("of"), "left_outer").select("doc_id", "version", "text", "spans")

    def cut(part: pa.RecordBatch) -> tuple[np.ndarray, list]:
        made = []
        for text, found, version in zip(*(part.column(c).to_pylist() for c in ("text", "spans", "version")), strict=True):
            raw = text.encode()
            kept, runs = cut_spans(raw, found or [], version)
            made.append((len(raw), len(raw) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(),
                         [{"start": a, "end": b} for a, b in runs]))
        return np.arange(len(made)), [list(c) for c in zip(*made, strict=True)]

    return map_text_parts(marked, ["doc_id"], "n_bytes long, n_removed long, n_spans long, kept_sha256 string, "
                          "removed array<struct<start: long, end: long>>", cut)


def document_string_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the strings of 100 bytes that an earlier place has."""
    return without_repeated_strings(read_documents(spark, tables_dir))
