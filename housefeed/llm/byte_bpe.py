"""Byte-level BPE encoding and decoding with the ranks of a public vocabulary.

A text is split by the vocabulary's split pattern, and each piece is merged on its own: a segment
tree over the byte positions of the piece holds, at every node, the leftmost pair of lowest rank below
it.  The root names the next merge, and a merge updates three leaves, so a piece of n bytes costs
O(n log n), even one of a million letters without a space.

The trees of many pieces are the rows of one array and take their merges in step.  Most of a corpus is
frequent words, so each task remembers the ids of words it has met, in a table of bounded size.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from housefeed.llm.texts import map_texts, read_documents

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
REMEMBERED = 1 << 18
LONGEST_REMEMBERED = 64
MERGED_AT_ONCE = 1 << 17
LONGEST_IN_STEP = 128


def read_ranks(path: str) -> dict[bytes, int]:
    """The ranks of a vocabulary file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PairRanks:
    """The rank of the token that two neighbouring tokens make, by their ids."""

    def __init__(self, ranks: dict[bytes, int]):
        made = sorted((ranks[token[:cut]] << 32 | ranks[token[cut:]], rank) for token, rank in ranks.items()
                      for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks)
        self.pairs = np.array([pair for pair, _ in made] or [-1], np.int64)
        self.ranks = np.array([rank for _, rank in made] or [0], np.int32)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks, and -1 where the two tokens make none."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], -1)


def merge_pieces(pieces: list[bytes], width: int, single: np.ndarray, pair_ranks: PairRanks) -> list[bytes]:
    """The ids of each piece, as bytes, for pieces of 1 to ``width`` bytes; ``width`` is a power of two.

    Every piece has a segment tree over its byte positions, one row of ``tree``: node 1 is the root,
    and leaf ``width + i`` is for the pair whose first token starts at byte i.  A leaf holds
    ``rank * width + i``, so the smallest value below a node is its leftmost pair of lowest rank.
    All trees take their next merge in the same step.
    """
    none = np.iinfo(np.int32).max
    rows, size = len(pieces), np.array([len(p) for p in pieces], np.int32)
    spread = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(rows, width)
    token, place = single[spread], np.arange(width, dtype=np.int32)
    alive = place < size[:, None]
    after = np.tile(place + 1, (rows, 1))  # where the next token starts
    before = np.tile(place - 1, (rows, 1))
    tree = np.full((rows, 2 * width), none, np.int32)
    rank = pair_ranks(token[:, :-1], token[:, 1:])
    tree[:, width:-1] = np.where((rank >= 0) & alive[:, 1:], rank * width + place[:-1], none)
    level = width
    while level > 1:
        tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
        level //= 2

    def pairs_at(row: np.ndarray, at: np.ndarray) -> np.ndarray:
        second = after[row, at]
        found = pair_ranks(token[row, at], token[row, np.minimum(second, width - 1)])
        return np.where((found >= 0) & (second < size[row]), found * width + at, none)

    row = np.flatnonzero(tree[:, 1] != none)
    while len(row):
        at = tree[row, 1] % width
        token[row, at] = tree[row, 1] // width
        gone = after[row, at]
        alive[row, gone] = False
        after[row, at] = following = after[row, gone]
        inside = following < size[row]
        before[row[inside], following[inside]] = at[inside]
        first = before[row, at]
        left, first = row[first >= 0], first[first >= 0]
        tree[row, width + gone] = none
        tree[row, width + at] = pairs_at(row, at)
        tree[left, width + first] = pairs_at(left, first)
        changed, node = np.concatenate([row, row, left]), width + np.concatenate([gone, at, first])
        while node[0] > 1:
            node >>= 1
            tree[changed, node] = np.minimum(tree[changed, 2 * node], tree[changed, 2 * node + 1])
        row = row[tree[row, 1] != none]
    ids, ends = token[alive].astype("<u4").tobytes(), (4 * np.cumsum(alive.sum(1))).tolist()
    return [ids[start:end] for start, end in zip([0, *ends], ends, strict=False)]


def merge_long_piece(piece: bytes, ranks: dict[bytes, int]) -> bytes:
    """The ids of one piece of any length, by the same tree in Python integers."""
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    none = len(ranks) * 2 * width
    after, before = list(range(1, n + 1)), list(range(-1, n))

    def pair(at: int) -> int:
        second = after[at]
        rank = ranks.get(piece[at:after[second]]) if second < n else None
        return none if rank is None else rank * width + at

    tree = [none] * width + [pair(i) for i in range(n)] + [none] * (width - n)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    def put(at: int, value: int) -> None:
        node = width + at
        tree[node] = value
        while node > 1:
            node >>= 1
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] != none:
        at = tree[1] % width
        gone = after[at]
        after[at] = after[gone]
        if after[at] < n:
            before[after[at]] = at
        put(gone, none)
        put(at, pair(at))
        if before[at] >= 0:
            put(before[at], pair(before[at]))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return np.array(ids, "<u4").tobytes()


class Codec:
    """Encodes whole texts to the bytes of their ids, little-endian and four bytes each, and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.pair_ranks = PairRanks(ranks)
        self.pieces = regex.compile(pattern)
        self.loose_space = regex.compile(r" (?=\s)")
        self.word_start = regex.compile(r" (?=\S)")
        self.known: dict[str, bytes] = {}

    def stretches(self, text: str) -> list[str]:
        """The text in stretches that can be encoded alone: the pattern never joins what stands
        before a space with a word that follows the space."""
        first, *rest = self.word_start.split(text) if self.loose_space.search(text) else text.split(" ")
        return [first, *[" " + word for word in rest]]

    def encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of distinct pieces: a whole token, or what merging makes of the bytes."""
        ids: dict[str, bytes] = {}
        by_width: dict[int, list[tuple[str, bytes]]] = defaultdict(list)
        for piece in pieces:
            raw = piece.encode()
            rank = self.ranks.get(raw)
            if rank is not None:
                ids[piece] = rank.to_bytes(4, "little")
            elif len(raw) > LONGEST_IN_STEP:
                ids[piece] = merge_long_piece(raw, self.ranks)
            else:
                by_width[1 << (len(raw) - 1).bit_length()].append((piece, raw))
        for width, group in by_width.items():
            rows = max(1, MERGED_AT_ONCE // width)
            for at in range(0, len(group), rows):
                part = group[at:at + rows]
                merged = merge_pieces([raw for _, raw in part], width, self.single, self.pair_ranks)
                ids.update(zip((piece for piece, _ in part), merged, strict=True))
        return ids

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [self.stretches(text) for text in texts]
        met = set().union(*split)
        fresh = met - self.known.keys()
        words = {s for s in fresh if s[1:].isalpha() and (s[0] == " " or s[0].isalpha())}  # one piece each
        mixed = {s: self.pieces.findall(s) for s in fresh - words}
        ids = self.encode_pieces(words.union(*mixed.values()))
        known = self.known
        for s in words:
            known[s] = ids[s]
        for s, pieces in mixed.items():
            known[s] = b"".join([ids[piece] for piece in pieces])
        encoded = [b"".join(map(known.__getitem__, stretches)) for stretches in split]
        if len(known) > REMEMBERED:  # what the latest texts used stays
            self.known = {s: known[s] for s in met if len(s) <= LONGEST_REMEMBERED}
        return encoded

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids``: each text's token ids as little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  Repeated rows stay repeated.
    """
    def start():
        codec = Codec(ranks)
        return lambda texts: [(ids,) for ids in codec.encode(texts)]

    return map_texts(documents, ["doc_id"], "ids binary", start)


def token_digests(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: proof of each text's encoding and its way back."""
    def start():
        codec = Codec(ranks)

        def digest(ids: bytes) -> tuple:
            return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()

        return lambda texts: [digest(ids) for ids in codec.encode(texts)]

    return map_texts(documents, ["doc_id"], "n_tokens long, ids_sha256 string, decoded_sha256 string", start)


def vocabulary(folder: str | None = None) -> dict[bytes, int]:
    """The ranks of the multilingual vocabulary in ``folder``, by default the one TOKENIZER_DIR names."""
    return read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return token_digests(read_documents(spark, tables_dir), vocabulary())
