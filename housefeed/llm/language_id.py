"""Language identification by unigram pieces, summed over all segmentations of every word.

The pieces are the tokens of a fixed public vocabulary.  A language gives each piece a probability,
and a word the sum, over every way to cut it into pieces, of the product of their probabilities; a
forward pass over the word's bytes computes that sum.  The probabilities are learned by expectation
maximisation: each round counts, in a forward and backward pass, how often a piece is expected in the
words of a language.  Words are counted in Spark before that, so a round touches each word once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from housefeed.llm.byte_bpe import vocabulary
from housefeed.llm.texts import checkpointed, keep_documents, map_texts, read_documents

WORD = re.compile(r"[^\W\d_]+")
PIECE = re.compile(rb" ?[A-Za-z\x80-\xff]*")  # the form of pieces that can stand in a word
LONGEST_TAUGHT = 64  # longer words, in bytes, are too unlikely for their pieces to be counted in plain numbers
REMEMBERED = 1 << 18
BYTES_AT_ONCE = 1 << 16
RESCALED_EVERY = 32
UNKNOWN = "und"
MULTIPLIER, SPREAD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd numbers that mix bits well


def text_words(text: str) -> list[str]:
    """Runs of letters, in lower case."""
    words = WORD.findall(text.lower())
    if not all(map(str.isalpha, words)):  # the pattern also takes numbers that are no digits, such as fractions
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    return words


class Pieces:
    """The vocabulary's pieces that consist of letters, and where they fit into words.

    A piece is looked up by a hash that grows byte by byte, in a table with open addressing, for
    all words of a length at once.
    """

    def __init__(self, vocabulary: dict[bytes, int]):
        pieces = sorted(p for p in vocabulary if PIECE.fullmatch(p))
        self.count = len(pieces)
        self.longest = max(map(len, pieces), default=1)
        self.bits = (4 * self.count).bit_length()
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.ids = np.full(1 << self.bits, self.count, np.int32)
        for i, piece in enumerate(pieces):
            key = 0
            for byte in piece:
                key = (key * MULTIPLIER + byte + 1) % 2**64
            slot = key * SPREAD % 2**64 >> (64 - self.bits)
            while self.keys[slot]:
                slot = (slot + 1) % len(self.keys)
            self.keys[slot], self.ids[slot] = key, i

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The pieces with these hashes, and one past the last piece where there is none."""
        slot = (keys * np.uint64(SPREAD) >> np.uint64(64 - self.bits)).astype(np.int64)
        found = np.where(self.keys[slot] == keys, self.ids[slot], np.int32(self.count))
        open_ = np.nonzero((self.keys[slot] != keys) & (self.keys[slot] != 0))
        while len(open_[0]):
            slot[open_] = (slot[open_] + 1) % len(self.keys)
            there = self.keys[slot[open_]]
            found[open_] = np.where(there == keys[open_], self.ids[slot[open_]], np.int32(self.count))
            more = (there != keys[open_]) & (there != 0)
            open_ = tuple(axis[more] for axis in open_)
        return found

    def lattices(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words of equal length in bytes at a time: their places in ``words``, and for each of them,
        each end and each piece length, the piece there.

        A word is taken with the space before it, as the vocabulary does.
        """
        by_size = defaultdict(list)
        for i, word in enumerate(words):
            raw = b" " + word.encode()
            by_size[len(raw)].append((i, raw))
        for size, group in by_size.items():
            longest = min(size, self.longest)
            at_once = max(1, BYTES_AT_ONCE // size)
            for at in range(0, len(group), at_once):
                part = group[at:at + at_once]
                raw = np.frombuffer(b"".join(r for _, r in part), np.uint8).reshape(len(part), size).astype(np.uint64)
                lattice = np.full((len(part), size, longest), self.count, np.int32)
                keys = np.zeros_like(raw)
                for k in range(longest):
                    keys = keys[:, :size - k] * np.uint64(MULTIPLIER) + raw[:, k:] + np.uint64(1)
                    lattice[:, k:, k] = self.find(keys)
                yield np.array([i for i, _ in part]), lattice


def forward(lattice: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """The probability of every start of every word in every language: words, bytes + 1, languages."""
    words, size, longest = lattice.shape
    sums = np.zeros((words, size + 1, chance.shape[1]))
    sums[:, 0] = 1
    for end in range(1, size + 1):
        for k in range(1, min(end, longest) + 1):
            sums[:, end] += sums[:, end - k] * chance[lattice[:, end - 1, k - 1]]
    return sums


def log_likelihood(lattice: np.ndarray, chance: np.ndarray) -> np.ndarray:
    """Logarithm of every word's probability in every language, for words of any length.

    The same sums as in :func:`forward`, brought back to size every few bytes before they get too small.
    """
    words, size, longest = lattice.shape
    sums = np.zeros((words, size + 1, chance.shape[1]))
    sums[:, 0] = 1
    logs = np.zeros((words, chance.shape[1]))
    for end in range(1, size + 1):
        reach = min(end, longest)
        sums[:, end] = np.einsum("wkl,wkl->wl", sums[:, end - reach:end][:, ::-1], chance[lattice[:, end - 1, :reach]])
        if end % RESCALED_EVERY == 0 and end < size:
            used = sums[:, max(0, end - longest + 1):end + 1]
            scale = np.maximum(used.max(1), 1e-300)
            used /= scale[:, None]
            logs += np.log(scale)
    return logs + np.log(np.maximum(sums[:, -1], 1e-300))


def expected_pieces(lattice: np.ndarray, chance: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the words; ``weight`` is how often each word occurs."""
    words, size, longest = lattice.shape
    before = forward(lattice, chance)[:, :, 0]
    after = np.zeros((words, size + 1))
    after[:, size] = 1
    for start in range(size - 1, -1, -1):
        for k in range(1, min(size - start, longest) + 1):
            after[:, start] += after[:, start + k] * chance[lattice[:, start + k - 1, k - 1], 0]
    scale, counts = weight / before[:, size], np.zeros(len(chance))
    for end in range(1, size + 1):
        for k in range(1, min(end, longest) + 1):
            piece = lattice[:, end - 1, k - 1]
            share = before[:, end - k] * chance[piece, 0] * after[:, end] * scale
            counts += np.bincount(piece, share, len(chance))
    return counts


def _normal(counts: np.ndarray, smoothing: float) -> np.ndarray:
    """Probabilities of the pieces by language, and a last row of zeros for no piece."""
    smooth = counts + smoothing
    return np.vstack([smooth / smooth.sum(0), np.zeros(counts.shape[1])])


def learn(labelled: DataFrame, vocabulary: dict[bytes, int], per_language: int = 500, rounds: int = 3,
          smoothing: float = 0.01) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities, from ``labelled`` (``doc_id, text, lang``).

    Learning takes a sample of about ``per_language`` documents of each language, picked by a hash of
    their ids.  What comes back to the driver is one number for each piece and language.
    """
    pieces = Pieces(vocabulary)
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((pieces.count + 1, 0))
    share = F.create_map(*[F.lit(v) for lang in languages for v in (lang, min(1.0, per_language / sizes[lang]))])
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * F.lit(1 << 20))
    words = map_texts(sample, ["lang"], "words array<string>", lambda: lambda texts: [(text_words(t),) for t in texts])
    counted = checkpointed(words.select("lang", F.explode("words").alias("word")).where(
        F.octet_length("word") < LONGEST_TAUGHT).groupBy("lang", "word").count())
    chance = _normal(np.zeros((pieces.count, len(languages))), 1.0)
    for _ in range(rounds):
        def expect(parts: Iterator[pd.DataFrame], chance: np.ndarray = chance) -> Iterator[pd.DataFrame]:
            for part in parts:
                for lang, rows in part.groupby("lang"):
                    column = chance[:, [languages.index(lang)]]
                    counts, weight = np.zeros(len(chance)), rows["count"].to_numpy(float)
                    for places, lattice in pieces.lattices(rows["word"].tolist()):
                        counts += expected_pieces(lattice, column, weight[places])
                    used = np.flatnonzero(counts[:-1])
                    yield pd.DataFrame({"lang": lang, "piece": used, "expected": counts[used]})

        expected = counted.mapInPandas(expect, "lang string, piece long, expected double").groupBy(
            "lang", "piece").agg(F.sum("expected").alias("expected")).toPandas()
        counts = np.zeros((pieces.count, len(languages)))
        counts[expected["piece"], expected["lang"].map(languages.index)] = expected["expected"]
        chance = _normal(counts, smoothing)
    return languages, chance


def identify(documents: DataFrame, languages: list[str], chance: np.ndarray, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, lang_pred, score``: the likeliest language of each text, and its share of the likelihood.

    A text that is null or has no letter gets ``und`` and score 0.  Repeated rows stay repeated.
    """
    def start():
        pieces, rows = Pieces(vocabulary), {}
        table = np.zeros((2 * REMEMBERED, len(languages)))

        def score(texts: list[str]) -> list[tuple]:
            nonlocal rows, table
            found = [text_words(text) for text in texts]
            met = set().union(*found)
            if len(rows) > REMEMBERED:  # what these texts use stays
                stay = list(met & rows.keys())
                table[:len(stay)] = table[[rows[word] for word in stay]]
                rows = dict(zip(stay, range(len(stay)), strict=True))
            fresh = list(met - rows.keys())
            first = len(rows)
            if first + len(fresh) > len(table):
                table = np.vstack([table, np.zeros((len(fresh), len(languages)))])
            for places, lattice in pieces.lattices(fresh):
                table[first + places] = log_likelihood(lattice, chance)
            rows.update(zip(fresh, range(first, first + len(fresh)), strict=True))
            result = []
            for words in found:
                if not words or not languages:
                    result.append((UNKNOWN, 0.0))
                    continue
                likelihood = table[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))].sum(0)
                best = int(likelihood.argmax())
                result.append((languages[best], float(1 / np.exp(likelihood - likelihood[best]).sum())))
            return result

        return score

    return map_texts(documents, ["doc_id"], "lang_pred string, score double", start)


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by id, that learning never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def predicted_languages(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, held_out, lang_pred, score``, learned from the labelled documents that are not held out."""
    languages, chance = learn(documents.where(~held_out(F.col("doc_id"))), vocabulary)
    found = identify(documents, languages, chance, vocabulary)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def in_a_known_language(documents: DataFrame, vocabulary: dict[bytes, int], least: float = 0.5) -> DataFrame:
    """``documents`` without those that have no letters or fit no language better than all others together."""
    found = predicted_languages(documents, vocabulary)
    return keep_documents(documents, found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of all documents."""
    return predicted_languages(read_documents(spark, tables_dir), vocabulary())
