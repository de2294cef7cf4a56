import random
from collections import Counter

import numpy as np

from housefeed.llm import near_dedup
from housefeed.llm.components import connected_components
from housefeed.llm.near_dedup import near_duplicates, signatures


def _words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n)]


def _shingles(text):
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))


def _similarity(one, two):
    a, b = _shingles(one), _shingles(two)
    return sum((a & b).values()) / sum((a | b).values())


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(3)
    texts, pairs = [], []
    for size in (3, 6, 40, 400, 3000):
        for changed in (0.0, 0.01, 0.05, 0.3):
            words = _words(rng, size)
            if size == 400:
                words = words[:100] * 4  # runs of words that occur four times
            other = [w if rng.random() >= changed else "changed" for w in words]
            pairs.append((len(texts), len(texts) + 1))
            texts += [" ".join(words), " ".join(other)]
    made = [np.frombuffer(s, "<u2") for s in signatures(texts)]
    for a, b in pairs:
        assert abs((made[a] == made[b]).mean() - _similarity(texts[a], texts[b])) < 0.13
    assert signatures(["", " .,", "x"])[:2] == [None, None]
    assert signatures(texts[:3])[2] == signatures([texts[2]])[0]


def test_classes_hold_every_near_copy(documents):
    rng = random.Random(4)
    texts = []
    for _ in range(12):
        words = _words(rng, 200)
        for _ in range(rng.randint(1, 6)):
            copy = list(words)
            copy[rng.randrange(200)] = "edited"
            texts.append(" ".join(copy))
    rows = [*enumerate(texts), (900, None), (901, ""), (902, "..."), (None, texts[0]), (0, texts[0])]
    got = near_duplicates(documents(*rows)).collect()
    assert len(got) == len(rows)
    class_of = {r.doc_id: r.class_id for r in got}
    for i, one in enumerate(texts):
        for j, two in enumerate(texts[:i]):
            alike = _similarity(one, two)
            assert (class_of[i] == class_of[j]) == (alike >= 0.8), alike
    assert class_of[None] == class_of[0] == 0
    assert {r.doc_id: r.class_size for r in got if (r.doc_id or 0) >= 900} == {900: 1, 901: 1, 902: 1}


def test_alike_texts_in_a_crowded_bucket_are_joined(documents, monkeypatch):
    rng = np.random.default_rng(7)
    made = rng.integers(0, 2**16, (120, near_dedup.COORDINATES), "<u2")
    made[1::2] = made[::2]
    made[1::2, 8::8] += 1  # each pair agrees in seven of eight coordinates, but only in the first band as a whole
    made[:, :8] = 5  # which all texts share
    monkeypatch.setattr(near_dedup, "signatures", lambda texts: [bytes.fromhex(text) for text in texts])
    monkeypatch.setattr(near_dedup, "BLOCK", 50, raising=False)
    got = near_duplicates(documents(*(row.tobytes().hex() for row in made))).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(120)}


def test_components_of_a_chain_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(200, 201), (201, 202), (202, 200), (7, 7)]
    found = {r.member: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {i: 200 for i in range(200, 203)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
