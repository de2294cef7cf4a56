import hashlib
import random

import numpy as np
import pytest

from housefeed.llm import repeated_strings
from housefeed.llm.burrows_wheeler import shared_prefixes


def test_borders_match_comparing_all_rotations():
    rng = np.random.default_rng(0)
    for _ in range(40):
        n, length = int(rng.integers(5, 300)), int(rng.integers(1, 12))
        text = rng.integers(0, 4, n).astype(np.uint16)
        order, differs = shared_prefixes(text, length)
        starts = [tuple(text[(i + np.arange(length)) % n]) for i in order]
        assert starts == sorted(starts)
        assert differs.tolist() == [True] + [a != b for a, b in zip(starts, starts[1:], strict=False)]


def _removed_by_comparison(rows, length):
    met, result = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - length + 1):
            string = raw[i:i + length]
            gone[i:i + length] |= string in met
            met.add(string)
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone])
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        result.append((doc_id, len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return result


@pytest.mark.parametrize("group_bytes", [repeated_strings.GROUP_BYTES, 500])
def test_matches_comparing_all_strings(documents, monkeypatch, group_bytes):
    monkeypatch.setattr(repeated_strings, "GROUP_BYTES", group_bytes)
    rng = random.Random(5)
    passages = ["".join(rng.choices("abcdé ", k=k)) for k in (100, 101, 130, 400, 99)]
    rows = [(None, passages[3]), (0, None), (1, ""), (2, "x" * 1500), (3, "ab" * 300), (4, passages[2] * 3)]
    for i in range(5, 40):
        parts = [rng.choice(passages) if rng.random() < 0.5 else "".join(rng.choices("abcdefgh ", k=rng.randint(0, 150)))
                 for _ in range(5)]
        rows.append((i, "".join(parts)))
    got = repeated_strings.without_repeated_strings(documents(*rows)).drop("removed").collect()
    assert sorted(map(tuple, got), key=str) == sorted(_removed_by_comparison(rows, 100), key=str)


def test_a_row_held_twice_is_one_document(documents):
    text = "".join(random.Random(1).choices("abcdefgh ", k=300))
    got = repeated_strings.without_repeated_strings(documents((1, text), (1, text), (2, text))).collect()
    assert sorted((r.doc_id, r.n_removed) for r in got) == [(1, 0), (1, 0), (2, 300)]
