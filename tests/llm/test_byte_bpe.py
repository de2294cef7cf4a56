import random

import numpy as np
import pytest
import tiktoken

from housefeed.llm.byte_bpe import SPLIT_PATTERN, Codec, encode_documents, token_digests, vocabulary


@pytest.fixture(scope="module")
def ranks():
    return vocabulary()


def test_ids_match_the_public_encoder_and_decode(ranks):
    public = tiktoken.Encoding("public", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    parts = [*" \n\t\r\x0b\x1c\x1f\x85\xa0ab'sd1²½é漢字٣,.-", "'ll", " a", "  ", " \n", "tion", "Straße", "abcdefgh" * 40]
    texts = ["", "a" * 50_000, *("".join(rng.choices(parts, k=rng.randint(0, 14))) for _ in range(5000))]
    codec = Codec(ranks)
    for text, ids in zip(texts, codec.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == public.encode_ordinary(text), repr(text[:80])
        assert codec.decode(ids).decode() == text


def test_nulls_and_repeated_rows(documents, ranks):
    rows = documents((1, None), (1, None), (None, "hello there"))
    n = len(Codec(ranks).encode(["hello there"])[0]) // 4
    assert sorted(len(r.ids) for r in encode_documents(rows, ranks).collect()) == [0, 0, 4 * n]
    assert sorted(r.n_tokens for r in token_digests(rows, ranks).collect()) == [0, 0, n]
