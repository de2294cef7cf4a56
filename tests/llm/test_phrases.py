import collections
import random
import re

from housefeed.llm import phrases


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def by_hand(documents, top, min_count):
    """Every count, cut and comparison in plain Python."""
    out = []
    languages = collections.defaultdict(list)
    for text, lang in documents:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower(text or "")):
            languages[lang or "und"].append(re.findall(r"[^\x20\x09]+", piece))
    for lang, pieces in languages.items():
        f = collections.Counter(tuple(p[i:i + n]) for p in pieces for n in (1, 2, 3) for i in range(len(p) - n + 1))
        total = sum(map(len, pieces))
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[i:i + len(p)] == p for i in range(len(q)))
                   for q, b in candidates.items()):
                continue
            score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


def test_collocations_match_plain_counting(spark):
    """Made-up texts over few words, with every kind of separator, other scripts, repeats and empty rows."""
    rng = random.Random(7)
    words = ["New", "york", "city", "a", "b", "Été", "été", "ß\x00", " x", "İ", "q-1"]
    gaps = [" ", "  ", "\t", ". ", ",", "\n", "\r", "\x0b", " ", " ", " ", " "]
    rows = [("".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))), rng.choice(["en", "fr", None]))
            for _ in range(120)]
    rows += [(None, "en"), ("", None), (" .\n", "de"), ("new york city " * 400, "en")] + rows[:5]
    frame = spark.createDataFrame([(i, *r, 1, 2) for i, r in enumerate(rows)],
                                  "doc_id long, text string, lang string, phrase int, f int").repartition(7)
    for top, min_count, shards in ((2000, 10, 4), (5, 30, 3), (2000, 2, 1)):
        got = phrases.collocations(frame, top, min_count, shards=shards)
        assert sorted(tuple(r) for r in got.collect()) == by_hand(rows, top, min_count)


def test_no_documents_give_no_phrases(spark, documents):
    assert phrases.collocations(documents()).count() == 0
    assert phrases.collocations(documents(None, "", "...")).count() == 0
