import itertools
import math
import random
import re
import time
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from housefeed.llm import language_id
from housefeed.llm.byte_bpe import vocabulary
from housefeed.llm.language_id import (Pieces, expected_pieces, forward, identify, in_a_known_language, learn,
                                       log_likelihood, text_words)
from housefeed.llm.license_scan import NoticeSearch, license_notices, license_row
from housefeed.llm.line_dedup import document_line_repeats, without_repeated_units
from housefeed.llm.quality_rules import REJECTIONS, cascade, quality_verdicts, rule_order, text_counts

LINE = "this line of boilerplate stands in very many different pages"


# ---- repeated lines

def test_first_line_stays_and_later_ones_go(documents):
    rows = [(3, f"c\n{LINE}"), (1, f"a\n{LINE}\nb"), (2, f"{LINE.upper()}!\né {LINE}\nshort\nshort"), (4, None), (5, f"{LINE}\n{LINE}")]
    got = {r.doc_id: r for r in without_repeated_units(documents(*rows)).collect()}
    assert {i: r.text for i, r in got.items()} == {
        1: f"a\n{LINE}\nb", 2: f"é {LINE}\nshort\n", 3: "c\n", 4: "", 5: ""}
    assert [(s.start, s.end) for s in got[3].removed] == [(2, 2 + len(LINE))]
    assert (got[5].n_repeats, got[5].n_removed) == (2, 2 * len(LINE) + 1) and got[1].n_removed == 0


def test_line_dedup_matches_plain_code(documents):
    """Made-up texts of few different lines, some without words, with repeats, long texts and empty ones."""
    rng = random.Random(11)
    lines = ["Of.", "of", "é é", "É é", "---", "", " a  b", "a b!", "2 b", LINE, "x" * 50_000]
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(8))) for _ in range(60)] + [None, "a b\n" * 20_000]
    seen, expected = set(), []
    for i, text in enumerate(texts):
        *others, last = (text or "").split("\n")
        left, repeats = "", 0
        for line in [*(line + "\n" for line in others), last]:
            words = " ".join(re.findall("[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), line)))
            if words in seen:
                repeats += 1
                continue
            left += line
            seen |= {words} - {""}
        expected.append((i, repeats, len((text or "").encode()) - len(left.encode()), left))
    got = without_repeated_units(documents(*texts)).select("doc_id", "n_repeats", "n_removed", "text").collect()
    assert sorted(tuple(r) for r in got) == expected


def test_paragraphs_and_rows_held_twice(documents):
    paragraph = f"{LINE}\nand a second line"
    rows = documents((1, f"x\n\n{paragraph}\n\ny"), (2, paragraph), (2, paragraph), (3, LINE))
    got = sorted((r.doc_id, r.text) for r in without_repeated_units(rows, "\n\n").collect())
    assert got == [(1, f"x\n\n{paragraph}\n\ny"), (2, ""), (2, ""), (3, LINE)]


def test_short_lines_of_the_corpus_go_too(spark, documents, tmp_path):
    documents((1, "Share\n\n---\na"), (2, "b\nshare!\n\n---"), (3, "Read more\nShare\nread more")).write.parquet(
        str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r.text for r in document_line_repeats(spark, str(tmp_path)).collect()}
    assert got == {1: "Share\n\n---\na", 2: "b\n\n---", 3: "Read more\n"}


# ---- license notices

def _edited(text, edits, rng):
    for _ in range(edits):
        at = rng.randrange(1, len(text) - 1)
        text = rng.choice([text[:at] + "x" + text[at:], text[:at] + text[at + 1:], text[:at] + "x" + text[at + 1:]])
    return text


def test_notices_are_found_with_edits():
    search, rng = NoticeSearch(), random.Random(1)
    for wording, label, edits, _ in search.notices:
        for _ in range(20):
            line = f"some words before {_edited(wording, edits, rng)} and after"
            assert label in {found[0] for found in search.find(line)}, line
    assert search.find("nothing to see here but ordinary words about a license to fish") == []


def test_license_rows(documents):
    rows = [(1, "Under the MIT\n License, or the Apache-License; mit license"), (2, "emit license"), (3, None), (4, "cc by cc by-nc"),
            (5, "Permision is hereby granted, free of charge, to any person obtaining a copie of this software")]
    got = {r.doc_id: tuple(r)[1:8] for r in license_notices(documents(*rows)).collect()}
    assert got[1] == (10, 3, 2, 8, "apache,mit", "apache,mit", 1.0)
    assert got[2] == (2, 0, None, None, "", "", 0.0)
    assert got[3] == (0, 0, None, None, "", "", 0.0)
    assert got[4][:5] == (5, 2, 0, 2, "cc-by")
    assert got[5][4:6] == ("", "mit") and 0.8 < got[5][6] < 1


def test_names_and_notices_stand_where_plain_code_finds_them(documents):
    """Made-up texts of few words, and one with very many names and notices."""
    rng = random.Random(8)
    pool = ["GNU", "general", "public", "license", "Apache", "CC", "by", "MIT", "é", "-", "released under the mit license"]
    texts = [" ".join(rng.choice(pool) for _ in range(rng.randrange(30))) for _ in range(80)]
    names = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for row in license_notices(documents(*texts)).collect():
        words = re.findall("[a-z0-9é]+", texts[row.doc_id].lower())
        places = [(i, label) for name, label in names.items() for i in range(len(words))
                  if words[i:i + len(name.split())] == name.split()]
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(sorted({p[1] for p in places})))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        exact = [i for i in range(len(words)) if words[i:i + 5] == "released under the mit license".split()]
        assert exact == [n.first_word for n in row.notices if n.likeness == 1 and n.end_word - n.first_word == 5]
    search = NoticeSearch()
    started = time.perf_counter()
    row = license_row("MIT License " * 100_000, search)
    assert row[:4] == (200_000, 100_000, 0, 199_998) and time.perf_counter() - started < 10


# ---- language

def test_forward_sums_all_segmentations():
    pieces = Pieces({p: i for i, p in enumerate([b" ", b"a", b"b", b"ab", b" a", b"aba"])})
    rng = np.random.default_rng(0)
    chance = np.vstack([rng.random((pieces.count, 2)), np.zeros(2)])
    ids = {p: i for i, p in enumerate(sorted([b" ", b"a", b"b", b"ab", b" a", b"aba"]))}
    words = ["ab", "aba", "abab", "b", "x"]
    for places, lattice in pieces.lattices(words):
        sums = forward(lattice, chance)[:, -1]
        for place, got in zip(places, sums, strict=True):
            raw, total, uses = b" " + words[place].encode(), np.zeros(2), np.zeros(len(chance))
            for cuts in itertools.product([False, True], repeat=len(raw) - 1):
                edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(raw)]
                parts = [ids.get(raw[a:b], pieces.count) for a, b in itertools.pairwise(edges)]
                product = chance[parts].prod(0)
                total += product
                np.add.at(uses, parts, product[0])
            assert np.allclose(got, total)
            if total[0]:
                one = lattice[places == place]
                assert np.allclose(expected_pieces(one, chance[:, :1], np.ones(1))[:-1], uses[:-1] / total[0])


def test_long_words_are_scored_whole():
    pieces = Pieces({p: i for i, p in enumerate([b" ", b"a", b"b", b"ab", b"ba" * 10])})
    chance = np.vstack([np.random.default_rng(1).random((pieces.count, 2)) / 3, np.zeros(2)])
    words = ["ab" * 30, "ba" * 300, "b", "aab" * 7]
    for places, lattice in pieces.lattices(words):
        exact = [Fraction(1), *[Fraction(0)] * lattice.shape[1]]
        for end in range(1, len(exact)):
            for k in range(1, min(end, lattice.shape[2]) + 1):
                exact[end] += exact[end - k] * Fraction(chance[lattice[0, end - 1, k - 1], 0])
        expected = math.log(exact[-1].numerator) - math.log(exact[-1].denominator)
        assert math.isclose(log_likelihood(lattice, chance)[0, 0], expected, rel_tol=1e-9), words[places[0]]


def test_only_letters_make_words():
    assert text_words("½ ² ⅷ 12_ ٣") == [] and text_words("Aß½b c²d_é") == ["aß", "b", "c", "d", "é"]


def test_languages_are_told_apart(spark):
    rng = random.Random(2)  # two made-up languages
    syllables = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "ein", "ung", "gr"]}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(12)), lang)
            for i, lang in enumerate(["aa", "bb"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    ranks = vocabulary()
    languages, chance = learn(table.where("doc_id < 60"), ranks)
    odd = spark.createDataFrame([(500, None, None), (501, "12 34 !", None), (502, "x" * 100_000, None)], table.schema)
    got = {r.doc_id: r for r in identify(table.where("doc_id >= 60").union(odd), languages, chance, ranks).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows[60:])
    assert [got[i].lang_pred for i in (500, 501)] == ["und", "und"] and got[502].lang_pred in languages
    assert all(0 <= r.score <= 1 for r in got.values())
    assert learn(table.limit(0), ranks)[0] == []
    assert in_a_known_language(table.union(odd), ranks).where("doc_id IN (500, 501)").count() == 0


def test_words_forgotten_by_a_task_score_alike(spark, monkeypatch):
    table = spark.createDataFrame([(i, f"word{chr(97 + i)} and more", "aa" if i % 2 else "bb") for i in range(20)],
                                  "doc_id long, text string, lang string")
    languages, chance = learn(table, vocabulary())
    before = identify(table, languages, chance, vocabulary()).collect()
    monkeypatch.setattr(language_id, "REMEMBERED", 2)
    assert identify(table, languages, chance, vocabulary()).collect() == before


# ---- quality rules

def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_counts_match_counting_in_python(documents):
    rng = random.Random(6)
    texts = [None, "", " \n\t ", "a b c d e a b c d e", "a a a a a a a", "é x # $\n\nb\nb\n b", "one two three four five"]
    texts += ["".join(rng.choices(["a ", "b ", "c\n", "#", "\t"], k=rng.randint(0, 60))) for _ in range(80)]
    got = {r.doc_id: tuple(r)[1:6] for r in quality_verdicts(documents(*texts)).collect()}
    assert got == {i: _counts(text) for i, text in enumerate(texts)}


@pytest.mark.parametrize("text", ["$ # % & | < " * 10, "x y z a b c d e f g h i j k " * 1, "12345 6789 " + " ".join(map(str, range(1000, 1040)))])
def test_junk_is_rejected(documents, text):
    assert [r.kept for r in quality_verdicts(documents(text)).collect()] == [False]


def test_rule_order_changes_no_verdict(documents):
    counts = text_counts(documents("$ # % & | < " * 10, "An ordinary sentence about the weather in the north of the country today.", None))
    order = rule_order(counts, REJECTIONS)
    assert sorted(order) == sorted(REJECTIONS)
    verdicts = [[r[0] for r in counts.orderBy("doc_id").select(cascade(REJECTIONS, o)).collect()] for o in (order, order[::-1])]
    assert verdicts[0] == verdicts[1] and verdicts[0][:2] == [False, True]
