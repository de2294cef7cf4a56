import random
import re
import time

import pytest

from housefeed.llm.personal_data import (DIGIT_WORDS, KINDS, SPELLED_NUMBER, luhn, personal_data, personal_data_spans,
                                         plain_spans, spells_number)

# The addresses and numbers in this file are made up for the tests.
PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def _by_patterns(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_plain_spans_match_the_patterns():
    rng = random.Random(2)
    for alphabet in ("1290.+@a- (", "0123456789 -", "ab@.-"):
        for _ in range(3000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 40)))
            assert plain_spans(text) == _by_patterns(text), text


@pytest.mark.parametrize(("text", "kind", "found"), [
    ("write john.doe at example dot com now", "email", "john.doe at example dot com"),
    ("john (at) mail.example (dot) org", "email", "john (at) mail.example (dot) org"),
    ("a.b.c.d.e.f.g.h.i.j (at) example (dot) com", "email", "a.b.c.d.e.f.g.h.i.j (at) example (dot) com"),
    ("so john (at) a.b.c.d.e.f.g.h.com, he said", "email", "john (at) a.b.c.d.e.f.g.h.com"),
    ("n" * 70 + " at example dot com", "email", "n" * 70 + " at example dot com"),
    ("by .john [dot] doe at mail dot example dot org", "email", "john [dot] doe at mail dot example dot org"),
    ("mail jоhn@exаmple.com please", "email", "jоhn@exаmple.com"),  # two Cyrillic letters
    ("jo​hn@exam​ple.com", "email", "jo​hn@exam​ple.com"),
    ("call plus four four two zero seven nine four six zero nine five eight today", "phone",
     "plus four four two zero seven nine four six zero nine five eight"),
    ("at one nine two dot one six eight dot one dot one five now", "ip",
     "one nine two dot one six eight dot one dot one five"),
    ("call plus four 4 seven 9 one two 3 four five 6 seven today", "phone",
     "plus four 4 seven 9 one two 3 four five 6 seven"),
    ("at one nine two (dot) one six eight (dot) one (dot) one zero now", "ip",
     "one nine two (dot) one six eight (dot) one (dot) one zero"),
    ("call +four four two zero seven nine fİve six zero nine", "phone",
     "+four four two zero seven nine fİve six zero nine"),  # a Turkish capital I
    ("card ４１１１ １１１１ １１１１ １１１１", "card", "４１１１ １１１１ １１１１ １１１１"),
])
def test_disguised_spans_keep_their_source_offsets(text, kind, found):
    plain, spans = personal_data(text)
    assert plain == []
    assert [(KINDS[k], text[start:end]) for start, k, end in spans] == [(kind, found)]


def test_disguised_addresses_of_any_length_take_linear_time():
    text = "x dot " * 50_000 + "y (at) " + "z (dot) " * 50_000 + "com"
    for kept in (text, text[:-len("com")], "a at " * 100_000 + "(", "(at) " * 100_000, "a (at) b (dot) " * 50_000, "a." * 200_000 + "@ ("):
        started = time.process_time()
        spans = personal_data(kept)[1]
        assert time.process_time() - started < 10
        if kept is text:
            assert spans == [(0, 0, len(text))]


def test_no_spelled_number_is_passed_over():
    rng, found = random.Random(5), 0
    digits = [*DIGIT_WORDS, *map(str.upper, DIGIT_WORDS), *"0123456789"]
    gaps = [" ", " ", "-", ", ", " dot ", " (dot) ", "[.]", "{ punto }", " <point> ", "\n", "\xa0", ".", "/"]
    for _ in range(20_000):
        size = rng.randint(7, 9)
        inner = "".join(rng.choice(digits) + rng.choice(gaps[:rng.randint(1, len(gaps))]) for _ in range(size))
        text = rng.choice(["", "+", "plus ", "“", "x/", "("]) + inner + rng.choice(digits) + rng.choice(["", "”", "!", "5", "'s"])
        if SPELLED_NUMBER.search(text):
            found += 1
            assert spells_number(text.lower()), text
    assert found > 5000


@pytest.mark.parametrize("text", ["we look at the dot on one two three", "a dot b at c dot d.", "", "@", "one " * 6])
def test_ordinary_text_has_none(text):
    assert personal_data(text) == ([], [])


def test_every_row_returns(documents):
    got = personal_data_spans(documents((1, None), (1, None), (None, "a@b.c"), (2, "x" * 200_000))).collect()
    assert sorted((str(r.doc_id), r.n_email, r.spans) for r in got) == [
        ("1", 0, ""), ("1", 0, ""), ("2", 0, ""), ("None", 1, "email:0:5")]
