"""License notices in texts: known names word for word, and whole short notices with small edits.

A notice may differ from its known wording in ``edits`` characters.  Cut into one piece more than
that, at least one piece must stand in the text unchanged, so one pass for all exact pieces finds
every place worth looking at; bounded-error matching then verifies the notice there.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import ahocorasick
import regex
from pyspark.sql import DataFrame, SparkSession

from housefeed.llm.texts import map_texts, read_documents

# License names, as lower-case words, and their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Sentences that identify a license, as lower-case words, and their labels.
NOTICES = {
    "licensed under the gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "licensed under the apache license version 2 0": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "released under the mit license": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "licensed under a creative commons attribution": "cc-by",
}
CHARACTERS_PER_EDIT = 12

# ASCII letters become lower case, every other ASCII character but a digit becomes a space.
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                  for b in range(256))


class NoticeSearch:
    """Finds the notices, with at most one edit for every CHARACTERS_PER_EDIT characters of their wording."""

    def __init__(self, notices: dict[str, str] = NOTICES):
        self.notices = []
        self.seeds = ahocorasick.Automaton()
        for wording, label in notices.items():
            edits = len(wording) // CHARACTERS_PER_EDIT
            pattern = regex.compile(rf"(?<!\S)(?b)(?:{regex.escape(wording)}){{e<={edits}}}(?!\S)")
            cuts = [len(wording) * i // (edits + 1) for i in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                piece = wording[start:end]
                self.seeds.add_word(piece, [*self.seeds.get(piece, []), (len(self.notices), end)])
            self.notices.append((wording, label, edits, pattern))
        self.seeds.make_automaton()

    def find(self, words: str) -> list[tuple[str, int, int, float]]:
        """``(label, start, end, likeness)`` of every notice in text of lower-case words."""
        near: dict[int, list[list[int]]] = {}
        for at, places in self.seeds.iter(words):
            for notice, end in places:
                wording, _, edits, _ = self.notices[notice]
                start = max(0, at + 1 - end - edits - 1)
                stop = at + 1 - end + len(wording) + edits + 1
                windows = near.setdefault(notice, [])
                if windows and start <= windows[-1][1]:
                    windows[-1][1] = max(stop, windows[-1][1])
                else:
                    windows.append([start, stop])
        found = []
        for notice, windows in near.items():
            wording, label, _, pattern = self.notices[notice]
            for start, stop in windows:
                for m in pattern.finditer(words, start, min(stop, len(words))):
                    found.append((label, m.start(), m.end(), 1 - sum(m.fuzzy_counts) / len(wording)))
        return sorted(found, key=lambda f: f[1])


def license_row(text: str, search: NoticeSearch) -> tuple:
    """What ``license_notices`` returns for one text."""
    words = text.encode().translate(_TO_WORDS).split()
    joined = b" ".join(words)
    padded = b" " + joined + b" "
    places: list[tuple[int, str]] = []
    starts_of_words: list[int] = []
    for name, label in NAMES.items():
        wanted = f" {name} ".encode()
        at = padded.find(wanted)
        if at >= 0 and not starts_of_words:
            starts_of_words = [0, *accumulate(len(word) + 1 for word in words)]
        while at >= 0:
            places.append((bisect_right(starts_of_words, at) - 1, label))
            at = padded.find(wanted, at + 1)
    notices = search.find(joined.decode())
    spans = []
    if notices:
        starts_of_words = [0, *accumulate(len(word.decode()) + 1 for word in words)]
        spans = [(label, bisect_right(starts_of_words, start) - 1, bisect_right(starts_of_words, end - 1), likeness)
                 for label, start, end, likeness in notices]
    named = {label for _, label in places}
    starts = [start for start, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(named)),
            ",".join(sorted(named | {label for label, *_ in spans})),
            1.0 if places else max((s[3] for s in spans), default=0.0), spans)


def license_notices(documents: DataFrame) -> DataFrame:
    """One row per document: places of license names, labels, and the notices found with their word spans.

    Words are runs of ASCII letters, digits and characters outside ASCII; places count them from 0.
    ``score`` is 1 for a license name, else the likeness of the best notice, else 0.  A null or empty
    text has no words; repeated rows stay repeated.
    """
    def start():
        search = NoticeSearch()
        return lambda texts: [license_row(text, search) for text in texts]

    return map_texts(documents, ["doc_id"], "n_words long, n_base long, first_word long, last_word long, "
                     "base_labels string, labels string, score double, notices array<struct<label: string, "
                     "first_word: long, end_word: long, likeness: double>>", start)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return license_notices(read_documents(spark, tables_dir))
