"""Personal data in texts, disguised or not, with its place in the original text.

Plain addresses, numbers and phone numbers are found in the text as it stands.  A text that also
shows signs of a disguise is rewritten by two transducers that remember, for every character they put
out, which source characters it stands for: the first turns look-alike characters into ASCII and
drops invisible ones, the second turns spelled digits and words for "at" and "dot" into the
characters they mean.  What is found in the rewritten text is mapped back to a source span.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession

from housefeed.llm.texts import map_texts, read_documents

KINDS = ("email", "ip", "card", "phone")

# Cyrillic and Greek letters that look like Latin ones.
LOOKALIKE_LETTERS = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d",
    "һ": "h", "ԛ": "q", "ԝ": "w", "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P",
    "С": "C", "Т": "T", "У": "Y", "Х": "X", "І": "I", "Ј": "J", "Ѕ": "S", "α": "a", "ο": "o", "ν": "v", "ι": "i",
    "κ": "k", "ρ": "p", "υ": "u", "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M",
    "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X", "ı": "i", "İ": "I", "ɡ": "g", "ɑ": "a",
}
LOOKALIKE_MARKS = {"․": ".", "。": ".", "｡": ".", "‐": "-", "‑": "-", "‒": "-", "–": "-", "−": "-"}
INVISIBLE = "­​‌‍⁠﻿"
# The digits 0 to 9 in English, German, French and Spanish.
DIGIT_WORDS = {
    "zero": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9", "oh": "0",
    "null": "0", "eins": "1", "zwei": "2", "drei": "3", "vier": "4",
    "fünf": "5", "sechs": "6", "sieben": "7", "acht": "8", "neun": "9",
    "zéro": "0", "un": "1", "deux": "2", "trois": "3", "quatre": "4",
    "cinq": "5", "sept": "7", "huit": "8", "neuf": "9",
    "cero": "0", "uno": "1", "dos": "2", "tres": "3", "cuatro": "4",
    "cinco": "5", "seis": "6", "siete": "7", "ocho": "8", "nueve": "9",
}
SPELLED_DIGITS = 7  # so many spelled digits in a row are a number in disguise

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Endings that make "name at example dot com" an address although nothing is bracketed.
COMMON_DOMAINS = "com|org|net|edu|gov|info|io|co|ai|app|dev|biz|eu|uk|us|ca|au|de|at|ch|fr|be|es|it|nl|mx|ar|br|pt|pl|in|jp"

_WORD = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
_OPEN, _CLOSE = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}"
_AT = rf"{_OPEN}(?:at|arroba|@){_CLOSE}"
_DOT = rf"(?:{_OPEN}(?:dot|punkt|point|punto|\.){_CLOSE}|\s{{1,3}}(?:dot|punkt|punto)\s{{1,3}})"
NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_%+-")
_NAME = r"[A-Za-z0-9_%+-]++"
SPELLED_NUMBER = re.compile(
    rf"(?:(?:\+|\bplus\b)[\s-]{{0,3}})?\b(?:{_WORD})\b"
    rf"(?:(?:[\s,-]{{1,3}}|{_DOT})(?:\b(?:{_WORD})\b|[0-9])){{{SPELLED_DIGITS - 1},}}", re.I)
# An address from its "at" on.  The part before is read backwards from there, so that each character is read once.
FROM_AT_ON = re.compile(
    rf"(?=[\s\[({{<@])(?:(?:{_AT}|\s{{0,3}}@\s{{0,3}}){_NAME}(?:(?:\.|{_DOT}){_NAME})+"
    rf"|\s{{1,3}}at\s{{1,3}}{_NAME}(?:(?:\.|{_DOT}){_NAME})*{_DOT}(?:{COMMON_DOMAINS})\b)", re.I)
DOT_BEFORE = re.compile(rf"(?:\.|{_DOT})\Z", re.I)
LONGEST_DOT = 19  # characters that _DOT can match: "point", two brackets and four gaps
TOKENS = re.compile(rf"(?P<at>{_AT}|\s{{1,3}}at\s{{1,3}}|\s{{0,3}}@\s{{0,3}})|(?P<dot>{_DOT})|(?P<digit>\b(?:{_WORD})\b)"
                    r"|(?P<plus>\bplus\b[\s-]{0,3})|(?P<gap>[\s,-]+)", re.I)
COUNTED_WORDS = frozenset([*DIGIT_WORDS, *"0123456789", "dot", "punkt", "point", "punto"])
SEPARATORS = "-,.()[]{}<>"


def _plain(char: str) -> str | None:
    """The ASCII character that ``char`` is a compatibility form of, if it is one."""
    digit = unicodedata.digit(char, None)
    made = str(digit) if digit is not None else unicodedata.normalize("NFKC", char)
    return made if len(made) == 1 and "!" <= made <= "~" else None


class LookAlikes(dict):
    """What the first transducer puts out for a character outside ASCII; filled as characters appear."""

    def __missing__(self, char: str) -> str:
        made = "" if char in INVISIBLE else LOOKALIKE_LETTERS.get(char) or LOOKALIKE_MARKS.get(char) or _plain(char)
        self[char] = char if made is None else made
        return self[char]


LOOKALIKES = LookAlikes()


def luhn(digits: str) -> bool:
    """Whether a number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, in one pass from ``@`` to ``@``."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of everything that stands undisguised; kinds by their place in KINDS."""
    spans = [(start, 0, end) for start, end in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append((m.start(), 3, m.end()))
    return sorted(spans)


class Rewritten:
    """A text and, for each of its characters, the span of source characters that it stands for."""

    def __init__(self, text: str, starts: Sequence[int], ends: Sequence[int]):
        self.text, self.starts, self.ends = text, starts, ends

    def source(self, start: int, end: int) -> tuple[int, int]:
        return self.starts[start], self.ends[end - 1]


def unmask_characters(text: str) -> Rewritten:
    """The first transducer: look-alikes to ASCII, invisible characters to nothing."""
    made = [c if c < "\x80" else LOOKALIKES[c] for c in text]
    places = [i for i, c in enumerate(made) if c]
    return Rewritten("".join(made), places, [i + 1 for i in places])


def spells_number(lower: str) -> bool:
    """Whether SPELLED_NUMBER can match: true for every text that it matches, and for few others.

    The first and the last digit of a match may touch other characters; those between them are words
    of their own, with nothing but separators and words for "dot" in between.
    """
    for mark in SEPARATORS:
        lower = lower.replace(mark, " ")
    return b"\1" * (SPELLED_DIGITS - 2) in bytes(map(COUNTED_WORDS.__contains__, lower.split()))


def local_start(text: str, end: int, free: int) -> int:
    """Where the names, joined by dots or words for them, start that stand before ``end``, none before ``free``."""
    start, name_end = end, end
    while True:
        at = name_end
        while at > free and text[at - 1] in NAME_CHARACTERS:
            at -= 1
        if at == name_end:
            return start
        start = at
        dot = DOT_BEFORE.search(text, max(free, start - LONGEST_DOT), start)
        if not dot:
            return start
        name_end = dot.start()


def stretches(text: str) -> Iterator[tuple[int, int, bool]]:
    """Start and end of what reads like a spelled number (true) or like a disguised address (false)."""
    lower = text.lower()
    if spells_number(lower):
        yield from ((*m.span(), True) for m in SPELLED_NUMBER.finditer(text))
    if any(sign in lower for sign in (" dot", " punkt", " punto", "(", "[", "{", "<", "@")):
        free = 0
        for m in FROM_AT_ON.finditer(text):
            start = local_start(text, m.start(), free)
            if start < m.start():
                free = m.end()
                yield start, free, False


def unmask_words(source: Rewritten) -> Iterator[tuple[Rewritten, bool]]:
    """The second transducer, over each stretch that reads like a spelled number or address.

    Yields the rewritten stretch, and whether it is a spelled number.
    """
    for at, stretch_end, number in stretches(source.text):
        chars: list[str] = []
        starts: list[int] = []
        ends: list[int] = []
        while at < stretch_end:
            m = TOKENS.match(source.text, at, stretch_end)
            if m and m.end() > at:
                kind = m.lastgroup
                put = {"at": "@", "dot": ".", "plus": "+", "gap": ""}.get(kind) if kind != "digit" \
                    else DIGIT_WORDS[m[0].lower()]
                end = m.end()
                if not number and kind in ("digit", "gap", "plus"):
                    put = m[0]
            else:
                put, end = source.text[at], at + 1
            if len(put) == end - at:
                places = [source.source(i, i + 1) for i in range(at, end)]
            else:
                places = [source.source(at, end)] * len(put)
            chars += put
            starts += [a for a, _ in places]
            ends += [b for _, b in places]
            at = end
        yield Rewritten("".join(chars), starts, ends), number


def disguised_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` in source characters of what only shows once disguises are undone."""
    if not text.isascii() and any(LOOKALIKES[c] != c for c in set(text) if c > "\x7f"):
        source = unmask_characters(text)
        found = {(*source.source(start, end), kind) for start, kind, end in plain_spans(source.text)}
    else:
        source, found = Rewritten(text, range(len(text)), range(1, len(text) + 1)), set()
    for stretch, number in unmask_words(source):
        spans = plain_spans(stretch.text)
        digits = sum(c.isdigit() for c in stretch.text)
        if number and not spans and "." not in stretch.text and 10 <= digits <= 15:
            spans = [(0, 3, len(stretch.text))]  # digits spelled one by one are a phone number without its plus
        found |= {(*stretch.source(start, end), kind) for start, kind, end in spans}
    return sorted((start, kind, end) for start, end, kind in found)


def personal_data(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """The plain spans, and all spans: also those behind a disguise that no plain span of their kind covers."""
    plain = plain_spans(text)
    hidden = [(start, kind, end) for start, kind, end in disguised_spans(text)
              if not any(k == kind and a <= start and end <= b for a, k, b in plain)]
    return plain, sorted(plain + hidden)


def personal_data_spans(documents: DataFrame) -> DataFrame:
    """One row per document: how much plain personal data of each kind it has, and where all of it is.

    ``spans`` lists ``kind:start:end`` in code points of the source text, end exclusive, by start, then
    kind; ``base_sha256`` is the digest of the same list for the undisguised part.  A null or empty
    text has no spans; repeated rows stay repeated.
    """
    def listed(spans: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def row(text: str) -> tuple:
        plain, spans = personal_data(text)
        counts = [sum(kind == k for _, kind, _ in plain) for k in range(len(KINDS))]
        return *counts, hashlib.sha256(listed(plain).encode()).hexdigest(), listed(spans)

    return map_texts(documents, ["doc_id"], "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                     "spans string", lambda: lambda texts: [row(text) for text in texts])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return personal_data_spans(read_documents(spark, tables_dir))
