import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from housefeed.llm.exact_dedup import exact_duplicates, without_exact_duplicates

OPENING = "the same opening " * 30
ROWS = [(1, "Some Text"), (2, "some text"), (3, "SOME TEXT"), (4, "École"), (5, "école"), (6, None), (7, ""), (8, "ten chars!"),
        (9, OPENING + "a"), (10, OPENING + "b"), (11, OPENING + "A"), (12, "only here"), (12, "only here"), (None, "some text")]


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_groups_match_comparing_the_texts(documents):
    groups = defaultdict(list)
    for doc_id, text in ROWS:
        groups[_lower(text)].append(doc_id)
    expected = [(i, max((j for j in ids if j is not None), default=None), len(ids), hashlib.sha256(text.encode()).hexdigest())
                for text, ids in groups.items() for i in ids]
    got = exact_duplicates(documents(*ROWS), digest_all=True).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == sorted(expected, key=str)
    assert sum(r.kept for r in got) == len(groups)


def test_texts_that_cannot_be_equal_are_not_read(documents):
    digests = {r.doc_id: r.text_sha256 for r in exact_duplicates(documents((1, "a"), (2, "bb"), (3, "cc"), (4, "BB"))).collect()}
    assert digests[1] is None and digests[3] is None
    assert digests[2] == digests[4] == hashlib.sha256(b"bb").hexdigest()


def test_all_columns_stay(documents):
    table = documents(*ROWS).withColumns({"id": F.lit("x"), "kept": F.lit(1), "sha256": F.lit(2), "document": F.lit(3)})
    left = without_exact_duplicates(table)
    assert left.columns == table.columns
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 5, 7, 8, 10, 11, 12]
    assert without_exact_duplicates(table.limit(0)).count() == 0
