from pyspark.sql import functions as F

from housefeed.feeds import Rule
from housefeed.operators.dedup import keep_first, keep_latest
from housefeed.operators.keys import dense_keys, extend_keys
from housefeed.operators.profile import null_profile
from housefeed.operators.quality import failed_rules, rule_counts

# Made-up address rows, with NULLs, repeats and a tab-prefixed value.
ROWS = [("b", "2"), ("a", None), ("a", "1"), (None, "x"), ("b", "2"), ("\tb", "1"), ("a", None), ("", "z")]


def brute_force_keys(rows):
    distinct = sorted(set(rows), key=lambda r: tuple((v is not None, v or "") for v in r))
    return {r: i + 1 for i, r in enumerate(distinct)}


def test_dense_keys_match_sorted_numbering(spark):
    df = spark.createDataFrame(ROWS, "p string, q string")
    got = {(r.p, r.q): r.k for r in dense_keys(df, ["p", "q"], "k").collect()}
    assert got == brute_force_keys(ROWS)


def test_dense_keys_do_not_depend_on_partitioning(spark):
    rows = [(f"k{i % 37:03d}", str(i % 5)) for i in range(500)]
    a = spark.createDataFrame(rows, "p string, q string").repartition(7)
    b = spark.createDataFrame(list(reversed(rows)), "p string, q string").coalesce(1)
    ka = sorted(tuple(r) for r in dense_keys(a, ["p", "q"], "k", partitions=5).collect())
    kb = sorted(tuple(r) for r in dense_keys(b, ["p", "q"], "k", partitions=3).collect())
    assert ka == kb
    assert [r[0] for r in ka] == list(range(1, len(ka) + 1))


def test_extend_keys_keeps_existing_numbers(spark):
    old = spark.createDataFrame([(1, "b", None), (2, "d", "1")], "k long, p string, q string")
    new = spark.createDataFrame([("a", "1"), ("b", None), ("c", None), ("d", "1")], "p string, q string")
    got = sorted(tuple(r) for r in extend_keys(old, new, ["p", "q"], "k").collect())
    assert got == [(1, "b", None), (2, "d", "1"), (3, "a", "1"), (4, "c", None)]


def test_keep_first_and_latest_by_order(spark):
    df = spark.createDataFrame(
        [("k", 2, "late"), ("k", 1, "early"), (None, 5, "n1"), (None, 3, "n0"), ("j", 1, "only")],
        "key string, t int, v string")
    first = {r.key: r.v for r in keep_first(df, ["key"], ["t"]).collect()}
    latest = {r.key: r.v for r in keep_latest(df, ["key"], ["t"]).collect()}
    assert first == {"k": "early", None: "n0", "j": "only"}
    assert latest == {"k": "late", None: "n1", "j": "only"}


def test_null_profile_counts_nulls_only(spark):
    df = spark.createDataFrame([("", None), (" ", "x"), (None, None)], "a string, b string")
    row = null_profile(df).first()
    assert row.asDict() == {"a_missing_count": 1, "b_missing_count": 2}
    empty = null_profile(df.where(F.lit(False))).first()
    assert empty.asDict() == {"a_missing_count": 0, "b_missing_count": 0}


def test_rules_count_null_as_failure_and_keep_rows(spark):
    rules = [Rule("valid_price", "`Price` IS NOT NULL AND `Price` >= 0"), Rule("valid_pc", "`Postcode` IS NOT NULL")]
    df = spark.createDataFrame([(5, "A"), (-1, None), (None, ""), (0, "B")], "Price int, Postcode string")
    counts = {r.rule: (r.passed, r.failed) for r in rule_counts(df, rules, "t").collect()}
    assert counts == {"valid_price": (2, 2), "valid_pc": (3, 1)}
    flagged = [r.f for r in df.select(failed_rules(rules).alias("f")).collect()]
    assert flagged == [[], ["valid_pc", "valid_price"], ["valid_price"], []]


def test_previous_row_matches_brute_force_with_a_hot_key(spark):
    from housefeed.operators.sequence import with_previous

    # A made-up hot key holding most rows, NULL keys, and ties broken by id.
    rows = [("hot", None, d % 50, f"id{d:04d}") for d in range(400)]
    rows += [("a", "x", 3, "i1"), ("a", "x", 1, "i2"), ("a", None, 2, "i3"), (None, None, 1, "n1"),
             (None, None, 1, "n0"), ("b", "y", 7, "j")]
    df = spark.createDataFrame(rows, "k1 string, k2 string, t int, id string")
    got = {r.id: r.previous_id for r in with_previous(df, ["k1", "k2"], ["t", "id"], ["id"], partitions=6).collect()}
    expected = {}
    groups = {}
    for k1, k2, t, ident in rows:
        groups.setdefault((k1, k2), []).append((t, ident))
    for members in groups.values():
        members.sort()
        for i, (_, ident) in enumerate(members):
            expected[ident] = members[i - 1][1] if i else None
    assert got == expected
