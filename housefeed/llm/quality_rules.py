"""Quality rules that run as a short-circuit cascade, cheapest rejection first.

Every rule is a condition on counts of a text.  On a sample of documents each rule is run alone: the
time it takes is its cost, the share of documents it rejects its selectivity.  The cascade then tries
the rules in order of rejections per second and stops at the first that rejects, so the order changes
the time of a run, never its verdicts.  Everything is built-in functions inside Spark.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from housefeed.llm.texts import read_documents

WORD = r"[^\x20\x09-\x0D]+"
SAMPLE_ROWS = 2000

# A condition that a good text never meets, by name.  They hold for texts in any language with spaces.
REJECTIONS = {
    "mean_word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
    "symbols": "n_symbols * 10 > n_words",
    "repeated_lines": "n_dup_lines * 10 > 3 * n_lines",
    "few_letters": r"regexp_count(text, '\\p{L}') * 10 < 6 * word_chars",
    "unfinished_lines": r"regexp_count(text, '(?:\\.\\.\\.|…)[\\x20\\t]*(?:\\n|$)') * 10 > 3 * n_lines",
}


def text_counts(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` and the counts that the rules use; a null text counts as empty.

    ``n_repeat_words`` counts the words that lie in a window of five words found twice or more.
    """
    words = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    counted = words.select(
        "doc_id", "text", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""CASE WHEN size(words) > 5 THEN transform(sequence(1, size(words) - 4), i ->
                  xxhash64(words[i - 1], words[i], words[i + 1], words[i + 2], words[i + 3]))
                  ELSE CAST(array() AS array<bigint>) END""").alias("windows"))
    # Only a text with a repeated window has its windows sorted, with their places.
    ordered = counted.withColumn("ordered", F.expr("""CASE WHEN size(array_distinct(windows)) < size(windows) THEN
        array_sort(transform(windows, (hash, at) -> named_struct('hash', hash, 'at', at))) END""")).drop("windows")
    repeated = ordered.withColumn("places", F.expr("""array_sort(transform(filter(
        transform(ordered, (w, k) -> named_struct('at', w.at, 'twice',
            (k > 0 AND ordered[greatest(k - 1, 0)].hash = w.hash)
            OR (k + 1 < size(ordered) AND ordered[least(k + 1, size(ordered) - 1)].hash = w.hash))),
        w -> w.twice), w -> w.at))""")).drop("ordered")
    covered = F.expr("""coalesce(aggregate(transform(places, (at, k) ->
        CASE WHEN k + 1 < size(places) THEN least(5, places[least(k + 1, size(places) - 1)] - at) ELSE 5 END),
        0L, (sum, n) -> sum + n), 0L)""")
    return repeated.withColumn("n_repeat_words", covered).drop("places")


def sampled(documents: DataFrame, rows: int = SAMPLE_ROWS, seed: int = 7) -> DataFrame:
    """About ``rows`` of the documents, drawn before anything is counted in their texts."""
    return documents.sample(min(1.0, rows / max(documents.count(), 1)), seed)


def rule_order(counts: DataFrame, rules: dict[str, str]) -> list[str]:
    """The rules by rejections per second on the counts of a sample, best first."""
    sample = counts.persist()
    sample.count()

    def run(condition: Column) -> tuple[float, int]:
        start = time.perf_counter()
        rejected = sample.agg(F.count_if(condition)).first()[0]
        return time.perf_counter() - start, rejected

    run(F.lit(False))
    idle = run(F.lit(False))[0]
    gain = {}
    for name, rule in rules.items():
        seconds, rejected = run(F.expr(rule))
        gain[name] = rejected / max(seconds - idle, 1e-3), -seconds
    sample.unpersist()
    return sorted(rules, key=gain.__getitem__, reverse=True)


def cascade(rules: dict[str, str], order: list[str]) -> Column:
    """True where no rule rejects; a rule is evaluated only if those before it let the text pass."""
    passed = F.when(F.expr(rules[order[0]]), F.lit(False))
    for name in order[1:]:
        passed = passed.when(F.expr(rules[name]), F.lit(False))
    return passed.otherwise(F.lit(True))


def quality_verdicts(documents: DataFrame, rules: dict[str, str] = REJECTIONS) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    Under ten words, or a fifth of them in repeated windows, fail a text outright; the cascade judges
    the others.  Repeated rows stay repeated; an empty table gives an empty result.
    """
    counts = text_counts(documents)
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    kept = F.when(base_failed, F.lit(False)).otherwise(cascade(rules, rule_order(text_counts(sampled(documents)), rules)))
    return counts.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), kept.alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality verdicts on all documents."""
    return quality_verdicts(read_documents(spark, tables_dir))
