"""Data-quality rules: per-row flags, pass/fail counts and failed-rule lists.

A rule is a SQL predicate that should hold for every row.  Rules never drop
rows; a predicate that is false *or NULL* counts as a failure.  All counts
for one table come from a single aggregation pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from housefeed.feeds import INGEST_FILE, Rule


def passes(rule: Rule) -> Column:
    """True when the row satisfies the rule; never NULL."""
    return F.coalesce(F.expr(rule.predicate), F.lit(False))


def with_rule_flags(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add one boolean column per rule, named after the rule."""
    return df.withColumns({rule.name: passes(rule) for rule in rules})


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Sorted array of the names of the rules the row fails (empty if none)."""
    names = [F.when(~passes(rule), F.lit(rule.name)) for rule in rules]
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*names))))


def rule_counts(df: DataFrame, rules: Sequence[Rule], table: str,
                group_by: Sequence[str] = ()) -> DataFrame:
    """Passed and failed row counts of each rule, in one pass over ``df``.

    Returns ``table, *group_by, rule, rows, passed, failed``.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~passes(rule)).alias(f"_failed_{i}") for i, rule in enumerate(rules)]
    counted = df.groupBy(*group_by).agg(*aggs) if group_by else df.agg(*aggs)
    per_rule = F.explode(F.array(*[
        F.struct(F.lit(rule.name).alias("rule"), F.col(f"_failed_{i}").alias("failed"))
        for i, rule in enumerate(rules)
    ])).alias("r")
    return counted.select(
        F.lit(table).alias("table"), *group_by, per_rule, F.col("_rows").alias("rows"),
    ).select(
        "table", *group_by, F.col("r.rule").alias("rule"), "rows",
        (F.col("rows") - F.col("r.failed")).alias("passed"), F.col("r.failed").alias("failed"),
    )


def rule_report(tables: dict[str, tuple[DataFrame, Sequence[Rule]]]) -> DataFrame:
    """``table, rule, passed, failed`` for every rule of every stored table."""
    parts = [rule_counts(df, rules, name).select("table", "rule", "passed", "failed")
             for name, (df, rules) in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def batch_rule_metrics(df: DataFrame, rules: Sequence[Rule], table: str) -> DataFrame:
    """Rule counts of one micro-batch, per source file: ``table, file, rule, rows, failed``."""
    return (rule_counts(df, rules, table, group_by=[INGEST_FILE])
            .select("table", F.col(INGEST_FILE).alias("file"), "rule", "rows", "failed"))


def quarantine(df: DataFrame, rules: Sequence[Rule], table: str) -> DataFrame:
    """Rows failing at least one rule, with ``table`` and ``failed_rules`` added."""
    return (df.withColumn("failed_rules", failed_rules(rules))
            .where(F.size("failed_rules") > 0)
            .withColumn("table", F.lit(table)))
