"""Which pages to take by their URL: listed rules first, boosted trees for the rest.

A rule names a host, with all its subdomains, and how the path starts.  URLs that no rule fits are judged by
gradient-boosted trees on what the URL looks like: its length and depth, its share of digits, its entropy, its
parameters, and how often labelled URLs with the same host suffix are blocked.  The trees learn from labelled
URLs; without any others, those that the rules decide are the labels.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from housefeed.llm.texts import checkpoint_folder

TRAINING_URLS = 20_000
TREES = 20
DEPTH = 4
SUFFIX_PRIOR = 10.0
FEATURES = ["url_length", "host_length", "path_length", "depth", "digit_ratio", "entropy", "parameters", "hyphens",
            "suffix_blocked"]


@dataclass(frozen=True)
class Rule:
    """``prefix`` is a host followed by the start of a path, such as ``example.org/en/``."""

    prefix: str
    blocks: bool


RULES = [Rule("org/", False), Rule("example.org/es/", True), Rule("example.org/en/1", True), Rule("com/fr/", False),
         Rule("com/de/", True)]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, A to Z in lower case, and path; both empty for a null URL or one without ``://``."""
    mark = F.instr(url, "://")
    after = F.when(mark > 0, F.substr(url, mark + 3))
    host = F.coalesce(F.regexp_extract(after, r"^[^/?#]*", 0), F.lit(""))
    path = F.coalesce(F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def with_rule(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, the longest ``rule`` that fits, and whether that ``blocks``; null if none fits."""
    host, path = url_parts(F.col("url"))
    parted = pages.withColumns({"host": host, "path": path})
    best = F.lit(None).cast("string")
    blocks = F.lit(None).cast("boolean")
    for rule in sorted(rules, key=lambda r: (len(r.prefix), r.prefix)):  # a later, longer one replaces a shorter one
        domain, slash, start = rule.prefix.partition("/")
        fits = ((F.col("host") == domain) | F.endswith("host", F.lit("." + domain))) & F.startswith("path", F.lit(slash + start))
        best, blocks = F.when(fits, F.lit(rule.prefix)).otherwise(best), F.when(fits, F.lit(rule.blocks)).otherwise(blocks)
    return parted.withColumns({"rule": best, "blocks": blocks})


def with_features(urls: DataFrame) -> DataFrame:
    """Add what the trees look at, except the statistics of suffixes; ``urls`` has ``url, host, path``."""
    url = F.coalesce("url", F.lit(""))
    length = F.greatest(F.length(url), F.lit(1))
    entropy = F.aggregate(
        F.transform(F.array_distinct(F.filter(F.split(url, ""), lambda c: c != "")),
                    lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / length),
        F.lit(0.0), lambda total, share: total - share * F.log2(share))
    return urls.withColumns({
        "url_length": F.length(url), "host_length": F.length("host"), "path_length": F.length("path"),
        "depth": F.regexp_count("path", F.lit("/+[^/]")), "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / length,
        "entropy": entropy, "parameters": F.regexp_count(url, F.lit("[?&][^&#=]+=")),
        "hyphens": F.regexp_count("host", F.lit("-")), "suffix": F.substring_index("host", ".", -1)})


@dataclass(frozen=True)
class UrlModel:
    """Trees with the share of blocked URLs per host suffix; ``prior`` is the share over all."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    prior: float


def _assembled(featured: DataFrame, suffixes: DataFrame, prior: float) -> DataFrame:
    known = featured.join(suffixes, "suffix", "left").withColumn("suffix_blocked", F.coalesce("suffix_blocked", F.lit(prior)))
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(known)


def learn_urls(labelled: DataFrame, training_urls: int = TRAINING_URLS) -> UrlModel:
    """Fit the trees to ``labelled`` (``url, host, path, blocks``).

    Each URL counts once.  At most ``training_urls`` are used, those with the smallest hashes, so the choice
    is the same in every run.  With labels of one kind only there are no trees, and all URLs get that label.
    """
    checkpoint_folder(labelled.sparkSession)
    chosen = labelled.where("blocks IS NOT NULL AND url IS NOT NULL").groupBy("url", "host", "path").agg(
        F.max("blocks").cast("double").alias("label")).orderBy(F.xxhash64("url"), "url").limit(training_urls)
    featured = with_features(chosen).checkpoint()
    counts = featured.agg(F.avg("label"), F.count(F.lit(1))).first()
    prior = counts[0] or 0.0
    suffixes = featured.groupBy("suffix").agg(
        ((F.sum("label") + prior * SUFFIX_PRIOR) / (F.count(F.lit(1)) + SUFFIX_PRIOR)).alias("suffix_blocked")).checkpoint()
    if prior in (0.0, 1.0):
        return UrlModel(None, suffixes, prior)
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(
        _assembled(featured, suffixes, prior).select("features", "label"))
    return UrlModel(trees, suffixes, prior)


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = tuple(RULES), labelled: DataFrame | None = None) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    ``labelled`` (``url, blocks``) teaches the trees; by default the URLs that a rule decides do.  The verdict is
    ``allow`` or ``block``: the rule's, else the trees'.  Where there is nothing to learn from, URLs are allowed.
    A null or empty URL, or one without ``://``, has an empty host and path and is judged like any other; repeated
    rows are judged alike, and further columns don't matter.
    """
    ruled = with_rule(pages.select("page_id", "url"), rules)
    if labelled is None:
        taught = ruled
    else:
        host, path = url_parts(F.col("url"))
        taught = labelled.select("url", "blocks").withColumns({"host": host, "path": path})
    model = learn_urls(taught)
    if model.trees is None:
        blocks = F.lit(model.prior == 1.0)
        judged = ruled
    else:
        blocks = F.col("prediction") == 1.0
        judged = model.trees.transform(_assembled(with_features(ruled), model.suffixes, model.prior))
    return judged.select("page_id", "host", "path", "rule",
                         F.when(F.coalesce("blocks", blocks), "block").otherwise("allow").alias("verdict"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A verdict for every page."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
