"""Allow or block pages by their URLs: host and path rules, then boosted trees.

A rule such as ``net/es/`` holds for its host and all subdomains, where the path starts with
the rule's.  The longest rule decides.  URLs under no rule are judged by gradient-boosted trees
on lexical features, trained on the URLs that rules have labelled.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: (verdict, rule) with a rule as host, then path.
RULES = ((ALLOW, "com/"), (BLOCK, "example.com/en/"), (ALLOW, "www.example.com/en/"),
         (BLOCK, "net/es/"), (BLOCK, "net/fr/"))
#: Labelled URLs, chosen by a hash, that the trees are trained on.
TRAINING_URLS = 20_000
TREES, DEPTH = 10, 4
FEATURES = ("url_length", "host_length", "host_labels", "path_depth", "digit_ratio", "entropy",
            "parameters", "hyphens", "suffix_blocked")


def split_url(url: str = "url") -> tuple[Column, Column]:
    """Host in lower case, and path; both empty for a NULL or without ``://``."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return (F.translate(F.regexp_extract(text, pattern, 1), ascii_uppercase, ascii_lowercase),
            F.regexp_extract(text, pattern, 2))


def matching_rule(rules: Sequence[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; NULL for none."""
    chosen = verdict = F.lit(None).cast("string")
    for decision, rule in sorted(rules, key=lambda pair: len(pair[1])):
        host, slash, path = rule.partition("/")
        fits = (F.endswith(F.concat(F.lit("."), "host"), F.lit("." + host))
                & F.startswith("path", F.lit(slash + path)))
        chosen = F.when(fits, rule).otherwise(chosen)
        verdict = F.when(fits, decision).otherwise(verdict)
    return chosen, verdict


def _features(pages: DataFrame) -> DataFrame:
    """Lexical features of ``url``, ``host`` and ``path``."""
    counts = F.transform(
        F.array_distinct(F.split("text", "")),
        lambda char: (F.col("url_length") - F.length(F.replace("text", char, F.lit("")))) / F.col("url_length"))
    entropy = F.aggregate(counts, F.lit(0.0),
                          lambda total, share: total - F.when(share > 0, share * F.log2(share)).otherwise(0.0))
    queries = F.regexp_extract("text", r"\?([^#]*)", 1)
    return (pages.withColumn("text", F.coalesce("url", F.lit("")))
            .withColumn("url_length", F.length("text").cast("double"))
            .withColumns({
                "host_length": F.length("host").cast("double"),
                "host_labels": F.size(F.split("host", r"\.")).cast("double"),
                "path_depth": F.regexp_count("path", F.lit("/")).cast("double"),
                "digit_ratio": F.regexp_count("text", F.lit("[0-9]")) / F.greatest("url_length", F.lit(1.0)),
                "entropy": F.when(F.col("url_length") > 0, entropy).otherwise(0.0),
                "parameters": F.when(queries == "", 0.0).otherwise(F.size(F.split(queries, "&")).cast("double")),
                "hyphens": F.regexp_count("host", F.lit("-")).cast("double"),
                "suffix": F.substring_index("host", ".", -1)}))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES,
               training_urls: int = TRAINING_URLS) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rule`` is NULL where the trees decide.  If the labelled URLs are all allowed or all
    blocked, the others are judged alike; if there are none, they are allowed.  Only
    ``page_id`` and ``url`` are read; every row is judged, repeated and NULL ones too.
    """
    host, path = split_url()
    rule, decided = matching_rule(rules)
    parsed = (pages.select("page_id", "url").withColumns({"host": host, "path": path})
                   .withColumns({"rule": rule, "decided": decided}))
    labelled = _features(parsed.where("decided IS NOT NULL")).withColumn(
        "label", (F.col("decided") == BLOCK).cast("double"))
    # Share of blocked URLs per last host label, over all labelled URLs.
    suffixes = labelled.groupBy("suffix").agg(((F.sum("label") + 0.5) / (F.count("label") + 1.0)).alias("suffix_blocked"))
    sample = (labelled.select("url", "suffix", "label", *FEATURES[:-1])
                      .orderBy(F.xxhash64("url"), "url").limit(training_urls)
                      .join(suffixes, "suffix").coalesce(1).cache())
    labels = {row["label"] for row in sample.select("label").distinct().collect()}
    if len(labels) < 2:
        sample.unpersist()
        only = F.lit(BLOCK if labels == {1.0} else ALLOW)
        return parsed.select("page_id", "host", "path", "rule", F.coalesce("decided", only).alias("verdict"))
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=42).fit(
        assembler.transform(sample).select("features", "label"))
    sample.unpersist()
    judged = _features(parsed).join(suffixes, "suffix", "left").fillna(0.5, ["suffix_blocked"])
    verdict = F.coalesce("decided", F.when(F.col("prediction") == 1.0, BLOCK).otherwise(ALLOW))
    return trees.transform(assembler.transform(judged)).select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"))
