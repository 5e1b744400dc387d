"""Judge URLs by rules on hosts and paths.

A rule names a host, with all its subdomains, and the start of a path. Instead
of testing every rule on every URL, each URL is expanded into the host-suffix and
path-prefix expressions that a rule could have, and these are joined with the
rules on a short hash prefix. The full digest then confirms a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.llm.common import have, read

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``(host, path, verdict)``. The fitting rule with the most
    characters decides; among equally long ones that with the longer host, and of
    rules that differ in the verdict only, ``block``. URLs without a fitting rule,
    null and malformed ones too, get ``default`` and a null rule. Rules with a null
    are ignored. Existing columns with the names of new ones are replaced.
    """
    have(pages, "url")
    have(rules, "host", "path", "verdict")
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = pages.select(*kept, host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.translate("host", UPPER, LOWER).alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")
    )
    rules = rules.withColumn("digest", _digest(F.col("rule_host"), F.col("rule_path")))
    # A rule can only equal an expression with as many host labels and path characters.
    shapes = rules.select(F.size(F.split("rule_host", r"\.")).alias("labels"), F.length("rule_path").alias("chars"))
    shapes = shapes.agg(F.collect_set(F.struct("labels", "chars")).alias("shapes"))
    # Each distinct URL is judged once, however many pages repeat it.
    urls = pages.select("host", "path").distinct().join(shapes)
    fit = lambda s: (s["labels"] <= F.size(F.split("host", r"\."))) & (s["chars"] <= F.length("path"))
    urls = urls.select("host", "path", F.explode(F.filter("shapes", fit)).alias("shape"))
    suffix = F.array_join(F.slice(F.split("host", r"\."), -F.col("shape.labels"), F.col("shape.labels")), ".")
    urls = urls.withColumn("own_digest", _digest(suffix, F.substring("path", F.lit(1), F.col("shape.chars"))))
    short = lambda digest: F.substring(digest, 1, 8)
    found = urls.withColumn("short", short(F.col("own_digest"))).join(rules.withColumn("short", short(F.col("digest"))), "short")
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("chars"), F.length("rule_host").alias("host_chars"),
        (F.col("rule_verdict") == "block").alias("blocks"), "rule_verdict", F.concat("rule_host", "rule_path").alias("rule"),
    )
    best = found.where("own_digest = digest").groupBy("host", "path").agg(F.max(rank).alias("best"))
    return pages.join(best, ["host", "path"], "left").select(
        *kept, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL, with the rule that decided it."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
