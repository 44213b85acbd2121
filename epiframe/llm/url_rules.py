"""Allows or blocks pages by their URLs.

A short list of curated rules decides first. From the pages it judges, frequent
pattern mining learns which combinations of URL tokens go with a verdict; these
association rules judge all other pages. A combination that is common among pages
without a curated rule says little, so its rule has to hold against those too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import cut, read_table

ALLOW, BLOCK = "allow", "block"
# Verdict by host and path start.
CURATED = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW, "net/es/": BLOCK, "net/fr/": BLOCK}
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.7
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: str) -> Column:
    """What follows the first ``://``, up to ``/``, ``?`` or ``#``, with ASCII letters lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def path_of(url: str) -> Column:
    """What follows the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def curated_rule(rules: list[str], host: str = "host", path: str = "path") -> Column:
    """The longest rule for the host or a domain above it whose path starts the page's; null without one."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, start = rule[:rule.index("/")], rule[rule.index("/"):]
        fits = ((F.col(host) == domain) | F.col(host).endswith("." + domain)) & F.col(path).startswith(start)
        found = F.when(fits, rule).otherwise(found)
    return found


def url_tokens(url: str, host: str = "host", path: str = "path") -> Column:
    """Distinct tokens of a URL: labels of the host, segments of the path with digits as ``0``, and query keys."""
    query = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)\?([^#]*)", 1)
    keys = F.transform(F.split(query, "&"), lambda q: F.concat(F.lit("?"), F.substring_index(q, "=", 1)))
    labels = F.transform(F.split(host, r"\."), lambda h: F.concat(F.lit("host:"), h))
    parts = F.transform(F.split(path, "/"), lambda p: F.concat(F.lit("/"), F.regexp_replace(p, "[0-9]+", "0")))
    return F.array_distinct(F.filter(F.concat(labels, parts, keys), lambda t: ~t.isin("host:", "/", "?")))


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
               min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``(tokens, verdict, confidence, support)`` from rows of ``tokens`` with a ``verdict``.

    Every labelled row counts. Rules below the support or confidence are dropped.
    """
    baskets = labelled.where("verdict is not null").select(
        F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    aim = F.get("consequent", F.lit(0))
    return model.associationRules.where(aim.startswith("verdict:")).select(
        F.col("antecedent").alias("tokens"), F.substring_index(aim, ":", -1).alias("verdict"), "confidence", "support")


def fitting_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Rows of ``urls``, each with every ``rule`` whose tokens are all among its ``tokens``.

    Rules are looked up by the one of their tokens that the fewest rules have, so a URL
    meets only rules that it shares that token with.
    """
    listed = rules.withColumn("rule", F.struct("confidence", "support", F.size("tokens"), "tokens", "verdict"))
    uses = listed.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("uses"))
    index = (listed.select("rule", F.explode("tokens").alias("token")).join(uses, "token")
             .groupBy("rule").agg(F.min_by("token", F.struct("uses", "token")).alias("token")))
    met = urls.withColumn("token", F.explode("tokens")).join(index, "token").drop("token")
    return met.where(F.size(F.array_except("rule.tokens", "tokens")) == 0)


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, verdict)`` for the URLs that have all tokens of a rule; the most confident rule decides."""
    return fitting_rules(urls.select("url", "tokens"), rules).groupBy("url").agg(
        F.max("rule").getField("verdict").alias("verdict"))


def hold_against(rules: DataFrame, n_labelled: int, others: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``rules`` mined from ``n_labelled`` rows, with their confidence over these and the rows of ``others``.

    The others have no verdict, so they bear out no rule. Rules that fall below the confidence are dropped.
    """
    sets = others.groupBy("tokens").agg(F.count("*").alias("n"))
    more = fitting_rules(sets, rules).groupBy("rule.tokens").agg(F.sum("n").alias("n")).select("tokens", "n")
    borne_out = F.col("support") * n_labelled
    share = borne_out / (borne_out / F.col("confidence") + F.coalesce("n", F.lit(0)))
    return rules.join(more, "tokens", "left").withColumn("confidence", share).drop("n").where(
        F.col("confidence") >= min_confidence)


def judge(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
          curated: dict[str, str] | None = None) -> DataFrame:
    """``(id, host, path, rule, verdict)`` for each row of ``pages``.

    ``rule`` is the curated rule that fits, else null. Pages that neither a curated
    nor a mined rule fits, and those without a URL, are allowed.
    """
    curated = CURATED if curated is None else curated
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    rows = rows.withColumn("host", host_of("url")).withColumn("path", path_of("url"))
    rows = rows.withColumn("rule", curated_rule(list(curated)))
    told = reduce(lambda out, r: F.when(F.col("rule") == r, curated[r]).otherwise(out), curated,
                  F.lit(None).cast("string"))
    rows = rows.withColumn("told", told)
    tokens = rows.withColumn("tokens", url_tokens("url"))
    labelled, others = tokens.where("rule is not null"), tokens.where("rule is null and size(tokens) > 0")
    rules = cut(mine_rules(labelled.select("tokens", F.col("told").alias("verdict"))))
    rules = cut(hold_against(rules, labelled.count(), others))
    mined = match_rules(others.select("url", "tokens").distinct(), rules)
    return rows.join(mined, "url", "left").select(
        "id", "host", "path", "rule", F.coalesce("told", "verdict", F.lit(ALLOW)).alias("verdict"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page with its host, path, curated rule and verdict."""
    return judge(read_table(spark, tables_dir, "pages")).withColumnRenamed("id", "page_id")
