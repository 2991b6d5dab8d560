"""Verdicts on URLs: curated rules first, mined token rules for the rest.

Curated rules name a host and the beginning of a path; the longest that fits decides.  URLs they
decide are labels.  FP-growth mines which combinations of URL tokens go with which label, and the
combinations with enough support and confidence judge the URLs that no curated rule covers.
Each mined rule is indexed under its rarest token, so a URL is compared only with rules that share it.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Host and path with the verdict for all URLs below them.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
DEFAULT = "allow"
MIN_SUPPORT, MIN_CONFIDENCE = 0.002, 0.6
LONGEST_COMBINATION = 3
_LOWER = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), *_LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct tokens of a URL: labels of the host, words of the path, with numbers as one token."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    words = F.split(F.regexp_replace(F.translate(path, *_LOWER), r"\d+", "0"), r"[^\p{L}\p{N}]+")
    words = F.transform(words, lambda x: F.concat(F.lit("path:"), x))
    return F.array_except(F.concat(labels, words), F.array(F.lit("host:"), F.lit("path:")))


def curated_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it and whose path begins the URL's; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):  # later conditions come first
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(slash + rule_path)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def token_groups(labelled: DataFrame, min_support: float) -> DataFrame:
    """Tokens in at least a share ``min_support`` of the rows, as (token, members).

    Tokens that always occur together are one group under the first of them, ``token``.  There are at most as
    many groups as a URL has tokens, divided by ``min_support``, whatever the number of URLs.
    """
    rows = labelled.agg(F.count(F.lit(1))).scalar()
    alike = labelled.groupBy("tokens").agg(F.count(F.lit(1)).alias("n"))
    found = alike.select("n", F.xxhash64("tokens").alias("a"), F.xxhash64(F.lit(1), "tokens").alias("b"), F.explode("tokens").alias("token"))
    found = found.groupBy("token").agg(F.sum("n").alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")).where(F.col("n") >= rows * min_support)
    members = found.groupBy("n", "a", "b").agg(F.sort_array(F.collect_list("token")).alias("members"))
    return members.select(F.col("members")[0].alias("token"), "members")


def mine_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations that go with a verdict, from rows (tokens, verdict).

    Columns: antecedent, verdict, confidence, support.  A combination of up to 3 tokens counts if the shares of
    URLs that have it, and of those with the verdict among them, reach the minimums.  Combinations whose tokens
    always occur together are one row: its antecedent has up to 3 groups of tokens, and any token of a group can stand
    for it.  So a path shared by many URLs adds one item to the search, however many words it has.
    """
    groups = token_groups(labelled, min_support)
    first = F.array_intersect("tokens", F.coalesce(groups.agg(F.collect_list("token")).scalar(), F.array().cast("array<string>")))
    items = labelled.select(F.array_append(first, F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    found = FPGrowth(minSupport=min_support, minConfidence=min_confidence).fit(items).associationRules
    verdict = F.col("consequent")[0]
    found = found.where(verdict.startswith("verdict:") & (F.size("antecedent") <= LONGEST_COMBINATION))
    members = groups.agg(F.map_from_entries(F.collect_list(F.struct("token", "members")))).scalar()
    found = found.withColumn("members", members).withColumn("antecedent", F.transform("antecedent", lambda token: F.col("members")[token]))
    return found.select("antecedent", F.substring_index(verdict, ":", -1).alias("verdict"), "confidence", "support")


def match_rules(urls: DataFrame, key: str, rules: DataFrame) -> DataFrame:
    """The best mined rule of each URL, as (key, mined): the most confident, then the most specific one.

    URLs without any are left out.  A rule is indexed under the tokens of its rarest group.
    """
    rules = rules.withColumn("rule_id", F.xxhash64("antecedent", "verdict"))
    frequency = urls.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("n"))
    posting = rules.select("rule_id", F.posexplode("antecedent").alias("place", "members")).select("rule_id", "place", F.explode("members").alias("token"))
    size = posting.join(frequency, "token", "left").groupBy("rule_id", "place").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    rarest = size.groupBy("rule_id").agg(F.min(F.struct("n", "place"))["place"].alias("place"))
    index = rules.join(rarest, "rule_id").withColumn("token", F.explode(F.col("antecedent")[F.col("place")]))
    found = urls.select(key, "tokens", F.explode("tokens").alias("token")).join(index, "token")
    found = found.where(F.forall("antecedent", lambda members: F.arrays_overlap(members, "tokens")))
    shared = F.least(F.size(F.array_intersect(F.flatten("antecedent"), "tokens")), F.lit(LONGEST_COMBINATION))
    rank = F.struct("confidence", shared.alias("n"), "support", "verdict")
    return found.groupBy(key).agg(F.max(rank)["verdict"].alias("mined"))


def judge_urls(pages: DataFrame, key: str = "page_id", rules: dict[str, str] = RULES) -> DataFrame:
    """Judge every URL, by unique key.

    Columns: key; host; path; rule (the curated one that decided, else null); verdict.  A URL that
    neither a curated nor a mined rule fits is allowed, as is one that is null.
    """
    parts = pages.select(key, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parts = parts.withColumn("rule", curated_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    parts = parts.withColumn("ruled", verdicts[F.col("rule")]).withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    mined = mine_rules(parts.where("ruled is not null").select("tokens", F.col("ruled").alias("verdict")))
    matched = match_rules(parts.where("ruled is null").select(key, "tokens"), key, mined)
    return parts.join(matched, key, "left").select(
        key, "host", "path", "rule", F.coalesce("ruled", "mined", F.lit(DEFAULT)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet"))
