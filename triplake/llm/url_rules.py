"""URL filtering by given host rules and by mined token combinations.

A given rule names a host and the start of a path; it holds for the host and
all its subdomains, and the longest fitting rule decides. Other URLs are
judged by association rules: FP-growth finds combinations of URL tokens
(parts of the host, path and query) that labelled pages have in common, and
keeps those that imply an unwanted page with enough support and confidence.
Tokens that always come together, as the parameters of one script do, are mined
as one, since every selection of them would be a rule of its own; any of them
then fits. A rule is looked up by its rarest token, so a page meets only the
rules that may fit it, and then has to hold all of the rule's tokens.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.tables import settle

# host, start of the path, verdict
HOST_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
MIN_CONFIDENCE = 0.8
# Unwanted pages that prove a rule, however many others are labelled.
MIN_PAGES = 20
UNWANTED = "=unwanted"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Host in lower case; empty for a null url or one without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Path up to the query or fragment; empty as for the host."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL, 2)


def url_tokens(url: Column) -> Column:
    """Distinct tokens: host labels, path segments and query words, each
    marked with the part that it stands in."""
    tail = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)[?#].*$", 0)
    mark = lambda text, cut, sign: F.transform(F.filter(F.split(text, cut), lambda t: t != ""), lambda t: F.concat(F.lit(sign), t))
    return F.array_distinct(F.concat(mark(url_host(url), r"\.", "."), mark(url_path(url), "/", "/"), mark(tail, "[?#&=]", "?")))


def host_rule(host: Column, path: Column, rules: tuple = HOST_RULES) -> Column:
    """The longest fitting rule as ``rule, verdict``; null if none fits."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def inseparable(baskets: DataFrame, min_pages: int) -> DataFrame:
    """``name, alike``: lists of tokens that stand on exactly the same pages, at
    least ``min_pages`` of them unwanted, under the name of the first token.
    No list is longer than one page's tokens."""
    each = baskets.select("row", "unwanted", F.explode("tokens").alias("token"))
    # Equal numbers of pages and equal hashes over them: the same pages.
    pages = [F.count(F.lit(1)).alias("pages"), F.bit_xor(F.xxhash64("row")).alias("mark"), F.bit_xor(F.xxhash64("row", F.lit(1))).alias("other")]
    tokens = each.groupBy("token").agg(F.count_if("unwanted").alias("bad"), *pages).where(F.col("bad") >= min_pages)
    return tokens.groupBy("pages", "mark", "other").agg(F.min("token").alias("name"), F.collect_list("token").alias("alike")).select("name", "alike")


def mine_rules(labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules ``anchor, tokens, confidence`` from ``url, unwanted`` rows.

    ``tokens`` holds lists of tokens; a page must have one of each. ``anchor``
    is one of the rarest list, and a rule has a row for each. A rule needs ``min_pages`` unwanted
    pages, a number that does not grow with the table. Rows with a null label teach
    nothing; without labelled rows there are no rules.
    """
    unwanted = F.when(F.col("unwanted"), F.array(F.lit(UNWANTED))).otherwise(F.array().cast("array<string>"))
    known = labelled.where("unwanted is not null").select("unwanted", url_tokens(F.col("url")).alias("tokens"), F.monotonically_increasing_id().alias("row"))
    known = settle(known, "labelled-urls")
    alike = settle(inseparable(known, min_pages), "url-tokens")
    named = known.select("row", F.explode("tokens").alias("name")).join(alike, "name").groupBy("row").agg(F.collect_list("name").alias("items"))
    baskets = known.select("row", "unwanted").join(named, "row").select(F.concat("items", unwanted).alias("items"))
    # Half a page less keeps rounding from asking for one more.
    enough = (min_pages - 0.5) / max(baskets.count(), min_pages)
    model = FPGrowth(itemsCol="items", minSupport=enough, minConfidence=min_confidence).fit(baskets)
    proven = (F.col("consequent") == F.array(F.lit(UNWANTED))) & (F.col("support") >= enough)
    rules = model.associationRules.where(proven).select(F.col("antecedent").alias("tokens"), "confidence")
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("name"), "freq")
    each = rules.select("*", F.explode("tokens").alias("name")).join(counts, "name").join(alike, "name")
    whole = each.groupBy("tokens", "confidence").agg(F.min_by("alike", F.struct("freq", "name")).alias("rarest"), F.collect_list("alike").alias("lists"))
    return settle(whole.select(F.explode("rarest").alias("anchor"), F.col("lists").alias("tokens"), "confidence"), "url-rules")


def judge_urls(pages: DataFrame, rules: DataFrame, host_rules: tuple = HOST_RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, confidence`` for every page.

    ``verdict`` comes from the longest host rule, which ``rule`` then names;
    else it is ``block`` if a mined rule fits, with the highest ``confidence``
    of those that do, and ``allow`` otherwise. Page ids must be unique.
    """
    url = F.col("url")
    given = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), url_tokens(url).alias("held"))
    given = given.withColumn("by_host", host_rule(F.col("host"), F.col("path"), host_rules))
    asked = given.where("by_host is null").select("page_id", "held", F.explode("held").alias("anchor"))
    fitting = asked.join(rules, "anchor").where(F.forall("tokens", lambda alike: F.arrays_overlap(alike, F.col("held"))))
    mined = fitting.groupBy("page_id").agg(F.max("confidence").alias("confidence"))
    judged = given.join(mined, "page_id", "left")
    by_tokens = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("by_host.rule").alias("rule"), F.coalesce("by_host.verdict", by_tokens).alias("verdict"), "confidence")


def filter_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge the url of every page of ``pages``.

    Learns from the pages whose document, of the same id, is labelled: one of
    low quality or a toxic one is unwanted.
    """
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    unwanted = labels.select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted"))
    return judge_urls(pages, mine_rules(pages.select("page_id", "url").join(unwanted, "page_id").select("url", "unwanted")))
