"""Blocking web pages by their addresses, with stated rules and rules mined from labels.

FP-growth finds combinations of address tokens that often go with a bad label. A
combination becomes a rule if enough labelled pages have it and most of them are
bad. Tokens that occur on the same pages are mined as one, and a rule lists them as
alternatives. Each rule is filed under its rarest part, so an address meets only the
rules that one of its tokens can bring up. Stated rules for hosts and paths come first.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.session import reliable_checkpoint


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for null or where there is none."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host(url: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(after_scheme(url), r"^[^/?#]*", 0), upper, upper.lower())


def path(url: Column) -> Column:
    return F.regexp_extract(after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def tokens(url: Column) -> Column:
    """The distinct tokens of an address: its host and the domains above it, path words, numbers too, and query keys."""
    labels = F.split(host(url), r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.concat(F.lit("host:"), F.array_join(F.slice(labels, k, F.size(labels)), ".")))
    words = F.transform(F.regexp_extract_all(path(url), F.lit(r"([^/._\-]+)"), 1), lambda x: F.concat(F.lit("path:"), F.lower(x)))
    keys = F.transform(F.regexp_extract_all(after_scheme(url), F.lit(r"[?&]([^=&#]+)"), 1), lambda x: F.concat(F.lit("key:"), x))
    return F.array_distinct(F.concat(domains, words, keys))


def mine_rules(labelled: DataFrame, least_pages: int = 20, least_confidence: float = 0.6) -> DataFrame:
    """Rules (parts, confidence) from ``labelled`` (url, bad); each part is a list of alternative tokens.

    A rule's tokens occur together on at least ``least_pages`` bad pages, however many
    are labelled; of the pages that have them at least ``least_confidence`` are bad,
    and a larger share than of all pages. A rule that is no surer than one with a part
    less is left out, as it could only match pages that the shorter one matches too.
    Without enough bad pages there are no rules.
    """
    pages = labelled.dropna().select(F.monotonically_increasing_id().alias("id"), "bad", tokens(F.col("url")).alias("items"))
    n, n_bad = pages.agg(F.count("*"), F.count_if("bad")).first()
    if n_bad < least_pages:
        return labelled.sparkSession.createDataFrame([], "parts array<array<string>>, confidence double")
    single = pages.select("id", "bad", F.explode("items").alias("token"))
    who = F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("who")
    uses = single.groupBy("token").agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad"), who).filter(F.col("n_bad") >= least_pages)
    # Any of the tokens that occur on the same pages can stand for the others.
    alike = uses.groupBy("n", "who").agg(F.min("token").alias("item"), F.sort_array(F.collect_list("token")).alias("tokens")).drop("who")
    held = single.join(alike.select("item", F.explode("tokens").alias("token")), "token").groupBy("id", "bad").agg(F.collect_set("item").alias("items"))
    baskets = held.filter("bad").select("items").cache()
    # Half a page less, as the share times the number of pages is rounded up.
    found = FPGrowth(itemsCol="items", minSupport=(least_pages - 0.5) / baskets.count()).fit(baskets).freqItemsets
    baskets.unpersist()
    parts = found.select(F.sort_array("items").alias("items"), "freq").select("items", "freq", F.explode("items").alias("item")).join(alike, "item")
    rules = parts.groupBy("items", "freq").agg(F.sort_array(F.collect_list(F.struct("n", "item", "tokens"))).alias("parts"))
    met = held.select(F.col("items").alias("has"), F.explode("items").alias("rarest")).join(rules.withColumn("rarest", F.col("parts")[0]["item"]), "rarest")
    whole = met.filter(F.size(F.array_except("items", "has")) == 0).groupBy("items").agg(F.first("parts").alias("parts"), (F.first("freq") / F.count("*")).alias("confidence"))
    sure = whole.filter((F.col("confidence") >= least_confidence) & (F.col("confidence") > n_bad / n))
    sure = reliable_checkpoint(sure.select("items", F.transform("parts", lambda part: part["tokens"]).alias("parts"), "confidence"))
    shorter = sure.select("items", "confidence", F.explode(F.transform("items", lambda item: F.array_remove("items", item))).alias("fewer"))
    known = sure.select(F.col("items").alias("fewer"), F.col("confidence").alias("as_sure"))
    needless = shorter.join(known, "fewer").filter("as_sure >= confidence").select("items")
    return sure.join(needless, "items", "left_anti").select("parts", "confidence")


def matched_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, confidence) of the addresses that have all tokens of some rule."""
    held = pages.select("url").dropna().distinct().withColumn("has", tokens(F.col("url")))
    filed = rules.withColumn("token", F.explode(F.col("parts")[0]))
    met = held.withColumn("token", F.explode("has")).join(filed, "token")
    whole = met.filter(F.forall("parts", lambda part: F.arrays_overlap(part, "has")))
    return whole.groupBy("url").agg(F.max("confidence").alias("confidence"))


def stated_rule(host: Column, path: Column, rules: list[tuple[str, str, str]], part: int) -> Column:
    """Of the longest of ``rules`` (verdict, host, path) that fits: its verdict (0) or name (1)."""
    out = F.lit(None).cast("string")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        out = F.when(fits, (verdict, domain + start)[part]).otherwise(out)
    return out


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """Per row of ``pages`` (page_id, url): host, path, stated rule, verdict and the mined confidence.

    The longest stated rule for the host or a domain above it decides. Without one, a
    page is blocked where a mined rule matches and else allowed. A null address has
    an empty host and path and is allowed.
    """
    mined = matched_pages(pages, mine_rules(labelled))
    judged = pages.select("page_id", "url").join(mined, "url", "left").select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "confidence")
    stated = lambda part: stated_rule(F.col("host"), F.col("path"), rules, part)
    own = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", stated(1).alias("rule"), F.coalesce(stated(0), own).alias("verdict"), "confidence")
