"""Judge urls by pattern rules, running only the rules that share a rare token with the url.

Each rule names literal tokens that every url it fits must contain, and is
indexed under the one that fewest urls contain.  A url's own tokens then fetch
its candidate rules by an equality join, and only those run regular expressions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.session import read_table

TOKEN = "[a-z0-9]+"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is a regular expression searched in host and path; ``tokens`` are whole tokens it always needs.

    Of several rules that fit, the highest ``rank`` wins, then the first ``name``.
    """

    name: str
    action: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int = 0


def prefix_rule(action: str, prefix: str) -> UrlRule:
    """A rule for a host with all its subdomains and every path that starts as given, such as ``example.com/en/``.

    The longest prefix wins, and any prefix wins over a plain pattern.
    """
    host, slash, path = prefix.partition("/")
    # A path may go on within its last word, so only words that something follows are sure to be whole.
    sure = re.findall(f"{TOKEN}(?=[^A-Za-z0-9])", path)
    pattern = rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}"
    return UrlRule(prefix, action, pattern, (*re.findall(TOKEN, host), *sure), len(prefix))


PLAIN_RULES = (
    UrlRule("casino", "block", r"(?i)(?:^|[^a-z0-9])casino(?:[^a-z0-9]|$)", ("casino",)),
    UrlRule("porn", "block", r"(?i)(?:^|[^a-z0-9])porn(?:[^a-z0-9]|$)", ("porn",)),
    UrlRule("login", "block", r"/wp-login\.php$", ("wp", "login", "php")),
    UrlRule("advert", "block", r"^(?:ads|adserver)\.|/adserver/", ()),
)
"""General patterns for urls without a prefix rule: adult and gambling sites, log-in pages, advert servers."""


def _lower(text: Column) -> Column:
    """ASCII letters in lower case, all others as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty for a null url or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    whole = F.coalesce(url, F.lit(""))
    return _lower(F.regexp_extract(whole, pattern, 1)), F.regexp_extract(whole, pattern, 2)


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], key: str = "page_id", url: str = "url", default: str = "allow"
) -> DataFrame:
    """One row per page: ``key``, ``host``, ``path``, the name of the ``rule`` that decided, and the ``verdict``.

    Urls that no rule fits, null and malformed ones included, get ``default``
    and a null rule.  Rows with the same key and url share one row's verdict and
    are all kept.  The rules are an argument of the call, so their number is
    bounded by the caller; a rule without tokens is tried on every url.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col(url))
    parsed = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    distinct = parsed.select("host", "path").distinct()
    words = F.array_distinct(F.regexp_extract_all(_lower(F.concat_ws("/", "host", "path")), F.lit(TOKEN), F.lit(0)))

    needed = sorted({t for rule in rules for t in rule.tokens})
    counted = distinct.select(F.explode(F.array_intersect(words, F.lit(needed).cast("array<string>"))).alias("token"))
    seen = dict(counted.groupBy("token").count().collect())  # one row per token of the rules at most
    rarest = [min(rule.tokens, key=lambda t: (seen.get(t, 0), t), default="") for rule in rules]
    indexed = spark.createDataFrame(
        [(token, r.name, r.action, r.pattern, r.rank) for token, r in zip(rarest, rules, strict=True)],
        "token string, rule string, verdict string, pattern string, rank int",
    )

    keys = sorted(set(rarest))
    fetched = F.array_intersect(F.concat(words, F.array(F.lit(""))), F.lit(keys).cast("array<string>"))
    candidates = distinct.select("host", "path", F.explode(fetched).alias("token")).join(F.broadcast(indexed), "token")
    fitting = candidates.where(F.rlike(F.concat("host", "path"), F.col("pattern")))
    best = fitting.groupBy("host", "path").agg(
        F.min(F.struct((-F.col("rank")).alias("rank"), "rule", "verdict")).alias("best")
    )
    return parsed.join(best, ["host", "path"], "left").select(
        key, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    )


PREFIX_RULES = (
    prefix_rule("allow", "com/"),
    prefix_rule("block", "example.com/en/"),
    prefix_rule("allow", "www.example.com/en/"),
    prefix_rule("block", "net/es/"),
    prefix_rule("block", "net/fr/"),
)


def url_verdicts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdict on every page's url; ``rule`` names the prefix rule that decided, ``pattern`` a plain one."""
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), PREFIX_RULES + PLAIN_RULES)
    is_prefix = F.col("rule").isin(*[r.name for r in PREFIX_RULES])
    return judged.select(
        "page_id",
        "host",
        "path",
        F.when(is_prefix, F.col("rule")).alias("rule"),
        "verdict",
        F.when(~is_prefix, F.col("rule")).alias("pattern"),
    )
