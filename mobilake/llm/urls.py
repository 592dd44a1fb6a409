"""URL filter: allow and block rules for hosts and paths, looked up by hash.

A rule names a host and the start of a path. It fits the host and all its subdomains, for
every path that begins with the rule's. Each URL is expanded into its host suffixes and path
prefixes, in the shapes (number of host labels, length of path) that occur among the rules.
The expansions meet the rules in an equi-join on a short hash prefix; the full digest then
confirms the match, and the longest fitting rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_HEX_DIGITS = 8

#: (host, start of path, verdict)
DEFAULT_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and for text without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit("")), F.coalesce(path, F.lit(""))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _keyed(df: DataFrame, host: Column, path: Column) -> DataFrame:
    # a host holds no slash, so the first one separates the two parts
    digest = F.sha2(F.concat(host, F.lit("/"), path), 256)
    return df.withColumn("digest", digest).withColumn("prefix", F.substring("digest", 1, PREFIX_HEX_DIGITS))


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: id, host, path, rule (null if none fits) and verdict.

    ``rules`` has the columns host, path and verdict. Of several fitting rules the longest
    (host and path together) wins; equally long ones are settled by the longer host, and
    between equal rules ``block`` goes first. A URL that no rule fits gets ``default``, as do
    null and malformed URLs. Rules with a null or empty host never fit. Repeated rows and
    null ids are judged like any other row. Only the shapes of the rules reach the driver;
    their number depends on the longest rule, not on how many there are.
    """
    rules = rules.select(F.translate("host", UPPER, LOWER).alias("rule_host"),
                         F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict"))
    rules = rules.where(F.length("rule_host") > 0)
    shapes = rules.select(_labels(F.col("rule_host")).alias("labels"), F.length("rule_path").alias("chars"))
    shapes = sorted((r["labels"], r["chars"]) for r in shapes.distinct().collect())

    host, path = host_and_path(F.col(url_col))
    judged = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    if not shapes:
        return judged.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    sites = judged.select("host", "path").where("host != ''").distinct()
    shape = F.array(*[F.struct(F.lit(a).alias("labels"), F.lit(b).alias("chars")) for a, b in shapes])
    fitting = F.filter(shape, lambda s: (s["labels"] <= _labels(F.col("host"))) & (s["chars"] <= F.length("path")))
    expanded = _keyed(
        sites.select("host", "path", F.explode(fitting).alias("s")),
        F.expr("substring_index(host, '.', -s.labels)"), F.expr("substring(path, 1, s.chars)"),
    )
    keyed = _keyed(rules, F.col("rule_host"), F.col("rule_path")).withColumnRenamed("digest", "rule_digest")
    hits = expanded.join(keyed, "prefix").where("digest = rule_digest")
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("chars"), F.length("rule_host").alias("host_chars"),
        (F.col("rule_verdict") == "block").alias("blocks"),
        F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict"),
    )
    best = hits.groupBy("host", "path").agg(F.max(rank).alias("best"))
    return judged.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
