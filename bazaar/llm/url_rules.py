"""Allow or block URLs by rules on hosts and paths.

Each URL is expanded into the suffixes of its host combined with the folders of its path.
These expressions meet the rules in an equi-join on a short prefix of their digests; the
full digest then confirms a match.  The longest rule that fits decides.

A URL that is null or has no ``://`` has an empty host and path and fits no rule.  Rules
without a host are ignored.  Repeated URLs get the same verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaar.llm.columns import lower_ascii

_PARTS = r"^(?s).*?://([^/?#]*)([^?#]*)"
#: Hexadecimal digits of the digest prefix on which URLs and rules are joined.
PREFIX_DIGITS = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL, empty where it has none."""
    part = lambda i: F.coalesce(F.regexp_extract(url, _PARTS, i), F.lit(""))
    return lower_ascii(part(1)), part(2)


def _tails(host: Column, most: int) -> Column:
    """Suffixes of the host of up to ``most`` labels."""
    labels = F.split(host, r"\.")
    sizes = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most)))
    return F.transform(sizes, lambda n: F.array_join(F.slice(labels, -n, n), "."))


def _folders(path: Column, most: int) -> Column:
    """Prefixes of the path that end in a slash, of up to ``most`` slashes."""
    parts = F.split(path, "/")
    sizes = F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(most)))
    return F.transform(sizes, lambda n: F.when(n > 0, F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))).otherwise(""))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def _keyed_rules(rules: DataFrame) -> DataFrame:
    """Rules with the digest of their host and the last folder of their path."""
    rules = rules.select(lower_ascii(F.col("host")).alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
    digest = _digest(F.col("rule_host"), F.regexp_extract("rule_path", r"^(?s)(.*/)?", 0))
    return rules.where("rule_host <> ''").select("*", digest.alias("digest"), F.substring(digest, 1, PREFIX_DIGITS).alias("short"))


def apply_rules(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` (null if none) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and all
    subdomains of it if the URL's path starts with the rule's path.  Of rules of equal
    length the one with the longer host decides, then an allowing one.  These four
    columns replace any that ``pages`` has under their names.
    """
    host, path = url_parts(F.col(url))
    pages = pages.withColumns({"host": host, "path": path}).drop("rule", "verdict")
    keyed = _keyed_rules(rules)
    most = keyed.agg(F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")) - 1)).first()
    expressions = pages.select("host", "path", F.explode(_tails(F.col("host"), most[0] or 1)).alias("tail"))
    expressions = expressions.select("host", "path", "tail", F.explode(_folders(F.col("path"), most[1] or 0)).alias("folder"))
    expressions = expressions.select("host", "path", _digest(F.col("tail"), F.col("folder")).alias("_full"))
    matched = expressions.join(keyed, F.substring("_full", 1, PREFIX_DIGITS) == F.col("short"))
    matched = matched.where((F.col("_full") == F.col("digest")) & F.startswith(F.col("path"), F.col("rule_path")))
    name = F.concat("rule_host", "rule_path")
    rank = F.struct(F.length(name).alias("n"), F.length("rule_host").alias("h"), (F.col("verdict") == "allow").alias("a"), name.alias("rule"), F.col("verdict").alias("verdict"))
    decided = matched.groupBy(F.col("host").alias("_host"), F.col("path").alias("_path")).agg(F.max(rank).alias("r"))
    judged = pages.join(decided, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
    return judged.select(*pages.columns, F.col("r.rule").alias("rule"), F.coalesce("r.verdict", F.lit(default)).alias("verdict"))
