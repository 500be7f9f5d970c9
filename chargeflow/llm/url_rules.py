"""Judge URLs by rules on hosts and path prefixes, found through hashed expressions.

Each URL is expanded into the (host suffix, path prefix) expressions that a rule could
have. They meet the rules in an equi-join on a short hash prefix; the full digest then
confirms a match, and the longest rule wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHORT = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """(host, path): the host in lower case A-Z, the path without query or fragment.

    Both are empty for null and for text without ``://``.
    """
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def judge_urls(pages: DataFrame, rules: DataFrame, id: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """One row per row of ``pages``: id, host, path, rule (``host/path`` or null), verdict.

    ``rules`` has host, path (from its first slash) and verdict. A rule fits its host and
    all subdomains where the URL's path starts with the rule's path. Without a fitting rule
    the verdict is ``default``. Of equal rules with different verdicts, ``block`` wins.
    """
    # The shapes that rules have: at most some hundred pairs, however many rules there are.
    known = rules.select(F.col("host").alias("rule_host"), F.col("path").alias("rule_path"),
                         F.col("verdict").alias("rule_verdict")).dropna()
    shapes = known.select(F.size(F.split("rule_host", "[.]")).alias("labels"),
                          F.length("rule_path").alias("chars")).distinct().collect()
    digest = lambda host, path: F.sha2(F.concat(host, path), 256)
    known = known.withColumn("full", digest(F.col("rule_host"), F.col("rule_path")))
    known = known.withColumn("short", F.left("full", F.lit(SHORT)))

    host, path = url_parts(F.col(url))
    urls = pages.select(F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"),
                        host.alias("url_host"), path.alias("url_path"))
    expressions = F.array_distinct(F.array_compact(F.array(*(
        F.when(F.length("url_path") >= s.chars, digest(F.substring_index("url_host", ".", -s.labels),
                                                       F.left("url_path", F.lit(s.chars)))) for s in shapes))))
    expanded = urls.select("*", F.explode_outer(expressions if shapes else F.lit(None).cast("array<string>"))
                           .alias("url_full"))
    rule = F.struct(F.length(F.concat("rule_host", "rule_path")).alias("size"),
                    F.col("rule_verdict").alias("verdict"), F.concat("rule_host", "rule_path").alias("rule"))
    best = (expanded.join(known, (F.left("url_full", F.lit(SHORT)) == F.col("short"))
                          & (F.col("url_full") == F.col("full")), "left")
            .groupBy("row", "id", "url_host", "url_path")
            .agg(F.max(F.when(F.col("full").isNotNull(), rule)).alias("best")))
    return best.select(F.col("id").alias(id), F.col("url_host").alias("host"), F.col("url_path").alias("path"),
                       F.col("best.rule").alias("rule"),
                       F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
