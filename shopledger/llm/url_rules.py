"""Allow and block verdicts for URLs: rules given by hand, and rules mined from what those decide.

A hand rule names a host and a path. Pages that no hand rule fits are judged by association rules: FP-growth finds
the combinations of URL tokens that go with a verdict among the pages already judged.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.joins import spread_join

_VERDICTS = ("allow", "block")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both are empty for a null or where ``://`` is missing."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.regexp_extract(rest, r"(?s)^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def hand_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) whose host is that of the URL or above it and whose path begins the URL's."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        found = F.when(fits, rule).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """The distinct tokens of a URL: each domain it lies under, each path step that isn't a number, and its depth."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.concat(
        F.lit("host:"), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    steps = F.filter(F.split(path, "/"), lambda s: (s != "") & ~s.rlike(r"^\d+(\.\w+)?$"))
    return F.array_distinct(F.concat(
        domains, F.transform(steps, lambda s: F.concat(F.lit("path:"), s)),
        F.array(F.concat(F.lit("depth:"), F.size(F.split(path, "/")).cast("string")))))


def mine_rules(judged: DataFrame, min_support: float = 0.001, min_confidence: float = 0.8,
               min_lift: float = 1.0) -> DataFrame:
    """Association rules (tokens, verdict, confidence, support) from rows of ``tokens`` and ``verdict``.

    Tokens rarer than the support are left out first, so long URLs add nothing to the search. A rule stays only if
    no rule with fewer of its tokens is as confident.
    """
    total = judged.count()
    frequent = judged.select(F.explode("tokens").alias("token")).groupBy("token").count().where(
        F.col("count") >= min_support * total).select("token")
    kept = judged.withColumn("row", F.monotonically_increasing_id())
    # At most (tokens of a URL / min_support) tokens are frequent, however many URLs there are.
    items = kept.select("row", "verdict", F.explode("tokens").alias("token")).join(F.broadcast(frequent), "token").groupBy(
        "row", "verdict").agg(F.collect_set("token").alias("tokens"))
    baskets = items.select(F.array_append("tokens", F.concat(F.lit("="), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = model.associationRules.where(
        F.col("consequent")[0].isin([f"={v}" for v in _VERDICTS]) & (F.col("lift") >= min_lift)).select(
        F.array_sort("antecedent").alias("tokens"), F.substring(F.col("consequent")[0], 2, 9).alias("verdict"),
        "confidence", "support")
    wider = rules.select(F.col("tokens").alias("fewer"), F.col("verdict").alias("same"),
                         F.col("confidence").alias("as_sure"))
    # A rule's subsets have one token that it has too: join on that token, then compare whole sets.
    by_token = rules.withColumn("token", F.explode("tokens")).join(
        wider.withColumn("token", F.col("fewer")[0]), "token")
    beaten = by_token.where((F.col("same") == F.col("verdict")) & (F.size("fewer") < F.size("tokens"))
                            & (F.size(F.array_except("fewer", "tokens")) == 0)
                            & (F.col("as_sure") >= F.col("confidence"))).select("tokens", "verdict").distinct()
    return rules.join(beaten, ["tokens", "verdict"], "left_anti")


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the surest rule all of whose tokens a row has (ties: more support, then ``block``), per ``tokens``.

    The rules are indexed by one token each, their rarest; only rules found under a token of the row are compared.
    Rows are distinct token sets, so equal URLs are matched once.
    """
    sizes = rules.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count("*").alias("uses"))
    rarest = rules.withColumn("token", F.explode("tokens")).join(sizes, "token").groupBy(
        "tokens", "verdict", "confidence", "support").agg(F.min_by("token", F.struct("uses", "token")).alias("token"))
    index = rarest.select("token", F.struct("confidence", "support", "verdict").alias("rule"),
                          F.col("tokens").alias("needed"))
    tokens = urls.select("tokens").distinct().withColumn("token", F.explode("tokens"))
    return spread_join(tokens, index, "token", "tokens").where(
        F.size(F.array_except("needed", "tokens")) == 0).groupBy("tokens").agg(F.max("rule")["verdict"].alias("mined"))


def judge_urls(pages: DataFrame, rules: dict[str, str], default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    ``rules`` maps hand rules such as ``example.com/en/`` to ``allow`` or ``block``; the longest that fits decides.
    The other pages get the verdict of the mined rules, or ``default`` where none fits, as for a null or malformed
    URL. Repeated rows are judged alike, an empty table gives no rows, and other columns are ignored.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    named = parts.withColumn("rule", hand_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)
    judged = named.withColumn("given", verdict).withColumn("tokens", F.array_sort(url_tokens(F.col("host"), F.col("path"))))
    mined = match_rules(judged.where("rule IS NULL AND host <> ''"), mine_rules(
        judged.where("rule IS NOT NULL").select("tokens", F.col("given").alias("verdict"))))
    return spread_join(judged, mined, "tokens", "page_id", parts=4, how="left").select(
        "page_id", "host", "path", "rule", F.coalesce("given", "mined", F.lit(default)).alias("verdict"))
