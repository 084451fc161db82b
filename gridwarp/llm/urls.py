"""URL filtering: explicit rules first, then token combinations that association-rule mining finds in what those rules decide."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridwarp.tables import read_table

from .common import saved

#: Host and path prefix, and the verdict for all URLs on that host and its subdomains whose path begins so.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: A mined rule must hold for this share of the labelled URLs with its tokens, and cover this share of all labelled URLs.
CONFIDENCE, SUPPORT = 0.9, 0.005
BLOCKED = "verdict=block"


def host(url: Column | str) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path(url: Column | str) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, or null."""
    fits = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        on_host = (F.col("host") == name) | F.endswith(F.col("host"), F.lit(f".{name}"))
        fits.append(F.when(on_host & F.startswith(F.col("path"), F.lit(slash + rest)), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def tokens() -> Column:
    """The labels of ``host`` and the segments of ``path``, each marked with where it stands."""
    marked = lambda column, cut, mark: F.transform(F.filter(F.split(column, cut), lambda x: x != ""), lambda x: F.concat(F.lit(mark), x))
    return F.array_distinct(F.concat(marked("host", r"\.", "host="), marked("path", "/", "path=")))


def mine_rules(labelled: DataFrame, confidence: float = CONFIDENCE, support: float = SUPPORT) -> DataFrame:
    """Token sets that mean "block": (token, needs, confidence), from rows (tokens, verdict).

    Only the shortest rules are sought, since a longer one blocks nothing more.  So FP-growth gets no
    token that means "block" by itself or that too few blocked URLs have, and of tokens found in exactly
    the same URLs only the first by name.  Otherwise every combination of the segments of a long shared
    path would be a rule.  Each rule is filed under its rarest token, so that looking up a URL's tokens
    meets few rules that don't fit.  The number of rules depends on ``support``, not on the number of URLs.
    """
    block = F.col("verdict") == "block"
    least = support * labelled.count()
    seen = labelled.select(F.explode("tokens").alias("token"), block.cast("long").alias("blocked"), F.xxhash64("tokens").cast("decimal(38,0)").alias("url"))
    seen = seen.groupBy("token").agg(F.count(F.lit(1)).alias("freq"), F.sum("blocked").alias("blocked"), F.sum("url").alias("urls"))
    seen = saved(seen.filter(F.col("blocked") >= F.greatest(F.lit(least), F.lit(1))), "url-tokens")
    alone = F.col("blocked") / F.col("freq") >= confidence
    # At most (tokens a URL) / support of them.
    names = [r.token for r in seen.filter(~alone).groupBy("urls", "freq").agg(F.min("token").alias("token")).collect()]
    items = F.filter("tokens", lambda token: token.isin(names))
    items = F.when(block, F.array_append(items, F.lit(BLOCKED))).otherwise(items)
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(labelled.select(items.alias("items")))
    rules = model.associationRules.filter(F.col("consequent") == F.array(F.lit(BLOCKED))).select(F.array_sort("antecedent").alias("needs"), "confidence")
    filed = rules.select("needs", "confidence", F.explode("needs").alias("token")).join(seen.select("token", "freq"), "token")
    filed = filed.groupBy("needs").agg(F.min_by("token", F.struct("freq", "token")).alias("token"), F.first("confidence").alias("confidence"))
    single = seen.filter(alone).select("token", F.array("token").alias("needs"), (F.col("blocked") / F.col("freq")).alias("confidence"))
    return single.unionByName(filed)


def judge(urls: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``urls`` (url and other columns) with host, path, rule, verdict and confidence.

    A URL that a rule fits gets that rule's verdict.  These verdicts are also the labels from which
    token combinations are mined, and any other URL is blocked if it holds such a combination, with the
    highest confidence among them.  Repeated and null URLs are judged like any others.  Columns of ``urls``
    with the names of new ones are replaced.  An empty table gives an empty result.
    """
    others = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict", "confidence")]
    verdict = F.coalesce(*(F.when(F.col("rule") == rule, value) for rule, value in rules.items()), F.lit(None).cast("string"))
    known = urls.select(*others, host("url").alias("host"), path("url").alias("path")).withColumn("rule", matching_rule(rules)).withColumn("verdict", verdict)
    mined = saved(mine_rules(known.filter(F.col("rule").isNotNull()).select(tokens().alias("tokens"), "verdict")), "url-rules")
    unknown = known.filter(F.col("rule").isNull() & F.col("url").isNotNull()).select("url", tokens().alias("tokens"))
    found = unknown.select("url", "tokens", F.explode("tokens").alias("token")).join(mined, "token")
    found = found.filter(F.size(F.array_except("needs", "tokens")) == 0).groupBy("url").agg(F.max("confidence").alias("confidence"))
    judged = known.join(found, "url", "left")
    method = F.when(F.col("confidence").isNotNull(), "block").otherwise("allow")
    return judged.select(*others, "host", "path", "rule", F.coalesce("verdict", method).alias("verdict"), "confidence")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to keep each page, by its URL: (page_id, host, path, rule, verdict, confidence)."""
    return judge(read_table(spark, folder, "pages").select("page_id", "url")).drop("url")
