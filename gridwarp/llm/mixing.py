"""Mixing sources to target weights: token budgets flow down a tree of domains, languages and sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridwarp.plans.joins import attach_small

from .common import documents, saved

#: Weights by path through the tree; among children of one node only their proportions matter, and 1 is the default.
WEIGHTS = {("crawl",): 3.0, ("curated",): 7.0, ("crawl", "en"): 5.0, ("crawl", "de"): 2.0, ("crawl", "fr"): 2.0, ("curated", "en"): 4.0, ("curated", "de"): 2.0, ("curated", "fr"): 2.0}
#: The source that comes from the bulk crawl; all others are curated.
CRAWL_SOURCE = "src0"
#: Tokens to select, as a share of those at hand, and how often one document may be used.
BUDGET, MAX_EPOCHS, SEED = 0.9, 2, 17


def source_tree() -> dict[str, Column]:
    return {"domain": F.when(F.col("source") == CRAWL_SOURCE, "crawl").otherwise("curated"), "lang": F.col("lang"), "source": F.col("source")}


def estimated_tokens(text: Column | str = "text") -> Column:
    """About one token for four bytes of UTF-8, and at least one."""
    return F.greatest(F.lit(1), F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4)).cast("long")


def _weight(path: Column, weights: dict[tuple[str, ...], float]) -> Column:
    out = F.lit(1.0)
    for names, value in weights.items():
        out = F.when(path == F.array(*map(F.lit, names)), float(value)).otherwise(out)
    return out


def leaf_budgets(leaves: DataFrame, depth: int, weights: dict[tuple[str, ...], float], budget: float, max_epochs: int) -> DataFrame:
    """Tokens to take from each leaf: ``leaves`` (path, tokens) with column ``budget``.

    Each node's budget is split among its children by weight, but no child gets more than its subtree
    can give in ``max_epochs`` epochs.  What it can't give goes to its siblings, and only what all of
    them can't give is shared out higher up, because the parent was limited in the same way.
    """
    level = leaves.agg(F.sum("tokens").alias("tokens")).select(F.array().cast("array<string>").alias("parent"), (F.col("tokens") * min(budget, float(max_epochs))).alias("given"))
    for k in range(1, depth + 1):
        children = leaves.groupBy(F.slice("path", 1, k).alias("path")).agg((F.sum("tokens") * max_epochs).cast("double").alias("most"))
        children = children.withColumn("parent", F.slice("path", 1, k - 1)).withColumn("weight", _weight(F.col("path"), weights)).join(level, "parent")
        siblings = Window.partitionBy("parent")
        order = siblings.orderBy(F.col("most") / F.col("weight"), "path")
        before = F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        # Children that reach their limit come first; the rest share what these leave, at one rate for a unit of weight.
        children = children.withColumn("rate", (F.col("given") - before) / open_weight).withColumn("rate", F.max("rate").over(siblings))
        level = children.select(F.col("path").alias("parent"), F.least("most", F.greatest(F.lit(0.0), F.col("rate") * F.col("weight"))).alias("given"))
    return leaves.join(level.select(F.col("parent").alias("path"), F.col("given").alias("budget")), "path")


def select_documents(
    docs: DataFrame, tree: dict[str, Column], weights: dict[tuple[str, ...], float], budget: float = BUDGET, max_epochs: int = MAX_EPOCHS, seed: int = SEED, tokens: Column | None = None
) -> DataFrame:
    """The mix: one row (doc_id, path, tokens, epoch) for each use of a document.

    A leaf's budget is filled with whole epochs of its documents, then with the beginning of one more
    epoch, in an order drawn from ``seed`` and cut before the document that would exceed the budget.
    Names that are null count as empty.  Rows without a doc_id can't be named and are left out.
    """
    path = F.array(*(F.coalesce(c.cast("string"), F.lit("")) for c in tree.values()))
    rows = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", path.alias("path"), (estimated_tokens() if tokens is None else tokens).alias("tokens"))
    # The order's leading bits cut every leaf into many parts, so the running sum never needs a whole leaf in one task.
    order = F.xxhash64(F.lit(seed), "doc_id")
    rows = saved(rows.withColumn("order", order).withColumn("part", F.shiftright("order", 52)), "mix-rows")
    parts = saved(rows.groupBy("path", "part").agg(F.sum("tokens").alias("part_tokens")), "mix-parts")
    leaves = saved(parts.groupBy("path").agg(F.sum("part_tokens").alias("tokens")), "mix-leaves")
    budgets = leaf_budgets(leaves, len(tree), weights, budget, max_epochs)
    whole = F.floor(F.col("budget") / F.col("tokens"))
    budgets = budgets.select("path", whole.alias("whole"), (F.col("budget") - whole * F.col("tokens")).alias("rest"))
    earlier = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("path", "part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("start")).join(budgets, "path")
    within = Window.partitionBy("path", "part").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("upto", F.sum("tokens").over(within)).withColumn("place", F.struct("path", "part"))
    placed = attach_small(rows.drop("path", "part"), starts.withColumn("place", F.struct("path", "part")).drop("path", "part"), "place")
    uses = F.col("whole") + (F.col("start") + F.col("upto") <= F.col("rest")).cast("int")
    return placed.filter(uses > 0).select("doc_id", F.col("place.path").alias("path"), "tokens", F.explode(F.sequence(F.lit(1), uses.cast("int"))).alias("epoch"))


def mix(docs: DataFrame, tree: dict[str, Column], weights: dict[tuple[str, ...], float], **options) -> DataFrame:
    """``docs`` as the mix uses them, all columns unchanged; a document used in two epochs comes twice."""
    uses = select_documents(docs, tree, weights, **options).groupBy("doc_id").agg(F.max("epoch").alias("__uses"))
    times = F.explode(F.sequence(F.lit(1), "__uses")).alias("__epoch")
    return docs.join(uses, "doc_id").select(*docs.columns, times).drop("__epoch")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The uses of documents in the default mix: (doc_id, domain, lang, source, tokens, epoch)."""
    chosen = select_documents(documents(spark, folder), source_tree(), WEIGHTS)
    return chosen.select("doc_id", *(F.col("path")[k].alias(name) for k, name in enumerate(source_tree())), "tokens", "epoch")
