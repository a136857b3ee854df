"""Mixing sources to target weights under a token budget.

The corpus is a tree, for example domain, language, source, with a weight for each child.
The budget flows down by weight.  A node that has too few tokens takes what it has, and its
shortage goes to its siblings; only what all of them together can't use reaches the nodes
above.  Each leaf then takes documents in a seeded random order, epoch after epoch, up to
its share.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.tables import read_corpus, saved
from clickflow.llm.token_counts import n_tokens
from clickflow.llm.tokens import default_tokenizer

SEED = 17
MAX_EPOCHS = 4
_BUCKET_SHIFT = 52       # the order of a leaf is cut into 4096 buckets


@dataclass(frozen=True)
class Level:
    """One level of the tree: a SQL expression and the weights of its values."""
    name: str
    value: str
    weights: dict[str, float] = field(default_factory=dict)
    default: float = 1.0

    def weight(self) -> Column:
        out = F.lit(float(self.default))
        for value, weight in self.weights.items():
            out = F.when(F.col(self.name) == value, F.lit(float(weight))).otherwise(out)
        return out


# Numbered sources below 10 are web crawls here, the others curated collections.
CORPUS_TREE = [
    Level("_domain", "CASE WHEN source RLIKE '^src[0-9]$' THEN 'web' ELSE 'curated' END",
          {"web": 0.6, "curated": 0.4}),
    Level("_lang", "lang", {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}, 0.02),
    Level("_source", "source"),
]


def _divide(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its nodes by ``weight``, none above its ``size``.

    In order of size per weight, a node is short if its size is below its share of what the
    nodes before it leave; the others divide the rest by weight.
    """
    siblings = Window.partitionBy(*parent)
    order = siblings.orderBy("_ratio", *[c for c in nodes.columns if c.startswith("_") and c not in parent])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("budget") - F.coalesce(F.sum("size").over(before), F.lit(0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    short = F.col("size") * F.col("_weights") <= F.col("weight") * F.col("_left")
    rest = F.col("budget") - F.sum(F.when(F.col("_short"), F.col("size")).otherwise(0)).over(siblings)
    open_weight = F.sum(F.when(F.col("_short"), 0.0).otherwise(F.col("weight"))).over(siblings)
    return (nodes.where("weight > 0").withColumn("_ratio", F.col("size") / F.col("weight"))
            .withColumns({"_left": left, "_weights": weights}).withColumn("_short", short)
            .withColumn("share", F.when(F.col("_short"), F.col("size").cast("double"))
                        .otherwise(F.col("weight") * rest / open_weight))
            .drop("_ratio", "_left", "_weights", "_short"))


def leaf_budgets(leaves: DataFrame, tree: list[Level], budget: float) -> DataFrame:
    """Add the ``share`` of ``budget`` to leaves with a ``size``, the most they can give."""
    names = [level.name for level in tree]
    above = leaves.agg(F.least(F.lit(float(budget)), F.sum("size")).alias("budget"))
    for depth, level in enumerate(tree):
        parent, own = names[:depth], names[:depth + 1]
        nodes = leaves.groupBy(*own).agg(F.sum("size").alias("size")).withColumn("weight", level.weight())
        nodes = nodes.join(above, parent) if parent else nodes.withColumn("budget", above.scalar())
        above = _divide(nodes, parent).select(*own, F.col("share").alias("budget"))
    return above.withColumnRenamed("budget", "share")


def mix(docs: DataFrame, tree: list[Level], budget_share: float = 0.5, epochs: int = MAX_EPOCHS,
        tokens: Column | None = None, seed: int = SEED) -> DataFrame:
    """Documents drawn to the tree's weights, ``budget_share`` of all tokens in total.

    Returns the columns of ``docs`` and ``epoch``, from 0; a small leaf may give a document
    up to ``epochs`` times.  A leaf takes the longest prefix of its order that fits its
    share.  Null values of a level form their own branch.  Rows with equal ids stand at one place
    of the order and go together, and so do all rows without an id.
    ``tokens`` is the size of a row, by default the tokens of its text, and counts as 1 at least.
    """
    tokens = n_tokens(F.col("text"), default_tokenizer()) if tokens is None else tokens
    names = [level.name for level in tree]
    path = [F.coalesce(F.expr(level.value).cast("string"), F.lit("")).alias(level.name) for level in tree]
    key = lambda epoch: F.xxhash64("_id", epoch + seed)
    own = [F.col("doc_id").alias("_id"), *path]
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("_row"), *own)
    light = saved(docs.select(*own, F.greatest(tokens.cast("long"), F.lit(1)).alias("_tokens")), "mix-sizes")
    leaves = saved(light.groupBy(*names).agg(F.sum("_tokens").alias("_all")), "mix-leaves")
    total = leaves.agg(F.sum("_all")).first()[0] or 0
    shares = leaf_budgets(leaves.withColumn("size", F.col("_all") * epochs), tree, total * budget_share)
    full = F.floor(F.col("share") / F.col("_all") + 1e-9)
    plan = saved(shares.join(leaves, names).select(
        *names, full.cast("int").alias("_full"),
        F.greatest(F.col("share") - full * F.col("_all"), F.lit(0.0)).alias("_rest")), "mix-plan")

    # Find where the last, partial epoch of each leaf ends: first the bucket, then the row.
    keyed = light.join(plan, names).withColumn("_key", key(F.col("_full"))).withColumn(
        "_bucket", F.shiftright("_key", _BUCKET_SHIFT))
    leaf = Window.partitionBy(*names).orderBy("_bucket")
    buckets = keyed.groupBy(*names, "_bucket", "_rest").agg(F.sum("_tokens").alias("_size"))
    edge = (buckets.withColumn("_before", F.sum("_size").over(leaf) - F.col("_size"))
            .where((F.col("_before") <= F.col("_rest")) & (F.col("_before") + F.col("_size") > F.col("_rest")))
            .select(*names, "_bucket", "_before"))
    within = Window.partitionBy(*names).orderBy("_key")
    ends = (keyed.join(edge, [*names, "_bucket"])
            .withColumn("_fits", F.col("_before") + F.sum("_tokens").over(within) <= F.col("_rest"))
            .groupBy(*names).agg(F.coalesce(
                F.max(F.when(F.col("_fits"), F.col("_key"))),
                # None of the bucket fits: end on its first possible key, which no row has.
                F.shiftleft(F.min("_bucket"), _BUCKET_SHIFT)).alias("_end")))
    plan = saved(plan.join(ends, names, "left").select(*names, "_full", "_end"), "mix-ends")
    drawn = rows.join(plan, names).withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_full"))))
    chosen = (F.col("epoch") < F.col("_full")) | (key(F.col("epoch")) <= F.col("_end"))
    return drawn.where(chosen).select("_row.*", "epoch")


def run_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Half of all tokens of the documents, drawn to the weights of ``CORPUS_TREE``.

    Returns (doc_id, epoch, lang, source, n_tokens), a row for each time a document is drawn.
    """
    docs = read_corpus(spark, data_dir, "documents")
    sizes = saved(docs.select("doc_id", "lang", "source", n_tokens(F.col("text"), default_tokenizer()).alias("n_tokens")),
                  "mix-documents")
    return mix(sizes, CORPUS_TREE, tokens=F.col("n_tokens")).select("doc_id", "epoch", "lang", "source", "n_tokens")
