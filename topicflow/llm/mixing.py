"""Mixing sources to target weights, over a tree of domains, languages and sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.llm.tables import named, small, unused
from topicflow.session import checkpointed

#: A leaf's shuffled documents are split into 2 to this power parts, twice, before single documents are ranked.
_PART_BITS = 10


def text_form(text: Column) -> Column:
    """A domain for corpora without one: short, standard or long texts."""
    n = F.coalesce(F.length(text), F.lit(0))
    return F.when(n < 1000, "short").when(n < 6000, "standard").otherwise("long")


def _weight(level: Column, weights: Mapping[str, float]) -> Column:
    """The weight of a child: as given, or 1."""
    if not weights:
        return F.lit(1.0)
    given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
    return F.coalesce(F.try_element_at(given, F.coalesce(level, F.lit(""))), F.lit(1.0)).cast("double")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], budget: float) -> DataFrame:
    """``leaves`` (one row a leaf, with its ``supply``) and the ``budget`` of each.

    From the root down, a node's budget goes to its children in proportion to
    their weights, but none gets more than everything below it can supply.
    What a child can't use goes to its siblings first.  Only what all siblings
    together can't use is left to the parent's siblings.
    """
    nodes = leaves.withColumn("budget", F.least(F.lit(float(budget)), F.sum("supply").over(Window.partitionBy(F.lit(0)))))
    for depth, level in enumerate(levels):
        path = [F.col(x) for x in levels[: depth + 1]]
        parent = [F.col(x) for x in levels[:depth]] or [F.lit(0)]
        children = (
            nodes.groupBy(*path)
            .agg(F.sum("supply").alias("_most"), F.first("budget").alias("_given"))
            .withColumn("_weight", _weight(F.col(level), weights.get(level, {})))
        )
        # Children in the order in which rising shares fill them up: those before are full, the rest go by weight.
        order = Window.partitionBy(*parent).orderBy(F.when(F.col("_weight") > 0, F.col("_most") / F.col("_weight")).otherwise(F.lit(float("inf"))), *path)
        before = order.rowsBetween(Window.unboundedPreceding, -1)
        everyone = Window.partitionBy(*parent)
        share = (F.col("_given") - F.coalesce(F.sum("_most").over(before), F.lit(0.0))) / F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        # The share rises along the full ones and falls after them; the first child that is not full sets that of all others.
        settled = children.withColumn("_share", share).withColumn("_full", F.coalesce(F.col("_most") <= F.col("_share") * F.col("_weight") * (1 + 1e-12), F.lit(False)))
        settled = settled.withColumn("_rate", F.max(F.when(~F.col("_full"), F.col("_share"))).over(everyone)).withColumn(
            "_budget", F.when(F.col("_full"), F.col("_most")).otherwise(F.greatest(F.lit(0.0), F.coalesce("_rate", F.lit(0.0)) * F.col("_weight")))
        )
        settled = settled.select(*(F.col(x).alias(f"_{i}") for i, x in enumerate(levels[: depth + 1])), "_budget")
        same = [F.col(x).eqNullSafe(F.col(f"_{i}")) for i, x in enumerate(levels[: depth + 1])]
        nodes = nodes.join(settled, same).withColumn("budget", F.col("_budget")).select(*leaves.columns, "budget")
    return nodes


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str, Mapping[str, float]],
    levels: Mapping[str, Column] | None = None,
    fraction: float = 0.8,
    max_epochs: int = 1,
    seed: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with a column ``epochs``: how often each document goes into the mixture, from 0 to ``max_epochs``.

    ``levels`` names the tree's levels from the root, by default ``domain``
    (``text_form``), ``lang`` and ``source``; ``weights`` gives the weight of
    children by level and name (1 if not given).  The whole mixture has
    ``fraction`` of the corpus's tokens, counted as space-separated words.

    A leaf's documents are shuffled anew for every epoch.  Its budget takes
    whole epochs first, then the prefix of the next one that comes closest to
    what is left.

    Null levels are a child of their own.  Null and empty texts have one
    token.  Rows that repeat an id and their text share one verdict.  A column
    that already has the name ``epochs`` is replaced.
    """
    levels = dict(levels or {"domain": text_form(named(text_col)), "lang": named("lang"), "source": named("source")})
    names = [f"_level_{x}" for x in levels]
    tokens = F.size(F.split(F.coalesce(named(text_col), F.lit("")), " ")).cast("double")
    place = lambda epoch: F.xxhash64(F.lit(seed), epoch, named(id_col), F.octet_length(named(text_col)))
    docs = docs.drop("epochs") if "epochs" in docs.columns else docs
    rows = checkpointed(
        docs.select(*(c.alias(n) for n, c in zip(names, levels.values())), tokens.alias("tokens"), named(id_col).alias("id"), F.octet_length(named(text_col)).alias("size"))
    )
    leaves = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0.0
    weights = {f"_level_{k}": v for k, v in weights.items()}
    leaves = leaf_budgets(leaves.withColumn("supply", F.col("tokens") * max_epochs), names, weights, total * fraction)
    leaves = checkpointed(
        leaves.select(
            *names,
            F.floor(F.col("budget") / F.col("tokens") + 1e-9).cast("int").alias("whole"),
            (F.col("budget") - F.floor(F.col("budget") / F.col("tokens") + 1e-9) * F.col("tokens")).alias("rest"),
        )
    )
    # Find each leaf's last document by halving in large steps: the part of the shuffle where the budget ends, the part of
    # that part, and then only the few documents there are ranked.
    part = F.shiftright("place", 64 - _PART_BITS).cast("int")
    finer = F.shiftright("place", 64 - 2 * _PART_BITS)
    same = lambda a, b: [F.col(f"{a}.{n}").eqNullSafe(F.col(f"{b}.{n}")) for n in names]
    partly = (
        rows.alias("r")
        .join(small(leaves.where("rest > 0").alias("l")), same("r", "l"))
        .select("r.*", "l.rest", F.xxhash64(F.lit(seed), F.col("l.whole"), F.col("r.id"), F.col("r.size")).alias("place"))
        .withColumn("part", part)
        .withColumn("finer", finer)
    )
    for step in ("part", "finer"):
        sums = partly.groupBy(*names, step).agg(F.sum("tokens").alias("sum"), F.first("rest").alias("rest"))
        upto = F.sum("sum").over(Window.partitionBy(*names).orderBy(step))
        ends = (
            sums.withColumn("before", upto - F.col("sum"))
            .where("before < rest and before + sum >= rest - 0.001")
            .select(*names, F.col(step).alias("_at"), (F.col("rest") - F.col("before")).alias("_rest"))
        )
        partly = (
            partly.alias("r").join(ends.alias("l"), [*same("r", "l"), F.col(f"r.{step}") == F.col("l._at")])
            .select(*(f"r.{c}" for c in partly.columns if c != "rest"), F.col("l._rest").alias("rest"))
        )
    upto = F.sum("tokens").over(Window.partitionBy(*names).orderBy("place"))
    last = (
        partly.withColumn("upto", upto)
        .groupBy(*names)
        .agg(F.max(F.when(F.expr("upto - tokens / 2 <= rest"), F.col("place"))).alias("last"), F.min("finer").alias("finer"))
        .withColumn("last", F.coalesce("last", F.shiftleft("finer", 64 - 2 * _PART_BITS) - 1))  # else all before this part
    )
    whole, end, *of = (unused(docs, name) for name in ("_whole", "_last", *(f"_of{n}" for n in names)))
    cuts = leaves.alias("l").join(last.alias("r"), same("l", "r"), "left").select(
        *(F.col(f"l.{n}").alias(o) for n, o in zip(names, of)), F.col("l.whole").alias(whole), F.col("r.last").alias(end)
    )
    # One row a leaf: sent to the documents if few, so that a large leaf's texts aren't gathered in one task.
    cuts = small(checkpointed(cuts))
    matched = [c.eqNullSafe(F.col(o)) for o, c in zip(of, levels.values())]
    extra = F.coalesce((place(F.col(whole)) <= F.col(end)).cast("int"), F.lit(0))
    return docs.join(cuts, matched).select(*map(named, docs.columns), (F.col(whole) + extra).alias("epochs"))
