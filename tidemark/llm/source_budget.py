"""Draw a training mixture whose sources meet target weights in tokens.

Weights sit on a tree, such as domain, language and source. The target is split from the root
down, among siblings by weight. A node that cannot fill its share, even by repeating its
documents ``max_epochs`` times, leaves the shortage to its siblings; only what a whole branch
lacks goes to the branches beside it. Each leaf then takes whole epochs of its documents and, of
the epoch after, the documents that fit its remaining budget in a seeded order.

The order is a hash of seed, epoch and id, so a leaf is cut at a hash value. It is found from
token sums of hash ranges and from the one range in which the budget ends; no leaf is ever
sorted or held whole. All work is done by Spark's own functions.

Null names in the tree count as the empty name. Texts without words weigh nothing and are drawn
like others. Rows with equal ids fall on the same side of the cut. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.joins import bounded_broadcast
from tidemark.session import cut_lineage

RANGES = 1 << 12


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _weight(names: list[Column], weights: Mapping[tuple[str, ...], float]) -> Column:
    """The weight listed for this path in the tree, or 1."""
    listed = [(path, w) for path, w in weights.items() if len(path) == len(names)]
    if not listed:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for path, w in listed for x in ("\n".join(path), float(w))])
    return F.coalesce(F.try_element_at(table, F.concat_ws("\n", *names)), F.lit(1.0))


def leaf_budgets(leaves: DataFrame, levels: list[str], target: float | Column, max_epochs: int,
                 weights: Mapping[tuple[str, ...], float]) -> DataFrame:
    """Add ``budget`` to leaves that have the names of ``levels`` and ``tokens``."""
    supply = leaves.withColumn("room", F.col("tokens") * max_epochs)
    above = supply.agg(F.sum("room").alias("room"), F.sum("tokens").alias("tokens")) \
        .select(F.least(F.coalesce(F.lit(target) if not isinstance(target, Column) else target, F.lit(0.0)),
                        F.col("room")).cast("double").alias("given"))
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[:depth - 1]
        nodes = supply.groupBy(*path).agg(F.sum("room").alias("room")) \
            .withColumn("weight", _weight([F.col(c) for c in path], weights))
        nodes = nodes.join(above, parent) if parent else nodes.crossJoin(F.broadcast(above))
        # Siblings fill up in order of room per weight; the first that does not sets the level for the rest.
        fullness = F.coalesce(F.try_divide(F.col("room"), F.col("weight")), F.lit(float("inf")))
        siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
        order = siblings.orderBy("fullness", *path)
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("fullness", fullness) \
            .withColumn("level", F.coalesce(F.try_divide(F.col("given") - before, open_weight), F.lit(0.0))) \
            .withColumn("full", F.col("fullness") <= F.col("level")) \
            .withColumn("common", F.max(F.when(~F.col("full"), F.col("level"))).over(siblings))
        above = nodes.select(*path, F.when(F.col("full"), F.col("room"))
                             .otherwise(F.col("weight") * F.col("common")).alias("given"))
    return leaves.join(above.withColumnRenamed("given", "budget"), levels)


def draw_mixture(documents: DataFrame, levels: Mapping[str, Column], target_share: float = 0.9, max_epochs: int = 1,
                 weights: Mapping[tuple[str, ...], float] | None = None, tokens: Column | None = None,
                 seed: int = 11, doc_id: str = "doc_id") -> DataFrame:
    """The drawn documents, once for each epoch they are in, with their ``epoch`` from 0.

    ``levels`` names the tree's levels from the root down. The target is ``target_share`` of all
    tokens; ``tokens`` measures a document and defaults to its number of words.
    """
    names = [f"_{name}" for name in levels]
    named = documents.withColumns({n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, levels.values())})
    keys = cut_lineage(named.select(*names, F.col(doc_id).alias("_id"),
                                    (word_count() if tokens is None else tokens).alias("tokens")))
    leaves = cut_lineage(keys.groupBy(*names).agg(F.sum("tokens").alias("tokens")))
    budgets = leaf_budgets(leaves, names, F.col("tokens") * target_share, max_epochs, weights or {})
    whole = F.coalesce(F.floor(F.try_divide(F.col("budget"), F.col("tokens"))), F.lit(max_epochs)).cast("int")
    budgets = budgets.withColumn("_epochs", whole) \
        .withColumn("_rest", F.col("budget") - F.col("_epochs") * F.col("tokens")).drop("tokens", "budget")
    budgets = bounded_broadcast(cut_lineage(budgets))

    place = lambda column: F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("_epochs"), F.col(column)), 1)
    width = (1 << 63) // RANGES
    placed = keys.join(budgets, names).withColumn("_at", place("_id")) \
        .withColumn("_range", F.floor(F.col("_at") / F.lit(width)).cast("int"))
    running = Window.partitionBy(*names).orderBy("_range")
    ends = placed.groupBy(*names, "_range", "_rest").agg(F.sum("tokens").alias("n"), F.min("_at").alias("_from")) \
        .withColumn("_before", F.sum("n").over(running) - F.col("n")) \
        .where("_before + n > _rest") \
        .withColumn("k", F.row_number().over(running)).where("k = 1").select(*names, "_range", "_before", "_from")
    ends = bounded_broadcast(cut_lineage(ends))
    within = Window.partitionBy(*names).orderBy("_at")
    cuts = placed.join(ends, [*names, "_range"]).withColumn("upto", F.col("_before") + F.sum("tokens").over(within)) \
        .groupBy(*names).agg(F.coalesce(F.max(F.when(F.col("upto") <= F.col("_rest"), F.col("_at"))),
                                        F.min("_from") - 1).alias("_cut"))
    # A leaf whose budget ends in no range takes the whole epoch: it has no cut.
    plan = bounded_broadcast(cut_lineage(budgets.join(cuts, names, "left")))
    last = F.when(F.col("_cut").isNull() | (place(doc_id) <= F.col("_cut")), 1).otherwise(0)
    copies = F.least(F.col("_epochs") + last, F.lit(max_epochs))
    return named.join(plan, names).withColumn("_copies", copies).where("_copies > 0") \
        .select(*documents.columns, F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)).alias("epoch"))
