"""Mixing sources to target weights, over a tree of domains, languages and sources.

A token budget flows down the tree. Siblings share their parent's budget by
weight; where one can't use its share, its brothers take the rest first, and
only what a whole branch can't use goes back to the branches beside it. Each
leaf then takes its documents in seeded order: whole epochs, and of the last
epoch the prefix that fills its budget. Everything is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.session import staged

#: The order key's leading bits resolved by each pass that looks for a leaf's cut.
CUT_BITS = (12, 24)

#: Measured over English, German, French and Spanish texts; each is within 4% of it.
TOKENS_PER_PIECE = 1.085


def text_tokens(text: Column) -> Column:
    """About the tokens that a byte-level BPE vocabulary of some 50,000 makes of a text, and an end mark.

    Up to three Latin letters make a token, as does any other character but white
    space; characters of scripts without spaces make half a token more. So the count grows
    with the length of words and of unspaced text. Null and empty texts have the mark alone.
    """
    text = F.coalesce(text, F.lit(""))
    pieces = F.regexp_count(text, F.lit(r"[A-Za-z]{1,3}|[^\sA-Za-z]"))
    wide = F.regexp_count(text, F.lit(r"[\x{0800}-\x{10FFFF}]"))
    return (F.ceil((pieces + wide / 2) * TOKENS_PER_PIECE) + 1).cast("long")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    """A node's weight among its siblings: 1 where none is given."""
    weight = F.lit(1.0)
    for name, value in weights.get(level, {}).items():
        weight = F.when(F.col(level) == name, F.lit(float(value))).otherwise(weight)
    return weight


def allocate(leaves: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]],
             total_tokens: int | None, max_epochs: int) -> DataFrame:
    """``leaves`` (levels, tokens) with the token budget of each.

    A node can use at most ``max_epochs`` times its tokens. Among siblings with
    weights w and limits c the budget of each is min(c, w * t), with the same t
    for all that adds up to the parent's budget.
    """
    limit = F.col("tokens") * max_epochs
    there = leaves.agg(F.sum("tokens")).first()[0] or 0
    wanted = there if total_tokens is None else min(total_tokens, there * max_epochs)
    above = None
    for depth, level in enumerate(levels):
        parents = levels[:depth]
        nodes = (leaves.groupBy(*parents, level).agg(F.sum(limit).cast("double").alias("limit"))
                 .withColumn("weight", _weight(level, weights)).where("weight > 0"))
        nodes = (nodes.join(above, parents) if parents
                 else nodes.withColumn("budget", F.lit(float(wanted))))
        order = Window.partitionBy(*parents).orderBy(F.col("limit") / F.col("weight"), level)
        before, after = Window.unboundedPreceding, Window.unboundedFollowing
        spent = F.coalesce(F.sum("limit").over(order.rowsBetween(before, -1)), F.lit(0.0))
        share = ((F.col("budget") - spent)
                 / F.sum("weight").over(order.rowsBetween(Window.currentRow, after)))
        # This share rises while nodes are filled to their limits and falls after that.
        above = (
            nodes.withColumn("share", share)
            .withColumn("share", F.max("share").over(Window.partitionBy(*parents)))
            .select(*parents, level,
                    F.least("limit", F.col("weight") * F.col("share")).alias("budget")))
    return leaves.join(above, levels).withColumn("budget", F.floor(F.col("budget") + 1e-6))


def _cuts(measured: DataFrame, plan: DataFrame) -> DataFrame:
    """The order key up to which each leaf's documents fit the rest of its budget.

    The key's leading bits are resolved step by step: each pass sums tokens by
    those bits and finds where the running total passes the budget, so that
    only a sliver of a leaf is ever sorted, whatever the leaf's size.
    """
    rows = measured.join(plan.where("rest > 0"), "leaf").select(
        "leaf", "tokens", order_key("epochs", "mark").alias("key"))
    bounds = plan.select("leaf", "rest", F.lit(0).cast("long").alias("low"))
    running = Window.partitionBy("leaf").orderBy("low").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    done = 0
    for bits in (*CUT_BITS, 63):
        low = F.shiftleft(F.shiftright("key", 63 - bits), 63 - bits)
        parent = F.shiftleft(F.shiftright("key", 63 - done), 63 - done)
        parts = (rows.withColumn("parent", parent)
                 .join(bounds.select("leaf", F.col("low").alias("parent")), ["leaf", "parent"])
                 .groupBy("leaf", low.alias("low")).agg(F.sum("tokens").alias("tokens")))
        # The first part that no longer fits; the parts before it are used up.
        passed = (
            parts.join(bounds.select("leaf", "rest"), "leaf")
            .withColumn("sum", F.sum("tokens").over(running)).where("sum > rest")
            .groupBy("leaf").agg(F.min(F.struct("low", (F.col("rest") - F.col("sum")
                                                        + F.col("tokens")).alias("rest")))
                                 .alias("cut")))
        bounds = staged(passed.select("leaf", "cut.rest", "cut.low"), "mix-cuts")
        done = bits
    return bounds.select("leaf", F.col("low").alias("cut"))


def order_key(epoch: str, mark: str) -> Column:
    """A document's place in an epoch: 63 random bits."""
    return F.shiftrightunsigned(F.xxhash64(epoch, mark), 1)


def mix_sources(docs: DataFrame, levels: Mapping[str, Column | str],
                weights: Mapping[str, Mapping[str, float]] | None = None,
                total_tokens: int | None = None, max_epochs: int = 4, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text",
                tokens: Column | None = None) -> DataFrame:
    """The rows of ``docs`` that the mix uses, packed as ``doc``, with their number of ``copies``.

    ``levels`` names the tree's levels from the root down and gives each one's
    column or expression over ``docs``; ``weights`` gives nodes their weight among
    siblings by level and name (1 where none is given, 0 leaves a node out).
    ``total_tokens`` defaults to the tokens that ``docs`` has. No document is
    used more than ``max_epochs`` times. ``tokens`` gives each document's size
    where it is known; else it is estimated from the text. Besides ``doc`` and ``copies`` each row
    has its ``tokens`` and one column per level.

    A null level value is a node named "(none)". Rows equal in id and text are
    used alike, also where the prefix ends. An empty table gives an empty mix.
    """
    names = list(levels)
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.struct(*(F.coalesce((F.col(e) if isinstance(e, str) else e).cast("string"),
                              F.lit("(none)")).alias(k) for k, e in levels.items())).alias("leaf"),
        (text_tokens(F.col(text_col)) if tokens is None else tokens).alias("tokens"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("mark"))
    measured = staged(rows.select("leaf", "tokens", "mark"), "mix-sizes")
    leaves = staged(measured.groupBy("leaf").agg(F.sum("tokens").alias("tokens"))
                    .select("leaf.*", "tokens"), "mix-leaves")
    budgets = allocate(leaves, names, weights or {}, total_tokens, max_epochs)
    plan = staged(budgets.select(
        F.struct(*names).alias("leaf"), F.floor(F.col("budget") / F.col("tokens")).alias("epochs"),
        (F.col("budget") % F.col("tokens")).alias("rest")), "mix-plan")
    plan = staged(plan.join(_cuts(measured, plan), "leaf", "left"), "mix-plan-cuts")
    in_prefix = F.coalesce(order_key("epochs", "mark") < F.col("cut"), F.lit(False))
    return (
        rows.join(plan, "leaf")
        .withColumn("copies", (F.col("epochs") + in_prefix.cast("int")).cast("int"))
        .where("copies > 0").select("doc", "copies", "tokens", "leaf.*"))
