"""Mixing sources to target weights by pivotal dependent rounding.

Every source gets a target number of words. A document's expected number of
copies is its source's target over its source's size; its whole part is taken
at once. The rest is a fraction, and fractions are rounded by passing words on:
the largest document of a group takes the words it lacks from the smaller ones, or
gives them those it has, at random but fair odds, so that it is taken whole or not
at all. Then the next largest does. No step changes the words expected from a
source, and each document keeps its odds.

This runs as a reduction tree: groups of a few hundred documents of one source
leave one fraction each, mostly of a small document, which meet in groups again,
until one is left per source. A fair draw rounds it, so a source misses its target
by less than that document. Texts are always taken whole.

Defined results: a null text has size 0 and is taken 0 times; a null source is
a source of its own, last in order; rows equal in id, source and size get the
same copies; an empty table gives an empty result. Draws depend on ids alone,
so reruns agree whatever the partitioning.
"""

from __future__ import annotations

import random
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.llm.common import free_name, id_key, read_documents, word_count
from repopulse.session import staged

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_COPIES = 2.0
GROUP = 256
#: A share so near to 0 or 1 differs from it by rounding errors only.
CLOSED = 1e-9
OPEN = "source string, doc_id long, size long, rows long, whole long, part double, node long"


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words to take per source: ``source``, ``source_size``, ``n_units``, ``target``.

    ``sizes`` has ``source``, ``size`` and ``rows``. Sources in order of code point, null
    last, weigh 5, 2, 1, repeating. A source that reaches its limit leaves the excess to the
    others by weight; with sources ordered by limit over weight, the words per weight that
    the open sources end with are the greatest level found along that order.
    """
    total = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("n_units")
    )
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*map(F.lit, WEIGHTS))
    weighed = total.withColumn("weight", F.get(weights, rank % len(WEIGHTS)).cast("double")).withColumn(
        "most", MOST_COPIES * F.col("source_size")
    )
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    left = SHARE * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    level = weighed.withColumn("level", left / F.sum("weight").over(after))
    target = F.least(F.col("most"), F.col("weight") * F.max("level").over(everything))
    return level.select("source", "source_size", "n_units", target.alias("target"))


def _settle(words: np.ndarray, most: np.ndarray, draw: Callable[[], float]) -> np.ndarray:
    """Words taken of each document, of ``most`` in descending order: all or none, but for one document at most."""
    words = words.astype(float)
    for k in range(len(words)):
        own, rest = words[k], words[k + 1 :]
        space = most[k + 1 :] - rest
        gain, loss = min(most[k] - own, rest.sum()), min(own, space.sum())
        if gain <= 0 or loss <= 0:
            continue
        if draw() * (gain + loss) < loss:
            words[k], words[k + 1 :] = own + gain, rest - rest * (gain / rest.sum())
        else:
            words[k], words[k + 1 :] = own - loss, rest + space * (loss / space.sum())
    return words


def _round_groups(group: pd.DataFrame) -> pd.DataFrame:
    group = group.assign(mass=group["size"] * group["rows"]).sort_values(["mass", "doc_id"], ascending=[False, True])
    most = group.pop("mass").to_numpy(float)
    first, last = group.iloc[0], group.iloc[-1]
    draw = random.Random(f"{first.node} {first.doc_id} {last.doc_id} {len(group)}").random
    part = _settle(group["part"].to_numpy() * most, most, draw) / most
    return group.assign(part=np.where(np.abs(part - part.round()) < CLOSED, part.round(), part))


def copies(units: DataFrame) -> DataFrame:
    """``units`` (doc_id, source, size, rows) with target, source size and ``taken`` words a row."""
    targets = staged(source_targets(units), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    groups = F.ceil(F.col("n_units") / GROUP)
    node = F.pmod(F.xxhash64("doc_id", "size", F.lit("mix")), F.greatest(groups, F.lit(1)))
    joined = units.join(targets, units["source"].eqNullSafe(targets["source"])).select(
        units["source"], "doc_id", "size", "rows", rate.alias("rate"), node.cast("long").alias("node")
    )
    whole = F.floor("rate").cast("long")
    level = joined.select(
        "source", "doc_id", "size", "rows", whole.alias("whole"), (F.col("rate") - whole).alias("part"), "node"
    )
    is_open = (F.col("part") > 0) & (F.col("part") < 1) & (F.col("size") > 0)
    closed = level.where(~is_open)
    level = level.where(is_open)
    widest = targets.agg(F.max("n_units")).first()[0] or 0
    while True:
        level = staged(level.groupBy("source", "node").applyInPandas(_round_groups, OPEN), "mix-level")
        if widest <= GROUP:
            break
        closed = closed.unionAll(level.where(~is_open))
        level = level.where(is_open).withColumn("node", F.floor(F.col("node") / GROUP).cast("long"))
        widest = -(-widest // GROUP)
    closed = closed.unionAll(level)
    drawn = F.pmod(F.xxhash64("doc_id", "size", F.lit("last")), F.lit(1 << 20)) / (1 << 20)
    taken = (F.col("whole") + (F.col("part") > drawn).cast("long")) * F.col("size")
    return closed.select("source", "doc_id", "size", "rows", taken.alias("taken")).join(
        targets.select(F.col("source").alias("_source"), "source_size", "target"),
        F.col("source").eqNullSafe(F.col("_source")),
    ).drop("_source")


def plan_mix(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, source, size, source_size, target, taken."""
    sized = docs.select(id_key(F.col("doc_id")).alias("doc_id"), "source", word_count(F.col("text")).alias("size"))
    units = staged(sized.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")), "mix-sizes")
    each = F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("_row")
    known = F.nullif(F.col("doc_id"), id_key(F.lit(None))).alias("doc_id")
    return copies(units).select(known, "source", "size", "source_size", "target", "taken", each).drop("_row")


def mix(docs: DataFrame) -> DataFrame:
    """The mixture itself: ``docs`` with each row as often as it is taken."""
    size, times = free_name(docs, "_size"), free_name(docs, "_times")
    plan = plan_mix(docs).where("taken > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("size").alias("_words"),
        (F.col("taken") / F.col("size")).cast("int").alias(times),
    ).distinct()
    rows = docs.withColumn(size, word_count(F.col("text")))
    same = (
        rows["doc_id"].eqNullSafe(plan["_id"])
        & rows["source"].eqNullSafe(plan["_source"])
        & (rows[size] == plan["_words"])
    )
    chosen = rows.join(plan, same).select(*docs.columns, times)
    return chosen.withColumn(times, F.explode(F.array_repeat(F.lit(0), F.col(times)))).select(*docs.columns)


def run_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with its source's target and the words taken from it."""
    return plan_mix(read_documents(spark, folder)).select("doc_id", "size", "source_size", "target", "taken", "source")
