"""Connected components of a link table by alternating stars.

Each pass hangs the larger neighbours of a node, then the smaller ones, on the
smallest node near it, until every node hangs on its component's smallest.
The number of passes grows with the logarithm of the links. Minima are
aggregated before the shuffle, and joins are plain equality joins, so Spark
splits the links of a node that very many others hang on. The method is the alternating
large-star / small-star rewriting of Kiveris et al. ("Connected Components in
MapReduce and Beyond", SoCC 2014).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repopulse.session import staged


def _hang(links: DataFrame) -> DataFrame:
    """Hang the far ends ``b`` of every node ``a`` on the smallest node next to ``a`` or on ``a``."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    hung = links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return hung.unionAll(lowest.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def _settled(stars: DataFrame) -> bool:
    """Whether every node hangs on one node only, which hangs on none."""
    tops = stars.select(F.col("a").alias("node"), "b").unionAll(stars.select("b", "b"))
    return not tops.groupBy("node").agg(F.min("b").alias("low"), F.max("b").alias("high")).where("low < high").count()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node."""
    down = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    stars = staged(links.where("a <> b").select(*down).distinct(), "links")
    while not _settled(stars):
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        hung = both.where("b > a").join(large, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = large.where("low < a").select("a", F.col("low").alias("b"))
        stars = staged(_hang(hung.unionAll(own)), "stars")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
