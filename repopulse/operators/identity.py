"""Group author names, emails and usernames into identities.

Commits know people by free-text author name and email; memberships by
username and display name. Folding each text (trim, lower-case, NFC) gives
graph nodes ``name:``, ``email:`` and ``user:``. A commit links its name and
email, a membership its user and name, and a user node links the name node
with the same folded text. Each connected component is one identity; it is
labelled by its smallest node text (code point order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.functions.text import fold
from repopulse.operators.components import components
from repopulse.sources.snapshot import read_table


def identity_graph(commits: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (``node``) and links (``a``, ``b``) of the identity graph."""
    pairs_c = commits.select("author_name", "author_email").distinct().select(
        fold("author_name").alias("n"), fold("author_email").alias("e")
    )
    pairs_m = members.select("username", "name").distinct().select(
        fold("username").alias("u"), fold("name").alias("n")
    )
    name_c = F.concat(F.lit("name:"), F.col("n"))
    nodes = (
        pairs_c.select(name_c.alias("node"))
        .unionByName(pairs_c.select(F.concat(F.lit("email:"), F.col("e")).alias("node")))
        .unionByName(pairs_m.select(F.concat(F.lit("user:"), F.col("u")).alias("node")))
        .unionByName(pairs_m.select(name_c.alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    users = nodes.where(F.col("node").startswith("user:")).select(
        F.col("node").alias("a"), F.substring("node", 6, 1 << 30).alias("t")
    )
    names = nodes.where(F.col("node").startswith("name:")).select(
        F.col("node").alias("b"), F.substring("node", 6, 1 << 30).alias("t")
    )
    links = (
        pairs_c.select(name_c.alias("a"), F.concat(F.lit("email:"), F.col("e")).alias("b"))
        .unionByName(pairs_m.select(F.concat(F.lit("user:"), F.col("u")).alias("a"), name_c.alias("b")))
        .unionByName(users.join(names, "t").select("a", "b"))
        .where(F.col("a").isNotNull() & F.col("b").isNotNull())
    )
    return nodes, links


def identity_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``node``, ``group_id`` (smallest node of its component) for every node."""
    found = components(links).select("node", F.col("component").alias("group_id"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("group_id", "node").alias("group_id"))


def author_identity_groups(commits: DataFrame, members: DataFrame) -> DataFrame:
    """One row per node: node, group_id (smallest node text) and size of its group."""
    nodes, links = identity_graph(commits, members)
    groups = identity_groups(nodes, links)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return groups.join(sizes, "group_id").select("node", "group_id", "size")


def run_author_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    return author_identity_groups(read_table(spark, root, "commits"), read_table(spark, root, "members"))
