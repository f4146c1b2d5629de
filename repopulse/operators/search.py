"""Ranked search in commit messages over an inverted index.

The index has a row per term and commit, sorted by term, so a search reads the
parts of it that hold its terms and no message. The rows of a very common term
lie in many files, are scored where they are read and summed per commit; each
task passes on only its best commits of a search.

Relevance is Okapi BM25 with k1 = 1.2 and b = 0.75: rare terms count more than
common ones, and a term counts more in a short message than in a long one.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repopulse.functions.text import terms
from repopulse.session import fresh_dir, staged
from repopulse.sources.snapshot import read_table

K1, B = 1.2, 0.75
SEARCHES = ("login timeout", "Revert: migration", "merge request search")


def sorted_postings(documents: DataFrame) -> DataFrame:
    """How many ``times`` each term occurs in each of ``documents`` (project_id, sha, terms), sorted by term.

    Terms are shuffled once: the ranges that sort them also bring equal ones together.
    """
    found = documents.select("project_id", "sha", F.size("terms").alias("length"), F.explode("terms").alias("term"))
    order = ["term", "project_id", "sha"]
    postings = found.repartitionByRange(*order).groupBy(*order, "length").agg(F.count("*").alias("times"))
    return postings.sortWithinPartitions(*order).select("term", "project_id", "sha", "length", "times")


def build_index(commits: DataFrame, folder: str) -> None:
    """Write an index of the messages of ``commits`` to the new ``folder``.

    Every commit counts as a document; a null message is one without terms.
    """
    spark = commits.sparkSession
    documents = staged(commits.select("project_id", "sha", terms("message").alias("terms")), "message-terms")
    sorted_postings(documents).write.parquet(f"{folder}/postings")
    stored = spark.read.parquet(f"{folder}/postings")
    stored.groupBy("term").agg(F.count("*").alias("holders")).write.parquet(f"{folder}/terms")
    with_terms = documents.select("project_id", "sha", F.size("terms").alias("length")).where("length > 0")
    lengths = with_terms.groupBy("project_id", "sha").agg(F.first("length").alias("length"))
    counted = lengths.select("length", F.lit(0).alias("one")).unionAll(commits.select(F.lit(0), F.lit(1)))
    sums = [F.coalesce(F.sum(column), F.lit(0)).alias(name) for column, name in (("length", "all_terms"), ("one", "documents"))]
    counted.agg(*sums).write.parquet(f"{folder}/size")


def search(spark: SparkSession, folder: str, searches: Iterable[str], top: int = 20) -> DataFrame:
    """The ``top`` commits for each of ``searches`` among those with any of its terms.

    Ranked by score, rounded to 6 decimals, then by project and sha. Case,
    punctuation, word order and repeats in a search make no difference.
    """
    size = spark.read.parquet(f"{folder}/size").first()
    asked = spark.createDataFrame([(text,) for text in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(terms("search"))).alias("term"))
    wanted = sorted({row.term for row in asked.collect()})
    holders = spark.read.parquet(f"{folder}/terms").where(F.col("term").isin(wanted))
    rarity = F.log(1 + (size.documents - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weighted = asked.join(holders, "term").select("search", "term", rarity.alias("rarity"))

    mean = size.all_terms / max(size.documents, 1)
    postings = spark.read.parquet(f"{folder}/postings").where(F.col("term").isin(wanted))
    length = K1 * (1 - B) + K1 * B * F.col("length") / F.lit(mean)
    part = F.col("rarity") * (K1 + 1) * F.col("times") / (F.col("times") + length)
    scored = postings.join(F.broadcast(weighted), "term").groupBy("search", "project_id", "sha").agg(F.round(F.sum(part), 6).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "project_id", "sha")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("search", "rank", "project_id", "sha", "score")


def run_search_commit_messages(spark: SparkSession, root: str, searches: Iterable[str] = SEARCHES, top: int = 20) -> DataFrame:
    """Index the stored commit messages of ``root`` and answer ``searches``."""
    folder = fresh_dir(spark, "message-index")
    build_index(read_table(spark, root, "commits"), folder)
    return search(spark, folder, searches, top)


# Reference SQL (DuckDB) for the default searches.
SEARCH_COMMIT_MESSAGES_SQL = r"""
WITH docs AS (
  SELECT project_id, sha, regexp_extract_all(lower(nfc_normalize(coalesce(message, ''))), '[\p{L}\p{M}\p{N}]+') AS terms
  FROM repo_commits
),
size AS (SELECT count(*) AS documents, avg(len(terms)) AS mean FROM docs),
asked AS (
  SELECT DISTINCT search, unnest(regexp_extract_all(lower(search), '[\p{L}\p{M}\p{N}]+')) AS term
  FROM (VALUES ('login timeout'), ('Revert: migration'), ('merge request search')) s(search)
),
found AS (
  SELECT a.search, a.term, d.project_id, d.sha, len(d.terms) AS length, len(list_filter(d.terms, lambda x: x = a.term)) AS times
  FROM docs d JOIN asked a ON list_contains(d.terms, a.term)
),
rarity AS (
  SELECT term, ln(1 + (documents - holders + 0.5) / (holders + 0.5)) AS rarity
  FROM (SELECT term, count(DISTINCT (project_id, sha)) AS holders FROM found GROUP BY term), size
),
scored AS (
  SELECT search, project_id, sha, round(sum(rarity * 2.2 * times / (times + 0.3 + 0.9 * length / mean)), 6) AS score
  FROM found JOIN rarity USING (term), size GROUP BY search, project_id, sha
)
SELECT search, row_number() OVER (PARTITION BY search ORDER BY score DESC, project_id, sha) AS rank, project_id, sha, score
FROM scored QUALIFY rank <= 20
"""
