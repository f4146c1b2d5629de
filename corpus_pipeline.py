"""From raw documents to token ids: five stages, each written and read again.

Quality rules reject documents, line dedup drops lines that an earlier document
holds, one document of each group of near duplicates stays, sources are mixed
to their target weights, and byte-level BPE turns the mixture into token ids.
``run`` applies the stages to the ``documents`` table of a folder.

Each stage takes any table with the columns ``doc_id``, ``text`` and, for
mixing, ``source``; other columns are carried along. What nulls, empty texts
and repeated rows give is stated where each operator is defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm import byte_bpe, line_dedup, mixing, near_duplicates, quality_rules
from repopulse.llm.common import read_documents
from repopulse.session import staged


def _recounted(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The given columns, with ``n_chars``, if it is one, counted anew for a changed text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.select(*columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality rules keep.

    The verdicts are written first: a filter on them would otherwise be moved
    below the projection and compute every measure anew wherever it is used.
    """
    marked = docs.select(F.struct(*docs.columns).alias("_row"), "text", *[c for c in docs.columns if c.lower() == "lang"])
    judged = staged(quality_rules.judge(marked).select("_row", "kept"), "verdicts")
    return judged.where("kept").select("_row.*")


def drop_known_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without the lines that a document of smaller id holds."""
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("_row")
    kept = line_dedup.drop_repeated_lines(docs.select("doc_id", "text", others))
    return _recounted(kept.select("_row.*", "text"), docs.columns)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as often as their source's target asks for."""
    return mixing.mix(docs)


def to_token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids (little-endian unsigned 32-bit integers), their number and digests."""
    return byte_bpe.round_trip(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_known_lines),
    ("near-duplicate removal", keep_one_near_duplicate),
    ("source mixing", mix_sources),
    ("byte-level BPE", to_token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The stages over the ``documents`` of ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
