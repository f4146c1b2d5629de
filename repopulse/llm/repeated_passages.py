"""Long passages that occur more than once, found with a family of suffix indexes.

A byte is removed if a string of ``LENGTH`` bytes over it starts anywhere else
in the corpus too. Of all suffixes, an index holds those that start at an
anchor: the place in each string of ``LENGTH`` bytes whose next ``LENGTH / 2``
bytes have the least hash. Equal strings have equal anchors, so no match is
missed, with about one suffix for a hundred bytes.

Documents arrive in batches. A batch's suffixes are sorted by the hash of their
leading bytes and merged with the levels of the index family, which yields the
anchors that occur twice; then the batch becomes a level, and equal levels
merge. The text that an anchor stands for is compared as a whole, and string
by string only where texts with one anchor differ, at the ends of a passage.

Defined results: a null text is empty; texts shorter than ``LENGTH`` bytes lose
nothing; rows with one id are documents of their own, so equal rows repeat each
other; a null id stays null; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.common import id_key, read_documents
from repopulse.llm.sorted_runs import SortedRuns, in_batches
from repopulse.session import staged

LENGTH = 400
BATCHES = 4
#: Texts of one anchor whose strings are compared in one piece.
TEXTS_TOGETHER = 1_000
_PLACE = np.uint64(2**31 - 1)
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 2**64)


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base squared ... as wrapping 64-bit integers."""
    out = np.full(count, np.uint64(base), np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _hashes(raw: np.ndarray, width: int) -> np.ndarray:
    """A hash of the ``width`` bytes from each place on."""
    terms = (raw.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(raw))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    x = (sums[width:] - sums[:-width]) * _powers(_INVERSE, len(raw) - width + 1)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row, by minima within blocks from both sides."""
    filled = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    filled[: len(values)] = values
    blocks = filled.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - width + 1
    return np.minimum(behind[:last], ahead[width - 1 : width - 1 + last])


def anchored(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor of ``raw``, and the first and last string of ``length`` bytes it stands for."""
    if len(raw) < length:
        none = np.zeros(0, np.int64)
        return none, none, none
    width = length // 2
    hashes = _hashes(np.frombuffer(raw, np.uint8), width)
    ranked = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    anchors = (_lowest(ranked, length - width + 1) & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    last = np.concatenate([first[1:], [len(anchors)]]) - 1
    return hashes[anchors[first]].view(np.int64), first, last


def _suffixes(docs: DataFrame, length: int) -> DataFrame:
    """(row, anchor, first, last, body) for every anchor; ``body`` is a digest of the text it stands for."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 500):
                part, columns, bodies = batch.slice(start, 500), [], []
                for row, text in zip(part.column("row").to_pylist(), part.column("text").to_pylist(), strict=True):
                    raw = (text or "").encode()
                    anchors, first, last = anchored(raw, length)
                    columns.append((np.full(len(first), row, np.int64), anchors, first.astype(np.int32), last.astype(np.int32)))
                    ends = zip(first.tolist(), last.tolist(), strict=True)
                    bodies += [xxhash.xxh3_64_intdigest(raw[a : b + length]) for a, b in ends]
                merged = [pa.array(np.concatenate(c)) for c in zip(*columns, strict=True)]
                names = ["row", "anchor", "first", "last", "body"]
                yield pa.RecordBatch.from_arrays([*merged, pa.array(np.array(bodies, np.uint64).view(np.int64))], names=names)

    return docs.mapInArrow(index, "row long, anchor long, first int, last int, body long")


def _repeated_anchors(suffixes: DataFrame, batches: int) -> DataFrame:
    """The anchors that occur twice or more, within a batch or between a batch and the index."""
    levels = SortedRuns(suffixes.sparkSession, "anchor", "anchor long, n long")
    found = suffixes.sparkSession.createDataFrame([], "anchor long")
    for batch in in_batches(suffixes.select("row", "anchor"), "row", batches):
        levels.merge()
        earlier = levels.tables()
        sorted_in = levels.append(batch.groupBy("anchor").agg(F.count("*").alias("n")))
        matches = sorted_in.where("n > 1").select("anchor")
        for level in earlier:
            matches = matches.unionAll(sorted_in.join(level, "anchor", "left_semi").select("anchor"))
        found = found.unionAll(staged(matches, "matches"))
    levels.drop_all()
    return found.distinct()


def _single_strings(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The strings of ``length`` bytes in the wanted texts, as packed hashes with their places.

    An anchor's strings are dealt to ``slices`` rows by hash, so equal strings meet
    and an anchor with very many texts is spread.
    """
    part = F.struct("anchor", "slices", "first", "last", "body")
    asked = wanted.groupBy("row").agg(F.collect_list(part).alias("asked"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, parts in zip(batch.column("text").to_pylist(), batch.column("asked").to_pylist(), strict=True):
                raw = text.encode()
                for p in parts:
                    starts = range(p["first"], p["last"] + 1)
                    strings = np.array([xxhash.xxh3_64_intdigest(raw[i : i + length]) for i in starts], np.uint64)
                    dealt = strings % np.uint64(p["slices"])
                    for k in np.unique(dealt):
                        at = np.flatnonzero(dealt == k)
                        packed = strings[at].tobytes(), at.astype(np.int32).tobytes()
                        rows.append((p["anchor"], int(k), p["body"], *packed))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=["anchor", "slice", "body", "strings", "places"])

    schema = "anchor long, slice long, body long, strings binary, places binary"
    wanted_docs = docs.join(staged(wanted.select("row").distinct(), "wanted-rows"), "row", "left_semi")
    return wanted_docs.join(asked, "row").select("text", "asked").mapInArrow(cut, schema)


def _common_places(strings: DataFrame) -> DataFrame:
    """(anchor, body, places): the places in each text whose string another text of the anchor holds."""

    def judge(rows: pa.Table) -> pa.RecordBatch:
        packed = rows.column("strings").to_pylist()
        owner = np.repeat(np.arange(len(packed)), [len(x) // 8 for x in packed])
        string = np.frombuffer(b"".join(packed), np.uint64)
        place = np.frombuffer(b"".join(rows.column("places").to_pylist()), np.int32)
        anchor = rows.column("anchor").to_numpy()[owner]
        order = np.lexsort((string, anchor))
        same = (string[order][1:] == string[order][:-1]) & (anchor[order][1:] == anchor[order][:-1])
        twice = np.zeros(len(order), bool)
        twice[order[1:]] |= same
        twice[order[:-1]] |= same
        ends = np.searchsorted(owner[twice], np.arange(len(packed) + 1)).astype(np.int32)
        places = pa.ListArray.from_arrays(pa.array(ends), pa.array(place[twice].astype(np.int64)))
        columns = [rows.column(name).combine_chunks() for name in ("anchor", "body")]
        return pa.RecordBatch.from_arrays([*columns, places], names=["anchor", "body", "places"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the rows of the last anchor and slice, which may go on
        for batch in batches:
            for start in range(0, len(batch), 2_000):
                rows = pa.Table.from_batches([*held, batch.slice(start, 2_000)])
                keys = [rows.column(name).to_numpy() for name in ("anchor", "slice")]
                going_on = (keys[0] == keys[0][-1]) & (keys[1] == keys[1][-1])
                done = int(np.argmax(going_on))
                if done:
                    yield judge(rows.slice(0, done))
                held = rows.slice(done).to_batches()
        if held:
            yield judge(pa.Table.from_batches(held))

    together = strings.repartition("anchor", "slice").sortWithinPartitions("anchor", "slice")
    found = together.mapInArrow(compare, "anchor long, body long, places array<long>")
    return found.where("size(places) > 0").groupBy("anchor", "body").agg(F.flatten(F.collect_list("places")).alias("places"))


def repeated_strings(docs: DataFrame, length: int, batches: int) -> DataFrame:
    """(row, starts): the places in each row of ``docs`` (row, text) where a repeated string starts, as spans."""
    suffixes = staged(_suffixes(docs, length), "suffixes")
    twice = staged(suffixes.join(_repeated_anchors(suffixes, batches), "anchor", "left_semi"), "repeated-anchors")
    texts = staged(
        twice.groupBy("anchor", "body").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("at")),
        "anchored-texts",
    )
    differing = texts.groupBy("anchor").agg(F.count("*").alias("bodies")).where("bodies > 1")
    slices = F.ceil(F.col("bodies") / TEXTS_TOGETHER).alias("slices")
    wanted = texts.join(differing.select("anchor", slices), "anchor").select("anchor", "slices", "body", "at.*")
    places = _common_places(_single_strings(docs, wanted, length))
    spans = texts.join(places, ["anchor", "body"], "left").select(
        F.col("anchor"), "body", F.when(F.col("n") > 1, F.lit(None)).otherwise(F.coalesce("places", F.array())).alias("places")
    )
    hits = twice.join(spans, ["anchor", "body"]).where("places is null or size(places) > 0")
    return hits.groupBy("row").agg(F.collect_list(F.struct("first", "last", "places")).alias("starts"))


def remove_repeats(docs: DataFrame, length: int = LENGTH, batches: int = BATCHES) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the bytes left (``kept``) for every row of ``docs`` (doc_id, text)."""
    unique = docs.select(id_key(F.col("doc_id")).alias("row"), "doc_id", "text")
    if unique.groupBy("row").count().where("count > 1").limit(1).count():
        unique = staged(unique.withColumn("row", F.monotonically_increasing_id()), "numbered-rows")
    starts = repeated_strings(unique.select("row", "text"), length, batches)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = []
            for text, found in zip(batch.column("text").to_pylist(), batch.column("starts").to_pylist(), strict=True):
                raw = np.frombuffer((text or "").encode(), np.uint8)
                edges = np.zeros(len(raw) + 1, np.int64)
                for span in found or ():
                    places = span["places"]
                    if places is None:
                        edges[span["first"]] += 1
                        edges[span["last"] + length] -= 1
                    else:
                        at = span["first"] + np.array(places)
                        edges[at] += 1
                        edges[at + length] -= 1
                gone = np.cumsum(edges[:-1]) > 0
                spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                done.append((len(raw), int(gone.sum()), int(spans), raw[~gone].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            made = [pa.array([row[k] for row in done], kind) for k, kind in enumerate(kinds)]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made], names=names)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return unique.join(starts, "row", "left").select("doc_id", "text", "starts").mapInArrow(remove, schema)


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with the bytes removed and a digest of those left."""
    left = remove_repeats(read_documents(spark, folder))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
