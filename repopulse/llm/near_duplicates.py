"""Near-duplicate documents by ProbMinHash over word shingles.

A document is its shingles of five words, weighted by how often they occur.
Each shingle sends arrivals of a Poisson process at the rate of its weight to
random places of the signature, which keep the earliest; arrivals later than
the time by which all places are filled are never drawn. Two signatures agree
in a place with the probability Jaccard similarity of the documents.

Documents with the same words are one node. Nodes that share a band of the
signature are first compared, on their whole texts, with one node of the band,
which joins a large group of copies at a comparison per copy and band. Where the
others of a band are still in several classes, they are compared in blocks that
carry their shingles. A longer signature of one bit a place rules out most pairs,
the others are compared exactly, and a block returns only links that join classes
it held apart. So many documents that share a passage, and with it their bands,
make no row for each pair.

Defined results: texts without a word are alike to nothing; texts of fewer
than five words have one shingle; if ids repeat or are null, rows are numbered
first, so rows of one id are documents of their own and may be in different
classes; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.common import free_name, id_key, read_documents
from repopulse.operators.components import components
from repopulse.session import staged

WORDS = 5
LEAST_SIMILARITY = 0.8
BANDS, ROWS = 24, 5
PLACES = BANDS * ROWS
#: Length of the signature of bits, and the most bits that may differ before texts are compared:
#: at the least similarity 205 differ on average, and over 256 in one of 10,000 pairs.
BITS, MOST_DIFFERING = 2_048, 256
#: Most nodes and bytes of shingles of a band that one step compares with as many others.
BLOCK, BLOCK_BYTES = 2_048, 16_000_000


def _scramble(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: 64 well-mixed bits for each 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Hashes of the distinct shingles, their counts, and a digest of the words."""
    words = text.lower().encode().split()
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(WORDS, len(words))
    grams = np.zeros(len(words) - width + 1 if words else 0, np.uint64)
    for k in range(width):
        grams = _scramble(grams + hashed[k : k + len(grams)] + np.uint64(k + 1))
    found, counts = np.unique(grams, return_counts=True)
    return found, counts.astype(float), xxhash.xxh3_128_digest(b" ".join(words))


def signature(grams: np.ndarray, weights: np.ndarray, places: int = PLACES) -> np.ndarray:
    """For each place, the shingle whose arrival there is the earliest."""
    spare = 5.0
    while True:
        end = places * (np.log(places) + spare) / weights.sum()
        live, rate, time, drawn = grams, weights, np.zeros(len(grams)), 0
        times, spots, owners = [], [], []
        while len(live):
            step = max(1, 1024 // len(live))
            serial = np.arange(drawn + 1, drawn + step + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            bits = _scramble(live[:, None] + serial)
            gaps = -np.log(((bits >> np.uint64(11)) + np.uint64(1)) * 2.0**-53)
            at = time[:, None] + np.cumsum(gaps, axis=1) / rate[:, None]
            early = at < end
            times.append(at[early])
            spots.append((_scramble(bits) % np.uint64(places))[early])
            owners.append(np.broadcast_to(live[:, None], at.shape)[early])
            on = early[:, -1]
            live, rate, time, drawn = live[on], rate[on], at[on, -1], drawn + step
        order = np.argsort(-np.concatenate(times), kind="stable")
        spot = np.concatenate(spots)[order].astype(np.int64)
        earliest = np.full(places, -1, np.int64)
        earliest[spot] = np.arange(len(spot))
        if (earliest >= 0).all():
            return np.concatenate(owners)[order][earliest]
        spare *= 2


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Probability Jaccard of two weighted sets: the sum over common elements i of
    1 / sum over all j of max(a_j / a_i, b_j / b_i)."""
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    x, y = a[1][in_a], b[1][in_b]
    order = np.argsort(y / x)
    x, y = x[order], y[order]
    alone_a, alone_b = a[1].sum() - x.sum(), b[1].sum() - y.sum()
    ratio = y / x
    upto = np.concatenate([[0.0], np.cumsum(x)])[np.searchsorted(ratio, ratio, "right")]
    beyond = y.sum() - np.concatenate([[0.0], np.cumsum(y)])[np.searchsorted(ratio, ratio, "right")]
    return float((1 / ((alone_a + upto) / x + (alone_b + beyond) / y)).sum())


def _signed(docs: DataFrame) -> DataFrame:
    """(id, text) with a digest of the words and the hashed bands; none for texts without a word."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, bands = [], []
            for text in batch.column("text").to_pylist():
                grams, weights, digest = shingles(text or "")
                digests.append(digest if len(grams) else None)
                if len(grams):
                    rows = signature(grams, weights).reshape(BANDS, ROWS)
                    mixed = np.arange(BANDS, dtype=np.uint64)
                    for k in range(ROWS):
                        mixed = _scramble(mixed + rows[:, k] + np.uint64(k))
                    bands.append(mixed.view(np.int64))
                else:
                    bands.append(None)
            columns = [*batch.columns, pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "text", "words", "bands"])

    return docs.mapInArrow(sign, "id long, text string, words binary, bands array<long>")


def _alike(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    left = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist(), strict=True)
            same = [similarity(shingles(x)[:2], shingles(y)[:2]) >= LEAST_SIMILARITY for x, y in texts]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def _sketched(texts: DataFrame) -> DataFrame:
    """(node, bands, sketch, grams, counts) for every row of ``texts`` (node, text, bands).

    The sketch has a bit for each place of a long signature; ``counts`` is null if every shingle occurs once.
    """
    place = np.arange(BITS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits, hashes, counts = [], [], []
            for text in batch.column("text").to_pylist():
                grams, weights, _ = shingles(text)
                bits.append(np.packbits(_scramble(signature(grams, weights, BITS) + place) >> np.uint64(63) > 0).tobytes())
                hashes.append(grams.tobytes())
                counts.append(weights.astype(np.int32).tobytes() if weights.max() > 1 else None)
            columns = [batch.column("node"), batch.column("bands"), *[pa.array(c, pa.binary()) for c in (bits, hashes, counts)]]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "bands", "sketch", "grams", "counts"])

    schema = "node long, bands array<long>, sketch binary, grams binary, counts binary"
    return texts.select("node", "text", "bands").mapInArrow(sketch, schema)


def _joining(nodes: pa.Table) -> pa.RecordBatch:
    """Links (a, b) between nodes of two blocks that are alike and were in classes still apart.

    A pair that shares several bands is compared in the first of them only.
    """
    node, kind, own, low, high = (nodes.column(c).to_numpy() for c in ("node", "class", "own", "low", "high"))
    sketches = np.frombuffer(b"".join(nodes.column("sketch").to_pylist()), np.uint64).reshape(len(node), -1)
    bands = nodes.column("bands").combine_chunks().flatten().to_numpy().reshape(len(node), BANDS)
    band, kind, links = nodes.column("band")[0].as_py(), kind.copy(), []
    two = np.flatnonzero(own == high)
    grams, counts = nodes.column("grams"), nodes.column("counts")

    def weighted(k: int) -> tuple[np.ndarray, np.ndarray]:
        found, own_counts = np.frombuffer(grams[k].as_buffer(), np.uint64), counts[k].as_buffer()
        return found, np.ones(len(found)) if own_counts is None else np.frombuffer(own_counts, np.int32).astype(float)

    for i in np.flatnonzero(own == low):
        others = two[kind[two] != kind[i]]
        if low[0] == high[0]:
            others = others[node[others] > node[i]]
        others = others[np.bitwise_count(sketches[others] ^ sketches[i]).sum(1, dtype=np.uint16) <= MOST_DIFFERING]
        others = others[bands[i][(bands[others] == bands[i]).argmax(1)] == band]
        mine = weighted(i) if len(others) else None
        for j in others:
            if kind[i] != kind[j] and similarity(mine, weighted(j)) >= LEAST_SIMILARITY:
                links.append((node[i], node[j]))
                kind[kind == kind[j]] = kind[i]
    ends = zip(*links, strict=True) if links else ([], [])
    return pa.RecordBatch.from_arrays([pa.array(end, pa.int64()) for end in ends], names=["a", "b"])


def _blockwise(placed: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that join the classes of alike nodes that share a band of ``placed`` (band, node, class)."""
    several = placed.groupBy("band").agg(F.min("class").alias("least"), F.max("class").alias("greatest"))
    open_bands = staged(placed.join(several.where("least < greatest").select("band"), "band"), "open-bands")
    sketches = staged(_sketched(texts.join(open_bands.select("node").distinct(), "node", "left_semi")), "sketches")
    weighed = open_bands.join(sketches.select("node", F.length("grams").alias("bytes")), "node")
    most = F.greatest(F.count("*") / BLOCK, F.sum("bytes") / BLOCK_BYTES)
    sized = staged(weighed.groupBy("band").agg(F.ceil(most).alias("blocks")), "band-sizes")
    rows = open_bands.join(sized, "band").withColumn("own", F.pmod(F.xxhash64("node"), "blocks"))
    met = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    key = ["band", "low", "high"]
    dealt = met.select("band", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "node", "class")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []  # the last two blocks, which may go on
        for batch in batches:
            rows = pa.Table.from_batches([*held, batch])
            keys = np.stack([rows.column(name).to_numpy() for name in key])
            starts = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)]))
            for start, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                yield _joining(rows.slice(start, end - start))
            held = rows.slice(starts[-1]).to_batches()
        if held:
            yield _joining(pa.Table.from_batches(held))

    together = dealt.join(sketches, "node").repartition(*key).sortWithinPartitions(*key)
    return together.mapInArrow(compare, "a long, b long")


def classes(docs: DataFrame) -> DataFrame:
    """(id, class_id, node) for every row of ``docs``, whose ids are unique; a class is named by its smallest id."""
    signed = staged(_signed(docs.select(id_key(F.col("doc_id")).alias("id"), "text")), "signatures")
    worded = signed.where("words is not null")
    nodes = staged(worded.groupBy("words").agg(F.min("id").alias("node")), "nodes")
    of_node = worded.join(nodes, "words").where("id = node")
    banded = staged(of_node.select("node", F.explode("bands").alias("band")).distinct(), "bands")
    shared = banded.groupBy("band").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = staged(banded.join(shared.select("band"), "band"), "shared-bands")
    wanted = members.select("node").distinct()
    kept = of_node.join(wanted, "node", "left_semi").dropDuplicates(["node"])
    texts = staged(kept.select("node", "text", "bands"), "texts")

    with_head = members.join(shared.select("band", F.col("high").alias("a")), "band").where("node < a")
    links = _alike(with_head.select("a", F.col("node").alias("b")).distinct(), texts)
    joined = components(links)
    others = with_head.select("band", "node")  # each has been compared with its band's head
    placed = others.join(joined, "node", "left").select("band", "node", F.coalesce("component", "node").alias("class"))
    joining = _blockwise(placed, texts)
    stars = joined.select(F.col("node").alias("a"), F.col("component").alias("b"))
    joined = components(stars.unionAll(joining))
    named = nodes.join(joined, "node", "left").select(
        "words", F.col("node").alias("node"), F.coalesce("component", "node").alias("class_id")
    )
    result = signed.select("id", "words").join(named, "words", "left")
    return result.select("id", F.coalesce("class_id", "id").alias("class_id"), F.coalesce("node", "id").alias("node"))


def _numbered(docs: DataFrame, number: str) -> DataFrame:
    """``docs`` with unique numbers: the ids or, if any repeats or is null, numbers given to the rows."""
    if docs.where("doc_id is null").isEmpty() and docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs.withColumn(number, F.col("doc_id").cast("long"))
    return staged(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-rows")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` of each class: that of the smallest id, if ids are unique."""
    number = free_name(docs, "_number")
    rows = _numbered(docs, number)
    kept = classes(rows.select(F.col(number).alias("doc_id"), "text")).where("id = class_id")
    return rows.join(kept.select(F.col("id").alias(number)), number, "left_semi").select(*docs.columns)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with its class of near duplicates, named by an id in it, and whether it is the one kept."""
    docs = _numbered(read_documents(spark, folder).select("doc_id", "text"), "_number")
    found = classes(docs.select(F.col("_number").alias("doc_id"), "text"))
    ids = docs.select(F.col("_number").alias("id"), "doc_id")
    named = found.join(ids, "id").select("doc_id", "id", F.col("class_id").alias("_class"))
    heads = named.where("id = _class").select("_class", F.col("doc_id").alias("class_id"))
    return named.join(heads, "_class").select("doc_id", "class_id", (F.col("id") == F.col("_class")).alias("kept"))
