"""Near-duplicate vectors by product quantisation with exact reranking.

Vectors are compared within a label. Equal vectors are one node. Each node is
stored in the inverted list of its nearest coarse centroid as a code of its
residual, with the length of the error that the code makes. A node probes every
list that can hold a vector close enough: those whose border with its own list
lies within reach. In a list, table lookups give the distance to each code;
what the error leaves possible is compared by exact cosine in double precision.
Probes and lookups rule out only what cannot link, so no link is lost.

Lists are cut into blocks, and every block of a list meets every block of its
probers, so a list that holds much of the data is spread over many tasks.

Defined results: vectors that are null, zero, or hold null or non-finite
components, and vectors without a label, link with nothing; rows with one id
are one vector's; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse.llm.common import id_key
from repopulse.operators.components import components
from repopulse.session import staged

LEAST_COSINE = 0.98
SAMPLE = 20_000
LIST_SIZE, MOST_LISTS = 2_000, 1_024
SUBSPACES, CODEWORDS = 8, 64
BLOCK = 1_024
SLACK = 1e-5


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of the rows of ``a`` to those of ``b``."""
    return np.maximum((a**2).sum(1)[:, None] - 2 * a @ b.T + (b**2).sum(1), 0)


def _cluster(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centroids by k-means, started from points spread over the sample."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(1)
        for k in np.unique(nearest):
            centres[k] = points[nearest == k].mean(0)
    return centres


@dataclass(frozen=True)
class Quantiser:
    """Coarse centroids and, per subspace, the codewords of residuals."""

    centres: np.ndarray
    words: list[np.ndarray]
    cuts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> Quantiser:
        centres = _cluster(sample, lists)
        residual = sample - centres[_distances(sample, centres).argmin(1)]
        cuts = np.linspace(0, sample.shape[1], min(SUBSPACES, sample.shape[1]) + 1).astype(int)
        words = [_cluster(residual[:, a:b], CODEWORDS) for a, b in zip(cuts, cuts[1:])]
        return cls(centres, words, cuts)

    def parts(self, residual: np.ndarray) -> list[np.ndarray]:
        return [residual[:, a:b] for a, b in zip(self.cuts, self.cuts[1:])]

    def encode(self, residual: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals and the length of what they leave out."""
        codes = np.stack([_distances(x, w).argmin(1) for x, w in zip(self.parts(residual), self.words)], 1)
        coded = np.concatenate([w[codes[:, s]] for s, w in enumerate(self.words)], 1)
        return codes, np.linalg.norm(residual - coded, axis=1)

    def probes(self, vectors: np.ndarray, reach: float) -> list[np.ndarray]:
        """The lists that can hold a vector within ``reach`` of each vector, its own first."""
        squared = _distances(vectors, self.centres)
        home = squared.argmin(1)
        apart = np.sqrt(_distances(self.centres, self.centres))[home]
        border = (squared - squared[np.arange(len(home)), home][:, None]) / np.maximum(2 * apart, 1e-12)
        border[np.arange(len(home)), home] = -1
        return [np.concatenate([[h], np.setdiff1d(np.flatnonzero(b <= reach + SLACK), [h])]) for h, b in zip(home, border)]


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """Links that connect what all links (a, b) connect."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        if (p := find(x)) != (q := find(y)):
            root[max(p, q)] = min(p, q)
            kept.append((x, y))
    return [x for x, _ in kept], [y for _, y in kept]


def link_vectors(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """(id, n_links, component_id) for every row of ``vectors`` (vec_id, embedding, label)."""
    rows = vectors.select(id_key(F.col("vec_id")).alias("id"), "embedding", "label")
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & sound & F.exists("embedding", lambda x: x != 0)
    equal = rows.where(usable).groupBy("label", "embedding").agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    nodes = staged(equal, "vectors")
    count = nodes.count()
    alone = rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    if not count:
        return alone
    sample = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE).select("embedding").toPandas()["embedding"]
    lists = min(MOST_LISTS, -(-count // LIST_SIZE))
    quantiser = Quantiser.fit(_unit(np.stack(sample.to_numpy()).astype(float)), lists)
    shared = vectors.sparkSession.sparkContext.broadcast(quantiser)
    reach = float(np.sqrt(2 - 2 * least))

    def assign(batches):
        for batch in batches:
            if len(batch):
                found = shared.value.probes(_unit(np.stack(batch["embedding"].to_numpy()).astype(float)), reach)
                yield batch.assign(probes=found)

    probing = staged(nodes.mapInPandas(assign, f"{_ddl(nodes)}, probes array<long>"), "probes")
    probed = probing.select("*", F.posexplode("probes").alias("place", "list")).drop("probes")
    sizes = probed.groupBy("label", "list").agg(
        F.ceil(F.sum((F.col("place") == 0).cast("long")) / BLOCK).alias("stored"), F.ceil(F.count("*") / BLOCK).alias("asking")
    )
    sized = probed.join(staged(sizes, "list-sizes"), ["label", "list"]).where("stored > 0")
    some = lambda n: F.pmod(F.xxhash64("node"), n)
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    kept = ("label", "list", "node", "copies", "embedding")
    asks = sized.select(*kept, F.lit(True).alias("asks"), some(F.col("asking")).alias("row"), every(F.col("stored")).alias("column"))
    held = sized.where("place = 0").select(
        *kept, F.lit(False).alias("asks"), some(F.col("stored")).alias("column"), every(F.col("asking")).alias("row")
    )

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        quantiser, centre = shared.value, shared.value.centres[group["list"].iloc[0]]
        exact = np.stack(group["embedding"].to_numpy()).astype(float)
        asks, unit, node = group["asks"].to_numpy(), _unit(exact), group["node"].to_numpy()
        copies = group["copies"].to_numpy()
        none = pd.DataFrame({"node": node[:0], "other": node[:0], "n_links": copies[:0]})
        if asks.all() or not asks.any():
            return none
        codes, error = quantiser.encode(unit[~asks] - centre)
        tables = [_distances(x, w) for x, w in zip(quantiser.parts(unit[asks] - centre), quantiser.words)]
        distance = sum(table[:, codes[:, s]] for s, table in enumerate(tables))
        i, j = np.nonzero(np.sqrt(distance) <= reach + error + SLACK)
        close = np.einsum("ij,ij->i", unit[asks][i], unit[~asks][j]) >= least
        i, j = i[close], j[close]
        a, b = node[asks][i], node[~asks][j]
        i, j, a, b = (x[a != b] for x in (i, j, a, b))
        links = np.bincount(i, copies[~asks][j], asks.sum()).astype(np.int64)
        linked = pd.DataFrame({"node": node[asks], "other": node[asks], "n_links": links})[links > 0]
        x, y = _forest(a, b)
        return pd.concat([none, linked, pd.DataFrame({"node": x, "other": y, "n_links": 0}, dtype="int64")])

    blocks = asks.unionByName(held).groupBy("label", "list", "row", "column")
    found = staged(blocks.applyInPandas(compare, "node long, other long, n_links long"), "vector-links")
    counts = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    joined = components(found.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    named = nodes.join(counts, "node", "left").join(joined, "node", "left").select(
        F.col("label").alias("_label"),
        F.col("embedding").alias("_embedding"),
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    same = (F.col("label") == F.col("_label")) & (F.col("embedding") == F.col("_embedding"))
    return rows.join(named, same, "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)


def run_vector_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector of ``folder`` with its links, its component and whether it is the one kept."""
    found = link_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    known = F.nullif(F.col("id"), id_key(F.lit(None)))
    return found.select(known.alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
