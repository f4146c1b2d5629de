"""Hard negatives for anchors: other-label vectors that score close below a positive.

Vectors become integers (each component times ``SCALE``, rounded down), so inner
products are exact. An anchor's positives are the rows of its label that score
highest; for each, the negatives are the best rows of other labels whose score
lies in a window below the positive's.

Candidates are dealt to blocks, and each block keeps a cover tree. An extra
component lifts every candidate to the same norm, which turns the greatest inner
product into the least angle. A node's covering radius is the widest angle
between its centre and what lies below it; its children's centres lie more than
half of that apart. So the angle to a centre bounds every score below a node. A
descent takes the node of best bound first, skips nodes outside the window or
below the worst row kept, and scores the rows of a leaf exactly. Anchors visit
every block, in blocks of their own, and the best rows of all blocks are merged.

Defined results: rows whose id, label or vector is null, or whose vector holds a
null or non-finite component, take no part; a shorter vector counts as filled up
with zeros; rows with one id are one, of the least label and vector; equal scores
are ordered by id; an anchor without positives has no rows; an empty table gives
an empty result. Scores are exact below 2 ** 53.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from repopulse.session import staged

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
#: A negative's score in percent of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
#: Rows of a block and of a leaf, most children of a node, and anchors that visit a block together.
BLOCK, LEAF, CHILDREN, TOGETHER = 4_096, 512, 16, 2_048
SLACK = 1e-6
NONE = np.zeros(0)


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """The vectors as rows, filled up with zeros."""
    out = np.zeros((len(vectors), max([width, *map(len, vectors)])))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


@dataclass
class CoverTree:
    """Rows in order of the leaves that hold them; nodes with centre, angle covered, labels, children and rows."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norm: float
    centres: np.ndarray
    radii: np.ndarray
    label_range: np.ndarray
    children: list[list[int]]
    rows: list[tuple[int, int]]

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = LEAF) -> CoverTree:
        lengths = np.linalg.norm(vectors, axis=1)
        norm = max(float(lengths.max()), 1.0)
        lifted = np.column_stack([vectors, np.sqrt(np.maximum(norm**2 - lengths**2, 0))]) / norm
        angle = lambda members, centre: np.arccos(np.clip(lifted[members] @ lifted[centre], -1, 1))
        centres, radii, ranges, children, rows, order = [], [], [], [], [], []

        def grow(members: np.ndarray, centre: int) -> int:
            node, apart = len(centres), angle(members, centre)
            centres.append(centre)
            radii.append(float(apart.max()))
            ranges.append((labels[members].min(), labels[members].max()))
            children.append([])
            start = len(order)
            rows.append((start, start))
            if len(members) <= leaf or radii[node] < SLACK:
                order.extend(members.tolist())
            else:
                nearest, chosen = np.zeros(len(members), int), [centre]
                while apart.max() > radii[node] / 2 and len(chosen) < CHILDREN:
                    chosen.append(int(members[apart.argmax()]))
                    further = angle(members, chosen[-1])
                    nearest[further < apart] = len(chosen) - 1
                    apart = np.minimum(apart, further)
                children[node] = [grow(members[nearest == k], c) for k, c in enumerate(chosen) if (nearest == k).any()]
            rows[node] = (start, len(order))
            return node

        grow(np.arange(len(ids)), 0)
        return cls(ids[order], labels[order], vectors[order], norm, vectors[centres], np.array(radii), np.array(ranges), children, rows)


class Visit:
    """The anchors of one group in one block; a leaf is scored for all of them when the first one asks."""

    def __init__(self, tree: CoverTree, anchors: pd.DataFrame):
        width = max(tree.vectors.shape[1], *map(len, anchors["vector"]))
        self.tree, self.queries = tree, _matrix(anchors["vector"], width)[:, : tree.vectors.shape[1]]
        lengths = np.linalg.norm(self.queries, axis=1)
        reach = np.maximum(lengths, 1e-300)[:, None] * tree.norm
        middle = np.arccos(np.clip(self.queries @ tree.centres.T / reach, -1, 1))
        slack = SLACK * reach + SLACK
        self.upper = np.cos(np.maximum(middle - tree.radii, 0)) * reach + slack
        self.lower = np.cos(np.minimum(middle + tree.radii, np.pi)) * reach - slack
        self.scored: dict[int, np.ndarray] = {}

    def _leaf(self, node: int) -> np.ndarray:
        if node not in self.scored:
            start, end = self.tree.rows[node]
            self.scored[node] = self.queries @ self.tree.vectors[start:end].T
        return self.scored[node]

    def best(self, anchor: int, own_id: int, label: int, same: bool, count: int, windows: list[tuple]) -> list[list[tuple]]:
        """For each window (least, greatest score), (score, id) of its first ``count`` rows of the same or of other labels.

        Once 1, 2, 4 ... leaves are scored, the descent ends if no node left can change a window.
        """
        tree, upper, lower = self.tree, self.upper[anchor], self.lower[anchor]
        low, high = min(w[0] for w in windows), max(w[1] for w in windows)
        scores, ids, check_at = [NONE], [NONE.astype(int)], 2
        waiting = [(-upper[0], 0)]
        while waiting:
            bound, node = heapq.heappop(waiting)
            if tree.children[node]:
                for child in tree.children[node]:
                    least, most = tree.label_range[child]
                    apt = least <= label <= most if same else not least == label == most
                    if apt and upper[child] >= low and lower[child] <= high:
                        heapq.heappush(waiting, (-upper[child], child))
                continue
            if len(scores) >= check_at:
                seen, check_at = np.concatenate(scores), 2 * check_at
                if all(np.count_nonzero((seen <= w[1]) & (seen >= w[0]) & (seen > -bound)) >= count for w in windows):
                    break
            start, end = tree.rows[node]
            found = self._leaf(node)[anchor]
            fits = ((tree.labels[start:end] == label) == same) & (tree.ids[start:end] != own_id) & (found >= low) & (found <= high)
            scores.append(found[fits])
            ids.append(tree.ids[start:end][fits])
        seen, own = np.concatenate(scores), np.concatenate(ids)
        order = np.lexsort((own, -seen))
        seen, own = seen[order], own[order]
        starts = [np.searchsorted(-seen, -w[1]) for w in windows]
        ends = [min(start + count, np.searchsorted(-seen, -w[0], "right")) for start, w in zip(starts, windows, strict=True)]
        return [list(zip(seen[a:b].tolist(), own[a:b].tolist(), strict=True)) for a, b in zip(starts, ends, strict=True)]


def _visits(asking: DataFrame, trees: DataFrame, blocks: int, columns: str, work) -> DataFrame:
    """What ``work`` yields for every group of ``asking`` in every block of ``trees``."""
    groups = max(1, -(-asking.count() // TOGETHER))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    asks = asking.withColumn("part", F.pmod(F.xxhash64("id", F.lit("part")), F.lit(groups))).withColumn("block", each(blocks))
    held = trees.withColumn("part", each(groups))

    def visit(anchors: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        names = [c.split()[0] for c in columns.split(", ")]
        found = [] if anchors.empty or stored.empty else list(work(Visit(pickle.loads(stored["tree"].iloc[0]), anchors), anchors))
        return pd.DataFrame(found, columns=names)

    return asks.groupBy("block", "part").cogroup(held.groupBy("block", "part")).applyInPandas(visit, columns)


def _first(rows: DataFrame, keys: list[str], by: str, count: int) -> DataFrame:
    """The ``count`` rows per key that score highest, with their ``rank``."""
    best = Window.partitionBy(*keys).orderBy(F.desc("score"), by)
    return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def points(vectors: DataFrame) -> DataFrame:
    """(id, label, vector) of the usable rows of ``vectors`` (vec_id, embedding, label)."""
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("double"))
    rows = vectors.where(usable).select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long"), whole.alias("vector"))
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")


def mine(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    ``is_anchor`` is a condition on ``id``.
    """
    rows = staged(points(vectors), "points")
    blocks = max(1, -(-rows.count() // BLOCK))

    def plant(group: pd.DataFrame) -> pd.DataFrame:
        tree = CoverTree.build(group["id"].to_numpy(), group["label"].to_numpy(), _matrix(group["vector"]))
        return pd.DataFrame({"block": group["block"].iloc[:1], "tree": [pickle.dumps(tree)]})

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)))
    trees = staged(dealt.groupBy("block").applyInPandas(plant, "block long, tree binary"), "cover-trees")
    anchors = rows.where(is_anchor)

    def positives(visit: Visit, asking: pd.DataFrame) -> Iterator[tuple]:
        for place, row in enumerate(asking.itertuples(index=False)):
            for score, other in visit.best(place, row.id, row.label, True, POSITIVES, [(-np.inf, np.inf)])[0]:
                yield row.id, other, int(score)

    near = _visits(anchors, trees, blocks, "id long, positive_id long, score long", positives)
    chosen = staged(_first(near, ["id"], "positive_id", POSITIVES), "positives")
    wanted = chosen.groupBy("id").agg(F.collect_list(F.struct("positive_id", "score")).alias("positives"))

    def negatives(visit: Visit, asking: pd.DataFrame) -> Iterator[tuple]:
        for place, row in enumerate(asking.itertuples(index=False)):
            scores = [int(positive["score"]) for positive in row.positives]
            windows = [(-(-score * LEAST_PERCENT // 100), score * MOST_PERCENT // 100) for score in scores]
            for positive, score, found in zip(
                row.positives, scores, visit.best(place, row.id, row.label, False, NEGATIVES, windows), strict=True
            ):
                for other_score, other in found:
                    yield row.id, positive["positive_id"], score, other, int(other_score)

    columns = "id long, positive_id long, positive_score long, negative_id long, score long"
    far = _visits(staged(anchors.join(wanted, "id"), "windows"), trees, blocks, columns, negatives)
    return _first(far, ["id", "positive_id"], "negative_id", NEGATIVES).select(
        F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")
    )
