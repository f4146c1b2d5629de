"""Mined negatives against all inner products."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from repopulse.llm import hard_negatives as hn


def make_rows():
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] * draw.uniform(0.2, 1) + draw.normal(size=8) * 0.2).tolist(), int(i % 5)) for i in range(600)]
    rows += [(i, [0.5] * 8, int(i % 3)) for i in range(600, 760)]  # one very common vector
    rows += [(760, None, 1), (761, [math.nan] * 8, 1), (762, [None] * 8, 1), (763, [0.1] * 8, None), (764, [0.0] * 8, 2)]
    return rows + [(770, [0.9, -0.4], 1), (780, [-3.0] * 8, 99)]


def brute_force(rows):
    good = [(i, v, label) for i, v, label in rows if v and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    whole = {i: np.array([math.floor(256 * x) for x in v] + [0] * (8 - len(v))) for i, v, _ in good}
    labels, found = {i: label for i, _, label in good}, set()
    for anchor in (i for i in labels if i % 10 == 0):
        scored = sorted((-int(whole[anchor] @ whole[i]), i) for i in labels if i != anchor)
        for score, positive in [x for x in scored if labels[x[1]] == labels[anchor]][:5]:
            fit = [x for x in scored if labels[x[1]] != labels[anchor] and 30 * -score <= 100 * -x[0] <= 90 * -score]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i) in enumerate(fit[:10], 1)}
    return found


def test_negatives_match_all_inner_products(spark, monkeypatch):
    rows = make_rows()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    monkeypatch.setattr(hn, "BLOCK", 200)
    monkeypatch.setattr(hn, "TOGETHER", 30)
    found = hn.mine(vectors.unionAll(vectors.limit(50)), F.col("id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == brute_force(rows)


def test_descents_match_all_inner_products():
    draw = np.random.default_rng(1)
    rows = np.round(draw.normal(size=(40, 6))[draw.integers(40, size=900)] * 100 + draw.normal(size=(900, 6)) * 8)
    labels = draw.integers(4, size=900)
    tree = hn.CoverTree.build(np.arange(900), labels, rows, leaf=8)
    assert sorted(tree.ids.tolist()) == list(range(900)) and max(map(len, tree.children)) > 1
    visit = hn.Visit(tree, pd.DataFrame({"vector": list(rows[:60])}))
    scores = rows[:60] @ tree.vectors.T
    for node, (start, end) in enumerate(tree.rows):
        assert (scores[:, start:end] <= visit.upper[:, [node]]).all() and (scores[:, start:end] >= visit.lower[:, [node]]).all()
    for anchor in range(60):
        scored = sorted((-float(rows[anchor] @ rows[i]), i) for i in range(900) if i != anchor)
        for same, windows in ((True, [(-np.inf, np.inf)]), (False, [(9_000.0, 30_000.0), (-500.0, 100.0), (5.0, 4.0)])):
            apt = [(-s, i) for s, i in scored if (labels[i] == labels[anchor]) == same]
            want = [[x for x in apt if low <= x[0] <= high][:7] for low, high in windows]
            assert visit.best(anchor, anchor, labels[anchor], same, 7, windows) == want


def test_empty_tables_and_lonely_labels(spark):
    kinds = "vec_id long, embedding array<float>, label int"
    assert hn.mine(spark.createDataFrame([], kinds), F.lit(True)).collect() == []
    lonely = spark.createDataFrame([(1, [1.0], 1), (2, [1.0], 2)], kinds)
    assert hn.mine(lonely, F.lit(True)).collect() == []
