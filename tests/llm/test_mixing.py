"""Targets against step-by-step resharing; totals, limits and repeatability of the mix."""

import random
from collections import defaultdict

import numpy as np

from repopulse.llm import mixing


def brute_force_targets(sizes):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    left, free, target = 1.5 * sum(sizes.values()), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 2 * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2.0 * sizes[s] for s in full)
        free -= full
    return target


def make_docs(spark):
    draw = random.Random(3)
    rows = [
        (i, " ".join(["word"] * draw.choice([1, 3, 20, 300])), draw.choice(["a", "a", "a", "b", "é", None]))
        for i in range(1500)
    ]
    rows += [(1500, None, "a"), (1501, "", "empty"), (1502, "one two", "b"), (1502, "one two", "b")]
    rows += [(None, "no id here", "a"), (2**62 + 1, "a large id", "a")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_targets_totals_and_limits(spark):
    docs = make_docs(spark)
    rows = mixing.plan_mix(docs).collect()
    assert len(rows) == 1506
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in rows:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken in (0, r.size, 2 * r.size)
    want = brute_force_targets(size)
    for source in size:
        assert abs(target[source] - want[source]) < 1e-6 * max(1, want[source])
        largest = max(r.size for r in rows if r.source == source)
        assert abs(taken[source] - target[source]) <= largest, source
    again = mixing.plan_mix(docs.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_fractions_are_rounded_fairly():
    """Each document is taken as often as its share says, and one at most stays open."""
    most = np.array([20_000, 900, 300, 300, 40, 3, 1, 1.0])
    share, draw, runs = 0.3, random.Random(4).random, 4_000
    taken = np.array([mixing._settle(share * most, most, draw) for _ in range(runs)])
    assert np.allclose(taken.sum(1), share * most.sum())
    parts = taken / most
    assert (np.count_nonzero((parts > 1e-9) & (parts < 1 - 1e-9), axis=1) <= 1).all()
    assert np.abs(parts.mean(0) - share).max() < 0.03


def test_mixture_holds_the_planned_words(spark):
    docs = make_docs(spark)
    planned = sum(r.taken for r in mixing.plan_mix(docs).collect())
    out = mixing.mix(docs)
    assert out.columns == docs.columns
    texts = [r.text for r in out.collect()]
    assert sum(len(text.split()) for text in texts) == planned
    assert set(texts) <= {r.text for r in docs.collect()}, "every text is whole"
    assert mixing.mix(docs.limit(0)).collect() == []
