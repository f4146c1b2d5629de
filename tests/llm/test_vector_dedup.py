"""Vector links against all pairs in double precision."""

import math
import random

import numpy as np

from repopulse.llm import vector_dedup


def make_rows():
    draw = np.random.default_rng(2)
    rows = []
    for group in range(60):
        centre = draw.normal(size=16)
        for _ in range(random.Random(group).choice([1, 2, 12])):
            rows.append((centre + draw.normal(size=16) * 0.12).astype(np.float32).tolist())
    rows += [rows[0]] * 5 + [[2 * x for x in rows[1]]]
    rows += [None, [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15]
    return [(i, v, None if i % 40 == 39 else i % 2) for i, v in enumerate(rows)]


def brute_force(rows):
    def sound(v):
        return v is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)

    links = {i: [] for i, _, _ in rows}
    good = [(i, np.array(v, float), label) for i, v, label in rows if sound(v) and label is not None]
    for i, v, a in good:
        for j, w, b in good:
            if i != j and a == b and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98:
                links[i].append(j)
    found = {}
    for start in links:
        if start not in found:
            reached, todo = {start}, [start]
            while todo:
                todo += [j for j in links[todo.pop()] if j not in reached and not reached.add(j)]
            found |= {i: min(reached) for i in reached}
    return {i: (len(links[i]), found[i]) for i in links}


def test_links_and_components_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "LIST_SIZE", 40)
    monkeypatch.setattr(vector_dedup, "BLOCK", 16)
    rows = make_rows()
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    found = vector_dedup.link_vectors(vectors).collect()
    assert {r.id: (r.n_links, r.component_id) for r in found} == brute_force(rows)
    assert vector_dedup.link_vectors(vectors.limit(0)).collect() == []
