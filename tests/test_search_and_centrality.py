"""Message search against plain scoring, and central people against a dense solution."""

import math
import os
import random
import re
import unicodedata

import numpy as np

from repopulse.operators import centrality, history, search
from tests.compare import assert_same, spark_rows


def test_search_equals_reference_sql(spark, sf001):
    assert_same(search.run_search_commit_messages(spark, sf001), sf001, search.SEARCH_COMMIT_MESSAGES_SQL)


def _plain_ranking(rows, text, top):
    """Every message scored in turn."""
    split = lambda message: re.findall(r"[^\W_]+", unicodedata.normalize("NFC", message or "").lower())
    documents = {key: split(message) for *key, message in rows for key in [tuple(key)]}
    mean = sum(map(len, documents.values())) / len(documents)
    scores = {}
    for term in dict.fromkeys(split(text)):
        holders = [key for key, words in documents.items() if term in words]
        rarity = math.log(1 + (len(documents) - len(holders) + 0.5) / (len(holders) + 0.5))
        for key in holders:
            times, length = documents[key].count(term), len(documents[key])
            scores[key] = scores.get(key, 0) + rarity * 2.2 * times / (times + 0.3 + 0.9 * length / mean)
    best = sorted((-round(score, 6), *key) for key, score in scores.items())[:top]
    return [(text, rank, *key, -score) for rank, (score, *key) in enumerate(best, 1)]


def test_ranking_equals_plain_scoring(spark, scratch):
    draw = random.Random(1)
    words = ["the"] * 30 + ["login", "Login", "café", "café", "time-out", "x1", "中文", "fix"]
    rows = [(i % 3, f"s{i}", " ".join(draw.choices(words, k=draw.randrange(1, 12)))) for i in range(200)]
    rows += [(5, "none", None), (5, "empty", "")]
    commits = spark.createDataFrame(rows, "project_id long, sha string, message string")
    folder = os.path.join(scratch, "index")
    search.build_index(commits, folder)
    texts = ["the", "Café login, LOGIN!", "中文 out", "absent", "?"]
    got = spark_rows(search.search(spark, folder, texts, top=15))
    want = [row for text in texts for row in _plain_ranking(rows, text, 15)]
    assert sorted(got) == sorted(want)


def test_scores_equal_the_dense_solution(spark):
    draw = random.Random(2)
    links = {(f"p{draw.randrange(40)}", draw.randrange(12)): draw.choice([1, 1, 2, 50, 4_000]) for _ in range(90)}
    links |= {("twin a", 3): 7, ("twin b", 3): 7, ("alone", 99): 1, ("idle", 3): 0}
    made = spark.createDataFrame([(*key, weight) for key, weight in links.items()], "person string, project_id long, weight long")
    got = {row.person: row for row in centrality.central_people(made).collect()}

    links = {key: weight for key, weight in links.items() if weight}
    nodes = sorted({p for p, _ in links}) + sorted({q for _, q in links})
    weights = np.zeros((len(nodes), len(nodes)))
    for (person, project), weight in links.items():
        a, b = nodes.index(person), nodes.index(project)
        weights[a, b] = weights[b, a] = weight
    exact = dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * weights / weights.sum(0), np.full(len(nodes), 0.15)), strict=True))
    assert set(got) == {p for p, _ in links}
    assert all(abs(row.score / exact[person] - 1) < 0.001 for person, row in got.items())
    assert got["twin a"].score == got["twin b"].score and abs(got["alone"].score - 1) < 0.001
    assert (got["twin a"].projects, got["twin a"].contributions) == (1, 7)


def test_no_links_give_no_people(spark):
    assert centrality.central_people(spark.createDataFrame([], "person string, project_id long, weight long")).count() == 0


def test_time_to_close_equals_reference_sql(spark, sf001):
    assert_same(history.run_issue_time_to_close(spark, sf001), sf001, history.ISSUE_TIME_TO_CLOSE_SQL)


def test_time_to_close_counts_open_issues(spark):
    """Of four issues one closes after a day, one after three; one has been open for two days, one for nine."""
    rows = [
        (1, "2024-01-01T00:00:00Z", "2024-01-02T00:00:00Z"),
        (1, "2024-01-01T00:00:00Z", "2024-01-04T03:00:00+03:00"),
        (1, "2024-01-08T00:00:00Z", None),
        (1, "2024-01-01T00:00:00Z", "2024-02-01T00:00:00Z"),
        (1, "2024-01-11T00:00:00Z", None),
        (1, "2024-01-01", None),
        (2, "2024-01-02T00:00:00Z", "2024-01-01T00:00:00Z"),
    ]
    issues = spark.createDataFrame(rows, "project_id long, created_at string, closed_at string")
    got = sorted(spark_rows(history.issue_time_to_close(issues, "2024-01-10T00:00:00Z")))
    # shares still open: 3/4 after a day, 3/4 * 1/2 after three
    assert got == [(1, 4, 2, 1.0, 3.0, None), (2, 1, 1, 0.0, 0.0, 0.0)]
