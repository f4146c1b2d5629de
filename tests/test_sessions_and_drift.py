"""Work sessions, and what changed while merge requests were open."""

import datetime as dt
import random

from repopulse.operators import drift, sessions
from tests.compare import assert_same, spark_rows


def test_sessions_equal_reference_sql(spark, sf001):
    assert_same(sessions.run_author_work_sessions(spark, sf001), sf001, sessions.AUTHOR_WORK_SESSIONS_SQL)


def test_drift_equals_reference_sql(spark, sf001):
    assert_same(drift.run_merge_request_drift(spark, sf001), sf001, drift.MERGE_REQUEST_DRIFT_SQL)


def test_sessions_split_at_the_gap_across_offsets_days_and_projects(spark):
    rows = [
        (1, "a", "Ana", "2024-03-01T23:00:00.000Z"),
        (2, "a", "Ana", "2024-03-02T02:00:00+03:00"),  # the same instant in another project
        (1, "b", "Ana", "2024-03-02T01:00:00Z"),  # 120 minutes later, on the next day
        (1, "c", "Ana", "2024-03-02T03:00:00.001Z"),  # a millisecond more than 120 minutes later
        (1, "d", "ana", "2024-03-01T23:30:00Z"),
        (1, "e", None, "2024-03-01T23:30:00-01:00"),
        (1, "f", None, "2024-03-03T00:30:00Z"),
        (1, "g", "Ana", "2024-03-02"),
        (1, "h", "Ana", None),
    ]
    made = spark.createDataFrame(rows, "project_id long, sha string, author_name string, committed_date string")
    got = {(r[0], r[1]): r[2:] for r in spark_rows(sessions.author_work_sessions(made))}
    day = dt.datetime(2024, 3, 1)
    at = lambda hours, **more: day + dt.timedelta(hours=hours, **more)
    assert got == {
        ("Ana", at(23)): (at(25), 120.0, 2, 2),
        ("Ana", at(27, milliseconds=1)): (at(27, milliseconds=1), 0.0, 1, 1),
        ("ana", at(23.5)): (at(23.5), 0.0, 1, 1),
        (None, at(24.5)): (at(24.5), 0.0, 1, 1),
        (None, at(48.5)): (at(48.5), 0.0, 1, 1),
    }


def test_a_session_may_last_for_days(spark):
    start = dt.datetime(2024, 3, 1)
    rows = [(1, str(i), "bot", (start + dt.timedelta(hours=i)).isoformat() + "Z") for i in range(100)]
    made = spark.createDataFrame(rows, "project_id long, sha string, author_name string, committed_date string")
    (got,) = spark_rows(sessions.author_work_sessions(made))
    assert got == ("bot", start, start + dt.timedelta(hours=99), 99 * 60.0, 100, 1)


def test_drift_equals_counting_every_commit(spark):
    """Times lie on and around block borders, from microseconds to centuries apart."""
    draw, block = random.Random(5), 1 << drift.SIZES[0]
    origin = dt.datetime(1970, 1, 1)

    def moment():
        at = draw.randrange(-3, 70) * block * 8 ** draw.randrange(4) + draw.choice([-1000, 0, 0, 1000, block // 2])
        return origin + dt.timedelta(microseconds=at)

    text = lambda at: at.isoformat(timespec="milliseconds") + "Z"
    commits = [(1 + i % 2, draw.choice(["a", "b", "c", None]), moment(), i, 1) for i in range(300)]
    requests = [(1 + i % 3, i, moment(), draw.choice([None, moment()])) for i in range(200)]
    made = drift.merge_request_drift(
        spark.createDataFrame(
            [(p, i, text(s), None, e and text(e)) for p, i, s, e in requests],
            "project_id long, iid long, created_at string, merged_at string, closed_at string",
        ),
        spark.createDataFrame(
            [(p, a, text(t), x, y) for p, a, t, x, y in commits],
            "project_id long, author_name string, committed_date string, additions long, deletions long",
        ),
    )
    want = []
    for project, iid, start, end in requests:
        met = [c for c in commits if c[0] == project and start <= c[2] and (end is None or c[2] < end)]
        authors = {c[1] for c in met} - {None}
        want.append((project, iid, len(met), len(authors), sum(c[3] for c in met), sum(c[4] for c in met)))
    assert sorted(spark_rows(made)) == sorted(want)


def test_drift_of_requests_stored_twice_and_of_odd_rows(spark):
    """Rows of one request are summed, but its authors count once."""
    requests = [
        (1, 1, "2024-03-01T00:00:00Z", None, "2024-03-05T00:00:00Z"),
        (1, 1, "2024-03-01T00:00:00Z", None, "2024-03-05T00:00:00Z"),
        (1, 2, "2024-03-01T00:00:00Z", None, "2024-03-02T00:00:00Z"),
        (1, 2, "2024-03-04T00:00:00Z", None, None),
        (1, 3, "2024-03-05T00:00:00Z", None, "2024-03-01T00:00:00Z"),
        (1, 4, "2024-03-01", None, None),
        (1, None, "2024-03-01T00:00:00Z", None, None),
        (None, 5, "2024-03-01T00:00:00Z", None, None),
    ]
    commits = [
        (1, "a", "2024-03-01T12:00:00Z", 1, 10),
        (1, "a", "2024-03-01T12:00:00Z", 1, 10),
        (1, "a", "2024-03-04T12:00:00Z", 2, None),
        (1, "b", "2024-03-04T12:00:00Z", 4, 40),
        (1, None, "2024-03-04T12:00:00Z", 8, 80),
        (1, "c", None, 16, 160),
        (None, "a", "2024-03-04T12:00:00Z", 32, 320),
    ]
    made = drift.merge_request_drift(
        spark.createDataFrame(requests, "project_id long, iid long, created_at string, merged_at string, closed_at string"),
        spark.createDataFrame(commits, "project_id long, author_name string, committed_date string, additions long, deletions long"),
    )
    got = spark_rows(made)
    assert sorted(got, key=str) == sorted(
        [(1, 1, 10, 2, 32, 280)] * 2 + [(1, 2, 5, 2, 16, 140)] * 2 + [(1, 3, 0, 0, 0, 0), (1, None, 0, 0, 0, 0), (None, 5, 0, 0, 0, 0)], key=str
    )
