"""Refreshed totals equal a full recount, however often and late they are refreshed."""

import os

import pytest


from repopulse.operators.normalize import normalize_commits
from repopulse.operators.upsert import upsert
from repopulse.plans import rollup
from repopulse.sources.snapshot import read_table
from tests.compare import assert_same, same_rows, spark_rows
from tests.golden import _commit, snapshot
from tests.test_ingest import commit_record, pages_frame, response


def test_equals_reference_sql(spark, sf001):
    assert_same(rollup.run_refresh_activity_rollup(spark, sf001), sf001, rollup.REFRESH_ACTIVITY_ROLLUP_SQL)


def _fetch(spark, *records, seconds=0):
    """A complete list of project 1's commits; the records are invented."""
    rows = [response("commits", 1, 1, list(records), seconds=seconds), response("commits", 1, 2, [], seconds=seconds)]
    return pages_frame(spark, rows)


def _record(sha, author, date, additions, message="x"):
    return {**commit_record(0), "id": sha, "author_name": author, "committed_date": date, "message": message,
            "stats": {"additions": additions, "deletions": 0, "total": additions}}


def test_inserts_changes_and_purges(spark, scratch):
    stored = snapshot(spark).commits
    folder = os.path.join(scratch, "rollup")
    rollup.save_totals(rollup.daily_totals(stored), folder)
    # c1 is unchanged but for its message, c2 moves to another author and day, c3 is gone, c9 is new
    fetched = _fetch(
        spark,
        {**_record("c1", "Ana Lima", "2024-03-01T00:00:00.000Z", 10, "other"), "stats": {"additions": 10, "deletions": 2, "total": 12}},
        _record("c2", "Kai Reis", "2024-03-07T00:00:00.000Z", 7),
        _record("c9", None, None, 4),
    )
    first = spark_rows(rollup.refresh_totals(stored, fetched, folder))
    new = upsert(stored, normalize_commits(fetched), "commits").where("not (project_id = 1 and sha = 'c3')")
    assert same_rows(first, spark_rows(rollup.daily_totals(new)))
    assert (1, "Kai Reis", "2024-03-07", 1, 7, 0) in first and (1, None, None, 1, 4, 0) in first
    assert not [row for row in first if row[:2] == (1, "Sam Lee")]

    assert same_rows(spark_rows(rollup.refresh_totals(stored, fetched, folder)), first), "the table before the sync"
    assert same_rows(spark_rows(rollup.refresh_totals(new, fetched, folder)), first), "the table after the sync"

    later = _fetch(spark, _record("c2", "Ana Lima", "2024-03-08T00:00:00.000Z", 1), seconds=9)
    got = spark_rows(rollup.refresh_totals(new, later, folder))
    final = upsert(new, normalize_commits(later), "commits").where("project_id <> 1 or sha = 'c2'")
    assert same_rows(got, spark_rows(rollup.daily_totals(final)))


def test_a_failed_refresh_leaves_the_totals(spark, scratch):
    stored, folder = snapshot(spark).commits, os.path.join(scratch, "rollup")
    rollup.save_totals(rollup.daily_totals(stored), folder)
    broken = pages_frame(spark, [response("commits", 1, 1, None, status=502)])
    with pytest.raises(Exception, match="never reached an empty page"):
        rollup.refresh_totals(stored, broken, folder)
    assert same_rows(spark_rows(rollup.saved_totals(spark, folder)), spark_rows(rollup.daily_totals(stored)))
