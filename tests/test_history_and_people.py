"""Lead times, backlogs, digests, labels, assignees, idle members and purged rows."""

import datetime as dt
import json
import os
import re

import pytest

from repopulse import schemas
from repopulse.operators import history, people
from repopulse.plans import purge
from repopulse.sources.snapshot import Snapshot, read_api_pages, read_table
from tests import golden
from tests.compare import assert_same


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (history.run_merge_request_lead_time, history.MERGE_REQUEST_LEAD_TIME_SQL),
        (history.run_backlog_history, history.BACKLOG_HISTORY_SQL),
        (history.run_activity_digest, history.ACTIVITY_DIGEST_SQL),
        (people.run_label_usage, people.LABEL_USAGE_SQL),
        (people.run_assignee_workload, people.ASSIGNEE_WORKLOAD_SQL),
        (people.run_stale_members, people.STALE_MEMBERS_SQL),
    ],
)
def test_equals_reference_sql(spark, sf001, query, sql):
    assert_same(query(spark, sf001), sf001, sql)


def test_lead_time_measures_instants_and_interpolates(spark):
    dates = [
        ("2024-01-01T00:00:00.000+02:00", "2023-12-31T23:00:00Z"),  # 1 hour
        ("2024-01-01T00:00:00Z", "2024-01-01T03:00:00.000Z"),  # 3 hours
        ("2024-01-01", "2024-01-02T00:00:00Z"),
        (None, "2024-01-02T00:00:00Z"),
    ]
    rows = spark.createDataFrame([(1, a, b) for a, b in dates], "project_id long, created_at string, merged_at string")
    (got,) = history.merge_request_lead_time(rows).collect()
    assert (got.merged, got.median_hours, round(got.p90_hours, 9)) == (2, 2.0, 2.8)


def test_labels_fold_case_and_outer_blanks_once_per_issue(spark):
    rows = [(1, ["bug", "Bug", " bug\u00a0", "", None]), (1, ["BUG", "a b"]), (2, [])]
    got = people.label_usage(spark.createDataFrame(rows, "project_id long, labels array<string>"))
    assert sorted(map(tuple, got.collect())) == [(1, "a b", 1), (1, "bug", 2)]


def test_contributions_pool_spellings(spark):
    made = golden.snapshot(spark)
    extra = [golden._commit(1, "c9", " ana lima ", "2024-03-01T00:00:00Z", "x", 1, 1)]
    snapshot = Snapshot(
        made.projects, made.members, made.commits.union(spark.createDataFrame(extra, schemas.COMMITS)),
        made.merge_requests, made.issues,
    )
    got = {(r.project_id, r.person): r for r in people.team_contributions(snapshot).collect()}
    ana = got[1, "name:ana lima"]
    assert (ana.member, ana.commits, ana.additions, ana.merge_requests, ana.issues) == (True, 3, 16, 1, 1)
    assert ana.commit_share == 0.75
    assert got[3, "name:ana lima"].commits == 0 and got[2, None].commits == 1
    assert not any(project == 9 for project, _ in got)


def test_purge_removes_only_what_complete_lists_lack(spark, scratch):
    root = os.path.join(scratch, "snapshot")
    snapshot, at = golden.snapshot(spark), dt.datetime(2027, 1, 1)
    for table in schemas.TABLE_ORDER:
        snapshot.table(table).write.parquet(f"{root}/repo_{table}.parquet")
    pages = [
        ("members", 1, 1, 200, json.dumps([{"id": 10}, {"id": 13}])),
        ("members", 1, 2, 200, "[]"),
        ("commits", 1, 1, 502, "bad gateway"),
        ("commits", 1, 2, 200, "[]"),
        ("issues", 2, 1, 200, "[]"),
        ("merge_requests", 1, 2, 200, "[]"),
    ]
    rows = [(1, resource, project, page, 1, status, at, body) for resource, project, page, status, body in pages]
    spark.createDataFrame(rows, schemas.API_PAGES).write.parquet(f"{root}/api_pages.parquet")
    out = os.path.join(scratch, "purged")
    got = sorted(map(tuple, purge.purge_deleted_records(spark, root, out).collect()))
    assert got == [("issues", 2, "1"), ("issues", 2, "2"), ("members", 1, "11"), ("members", 1, "12")]
    left = spark.read.parquet(f"{out}/repo_members.parquet")
    assert left.count() == len(golden.MEMBERS) - 2
    assert spark.read.parquet(f"{out}/{purge.GONE_DIR}/issues").count() == 2


def test_purge_shuffles_stored_rows_once_and_never_whole_responses_again(spark, sf001):
    complete, listed = purge.complete_pages(read_api_pages(spark, sf001))
    assert "aggregate" not in listed._jdf.queryExecution().optimizedPlan().toString().lower()
    gone = purge.gone_rows(read_table(spark, sf001, "commits"), complete, listed, "commits")
    text = gone._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(project_id#\d+L?, \d+\)", text)


def test_purge_with_null_keys_repeated_rows_and_no_responses(spark):
    """Rows without a project stay; stored copies are gone together; a list sent twice counts once."""
    at = dt.datetime(2027, 1, 1)
    sent = json.dumps([{"id": 1}, {"id": None}, {}])
    log = [(1, 1, sent), (1, 1, sent), (1, 2, "[]"), (None, 1, "[]"), (2, 1, None)]
    pages = spark.createDataFrame([(1, "members", project, page, 1, 200, at, body) for project, page, body in log], schemas.API_PAGES)
    members = [(1, 1), (1, 2), (1, 2), (1, None), (None, 3), (2, 4)]
    stored = spark.createDataFrame(members, "project_id long, user_id long")
    gone = lambda pages: sorted(map(tuple, purge.gone_rows(stored, *purge.complete_pages(pages), "members").collect()), key=str)
    assert gone(pages) == [(1, 2), (1, 2), (1, None)]
    assert gone(pages.where("false")) == []
