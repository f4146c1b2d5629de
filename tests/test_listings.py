"""Listings, requests and health reports over the hand-made snapshot, worked out by hand."""

import dataclasses
import random

from repopulse import schemas
from repopulse.operators import estimates, members, projects, quality
from repopulse.plans import export
from repopulse.sources import pages as pg
from tests import golden
from tests.compare import spark_rows
from tests.test_ingest import commit_record, pages_frame, response


def _with(spark, **rows):
    """The hand-made snapshot with more rows in some tables."""
    made = golden.snapshot(spark)
    more = {name: made.table(name).union(spark.createDataFrame(new, schemas.TABLES[name])) for name, new in rows.items()}
    return dataclasses.replace(made, **more)


def test_project_directory_shows_placeholders(spark):
    made = _with(spark, projects=[(4, None, "group/bare", None, None, None, None)])
    assert sorted(spark_rows(projects.project_directory(made.projects))) == [
        (1, "alpha", "group/alpha", "main", "2024-01-01"),
        (2, "beta", "group/beta", "main", "2024-01-01"),
        (3, "empty", "group/empty", "main", "2024-01-01"),
        (4, None, "group/bare", "-", "-"),
    ]


def test_project_lists_leave_out_projects_without_a_row(spark):
    merged = (1, 3, "Late", "kai", "Kai Reis", "merged", None, "2024-03-05T23:30:00.000-03:00", None, "t", "main", None)
    labelled = (2, 3, "Tags", None, None, [], "closed", ["bug", "Bug", "bug"], None, "2024-03-06T00:00:00Z")
    made = _with(spark, merge_requests=[merged, golden._mr(9, 1, "ana", "opened", "2024-03-04")], issues=[labelled])
    assert sorted(spark_rows(projects.project_members(made, [1, 9]))) == [
        (1, 10, "Ana Lima", "ana", 30), (1, 11, "Sam Lee", "sam1", 30), (1, 12, "Sam Lee", "sam2", 30), (1, 13, "Kai Reis", "kai", 50),
    ]
    assert sorted(spark_rows(projects.project_merge_requests(made, [1, 9])), key=lambda r: r[1]) == [
        (1, 1, "MR 1", None, "merged", "2024-03-01", "-"),
        (1, 2, "MR 2", None, "locked", "2024-03-02", "-"),
        (1, 3, "Late", "Kai Reis", "merged", "", "2024-03-05"),
    ]
    assert sorted(spark_rows(projects.project_issues(made, [2])), key=lambda r: r[1]) == [
        (2, 1, "Issue 1", None, "closed", (), "2024-03-03", "-"),
        (2, 2, "Issue 2", None, "opened", (), "2024-03-04", "-"),
        (2, 3, "Tags", None, "closed", ("bug", "Bug", "bug"), "", "2024-03-06"),
    ]


def test_member_lists_stay_within_the_members_projects(spark):
    made = golden.snapshot(spark)
    scope = members.resolve_scope(made.members, ["ana", "Sam Lee", "nobody"])
    assert sorted(r[:3] for r in spark_rows(members.member_projects(made, scope))) == [
        ("Sam Lee", 1, "alpha"), ("Sam Lee", 2, "beta"), ("ana", 1, "alpha"), ("ana", 3, "empty"),
    ]
    # the display name stands for the membership with the lowest ids: sam1
    assert sorted(spark_rows(members.member_merge_requests(made, scope))) == [
        ("Sam Lee", 1, 2, "MR 2", "locked", "2024-03-02"), ("ana", 1, 1, "MR 1", "merged", "2024-03-01"),
    ]
    # Ana also wrote an issue and a commit in project 2, where she is no member
    assert spark_rows(members.member_issues(made, scope)) == [("ana", 1, 1, "Issue 1", "opened", "2024-03-01")]
    assert spark_rows(members.member_commit_log(made, scope)) == [
        ("Sam Lee", 2, "c4", "c4", "beta", "2024-03-03", "feat!: drop v1", 1, 9),
        ("Sam Lee", 1, "c3", "c3", "alpha", "2024-03-02", "docs: guide", 40, 0),
        ("ana", 9, "c5", "c5", "9", "2024-03-05", "chore: bump", 3, 1),
        ("ana", 1, "c2", "c2", "alpha", "2024-03-02", "FIX(api): retry", 5, 5),
        ("ana", 1, "c1", "c1", "alpha", "2024-03-01", "feat: login", 10, 2),
    ]


def _listing(spark):
    lists = [response("projects", None, 1, [{"id": 7}, {"id": 7}]), response("projects", None, 2, [])]
    lists += [response("commits", 7, 1, [commit_record(1), commit_record(2)]), response("commits", 7, 2, [commit_record(2)])]
    return pages_frame(spark, [*lists, response("commits", 7, 3, []), response("issues", 7, 1, [])])


def test_four_requests_per_listed_project(spark):
    assert sorted(spark_rows(pg.plan_project_requests(_listing(spark)).select("project_id", "resource", "path", "query"))) == [
        (7, "commits", "/api/v4/projects/7/repository/commits", "all=true&with_stats=true"),
        (7, "issues", "/api/v4/projects/7/issues", "state=all"),
        (7, "members", "/api/v4/projects/7/members/all", ""),
        (7, "merge_requests", "/api/v4/projects/7/merge_requests", "state=all"),
    ]


def test_fetch_counts_count_repeats_and_empty_lists(spark):
    got = sorted(spark_rows(pg.sync_fetch_counts(_listing(spark))))
    assert got == [(7, "commits", 3), (7, "issues", 0), (7, "members", 0), (7, "merge_requests", 0)]


def test_merge_requests_are_exported_newest_first(spark):
    made = _with(spark, merge_requests=[golden._mr(1, 9, "ana", "opened", None), golden._mr(1, 3, "ana", "opened", "2024-03-04T10:00:00.000Z")])
    order = [row[:2] for row in spark_rows(export.export_merge_requests(made.merge_requests))]
    assert order == [(1, 3), (2, 1), (1, 2), (1, 1), (1, 9)]


def test_snapshot_health(spark):
    made = _with(spark, commits=[golden._commit(9, "c1", None, None, None, 1, 1)] * 2, issues=[(None, 1, *[None] * 8)])
    assert spark_rows(quality.orphan_activity(golden.snapshot(spark))) == [(9, 1, 1, 0, 0)]
    assert spark_rows(quality.shared_commits_across_projects(made.commits)) == [("c1", 3, 1)]
    found = {row[:2]: row[2] for row in spark_rows(quality.snapshot_validation(made)) if row[2]}
    assert found == {
        ("members", "orphan"): 1, ("commits", "orphan"): 3, ("commits", "key_repeat"): 2,
        ("issues", "key_null"): 1, ("issues", "orphan"): 1, ("issues", "array_null"): 1,
    }


def test_estimates_keep_their_error_bounds(spark):
    draw = random.Random(3)
    sizes = [draw.randrange(10_000) for _ in range(20_000)]
    rows = [(1, f"author {i % 5_000}", size, 0) for i, size in enumerate(sizes)]
    commits = spark.createDataFrame(rows, "project_id long, author_name string, additions long, deletions long")
    (authors,) = spark_rows(estimates.approx_distinct_authors_per_project(commits))
    assert abs(authors[2] / 5_000 - 1) < 0.05
    (changes,) = spark_rows(estimates.approx_change_size_percentiles(commits))
    ranks = [sum(size <= value for size in sizes) / len(sizes) for value in changes[-2:]]
    assert abs(ranks[0] - 0.5) < 0.01 and abs(ranks[1] - 0.9) < 0.01
