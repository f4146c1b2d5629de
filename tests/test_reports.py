"""Dashboard reports, drill-downs and filters on the hand-made snapshot."""

import pytest
from pyspark.sql import functions as F

from repopulse.functions.filters import ActivityFilter
from repopulse.operators import members as mb
from repopulse.operators import projects as pr
from repopulse.operators import reports as rp
from repopulse.operators import selection as sel
from repopulse.plans import export
from tests import golden


@pytest.fixture(scope="module")
def snap(spark):
    return golden.snapshot(spark)


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_commits_per_author_counts_exact_names_and_null(snap):
    got = rows(rp.commits_per_author(snap.commits), "author_name", "commits")
    assert got == [("Ana Lima", 4), ("Sam Lee", 2), (None, 1)]


def test_commits_per_day_uses_own_offset(snap):
    got = rows(rp.commits_per_day(snap.commits), "day", "commits")
    assert got == [(None, 1), ("2024-03-01", 2), ("2024-03-02", 2), ("2024-03-03", 1), ("2024-03-05", 1)]


def test_lines_per_author(snap):
    got = rows(rp.lines_per_author(snap.commits), "author_name", "additions", "deletions")
    assert got == [("Sam Lee", 41, 9), ("Ana Lima", 28, 10), (None, 0, 0)]


def test_author_leaderboard_combines_both_charts(snap):
    got = rows(rp.author_leaderboard(snap.commits), "author_name", "commits", "additions", "deletions")
    assert got == [("Ana Lima", 4, 28, 10), ("Sam Lee", 2, 41, 9), (None, 1, 0, 0)]


def test_day_range_includes_whole_days_in_own_offset(snap):
    f = ActivityFilter.of(date_from="2024-03-02", date_to="2024-03-02")
    assert rows(export.export_commits(snap.commits, f), "sha") == [("c2",), ("c3",)]


def test_merge_request_states_only_observed(snap):
    got = sorted(rows(rp.merge_request_states(snap.merge_requests, ActivityFilter.of(project_id="1")), "state", "n"))
    assert got == [("locked", 1), ("merged", 1)]


def test_project_merge_request_states_seed_known_states(snap):
    got = sorted(rows(pr.project_merge_request_states(snap, [1]), "state", "n"))
    assert got == [("closed", 0), ("locked", 1), ("merged", 1), ("opened", 0)]


def test_project_issue_states_for_project_without_issues(snap):
    got = sorted(rows(pr.project_issue_states(snap, [3]), "project_id", "state", "n"))
    assert got == [(3, "closed", 0), (3, "opened", 0)]


@pytest.mark.parametrize(
    "username,expected",
    [("Ana Lima", (3, 4, 0, 0)), ("ana", (3, 0, 1, 2))],
)
def test_activity_totals_one_parameter_two_identities(snap, username, expected):
    got = rows(rp.activity_totals(snap, ActivityFilter.of(username=username)), "projects", "commits", "merge_requests", "issues")
    assert got == [expected]


def test_activity_totals_zero_row_when_nothing_matches(snap):
    got = rows(rp.activity_totals(snap, ActivityFilter.of(project_id="77")), "projects", "commits", "merge_requests", "issues")
    assert got == [(0, 0, 0, 0)]


def test_commit_type_counts(snap):
    got = rows(rp.commit_type_counts(snap.commits), "feat", "fix", "docs", "chore")
    assert got == [(2, 1, 1, 1)]


def test_dashboard_summary_matches_parts(snap):
    got = rows(rp.dashboard_summary(snap), "projects", "commits", "merge_requests", "issues", "feat", "fix", "docs", "chore")
    assert got == [(3, 7, 3, 3, 2, 1, 1, 1)]


def test_non_owner_names(snap):
    assert sorted(rows(rp.non_owner_names(snap.members), "name")) == [("Ana Lima",), ("Sam Lee",)]


def test_project_summary_zeros_and_unknown_projects_ignored(snap):
    got = sorted(rows(pr.project_summary(snap), "project_id", "members", "commits", "merge_requests", "issues"))
    assert got == [(1, 4, 3, 2, 1), (2, 1, 3, 1, 2), (3, 1, 0, 0, 0)]


def test_project_author_stats_order_by_latest_commit(snap):
    got = rows(pr.project_author_stats(snap, [2]), "author_name", "commits", "last_commit")
    assert got == [("Sam Lee", 1, "2024-03-03T00:30:00.000+02:00"), ("Ana Lima", 1, "2024-03-01T00:00:00.000Z"), (None, 1, None)]


def test_project_commit_log_preview_and_missing_day(spark, snap):
    long_message = "x" * 50 + "\n" + "y" * 49
    extra = spark.createDataFrame(
        [golden._commit(3, "c7", "Kai Reis", None, long_message, 1, 1)], snap.commits.schema
    )
    s = golden.Snapshot(snap.projects, snap.members, snap.commits.unionByName(extra), snap.merge_requests, snap.issues)
    got = rows(pr.project_commit_log(s, [3]), "day", "message_preview")
    assert got == [("", long_message[:80])]
    assert "\n" in got[0][1]


def test_project_lookup_unknown_and_repeated_ids(snap):
    assert sorted(rows(sel.project_lookup(snap.projects, [1, 1, 9]), "project_id")) == [(1,)]


def test_project_lookup_with_id_frame(spark, snap):
    ids = spark.createDataFrame([(2,), (2,), (9,)], "project_id BIGINT")
    assert rows(sel.project_lookup(snap.projects, ids), "project_id") == [(2,)]


def test_resolve_members_falls_back_to_display_name(snap):
    got = sorted(rows(mb.resolve_members(snap.members, ["Sam Lee", "nobody"]), "member_key", "username", "project_id"))
    assert got == [("Sam Lee", "sam1", 1), ("Sam Lee", "sam1", 2)]


def test_member_project_contributions_zero_rows(snap):
    ms = mb.resolve_scope(snap.members, ["ana"])
    got = sorted(rows(mb.member_project_contributions(snap, ms), "project_id", "commits", "additions", "deletions"))
    assert got == [(1, 2, 15, 7), (3, 0, 0, 0)]


def test_member_project_stats_labels_missing_project_by_id(snap):
    ms = mb.resolve_scope(snap.members, ["ana"])
    got = rows(mb.member_project_stats(snap, ms), "project_label", "commits", "additions", "deletions")
    assert got == [("alpha", 2, 15, 7), ("9", 1, 3, 1)]


def test_member_summary(snap):
    ms = mb.resolve_scope(snap.members, ["Sam Lee", "ana", "kai", "nobody"])
    got = sorted(rows(mb.member_summary(snap, ms), "member_key", "projects", "commits", "merge_requests", "issues"))
    assert got == [("Sam Lee", 2, 2, 1, 0), ("ana", 2, 3, 1, 1), ("kai", 1, 0, 0, 0)]


def test_member_commits_null_name_matches_null_authors(spark, snap):
    members = snap.members.unionByName(spark.createDataFrame([(2, 14, "ghost", None, 30)], snap.members.schema))
    s = golden.Snapshot(snap.projects, members, snap.commits, snap.merge_requests, snap.issues)
    ms = mb.resolve_scope(members, ["ghost"])
    assert rows(mb.member_commits(s, ms), "sha") == [("c6",)]


def test_all_keys_restricted_to_one_key_equals_one_key_result(snap):
    everyone = mb.member_summary(snap, mb.resolve_scope(snap.members)).where(F.col("member_key") == "sam2")
    one = mb.member_summary(snap, mb.resolve_scope(snap.members, ["sam2"]))
    assert rows(everyone, "member_key", "projects", "commits", "merge_requests", "issues") == rows(
        one, "member_key", "projects", "commits", "merge_requests", "issues"
    )


def test_commits_per_author_and_per_day_sum_to_total(snap):
    total = rows(rp.activity_totals(snap), "commits")[0][0]
    assert sum(r[1] for r in rows(rp.commits_per_author(snap.commits), "author_name", "commits")) == total
    assert sum(r[1] for r in rows(rp.commits_per_day(snap.commits), "day", "commits")) == total


def test_report_bundles_write_every_section(spark, snap, scratch):
    import os

    from repopulse.plans import pages_bundle

    p = {r.section: r.rows for r in pages_bundle.project_report(spark, snap, os.path.join(scratch, "p"), [1, 3]).collect()}
    assert p["details"] == 2 and p["members"] == 5 and p["commit_log"] == 3 and p["merge_request_states"] == 7
    m = {r.section: r.rows for r in pages_bundle.member_report(spark, snap, os.path.join(scratch, "m"), ["ana", "Sam Lee"]).collect()}
    assert m["summary"] == 2 and m["commit_log"] == 5 and m["project_stats"] == 4
