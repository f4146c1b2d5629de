"""Physical plans: filters reach the scan, reports stay on the JVM, no cross products."""

import re

from repopulse.functions.filters import ActivityFilter
from repopulse.operators import centrality, drift, members, projects, reports, search
from repopulse.operators.normalize import normalize
from repopulse.operators.upsert import upsert
from repopulse.sources import fetch
from repopulse.sources.snapshot import read_api_pages, read_snapshot, read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_are_pushed_into_the_parquet_scan(spark, sf001):
    f = ActivityFilter.of(project_id="50000010", username="Release Bot", date_from="2024-01-01", date_to="2024-12-31")
    text = plan(reports.commits_per_author(read_table(spark, sf001, "commits"), f))
    assert "PushedFilters: [IsNotNull(project_id), IsNotNull(author_name), IsNotNull(committed_date), EqualTo(project_id,50000010)" in text
    assert "LessThanOrEqual(committed_date,2024-12-31T23:59:59Z)" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(reports.commits_per_day(read_table(spark, sf001, "commits")))
    assert "ReadSchema: struct<committed_date:string>" in text


def test_reports_have_no_python_or_cartesian_steps(spark, sf001):
    snap = read_snapshot(spark, sf001)
    ms = members.resolve_scope(snap.members)
    for df in (
        reports.dashboard_summary(snap),
        projects.project_summary(snap),
        members.member_summary(snap, ms),
        members.member_commit_log(snap, ms),
    ):
        text = plan(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_a_small_fetch_does_not_shuffle_the_stored_table(spark, sf001):
    stored = read_table(spark, sf001, "commits")
    records = normalize(read_api_pages(spark, sf001), "commits")
    text = plan(upsert(stored, records, "commits"))
    assert "BroadcastHashJoin" in text and "LeftAnti" in text
    assert "hashpartitioning" not in text


def test_drift_never_broadcasts_the_blocks_of_requests(spark, sf001):
    text = plan(drift.run_merge_request_drift(spark, sf001))
    assert "Generate inline" in text and "BroadcastExchange" not in text


def test_drift_does_not_shuffle_the_authors_of_each_request(spark, sf001):
    text = plan(drift.run_merge_request_drift(spark, sf001))
    assert re.search(r"hashpartitioning\(project_id#\d+L?, iid#\d+L?, ", text)
    assert not re.search(r"hashpartitioning\(project_id#\d+L?, iid#\d+L?, author_name", text)


def test_central_people_never_broadcasts_scores(spark, monkeypatch):
    plans, write = [], centrality.staged

    def staged(df, purpose):
        plans.append(plan(df))
        return write(df, purpose)

    monkeypatch.setattr(centrality, "staged", staged)
    links = spark.createDataFrame([("a", 1, 2), ("b", 1, 1), ("b", 2, 3)], "person string, project_id long, weight long")
    plans.append(plan(centrality.central_people(links)))
    assert sum("SortMergeJoin" in text for text in plans) >= 2
    assert not any("BroadcastExchange" in text for text in plans)


def test_indexing_messages_shuffles_terms_once(spark):
    documents = spark.createDataFrame([(1, "a", ["fix", "the", "fix"])], "project_id long, sha string, terms array<string>")
    postings = search.sorted_postings(documents)
    assert plan(postings).count("Exchange ") == 1
    assert [tuple(row) for row in postings.collect()] == [("fix", 1, "a", 3, 2), ("the", 1, "a", 3, 1)]


def test_a_replayed_request_does_not_pick_all_recorded_responses_anew(spark, sf001):
    answer = fetch.replay_transport(read_api_pages(spark, sf001))
    requests = spark.createDataFrame([("projects", None, "", "", 1)], "resource string, project_id long, path string, query string, page int")
    answers = answer(requests)
    assert "max_by" not in plan(answers)
    assert [row.status for row in answers.collect()] == [200]
