"""Saved-page decoding, normalisation, upsert, the nightly sync and the export."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from repopulse import schemas
from repopulse.functions.filters import ActivityFilter
from repopulse.operators import normalize as nz
from repopulse.operators import upsert as up
from repopulse.plans import export, sync
from repopulse.sources import pages as pg
from repopulse.sources.snapshot import read_table
from tests import golden

T0 = dt.datetime(2027, 1, 1, 0, 0, 0)


def response(resource, project_id, page, body, status=200, fetch_id=1, attempt=1, seconds=0):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (fetch_id, resource, project_id, page, attempt, status, T0 + dt.timedelta(seconds=seconds), text)


def pages_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.API_PAGES)


def commit_record(i, **extra):
    rec = {"id": f"{i:040x}", "short_id": f"{i:08x}", "author_name": "Ana", "author_email": "a@x",
           "committed_date": "2024-01-01T00:00:00.000Z", "message": "feat: x",
           "stats": {"additions": 1, "deletions": 2, "total": 3}}
    rec.update(extra)
    return rec


def test_pages_until_first_empty_page(spark):
    rows = [
        response("commits", 5, 1, [commit_record(i) for i in range(100)], seconds=1),
        response("commits", 5, 2, [commit_record(100 + i) for i in range(30)], seconds=2),
        response("commits", 5, 3, [commit_record(200 + i) for i in range(5)], seconds=3),
        response("commits", 5, 4, [], seconds=4),
        response("commits", 5, 5, [commit_record(999)], seconds=5),
    ]
    recs = pg.decode_records(pages_frame(spark, rows), "commits")
    assert recs.count() == 135
    assert recs.where(F.col("page") == 5).count() == 0
    assert sorted(r.pos for r in recs.where(F.col("page") == 3).collect()) == [0, 1, 2, 3, 4]


def test_latest_attempt_wins_and_duplicates_count_once(spark):
    rows = [
        response("commits", 5, 1, None, status=429, seconds=1),
        response("commits", 5, 1, [commit_record(1)], attempt=2, seconds=2),
        response("commits", 5, 1, [commit_record(1)], attempt=2, seconds=2),
        response("commits", 5, 2, [], seconds=3),
    ]
    p = pages_frame(spark, rows)
    assert pg.decode_records(p, "commits").count() == 1
    reasons = sorted((r.attempt, r.status, r.copies, r.reason) for r in pg.quarantine_bad_responses(p).collect())
    assert reasons == [(1, 429, 1, "error"), (2, 200, 2, "duplicate")]


def test_final_error_page_fails(spark):
    rows = [response("commits", 5, 1, "<html>502</html>", status=502), response("commits", 5, 2, [], seconds=1)]
    with pytest.raises(Exception, match="failed with HTTP 502"):
        pg.decode_records(pages_frame(spark, rows), "commits").collect()


def test_unterminated_list_fails(spark):
    rows = [response("commits", 5, 1, [commit_record(1)])]
    with pytest.raises(Exception, match="never reached an empty page"):
        pg.decode_records(pages_frame(spark, rows), "commits").collect()


def test_resume_point_is_earliest_unretried_failure(spark):
    rows = [
        response("members", 5, 1, None, status=500, fetch_id=1, seconds=1),
        response("members", 5, 1, [], fetch_id=1, attempt=2, seconds=2),
        response("commits", 5, 3, "<html>", status=502, fetch_id=1, seconds=3),
        response("issues", 5, 1, None, status=500, fetch_id=1, seconds=4),
    ]
    got = [(r.fetch_id, r.resource, r.page, r.status) for r in pg.fetch_resume_point(pages_frame(spark, rows)).collect()]
    assert got == [(1, "commits", 3, 502)]


def test_raw_defaults(spark):
    rows = [
        response("projects", None, 1, [{"id": 7, "name": "p", "description": "", "web_url": "u"}]),
        response("projects", None, 2, [], seconds=1),
        response("commits", 7, 1, [commit_record(1, stats=None), {"id": "ab", "stats": {"additions": 2, "deletions": 1}}]),
        response("commits", 7, 2, [], seconds=1),
        response("merge_requests", 7, 1, [{"iid": 1, "title": "", "author": None, "merged_at": ""}]),
        response("merge_requests", 7, 2, [], seconds=1),
        response("issues", 7, 1, [{"iid": 2, "assignees": [{"username": "u", "name": "n", "id": 3, "state": "active"}]}]),
        response("issues", 7, 2, [], seconds=1),
    ]
    p = pages_frame(spark, rows)
    proj = nz.normalize_projects(p).first()
    assert (proj.project_id, proj.description, proj.default_branch) == (7, None, None)
    commits = sorted((r.sha, r.additions, r.deletions, r.total) for r in nz.normalize_commits(p).collect())
    assert commits == [(f"{1:040x}", 0, 0, 0), ("ab", 2, 1, 0)]
    mr = nz.normalize_merge_requests(p).first()
    assert (mr.author_username, mr.author_name, mr.merged_at, mr.title) == (None, None, None, "")
    issue = nz.normalize_issues(p).first()
    assert issue.labels == [] and [tuple(a) for a in issue.assignees] == [("u", "n")]


def test_non_ascii_escaped_or_raw_decodes_the_same(spark):
    raw = '[{"id": 1, "username": "j", "name": "Jörg"}]'
    escaped = '[{"id": 1, "username": "j", "name": "J\\u00f6rg"}]'
    rows = [response("members", 1, 1, raw), response("members", 1, 2, "[]", seconds=1),
            response("members", 2, 1, escaped), response("members", 2, 2, "[]", seconds=1)]
    names = {r.project_id: r.name for r in nz.normalize_members(pages_frame(spark, rows)).collect()}
    assert names[1] == names[2] == "Jörg"


def _records(spark, rows):
    return spark.createDataFrame(rows, "project_id BIGINT, page INT, pos INT, user_id BIGINT, username STRING, name STRING, access_level BIGINT")


def test_upsert_latest_record_wins_with_nulls(spark):
    current = spark.createDataFrame([(1, 1, "a", "A", 30), (1, 2, "b", "B", 30)], schemas.MEMBERS)
    records = _records(spark, [(1, 1, 0, 2, "b", "B2", 40), (1, 2, 0, 2, "b", None, 40), (1, 2, 1, 3, "c", "C", 10)])
    got = sorted(tuple(r) for r in up.upsert(current, records, "members").collect())
    assert got == [(1, 1, "a", "A", 30), (1, 2, "b", None, 40), (1, 3, "c", "C", 10)]
    again = sorted(tuple(r) for r in up.upsert(up.upsert(current, records, "members"), records, "members").collect())
    assert again == got
    empty = records.limit(0)
    assert sorted(tuple(r) for r in up.upsert(current, empty, "members").collect()) == sorted(tuple(r) for r in current.collect())


def test_snapshot_changes_classifies_keys(spark):
    current = spark.createDataFrame([(1, 1, "a", "A", 30), (1, 2, "b", "B", 30), (1, 4, "d", "D", 30)], schemas.MEMBERS)
    records = _records(spark, [(1, 1, 0, 2, "b", "B", 30), (1, 1, 1, 4, "d", "D!", 30), (1, 1, 2, 5, "e", "E", 30)])
    r = up.snapshot_changes_of(current, records, "members").first()
    assert (r.inserted, r.updated, r.unchanged, r.kept) == (1, 1, 1, 1)


def _write_snapshot(spark, snap, root, pages_rows):
    for name in schemas.TABLE_ORDER:
        snap.table(name).write.parquet(os.path.join(root, f"repo_{name}.parquet"))
    pages_frame(spark, pages_rows).write.parquet(os.path.join(root, "api_pages.parquet"))


def test_failed_sync_leaves_previous_snapshot_untouched(spark, scratch):
    root = os.path.join(scratch, "stored")
    _write_snapshot(spark, golden.snapshot(spark), root, [
        response("projects", None, 1, [{"id": 1, "name": "alpha"}]),
        response("projects", None, 2, [], seconds=1),
        response("members", 1, 1, None, status=500, seconds=2),
    ])
    before = sorted(os.listdir(root))
    out = os.path.join(scratch, "new")
    with pytest.raises(Exception):
        sync.nightly_sync(spark, root, out)
    assert sorted(os.listdir(root)) == before
    assert not os.path.exists(out)
    assert read_table(spark, root, "commits").count() == len(golden.COMMITS)


def test_sync_twice_gives_identical_tables(spark, scratch):
    root = os.path.join(scratch, "stored")
    _write_snapshot(spark, golden.snapshot(spark), root, [
        response("projects", None, 1, [{"id": 1, "name": "alpha2"}, {"id": 4, "name": "delta"}]),
        response("projects", None, 2, [], seconds=1),
        response("commits", 4, 1, [commit_record(1)], seconds=2),
        response("commits", 4, 2, [], seconds=3),
    ])
    a = sync.nightly_sync(spark, root, os.path.join(scratch, "a"))
    b = sync.nightly_sync(spark, root, os.path.join(scratch, "b"))
    counts = dict((r.table_name, r.n) for r in a.collect())
    assert counts == dict((r.table_name, r.n) for r in b.collect())
    assert counts["projects"] == 4 and counts["commits"] == len(golden.COMMITS) + 1
    for t in schemas.TABLE_ORDER:
        ta = sorted(map(str, read_table(spark, os.path.join(scratch, "a"), t).collect()))
        tb = sorted(map(str, read_table(spark, os.path.join(scratch, "b"), t).collect()))
        assert ta == tb
    with pytest.raises(ValueError):
        sync.nightly_sync(spark, root, root)


def test_sync_reads_only_the_pages_of_a_resource(spark):
    pages = sync.stage_pages(pages_frame(spark, [
        response("projects", None, 1, [{"id": 1, "name": "alpha"}]),
        response("projects", None, 2, [], seconds=1),
        response("commits", 1, 1, [commit_record(1)], seconds=2),
        response("commits", 1, 2, [], seconds=3),
    ]))
    commits = pages.where("resource = 'commits'")
    assert pages.columns == schemas.API_PAGES.names
    assert "PartitionFilters: [isnotnull(resource" in commits._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.project_id, r.page) for r in commits.collect()) == [(1, 1), (1, 2)]
    assert [r.project_id for r in pages.where("resource = 'projects'").collect()] == [None, None]


def test_sync_without_responses_keeps_every_row(spark, scratch):
    root, out = os.path.join(scratch, "stored"), os.path.join(scratch, "new")
    _write_snapshot(spark, golden.snapshot(spark), root, [])
    sync.nightly_sync(spark, root, out)
    for t in schemas.TABLE_ORDER:
        assert sorted(map(str, read_table(spark, out, t).collect())) == sorted(map(str, read_table(spark, root, t).collect()))


def test_export_round_trip_keeps_nulls_and_order(spark, scratch):
    snap = golden.snapshot(spark)
    out = os.path.join(scratch, "export")
    manifest = export.export_bundle(spark, snap.commits, snap.merge_requests, out, exported_at=T0).first()
    assert manifest.exported_at == "2027-01-01T00:00:00.000Z"
    assert (manifest.total_commits, manifest.total_merge_requests) == (7, 3)
    back = export.read_export(spark, out)
    assert [r.sha for r in back["commits"].collect()] == [r.sha for r in export.export_commits(snap.commits).collect()]
    assert back["commits"].where(F.col("author_name").isNull()).count() == 1
    with open([os.path.join(out, "commits", f) for f in sorted(os.listdir(os.path.join(out, "commits"))) if f.endswith(".json")][-1]) as fh:
        assert any('"author_email":null' in line for line in fh)


def test_export_with_no_match(spark, scratch):
    snap = golden.snapshot(spark)
    out = os.path.join(scratch, "export")
    f = ActivityFilter.of(username="nobody")
    m = export.export_bundle(spark, snap.commits, snap.merge_requests, out, f, exported_at=T0).first()
    assert (m.total_commits, m.total_merge_requests, m.filter_username, m.filter_project_id) == (0, 0, "nobody", None)
    assert export.read_export(spark, out)["commits"].count() == 0


@pytest.mark.parametrize("body", ['[{"id": 1, "na', '{"message": "busy"}', '[{"iid": "not a number"}]'])
def test_malformed_body_leaves_no_new_snapshot(spark, scratch, body):
    """The bodies are made up for the test: cut off, an object, and a wrongly typed field."""
    root = os.path.join(scratch, "stored")
    good = [response("projects", None, 1, [{"id": 1, "name": "alpha"}]), response("projects", None, 2, [], seconds=1)]
    bad = [response("issues", 1, 1, body, seconds=2), response("issues", 1, 2, [], seconds=3)]
    _write_snapshot(spark, golden.snapshot(spark), root, good + bad)
    with pytest.raises(Exception):
        sync.nightly_sync(spark, root, os.path.join(scratch, "new"))
    assert os.listdir(scratch) == ["stored"]


def test_requests_without_an_answer_are_tried_again(spark, monkeypatch):
    import urllib.request

    import pandas as pd

    from repopulse.sources import fetch

    calls = []

    class Answer:
        status = 200
        __enter__ = lambda self: self
        __exit__ = lambda self, *error: None
        read = lambda self: b"[]"

    def urlopen(request, timeout):
        calls.append(request.full_url)
        if len(calls) == 1:
            raise TimeoutError("timed out")
        return Answer()

    class Requests:
        def mapInPandas(self, call, schema):
            row = {"resource": "issues", "project_id": 4, "path": "/projects/4/issues", "query": "scope=all", "page": 2}
            return call(iter([pd.DataFrame([row, row])]))

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    monkeypatch.setattr(fetch.time, "sleep", lambda seconds: None)
    answers = fetch.http_transport("http://service")(Requests())
    assert next(answers)["status"].tolist() == [fetch.NO_ANSWER, 200] and len(calls) == 2
    assert next(answers)["status"].tolist() == [200]
    assert calls[0] == "http://service/projects/4/issues?scope=all&per_page=100&page=2"
