"""Fetching in rounds, and going on after a fetch was stopped."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from repopulse import schemas
from repopulse.sources import fetch
from repopulse.sources import pages as pg
from repopulse.sources.snapshot import read_api_pages
from tests.compare import assert_same, same_rows, spark_rows


def _service(spark, sizes):
    """Recorded responses of an invented service: ``sizes`` maps (resource, project) to records per page."""
    rows = []
    for (resource, project), pages in sizes.items():
        for page, count in enumerate([*pages, 0], 1):
            body = [{"id": 10 * page + i, "iid": 10 * page + i} for i in range(count)]
            rows.append((1, resource, project, page, 1, 200, dt.datetime(2027, 1, 1), json.dumps(body)))
    return spark.createDataFrame(rows, schemas.API_PAGES)


SIZES = {
    ("projects", None): [1, 1],
    ("members", 10): [], ("commits", 10): [2, 2, 2, 2, 1], ("merge_requests", 10): [1], ("issues", 10): [],
    ("members", 20): [1], ("commits", 20): [1], ("merge_requests", 20): [], ("issues", 20): [3, 3],
}


def _failing(transport, broken, status=503):
    """The transport with an error status instead of its answer to some requests."""

    def answer(requests):
        answered = transport(requests)
        failed = F.expr(broken)
        return answered.withColumn("status", F.when(failed, status).otherwise(F.col("status"))).withColumn(
            "body", F.when(failed, "<html>not now</html>").otherwise(F.col("body"))
        )

    return answer


def test_resuming_equals_reference_sql(spark, sf001):
    assert_same(fetch.run_resume_stopped_fetch(spark, sf001), sf001, fetch.RESUME_STOPPED_FETCH_SQL)


def test_replayed_fetch_decodes_to_saved_records(spark, sf001):
    cols = ("resource", "project_id", "page", "pos", "record_id")
    got = pg.decode_api_pages(fetch.run_fetch_api_pages(spark, sf001)).select(*cols)
    want = pg.decode_api_pages(read_api_pages(spark, sf001)).select(*cols)
    assert same_rows(spark_rows(got), spark_rows(want))


def test_a_fetch_stopped_twice_goes_on_where_it_was(spark, scratch):
    recorded = _service(spark, SIZES)
    service, out = fetch.replay_transport(recorded), os.path.join(scratch, "fetch")
    saved = recorded.where("resource = 'projects' and page < 3")
    with pytest.raises(RuntimeError, match="page 2 of commits:10 failed 3 times"):
        fetch.resume_stopped_fetch(spark, saved, _failing(service, "project_id = 10 and resource = 'commits' and page = 2"), out, pause=0)
    with pytest.raises(RuntimeError, match="page 4 of commits:10 failed 3 times"):
        fetch.resume_stopped_fetch(spark, None, _failing(service, "project_id = 10 and resource = 'commits' and page = 4"), out, pause=0)
    pages = fetch.resume_stopped_fetch(spark, None, service, out, pause=0).collect()

    needed = {(r, p, n): c for (r, p), counts in SIZES.items() for n, c in enumerate([*counts, 0], 1)}
    assert {(p.resource, p.project_id, p.page): p.records for p in pages} == needed
    assert {(p.resource, p.page) for p in pages if p.requested} == {("commits", 4)}
    responses = spark.read.schema(schemas.API_PAGES).parquet(out)
    good = responses.where("status = 200").groupBy("resource", "project_id", "page").count()
    assert good.where("count > 1").count() == 0, "no saved page was requested again"
    assert pg.decode_api_pages(responses).count() == sum(needed.values())


def test_passing_faults_are_survived(spark, scratch):
    """Every request fails in its first round."""
    service, seen = fetch.replay_transport(_service(spark, SIZES)), []

    def transport(requests):
        asked = {tuple(r) for r in requests.select("resource", "project_id", "page").collect()}
        new = asked - set(seen)
        seen.extend(asked)
        keys = ", ".join(f"'{r}:{p}:{n}'" for r, p, n in new) or "''"
        return _failing(service, f"concat(resource, ':', coalesce(string(project_id), 'None'), ':', page) in ({keys})", 429)(requests)

    got = fetch.fetch_api_pages(spark, transport, os.path.join(scratch, "fetch"), pause=0)
    assert pg.decode_api_pages(got).count() == sum(map(sum, SIZES.values()))


def test_a_gap_in_saved_pages_is_filled_and_may_end_the_list(spark, scratch):
    recorded = _service(spark, {**SIZES, ("commits", 20): []})
    late = _service(spark, {("commits", 20): [1, 1, 1]}).where("page > 1")
    pages = fetch.resume_stopped_fetch(spark, late, fetch.replay_transport(recorded), os.path.join(scratch, "fetch"), pause=0)
    found = pages.where("resource = 'commits' and project_id = 20").collect()
    assert [(p.page, p.records, p.requested) for p in found] == [(1, 0, True)]
