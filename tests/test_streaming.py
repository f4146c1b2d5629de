"""Streams over responses landing in several files, with a restart in between."""

import os

from pyspark.sql import functions as F

from repopulse.operators import upsert as up
from repopulse.operators.normalize import normalize
from repopulse.sources.pages import records_so_far
from repopulse.sources.snapshot import read_api_pages, read_table
from repopulse.streaming import commit_upsert, daily, progress
from repopulse.streaming.common import BucketedTable, read_latest, run_until_caught_up
from tests import golden
from tests.compare import same_rows, spark_rows
from tests.test_ingest import commit_record, pages_frame, response


def _land(spark, sf001, landing):
    """Split the saved responses into three landing files by fetch time."""
    pages = read_api_pages(spark, sf001)
    cuts = pages.select(F.percentile_approx("fetched_at", [0.33, 0.66])).first()[0]
    bounds = [None, cuts[0], cuts[1], None]
    parts = []
    for i in range(3):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("fetched_at") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (F.col("fetched_at") < F.lit(bounds[i + 1]))
        path = os.path.join(landing, f"part{i}")
        pages.where(cond).coalesce(1).write.parquet(path)
        parts.append(path)
    return parts



def test_progress_and_upsert_survive_restart(spark, sf001, scratch):
    staging = os.path.join(scratch, "staging")
    parts = _land(spark, sf001, staging)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    prog_out, prog_cp = os.path.join(scratch, "prog"), os.path.join(scratch, "prog-cp")
    work = os.path.join(scratch, "upsert")
    stored = read_table(spark, sf001, "commits")

    def copy(i):
        src = [f for f in os.listdir(parts[i]) if f.endswith(".parquet")][0]
        with open(os.path.join(parts[i], src), "rb") as a, open(os.path.join(landing, f"pages-{i}.parquet"), "wb") as b:
            b.write(a.read())

    copy(0)
    run_until_caught_up(progress.start_fetch_progress(spark, landing, prog_out, prog_cp))
    run_until_caught_up(commit_upsert.start_commit_upsert(spark, landing, work, stored))
    copy(1)
    copy(2)
    # Restart both streams from their checkpoints with the remaining files.
    run_until_caught_up(progress.start_fetch_progress(spark, landing, prog_out, prog_cp))
    run_until_caught_up(commit_upsert.start_commit_upsert(spark, landing, work, stored))

    pages = read_api_pages(spark, sf001)
    got = read_latest(spark, prog_out, progress.PROGRESS_SCHEMA)
    assert same_rows(spark_rows(got), spark_rows(progress.fetch_progress(pages)))

    table = commit_upsert.current_commit_table(spark, work)
    want = up.upsert(stored, normalize(pages, "commits"), "commits")
    assert same_rows(spark_rows(table), spark_rows(want))


def test_the_table_is_current_after_every_batch(spark, scratch):
    """A later response to a page takes its earlier records back; buckets of other projects stay where they are."""
    stored, landing, work = golden.snapshot(spark).commits, os.path.join(scratch, "landing"), os.path.join(scratch, "work")
    os.makedirs(landing)
    batches = [
        [response("commits", 1, 1, [commit_record(1), commit_record(2)], seconds=2)],
        [response("commits", 2, 1, None, status=500, seconds=3), response("commits", 2, 1, [commit_record(3)], attempt=2, seconds=4)],
        [response("commits", 1, 1, [commit_record(2)], seconds=5), response("commits", 1, 2, [commit_record(4)], seconds=5)],
        [response("commits", 1, 1, [commit_record(5)], seconds=1)],
    ]
    tables, seen = BucketedTable(spark, f"{work}/table"), []
    places = []
    for number, batch in enumerate(batches):
        seen += batch
        pages_frame(spark, batch).coalesce(1).write.parquet(os.path.join(scratch, f"batch{number}"))
        (part,) = [f for f in os.listdir(os.path.join(scratch, f"batch{number}")) if f.endswith(".parquet")]
        os.rename(os.path.join(scratch, f"batch{number}", part), os.path.join(landing, part))
        run_until_caught_up(commit_upsert.start_commit_upsert(spark, landing, work, stored, buckets=4))
        want = up.upsert(stored, normalize(pages_frame(spark, seen), "commits", records_so_far), "commits")
        assert same_rows(spark_rows(commit_upsert.current_commit_table(spark, work)), spark_rows(want))
        places.append(tables.places())
    changed = [{b for b in now if now[b] != before[b]} for before, now in zip(places, places[1:], strict=False)]
    assert [len(buckets) for buckets in changed] == [1, 1, 1] and changed[1] == changed[2]


def test_daily_counts_match_batch(spark, sf001):
    got = daily.run_stream_commits_per_day(spark, sf001)
    want = daily.daily_counts(read_table(spark, sf001, "commits"))
    assert same_rows(spark_rows(got), spark_rows(want))


def test_streams_read_tables_of_several_files(spark, sf001, scratch):
    root = os.path.join(scratch, "snapshot")
    read_table(spark, sf001, "commits").repartition(3).write.parquet(os.path.join(root, "repo_commits.parquet"))
    read_api_pages(spark, sf001).repartition(4).write.parquet(os.path.join(root, "api_pages.parquet"))
    read_table(spark, sf001, "commits").limit(5).write.parquet(os.path.join(root, "repo_commits.parquet-old"))
    stored, pages = read_table(spark, root, "commits"), read_api_pages(spark, root)
    assert same_rows(spark_rows(daily.run_stream_commits_per_day(spark, root)), spark_rows(daily.daily_counts(stored)))
    assert same_rows(spark_rows(progress.run_stream_fetch_progress(spark, root)), spark_rows(progress.fetch_progress(pages)))
    want = up.upsert(stored, normalize(pages, "commits"), "commits")
    assert same_rows(spark_rows(commit_upsert.run_stream_commit_upsert(spark, root)), spark_rows(want))
