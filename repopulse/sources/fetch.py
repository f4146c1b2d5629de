"""Fetching every page of the project listing and of each project's lists.

The fetch is a Spark job over a request table: one row per list (resource,
project_id, path, query). Lists are read in rounds. Each round asks for the
pages that lists still lack, in parallel tasks, so a project with thousands of
commit pages is spread over many tasks and many small projects share tasks. A
list needs page 1 to its first empty page; while that is unknown, a round asks
for as many pages as the list has already. A list of n pages so takes O(log n)
rounds and at most about twice the requests it needs. Pages past the empty one
are kept and ignored by the decoding rules.

Responses are appended to a folder in the saved ``api_pages`` layout, in waves,
so a stopped fetch keeps all but its last wave. Going on is the normal case: a
fetch looks at what the folder holds and asks for the rest, so a fresh fetch is
one that has nothing saved yet, and a fetch can be stopped any number of times.

A page that fails is asked for again in later rounds. The lowest page that a
list lacks is always needed; if it keeps failing, the fetch stops with an error.

How a request becomes a response is a *transport*: a function from a
DataFrame of page requests to a DataFrame of responses. ``http_transport``
calls the service from executors with an Arrow-batched ``mapInPandas``
(retrying 429 and 5xx answers, every attempt saved); ``replay_transport``
answers from the responses of a recorded fetch.
"""

from __future__ import annotations

import datetime as dt
import http.client
import os
import time
import urllib.error
import urllib.request
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repopulse import schemas
from repopulse.session import fresh_dir, staged
from repopulse.sources import pages as pg
from repopulse.sources.snapshot import read_api_pages

Transport = Callable[[DataFrame], DataFrame]

REQUEST_COLUMNS = ("resource", "project_id", "path", "query", "page")
PAGE_COLUMNS = [f.name for f in schemas.API_PAGES.fields]
TOKEN_ENV = "REPOPULSE_API_TOKEN"
#: The status saved for a request that got no HTTP answer.
NO_ANSWER = 0
#: Pages asked for in a list's first round; most lists end there.
FIRST_PAGES = 2
#: Responses saved together: what a stop can lose.
WAVE = 50_000


def http_transport(
    base_url: str, token_env: str = TOKEN_ENV, attempts: int = 3, timeout: float = 60.0, fetch_id: int = 0
) -> Transport:
    """Fetch pages over HTTP from executors; the token is read on the executor.

    The token never enters a column, a plan or a log line; set ``token_env``
    in the executors' environment.
    """
    out_schema = schemas.API_PAGES

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        token = os.environ.get(token_env, "")
        for batch in batches:
            for r in batch.itertuples(index=False):
                sep = "&" if r.query else ""
                url = f"{base_url}{r.path}?{r.query}{sep}per_page={pg.PAGE_SIZE}&page={r.page}"
                rows = []
                for attempt in range(1, attempts + 1):
                    req = urllib.request.Request(url, headers={"PRIVATE-TOKEN": token})
                    try:
                        with urllib.request.urlopen(req, timeout=timeout) as resp:
                            status, body = resp.status, resp.read().decode("utf-8")
                    except urllib.error.HTTPError as err:
                        status, body = err.code, err.read().decode("utf-8", "replace")
                    except (OSError, http.client.HTTPException) as err:  # refused, reset, cut off or timed out
                        status, body = NO_ANSWER, str(err)
                    rows.append((fetch_id, r.resource, r.project_id, r.page, attempt, status,
                                 dt.datetime.now(dt.timezone.utc), body))
                    if status not in (429, NO_ANSWER) and status < 500:
                        break
                    time.sleep(min(2 ** attempt, 30))
                yield pd.DataFrame(rows, columns=PAGE_COLUMNS)

    return lambda requests: requests.mapInPandas(call, out_schema)


def replay_transport(saved: DataFrame, fetch_id: int = 1, close_lists: bool = False) -> Transport:
    """Answer each request with its latest good response in ``saved``.

    A page never recorded gets no answer or, with ``close_lists``, an empty
    array, as the service gives past the end of a list. The responses to replay
    are picked once; a call then reads them and shuffles only those it asks for.
    """
    used = pg.used_responses(saved.where(_is_good()))
    good = staged(used.select(_list_key().alias("list"), "page", "body"), "recorded-responses")
    missing = ("[]", 200) if close_lists else (None, NO_ANSWER)

    def answer(requests: DataFrame) -> DataFrame:
        asked = requests.withColumn("list", _list_key())
        wanted = F.broadcast(asked.select("list", "page").distinct())
        found = good.join(wanted, ["list", "page"], "left_semi").hint("merge")  # bodies stay off the driver
        return asked.join(found, ["list", "page"], "left").select(
            F.lit(fetch_id).cast("bigint").alias("fetch_id"),
            "resource",
            "project_id",
            "page",
            F.lit(1).alias("attempt"),
            F.when(F.col("body").isNull(), missing[1]).otherwise(200).alias("status"),
            F.current_timestamp().alias("fetched_at"),
            F.coalesce("body", F.lit(missing[0])).alias("body"),
        )

    return answer


def _list_key() -> Column:
    """One text for a list, so that the listing, which has no project, joins like the others."""
    return F.concat_ws(":", "resource", F.col("project_id").cast("string"))


def _records() -> Column:
    """The number of records of a good response; null for any other."""
    return F.when(pg.is_ok("status"), F.json_array_length("body"))


def _is_good() -> Column:
    return _records().isNotNull()


class PageStore:
    """The responses that a fetch saves under ``folder``, and an index of them.

    The index has a row per page and wave: ``records`` (null if no response was
    good) and ``requested``, false for what an earlier run saved. Rounds read the
    index and never the bodies.
    """

    def __init__(self, spark: SparkSession, folder: str, saved: DataFrame | None = None):
        """Open ``folder``; if it holds nothing yet, start from the good responses of ``saved``."""
        self.spark, self.folder = spark, folder.rstrip("/")
        self._index = f"{self.folder}/_index/{uuid.uuid4().hex}"
        self._noted = 0
        complete = [path for path in self._waves() if self._fs(path).exists(self._path(f"{path}/_SUCCESS"))]
        if saved is not None and not complete:
            self.save(saved.where(_is_good()), requested=False)
        elif complete:
            self._note(self.responses(), requested=False)
        else:
            self._note(spark.createDataFrame([], schemas.API_PAGES), requested=False)

    def _path(self, path: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _waves(self) -> list[str]:
        fs, root = self._fs(self.folder), self._path(self.folder)
        names = [s.getPath().getName() for s in fs.listStatus(root)] if fs.exists(root) else []
        return [f"{self.folder}/{name}" for name in names if name.startswith("wave=")]

    def _note(self, responses: DataFrame, requested: bool) -> None:
        order = F.when(_is_good(), F.struct("fetched_at", "fetch_id", "attempt", "status", pg.body_digest()))
        pages = responses.groupBy(*pg.LIST_KEY).agg(F.max_by(_records(), order).alias("records"))
        noted = pages.select(_list_key().alias("list"), "*", F.lit(requested).alias("requested"))
        noted.write.parquet(f"{self._index}/part={self._noted}")
        self._noted += 1

    def save(self, responses: DataFrame, requested: bool = True) -> None:
        """Append ``responses`` as one wave."""
        taken = [int(path.rsplit("=", 1)[1]) for path in self._waves()]
        path = f"{self.folder}/wave={max(taken, default=-1) + 1}"
        responses.select(*PAGE_COLUMNS).write.mode("errorifexists").parquet(path)
        self._note(self.spark.read.schema(schemas.API_PAGES).parquet(path), requested)

    def responses(self) -> DataFrame:
        """Every saved response, in the ``api_pages`` layout."""
        return self.spark.read.schema(schemas.API_PAGES).parquet(self.folder).select(*PAGE_COLUMNS)

    def index(self) -> DataFrame:
        schema = "list string, resource string, project_id long, page int, records int, requested boolean"
        return self.spark.read.schema(schema).parquet(self._index).select("list", *pg.LIST_KEY, "records", "requested")


def missing_pages(lists: DataFrame, index: DataFrame) -> DataFrame:
    """The pages that ``lists`` need and ``index`` lacks, with how often this run asked for them in vain (``failed``)."""
    own = index.join(lists, "list", "left_semi")
    good = F.col("records").isNotNull()
    known = own.groupBy("list").agg(
        F.min(F.when(F.col("records") == 0, F.col("page"))).alias("end"), F.max(F.when(good, F.col("page"))).alias("top")
    )
    upto = F.coalesce("end", F.greatest(F.col("top") * 2, F.lit(FIRST_PAGES)))
    wanted = lists.join(known, "list", "left").select(*lists.columns, F.explode(F.sequence(F.lit(1), upto)).alias("page"))
    asked = own.groupBy("list", "page").agg(F.max("records").alias("records"), F.count_if(~good & F.col("requested")).alias("failed"))
    return wanted.join(asked, ["list", "page"], "left").where("records is null").select(
        "list", *REQUEST_COLUMNS, F.coalesce("failed", F.lit(0)).alias("failed")
    )


def fetch_lists(lists: DataFrame, transport: Transport, store: PageStore, tries: int = 3, pause: float = 5.0) -> None:
    """Save every page that ``lists`` (resource, project_id, path, query) still lack in ``store``.

    A page is asked for in up to ``tries`` rounds, ``pause`` seconds apart.
    """
    tasks = store.spark.sparkContext.defaultParallelism
    lists = lists.select(_list_key().alias("list"), "resource", "project_id", "path", "query")
    while True:
        requests = staged(missing_pages(lists, store.index()), "page-requests")
        lowest = requests.groupBy("list").agg(F.count("*").alias("n"), F.min(F.struct("page", "failed")).alias("first"))
        found = lowest.agg(F.sum("n").alias("n"), F.max(F.struct("first.failed", "list", "first.page")).alias("worst")).first()
        if not found.n:
            return
        if found.worst.failed >= tries:
            raise RuntimeError(f"page {found.worst.page} of {found.worst.list} failed {found.worst.failed} times")
        if found.worst.failed:
            time.sleep(pause)
        waves = -(-found.n // WAVE)
        for wave in range(waves):
            part = requests.where(F.pmod(F.xxhash64("list", "page"), F.lit(waves)) == wave)
            store.save(transport(part.select(*REQUEST_COLUMNS).repartition(tasks)))
        lists = requests.select(*lists.columns).distinct()


def _fetch(store: PageStore, transport: Transport, pause: float) -> DataFrame:
    """Complete the listing and then every listed project's lists; return those lists."""
    resource, path, query = pg.PROJECTS_LISTING
    columns = "resource STRING, project_id BIGINT, path STRING, query STRING"
    listing = store.spark.createDataFrame([(resource, None, path, query)], columns)
    fetch_lists(listing, transport, store, pause=pause)
    lists = pg.plan_project_requests(store.responses())
    fetch_lists(lists, transport, store, pause=pause)
    return listing.unionByName(lists)


def fetch_api_pages(spark: SparkSession, transport: Transport, out: str, pause: float = 5.0) -> DataFrame:
    """Fetch the project listing, then the four lists of every listed project.

    Returns the saved responses under ``out`` (the ``api_pages`` layout). If
    ``out`` holds those of a stopped fetch, only the missing pages are fetched.
    """
    store = PageStore(spark, out)
    _fetch(store, transport, pause)
    return store.responses()


def resume_stopped_fetch(
    spark: SparkSession, saved: DataFrame | None, transport: Transport, out: str, pause: float = 5.0
) -> DataFrame:
    """Finish a stopped fetch in ``out``, starting from the good responses of ``saved``.

    Pages that are saved are not asked for again. Afterwards ``out`` holds a
    complete set of pages. If this run is stopped too, call it again with the
    same ``out``. Returns a row per needed page: its number of records, and
    whether this run requested it.
    """
    store = PageStore(spark, out, saved)
    lists = _fetch(store, transport, pause).select(_list_key().alias("list"))
    pages = store.index().where("records is not null").join(lists, "list", "left_semi")
    ends = pages.where("records = 0").groupBy("list").agg(F.min("page").alias("end"))
    return pages.join(ends, "list").where("page <= end").select(
        *pg.LIST_KEY, F.col("records").cast("bigint").alias("records"), "requested"
    )


# -- jobs that replay the saved responses of a folder ----------------------------

def run_fetch_api_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetch everything anew from the recorded responses of ``root``."""
    recorded = replay_transport(read_api_pages(spark, root), close_lists=True)
    return fetch_api_pages(spark, recorded, fresh_dir(spark, "fetch"))


def run_resume_stopped_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Finish the stopped fetches of ``root``; all its recorded responses stand in for the service."""
    pages = read_api_pages(spark, root)
    stopped = pages.join(pg.fetch_resume_point(pages), "fetch_id", "left_semi")
    return resume_stopped_fetch(spark, stopped, replay_transport(pages), fresh_dir(spark, "resumed-fetch"))


# Reference SQL (DuckDB): saved pages, then those the recorded responses add, up to each list's end.
RESUME_STOPPED_FETCH_SQL = """
WITH good AS (
  SELECT *, json_array_length(body) AS n FROM api_pages
  WHERE status BETWEEN 200 AND 299 AND json_valid(body) AND json_type(body) = 'ARRAY'
),
stopped AS (
  SELECT DISTINCT fetch_id FROM api_pages r
  WHERE NOT coalesce(status BETWEEN 200 AND 299, false) AND NOT EXISTS (
    SELECT 1 FROM api_pages o WHERE o.fetch_id = r.fetch_id AND o.resource = r.resource
      AND o.project_id IS NOT DISTINCT FROM r.project_id AND o.page = r.page
      AND o.status BETWEEN 200 AND 299 AND o.fetched_at > r.fetched_at)
),
answers AS (
  SELECT resource, project_id, page, arg_max(n, (is_saved, fetched_at)) AS records,
         arg_max(body, (is_saved, fetched_at)) AS body, NOT bool_or(is_saved) AS requested
  FROM (SELECT *, fetch_id IN (FROM stopped) AS is_saved FROM good) GROUP BY resource, project_id, page
),
ends AS (
  SELECT resource, project_id, min(page) AS end_page FROM answers WHERE records = 0 GROUP BY resource, project_id
),
needed AS (
  SELECT a.* FROM answers a JOIN ends e ON a.resource = e.resource
    AND a.project_id IS NOT DISTINCT FROM e.project_id AND a.page <= e.end_page
),
listed AS (
  SELECT DISTINCT CAST(unnest(json_extract_string(body, '$[*].id')) AS BIGINT) AS id
  FROM needed WHERE resource = 'projects' AND project_id IS NULL
)
SELECT resource, project_id, page, CAST(records AS BIGINT) AS records, requested FROM needed
WHERE (resource = 'projects' AND project_id IS NULL)
   OR (resource IN ('members', 'commits', 'merge_requests', 'issues') AND project_id IN (FROM listed))
"""
