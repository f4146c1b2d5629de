"""Decoding the saved responses of a nightly fetch.

A fetch saves one row per HTTP response in ``api_pages``: the list it belongs
to (``resource`` and, except for the project listing, ``project_id``), the
1-based ``page``, the ``attempt``, ``status``, ``fetched_at`` and the raw
``body``. A 2xx body is a JSON array of at most 100 records; a list ends at its
first empty array. Responses can repeat (logged twice), fail transiently and
be retried, or belong to a fetch that stopped and was restarted later.

The rules that turn responses into records:

* identical rows count once;
* per page (resource, project_id, page) the response with the latest
  ``fetched_at`` is used; if it is not 2xx the decode fails;
* a list ends at its first page whose body is an empty array; later pages are
  ignored; a list without one fails the decode;
* each array element is one record, ``pos`` its 0-based index.

The used response per page is picked with a grouped ``max`` over a struct led
by ``fetched_at``: a partial aggregate keeps one candidate per page and
partition, so repeated log lines and retries are folded before the shuffle
and no list is ever gathered into one task. List ends come from a second,
tiny aggregate (one row per list) that is joined back. Failures are raised
from inside the plan, in the filter that drops pages after a list's end, so
any action over decoded records fails instead of returning partial data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from repopulse import schemas
from repopulse.session import staged

LIST_KEY = ("resource", "project_id", "page")


def is_ok(status: str | Column = "status") -> Column:
    col = F.col(status) if isinstance(status, str) else status
    return col.between(200, 299)


def body_digest() -> Column:
    """SHA-256 of the body: identifies identical responses without shuffling bodies."""
    return F.sha2(F.col("body"), 256)


def _same_list(left: DataFrame, right: DataFrame) -> Column:
    return (left.resource == right._r) & left.project_id.eqNullSafe(right._p)


def used_responses(pages: DataFrame) -> DataFrame:
    """The response used for every page: the latest by ``fetched_at``.

    Ties on ``fetched_at`` (copies of one log line) are broken by fetch id,
    attempt, status and body digest so the choice is deterministic.
    Columns: resource, project_id, page, fetched_at, fetch_id, attempt, status,
    body, empty (the body is an empty JSON array).
    """
    chosen = pages.groupBy(*LIST_KEY).agg(
        F.max_by(
            F.struct("fetched_at", "fetch_id", "attempt", "status", "body"),
            F.struct("fetched_at", "fetch_id", "attempt", "status", body_digest()),
        ).alias("u")
    )
    return chosen.select(
        *LIST_KEY,
        "u.fetched_at",
        "u.fetch_id",
        "u.attempt",
        "u.status",
        "u.body",
        (is_ok("u.status") & (F.json_array_length("u.body") == 0)).alias("empty"),
    )


def list_ends(used: DataFrame) -> DataFrame:
    """One row per list: its first empty page (null when it has none)."""
    return used.groupBy("resource", "project_id").agg(
        F.min(F.when(F.col("empty"), F.col("page"))).alias("end_page")
    )


def decoded_pages(
    pages: DataFrame, resources=None, strict: bool = True, keep: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Used responses of pages up to each list's end, failing on broken lists.

    With ``strict=False`` (a fetch still in progress) nothing fails: failed
    responses are skipped and a list without an empty page yet keeps all the
    pages seen so far. ``keep`` can write the used responses and the ends of
    lists and read them back, so that bodies are shuffled only once.
    """
    if resources is not None:
        pages = pages.where(F.col("resource").isin(list(resources)))
    if not strict:
        pages = pages.where(is_ok("status"))
    used = keep(used_responses(pages))
    ends = keep(
        list_ends(used).select(F.col("resource").alias("_r"), F.col("project_id").alias("_p"), "end_page")
    )
    joined = used.join(ends, _same_list(used, ends), "left")
    if not strict:
        return joined.where(
            F.col("end_page").isNull() | (F.col("page") <= F.col("end_page"))
        ).drop("_r", "_p")
    where = F.concat(
        F.lit("list "), F.col("resource"), F.lit(" of project "),
        F.coalesce(F.col("project_id").cast("string"), F.lit("(listing)")),
    )
    failed_page = F.concat(
        where, F.lit(" page "), F.col("page").cast("string"), F.lit(" failed with HTTP "),
        F.coalesce(F.col("status").cast("string"), F.lit("?")),
    )
    no_list = F.concat(where, F.lit(" page "), F.col("page").cast("string"), F.lit(" holds no list of records"))
    keep = (
        F.when(
            F.col("end_page").isNull(),
            F.raise_error(F.concat(where, F.lit(" never reached an empty page"))),
        )
        .when(F.col("page") > F.col("end_page"), F.lit(False))
        .when(~is_ok("status"), F.raise_error(failed_page))
        .when(F.json_array_length("body").isNull(), F.raise_error(no_list))
        .otherwise(F.lit(True))
    )
    return joined.where(keep).drop("_r", "_p")


def parse_records(decoded: DataFrame, resource: str) -> DataFrame:
    """Records of one resource from decoded pages, parsed against its record schema.

    Columns: resource, project_id, page, pos, fetch_id, fetched_at, rec (struct).
    """
    schema = ArrayType(schemas.RAW_RECORDS[resource])
    return decoded.where(F.col("resource") == resource).select(
        "resource",
        "project_id",
        "page",
        "fetch_id",
        "fetched_at",
        F.posexplode(F.from_json(F.col("body"), schema, {"mode": "FAILFAST"})).alias("pos", "rec"),
    ).select("resource", "project_id", "page", "pos", "fetch_id", "fetched_at", "rec")


def decode_records(pages: DataFrame, resource: str) -> DataFrame:
    """One row per record of one resource (only that resource's pages are read)."""
    return parse_records(decoded_pages(pages, [resource]), resource)


def records_so_far(pages: DataFrame, resource: str) -> DataFrame:
    """The records of one resource that a fetch still in progress has, good responses only."""
    return parse_records(decoded_pages(pages, [resource], strict=False), resource)


def decode_api_pages(pages: DataFrame) -> DataFrame:
    """One row per fetched record of every list, with the record's id as sent.

    The pages are decoded once; each resource then parses its own bodies with
    its own record schema from that one shuffle.
    """
    decoded = decoded_pages(pages)
    parts = None
    for resource in schemas.RESOURCES:
        id_field = schemas.RECORD_ID_FIELD[resource]
        part = parse_records(decoded, resource).select(
            "resource", "project_id", "page", "pos", "fetch_id",
            F.col(f"rec.{id_field}").alias("record_id"),
        )
        parts = part if parts is None else parts.unionByName(part)
    return parts


def listed_projects(pages: DataFrame) -> DataFrame:
    """Distinct ids of the records of the project listing."""
    return _listed_ids(decode_records(pages, "projects"))


def _listed_ids(projects: DataFrame) -> DataFrame:
    return projects.select(F.col("rec.id").cast("bigint").alias("project_id")).distinct()


def distinct_responses(pages: DataFrame) -> DataFrame:
    """Responses with identical rows collapsed; ``copies`` counts the rows.

    Rows are compared by metadata and a digest of the body, so bodies are not
    shuffled; ``empty`` records whether the body is an empty JSON array.
    """
    return pages.groupBy(
        "fetch_id", "resource", "project_id", "page", "attempt", "status", "fetched_at",
        body_digest().alias("digest"),
    ).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(is_ok("status") & (F.json_array_length("body") == 0)).alias("empty"),
    )


def quarantine_bad_responses(pages: DataFrame) -> DataFrame:
    """Saved responses the sync does not use, with the reason.

    ``after_end``: a page after its list's first empty page (takes precedence);
    ``error``: a non-2xx response that is not the one used for its page;
    ``superseded``: a 2xx response replaced by a later one for the same page;
    ``duplicate``: the used response itself, when it was logged more than once.

    The distinct responses are written first, so bodies are read only once.
    """
    resp = staged(distinct_responses(pages), "distinct-responses")
    order = F.struct("fetched_at", "fetch_id", "attempt", "status", "digest")
    used = resp.groupBy(*LIST_KEY).agg(F.max(order).alias("_used"), F.max_by("empty", order).alias("_empty"))
    ends = used.groupBy("resource", "project_id").agg(
        F.min(F.when(F.col("_empty"), F.col("page"))).alias("end_page")
    ).select(F.col("resource").alias("_r"), F.col("project_id").alias("_p"), "end_page")
    u = used.select(
        F.col("resource").alias("_ur"), F.col("project_id").alias("_up"), F.col("page").alias("_upage"), "_used"
    )
    flagged = (
        resp.join(u, (resp.resource == u._ur) & resp.project_id.eqNullSafe(u._up) & (resp.page == u._upage), "left")
        .join(ends, _same_list(resp, ends), "left")
        .withColumn("_is_used", F.col("_used").eqNullSafe(order))
    )
    reason = (
        F.when(F.col("page") > F.col("end_page"), F.lit("after_end"))
        .when(F.col("_is_used") & (F.col("copies") > 1), F.lit("duplicate"))
        .when(F.col("_is_used"), F.lit(None))
        .when(~is_ok("status") | F.col("status").isNull(), F.lit("error"))
        .otherwise(F.lit("superseded"))
    )
    return (
        flagged.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select(
            "fetch_id", "resource", "project_id", "page", "attempt", "status", "fetched_at",
            "copies", "reason",
        )
    )


def fetch_resume_point(pages: DataFrame) -> DataFrame:
    """Per fetch run, its earliest response that failed and was not retried successfully.

    A response fails when its status is not 2xx and no later response of the
    same fetch for the same page is 2xx. Attempts of one page are few, so the
    per-page aggregate is small; the per-fetch pick is a ``min`` over a struct
    led by ``fetched_at``.
    """
    resp = pages.select(
        "fetch_id", "resource", "project_id", "page", "attempt", "status", "fetched_at"
    ).distinct()
    page_key = ("fetch_id", "resource", "project_id", "page")
    last_ok = resp.groupBy(*page_key).agg(
        F.max(F.when(is_ok("status"), F.col("fetched_at"))).alias("_last_ok")
    ).select(*[F.col(c).alias("_" + c) for c in page_key], "_last_ok")
    cond = (
        (resp.fetch_id == last_ok._fetch_id)
        & (resp.resource == last_ok._resource)
        & resp.project_id.eqNullSafe(last_ok._project_id)
        & (resp.page == last_ok._page)
    )
    failed = resp.join(last_ok, cond, "left").where(
        ~F.coalesce(is_ok("status"), F.lit(False))
        & (F.col("_last_ok").isNull() | (F.col("_last_ok") <= F.col("fetched_at")))
    )
    first = failed.groupBy("fetch_id").agg(
        F.min(F.struct("fetched_at", "resource", "project_id", "page", "status")).alias("f")
    )
    return first.select(
        "fetch_id", "f.resource", "f.project_id", "f.page", "f.status", "f.fetched_at"
    )


def sync_fetch_counts(pages: DataFrame) -> DataFrame:
    """Records fetched per listed project and resource, zeros for empty lists.

    Records repeated on two pages count twice (no deduplication).
    """
    return fetch_counts(decoded_pages(pages))


def fetch_counts(decoded: DataFrame) -> DataFrame:
    """The counts of ``sync_fetch_counts`` for pages that were decoded before."""
    listed = _listed_ids(parse_records(decoded, "projects"))
    grid = listed.select(
        "project_id", F.explode(F.array(*[F.lit(r) for r in schemas.PROJECT_RESOURCES])).alias("resource")
    )
    counts = (
        decoded.where(F.col("resource").isin(list(schemas.PROJECT_RESOURCES)))
        .select("project_id", "resource", F.json_array_length("body").alias("_n"))
        .groupBy("project_id", "resource")
        .agg(F.sum("_n").alias("n"))
    )
    return grid.join(counts, ["project_id", "resource"], "left").select(
        "project_id", "resource", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


# Reference SQL (DuckDB) for the decoding rules, shared by the record queries:
# ``records`` holds one row per decoded record with its JSON text in ``rec``.
DECODED_RECORDS_CTE = r"""
WITH distinct_rows AS (SELECT DISTINCT * FROM api_pages),
used AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY resource, project_id, page
      ORDER BY fetched_at DESC, fetch_id DESC, attempt DESC, status DESC, sha256(body) DESC) AS rn
    FROM distinct_rows) WHERE rn = 1
),
ends AS (
  SELECT resource, project_id,
         min(page) FILTER (WHERE status BETWEEN 200 AND 299
           AND (CASE WHEN json_valid(body) THEN json_array_length(body) END) = 0) AS end_page
  FROM used GROUP BY resource, project_id
),
kept AS (
  SELECT used.* FROM used JOIN ends
    ON used.resource = ends.resource AND used.project_id IS NOT DISTINCT FROM ends.project_id
  WHERE used.page < ends.end_page
),
records AS (
  SELECT resource, project_id, page, fetch_id, unnest(l) AS rec,
         CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos
  FROM (SELECT *, json_extract(body, '$[*]') AS l FROM kept)
)
"""
DECODE_API_PAGES_SQL = DECODED_RECORDS_CTE + """
SELECT resource, project_id, page, pos, fetch_id,
       CASE WHEN resource IN ('merge_requests', 'issues') THEN rec->>'iid' ELSE rec->>'id' END AS record_id
FROM records
"""
SYNC_FETCH_COUNTS_SQL = DECODED_RECORDS_CTE + """
, listed AS (SELECT DISTINCT CAST(rec->>'id' AS BIGINT) AS project_id FROM records WHERE resource = 'projects')
SELECT l.project_id, r.resource,
  (SELECT count(*) FROM records x WHERE x.project_id = l.project_id AND x.resource = r.resource) AS n
FROM listed l, (VALUES ('members'), ('commits'), ('merge_requests'), ('issues')) r(resource)
"""
PLAN_PROJECT_REQUESTS_SQL = DECODED_RECORDS_CTE + """
, listed AS (SELECT DISTINCT CAST(rec->>'id' AS BIGINT) AS project_id FROM records WHERE resource = 'projects')
SELECT project_id, 'members' AS resource,
       '/api/v4/projects/' || project_id || '/members/all' AS path, '' AS query FROM listed
UNION ALL SELECT project_id, 'commits', '/api/v4/projects/' || project_id || '/repository/commits',
       'all=true&with_stats=true' FROM listed
UNION ALL SELECT project_id, 'merge_requests', '/api/v4/projects/' || project_id || '/merge_requests',
       'state=all' FROM listed
UNION ALL SELECT project_id, 'issues', '/api/v4/projects/' || project_id || '/issues',
       'state=all' FROM listed
"""
FETCH_RESUME_POINT_SQL = """
WITH r AS (SELECT DISTINCT fetch_id, resource, project_id, page, attempt, status, fetched_at FROM api_pages),
failed AS (
  SELECT * FROM r WHERE NOT (coalesce(status BETWEEN 200 AND 299, false)) AND NOT EXISTS (
    SELECT 1 FROM r o WHERE o.fetch_id = r.fetch_id AND o.resource = r.resource
      AND o.project_id IS NOT DISTINCT FROM r.project_id AND o.page = r.page
      AND o.status BETWEEN 200 AND 299 AND o.fetched_at > r.fetched_at)
)
SELECT fetch_id, resource, project_id, page, status, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY fetch_id ORDER BY fetched_at, resource, project_id, page, status) AS rn
  FROM failed) WHERE rn = 1
"""
QUARANTINE_BAD_RESPONSES_SQL = """
WITH r AS (
  SELECT fetch_id, resource, project_id, page, attempt, status, fetched_at, sha256(body) AS digest,
         count(*) AS copies,
         bool_or(coalesce(status BETWEEN 200 AND 299
           AND (CASE WHEN json_valid(body) THEN json_array_length(body) END) = 0, false)) AS empty
  FROM api_pages GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY resource, project_id, page
    ORDER BY fetched_at DESC, fetch_id DESC, attempt DESC, status DESC, digest DESC) = 1 AS is_used
  FROM r
),
ends AS (
  SELECT resource, project_id, min(page) FILTER (WHERE is_used AND empty) AS end_page
  FROM ranked GROUP BY resource, project_id
)
SELECT fetch_id, resource, project_id, page, attempt, status, fetched_at, copies, reason FROM (
  SELECT k.*, CASE
      WHEN k.page > e.end_page THEN 'after_end'
      WHEN k.is_used AND k.copies > 1 THEN 'duplicate'
      WHEN k.is_used THEN NULL
      WHEN NOT coalesce(k.status BETWEEN 200 AND 299, false) THEN 'error'
      ELSE 'superseded' END AS reason
  FROM ranked k JOIN ends e ON k.resource = e.resource AND k.project_id IS NOT DISTINCT FROM e.project_id
) WHERE reason IS NOT NULL
"""


# The four lists fetched for every listed project: resource, path and query.
# Every list is read with per_page=100 from page 1 until the first empty page.
PROJECT_REQUESTS = (
    ("members", "/api/v4/projects/{id}/members/all", ""),
    ("commits", "/api/v4/projects/{id}/repository/commits", "all=true&with_stats=true"),
    ("merge_requests", "/api/v4/projects/{id}/merge_requests", "state=all"),
    ("issues", "/api/v4/projects/{id}/issues", "state=all"),
)
PROJECTS_LISTING = ("projects", "/api/v4/projects", "membership=true")
PAGE_SIZE = 100


def project_requests(projects: DataFrame) -> DataFrame:
    """Four request rows per project id: resource, path and query of each list."""
    specs = F.array(
        *[
            F.struct(
                F.lit(resource).alias("resource"),
                F.lit(path.split("{id}")[0]).alias("_head"),
                F.lit(path.split("{id}")[1]).alias("_tail"),
                F.lit(query).alias("query"),
            )
            for resource, path, query in PROJECT_REQUESTS
        ]
    )
    return projects.select("project_id", F.explode(specs).alias("s")).select(
        "project_id",
        "s.resource",
        F.concat(F.col("s._head"), F.col("project_id").cast("string"), F.col("s._tail")).alias("path"),
        "s.query",
    )


def plan_project_requests(pages: DataFrame) -> DataFrame:
    """The request table of the nightly fetch: four lists per listed project."""
    return project_requests(listed_projects(pages))
