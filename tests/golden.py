"""A tiny hand-made snapshot whose report results can be checked by eye.

Two people share the display name Sam Lee; project 9 has members and commits
but no project row; one commit has no author and no date; one merge request
is in the unusual state 'locked'.
"""

from repopulse import schemas
from repopulse.sources.snapshot import Snapshot


def _project(pid, name):
    return (pid, name, f"group/{name}", None, "2024-01-01T00:00:00.000Z", "main", f"https://example.test/group/{name}")


def _commit(pid, sha, author, date, message, adds, dels):
    return (pid, sha, sha[:8], author, None, date, message, adds, dels, adds + dels)


def _mr(pid, iid, user, state, created):
    return (pid, iid, f"MR {iid}", user, None, state, created, None, None, "topic", "main", None)


def _issue(pid, iid, user, state, created):
    return (pid, iid, f"Issue {iid}", user, None, [], state, [], created, None)


PROJECTS = [_project(1, "alpha"), _project(2, "beta"), _project(3, "empty")]
MEMBERS = [
    (1, 10, "ana", "Ana Lima", 30),
    (3, 10, "ana", "Ana Lima", 50),
    (9, 10, "ana", "Ana Lima", 30),
    (1, 11, "sam1", "Sam Lee", 30),
    (1, 12, "sam2", "Sam Lee", 30),
    (2, 12, "sam2", "Sam Lee", 40),
    (1, 13, "kai", "Kai Reis", 50),
]
COMMITS = [
    _commit(1, "c1", "Ana Lima", "2024-03-01T00:00:00.000Z", "feat: login", 10, 2),
    _commit(1, "c2", "Ana Lima", "2024-03-02T23:59:59.999Z", "FIX(api): retry", 5, 5),
    _commit(1, "c3", "Sam Lee", "2024-03-02T23:30:00.000-03:00", "docs: guide", 40, 0),
    _commit(2, "c4", "Sam Lee", "2024-03-03T00:30:00.000+02:00", "feat!: drop v1", 1, 9),
    _commit(2, "c1", "Ana Lima", "2024-03-01T00:00:00.000Z", "feat: login", 10, 2),
    _commit(9, "c5", "Ana Lima", "2024-03-05T08:00:00.000Z", "chore: bump", 3, 1),
    _commit(2, "c6", None, None, "Merge branch", 0, 0),
]
MERGE_REQUESTS = [
    _mr(1, 1, "ana", "merged", "2024-03-01T10:00:00.000Z"),
    _mr(1, 2, "sam1", "locked", "2024-03-02T10:00:00.000Z"),
    _mr(2, 1, "sam2", "opened", "2024-03-04T10:00:00.000Z"),
]
ISSUES = [
    _issue(1, 1, "ana", "opened", "2024-03-01T09:00:00.000Z"),
    _issue(2, 1, "ana", "closed", "2024-03-03T09:00:00.000Z"),
    _issue(2, 2, None, "opened", "2024-03-04T09:00:00.000Z"),
]


def snapshot(spark) -> Snapshot:
    return Snapshot(
        projects=spark.createDataFrame(PROJECTS, schemas.PROJECTS),
        members=spark.createDataFrame(MEMBERS, schemas.MEMBERS),
        commits=spark.createDataFrame(COMMITS, schemas.COMMITS),
        merge_requests=spark.createDataFrame(MERGE_REQUESTS, schemas.MERGE_REQUESTS),
        issues=spark.createDataFrame(ISSUES, schemas.ISSUES),
    )
