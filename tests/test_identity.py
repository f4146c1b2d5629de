"""Identity groups against a brute-force union-find."""

import unicodedata

from repopulse import schemas
from repopulse.operators.identity import author_identity_groups


def _fold(text):
    if text is None:
        return None
    out = unicodedata.normalize("NFC", text.strip().lower())
    return out or None


def brute_force(commits, members):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def add(x):
        parent.setdefault(x, x)

    def link(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    for name, email in commits:
        n, e = _fold(name), _fold(email)
        for x in (("name:" + n) if n else None, ("email:" + e) if e else None):
            if x:
                add(x)
        if n and e:
            link("name:" + n, "email:" + e)
    for user, name in members:
        u, n = _fold(user), _fold(name)
        for x in (("user:" + u) if u else None, ("name:" + n) if n else None):
            if x:
                add(x)
        if u and n:
            link("user:" + u, "name:" + n)
    for node in list(parent):
        if node.startswith("user:") and "name:" + node[5:] in parent:
            link(node, "name:" + node[5:])
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    return {(node, min(ns), len(ns)) for ns in groups.values() for node in ns}


def test_groups_match_union_find(spark):
    # Made-up people: case, blanks, decomposed accents, shared emails and a long chain.
    commits = [
        ("Ana Lima", "ana@x"), (" ana lima ", "ana@work"), ("ANA", "ana@x"),
        ("José", "jose@x"), ("José", "j2@x"), ("bot", "bot@x"), (None, "ghost@x"),
        ("", "empty@x"), ("Sam", None),
    ] + [(f"c{i}", f"c{i + 1}@x") for i in range(20)] + [(f"c{i + 1}", f"c{i + 1}@x") for i in range(20)]
    members = [
        ("ana", "Ana Lima"), ("sam", "Sam"), ("solo", None), ("bot", "Release Bot"), ("x", "  "),
    ]
    c = spark.createDataFrame(
        [(1, f"s{i}", None, n, e, None, None, 0, 0, 0) for i, (n, e) in enumerate(commits)], schemas.COMMITS
    )
    m = spark.createDataFrame([(1, i, u, n, 30) for i, (u, n) in enumerate(members)], schemas.MEMBERS)
    got = {(r.node, r.group_id, r.size) for r in author_identity_groups(c, m).collect()}
    assert got == brute_force(commits, members)
