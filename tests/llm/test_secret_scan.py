"""Held-out accuracy of the forest on invented findings; no Python in the plan."""

import hashlib

from repopulse.llm import secret_scan


def findings(numbers):
    """Made up for the test: none of these was ever a real credential."""
    for i in numbers:
        h = hashlib.sha256(str(i).encode()).hexdigest()
        yield "the token =", h[:40], 1
        yield "see commit", h[:40], 0
        yield "in the", f"src/main/page{i}/index.html", 0


def test_forest_tells_secrets_from_hashes_and_paths(spark):
    schema = "before string, candidate string, is_secret int"
    model = secret_scan.train(spark.createDataFrame(list(findings(range(80))), schema))
    held_out = list(findings(range(80, 120)))
    docs = spark.createDataFrame(
        [(k, f'{before} "{word}" and more') for k, (before, word, _) in enumerate(held_out)]
        + [(900, None), (901, ""), (902, "nothing to see, only averyveryverylongword")],
        "doc_id long, text string",
    )
    found = secret_scan.scan(docs, model)
    rows = {r.doc_id: r.is_secret for r in found.collect()}
    assert set(rows) == set(range(len(held_out)))
    assert sum(rows[k] == bool(y) for k, (_, _, y) in enumerate(held_out)) >= 0.95 * len(held_out)
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
    assert secret_scan.scan(docs.limit(0), model).collect() == []


def test_every_string_of_a_word_is_judged(spark):
    """Addresses and compact JSON; the hashes are made up for the test."""
    one, two = (hashlib.md5(k).hexdigest() for k in (b"1", b"2"))
    texts = [
        f"see https://example.com/cb?access_token={one}",
        f'{{"user":"0123456789abcdef","api_key":"{one}"}}',
        ";".join(["token=" + one, "a_rather_long_name=" + two] * 500),
        f'the token = "{one}"',
        "padded QUJDREVGR0hJSktMTU5PUA1==",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {k: [] for k in range(len(texts))}
    for r in secret_scan.candidates(docs).collect():
        found[r.doc_id].append((r.before, r.candidate))
    assert found[0] == [("//example.com/cb access_token=", one)]
    assert found[1] == [('{"user":', "0123456789abcdef"), ('0123456789abcdef" "api_key":', one)]
    assert [c for _, c in found[2]] == [one, two] * 500
    assert all(before.endswith("=") for before, _ in found[2])
    assert found[3] == [("the token =", one)]
    assert found[4] == [("padded", "QUJDREVGR0hJSktMTU5PUA1==")]
    schema = "before string, candidate string, is_secret int"
    model = secret_scan.train(spark.createDataFrame(list(findings(range(80))), schema))
    secrets = {(r.doc_id, r.candidate) for r in secret_scan.scan(docs, model).where("is_secret").collect()}
    assert {(0, one), (1, one), (2, one), (3, one)} <= secrets


def test_short_strings_after_a_name(spark):
    """Passwords made up for the test, and words that nothing names."""
    texts = ["password = hunter2", "my password is 'swordfish' now", '{"pwd":"abc!x","n":null}', "a plain sentence of words"]
    texts += ["db_password=onlylettersinthislongone"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.candidate) for r in secret_scan.candidates(docs).collect()}
    assert {(0, "hunter2"), (1, "swordfish"), (2, "abc!x"), (4, "onlylettersinthislongone")} <= found
    assert not {c for k, c in found if k == 3 or c in ("password", "now", "my", "=")}
