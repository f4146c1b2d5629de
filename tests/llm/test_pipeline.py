"""Each stage of the corpus pipeline on a small table with odd rows and clashing columns."""

import os
import random

import numpy as np
import tiktoken

import corpus_pipeline as pipeline
from repopulse.llm import byte_bpe

WORDS = "the of and to in that it was for on are with as his they be at one have this".split()


def _prose(seed, words=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) if k % 2 else f"word{draw.randrange(10_000)}" for k in range(words)) + "."


TEXTS = {n: _prose(n) for n in range(12)}


def _docs(spark, rows):
    made = [(doc_id, text, "en", source, -1, 77, "kept") for doc_id, text, source in rows]
    return spark.createDataFrame(made, "doc_id long, text string, lang string, source string, n_chars int, n_lines int, taken string")


def test_bad_documents_go_and_good_ones_stay_whole(spark):
    rows = [(n, text, "a") for n, text in TEXTS.items()]
    kept = pipeline.keep_good_documents(spark, _docs(spark, [*rows, (90, None, "a"), (91, "# # # #", "a"), (None, TEXTS[0], None)]), "")
    assert sorted(row.text for row in kept.collect()) == sorted([*TEXTS.values(), TEXTS[0]])
    assert {(row.n_lines, row.taken) for row in kept.collect()} == {(77, "kept")}


def test_known_lines_go_and_other_columns_stay(spark):
    docs = _docs(spark, [(1, TEXTS[1], "a"), (2, f"{TEXTS[2]}\n{TEXTS[1]}", "a")])
    got = pipeline.drop_known_lines(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.n_chars, r.n_lines, r.taken) for r in got.collect()) == [
        (n, TEXTS[n], len(TEXTS[n]), 77, "kept") for n in (1, 2)
    ]


def test_one_near_duplicate_stays(spark):
    docs = _docs(spark, [(1, TEXTS[1], "a"), (2, TEXTS[1] + " more", "b"), (3, TEXTS[3], None), (None, TEXTS[3], None)])
    got = pipeline.keep_one_near_duplicate(spark, docs, "")
    assert got.columns == docs.columns and got.count() == 2


def test_the_mixture_holds_whole_texts(spark):
    docs = _docs(spark, [(n, text, "ab"[n % 2]) for n, text in TEXTS.items()])
    got = pipeline.mix_sources(spark, docs, "")
    assert got.columns == docs.columns
    assert {row.text for row in got.collect()} <= set(TEXTS.values())


def test_token_ids_are_returned(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = pipeline.to_token_ids(spark, _docs(spark, [(1, TEXTS[1], "a"), (2, None, None)]), "")
    ids = {row.doc_id: np.frombuffer(row.token_ids, "<u4").tolist() for row in got.collect()}
    assert ids == {1: plain.encode_ordinary(TEXTS[1]), 2: []}


def test_an_empty_table_runs_through(spark):
    docs = _docs(spark, [(1, "x", "a")]).limit(0)
    for _, stage in pipeline.STAGES:
        docs = pipeline.staged(stage(spark, docs, ""), "stage")
    assert docs.count() == 0
