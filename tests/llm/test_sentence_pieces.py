"""Ids and decoded texts against the sentencepiece library."""

import os
import random

import sentencepiece

from repopulse.llm import sentence_pieces as sp

#: Made up for the test: runs of blanks, markers, control strings, mixed scripts, long words.
TEXTS = [
    None,
    "",
    " ",
    "   ",
    "plain words, don't worry",
    "  two  blanks and   last ones  ",
    "tabs\tand\n\n  new lines  \r\n end ",
    "a" * 3_000,
    "ab1 " * 500,
    "ñandú übergroß élève 数据 12³½ é",
    "<s> </s> <unk> <0x41> are ordinary",
    "a marker ▁ inside▁▁it",
    "\x00\x1c\x1f\x85　x​🎉🎉",
    "plain words, don't worry",
]


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], sp.MODEL_FILE)


def test_ids_and_texts_match_the_library(spark, monkeypatch):
    monkeypatch.setattr(sp, "CHARS_AT_ONCE", 500)
    draw = random.Random(4)
    mixed = ["".join(draw.choices("aehinrst  \n.,1🎉é", k=draw.randint(1, 80))) for _ in range(300)]
    texts = TEXTS + mixed
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    rows = {r.doc_id: r for r in sp.round_trip(docs, model_path()).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "")
        assert (rows[doc_id].token_ids, rows[doc_id].decoded) == (ids, library.decode(ids)), text


def test_decoding_broken_bytes_extra_columns_and_empty_tables(spark):
    model = sp.read_model(model_path())
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    odd = [[model.byte_ids[0xE3], model.byte_ids[0x81]], [1, 264, 2], None, []]
    rows = spark.createDataFrame(list(enumerate(odd)), "doc_id long, token_ids array<int>").coalesce(1)
    assert [r.decoded for r in sp.decode(rows, model).collect()] == [library.decode(ids or []) for ids in odd]
    docs = spark.createDataFrame([(1, "two words", 7.5, "x")], "doc_id long, text string, TOKEN_IDS double, extra string")
    assert sp.encode(docs, model).columns == ["doc_id", "text", "extra", "token_ids"]
    assert sp.round_trip(docs.limit(0), model_path()).collect() == []
