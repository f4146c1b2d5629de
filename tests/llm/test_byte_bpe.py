"""Encoding against the tiktoken library, decoding by round trip."""

import hashlib
import os

import tiktoken

from repopulse.llm import byte_bpe

#: Made up for the test: blanks of every kind, long runs, mixed scripts, control characters.
TEXTS = [
    None,
    "",
    " ",
    "plain words, don't worry",
    "tabs\tand\n\n  new lines  \r\n end ",
    "a" * 300,
    "ñandú übergroß élève 数据 12³½ é",
    "<|endoftext|> is ordinary text here",
    "  two  blanks and a last one ",
    "\x00\x1c\x1f\x85　x​🎉🎉",
    "plain words, don't worry",
]


def test_ids_match_tiktoken_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE)
    own = tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={}
    )
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = {r.doc_id: r for r in byte_bpe.round_trip(docs, path).collect()}
    assert len(rows) == len(TEXTS)
    for doc_id, text in enumerate(TEXTS):
        ids = own.encode_ordinary(text or "")
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert rows[doc_id].n_tokens == len(ids)
        assert rows[doc_id].ids_sha256 == hashlib.sha256(packed).hexdigest()
        assert rows[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_clashing_and_extra_columns(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS_FILE))
    docs = spark.createDataFrame([(1, "two words", 7.5, "x")], "doc_id long, text string, token_ids double, extra string")
    out = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks)
    assert out.columns == ["doc_id", "text", "extra", "token_ids", "decoded"]
    assert bytes(out.first().decoded) == b"two words"
    assert byte_bpe.round_trip(docs.limit(0)).collect() == []
