"""Byte-level BPE encoding and decoding with DuckDB inside Spark tasks.

A task cuts its texts into pieces with the split pattern and encodes every
distinct piece once: a recursive query joins neighbouring tokens with the
merge table and contracts each piece's leftmost pair of lowest rank until no
pair can be merged. Decoding looks ids up in the vocabulary and concatenates
their bytes by an ordered aggregation.

Ranks come from a ``.tiktoken`` file (base64 token and rank on each line). The
merge table holds every way of writing a token as two tokens, so a pair's rank
is the rank of the bytes that it makes.

Defined results: a null text is encoded as the empty text, whose id list is
empty; repeated rows are encoded alike; special tokens' strings are ordinary
text; an input column named like an output column is replaced by it.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from repopulse.llm.common import read_documents

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: The split pattern published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A blank that does not start a word; texts without one can be cut before every blank.
LOOSE_BLANK = re.compile(r" (?:\s|$)")

#: Strings remembered in a task, pieces encoded by one query, and characters of text
#: handled at a time. They bound memory, not results.
REMEMBERED = 300_000
TOGETHER = 20_000
CHARS_AT_ONCE = 1_000_000

#: ``pair`` packs the rank and the place of a pair into one number, so the least is the leftmost of lowest rank.
ENCODE_SQL = """
WITH RECURSIVE state(piece, pos, token, done) AS (
    SELECT piece, pos, token, false FROM pieces
    UNION ALL (
        WITH best AS (
            SELECT a.piece, min(m.merged * (1::BIGINT << 32) + a.pos) AS pair
            FROM state a
            JOIN state b ON b.piece = a.piece AND b.pos = a.pos + 1
            JOIN merges m ON m.first = a.token AND m.second = b.token
            WHERE NOT a.done
            GROUP BY a.piece
        )
        SELECT s.piece,
               CASE WHEN s.pos > best.pair & 4294967295 THEN s.pos - 1 ELSE s.pos END,
               CASE WHEN s.pos = best.pair & 4294967295 THEN (best.pair >> 32)::INTEGER ELSE s.token END,
               best.pair IS NULL
        FROM state s LEFT JOIN best USING (piece)
        WHERE NOT s.done AND (best.pair IS NULL OR s.pos <> (best.pair & 4294967295) + 1)
    )
)
SELECT piece, list(token ORDER BY pos) AS ids FROM state WHERE done GROUP BY piece ORDER BY piece
"""

DECODE_SQL = """
SELECT t.text, string_agg(v.hex, '' ORDER BY t.pos) AS hex
FROM tokens t JOIN vocabulary v ON v.id = t.id GROUP BY t.text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file, in order of rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens whose bytes together make a token, with that token's rank."""
    rows = [
        (ranks[token[:cut]], ranks[token[cut:]], rank)
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    first, second, merged = (pa.array(x, pa.int32()) for x in zip(*rows, strict=True))
    return pa.table({"first": first, "second": second, "merged": merged})


class BpeCodec:
    """Encodes and decodes texts in one task; holds the tables in an in-memory database."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.split = regex.compile(SPLIT)
        self.first_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        self.known: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self._store("merges", merge_table(ranks))
        ids = pa.array(list(ranks.values()), pa.int32())
        self._store("vocabulary", pa.table({"id": ids, "hex": [token.hex() for token in ranks]}))

    def _store(self, name: str, rows: pa.Table) -> None:
        self.db.register("incoming", rows)
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _cut(self, text: str) -> list[str]:
        """``text`` in strings that no piece reaches across.

        The split pattern takes a blank together with the word that it starts,
        so words with their blanks can be looked up before they are cut further.
        """
        if LOOSE_BLANK.search(text):
            return self.split.findall(text)
        first, *rest = text.split(" ")
        return [first, *[f" {word}" for word in rest]]

    def _learn(self, strings: list[str]) -> None:
        """Remember the ids of ``strings``, cut into pieces, as little-endian 32-bit integers."""
        cut = [self.split.findall(string) for string in strings]
        self._merge([p for p in {p for pieces in cut for p in pieces} if p not in self.known])
        for string, pieces in zip(strings, cut, strict=True):
            self.known[string] = b"".join(map(self.known.__getitem__, pieces))

    def _merge(self, pieces: list[str]) -> None:
        """Remember the ids of single pieces."""
        unmerged = []
        for piece in pieces:
            whole = self.ranks.get(piece.encode())
            if whole is None:
                unmerged.append(piece)
            else:
                self.known[piece] = whole.to_bytes(4, "little")
        for start in range(0, len(unmerged), TOGETHER):
            part = unmerged[start : start + TOGETHER]
            raw = [piece.encode() for piece in part]
            sizes = np.fromiter(map(len, raw), np.int64, len(raw))
            ends = np.cumsum(sizes)
            rows = {
                "piece": np.repeat(np.arange(len(raw), dtype=np.int32), sizes),
                "pos": (np.arange(ends[-1]) - np.repeat(ends - sizes, sizes)).astype(np.int32),
                "token": self.first_ids[np.frombuffer(b"".join(raw), np.uint8)],
            }
            self._store("pieces", pa.table(rows))
            found = self.db.sql(ENCODE_SQL).to_arrow_table()["ids"].combine_chunks()
            ids, at = found.flatten().to_numpy().astype("<u4").tobytes(), found.offsets.to_numpy() * 4
            for k, piece in enumerate(part):
                self.known[piece] = ids[at[k] : at[k + 1]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The token ids of each text, as little-endian unsigned 32-bit integers."""
        cut = [self._cut(text) for text in texts]
        self._learn(list({part for parts in cut for part in parts if part not in self.known}))
        ids = [b"".join(map(self.known.__getitem__, parts)) for parts in cut]
        while len(self.known) > REMEMBERED:  # the latest go first: frequent words come early
            self.known.popitem()
        return ids

    def decode(self, ids: list[bytes]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        token = np.frombuffer(b"".join(ids), "<u4").astype(np.int32)
        rows = {"text": np.repeat(np.arange(len(ids)), sizes), "pos": np.arange(len(token)), "id": token}
        self._store("tokens", pa.table(rows))
        found = dict(self.db.execute(DECODE_SQL).fetchall())
        return [bytes.fromhex(found.get(k, "")) for k in range(len(ids))]


#: The codec of a Python worker: later tasks of the worker go on with its pieces.
_codecs: dict[int, BpeCodec] = {}


def _codec(ranks: dict[bytes, int]) -> BpeCodec:
    key = hash(frozenset(ranks.items()))
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BpeCodec(ranks)
    return _codecs[key]


def _portions(values: list, limit: int) -> Iterator[list]:
    """``values`` in order, cut into lists of about ``limit`` characters or bytes."""
    part, size = [], 0
    for value in values:
        part.append(value)
        size += len(value)
        if size >= limit:
            yield part
            part, size = [], 0
    if part:
        yield part


def _mapped(
    df: DataFrame, ranks: dict[bytes, int], source: str, made: list[str], work: Callable[[BpeCodec, list], list]
) -> DataFrame:
    """``df`` with the binary columns ``made``, which ``work`` returns for values of ``source``."""
    replaced = {name.lower() for name in made}
    kept = df.select(*[c for c in df.columns if c == source or c.lower() not in replaced])
    schema = StructType([*kept.schema.fields, *[StructField(name, BinaryType()) for name in made]])
    empty = b"" if isinstance(kept.schema[source].dataType, BinaryType) else ""
    shared = df.sparkSession.sparkContext.broadcast(ranks)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in batches:
            at = 0
            values = [empty if v is None else v for v in batch.column(source).to_pylist()]
            for part in _portions(values, CHARS_AT_ONCE):
                found = [pa.array(column, pa.binary()) for column in work(codec, part)]
                columns = [*batch.slice(at, len(part)).columns, *found]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)
                at += len(part)

    return kept.mapInArrow(add, schema)


def encode(docs: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text, as little-endian unsigned 32-bit integers."""
    return _mapped(docs, ranks, text, [ids], lambda codec, texts: [codec.encode(texts)])


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the token ids of each row stand for."""
    return _mapped(docs, ranks, ids, [out], lambda codec, lists: [codec.decode(lists)])


def round_trip(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """``doc_id``, the number of tokens, ``token_ids``, and digests of the ids and of the decoded bytes.

    ``ranks_path`` defaults to the multilingual ranks in the folder TOKENIZER_DIR.
    One Python step encodes and decodes, so a task holds the tables once.
    """
    ranks = read_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))

    def both_ways(codec: BpeCodec, texts: list[str]) -> list[list[bytes]]:
        ids = codec.encode(texts)
        return [ids, codec.decode(ids)]

    both = _mapped(docs.select("doc_id", "text"), ranks, "text", ["token_ids", "decoded"], both_ways)
    return both.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        "token_ids",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``, encoded whole and decoded again."""
    return round_trip(read_documents(spark, folder)).drop("token_ids")
