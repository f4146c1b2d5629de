"""Token ids packed into sequences of equal length.

Texts are turned into token ids and packed best fit first, longest segment
first: a segment goes into the sequence with the least room that holds it,
which a segment tree over the room left finds in a few steps. Texts longer
than a sequence are split into full sequences and a rest, so no token is lost.

Each task packs its own texts, a bounded number of tokens at a time, so there
is no shuffle and a task holds a portion of its input, never a whole source.

A row of the result is a row of the id matrix: ``token_ids`` (little-endian
unsigned 32-bit, filled up with the padding id), ``position_ids`` (the same
layout, 0 again at each segment), ``cu_seqlens`` (cumulative segment lengths,
from 0), and each segment's ``doc_ids`` and ``part_starts``, its first token's
place in the document. Written as Parquet, a file's column is a matrix.

Defined results: null and empty texts have no tokens and no segment; a null id
stays null; repeated rows are packed each on its own; other columns are not
carried over; an empty table gives an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from repopulse.llm.byte_bpe import RANKS_FILE, SPLIT, read_ranks
from repopulse.llm.common import read_documents

LENGTH = 2_048
TOKENS_AT_ONCE = 2_000_000
PACKED = (
    "token_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<long>, part_starts array<long>"
)


class RoomTree:
    """Open sequences by the room they have left; finds the least room that is enough."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(self.leaves)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node //= 2

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``needed``."""
        node = needed + self.leaves
        while not self.count[node]:
            while node % 2:  # a right child: nothing larger below its parent
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._add(room, -1)
        return room, self.open[room].pop()


def pack(sizes: list[int], length: int) -> list[list[int]]:
    """Segments by sequence: indexes of ``sizes`` (1 to ``length``), best fit, longest first."""
    tree, sequences = RoomTree(length), []
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        found = tree.take(sizes[k])
        room, sequence = found or (length, len(sequences))
        if not found:
            sequences.append([])
        sequences[sequence].append(k)
        tree.put(room - sizes[k], sequence)
    return sequences


def _packed(segments: list[tuple[int | None, int, np.ndarray]], length: int, padding: int) -> pa.RecordBatch:
    rows = []
    for sequence in pack([len(ids) for _, _, ids in segments], length):
        own = [segments[k] for k in sequence]
        ends = np.cumsum([0, *[len(ids) for _, _, ids in own]])
        ids, places = np.full(length, padding, "<u4"), np.zeros(length, "<u4")
        ids[: ends[-1]] = np.concatenate([ids for _, _, ids in own])
        places[: ends[-1]] = np.concatenate([np.arange(len(ids)) for _, _, ids in own])
        rows.append((ids.tobytes(), places.tobytes(), ends.tolist(), [s[0] for s in own], [s[1] for s in own]))
    kinds = (pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
    names = ["token_ids", "position_ids", "cu_seqlens", "doc_ids", "part_starts"]
    columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=names)


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], length: int = LENGTH) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) as packed sequences; the padding id follows the last rank."""
    shared, padding = docs.sparkSession.sparkContext.broadcast(ranks), max(ranks.values()) + 1

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})
        segments, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids = np.array(codec.encode_ordinary(text or ""), "<u4")
                segments += [(doc_id, at, ids[at : at + length]) for at in range(0, len(ids), length)]
                held += len(ids)
                if held >= TOKENS_AT_ONCE:
                    yield _packed(segments, length, padding)
                    segments, held = [], 0
        if segments:
            yield _packed(segments, length, padding)

    return docs.select("doc_id", "text").mapInArrow(work, PACKED)


def run_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of ``folder`` as packed sequences; ranks come from the folder TOKENIZER_DIR."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return pack_documents(read_documents(spark, folder), ranks)
