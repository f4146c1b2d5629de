"""SentencePiece encoding and decoding through a table of distinct marked words.

The model writes a blank as a marker in front of the word after it, and no
piece of its vocabulary goes on past a word into the next marker. So a text
can be cut before every run of markers without changing its pieces. A batch of
texts becomes a column of marked words; each distinct one is segmented once,
by merging neighbouring pieces of best score, and the ids are put back by
position. Words segmented before are remembered by the task.

The model must be of the BPE kind with byte fallback, leave texts as they are
(identity normalisation) and mark a text's first word; others are refused, as
are vocabularies with pieces that cross markers.

Defined results: a null text is encoded as the empty text, whose id list is
empty; repeated rows are encoded alike; control symbols' strings are ordinary
text; the marker character itself is decoded as a blank, as the model cannot
tell them apart; an input column named like an output column is replaced by it.
"""

from __future__ import annotations

import codecs
import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType

from repopulse.llm.common import read_documents

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")
CROSSING = re.compile(f"[^{MARKER}]{MARKER}")

#: Marked words remembered in a task, their greatest length, and characters of text handled
#: at a time. They bound memory, not results.
REMEMBERED, LONGEST_REMEMBERED = 500_000, 64
CHARS_AT_ONCE = 2_000_000
NEVER = float("-inf")

codecs.register_error("each byte", lambda error: ("�" * (error.end - error.start), error.end))


@dataclass(frozen=True)
class PieceModel:
    """Scores and ids of the pieces that merge, ids of the 256 bytes, and the bytes that each id stands for."""

    scores: dict[str, float]
    ids: dict[str, int]
    byte_ids: list[int]
    surfaces: list[bytes]


def read_model(path: str) -> PieceModel:
    """The vocabulary of a ``.model`` file."""
    from sentencepiece import sentencepiece_model_pb2 as stored

    model = stored.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    rules, kinds = model.normalizer_spec, stored.ModelProto.SentencePiece
    plain = not rules.precompiled_charsmap and rules.add_dummy_prefix and not rules.remove_extra_whitespaces
    if model.trainer_spec.model_type != stored.TrainerSpec.BPE or not model.trainer_spec.byte_fallback or not plain:
        raise ValueError(f"{path}: needs a BPE model with byte fallback, a marked first word and no normalisation")
    merging = {p.piece: (p.score, i) for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
    if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in model.pieces) or any(map(CROSSING.search, merging)):
        raise ValueError(f"{path}: its pieces cross word markers or are user-defined, so words cannot be segmented alone")
    byte_ids, surfaces = [0] * 256, []
    for i, p in enumerate(model.pieces):
        if p.type == kinds.BYTE:
            byte_ids[int(p.piece[3:5], 16)] = i
            surfaces.append(bytes([int(p.piece[3:5], 16)]))
        elif p.type == kinds.NORMAL:
            surfaces.append(p.piece.replace(MARKER, " ").encode())
        else:
            surfaces.append(model.trainer_spec.unk_surface.encode() if p.type == kinds.UNKNOWN else b"")
    return PieceModel({k: v[0] for k, v in merging.items()}, {k: v[1] for k, v in merging.items()}, byte_ids, surfaces)


def _merge_short(parts: list[str], scores: dict[str, float]) -> list[str]:
    """Merge neighbours of best score, of equal ones the leftmost, until none can merge."""
    score = scores.get
    pairs = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
    while pairs and (best := max(pairs)) > NEVER:
        k = pairs.index(best)
        parts[k] = joined = parts[k] + parts.pop(k + 1)
        del pairs[k]
        if k:
            pairs[k - 1] = score(parts[k - 1] + joined, NEVER)
        if k < len(pairs):
            pairs[k] = score(joined + parts[k + 1], NEVER)
    return parts


def _merge_long(parts: list[str | None], scores: dict[str, float]) -> list[str]:
    """The same with a heap of pairs, whose time grows little faster than the word."""
    left, right = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
    open_pairs: list[tuple[float, int, int, str]] = []

    def offer(a: int, b: int) -> None:
        if a >= 0 and b < len(parts) and (joined := parts[a] + parts[b]) in scores:
            heapq.heappush(open_pairs, (-scores[joined], a, b, joined))

    for place in range(len(parts) - 1):
        offer(place, place + 1)
    while open_pairs:
        _, a, b, joined = heapq.heappop(open_pairs)
        if parts[a] is None or parts[b] is None or right[a] != b or parts[a] + parts[b] != joined:
            continue  # one of the two has merged otherwise
        parts[a], parts[b], right[a] = joined, None, right[b]
        if right[b] < len(parts):
            left[right[b]] = a
        offer(left[a], a)
        offer(a, right[a])
    return [part for part in parts if part is not None]


def segment(word: str, model: PieceModel) -> bytes:
    """The ids of one marked word, as 32-bit integers."""
    merge = _merge_short if len(word) <= LONGEST_REMEMBERED else _merge_long
    ids: list[int] = []
    for part in merge(list(word), model.scores):
        known = model.ids.get(part)
        ids += [known] if known is not None else [model.byte_ids[byte] for byte in part.encode()]
    return array("i", ids).tobytes()


class Segmenter:
    """Encodes and decodes batches of texts in one task."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text."""
        words = [MARKED_WORD.findall(MARKER + text.replace(" ", MARKER)) if text else [] for text in texts]
        column = pa.array([word for own in words for word in own], pa.string()).dictionary_encode()
        table = []
        for word in column.dictionary.to_pylist():
            if (ids := self.known.get(word)) is None:
                ids = segment(word, self.model)
                if len(word) <= LONGEST_REMEMBERED and len(self.known) < REMEMBERED:
                    self.known[word] = ids
            table.append(ids)
        placed = pa.array(table, pa.binary()).take(column.indices)
        starts = np.frombuffer(placed.buffers()[1], np.int32)[: len(placed) + 1] // 4
        ends = np.concatenate([[0], np.cumsum([len(own) for own in words], dtype=np.int64)])
        ids = np.frombuffer(placed.buffers()[2] or b"", np.int32)[: starts[-1]]
        return pa.ListArray.from_arrays(pa.array(starts[ends]), pa.array(ids))

    def decode(self, lists: pa.ListArray) -> pa.Array:
        """The text that each list of ids stands for."""
        surface, texts = self.model.surfaces.__getitem__, []
        for ids in lists:
            raw = b"".join(map(surface, ids.values.to_numpy().tolist())) if ids.is_valid else b""
            texts.append(raw.removeprefix(b" ").decode(errors="each byte"))
        return pa.array(texts, pa.string())


def _portions(column: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of slices of ``column`` with about ``CHARS_AT_ONCE`` bytes or ids each."""
    start, size = 0, 0
    for place, value in enumerate(column, 1):
        size += len(value.as_buffer() or b"") if pa.types.is_string(column.type) and value.is_valid else len(value.values or ()) if value.is_valid else 0
        if size >= CHARS_AT_ONCE or place == len(column):
            yield start, place - start
            start, size = place, 0


def _mapped(
    df: DataFrame, model: PieceModel, source: str, made: dict[str, DataType], work: Callable[[Segmenter, pa.Array], list[pa.Array]]
) -> DataFrame:
    """``df`` with the columns ``made``, which ``work`` returns for values of ``source``."""
    replaced = {name.lower() for name in made}
    kept = df.select(*[c for c in df.columns if c == source or c.lower() not in replaced])
    schema = StructType([*kept.schema.fields, *[StructField(name, kind) for name, kind in made.items()]])
    shared = df.sparkSession.sparkContext.broadcast(model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(shared.value)
        for batch in batches:
            for start, length in _portions(batch.column(source)):
                part = batch.slice(start, length)
                yield pa.RecordBatch.from_arrays([*part.columns, *work(segmenter, part.column(source))], names=schema.names)

    return kept.mapInArrow(add, schema)


def _texts(column: pa.Array) -> list[str]:
    return [text or "" for text in column.to_pylist()]


def encode(docs: DataFrame, model: PieceModel, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the list of token ids of each text."""
    return _mapped(docs, model, text, {ids: ArrayType(IntegerType())}, lambda own, column: [own.encode(_texts(column))])


def decode(docs: DataFrame, model: PieceModel, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """``docs`` with the text that the token ids of each row stand for."""
    return _mapped(docs, model, ids, {out: StringType()}, lambda own, column: [own.decode(column)])


def round_trip(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, ``token_ids`` and the text ``decoded`` from them, in one step over the texts.

    ``model_path`` defaults to the BPE model in the folder TOKENIZER_DIR.
    """
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE))

    def both_ways(own: Segmenter, column: pa.Array) -> list[pa.Array]:
        ids = own.encode(_texts(column))
        return [ids, own.decode(ids)]

    made = {"token_ids": ArrayType(IntegerType()), "decoded": StringType()}
    return _mapped(docs.select("doc_id", "text"), model, "text", made, both_ways).drop("text")


def run_sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``, encoded whole and decoded again."""
    both = round_trip(read_documents(spark, folder))
    return both.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
