"""Fill-in-the-middle texts, cut at unit boundaries found with a wavelet matrix.

A text is cut into prefix, middle and suffix, and rearranged so that a model
reads both sides before the middle. Cuts fall between whole units: lines,
sentences or words. Each character has a class (line end, sentence end, blank
or other), and a wavelet matrix over the classes counts those of any class
before any place. The sum of such counts is the number of units that end
before a place, and bisection on it finds where the n-th unit ends.

Draws depend on the seed and the id alone, so reruns agree. A text that holds
one of the markers stays as it is, so every output can be turned back.

Defined results: a null text is empty; an empty text stays plain; a null id
draws like an empty one; equal rows give equal outputs; input columns named
like an output column are replaced by it; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from repopulse.llm.common import free_name, read_documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
OTHER, BLANK, STOP, LINE_END = range(4)
#: The classes after which a unit ends.
UNITS = {"line": (LINE_END,), "sentence": (STOP, LINE_END), "word": (BLANK, LINE_END)}
#: The class of each ASCII character; all others share the last entry.
CLASSES = np.full(129, OTHER, np.uint8)
CLASSES[[ord(c) for c in " \t\x0b\x0c\r"]] = BLANK
CLASSES[[ord(c) for c in ".!?"]] = STOP
CLASSES[ord("\n")] = LINE_END

MADE = {"fim_text": StringType(), "form": StringType(), "n_units": LongType(), "prefix_chars": LongType(), "middle_chars": LongType()}
#: Characters of output handed back at a time, which bounds a task's memory.
CHARS_AT_ONCE = 4_000_000


class WaveletMatrix:
    """A sequence of two-bit classes, stored as one row of packed bits for each bit."""

    def __init__(self, classes: np.ndarray):
        self.levels = []
        for shift in (1, 0):
            bits = (classes >> shift) & 1
            packed = np.zeros(len(bits) // 64 * 8 + 8, np.uint8)
            packed[: -(-len(bits) // 8)] = np.packbits(bits, bitorder="little")
            words = packed.view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
            self.levels.append((words, before, len(bits) - int(before[-1])))
            classes = np.concatenate([classes[bits == 0], classes[bits == 1]])

    def rank(self, kind: int, end: int) -> int:
        """How many of the first ``end`` characters are of class ``kind``."""
        start = 0
        for shift, (words, before, zeros) in zip((1, 0), self.levels, strict=True):
            low, high = (int(before[i >> 6]) + (int(words[i >> 6]) & ((1 << (i & 63)) - 1)).bit_count() for i in (start, end))
            start, end = (zeros + low, zeros + high) if kind >> shift & 1 else (start - low, end - high)
        return end - start


class Units:
    """Where the units of one text end."""

    def __init__(self, text: str, kinds: tuple[int, ...]):
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        self.matrix, self.kinds, self.length = WaveletMatrix(CLASSES[np.minimum(codes, 128)]), kinds, len(codes)
        ended = self.ended_by(self.length)
        self.count = ended + int(self.length > 0 and self.ended_by(self.length - 1) == ended)

    def ended_by(self, place: int) -> int:
        """How many units end within the first ``place`` characters."""
        return sum(self.matrix.rank(kind, place) for kind in self.kinds)

    def end_of(self, units: int) -> int:
        """The number of characters in the first ``units`` units."""
        return min(bisect_left(range(self.length + 1), units, key=self.ended_by), self.length)


def rearrange(text: str, draws: list[int], kinds: tuple[int, ...], rate: int, suffix_first: int) -> tuple:
    """The output, its form, the number of units, and the characters in prefix and middle."""
    units = Units(text, kinds)
    marked = any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE))
    if not text or marked or draws[2] % 100 >= rate:
        return text, "plain", units.count, None, None
    start, end = (units.end_of(n) for n in sorted(draw % (units.count + 1) for draw in draws[:2]))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if draws[3] % 100 < suffix_first:
        return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}", "spm", units.count, start, end - start
    return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}", "psm", units.count, start, end - start


def transform(docs: DataFrame, unit: str = "line", rate: int = 100, suffix_first: int = 50, seed: int = 7) -> DataFrame:
    """``docs`` with ``fim_text``, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars``.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of those with the
    suffix in front (form ``spm``), the others with the prefix in front (``psm``).
    """
    kinds = UNITS[unit]
    kept = docs.select(*[c for c in docs.columns if c == "text" or c.lower() not in MADE])
    own_columns, draws = kept.columns, free_name(kept, "_draws")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(docs["doc_id"].cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    schema = StructType([*kept.schema.fields, *[StructField(name, kind) for name, kind in MADE.items()]])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, at, rows, size = batch.select(own_columns), 0, [], 0
            values = zip(batch.column("text"), batch.column(draws), strict=True)
            for place, (text, row) in enumerate(values, 1):
                rows.append(rearrange(text.as_py() or "", row.as_py(), kinds, rate, suffix_first))
                size += len(rows[-1][0])
                if size >= CHARS_AT_ONCE or place == len(batch):
                    kinds_of = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
                    made = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds_of, strict=True)]
                    yield pa.RecordBatch.from_arrays([*own.slice(at, len(rows)).columns, *made], names=schema.names)
                    at, rows, size = place, [], 0

    return kept.withColumn(draws, F.array(*drawn)).mapInArrow(cut, schema)


def restore(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, "|".join(rf"\Q{marker}\E" for marker in (PREFIX, SUFFIX, MIDDLE)))
    part = lambda k: F.get(parts, F.lit(k))
    psm, spm = F.concat(part(1), part(3), part(2)), F.concat(part(2), part(3), part(1))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder``, cut between lines, with digests of the output and of the text restored from it."""
    made = transform(read_documents(spark, folder).select("doc_id", "text"))
    return made.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("fim_text", 256).alias("output_sha256"),
        F.sha2(restore(F.col("fim_text"), F.col("form")), 256).alias("restored_sha256"),
    )
