"""Language identification with a small byte convolutional network.

Texts are cut into windows of fixed length. Filters of several widths slide
over a window's bytes, each keeps its highest response, and a softmax layer
turns the responses into languages. A filter holds a weight per byte value and
place, so a response is a sum of table lookups. A text's answer is the mean
over all its windows, so whole texts count, however long.

The network is trained in numpy on the Spark driver. Each labelled document
offers one window, and windows that are the same count once, so many copies of
a text weigh as one. Of every language about ``LANGUAGE_ROWS`` windows are
taken, or all if it has fewer; these are repeated up to ``LEAST_ROWS``, so that
a rare language is learnt too. Ids and sources are no inputs.

Defined results: a text that is null or has no letter is ``und`` with score 0,
and so is every text if no labelled document is there to learn from; repeated
rows are judged alike; a null id is never held out and never learnt from.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from repopulse.llm.common import read_documents
from repopulse.session import staged

#: Distinct windows to learn from, and how many rows a language has at least once its windows are repeated.
LANGUAGE_ROWS = 1_000
LEAST_ROWS = 100
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EPOCHS = 12
TOGETHER = 256
UNKNOWN = "und"


def windows(text: str) -> np.ndarray:
    """The bytes of ``text``, A-Z lowered, as rows of fixed length filled up with blanks."""
    raw = text.encode().lower()
    raw += b" " * (-len(raw) % WINDOW)
    return np.frombuffer(raw, np.uint8).reshape(-1, WINDOW)


@dataclass
class ByteNetwork:
    """Filter tables by width (place, byte, filter) and the softmax layer."""

    languages: list[str]
    tables: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def start(cls, languages: list[str]) -> ByteNetwork:
        draw = np.random.default_rng(7)
        tables = [draw.normal(0, 0.1, (width, 256, FILTERS)).astype(np.float32) for width in WIDTHS]
        shape = (FILTERS * len(WIDTHS), len(languages))
        return cls(languages, tables, draw.normal(0, 0.1, shape).astype(np.float32), np.zeros(shape[1], np.float32))

    def respond(self, rows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The highest response of every filter, and where it lies."""
        highest, places = [], []
        for table in self.tables:
            span = rows.shape[1] - len(table) + 1
            total = table[0][rows[:, :span]]
            for k in range(1, len(table)):
                total += table[k][rows[:, k : k + span]]
            places.append(total.argmax(1))
            highest.append(np.take_along_axis(total, places[-1][:, None], 1)[:, 0])
        return np.concatenate(highest, 1), places

    def odds(self, features: np.ndarray) -> np.ndarray:
        logits = np.maximum(features, 0) @ self.weights + self.bias
        grown = np.exp(logits - logits.max(1, keepdims=True))
        return grown / grown.sum(1, keepdims=True)

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window."""
        parts = [self.odds(self.respond(rows[k : k + TOGETHER])[0]) for k in range(0, len(rows), TOGETHER)]
        return np.concatenate(parts)


def train(rows: np.ndarray, languages: list[str], answers: np.ndarray) -> ByteNetwork:
    """Fit a network to labelled windows by stochastic gradient descent with Adam steps."""
    net, draw = ByteNetwork.start(languages), np.random.default_rng(11)
    params = [*net.tables, net.weights, net.bias]
    means, squares, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for _ in range(EPOCHS):
        for pick in np.array_split(draw.permutation(len(rows)), -(-len(rows) // 64)):
            features, places = net.respond(rows[pick])
            error = net.odds(features)
            error[np.arange(len(pick)), answers[pick]] -= 1
            error /= len(pick)
            back = (error @ net.weights.T) * (features > 0)
            slopes = []
            for width, table in enumerate(net.tables):
                slope = np.zeros_like(table)
                part = back[:, width * FILTERS : (width + 1) * FILTERS]
                for k in range(len(table)):
                    seen = np.take_along_axis(rows[pick], places[width] + k, 1)
                    np.add.at(slope[k], (seen, np.arange(FILTERS)), part)
                slopes.append(slope)
            slopes += [np.maximum(features, 0).T @ error, error.sum(0)]
            step += 1
            for p, g, m, s in zip(params, slopes, means, squares, strict=True):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return net


def training_rows(labelled: DataFrame, wanted: int = LANGUAGE_ROWS) -> list[Row]:
    """(part, lang): about ``wanted`` distinct windows of each language of ``labelled`` (text, lang).

    Windows are drawn by hash, each with the odds that its language's count gives, so no language
    has to be ordered in one place.
    """
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - WINDOW, F.lit(1))) + 1
    part = F.substring("text", start.cast("int"), F.lit(WINDOW))
    known = labelled.where("lang is not null and text rlike '\\\\p{L}'").select(part.alias("part"), "lang")
    distinct = staged(known.distinct(), "windows")
    counts = distinct.groupBy("lang").agg(F.count("*").alias("n"))
    odds = {r.lang: wanted / r.n for r in counts.collect() if r.n > wanted}
    share = F.pmod(F.xxhash64("part", "lang"), F.lit(2**32)) / 2**32
    limits = F.create_map(*[F.lit(x) for pair in odds.items() for x in pair]) if odds else None
    drawn = distinct if limits is None else distinct.where(share < F.coalesce(limits[F.col("lang")], F.lit(1.0)))
    return sorted(drawn.collect(), key=lambda r: (r.lang, r.part))


def fit(labelled: DataFrame) -> ByteNetwork | None:
    """A network trained on windows of every language of ``labelled`` (text, lang)."""
    sample = training_rows(labelled)
    if not sample:
        return None
    count = Counter(r.lang for r in sample)
    languages = sorted(count)
    answers = np.array([languages.index(r.lang) for r in sample])
    times = np.array([-(-LEAST_ROWS // count[r.lang]) for r in sample])
    rows = np.stack([windows(r.part)[0] for r in sample])
    return train(np.repeat(rows, times, axis=0), languages, np.repeat(answers, times))


def _has_letter(text: str) -> bool:
    return bool(re.search("[A-Za-z]", text)) or any(map(str.isalpha, text))


def identify(docs: DataFrame, net: ByteNetwork | None) -> DataFrame:
    """``docs`` (all its columns but clashing ones) with ``lang_pred`` and ``score``."""
    kept = docs.select(*[c for c in docs.columns if c.lower() not in ("lang_pred", "score")])
    schema = StructType(
        [*kept.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())]
    )
    shared = docs.sparkSession.sparkContext.broadcast(net)

    def judge(text: str | None) -> tuple[str, float]:
        if text is None or shared.value is None or not _has_letter(text):
            return UNKNOWN, 0.0
        odds = shared.value.predict(windows(text)).mean(0, dtype=float)
        return shared.value.languages[odds.argmax()], float(min(1.0, odds.max()))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [judge(text) for text in batch.column("text").to_pylist()]
            columns = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=schema.names)

    return kept.mapInArrow(add, schema)


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of ``folder`` with its predicted language; a quarter is held out of training."""
    docs = read_documents(spark, folder)
    quarter = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    net = fit(docs.where(quarter != 2).select("text", "lang"))
    rows = docs.select("doc_id", F.coalesce(quarter == 2, F.lit(False)).alias("held_out"), "text")
    return identify(rows, net).select("doc_id", "held_out", "lang_pred", "score")
