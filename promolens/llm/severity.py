"""Severity grades of texts by cumulative-link ordinal regression.

One weight per hashed word serves all grades; ordered thresholds cut the score
into grades. The model gives the chance of every grade, and from it the
expected severity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.texts import text_blocks, word_hashes

BITS = 20
#: Labelled texts that a model is fitted to at most, about.
SAMPLE = 8000
#: Words enter the model if their grade stands out by this many standard errors, in this many texts at least.
STANDS_OUT, LEAST_TEXTS = 5.0, 5
STEPS, RATE, DECAY = 400, 0.3, 1e-4


@dataclass(frozen=True)
class SeverityModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, score: np.ndarray) -> np.ndarray:
        """Chance of each grade per score."""
        upto = 1 / (1 + np.exp(np.clip(score[:, None] - self.thresholds, -50, 50)))
        return np.diff(upto, axis=1, prepend=0.0, append=1.0)


def _buckets(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, number of rows, and the distinct words (hash buckets) of each text with the text they stand in."""
    for first, offsets, data in text_blocks(column):
        words, text = word_hashes(offsets, data)
        seen = np.unique(text << BITS | (words >> np.uint64(64 - BITS)).astype(np.int64))
        yield first, len(offsets) - 1, seen >> BITS, seen & (1 << BITS) - 1


def fit_severity(labelled: DataFrame, text_col: str = "text", grade_col: str = "grade", sample: int = SAMPLE) -> SeverityModel:
    """Fit to about ``sample`` labelled texts; grades are integers from 0 up. Rows without text or grade teach nothing."""
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(grade_col).cast("int").alias("grade")).where("text is not null and grade >= 0")
    share = min(1.0, sample / max(rows.count(), 1))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, text, bucket in _buckets(batch.column(0)):
                ends = np.searchsorted(text, np.arange(n + 1)).astype(np.int32)
                words = pa.ListArray.from_arrays(pa.array(ends), pa.array(bucket.astype(np.int32)))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, n), words], ["grade", "words"])

    some = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).mapInArrow(task, "grade int, words array<int>").toArrow()
    grades = some.column("grade").to_numpy()
    words = some.column("words").combine_chunks()
    words = words.combine_chunks() if isinstance(words, pa.ChunkedArray) else words
    return _fitted(grades, np.repeat(np.arange(len(grades)), np.diff(words.offsets.to_numpy())), words.flatten().to_numpy())


def _fitted(grades: np.ndarray, text: np.ndarray, word: np.ndarray) -> SeverityModel:
    levels = int(grades.max()) + 1 if len(grades) else 1
    weights = np.zeros(1 << BITS, np.float32)
    if levels < 2:
        return SeverityModel(weights, np.zeros(0))
    n = np.bincount(word, minlength=1 << BITS)
    apart = np.bincount(word, grades[text] - grades.mean(), 1 << BITS) / np.sqrt(np.maximum(n, 1) * grades.var() + 1e-9)
    chosen = np.flatnonzero((n >= LEAST_TEXTS) & (np.abs(apart) >= STANDS_OUT))
    known = np.isin(word, chosen)
    text, word = text[known], np.searchsorted(chosen, word[known])
    shares = np.cumsum(np.bincount(grades, minlength=levels) + 1.0)[:-1] / (len(grades) + levels)
    w, cut = np.zeros(len(chosen)), np.log(shares / (1 - shares))
    push_w, push_cut = np.full(len(w), 1e-6), np.full(len(cut), 1e-6)
    row = np.arange(len(grades))
    for _ in range(STEPS):
        score = np.bincount(text, w[word], len(grades))
        upto = 1 / (1 + np.exp(np.clip(score[:, None] - cut, -50, 50)))
        edges = np.hstack([np.zeros((len(row), 1)), upto, np.ones((len(row), 1))])
        slope = edges * (1 - edges)
        chance = np.maximum(edges[row, grades + 1] - edges[row, grades], 1e-9)
        high, low = slope[row, grades + 1] / chance, slope[row, grades] / chance
        to_w = np.bincount(word, (high - low)[text], len(w)) / len(row) + DECAY * w
        to_cut = (np.bincount(grades, low, levels)[1:] - np.bincount(grades, high, levels)[:-1]) / len(row)
        push_w += to_w ** 2
        push_cut += to_cut ** 2
        w -= RATE * to_w / np.sqrt(push_w)
        cut = np.maximum.accumulate(cut - RATE * to_cut / np.sqrt(push_cut))
    weights[chosen] = w
    return SeverityModel(weights, cut)


def grade_severity(docs: DataFrame, model: SeverityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``severity`` (expected grade), ``grade`` (the most likely) and ``flagged`` (grade 0 is less likely than not) of every text.

    Null and empty texts are graded as texts without words. One row per input
    row; columns other than id and text aren't read.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, n, text, bucket in _buckets(batch.column(1)):
                chances = model.chances(np.bincount(text, model.weights[bucket], n))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, n), pa.array(chances @ np.arange(chances.shape[1], dtype=float)),
                     pa.array(chances.argmax(axis=1).astype(np.int32)), pa.array(chances[:, 0] < 0.5)], ["id", "severity", "grade", "flagged"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        task, "id long, severity double, grade int, flagged boolean")
