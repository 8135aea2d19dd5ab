"""Language identification that follows switches of language inside a text.

Every word gets one score per language from its letter trigrams. The script
of a word narrows the languages it can belong to. A Viterbi pass then labels
the words of a text at the best total score, where each switch of language
costs a fixed penalty, so single odd words don't break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.texts import text_blocks

BUCKETS = 1 << 16
#: First code point of each script range; letters below the first are Latin.
SCRIPTS = (0x0370, 0x0400, 0x0530, 0x0590, 0x0600, 0x0900, 0x0E00, 0x10A0, 0x1100, 0x1E00, 0x1F00, 0x2E80, 0x3040, 0x3100, 0xAC00, 0xD7B0, 0xF900)
SWITCH_PENALTY = 12.0
#: Cost of a language never seen in a word's script, while another was.
WRONG_SCRIPT = 100.0
BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class LanguageModel:
    """``scores``: per trigram bucket and language; ``scripts``: languages seen per script range."""

    languages: tuple[str, ...]
    scores: np.ndarray
    scripts: np.ndarray


@cache
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, 0 for all other characters."""
    lower = (ord(c.lower()) if c.isalpha() and len(c.lower()) == 1 else ord(c) * c.isalpha() for c in map(chr, range(0x110000)))
    return np.fromiter(lower, np.uint32, 0x110000)


def _words(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Letter positions, their trigram buckets, word starts among them, the words' scripts, and first word of each text."""
    chars = _letters()[np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)]
    firsts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    padded = np.concatenate(([0], chars, [0])).astype(np.uint32)
    before, after = padded[:-2].copy(), padded[2:].copy()
    inner = firsts[:-1][firsts[:-1] < len(chars)]
    before[inner] = 0
    after[inner[inner > 0] - 1] = 0
    at = np.flatnonzero(chars)
    here, before, after = chars[at], before[at], after[at]
    grams = before * np.uint32(0x9E3779B1) + here * np.uint32(0x85EBCA6B) + after * np.uint32(0xC2B2AE35)
    grams = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    starts = np.flatnonzero(before == 0)
    scripts = np.searchsorted(np.array(SCRIPTS, np.uint32), here[starts], "right")
    return at, grams, starts, scripts, np.searchsorted(at[starts], firsts), firsts


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_docs: int = 4000) -> LanguageModel:
    """Learn trigram scores per language from about ``max_docs`` texts of each language.

    Rows without text or language teach nothing. Texts are drawn by a hash of
    their content, so reruns agree.
    """
    docs = docs.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        "text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = tuple(sorted(sizes))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros((len(SCRIPTS) + 1, 0), bool))
    share = F.create_map(*(F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, max_docs / n))))
    some = docs.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((len(languages), BUCKETS + len(SCRIPTS) + 1), np.int64)
        for batch in batches:
            which = np.array([languages.index(x) for x in batch.column(1).to_pylist()])
            for row, offsets, data in text_blocks(batch.column(0)):
                _, grams, starts, scripts, first, _ = _words(offsets, data)
                lang = np.repeat(which[row:row + len(first) - 1], np.diff(first))
                spans = np.diff(np.append(starts, len(grams)))
                np.add.at(seen, (np.repeat(lang, spans), grams), 1)
                np.add.at(seen, (lang, BUCKETS + scripts), 1)
        lang, bucket = np.nonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(lang, pa.int32()), pa.array(bucket, pa.int32()), pa.array(seen[lang, bucket])], ["lang", "bucket", "n"])

    seen = np.zeros((BUCKETS + len(SCRIPTS) + 1, len(languages)))
    for r in some.select("text", "lang").mapInArrow(task, "lang int, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n")).collect():
        seen[r[1], r[0]] = r[2]
    scores = np.log((seen[:BUCKETS] + 0.5) / (seen[:BUCKETS].sum(axis=0) + 0.5 * BUCKETS))
    scores -= scores.mean(axis=1, keepdims=True)
    return LanguageModel(languages, scores.astype(np.float32), seen[BUCKETS:] > 0.001 * seen[BUCKETS:].sum(axis=0))


def best_labels(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the words of many texts at once.

    ``scores``: per word and language; text ``k`` has the words
    ``first[k]:first[k + 1]``. All texts advance together, longest first.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = first[:-1][order], sizes[order]
    still = np.searchsorted(-sizes, -np.arange(sizes[0] + 1 if len(sizes) else 1), "left")  # texts with more than t words
    total = np.zeros((len(starts), scores.shape[1]), np.float32)
    come = np.zeros(scores.shape, np.min_scalar_type(scores.shape[1]))
    own = np.arange(scores.shape[1], dtype=come.dtype)
    for t in range(len(still) - 1):
        n = still[t]
        now, at = total[:n], starts[:n] + t
        if t:
            lead = now.argmax(axis=1)
            jump = now[np.arange(n), lead][:, None] - np.float32(penalty)
            come[at] = np.where(jump > now, lead[:, None], own)
            np.maximum(now, jump, out=now)
        now += scores[at]
        now -= now.max(axis=1, keepdims=True)
    labels = np.zeros(len(scores), come.dtype)
    state = total.argmax(axis=1)
    for t in range(len(still) - 2, -1, -1):
        n = still[t]
        at = starts[:n] + t
        labels[at] = state[:n]
        state[:n] = come[at, state[:n]]
    return labels


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str | Column = "doc_id", text_col: str = "text",
                       penalty: float = SWITCH_PENALTY) -> DataFrame:
    """Language and spans of every text.

    Returns ``id``, ``lang`` (the language with most letters; ``und`` for a null
    text or one without letters, or if the model knows no language), ``score``
    (that language's share of the letters, 0 for ``und``) and ``spans``
    (``start``, ``end`` in characters, end exclusive, and ``lang``). One row per
    input row, repeated rows included; other columns aren't read.
    """
    names = pa.array([*model.languages, "und"], pa.string())

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(1), BLOCK_BYTES):
                yield label(batch.column(0).slice(row, len(offsets) - 1), offsets, data)

    def label(ids: pa.Array, offsets: np.ndarray, data: np.ndarray) -> pa.RecordBatch:
        at, grams, starts, scripts, first, firsts = _words(offsets, data)
        docs, known = len(ids), len(model.languages)
        if not len(starts) or not known:
            first, starts = np.zeros(docs + 1, np.int64), starts[:0]
        sizes = np.diff(np.append(starts, len(at))) if len(starts) else np.zeros(0, np.int64)
        scores = np.empty((len(starts), known), np.float32)
        for k in range(known if len(starts) else 0):
            scores[:, k] = np.add.reduceat(model.scores[:, k][grams], starts)
        if len(starts):
            allowed = model.scripts[scripts]
            scores -= WRONG_SCRIPT * (~allowed & allowed.any(axis=1, keepdims=True))
        labels = best_labels(scores, first, penalty).astype(np.int64) if len(starts) else np.zeros(0, np.int64)
        text = np.repeat(np.arange(docs), np.diff(first))
        letters = np.bincount(text * (known + 1) + labels, sizes, docs * (known + 1)).reshape(docs, known + 1)
        total = letters.sum(axis=1)
        best = np.where(total > 0, letters.argmax(axis=1), known)
        new = np.flatnonzero(np.diff(text, prepend=-1) | np.diff(labels, prepend=-1)) if len(text) else text
        last = np.append(new[1:], len(text))[:len(new)] - 1
        spans = pa.StructArray.from_arrays(
            [pa.array((at[starts[new]] - firsts[text[new]]).astype(np.int32)),
             pa.array((at[starts[last] + sizes[last] - 1] + 1 - firsts[text[last]]).astype(np.int32)), names.take(pa.array(labels[new]))],
            ["start", "end", "lang"])
        lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text[new], np.arange(docs + 1)).astype(np.int32)), spans)
        score = letters.max(axis=1) / np.maximum(total, 1)
        return pa.RecordBatch.from_arrays([ids, names.take(pa.array(best)), pa.array(score), lists], ["id", "lang", "score", "spans"])

    ids = F.col(id_col) if isinstance(id_col, str) else id_col
    return docs.select(ids.cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        task, "id long, lang string, score double, spans array<struct<start:int,end:int,lang:string>>")
