"""Repeated passages by content-defined chunks.

A gear hash rolls over each text and cuts it where the last bytes hash to less
than at all places around, so chunks follow the content: after an insertion the
same cuts return. Least places lie more evenly than places that hash to a
pattern, so a passage that only two texts share holds whole chunks, too.
Chunks with equal digests are one chunk; the first copy in document order stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from promolens.llm.frames import join_side
from promolens.llm.texts import text_blocks, window_sums

#: Random value per byte; each step shifts the hash by two bits, so it covers the last 16 bytes.
GEAR = np.random.default_rng(7).integers(0, 1 << 32, 256, np.uint32)
REACH = 16
#: A cut where no hash is less among so many places before and after; chunks are twice as long on average.
AROUND = 20
#: The greatest chunk in bytes.
MOST = 128
#: Bytes of adjoining repeated chunks that make a passage; shorter repeats are phrases, unless they are whole texts.
PASSAGE = 96


def _least_places(hashes: np.ndarray) -> np.ndarray:
    """Places with no lesser hash within ``AROUND`` places."""
    n = len(hashes) - 2 * AROUND
    if n <= 0:
        return np.empty(0, np.int64)
    least, span = hashes, 1
    while span < 2 * AROUND + 1:
        step = min(span, 2 * AROUND + 1 - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    return np.flatnonzero(hashes[AROUND:AROUND + n] == least) + AROUND


def _thinned(found: np.ndarray) -> np.ndarray:
    """Where a text repeats a few bytes, equal places follow each other closely: keep one in so many that chunks aren't short."""
    gaps = np.diff(found, prepend=-MOST)
    starts = np.flatnonzero(gaps > AROUND)
    sizes = np.diff(np.append(starts, len(found)))
    place = np.arange(len(found)) - np.repeat(starts, sizes)
    period = np.repeat(np.append(gaps, MOST)[starts + 1], sizes)
    return found[place % (AROUND // period + 1) == 0]


def cuts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Chunk starts of a block of texts, the block's end last. Characters stay whole."""
    found = _least_places(window_sums(GEAR[data], 4, REACH))
    row = np.searchsorted(offsets, found, "right") - 1
    found = _thinned(found[(found - AROUND >= offsets[row]) & (found + AROUND + REACH <= offsets[row + 1])]) + REACH
    edges = np.union1d(found, offsets)
    more = np.maximum(np.diff(edges) - 1, 0) // MOST
    within = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    edges = np.union1d(edges, np.repeat(edges[:-1], more) + within * MOST)
    for _ in range(3):
        inside = np.append(data, np.uint8(0))[edges] & 0xC0 == 0x80
        edges = edges + inside
    return np.unique(edges)


def chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passage: int = PASSAGE) -> DataFrame:
    """All chunks: ``id``, ``start``, ``end`` (bytes, end exclusive), a 16-byte ``digest`` and ``whole``.

    A text under ``passage`` bytes is one chunk, with ``whole`` true and a
    digest that only equal whole texts have.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_blocks(batch.column(1)):
                edges = cuts(offsets, data)
                row = np.searchsorted(offsets, edges[:-1], "right") - 1
                whole = np.diff(offsets)[row] < passage
                kept = ~whole | (edges[:-1] == offsets[row])
                edges, row, whole = np.append(edges[:-1][kept], edges[-1]), row[kept], whole[kept]
                raw, ends = data.tobytes(), edges.tolist()
                digests = [xxh3_128_digest(raw[a:b], seed=w) for a, b, w in zip(ends, ends[1:], whole.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(first + row)), pa.array((edges[:-1] - offsets[row]).astype(np.int32)),
                     pa.array((edges[1:] - offsets[row]).astype(np.int32)), pa.array(digests, pa.binary()), pa.array(whole)],
                    ["id", "start", "end", "digest", "whole"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        task, "id long, start int, end int, digest binary, whole boolean")


def joined(spans: Column) -> Column:
    """Spans in order, with those that adjoin merged."""
    last = F.size(spans) - 1
    first = F.filter(spans, lambda s, k: (k == 0) | (F.get(spans, k - 1)["end"] != s["start"]))
    final = F.filter(spans, lambda s, k: (k == last) | (F.get(spans, k + 1)["start"] != s["end"]))
    return F.zip_with(first, final, lambda a, b: F.struct(a["start"].alias("start"), b["end"].alias("end")))


def repeated_chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", passage: int = PASSAGE) -> DataFrame:
    """Per document with repeated passages: where they are and which chunks to remove.

    Returns ``id``, ``repeated`` (runs of at least ``passage`` bytes whose
    chunks all have a copy somewhere, and shorter texts that have a whole copy) and ``removed`` (the chunks among them
    with an earlier copy, by id and place, merged where they adjoin); both are
    arrays of ``start`` and ``end`` in bytes. Documents without a repeated
    passage have no row. Null and empty texts have no chunks. Rows with equal
    ids count as one document, so their equal chunks at one place stay.
    """
    every = chunks(docs, id_col, text_col, passage)
    first = every.groupBy("digest").agg(F.min(F.struct("id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    spans = every.join(join_side(first), "digest").select("id", F.struct("start", "end").alias("span"), (F.struct("id", "start") != F.col("first")).alias("later"), "whole")
    found = spans.groupBy("id").agg(F.array_sort(F.collect_set("span")).alias("all"),
                                    F.array_sort(F.collect_set(F.when(F.col("later"), F.col("span")))).alias("later"),
                                    F.collect_set(F.when(F.col("whole"), F.col("span"))).alias("whole"))
    long = lambda s: (s["end"] - s["start"] >= passage) | F.array_contains("whole", s)
    found = found.select("id", F.filter(joined(F.col("all")), long).alias("repeated"), "later").where("size(repeated) > 0")
    inside = lambda s: F.exists("repeated", lambda r: (r["start"] <= s["start"]) & (s["end"] <= r["end"]))
    return found.withColumn("later", F.filter("later", inside)).select("id", "repeated", joined(F.col("later")).alias("removed"))


def without_spans(text: Column, spans: Column) -> Column:
    """Column expression: the text without the given byte spans (in order, apart from each other)."""
    raw = F.encode(text, "UTF-8")
    start = F.struct(F.lit(b"").alias("kept"), F.lit(0).alias("at"))
    cut = F.aggregate(spans, start, lambda seen, s: F.struct(
        F.concat(seen["kept"], F.substring(raw, seen["at"] + 1, s["start"] - seen["at"])).alias("kept"), s["end"].alias("at")))
    return F.transform(F.array(cut), lambda c: F.decode(F.concat(c["kept"], F.substring(raw, c["at"] + 1, F.octet_length(raw))), "UTF-8"))[0]
