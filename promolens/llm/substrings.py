"""Remove every long substring that occurs more than once, byte-exact.

Each text is covered by windows of ``LENGTH`` bytes. Neighbouring windows with
the same minimiser (the least-hashed short run inside them) form a segment, and
equal windows always lie in segments with the same minimiser. So segments whose
minimiser is unique are done, equal segments are repeats as a whole, and only
distinct segments that share a minimiser are compared byte by byte.

That comparison builds the order of all their suffixes by columns: every round
inserts one more symbol of each segment in front, the symbols standing there in
the order so far are the collection's Burrows-Wheeler transform, and a stable
sort by them gives the next order with its common prefixes. Segments are aligned
at the minimiser, so equal windows meet in the same round, next to each other
and with a common prefix of at least ``LENGTH``.

A minimiser shared by very many distinct segments is dealt to several tasks,
which then match the digests of their distinct windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from promolens.llm.frames import join_side, saved
from promolens.llm.texts import mixed, packed, text_blocks, unpacked_blocks, window_sums

LENGTH, RUN = 200, 64
#: Windows that can share a minimiser; also the place of the minimiser in an aligned segment, counted from 1.
SPAN = LENGTH - RUN + 1
WIDTH = SPAN - 1 + LENGTH
#: Distinct segments of one minimiser that a task compares at once, about; they take 40 MB.
GROUP = 1 << 15
COLLECTION = 8192
FACTOR = 0x9E3779B97F4A7C15


def _ranks(data: np.ndarray) -> np.ndarray:
    return mixed(window_sums(data.astype(np.uint64) + np.uint64(1), FACTOR, RUN))


def segments(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser of every segment of a block of texts."""
    if len(data) < LENGTH:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    ranks, least, span = _ranks(data), None, 1
    least = ranks
    while span * 2 <= SPAN:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < SPAN:
        least = np.minimum(least[:span - SPAN], least[SPAN - span:])
    change = np.ones(len(least), bool)  # after this window, another segment starts
    change[:-1] = (least[1:] != least[:-1]) | (ranks[:len(least) - 1] == least[:-1])
    whole = np.zeros(len(least) + 1, np.int64)
    long = np.diff(offsets) >= LENGTH
    np.add.at(whole, offsets[:-1][long], 1)
    np.add.at(whole, offsets[1:][long] - LENGTH + 1, -1)
    whole = whole.cumsum()[:-1] > 0
    change[:-1] |= whole[1:] != whole[:-1]
    change[np.clip(offsets[1:] - LENGTH, 0, len(least) - 1)] = True
    last = np.flatnonzero(change)
    first = np.append(0, last[:-1] + 1)
    inside = whole[first]
    return first[inside], (last - first + 1)[inside], least[first[inside]].view(np.int64)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, offsets, data in text_blocks(batch.column(1)):
            at, n, key = segments(offsets, data)
            raw, text = data.tobytes(), np.searchsorted(offsets, at, "right") - 1
            digest = np.fromiter((xxh3_64_intdigest(raw[a:b]) for a, b in zip(at.tolist(), (at + n - 1 + LENGTH).tolist())), np.uint64, len(at))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row + text)), pa.array((at - offsets[text]).astype(np.int32)), pa.array(n.astype(np.int16)),
                 pa.array(key), pa.array(digest.view(np.int64))], ["id", "at", "n", "key", "digest"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch.column(0), *packed(batch.column(1))], ["id", "packed", "size"])


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bytes of the wanted segments, with the minimiser always at the same place and zeros around."""
    for batch in batches:
        for row, offsets, data in unpacked_blocks(batch.column(0), batch.column(1)):
            wanted = batch.column(2).slice(row, len(offsets) - 1)
            part = wanted.flatten()
            text = np.repeat(np.arange(len(wanted)), np.diff(wanted.offsets.to_numpy()))
            at = part.field("at").to_numpy() + offsets[text]
            n = part.field("n").to_numpy().astype(np.int64)
            ranks = _ranks(data)
            for k in range(0, len(part), COLLECTION):
                a, size = at[k:k + COLLECTION, None], n[k:k + COLLECTION, None]
                before = ranks[a + np.arange(SPAN)].argmin(axis=1)
                places = a + before[:, None] - (SPAN - 1) + np.arange(WIDTH)
                own = (places >= a) & (places < a + size - 1 + LENGTH)
                rows = np.where(own, data[np.clip(places, 0, len(data) - 1)], 0).astype(np.uint8)
                some = part.slice(k, COLLECTION)
                ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * WIDTH)
                yield pa.RecordBatch.from_arrays(
                    [*(some.field(c) for c in ("key", "digest", "n", "copied", "parts")), pa.array((SPAN - 1 - before).astype(np.int16)),
                     pa.Array.from_buffers(pa.binary(), len(rows), [None, ends.buffers()[1], pa.py_buffer(rows.tobytes())])],
                    ["key", "digest", "n", "copied", "parts", "first", "text"])


def repeated_windows(texts: np.ndarray, first: np.ndarray, last: np.ndarray, copied: np.ndarray, split: np.ndarray) -> tuple[np.ndarray, np.ndarray, list]:
    """First and last repeated window of each aligned segment, -1 without one.

    Windows of row ``i`` start in the columns ``first[i]`` to ``last[i]``.
    ``copied`` rows stand for several equal segments. For ``split`` rows, also
    lists (row, column, digest) of one row per distinct window.
    """
    columns = np.ascontiguousarray(texts.T)
    order, shared = np.arange(len(texts)), np.zeros(len(texts), np.int32)
    low, high, apart = np.full(len(texts), -1), np.full(len(texts), -1), []
    rolled, factor = np.zeros(len(texts), np.uint64), np.uint64(FACTOR)
    leaves = np.uint64(pow(FACTOR, LENGTH, 1 << 64))
    steps = np.empty(2 * len(texts) - 2, np.int64)
    for column in range(texts.shape[1] - 1, -1, -1):
        transform = columns[column][order]
        moved = transform.argsort(kind="stable")
        transform = transform[moved]
        steps[0::2], steps[1::2] = moved[:-1] + 1, moved[1:] + 1
        between = np.minimum.reduceat(np.append(shared, 0), steps)[0::2] if len(steps) else steps
        shared = np.append(0, np.where(transform[1:] == transform[:-1], between + 1, 0))
        order = order[moved]
        if split.any():
            rolled = rolled * factor + columns[column] + np.uint64(1)
            if column + LENGTH < texts.shape[1]:
                rolled -= (columns[column + LENGTH] + np.uint64(1)) * leaves
        starts = (first[order] <= column) & (column <= last[order])
        if not starts.any():
            continue
        group = np.cumsum(shared < LENGTH) - 1
        many = np.bincount(group, starts * (1 + copied[order])) > 1
        rows = order[starts & many[group]]
        low[rows] = column
        high[rows] = np.where(high[rows] < 0, column, high[rows])
        if split.any():
            rows, group = order[starts & split[order]], group[starts & split[order]]
            rows = rows[np.diff(group, prepend=-1) > 0]
            apart.append((rows, np.full(len(rows), column), mixed(rolled[rows])))
    return low, high, apart


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the segments of whole groups, which arrive sorted by minimiser and part."""
    names, held = ["key", "digest", "low", "high", "window"], None

    def found(rows: pa.Table) -> pa.RecordBatch:
        texts = np.frombuffer(b"".join(rows.column("text").to_pylist()), np.uint8).reshape(len(rows), WIDTH)
        first, n = (rows.column(c).to_numpy().astype(np.int64) for c in ("first", "n"))
        key, digest = rows.column("key").to_numpy(), rows.column("digest").to_numpy()
        split = rows.column("parts").to_numpy() > 1
        low, high, apart = repeated_windows(texts, first, first + n - 1, rows.column("copied").to_numpy(zero_copy_only=False).astype(np.int64), split)
        known = np.flatnonzero(low >= 0)
        row, column, window = (np.concatenate(x) for x in zip(*apart)) if apart else (known[:0], known[:0], np.empty(0, np.uint64))
        every = np.concatenate([known, row])
        nothing = np.concatenate([np.ones(len(known), bool), np.zeros(len(row), bool)])
        return pa.RecordBatch.from_arrays(
            [pa.array(key[every]), pa.array(digest[every]), pa.array((np.concatenate([low[known], column]) - first[every]).astype(np.int32)),
             pa.array((np.concatenate([high[known], column]) - first[every]).astype(np.int32)),
             pa.array(np.concatenate([np.zeros(len(known), np.int64), window.view(np.int64)]), mask=nothing)], names)

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, rows]) if held is not None else rows
        if len(held) >= COLLECTION:
            key, salt = held.column("key").to_numpy(), held.column("salt").to_numpy()
            whole = np.flatnonzero((key != key[-1]) | (salt != salt[-1]))
            if len(whole):
                for k in _groups(key, salt, int(whole[-1]) + 1):
                    yield found(held.slice(*k))
                held = held.slice(int(whole[-1]) + 1)
    if held is not None and len(held):
        for k in _groups(held.column("key").to_numpy(), held.column("salt").to_numpy(), len(held)):
            yield found(held.slice(*k))


def _groups(key: np.ndarray, salt: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Position and length of collections of whole groups, about ``COLLECTION`` rows each."""
    ends = np.append(np.flatnonzero((key[1:size] != key[:size - 1]) | (salt[1:size] != salt[:size - 1])) + 1, size)
    at = 0
    while at < size:
        end = int(ends[min(np.searchsorted(ends, at + COLLECTION), len(ends) - 1)])
        yield at, end - at
        at = end


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        for row, offsets, data in unpacked_blocks(batch.column(1), batch.column(2)):
            kept, spans, raw = [], [], data.tobytes()
            for base, end, found in zip(offsets.tolist(), offsets[1:].tolist(), batch.column(3).slice(row, len(offsets) - 1)):
                runs: list[list[int]] = []
                pairs = found.values if found.is_valid else None
                for start, stop in sorted(zip(*(pairs.field(c).to_pylist() for c in ("start", "end")))) if pairs else ():
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(stop, runs[-1][1])
                    else:
                        runs.append([start, stop])
                edges = [base, *(base + x for r in runs for x in r), end]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in runs])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(kept)), pa.array(np.diff(offsets)), pa.array(spans, kind), pa.array(kept, pa.binary())],
                ["id", "n_bytes", "removed", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove all bytes covered by a substring of ``LENGTH`` bytes that also starts elsewhere, in any document.

    Returns ``id``, ``n_bytes``, ``removed`` (arrays of ``start`` and ``end``
    in bytes, in order and apart) and ``kept`` (the remaining bytes). All copies
    go, the first included. Null texts are empty; a text under ``LENGTH`` bytes
    keeps everything. Ids are unique.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    every = docs.mapInArrow(_cut, "id long, at int, n short, key long, digest long")
    shared = every.groupBy("key").agg(F.count("*").alias("all"), (F.min("digest") != F.max("digest")).alias("differ")).where("all > 1").drop("all")
    rows = saved(every.join(join_side(shared), "key"))
    texts = docs.mapInArrow(_pack, "id long, packed binary, size long")

    kinds = rows.where("differ").groupBy("key", "digest").agg(
        F.min(F.struct("id", "at", "n")).alias("one"), (F.count("*") > 1).alias("copied"))
    kinds = saved(kinds)
    parts = kinds.groupBy("key").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
    wanted = kinds.join(join_side(parts), "key").groupBy(F.col("one.id").alias("id")).agg(F.collect_list(F.struct("key", "digest", "one.at", "one.n", "copied", "parts")).alias("wanted"))
    aligned = texts.join(wanted, "id").select("packed", "size", "wanted").mapInArrow(
        _aligned, "key long, digest long, n short, copied boolean, parts int, first short, text binary")
    aligned = aligned.withColumn("salt", F.pmod("digest", F.col("parts")).cast("int"))
    compared = saved(aligned.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "key", "salt").sortWithinPartitions("key", "salt").mapInArrow(
        _compared, "key long, digest long, low int, high int, window long"))
    met = compared.where("window is not null").groupBy("window").agg(F.collect_list(F.struct("key", "digest", "low", "high")).alias("all")).where("size(all) > 1")
    partly = compared.where("window is null").drop("window").union(met.select(F.inline("all"))).groupBy("key", "digest").agg(
        F.min("low").alias("low"), F.max("high").alias("high"))
    copied = kinds.where("copied").select("key", "digest", F.lit(0).alias("low"), (F.col("one.n") - 1).alias("high"))
    ranges = partly.union(copied).groupBy("key", "digest").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    span = lambda low, high: F.struct((F.col("at") + low).alias("start"), (F.col("at") + high + LENGTH).alias("end"))
    spans = rows.where("not differ").select("id", span(F.lit(0), F.col("n") - 1).alias("span")).union(
        rows.where("differ").join(join_side(ranges), ["key", "digest"]).select("id", span(F.col("low"), F.col("high"))))
    found = spans.groupBy("id").agg(F.collect_list("span").alias("spans"))
    return texts.join(found, "id", "left").mapInArrow(_kept, "id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
