"""Find benchmark items quoted in documents, small edits included.

An item is cut into runs of ``GRAM`` bytes that don't overlap. An edit destroys
one of them at most, so every quote within the edit limit keeps ``SPARE`` runs
whole, wherever its edits lie and wherever in a text it starts. Their places in
text and item differ by about the same amount, the place where the quote starts;
an exact edit distance then decides.

Texts are looked up only where they share enough runs of any offset with the
benchmark: each edit destroys at most ``GRAM`` of an item's runs, so no quote
within the edit limit is passed over.

Items too short to hold ``SPARE`` runs are found word for word, as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.texts import text_blocks, window_sums

GRAM = 12
#: Whole runs that a quote keeps whatever is edited.
SPARE = 3
FACTOR = 0x2C1B3C6D
#: Share of an item's bytes that may be edited. Items under 400 bytes tolerate less, under 36 bytes none.
MAX_EDITS = 0.08
#: Benchmark text held by a task at once; a larger benchmark takes more passes over the documents.
ITEM_BYTES = 2 << 20
#: Pairs of equal runs in texts and items that are compared at once, about.
PAIRS_AT_ONCE = 1 << 21
SCHEMA = "id long, item_id long, start int, end int, edits int"

#: Lower case, and every white space a blank.
PLAIN = np.frombuffer(bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\r\v\f", b"     ")), np.uint8)

#: ASCII letters and digits; a short item doesn't start or end between two of them.
WORD = np.array([b < 128 and chr(b).isalnum() for b in range(256)])


def edits_allowed(size: int) -> int:
    return min(int(size * MAX_EDITS), size // GRAM - SPARE)


def kept_grams(size: int) -> int:
    """Runs of an item that are left after all allowed edits."""
    return size - GRAM + 1 - GRAM * edits_allowed(size)


def grams_of(text: bytes) -> list[bytes]:
    return [text[k:k + GRAM] for k in range(len(text) - GRAM + 1)]


def _hashed(data: np.ndarray, size: int) -> np.ndarray:
    return window_sums(data.astype(np.uint32) + np.uint32(1), FACTOR, size)


def hashed_grams(data: np.ndarray) -> np.ndarray:
    return _hashed(data, GRAM) * np.uint32(0x9E3779B1)


@dataclass
class LengthClass:
    """Different items of similar length, shortest first, and their runs that don't overlap, ordered by hash."""

    items: list[bytes]
    most: np.ndarray
    hashes: np.ndarray
    owner: np.ndarray
    place: np.ndarray


def length_class(items: list[bytes]) -> LengthClass:
    hashes = [hashed_grams(np.frombuffer(t, np.uint8))[::GRAM] for t in items]
    owner = np.repeat(np.arange(len(items)), [len(h) for h in hashes])
    place = np.concatenate([np.arange(len(h)) * GRAM for h in hashes])
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes, kind="stable")
    return LengthClass(items, np.array([edits_allowed(len(t)) for t in items]), hashes[order], owner[order], place[order])


@dataclass
class Benchmark:
    """A block of benchmark items, ready to be searched for."""

    ids: dict[bytes, list[int]]
    classes: list[LengthClass]
    grams: np.ndarray
    shift: int
    short: dict[int, np.ndarray]


def prepare(items: list[tuple[int, str]]) -> Benchmark:
    """Index benchmark items by their length and grams. Nulls and empty items are left out."""
    ids: dict[bytes, list[int]] = {}
    for i, t in items:
        plain = PLAIN[np.frombuffer((t or "").encode("utf-8", "replace"), np.uint8)].tobytes()
        if plain:
            ids.setdefault(plain, []).append(i)
    groups: list[list[bytes]] = []
    long = sorted((t for t in ids if edits_allowed(len(t)) >= 0), key=lambda t: (len(t), t))
    for t in long:
        if not groups or 2 * len(groups[-1][0]) < len(t):
            groups.append([])
        groups[-1].append(t)
    shift = 32 - min(max(16, sum(map(len, long)).bit_length() + 5), 27)
    grams = np.zeros(1 << (32 - shift), bool)
    for t in long:
        grams[hashed_grams(np.frombuffer(t, np.uint8)) >> np.uint32(shift)] = True
    few = ids.keys() - set(long)
    short = {n: np.unique([_hashed(np.frombuffer(t, np.uint8), n)[0] for t in few if len(t) == n]) for n in set(map(len, few))}
    return Benchmark(ids, [length_class(g) for g in groups], grams, shift, short)


def best_match(item: bytes, text: bytes) -> tuple[int, int]:
    """Least edits between ``item`` and any stretch of ``text``, and the first end of such a stretch (bit-parallel)."""
    masks: dict[int, int] = {}
    for k, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits, best = full, 0, len(item), (len(item), 0)
    for end, c in enumerate(text, 1):
        same = masks.get(c, 0)
        carry = ((same & up) + up ^ up) | same | down
        rise, fall = down | ~(carry | up) & full, up & carry
        edits += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~((same | down) | rise) & full, rise & (same | down)
        if edits < best[0]:
            best = edits, end
    return best


def candidates(benchmark: Benchmark, offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[bytes, int, list[int]]]:
    """Item, row, and places in order where the item may start, give or take its edits."""
    hashes = hashed_grams(data)
    hits = np.flatnonzero(benchmark.grams[hashes >> np.uint32(benchmark.shift)])
    hits = hits[offsets[np.searchsorted(offsets, hits, "right")] - hits >= GRAM]
    for group in benchmark.classes:
        needed, longest = min(kept_grams(len(t)) for t in group.items), len(group.items[-1])
        reach = longest + edits_allowed(longest) - GRAM + 1
        rich = hits[np.searchsorted(hits, hits + reach) - np.arange(len(hits)) >= needed]
        if not len(rich):
            continue
        before = np.searchsorted(rich, hits, "right") - 1
        near = hits[(before >= 0) & (hits - rich[before] < reach)]
        pairs = (np.searchsorted(group.hashes, hashes[near], "right") - np.searchsorted(group.hashes, hashes[near], "left")).sum()
        parts = int(pairs // PAIRS_AT_ONCE) + 1
        for part in range(parts):
            yield from _met(group, group.owner % parts == part, offsets, near, hashes[near])


def _met(group: LengthClass, some: np.ndarray, offsets: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> Iterator[tuple[bytes, int, list[int]]]:
    known, owner, place = group.hashes[some], group.owner[some], group.place[some]
    low = np.searchsorted(known, hashes, "left")
    count = np.searchsorted(known, hashes, "right") - low
    found = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)
    at, item = np.repeat(at, count), owner[found]
    row, start = np.searchsorted(offsets, at, "right") - 1, at - place[found]
    order = np.lexsort((start, item, row))
    row, item, start = row[order], item[order], start[order]
    last = SPARE - 1
    a, b = slice(None, max(len(row) - last, 0)), slice(last, None)
    kept = np.flatnonzero((row[a] == row[b]) & (item[a] == item[b]) & (start[b] - start[a] <= group.most[item[a]]))
    row, item, start = row[kept], item[kept], start[kept]
    edges = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0)).tolist()
    for a, b in zip(edges, [*edges[1:], len(row)]):
        yield group.items[item[a]], int(row[a]), start[a:b].tolist()


def short_quotes(benchmark: Benchmark, offsets: np.ndarray, plain: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Like ``quotes``, of the items that must stand in a text word for word."""
    edge = np.ones(len(plain) + 1, bool)
    edge[1:-1] = ~(WORD[plain[:-1]] & WORD[plain[1:]])
    edge[offsets] = True
    for size, known in benchmark.short.items():
        hits = np.flatnonzero(np.isin(_hashed(plain, size), known))
        hits = hits[edge[hits] & edge[hits + size]]
        rows = np.searchsorted(offsets, hits, "right") - 1
        inside = hits + size <= offsets[rows + 1]
        for at, row in zip(hits[inside].tolist(), rows[inside].tolist()):
            for item_id in benchmark.ids.get(plain[at:at + size].tobytes(), ()):
                start = at - int(offsets[row])
                yield row, item_id, start, start + size, 0


def quotes(benchmark: Benchmark, offsets: np.ndarray, data: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, item id, start and end byte within the text, and edits of every quoted item in a block of texts."""
    plain = PLAIN[data]
    yield from short_quotes(benchmark, offsets, plain)
    for item, row, starts in candidates(benchmark, offsets, plain):
        most, own, tried, done = edits_allowed(len(item)), grams_of(item), None, 0
        for at in starts:
            if tried is not None and at <= tried + most:
                continue
            tried = at
            low, high = max(at - most, int(offsets[row]), done), min(at + len(item) + 2 * most, int(offsets[row + 1]))
            if high - low < len(item) - most:
                continue
            window = plain[low:high].tobytes()
            if sum(map(set(grams_of(window)).__contains__, own)) < kept_grams(len(item)):
                continue
            edits, end = best_match(item, window)
            if edits <= most:
                end += low
                _, size = best_match(item[::-1], plain[max(low, end - len(item) - most):end][::-1].tobytes())
                for item_id in benchmark.ids[item]:
                    yield row, item_id, int(end - size - offsets[row]), int(end - offsets[row]), edits
                done = end


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         item_id_col: str = "item_id", item_col: str = "text") -> DataFrame:
    """All quotes of benchmark items in whole documents.

    Returns ``id``, ``item_id``, ``start`` and ``end`` (characters, end
    exclusive) and ``edits``: bytes edited between item and quote, letter case
    and kind of white space aside, at most 8 % of
    the item, less in short ones and none in those under 36 bytes, which must
    stand as whole words. A document without
    quotes has no row; one that quotes two items has two. Null or empty texts
    and items match nothing, equal items match each under its own id, and
    repeated documents give repeated rows.
    """
    items = benchmark.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_col).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    passes = int(size // ITEM_BYTES) + 1
    found = None
    for k in range(passes):
        part = prepare([tuple(r) for r in items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()])
        more = docs.mapInArrow(_search(part), SCHEMA)
        found = more if found is None else found.unionByName(more)
    return found


def _search(benchmark: Benchmark):
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in text_blocks(batch.column(1)):
                rows = []
                for row, item_id, start, end, edits in quotes(benchmark, offsets, data):
                    text = (data[offsets[row]:offsets[row] + end] & 0xC0) != 0x80
                    rows.append((first + row, item_id, int(text[:start].sum()), int(text.sum()), edits))
                if rows:
                    at, *columns = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at)), pa.array(columns[0], pa.int64()), *(pa.array(c, pa.int32()) for c in columns[1:])],
                        ["id", "item_id", "start", "end", "edits"])

    return task
