"""Near-duplicate documents by SimHash fingerprints.

Fingerprints that differ in a few bits are found by a generalised pigeonhole:
the 64 bits are cut into parts that hold correlated bits, every part gets its
own number of tolerated flips, and two near fingerprints must agree within
that number on at least one part. Part sizes and tolerances come from a
bounded sample; they decide only how much is probed, never what is found.

Candidates are verified without pairing a bucket's members: two fingerprints
differ in at most 2r bits exactly if some 64-bit value lies within r flips of
both, and only a few dozen fingerprints can lie that near one value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from promolens.llm.frames import saved, small_side, spread
from promolens.llm.graph import components

BITS = 64
PARTS = 2
#: Fingerprints whose bits are compared to choose parts and tolerances.
SAMPLE = 4000
WORDS_AT_ONCE = 1 << 16


def fingerprint(text: bytes, width: int) -> int:
    """SimHash of the word shingles of one text, as a signed 64-bit integer; 0 without words."""
    words = text.lower().split()
    ones, total = np.zeros(BITS, np.int64), 0
    for at in range(0, max(len(words) - width, 0) + 1 if words else 0, WORDS_AT_ONCE):
        part = words[at:at + WORDS_AT_ONCE + width - 1]
        joined = b" ".join(part)
        ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)) + 1) - 1
        starts = [0, *(ends[:-1] + 1).tolist()]
        ends = ends[width - 1:].tolist() or [len(joined)]
        hashes = np.array([xxh64_intdigest(joined[s:e], 42) for s, e in zip(starts, ends)], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3) -> DataFrame:
    """One row per document: ``id`` and ``fingerprint`` (long). Null texts count as empty."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", width) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        task, "id long, fingerprint long")


def flips(bits: list[int], count: int) -> list[int]:
    """Signed 64-bit masks that flip exactly ``count`` of the given bits."""
    return [v - (1 << 64) if (v := sum(1 << b for b in some)) >> 63 else v for some in combinations(bits, count)]


def bit_parts(sample: np.ndarray, parts: int = PARTS) -> list[list[int]]:
    """Split the bit positions into equal parts, each grown from the bits most correlated with it."""
    bits = (sample[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    centred = bits - bits.mean(axis=0) if len(sample) else np.zeros((1, BITS))
    spread = np.sqrt((centred ** 2).sum(axis=0)) + 1e-9
    alike = np.abs(centred.T @ centred) / np.outer(spread, spread)
    left, found = list(range(BITS)), []
    for k in range(parts):
        part = [left.pop(0)]
        while len(part) < BITS * (k + 1) // parts - BITS * k // parts:
            part.append(left.pop(int(np.argmax(alike[np.ix_(left, part)].sum(axis=1)))))
        found.append(sorted(part))
    return found


def tolerances(sample: np.ndarray, parts: list[list[int]], max_bits: int, total: int) -> list[int]:
    """Flips to tolerate in each part (-1: the part isn't probed) at the least estimated work.

    If the tolerances sum to ``max_bits - len(parts) + 1``, fingerprints within
    ``max_bits`` agree within the tolerance on some part. Dynamic programming
    over the parts adds up probes and the candidates expected among ``total``
    fingerprints, estimated from distances within the sample.
    """
    half = len(sample) // 2
    apart = sample[:half] ^ sample[half:2 * half]
    best = {0: (0.0, [])}
    for part in parts:
        mask = np.uint64(sum(1 << b for b in part))
        near = np.bincount(np.bitwise_count(apart & mask), minlength=BITS + 1) if half else np.zeros(BITS + 1)
        reached: dict[int, tuple[float, list[int]]] = {}
        for (spent, (cost, chosen)), t in product(best.items(), range(-1, max_bits + 1)):
            probes = sum(len(flips(part, k)) for k in range(t + 1))
            chance = max(near[:t + 1].sum() / max(half, 1), probes / 2.0 ** len(part)) if t >= 0 else 0
            new = (cost + probes + BITS * min(1.0, chance * total), [*chosen, t])
            if spent + t not in reached or new < reached[spent + t]:
                reached[spent + t] = new
        best = reached
    return best[max_bits - len(parts) + 1][1]


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has one row per distinct ``fingerprint``. Every link is between
    two fingerprints that differ in at most ``max_bits`` bits, and near
    fingerprints without a direct link are joined through a third.
    """
    total = prints.count()
    share = min(1.0, SAMPLE / max(total, 1))
    some = prints.where(F.abs(F.xxhash64("fingerprint") % 1000003) <= share * 1000003).limit(2 * SAMPLE)
    sample = np.array([r[0] for r in some.collect()], np.int64).view(np.uint64)
    parts = bit_parts(sample)
    rows = None
    for k, (part, most) in enumerate(zip(parts, tolerances(sample, parts, max_bits, total))):
        if most < 0:
            continue
        probes = F.explode(F.array(*(F.struct(F.lit(m).alias("flip"), F.lit(n == 0).alias("own"))
                                     for n in range(most + 1) for m in flips(part, n))))
        kept = F.col("fingerprint").bitwiseAND(F.lit(flips(part, len(part))[0]))
        found = prints.select("fingerprint", F.lit(k).alias("part"), kept.alias("kept"), probes.alias("probe")).select(
            "fingerprint", "part", "probe.own", F.col("kept").bitwiseXOR(F.col("probe.flip")).alias("value"))
        rows = found if rows is None else rows.union(found)
    shared = rows.groupBy("part", "value").agg(F.count("*").alias("n"), F.max("own").alias("own")).where("n > 1 and own")
    candidates = rows.join(small_side(shared.select("part", "value")), ["part", "value"], "left_semi").select("fingerprint").distinct()

    inner, outer = max_bits // 2, (max_bits + 1) // 2
    reach = F.array(*(F.struct(F.lit(m).alias("flip"), F.lit(k <= inner).alias("near"))
                      for k in range(outer + 1) for m in flips(range(BITS), k)))
    around = candidates.select("fingerprint", F.explode(reach).alias("to")).select(
        "fingerprint", "to.near", F.col("fingerprint").bitwiseXOR(F.col("to.flip")).alias("centre"))
    met = around.groupBy("centre").agg(F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("a"),
                                       F.collect_list("fingerprint").alias("all")).where("size(all) > 1 and a is not null")
    return met.select("a", F.explode("all").alias("b")).where("a <> b")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint every document and group those reachable over near fingerprints.

    Returns ``id``, ``fingerprint`` (long) and ``component_id`` (the smallest id
    of the group, a document's own if nothing is near). Documents without words
    have fingerprint 0 and link like any other; texts shorter than a shingle are
    one shingle. Repeated rows keep one result each; rows with a null id are
    fingerprinted and never name a group unless all its ids are null. Only the
    id and text columns are read, whatever else the table holds.
    """
    prints = saved(fingerprints(docs, id_col, text_col, width))
    distinct = saved(spread(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "fingerprint"))
    groups = components(near_links(distinct.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = saved(distinct.join(groups, "fingerprint", "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    named = grouped.join(grouped.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    return prints.join(named.select("fingerprint", "component_id"), "fingerprint").select("id", "fingerprint", "component_id")
