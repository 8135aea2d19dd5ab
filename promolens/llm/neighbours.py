"""Near-duplicate embeddings by product quantisation.

Unit vectors are filed in inverted lists by their nearest coarse centroid; the
rest is coded by sub-vectors. A vector probes the lists of its nearest
centroids, where table look-ups bound its distance to every coded member; only
pairs that may be near enough are compared exactly, in double precision.

Equal vectors are one entry. Lists are cut into tiles of bounded size, so a
list that holds a large share of the vectors is worked on by many tasks, and a
tile returns sums and a spanning forest of its links, never the pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promolens.llm.frames import saved, small_side
from promolens.llm.graph import components

#: Vectors that centroids are fitted to at most, about.
SAMPLE = 16_000
LIST_SIZE, MOST_LISTS = 256, 4096
PROBES, PARTS, CODES = 12, 8, 32
TILE = 1024


def k_means(points: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    """Centroids of ``points``; every start is a point, and empty groups keep theirs."""
    centres = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        own = nearest(points, centres, 1)[:, 0]
        order = np.argsort(own, kind="stable")
        groups, starts = np.unique(own[order], return_index=True)
        centres[groups] = np.add.reduceat(points[order], starts) / np.diff(np.append(starts, len(own)))[:, None]
    return centres


def nearest(points: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """Positions of the ``n`` nearest centres per point, the nearest first."""
    far = (centres ** 2).sum(axis=1) - 2 * points @ centres.T
    some = np.argpartition(far, n - 1, axis=1)[:, :n] if n < len(centres) else np.tile(np.arange(len(centres)), (len(points), 1))
    return np.take_along_axis(some, np.take_along_axis(far, some, axis=1).argsort(axis=1, kind="stable"), axis=1)


@dataclass(frozen=True)
class Quantiser:
    centres: np.ndarray
    words: np.ndarray  # part, code, sub-vector

    def code(self, rest: np.ndarray) -> np.ndarray:
        """Codes of what is left of vectors after their coarse centroid."""
        subs = np.split(rest, self.cuts, axis=1)
        return np.stack([nearest(s, w[:, :s.shape[1]], 1)[:, 0] for s, w in zip(subs, self.words)], axis=1)

    @property
    def cuts(self) -> list[int]:
        size = self.centres.shape[1]
        return [size * (p + 1) // len(self.words) for p in range(len(self.words) - 1)]

    def apart(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Squared distances of uncoded vectors (rows) to coded ones (columns) of one list, by table look-up."""
        total = np.zeros((len(rest), len(codes)), np.float32)
        for s, w, c in zip(np.split(rest, self.cuts, axis=1), self.words, codes.T):
            w = w[:, :s.shape[1]]
            table = (s ** 2).sum(axis=1)[:, None] - 2 * s @ w.T + (w ** 2).sum(axis=1)
            total += table.astype(np.float32)[:, c]
        return total


def fit_quantiser(points: np.ndarray, total: int) -> Quantiser:
    """Centroids for about ``LIST_SIZE`` of ``total`` vectors a list, and code words for what they leave."""
    centres = k_means(points, int(min(max(total // LIST_SIZE, 1), MOST_LISTS, len(points))))
    rest = points - centres[nearest(points, centres, 1)[:, 0]]
    parts = min(PARTS, points.shape[1])
    cuts = [points.shape[1] * (p + 1) // parts for p in range(parts - 1)]
    subs = np.split(rest, cuts, axis=1)
    words = np.zeros((parts, min(CODES, len(points)), max(s.shape[1] for s in subs)))
    for k, s in enumerate(subs):
        words[k, :, :s.shape[1]] = k_means(s, words.shape[1])
    return Quantiser(centres, words)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = len(column)
    flat = pa.chunked_array(column).combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def tile_links(q: Quantiser, least: float, rows: pa.Table) -> pa.Table:
    """Links between the probing vectors and the members of a tile.

    Returns per vector the number of links that the tile adds (``n``) and one
    vector that it is linked with in the tile, directly or through others (``to``).
    """
    member = rows.column("member").to_numpy()
    ids, copies, home = (rows.column(c).to_numpy() for c in ("id", "copies", "home"))
    probes = _matrix(rows.column("probes")).astype(np.int64)
    points = _unit(_matrix(rows.column("vector")))
    held, asks = np.flatnonzero(member), np.flatnonzero(~member)
    if not len(held) or not len(asks):
        return pa.table({"id": ids[:0], "n": ids[:0], "to": ids[:0]})
    centre = q.centres[home[held[0]]]
    rest = points[held] - centre
    codes = q.code(rest)
    coded = np.concatenate([w[c, :b - a] for w, c, a, b in zip(q.words, codes.T, [0, *q.cuts], [*q.cuts, rest.shape[1]])], axis=1)
    reach = np.sqrt(2 - 2 * least) + np.linalg.norm(rest - coded, axis=1) + 1e-3
    a, b = np.nonzero(q.apart(points[asks] - centre, codes) <= reach ** 2)
    a, b = asks[a], held[b]
    near = ids[a] != ids[b]
    a, b = a[near], b[near]
    near = np.concatenate([np.einsum("ij,ij->i", points[a[k:k + 65536]], points[b[k:k + 65536]]) for k in range(0, len(a), 65536)] or [np.empty(0)]) >= least
    a, b = a[near], b[near]
    unseen = ~(probes[b] == home[a][:, None]).any(axis=1)  # the member won't find the other itself
    n = np.bincount(a, copies[b], len(ids)) + np.bincount(b[unseen], copies[a[unseen]], len(ids))
    root = ids.copy()
    while True:  # least id within reach over the tile's links
        before = root.copy()
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, a, low)
        np.minimum.at(root, b, low)
        if (root == before).all():
            break
    linked = np.unique(np.concatenate([a, b]))
    return pa.table({"id": ids[linked], "n": n[linked].astype(np.int64), "to": root[linked]})


def near_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9) -> DataFrame:
    """Links and groups of vectors whose cosine is at least ``least``.

    Returns one row per vector: ``id``, ``n_links`` (other vectors found to be
    linked directly) and ``component_id`` (smallest id reachable over links).
    Vectors that are null, empty or zero, or hold nulls or numbers that aren't
    finite link with nothing. Vectors of different lengths never link; each
    length is searched on its own. Ids are unique.
    """
    fine = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    every = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    found = every.where(~F.coalesce(fine, F.lit(False))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    for (size,) in every.where(fine).select(F.size("vector")).distinct().collect():
        found = found.union(_linked(every.where(fine & (F.size("vector") == size)), least))
    return found


def _linked(usable: DataFrame, least: float) -> DataFrame:
    """Links and groups of usable vectors of one length."""
    entries = saved(usable.groupBy("vector").agg(F.min("id").alias("entry"), F.count("*").alias("copies")))
    total = entries.count()
    some = entries.where(F.pmod(F.xxhash64("entry"), F.lit(1 << 20)) < min(1.0, SAMPLE / total) * (1 << 20)).select("vector").toArrow()
    some = some if len(some) else entries.select("vector").limit(1).toArrow()
    q = fit_quantiser(_unit(_matrix(some.column("vector"))), total)
    probes = min(PROBES, len(q.centres))

    def file(batches):
        for batch in batches:
            found = nearest(_unit(_matrix(batch.column(0))), q.centres, probes).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * probes), pa.array(found.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found[:, 0]), lists], ["vector", "id", "copies", "home", "probes"])

    filed = entries.select("vector", F.col("entry").alias("id"), "copies").mapInArrow(
        file, "vector array<double>, id long, copies long, home int, probes array<int>")
    filed = saved(filed)
    asked = filed.select("home", F.explode("probes").alias("list")).groupBy("list").agg(
        F.ceil(F.count("*") / TILE).cast("int").alias("across"), F.ceil(F.sum((F.col("home") == F.col("list")).cast("int")) / TILE).cast("int").alias("down")).where("down > 0")
    asked = small_side(asked)
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every_one = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    held = filed.withColumn("list", F.col("home")).join(asked, "list").withColumn("x", every_one("across")).withColumn("y", place("down"))
    asks = filed.withColumn("list", F.explode("probes")).join(asked, "list").withColumn("y", every_one("down")).withColumn("x", place("across"))
    columns = ["vector", "id", "copies", "home", "probes", "list", "x", "y"]
    tiles = held.select(*columns, F.lit(True).alias("member")).union(asks.select(*columns, F.lit(False)))
    tasks = int(usable.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    links = saved(tiles.repartition(tasks * 2, "list", "x", "y").groupBy("list", "x", "y").applyInArrow(lambda rows: tile_links(q, least, rows), "id long, n long, to long"))

    groups = components(links.select(F.col("id").alias("a"), F.col("to").alias("b")))
    named = groups.join(groups.groupBy("root").agg(F.min("node").alias("component_id")), "root").select(F.col("node").alias("entry"), "component_id")
    counted = entries.join(links.groupBy(F.col("id").alias("entry")).agg(F.sum("n").alias("n")), "entry", "left").join(named, "entry", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "entry").alias("component_id"))
    return usable.join(counted, "vector").select("id", "n_links", "component_id")
