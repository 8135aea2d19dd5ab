"""Mine fixed phrases: word sequences that occur together more often than their parts would suggest.

Each task counts the phrases of its texts in a burstable trie: the upper levels
branch on the language and the first word, the leaves are hash tables of all
phrases below. A leaf that grows too large bursts into two; when all leaves
together do, the largest are written out as sorted runs, whole subtrees at a
time. Spark merges the runs of all tasks.

Words and pairs are counted first. A phrase can only be frequent if all pairs in
it are, so longer ones are counted where every pair may be, by a bit table of
fixed size. The table has no false negatives: if it fills up, more rare phrases
are counted, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh3_64_intdigest

from promolens.llm.frames import saved
from promolens.llm.texts import mixed, text_blocks

LONGEST = 4
#: Phrases that a leaf and a whole trie hold at most, about.
BURST, HELD = 1 << 16, 1 << 19
#: Distinct words, and bytes in them, after which a task starts its word ids anew.
WORDS, WORD_BYTES = 1 << 17, 1 << 24
#: Size of the table of frequent pairs in bits, and of the parts it is built in.
TABLE_BITS, PART_BITS = 27, 19

_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_INSIDE = ~(_BREAK | np.isin(np.arange(256), list(b" \t")))
_PATH = ["head", *(f"word_{k}" for k in range(2, LONGEST + 1))]


def _summed(rows: pa.Table) -> pa.Table:
    return rows.group_by(_PATH, use_threads=False).aggregate([("n", "sum")]).rename_columns([*_PATH, "n"])


class PhraseTrie:
    """Counts of phrases, given as ``head`` (language and first word) and the ids of the other words, 0 after the last."""

    def __init__(self, burst: int = BURST, held: int = HELD):
        self.burst, self.held = burst, held
        self.starts = np.zeros(1, np.int64)  # least head of each leaf
        self.leaves: list[pa.Table | None] = [None]
        self.counted = [0]  # rows of a leaf when it was last counted

    def add(self, rows: pa.Table) -> None:
        leaf = np.searchsorted(self.starts, rows.column("head").to_numpy(), "right") - 1
        order = leaf.argsort(kind="stable")
        ends = np.searchsorted(leaf[order], np.arange(len(self.leaves) + 1))
        rows = rows.take(pa.array(order))
        for k in range(len(self.leaves) - 1, -1, -1):
            if ends[k] < ends[k + 1]:
                new = rows.slice(ends[k], ends[k + 1] - ends[k])
                self.leaves[k] = pa.concat_tables([self.leaves[k], new]) if self.leaves[k] else new
                if len(self.leaves[k]) > 2 * self.counted[k] + self.burst // 4:
                    self._count(k)

    def _count(self, k: int) -> None:
        """Sum up the rows of a leaf by hash; burst it if many are left."""
        leaf = _summed(self.leaves[k])
        self.leaves[k], self.counted[k] = leaf, len(leaf)
        if len(leaf) > self.burst:
            head = leaf.column("head").to_numpy()
            middle = np.partition(head, len(head) // 2)[len(head) // 2]
            if middle == head.min():
                middle += 1
            low = head < middle
            if not low.all():
                self.starts = np.insert(self.starts, k + 1, middle)
                self.leaves[k:k + 1] = [leaf.filter(pa.array(low)), leaf.filter(pa.array(~low))]
                self.counted[k:k + 1] = [int(low.sum()), int((~low).sum())]

    def spilled(self, everything: bool = False) -> Iterator[pa.Table]:
        """Sorted runs of the largest subtrees, if the trie holds too much, or of all."""
        sizes = np.array([len(leaf) if leaf else 0 for leaf in self.leaves])
        if not everything and sizes.sum() <= self.held:
            return
        kept = 0 if everything else self.held // 2
        for k in np.argsort(-sizes, kind="stable"):
            if sizes.sum() <= kept or not sizes[k]:
                break
            yield _summed(self.leaves[k]).sort_by([(c, "ascending") for c in _PATH])
            self.leaves[k], self.counted[k], sizes[k] = None, 0, 0


def split_words(offsets: np.ndarray, data: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of a block of texts in lower case, the text of each, and whether the next word continues its phrase."""
    at = np.flatnonzero(_INSIDE[data])
    first = np.diff(at, prepend=-2) > 1
    first[np.searchsorted(at, offsets[:-1][offsets[:-1] <= (at[-1] if len(at) else -1)])] = True
    starts = np.flatnonzero(first)
    ends = np.append(starts, len(at)) if len(starts) else np.zeros(1, np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(_LOWER[data[at]])])
    text = np.searchsorted(offsets, at[starts], "right") - 1
    piece = np.cumsum(_BREAK[data], dtype=np.int64)[at[starts]] + text
    return words, text, np.append(piece[1:] == piece[:-1], False)[:len(starts)]


def _listed(words: pa.Array) -> list[bytes]:
    _, ends, data = words.cast(pa.large_binary()).buffers()
    data, ends = data.to_pybytes() if data else b"", np.frombuffer(ends, np.int64, len(words) + 1).tolist()
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def _hashes(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def _slots(lang: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Places of word pairs in the table of frequent pairs."""
    return mixed((lang * np.uint64(0x9E3779B97F4A7C15) + first) * np.uint64(0xD1342543DE82EF95) + second) >> np.uint64(64 - TABLE_BITS)


class _Counter:
    """Turns the texts of one task into runs of counted phrases."""

    def __init__(self, lengths: Sequence[int], pairs: np.ndarray | None):
        self.lengths, self.pairs = lengths, pairs
        self.trie, self.words, self.size = PhraseTrie(), {b"": 0}, 0

    def _ids(self, words: list[bytes]) -> np.ndarray:
        new = [w for w in words if w not in self.words]
        self.words.update(zip(new, range(len(self.words), len(self.words) + len(new))))
        self.size += sum(map(len, new))
        return np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))

    def add(self, langs: pa.Array, offsets: np.ndarray, data: np.ndarray) -> None:
        words, text, follows = split_words(offsets, data)
        if not len(words):
            return
        coded, langs = words.dictionary_encode(), langs.dictionary_encode()
        names, tongues = _listed(coded.dictionary), _listed(langs.dictionary)
        code, lang = coded.indices.to_numpy(), langs.indices.to_numpy()[text]
        if self.pairs is not None:
            hashed = _hashes(names)[code]
            slot = _slots(_hashes(tongues)[lang[:-1]], hashed[:-1], hashed[1:])
            follows[:-1] &= (self.pairs[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        ids, lang = self._ids(names)[code], self._ids(tongues)[lang] << 32
        parts = []
        if 1 in self.lengths:  # the root of each language counts all its words
            tongue, n = np.unique(lang, return_counts=True)
            parts.append([tongue, *[np.zeros(len(n), np.int32)] * (LONGEST - 1), n])
        at = np.arange(len(ids))
        for length in range(1, LONGEST + 1):
            if length > 1:
                at = at[follows[at + length - 2]]
            if length in self.lengths:
                rest = [ids[at + k].astype(np.int32) if k < length else np.zeros(len(at), np.int32) for k in range(1, LONGEST)]
                parts.append([lang[at] | ids[at], *rest, np.ones(len(at), np.int64)])
        self.trie.add(pa.table([np.concatenate(c) for c in zip(*parts)], [*_PATH, "n"]))

    def runs(self, everything: bool = False) -> Iterator[pa.RecordBatch]:
        anew = everything or len(self.words) > WORDS or self.size > WORD_BYTES
        names = None
        for rows in self.trie.spilled(anew):
            names = pa.array(list(self.words), pa.large_binary()).cast(pa.large_string()) if names is None else names
            head = rows.column("head").to_numpy()
            rest = (rows.column(c).to_numpy() for c in _PATH[1:])
            words = [names.take(pa.array(head & 0xFFFFFFFF)), *(names.take(pa.array(p, mask=p == 0)) for p in rest)]
            phrase = pc.binary_join_element_wise(*words, pa.scalar(" ", pa.large_string()), null_handling="skip")
            run = pa.table([names.take(pa.array(head >> 32)), phrase, rows.column("n")], ["lang", "phrase", "n"])
            yield from run.cast(pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])).to_batches(1 << 16)
        if anew:
            self.trie, self.words, self.size = PhraseTrie(), {b"": 0}, 0
            pa.default_memory_pool().release_unused()


def _counted(docs: DataFrame, lengths: Sequence[int], least: int, pairs: np.ndarray | None = None) -> DataFrame:
    """Phrases of the given lengths that occur ``least`` times or more; the empty phrase counts all words of a language."""
    table = docs.sparkSession.sparkContext.broadcast(pairs)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(lengths, table.value)
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(1), 1 << 19):
                counter.add(batch.column(0).slice(row, len(offsets) - 1), offsets, data)
                yield from counter.runs()
        yield from counter.runs(everything=True)

    runs = docs.mapInArrow(task, "lang string, phrase string, n long")
    return runs.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _pair_table(pairs: DataFrame) -> np.ndarray:
    """A bit for every pair that is frequent, in a table of fixed size."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, phrase = (c.cast(pa.binary()).to_pylist() for c in batch.columns)
            first, second = zip(*(p.split(b" ") for p in phrase)) if phrase else ((), ())
            found = np.unique(_slots(_hashes(lang), _hashes(first), _hashes(second))).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array((found >> PART_BITS).astype(np.int32)), pa.array(found)], ["part", "slot"])

    def bits(rows: pa.Table) -> pa.Table:
        part = np.zeros(1 << PART_BITS, np.uint8)
        part[rows.column("slot").to_numpy() & (1 << PART_BITS) - 1] = 1
        return pa.table({"part": rows.column("part")[:1], "bits": pa.array([np.packbits(part, bitorder="little").tobytes()], pa.binary())})

    table = np.zeros(1 << TABLE_BITS - 3, np.uint8)
    for part, some in pairs.select("lang", "phrase").mapInArrow(slots, "part int, slot long").groupBy("part").applyInArrow(bits, "part int, bits binary").collect():
        table[part << PART_BITS - 3:part + 1 << PART_BITS - 3] = np.frombuffer(some, np.uint8)
    return table


def frequent_phrases(docs: DataFrame, least: int = 30, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to ``LONGEST`` words that occur ``least`` times or more.

    Case of A to Z is ignored. Punctuation and line ends part phrases, blanks and
    tabs part words. Occurrences overlap. The empty phrase counts all words of its
    language. Null languages are ``und``; null and empty texts have no words.
    Repeated rows count each time.
    """
    docs = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text"))
    short = saved(_counted(docs, (1, 2), least))
    pairs = _pair_table(short.where(F.instr("phrase", " ") > 0))
    return saved(short.union(_counted(docs, range(3, LONGEST + 1), least, pairs)))


def collocations(phrases: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` strongest phrases of each language, from the result of ``frequent_phrases``.

    A phrase of two or more words that occurs ``a`` times is cut in two where that
    scores lowest: ``floor(2000000 a / (l + r))`` with ``l`` and ``r`` the counts of
    its parts, the earliest cut on ties. Phrases that mostly (80 % or more) occur
    within one longer phrase are left out. Ties in score and count go by the
    phrase's bytes, so ranks are unique.
    """
    words = F.split("phrase", " ")
    every = phrases.where("phrase <> ''").select("lang", "phrase", F.col("n").alias("a"))
    candidates = every.withColumn("words", words).where(F.size("words") > 1)

    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    cuts = candidates.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    count_of = lambda column, name: every.select("lang", F.col("phrase").alias(column), F.col("a").alias(name))
    cuts = cuts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"])
    wide = lambda c: c.cast("decimal(19,0)")
    score = F.expr("cast(a as decimal(19,0)) * 2000000 div (cast(l as decimal(19,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inside = candidates.where(F.size("words") > 2).select("lang", "a", F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), s -> transform(sequence(1, size(words) - s + 1), i -> array_join(slice(words, i, s), ' '))))")).alias("phrase"))
    longer = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = scored.join(longer, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (wide(F.col("longer")) * 100 < wide(F.col("a")) * 80))

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = own.withColumn("rank", rank).where(F.col("rank") <= top)
    total = phrases.where("phrase = ''").select("lang", "n")
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
