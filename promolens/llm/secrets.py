r"""Find credentials in texts with column expressions only.

Known shapes (assignments such as ``password=...``, access keys, hex strings)
are matched by pattern. Other random-looking strings are found by entropy: a
window slides over each long token, its character counts change by the one
character that leaves and the one that enters, and a stretch is reported where
the Shannon entropy reaches the bound of the token's character class. An
allow-list suppresses strings that only look random.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import log2

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in reporting order: name, pattern, group whose length counts, least length.
KINDS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
)
WINDOW = 20
#: Character classes of long tokens, the first that fits counts: kind, pattern of the whole token, least entropy of a window in bits.
#: A small alphabet seldom reaches the bound of a large one. Each bound is what about 99 % of random windows of the class reach.
#: Words with a number reach it too, so lower and mixed case must hold digits in two places; other tokens need more entropy.
CLASSES = (
    ("random_hex", r"^[0-9a-fA-F]+$", 3.1),
    ("random_text", r"^[a-z]*+[0-9]++[a-z]++[0-9][a-z0-9]*+$", 3.35),
    ("random_text", r"^[A-Z2-7]+$", 3.3),
    ("random_text", r"^[A-Z0-9]+$", 3.4),
    ("random_text", r"^[A-Za-z]*+[0-9]++[A-Za-z]++[0-9][A-Za-z0-9]*+$", 3.6),
    ("random_text", r"[A-Za-z]", 3.9),
)
#: A whole token of WINDOW or more characters that holds a digit. Tried only where a token starts, so it takes linear time.
TOKEN = rf"(?<![A-Za-z0-9+/_-])(?=[A-Za-z0-9+/_-]{{{WINDOW}}})[A-Za-z+/_-]*+[0-9][A-Za-z0-9+/_-]*+"
#: UUIDs, alphabets in order, placeholders and paths.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"(?i)abcdefgh|01234567|example|placeholder|xxxx", r"^/?([a-z0-9_-]+/)+[a-z0-9_-]*$")

#: Elements that an array is walked over at a time.
BLOCK = 256


def _span(start: Column, rank: int, kind: str | Column, end: Column) -> Column:
    kind = F.lit(kind) if isinstance(kind, str) else kind
    return F.struct(start.cast("int").alias("start"), F.lit(rank).alias("rank"), kind.alias("kind"), end.cast("int").alias("end"))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, not again for every element that a lambda inside ``use`` sees."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array cut into arrays of up to BLOCK elements."""
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(items) - 1, F.lit(0)), F.lit(BLOCK)), lambda at: F.slice(items, at + 1, BLOCK))


def _before(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """What ``join`` (a sum or maximum) makes of all values before each value; 0 for the first.

    An array that grows by one element is copied every time. Working in blocks
    keeps the copies short, so a text with very many matches takes little more
    than linear time.
    """
    def walk(some: Column, begin: Column) -> Column:
        none = F.array().cast("array<int>")
        return F.aggregate(some, F.struct(begin.alias("now"), none.alias("seen")), lambda s, v: F.struct(
            join(s["now"], v).alias("now"), F.concat(s["seen"], F.array(s["now"])).alias("seen")))["seen"]

    def joined(blocks: Column) -> Column:
        begins = walk(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), join)), F.lit(0))
        return F.flatten(F.zip_with(blocks, begins, walk))

    return _bound(_bound(values, _blocks), joined)


def _matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches as structs of ``start``, ``text`` and ``size`` (length of ``group``).

    A match starts after all the text between matches and all matches before it.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    sized = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    parts = F.arrays_zip(gaps.alias("gap"), found.alias("text"), F.transform(sized, F.length).alias("size"))

    def placed(parts: Column) -> Column:
        before = _before(F.transform(parts, lambda x: x["gap"] + F.coalesce(F.length(x["text"]), F.lit(0))), lambda a, b: a + b)
        every = F.zip_with(parts, before, lambda x, at: F.struct((at + x["gap"]).alias("start"), x["text"].alias("text"), x["size"].alias("size")))
        return F.filter(every, lambda m: m["text"].isNotNull())

    return F.when(text.rlike(pattern), _bound(parts, placed)).otherwise(F.array().cast("array<struct<start:int,text:string,size:int>>"))


def _grown(count: Column) -> Column:
    """How much ``n log2 n`` grows from ``count`` to ``count + 1``, for counts within a window."""
    return F.get(F.array(*(F.lit((n + 1) * log2(n + 1) - (n * log2(n) if n else 0.0)) for n in range(WINDOW))), count)


def random_stretch(token: Column, bits: Column) -> Column:
    """``start`` and ``end`` of the windows of a token whose entropy reaches ``bits``; start -1 if none does."""
    return _bound(F.struct(F.split(token, "").alias("chars"), bits.alias("bits")), lambda t: _slid(t["chars"], t["bits"]))


def _slid(chars: Column, bits: Column) -> Column:
    count = lambda some, char: _bound(char, lambda char: F.size(F.filter(some, lambda c: c == char)))
    reached = lambda total: F.log2(F.lit(float(WINDOW))) - total / WINDOW >= bits
    first = F.slice(chars, 1, WINDOW)
    begin = _bound(F.aggregate(first, F.lit(0.0), lambda s, c: s + F.log2(count(first, c))), lambda total: F.struct(
        total.alias("total"), F.when(reached(total), 0).otherwise(-1).alias("start"), F.when(reached(total), WINDOW).otherwise(-1).alias("end")))

    def slide(seen: Column, at: Column) -> Column:
        kept = F.slice(chars, at + 1, WINDOW - 1)
        total = seen["total"] + _grown(count(kept, F.get(chars, at + WINDOW - 1))) - _grown(count(kept, F.get(chars, at - 1)))
        return _bound(total, lambda total: F.struct(
            total.alias("total"), F.when((seen["start"] < 0) & reached(total), at).otherwise(seen["start"]).alias("start"),
            F.when(reached(total), at + WINDOW).otherwise(seen["end"]).alias("end")))

    steps = F.when(F.size(chars) > WINDOW, F.sequence(F.lit(1), F.size(chars) - WINDOW)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, begin, slide)


def known_secrets(text: Column) -> Column:
    """Spans of the known shapes in a text, in order. Null has none."""
    text = F.coalesce(text, F.lit(""))

    def spans(rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
        long = F.filter(_matches(text, pattern, group), lambda m: m["size"] >= least)
        return F.transform(long, lambda m: _span(m["start"], rank, kind, m["start"] + F.length(m["text"])))

    found = [spans(rank, *kind) for rank, kind in enumerate(KINDS)]
    return F.array_sort(F.concat(*found))


def random_strings(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """Spans of random-looking strings in a text that match no pattern of the allow-list."""
    text = F.coalesce(text, F.lit(""))

    def spans(m: Column) -> Column:
        kind, bits = F.lit(None).cast("string"), F.lit(99.0)
        for name, pattern, least in reversed(CLASSES):
            kind, bits = F.when(m["text"].rlike(pattern), name).otherwise(kind), F.when(m["text"].rlike(pattern), least).otherwise(bits)
        stretch = random_stretch(m["text"], bits)
        return F.transform(F.array(stretch), lambda s: _span(F.when(s["start"] >= 0, m["start"] + s["start"]), len(KINDS), kind, m["start"] + s["end"]))

    tokens = F.filter(_matches(text, TOKEN), lambda m: ~m["text"].rlike("|".join(allowed) or "$^"))
    return F.filter(F.flatten(F.transform(tokens, spans)), lambda s: s["start"].isNotNull())


def all_secrets(known: Column, random: Column) -> Column:
    """Known spans and those random strings that overlap none of them, in order."""
    meets = lambda k, s: (k["start"] < s["end"]) & (s["start"] < k["end"])

    def joined(known: Column) -> Column:
        blocks = F.transform(_blocks(known), lambda b: F.struct(
            F.array_min(F.transform(b, lambda k: k["start"])).alias("start"), F.array_max(F.transform(b, lambda k: k["end"])).alias("end"), b.alias("spans")))
        apart = _bound(blocks, lambda all: F.filter(random, lambda s: ~F.exists(all, lambda b: meets(b, s) & F.exists(b["spans"], lambda k: meets(k, s)))))
        return F.array_sort(F.concat(known, apart))

    return _bound(known, joined)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mark``; spans that overlap get one."""
    def part(block: Column) -> Column:
        """The text that a block of spans leaves, read from the block's own stretch: finding a place in the whole text takes a walk from its start."""
        base = block[0]["before"]
        stretch = F.substring(text, base + 1, F.array_max(F.transform(block, lambda s: s["start"])) - base)
        piece = lambda s, all: F.concat(F.substring(all["text"], s["before"] - all["base"] + 1, s["start"] - s["before"]), F.lit(mark))
        return _bound(F.struct(base.alias("base"), stretch.alias("text")), lambda all: F.array_join(
            F.transform(block, lambda s: F.when(s["start"] >= s["before"], piece(s, all)).otherwise("")), ""))

    def cut(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: s["end"])
        placed = F.zip_with(spans, _before(ends, lambda a, b: F.greatest(a, b)), lambda s, at: F.struct(s["start"].alias("start"), at.alias("before")))
        return F.concat(F.array_join(F.transform(_bound(placed, _blocks), part), ""), F.substring(text, F.array_max(ends) + 1, F.length(text)))

    return F.when(F.size(spans) > 0, _bound(spans, cut)).otherwise(text)
