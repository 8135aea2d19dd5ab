"""Phrase counts and scores against a plain count on small made-up texts."""

import re
from collections import Counter

import numpy as np
import pytest

from promolens.llm import phrases
from promolens.llm.phrases import PhraseTrie, collocations, frequent_phrases


def plain_counts(rows):
    """Counts of all phrases of up to four words per language, and of all words."""
    seen, total = Counter(), Counter()
    for lang, text in rows:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            seen.update((lang or "und", " ".join(words[i:i + m])) for m in range(1, 5) for i in range(len(words) - m + 1))
    return seen, total


def plain_phrases(rows, least, top):
    seen, total = plain_counts(rows)
    found = []
    many = {k: a for k, a in seen.items() if a >= least and " " in k[1]}
    for (lang, phrase), a in many.items():
        words = phrase.split(" ")
        if any(g == lang and len(q) > len(phrase) and f" {phrase} " in f" {q} " and 100 * b >= 80 * a for (g, q), b in many.items()):
            continue
        cuts = [(seen[lang, " ".join(words[:k])], seen[lang, " ".join(words[k:])]) for k in range(1, len(words))]
        score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
        found.append((lang, -score, -a, phrase.encode(), l, r))
    ranked, rank = [], Counter()
    for lang, score, a, phrase, l, r in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            ranked.append((lang, rank[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return ranked


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(8)
    some = ["the", "The", "of", "und", "é", "É", "new", "york", "city", "a b", "x\x00y", "日本"]
    gaps = [" ", " ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! "]
    text = lambda n: "".join(rng.choice(some) + rng.choice(gaps) for _ in range(n))
    made = [(lang, text(n)) for lang, n in zip(["en", "de", None, "und"] * 30, rng.integers(1, 60, 120))]
    return [*made, *[("en", "in new york city today")] * 40, ("en", None), ("de", ""), (None, " .,"), ("en", "the " * 500), ("fr", "seul")]


def test_phrases_equal_plain_count(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, n long, phrase string").repartition(5)
    found = frequent_phrases(docs, least=6)
    seen, total = plain_counts(rows)
    want = {k: n for k, n in seen.items() if n >= 6} | {(lang, ""): n for lang, n in total.items() if n >= 6}
    assert {(r.lang, r.phrase): r.n for r in found.collect()} == want
    for top in (3, 2000):
        got = [tuple(r) for r in collocations(found, top).orderBy("lang", "rank").collect()]
        assert got == plain_phrases(rows, 6, top)
    assert collocations(frequent_phrases(docs.limit(0))).count() == 0


def test_a_full_table_of_pairs_changes_nothing(spark, rows, monkeypatch):
    docs = spark.createDataFrame(rows, "lang string, text string")
    want = sorted(map(tuple, frequent_phrases(docs, least=6).collect()))
    full = np.full(1 << phrases.TABLE_BITS - 3, 255, np.uint8)
    monkeypatch.setattr(phrases, "_pair_table", lambda pairs: full)
    assert sorted(map(tuple, frequent_phrases(docs, least=6).collect())) == want


def test_trie_bursts_and_spills_without_loss():
    import pyarrow as pa
    rng = np.random.default_rng(2)
    trie, got, want, runs = PhraseTrie(burst=50, held=400), Counter(), Counter(), 0
    take = lambda run: [tuple(r.values()) for r in run.to_pylist()]
    for turn in range(60):
        head = np.minimum(rng.geometric(0.02, 300), 90) if turn % 3 else np.full(300, 7)
        path = [head, *(rng.integers(0, 5, 300).astype(np.int32) for _ in range(3))]
        want.update(zip(*(p.tolist() for p in path)))
        trie.add(pa.table([*path, np.ones(300, np.int64)], ["head", "word_2", "word_3", "word_4", "n"]))
        for last in ([False, True] if turn == 59 else [False]):
            for run in trie.spilled(last):
                keys = [r[:4] for r in take(run)]
                assert keys == sorted(set(keys))
                runs += 1
                for *key, n in take(run):
                    got[tuple(key)] += n
    assert got == want and runs > 20 and len(trie.leaves) > 5


def test_scores_pass_64_bits(spark):
    big = 4_000_000_000_000_000_000
    table = spark.createDataFrame([("en", "", big), ("en", "a", big), ("en", "b", big), ("en", "a b", big - 1)], "lang string, phrase string, n long")
    row = collocations(table).first()
    assert row.score == 2_000_000 * (big - 1) // (2 * big)
