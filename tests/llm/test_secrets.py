"""The secret scan on texts with more matches than it walks over at a time, against Python's ``re``."""

import re

from pyspark.sql import functions as F

from promolens.llm.secrets import BLOCK, KINDS, all_secrets, known_secrets, random_strings, redacted


def test_many_secrets_in_one_text_equal_patterns(spark):
    # Made-up credentials for this test; every other assignment covers a hex string.
    text = " é ".join(f"token={k:020x}" if k % 2 else f"{k * 7:016x} password: short AKIA{k:016d}" for k in range(2 * BLOCK + 40))
    expected = sorted((m.start(), rank, kind, m.end()) for rank, (kind, pattern, group, least) in enumerate(KINDS)
                      for m in re.finditer(pattern, text) if len(m[group]) >= least)
    docs = spark.createDataFrame([(text,), ("",), (None,)], "text string").withColumn("known", known_secrets(F.col("text")))
    rows = docs.select("known", redacted(F.col("text"), F.col("known")).alias("clean"),
                       all_secrets(F.col("known"), random_strings(F.col("text"))).alias("all")).collect()
    assert [tuple(s) for s in rows[0].known] == expected and len(expected) > 3 * BLOCK
    assert rows[0]["all"] == rows[0].known  # the known shapes cover every random string here

    clean, at = "", 0
    for start, _, _, end in expected:
        if start >= at:
            clean += text[at:start] + "[SECRET]"
        at = max(at, end)
    assert rows[0].clean == clean + text[at:]
    assert [(r.known, r["all"], r.clean) for r in rows[1:]] == [([], [], ""), ([], [], None)]


def test_random_stretch_of_a_very_long_token(spark):
    # A made-up token: one random stretch within 200,000 equal characters.
    text = "a" * 100_000 + "q8Zr2LxV9tKw3NbY7sPd" + "a" * 100_000
    (row,) = spark.createDataFrame([(text,)], "text string").select(random_strings(F.col("text")).alias("found")).collect()
    (span,) = row.found
    assert 99_980 < span.start <= 100_000 and 100_020 <= span.end < 100_040
