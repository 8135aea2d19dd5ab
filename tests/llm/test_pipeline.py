"""The stages of the corpus pipeline on small made-up documents with repeated rows, shared and missing ids, and clashing columns."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, mix string, id string"


def text(seed, n=40):
    return " ".join(np.random.default_rng(seed).choice(["the", "then", "with", "that", "this", "from", "have"], n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder whose benchmark holds one item."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, "a benchmark question that no training text may hold, word for word")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "c", "m", "i") for i, t, s in rows], SCHEMA)


def kept(stage, spark, docs, corpus):
    found = stage(spark, docs, corpus)
    assert sorted(found.columns) == sorted(docs.columns)
    return Counter((r.doc_id, r.text) for r in found.collect())


def test_language_goes_by_text(spark, corpus):
    good = [(k, text(k), "a") for k in range(40)]
    docs = table(spark, [*good, good[0], (None, text(50), "a"), (1, "12 !?", "a"), (None, None, "a"), (None, "", None)])
    assert kept(pipeline.keep_identified, spark, docs, corpus) == Counter([(i, t) for i, t, _ in [*good, good[0]]] + [(None, text(50))])


def test_one_row_of_each_group_stays(spark, corpus):
    rows = [(1, text(1), "a"), (1, text(1), "a"), (2, text(1), "b"), (None, text(1), "b"), (None, text(1), "b"), (3, text(2), "a"), (3, text(3), "a"), (None, text(4), "a")]
    found = kept(pipeline.keep_one_of_near_duplicates, spark, table(spark, rows), corpus)
    assert Counter(t for _, t in found.elements()) == Counter([text(1), text(2), text(3), text(4)])


def test_only_the_text_with_the_quote_goes(spark, corpus):
    quote = f"{text(5)} a benchmark question that no training text may hold, word for word {text(6)}"
    rows = [(1, quote, "a"), (1, text(1), "a"), (None, quote, "a"), (None, text(2), "a"), (None, None, "a")]
    assert kept(pipeline.drop_contaminated, spark, table(spark, rows), corpus) == Counter([(1, text(1)), (None, text(2)), (None, None)])


def test_secrets_go_and_rows_stay(spark, corpus):
    # A made-up credential.
    rows = [(1, "password: abcdefghijklmnop x", "a"), (1, "plain", "a"), (None, None, "a")]
    assert kept(pipeline.redact_secrets, spark, table(spark, rows), corpus) == Counter([(1, "[SECRET] x"), (1, "plain"), (None, None)])


def test_mix_keeps_other_columns(spark, corpus):
    docs = table(spark, [(k % 50 or None, text(k, 20), "ab"[k % 2]) for k in range(200)])
    found = pipeline.mix(spark, docs, corpus)
    rows = found.collect()
    assert found.columns == [*(c for c in docs.columns if c != "copies"), "copies"] and {r.mix for r in rows} == {"m"}
    assert sum(r.copies for r in rows) == pytest.approx(300, abs=3) and max(r.copies for r in rows) <= 2


def test_all_stages_take_empty_tables(spark, corpus):
    for _, stage in pipeline.STAGES:
        assert stage(spark, table(spark, [(1, "x", "a")]).limit(0), corpus).count() == 0
