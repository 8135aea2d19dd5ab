"""Prepare a corpus for training: from raw documents to a mix of sources.

Every stage takes the documents its predecessor kept and returns those it
keeps, with the same columns; the last adds how often each goes into the mix.

Stages judge rows by id and text, never by id alone: rows that share an id or
have none are kept or dropped by what their own text holds. Null and empty texts
have no letters, so the first stage drops them; later stages keep them. Other
columns, whatever their names, pass through unread, and empty tables stay empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm.decontaminate import find_benchmark_items
from promolens.llm.frames import saved, small_side
from promolens.llm.jobs import held_out
from promolens.llm.langid import fit_languages, identify_languages
from promolens.llm.mixing import mix_sources, word_count
from promolens.llm.secrets import all_secrets, known_secrets, random_strings, redacted
from promolens.llm.simhash import simhash_groups


KEY = "__row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """Adds a key that only rows with the same id and text share."""
    return docs.withColumn(KEY, F.xxhash64("doc_id", F.col("doc_id").isNull(), "text", F.col("text").isNull()))


def _without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Keyed documents whose key isn't in the one column of ``keys``."""
    return docs.join(small_side(keys.toDF(KEY).distinct()), KEY, "left_anti").drop(KEY)


def _once(docs: DataFrame) -> DataFrame:
    """One row per key. Only rows that are repeated are shuffled with their texts."""
    repeated = small_side(docs.groupBy(KEY).count().where("count > 1").select(KEY))
    return docs.join(repeated, KEY, "left_anti").unionByName(docs.join(repeated, KEY, "left_semi").dropDuplicates([KEY]))


def keep_identified(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents without an identifiable language: no letters, or no language that holds half of them."""
    rows = _keyed(docs)
    found = identify_languages(rows, fit_languages(docs.where(~F.coalesce(held_out(), F.lit(False)))), KEY)
    return _without(rows, found.where("lang = 'und' or score < 0.5").select("id"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest key; repeated rows are one document."""
    rows = _keyed(docs)
    return _without(_once(rows), simhash_groups(rows, KEY, width=3, max_bits=2).where("id <> component_id").select("id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    benchmark = spark.read.parquet(f"{corpus_dir}/benchmark.parquet")
    rows = _keyed(docs)
    return _without(rows, find_benchmark_items(rows, benchmark, KEY).select("id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    spans = all_secrets(known_secrets(F.col("text")), random_strings(F.col("text")))
    clean = docs.withColumn("__spans", spans).withColumn("text", redacted(F.col("text"), F.col("__spans")))
    return clean.withColumn("n_chars", F.when(F.size("__spans") > 0, F.length("text")).otherwise(F.col("n_chars"))).drop("__spans")


def mix(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """The documents that the source mix takes, with the number of copies in ``copies``, which replaces a column of that name."""
    rows = _keyed(docs).select(KEY, "source", "text", F.struct(*(c for c in docs.columns if c != "copies")).alias("row"))
    mixed = mix_sources(rows, word_count(F.col("text")), KEY)
    return mixed.select("row.*", "mix.copies").where("copies > 0")


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("mix", mix),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``corpus_dir``; each stage's result is stored once."""
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, corpus_dir))
    return STAGES[-1][1](spark, docs, corpus_dir)
