"""Corpus jobs: each reads the tables under a folder and returns one operator's result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm.chunks import repeated_chunks
from promolens.llm.decontaminate import find_benchmark_items
from promolens.llm.langid import fit_languages, identify_languages
from promolens.llm.mixing import mix_sources, word_count
from promolens.llm.neighbours import near_vectors
from promolens.llm.personal import ALWAYS, find_personal_data
from promolens.llm.phrases import collocations, frequent_phrases
from promolens.llm.secrets import all_secrets, known_secrets, listed, random_strings
from promolens.llm.simhash import simhash_groups
from promolens.llm.substrings import remove_repeats
from promolens.llm.warc import read_archives, write_archives
from promolens.llm.whitening import fit_whitening, identity_error, whiten
from promolens.sources.storage import checkpoint_base


def _table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Groups of documents whose three-word SimHash fingerprints chain at two bits or fewer."""
    groups = simhash_groups(_table(spark, corpus_dir, "documents"), width=3, max_bits=2)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(doc_id: str = "doc_id"):
    """True for the quarter of the documents that language models are tested on, never fitted to."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predicted language of every document, by a model fitted to the documents that aren't held out."""
    docs = _table(spark, corpus_dir, "documents")
    found = identify_languages(docs, fit_languages(docs.where(~held_out())))
    return found.select(F.col("id").alias("doc_id"), held_out("id").alias("held_out"), F.col("lang").alias("lang_pred"), "score", "spans")


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    docs = _table(spark, corpus_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    mix = mix_sources(docs, F.col("size"), weights=(3, 1, 2), share=1.5, most=2)
    return mix.select("doc_id", "size", "mix.source_size", "mix.target", (F.col("mix.copies") * F.col("size")).alias("taken"), "mix.copies")


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Credentials in every document: counts and a digest of the known shapes, and all spans with the random strings."""
    found = _table(spark, corpus_dir, "documents").select("doc_id", known_secrets(F.col("text")).alias("known"), random_strings(F.col("text")).alias("random"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
                        listed(all_secrets(F.col("known"), F.col("random"))).alias("spans"))


def benchmark_quotes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Documents that quote a benchmark item, with the item, the place and the number of edits."""
    found = find_benchmark_items(_table(spark, corpus_dir, "documents"), _table(spark, corpus_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Documents that share chunks of text with others or repeat their own, with the bytes to remove so that one copy stays."""
    found = repeated_chunks(_table(spark, corpus_dir, "documents"))
    size = lambda spans: F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(F.col("id").alias("doc_id"), size("repeated").alias("n_repeated"), size("removed").alias("n_removed"), "repeated", "removed")


def near_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.9 or more: number of links, group, and whether the vector stays when groups are thinned to one."""
    found = near_vectors(_table(spark, corpus_dir, "embeddings"), least=0.9)
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def archived_pages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Write all pages to WARC archives in the shared folder, read them back and list the records."""
    archives = write_archives(_table(spark, corpus_dir, "pages"), f"{checkpoint_base(spark)}/warc-{uuid.uuid4().hex}")
    page = lambda c: F.regexp_extract(c, "[0-9-]+$", 0).cast("long")
    return read_archives(archives).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                          F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"))


def texts_without_repeats(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once, as sizes and a digest."""
    found = remove_repeats(_table(spark, corpus_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the kinds that are always reported, and all spans with their scores."""
    found = find_personal_data(_table(spark, corpus_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*ALWAYS))
    return found.select(F.col("id").alias("doc_id"), *map(count, ALWAYS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), F.transform("spans", lambda s: s["score"]).alias("scores"))


def whitened_embeddings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The 32 strongest components of every embedding, scaled to unit variance, with the quality of the fit."""
    table = _table(spark, corpus_dir, "embeddings")
    model = fit_whitening(table, most=32)
    shares = F.array(*(F.lit(float(v)) for v in model.variances / (model.total or 1.0))).cast("array<double>")
    rows = whiten(table, model).select("id", "deviation", F.posexplode("white").alias("at", "whitened"))
    return rows.select(F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                       F.expr("try_cast(deviation as long)").alias("deviation"), "whitened", F.get(shares, F.col("at")).alias("explained"),
                       F.lit(identity_error(table, model)).alias("identity_error"))


def fixed_phrases(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in each language."""
    return collocations(frequent_phrases(_table(spark, corpus_dir, "documents"), least=30), top=2000)
