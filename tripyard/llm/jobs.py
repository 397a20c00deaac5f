"""Corpus jobs: each takes the Spark session and the folder of input tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard.llm import (
    chat_format,
    language_id,
    license_scan,
    main_text,
    mixing,
    near_dedup,
    packing,
    quality_passages,
    quality_rules,
    secret_scan,
    token_alignment,
    vector_search,
    whitening,
)
from tripyard.sources.tables import read_table

#: Quality score from which a document counts as good.
GOOD_FROM = 0.7


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents that no model learns from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and which one of each to keep."""
    return near_dedup.near_duplicates(read_table(spark, sf_dir, "documents"), shingle_words=3, percent=85)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    documents = read_table(spark, sf_dir, "documents")
    model = language_id.train(documents.where(~held_out(F.col("doc_id"))))
    found = language_id.identify(documents, model)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")


def document_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    documents, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    trees = quality_rules.train(documents, labels.where(~held_out(F.col("doc_id"))))
    return quality_rules.apply_rules(documents, trees)


def document_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from labelled documents that are not held out."""
    documents, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = quality_passages.train(documents, labels.where(~held_out(F.col("doc_id"))))
    scored = quality_passages.score(documents, model)
    predicted = (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", predicted)


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.extract(read_table(spark, sf_dir, "pages"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern spans, and all spans."""
    found = secret_scan.scan(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["rank"] == secret_scan.KINDS.index(kind))).cast("long")
    spans = F.array_sort(F.concat("base", "added"), secret_scan.by_start)
    return found.select(
        F.col("doc_id").cast("long"),
        *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secret_scan.listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        secret_scan.listed(spans).alias("spans"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Conversations formatted into training windows, and digests of what reading the windows back gives."""
    read = chat_format.read_back(chat_format.format_windows(conversations))
    digest = lambda name: F.sha2(F.col(name).cast("binary"), 256)
    return read.select(
        "conv_id",
        "n_turns",
        digest("turns").alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        digest("loss").alias("loss_sha256"),
        "formatted_chars",
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The words that each document gives to a mix of all sources by weight."""
    mixed = mixing.mix(read_table(spark, sf_dir, "documents"))
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(F.col("doc_id").cast("long"), "size", "source_size", "target", taken, "source", "copies")


def _steps(x: Column) -> Column:
    """Whole steps of 1/256 in ``x``, as double; a value that is not finite stays so."""
    scaled = x.cast("double") * 256
    return F.when(F.abs(scaled) < 2.0**53, F.floor(scaled).cast("double")).otherwise(scaled)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest-scoring other vectors for every fiftieth vector, in whole steps of 1/256."""
    rows = read_table(spark, sf_dir, "embeddings")
    scaled = F.transform("embedding", _steps)
    return vector_search.top_k(rows.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in sequences of 4096 tokens."""
    return packing.pack(read_table(spark, sf_dir, "documents"), word_tokenizer())


def word_tokenizer(folder: str | None = None) -> str:
    """The content of the word tokenizer's file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses that each document names or whose notice it carries."""
    found = license_scan.scan(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    labels = F.array_sort(F.array_distinct(F.concat("named", F.col("notices.label"))))
    carried = F.coalesce(F.array_max("notices.contained"), F.lit(0.0))
    return found.select(
        F.col("doc_id").cast("long"),
        "n_words",
        F.col("n_places").alias("n_base"),
        F.col("first_place").alias("first_word"),
        F.col("last_place").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_places") > 0, 1.0).otherwise(carried).alias("score"),
    )


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How two tokenizers align on each document, and how usual its linked tokens are in the corpus."""
    found = token_alignment.align(read_table(spark, sf_dir, "documents"), alignment_tokenizers())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return found.withColumn("groups_sha256", digest).drop("groups")


def alignment_tokenizers(folder: str | None = None) -> token_alignment.Tokenizers:
    """The byte-level and the piece tokenizer in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    files = Path(folder or os.environ["TOKENIZER_DIR"])
    byte_level = (files / "byte_bpe_50k.json").read_text(encoding="utf-8")
    return token_alignment.Tokenizers(byte_level, (files / "piece_bpe_32k.model").read_bytes())


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding's scores on the eight strongest components, scaled to unit variance."""
    return whitening.whiten(read_table(spark, sf_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
