"""Whole jobs over the text tables of a folder: each reads a table, applies one
operator with production settings and returns its result.

Tokenizer files are taken from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from framestream.llm import (
    exact_search, language_id, licences, near_duplicates, packing, phrases, quality_model, quality_rules, secret_scan,
    segmentation, token_counts, zip_archives,
)
from framestream.sources.storage import new_location
from framestream.sources.tables import table_path

HIGH_QUALITY = 0.3
TOKEN_LIMIT = 1024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(parts: int, part: int) -> Column:
    """Rows that no model learns from, by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences of 4096 tokens, a row per piece."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packed.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def language_model(docs: DataFrame) -> tuple[list[str], language_id.ByteGru | None]:
    return language_id.train_language_model(docs.where(~held_out(4, 2)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a network trained on three quarters of them."""
    docs = _table(spark, folder, "documents")
    found = language_id.identify_language(docs, language_model(docs))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds credentials or strings that look like keys."""
    found = secret_scan.find_secrets(_table(spark, folder, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, secret_scan.KNOWN), F.sha2(joined("known"), 256).alias("base_sha256"), joined("spans").alias("spans")
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to ZIP-packaged web archives, and what reading them back gives."""
    packages = zip_archives.write_packages(_table(spark, folder, "pages"), new_location(spark, "packages"))
    return zip_archives.read_packages(packages).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs of documents that state a licence, with its family."""
    return licences.find_licences(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, and the one of each group to keep."""
    return near_duplicates.near_duplicate_groups(_table(spark, folder, "documents"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return exact_search.top_k_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Documents kept or rejected by the combined votes of quality rules."""
    judged = quality_rules.judge_quality(_table(spark, folder, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & (F.col("good_probability") >= 0.5)).alias("kept"), "good_probability",
    )


def quality_model_of(spark: SparkSession, docs: DataFrame, folder: str) -> quality_model.FactorisationMachine:
    labels = _table(spark, folder, "labels").select("doc_id", "quality").where(~held_out(5, 0))
    return quality_model.train_quality_model(docs, labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, by a model of the labelled ones."""
    docs = _table(spark, folder, "documents")
    scored = quality_model.score_quality(docs, quality_model_of(spark, docs, folder))
    return scored.select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= HIGH_QUALITY).cast("int").alias("predicted")
    )


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled subword segmentation of every document, decoded again to show that nothing is lost."""
    docs, model = _table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model")
    cut = segmentation.sample_segmentations(docs, model)
    return segmentation.decode_pieces(cut, model).select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), F.sha2("text", 256).alias("text_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds a context of 1024 tokens."""
    counted = token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 strongest collocations among phrases that occur 100 times or more."""
    return phrases.collocations(_table(spark, folder, "documents"))
