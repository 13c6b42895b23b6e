"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it kept and returns the
documents it keeps, with their columns; the last returns token sequences.
``run`` writes every stage's result as Parquet before the next begins, so a lost
executor never repeats more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from framestream.llm import language_id, near_duplicates, packing, quality_model, queries, secret_scan
from framestream.sources.storage import new_location
from framestream.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects.  Every row is judged by its
    text alone; a null text counts as empty, and an empty table stays empty."""
    score = quality_model.quality_score(F.col("text"), queries.quality_model_of(spark, docs, sf_dir))
    return docs.where(score >= queries.HIGH_QUALITY)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language that the model knows, also
    those with a null text or without letters.  Every row is judged by its text
    alone, and an empty table stays empty."""
    return docs.where(language_id.language_of(F.col("text"), queries.language_model(docs))["lang_pred"] != "und")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, that with the smallest id.

    Ids may be null or repeated, so the rows are written once with a key of their
    own.  A null id comes last in its group, texts without words are in no group,
    and an empty table stays empty."""
    row = max(docs.columns, key=len) + "_row"  # a name that no column has
    path = new_location(spark, "rows")
    docs.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    groups = near_duplicates.near_duplicate_groups(rows, row).select(row, "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = groups.join(rows.select(row, "doc_id"), row).groupBy("component_id").agg(F.min(order)[row].alias(row))
    return rows.join(kept, row, "left_semi").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials and key-like strings in the texts.  No document goes,
    null texts stay null, and an empty table stays empty."""
    masked = secret_scan.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of 4096, a row per piece of a document.  A null text counts
    as empty, and an empty table gives no rows."""
    return packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs, folder = spark.read.parquet(table_path(sf_dir, "documents")), new_location(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
