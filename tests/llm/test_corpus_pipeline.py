"""Every stage treats rows with null and repeated ids one by one."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from framestream.llm import quality_model, queries
from tests.llm.conftest import prose

SCHEMA = "doc_id long, text string, lang string, n_chars long"


def rows_of(spark, texts):
    return spark.createDataFrame([(i, text, "en", len(text)) for i, text in texts], SCHEMA)


def texts_of(docs):
    return sorted((row["text"] for row in docs.collect()), key=str)


@pytest.fixture()
def good_and_bad(spark):
    good = [(i, prose(k, 80)) for k, i in enumerate([None, None, 7, 7, 8])]
    return good, rows_of(spark, good + [(i, "12 34 &&&") for i in (None, 7, 9)])


def test_quality_judges_rows_alone(spark, good_and_bad, monkeypatch):
    good, docs = good_and_bad
    monkeypatch.setattr(queries, "quality_model_of", lambda *_: None)
    monkeypatch.setattr(quality_model, "quality_score", lambda text, model: F.when(text.contains("&"), 0.0).otherwise(1.0))
    assert texts_of(corpus_pipeline.keep_good_quality(spark, docs, "")) == sorted(text for _, text in good)


def test_language_judges_rows_alone(spark, good_and_bad):
    good, docs = good_and_bad
    assert texts_of(corpus_pipeline.keep_known_languages(spark, docs, "")) == sorted(text for _, text in good)


def test_one_row_of_a_group_stays(spark):
    same, other = prose(1, 80), prose(2, 80)
    docs = rows_of(spark, [(None, same), (5, same), (5, same + " end"), (3, other), (5, prose(3, 80)), (None, prose(4, 80)), (None, prose(4, 80))])
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 3, 5, 5]
    assert len(set(texts_of(kept))) == 4


def test_secrets_are_masked_in_every_row(spark):
    secret = "password=abcdefghijklmnop"  # made up
    docs = rows_of(spark, [(None, f"a {secret}"), (4, f"b {secret}"), (4, f"long {secret} c"), (4, "clean")])
    masked = corpus_pipeline.mask_secrets(spark, docs, "")
    assert texts_of(masked) == ["a [secret]", "b [secret]", "clean", "long [secret] c"]


def test_packing_holds_every_row(spark):
    docs = rows_of(spark, [(None, "one"), (None, "two"), (4, "one"), (4, "one")])
    assert corpus_pipeline.pack_sequences(spark, docs, "").count() == 4


STAGES = dict(corpus_pipeline.STAGES)


@pytest.mark.parametrize("name", [name for name in STAGES if name != "packing"])
def test_stages_keep_columns_of_any_name(spark, scratch_dir, name):
    spark.createDataFrame([(i, i % 2) for i in range(9)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    clash = {c: F.lit("clash") for c in ("_row", "row", "spans", "known", "id", "score", "component_id")}
    docs = rows_of(spark, [(i, prose(i, 80)) for i in range(8)] + [(9, prose(1, 9))]).union(spark.createDataFrame([(10, None, None, None)], SCHEMA)).withColumns(clash)
    out = STAGES[name](spark, docs, scratch_dir)
    assert out.columns == docs.columns and out.where("_row != 'clash'").count() == 0
    assert STAGES[name](spark, docs.limit(0), scratch_dir).count() == 0


def test_texts_of_the_quality_sample_alone_are_moved(spark, scratch_dir, monkeypatch):
    """Scoring reads the texts in place: no exchange of the plan carries them."""
    spark.createDataFrame([(i, prose(i, 30)) for i in range(9)], "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, i % 2) for i in range(9)], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    plan = queries.document_quality(spark, scratch_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
