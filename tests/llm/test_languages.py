"""Test language identification on held-out documents and edge-case rows."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loopwise.llm.documents import held_out, read_table, sample_training_documents
from loopwise.llm.languages import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from loopwise.llm.queries import document_languages
from tests.llm.corpus import (
    SYLLABLES,
    make_documents,
    generate_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)


def make_multilingual_documents(spark, seed: int, langs: list[str], num_words: int):
    rng = Random(seed)
    return make_documents(
        spark,
        [
            (n, generate_text(rng, num_words, lang), lang)
            for n, lang in enumerate(langs)
        ],
        lang="string",
    )


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (None, "no id", "xx"),
        (900, "no language", None),
        (901, None, "yy"),
        (902, "123", "zz"),
    ]
    docs = make_multilingual_documents(spark, 1, [*SYLLABLES] * 30, 50)
    return train_language_model(
        with_conflicting_columns(
            docs.union(docs).union(make_documents(spark, invalid_rows, lang="string"))
        )
    )


def test_identifies_held_out_documents_without_label_leakage(
    spark, larger_dir, tmp_path
):
    docs = read_table(spark, larger_dir, "documents")
    predictions = {
        row.doc_id: row for row in document_languages(spark, larger_dir).collect()
    }
    assert len(predictions) == docs.count()
    assert (
        np.mean(
            [
                predictions[doc.doc_id].lang_pred == doc.lang
                for doc in docs.filter(held_out()).collect()
            ]
        )
        >= 0.99
    )

    relabelled = docs.withColumn(
        "lang", F.when(held_out(), "xx").otherwise(F.col("lang"))
    )
    relabelled.repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    assert {
        row.doc_id: row for row in document_languages(spark, str(tmp_path)).collect()
    } == predictions


def test_trains_pairwise_classifiers_only_within_language_families(model):
    assert [(family.languages, len(family.duels)) for family in model.families] == [
        (("de", "nl"), 1),
        (("el",), 0),
        (("es", "fr"), 1),
    ]
    assert len(model.family_weights) == 3


def test_identifies_short_texts_regardless_of_case(spark, model):
    docs = make_multilingual_documents(spark, 2, [*SYLLABLES] * 20, 4).withColumn(
        "text", F.upper("text")
    )
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1
        for row in identify_languages(docs, model).collect()
    )
    assert {
        row.lang for row in filter_by_language(docs, model, wanted=["nl"]).collect()
    } == {"nl"}


def test_large_family_uses_one_vs_one_voting(spark):
    model = train_language_model(
        make_multilingual_documents(spark, 3, [*SYLLABLES] * 20, 50),
        families={"all": list(SYLLABLES)},
    )
    assert (len(model.family_weights), len(model.families[0].duels)) == (0, 10)
    assert (
        identify_languages(
            make_multilingual_documents(spark, 4, [*SYLLABLES] * 9, 9), model
        )
        .filter("lang <> lang_pred")
        .isEmpty()
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, model
):
    rng = Random(5)
    texts = [
        *generate_edge_case_texts(rng),
        f"{generate_text(rng, 3_000, 'nl')} {generate_text(rng, 30_000, 'es')}",
    ]
    docs = with_conflicting_columns(make_documents(spark, enumerate(texts))).withColumn(
        "score", F.lit("own")
    )
    predictions = [
        (row.lang_pred, row.score) for row in identify_languages(docs, model).collect()
    ]
    assert [
        n for n, prediction in enumerate(predictions) if prediction == ("und", 0)
    ] == [0, 1, 2, 3, 5]
    assert [lang for lang, _ in predictions[-2:]] == ["de", "es"]
    assert (
        filter_by_language(docs, model, min_score=0.99).collect()[-2:]
        == docs.collect()[-2:]
    )
    assert filter_by_language(docs.limit(4), model, min_score=0).isEmpty()


@pytest.mark.parametrize(("langs", "guess"), [([], ("und", 0)), (["fr"], ("fr", 1))])
def test_model_trained_on_zero_or_one_language(spark, langs, guess):
    model = train_language_model(make_multilingual_documents(spark, 6, langs, 20))
    docs = make_documents(spark, [(1, "some words"), (2, "123")])
    assert [
        (row.lang_pred, row.score) for row in identify_languages(docs, model).collect()
    ] == [guess, ("und", 0)]
    assert [row.doc_id for row in filter_by_language(docs, model).collect()] == [1]


def test_stratified_sample_caps_majority_language(spark):
    docs = spark.range(5_000).selectExpr(
        "id AS doc_id", "'word' AS text", "if(id < 7, 'rare', 'hot') AS lang"
    )
    sample = sample_training_documents(
        docs,
        docs.selectExpr("doc_id", "lang AS label", "lang AS stratum"),
        100,
        max_strata=2,
    )
    assert dict(sample.groupBy("label").count().collect()) == {"rare": 7, "hot": 50}
    with pytest.raises(ValueError, match="more than 1 classes"):
        train_language_model(docs, max_languages=1)
