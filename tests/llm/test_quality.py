"""Test the quality classifier on held-out labels and edge-case rows."""

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loopwise.llm.documents import held_out, read_table
from loopwise.llm.quality import filter_by_quality, score_quality, train_quality_model
from loopwise.llm.queries import quality_scores
from tests.llm.corpus import (
    make_documents,
    generate_edge_case_texts,
    generate_text,
    shouting,
    stuttering,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(1)
    rows = [
        (
            n,
            [str, str, shouting, stuttering][n % 4](generate_text(rng, 60)),
            int(n % 4 < 2),
        )
        for n in range(200)
    ]
    rows += [
        *rows[:20],
        (None, "no id", 1),
        (200, "no label", None),
        (201, "not a label", 7),
        (202, None, 0),
    ]
    return with_conflicting_columns(make_documents(spark, rows, quality="int"))


def test_classifies_held_out_documents_without_label_leakage(
    spark, larger_dir, tmp_path
):
    labels = read_table(spark, larger_dir, "labels")
    scores = {row.doc_id: row for row in quality_scores(spark, larger_dir).collect()}
    assert len(scores) == read_table(spark, larger_dir, "documents").count()
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    for quality, min_recall in ((1, 0.98), (0, 0.85)):
        held_out_rows = labels.filter(
            held_out() & (F.col("quality") == quality)
        ).collect()
        assert (
            np.mean([scores[row.doc_id].predicted == quality for row in held_out_rows])
            >= min_recall
        )

    flipped_labels = labels.withColumn(
        "quality", F.when(held_out(), 1 - F.col("quality")).otherwise(F.col("quality"))
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    read_table(spark, larger_dir, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert {
        row.doc_id: row for row in quality_scores(spark, str(tmp_path)).collect()
    } == scores


def test_drops_unseen_low_quality_text_and_scores_edge_case_rows(spark, labelled):
    rng = Random(2)
    model = train_quality_model(labelled, labelled)
    assert model.examples == 201
    trailing_noise_text = (
        f"{generate_text(rng, 200)} {shouting(generate_text(rng, 20_000))}"
    )
    texts = [
        generate_text(rng, 40),
        shouting(generate_text(rng, 40, "fr")),
        stuttering(generate_text(rng, 9, "el")),
        trailing_noise_text,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*enumerate(texts), (None, texts[0]), (0, texts[0])])
    )
    assert filter_by_quality(docs, model).collect() == [
        row for row in docs.collect() if row.text == texts[0]
    ]

    edge_case_docs = make_documents(
        spark, enumerate(generate_edge_case_texts(rng))
    ).withColumn("score", F.lit("own"))
    scores = [row.score for row in score_quality(edge_case_docs, model).collect()]
    assert all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == pytest.approx(1 / (1 + np.exp(-model.weights[-1])))


def test_sample_size_limits_training_examples(labelled):
    assert (
        train_quality_model(labelled, labelled, sample_size=30, epochs=1).examples == 30
    )


def test_sharded_training_fits_separable_data(spark):
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 1, 'fine', 'poor') AS text", "id % 2 AS quality"
    )
    assert (
        score_quality(docs, train_quality_model(docs, docs))
        .filter("predicted <> quality")
        .isEmpty()
    )


def test_model_without_training_examples_keeps_all_documents(labelled):
    model = train_quality_model(labelled.limit(0), labelled)
    assert {row.score for row in score_quality(labelled, model).collect()} == {0.5}
    assert filter_by_quality(labelled, model).count() == labelled.count()
    assert score_quality(labelled.limit(0), model).collect() == []
