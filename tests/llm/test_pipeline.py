"""Test the pipeline on a synthetic corpus with known documents for each filtering stage to remove."""

from collections import Counter
from random import Random

import pytest

from corpus_pipeline import STAGES, run
from loopwise.llm.documents import CORPUS_TABLES, read_table
from loopwise.plans.workspace import create_local_df, written
from tests.llm.corpus import (
    make_documents,
    generate_edge_case_texts,
    generate_text,
    shouting,
    with_conflicting_columns,
)

COLUMNS = {"lang": "string", "source": "string"}


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> tuple[str, dict[str, set[int]]]:
    """Write synthetic tables and return their directory and the IDs each filtering stage should remove."""
    rng = Random(1)
    data_dir = tmp_path_factory.mktemp("planted")
    benchmark_text = generate_text(rng, 25)
    texts = [(generate_text(rng, 80, lang), lang) for lang in ("de", "nl", "fr") * 40]
    texts += [(shouting(generate_text(rng, 80)), "de") for _ in range(40)]
    texts += [
        (" ".join(str(rng.randrange(1000)) for _ in range(40)), None) for _ in range(10)
    ]
    texts += [
        texts[0],
        (f"{texts[1][0]} One more.", "nl"),
        (f"{generate_text(rng, 60)} {benchmark_text}", "de"),
    ]
    rows = [
        (n, text, lang, ["a", "b", None][n % 3]) for n, (text, lang) in enumerate(texts)
    ]
    with_conflicting_columns(
        make_documents(spark, [*rows, rows[5]], **COLUMNS)
    ).write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, int(n not in range(120, 160)), 0) for n in range(170)]
    for name, table_rows in (("labels", labels), ("benchmark", [(1, benchmark_text)])):
        create_local_df(spark, table_rows, CORPUS_TABLES[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    removed_ids = set(range(120, 160)), set(range(160, 170)), {170, 171}, {172}
    return str(data_dir), dict(
        zip([name for name, _ in STAGES], removed_ids, strict=False)
    )


def test_each_stage_removes_exactly_the_expected_documents(spark, planted):
    data_dir, removed_ids = planted
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        filtered_docs = written(stage(spark, docs, data_dir))
        assert filtered_docs.schema == docs.schema
        assert {row.doc_id: row for row in filtered_docs.collect()} == {
            row.doc_id: row
            for row in docs.collect()
            if row.doc_id not in removed_ids[name]
        }
        docs = filtered_docs
    assert docs.count() == 120
    mixed = STAGES[-1][1](spark, docs, data_dir).collect()
    assert Counter(row.source for row in mixed) == {"a": 80, "b": 33, None: 67}
    assert len({(row.doc_id, row.epoch) for row in mixed}) == 180


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, planted, name, stage):
    rows = [
        (n, text, None, None)
        for n, text in enumerate(generate_edge_case_texts(Random(2)))
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [*rows, rows[4], (None, None, None, None)], **COLUMNS)
    )
    output_docs = stage(spark, docs, planted[0]).drop("epoch")
    input_rows = docs.collect()
    assert all(row in input_rows for row in output_docs.collect())
    assert stage(spark, docs.limit(0), planted[0]).isEmpty()


def test_end_to_end_run_retains_most_documents_and_removes_duplicates(
    spark, sample_dir
):
    docs = read_table(spark, sample_dir, "documents")
    mixed = run(spark, sample_dir)
    assert mixed.columns == [*docs.columns, "epoch"]
    first_epoch = mixed.filter("epoch = 1")
    assert (
        docs.count() / 2
        < first_epoch.select("text").distinct().count()
        == first_epoch.count()
        < mixed.count()
    )
