"""Test source mixing against hand-computed and brute-force targets."""

import re
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest

from loopwise.llm.documents import read_table
from loopwise.llm.mixing import fixed_weights, plan_mix, round_robin_weights
from loopwise.llm.queries import source_mix
from loopwise.session import using_settings
from tests.llm.corpus import (
    make_documents,
    generate_edge_case_texts,
    with_conflicting_columns,
)


def allocate_budget(budget: float, weights: dict, capacities: dict) -> dict:
    """Allocate a budget by weight, recursively redistributing any excess over a source's capacity."""
    targets = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: capacities[source]
        for source in weights
        if targets[source] > capacities[source]
    }
    remaining_weights = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped
        | allocate_budget(budget - sum(capped.values()), remaining_weights, capacities)
        if capped
        else targets
    )


def test_default_mix_is_within_half_a_document_of_each_target(
    spark, larger_dir, capsys
):
    docs = read_table(spark, larger_dir, "documents").collect()
    word_counts = {
        doc.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", doc.text)) for doc in docs
    }
    totals = Counter()
    for doc in docs:
        totals[doc.source] += word_counts[doc.doc_id]
    weights = dict(zip(sorted(totals), cycle((3, 1, 2))))
    targets = allocate_budget(
        1.5 * totals.total(),
        weights,
        {source: 2 * size for source, size in totals.items()},
    )

    result = source_mix(spark, larger_dir)
    rows_by_source = defaultdict(list)
    for row in result.collect():
        assert (row.size, row.source_size) == (
            word_counts.pop(row.doc_id),
            totals[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
        rows_by_source[row.source].append(row)
    assert not word_counts
    for source, rows in rows_by_source.items():
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
    result.explain()
    assert not re.search("Python|Arrow|Sort", capsys.readouterr().out)


def test_skewed_source_meets_exact_target_and_smaller_mixes_are_subsets(
    spark, as_if_huge
):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'word' AS text", "if(id < 20000, 'hot', 'cold') AS source"
    )
    plan = plan_mix(docs, fixed_weights({"hot": 1, "cold": 1}), [0.1, 0.5, 0.9])
    sampled_ids = defaultdict(set)
    for row in plan.allotments().filter("copies > 0").collect():
        sampled_ids[row.share].add(row.doc_id)
    counts_by_share = {
        share: (sum(doc_id < 20_000 for doc_id in ids), len(ids))
        for share, ids in sampled_ids.items()
    }
    assert counts_by_share == {
        0.1: (1_500, 3_000),
        0.5: (7_500, 15_000),
        0.9: (17_000, 27_000),
    }
    assert sampled_ids[0.1] < sampled_ids[0.5] < sampled_ids[0.9]
    assert {
        row.doc_id for row in plan.mix(docs.repartition(3), 0.5).collect()
    } == sampled_ids[0.5]


def test_handles_edge_case_rows_and_budget_exceeding_total_capacity(spark):
    rows = [
        (n, text, None) for n, text in enumerate(generate_edge_case_texts(Random(1)))
    ]
    rows += [
        (None, "no id", "web"),
        *[(20, "said twice", "web")] * 2,
        (21, "", "mute"),
        (22, "left out", "other"),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows, source="string"))
    plan = plan_mix(
        docs, fixed_weights({None: 1, "web": 5, "mute": 9}), [7], max_epochs=2
    )
    mixed = plan.mix(docs, 7)
    assert mixed.columns == [*docs.columns, "epoch"]
    expected_ids = [doc_id for doc_id, _, source in rows if source in (None, "web")]
    assert Counter(
        (row.doc_id, row.epoch, row.draw) for row in mixed.collect()
    ) == Counter(
        (doc_id, epoch, "own draw") for doc_id in expected_ids for epoch in (1, 2)
    )
    with pytest.raises(ValueError, match="not for 1"):
        plan.mix(docs, 1)


def test_round_robin_weights_follow_code_point_order_across_partitions(spark):
    names = [
        "",
        "B",
        "a",
        *[f"s{n:03}" for n in range(100)],
        "\N{REPLACEMENT CHARACTER}",
        "\N{GRINNING FACE}",
        None,
    ]
    sources = make_documents(
        spark, [(0, "", name) for name in reversed(names)], source="string"
    ).select("source")
    with using_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert dict(round_robin_weights((3, 1, 2))(sources).collect()) == dict(
            zip(names, cycle((3, 1, 2)))
        )


def test_empty_corpus_yields_empty_mix(spark):
    assert (
        plan_mix(make_documents(spark, [], source="string"), round_robin_weights((1,)))
        .allotments()
        .collect()
        == []
    )
