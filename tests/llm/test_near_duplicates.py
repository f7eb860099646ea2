"""Test MinHash signatures against exact weighted Jaccard similarity, and clusters against an all-pairs comparison."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pytest

from loopwise.llm.darts import dart_minhash_signatures
from loopwise.llm.documents import read_table
from loopwise.llm.near_duplicates import (
    TEXTS_PER_PART,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from loopwise.llm.queries import near_duplicate_documents
from loopwise.session import using_settings
from tests.llm.corpus import (
    make_documents,
    find_connected_components,
    generate_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)


def weighted_jaccard(left: dict, right: dict) -> float:
    intersection = sum(min(left[key], right[key]) for key in left.keys() & right.keys())
    return intersection and intersection / (
        sum(left.values()) + sum(right.values()) - intersection
    )


def weighted_shingles(text: str) -> dict:
    words = text.encode().lower().split()
    counts = Counter(
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def cluster_by_brute_force(texts: dict[int, str]) -> dict[int, int]:
    shingles = {doc_id: weighted_shingles(text) for doc_id, text in texts.items()}
    pairs = combinations(texts, 2)
    return find_connected_components(
        texts,
        [(a, b) for a, b in pairs if weighted_jaccard(shingles[a], shingles[b]) >= 0.8],
    )


def compute_signatures(sets: list[dict], num_hashes: int) -> np.ndarray:
    rows = [
        (set_id, element, weight)
        for set_id, weights in enumerate(sets)
        for element, weight in weights.items()
    ]
    return dart_minhash_signatures(*map(np.array, zip(*rows, strict=True)), num_hashes)


def mutate_text(rng: Random, text: str, num_changes: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), num_changes):
        words[pos] = generate_text(rng, 1, "el")
    return " ".join(words)


@pytest.mark.parametrize(
    ("elements", "heaviest"), [(1, 1.0), (3, 40.0), (50, 0.2), (50, 5.0), (40_000, 2.0)]
)
def test_signature_match_rate_approximates_weighted_jaccard(elements, heaviest):
    rng = Random(elements)
    sets = [
        {key: rng.uniform(0.1, 1) * heaviest for key in range(n, elements + 2 * n)}
        for n in (0, 0, 1)
    ]
    signatures = compute_signatures(sets, 2_000)
    for i, j in combinations(range(3), 2):
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            weighted_jaccard(sets[i], sets[j]), abs=0.04
        )
    assert (compute_signatures(sets[1:2], 2_000)[0] == signatures[1]).all()


def test_query_matches_brute_force_clustering(spark, sample_dir):
    expected = cluster_by_brute_force(
        dict(
            read_table(spark, sample_dir, "documents")
            .select("doc_id", "text")
            .collect()
        )
    )
    assert sorted(
        map(tuple, near_duplicate_documents(spark, sample_dir).collect())
    ) == sorted(
        (doc_id, canonical_id, doc_id == canonical_id)
        for doc_id, canonical_id in expected.items()
    )


def test_tiling_preserves_connectivity_for_dense_clusters_chains_and_boilerplate(
    spark, as_if_huge
):
    rng = Random(1)
    base = generate_text(rng, 150)
    boilerplate = generate_text(rng, 100)
    chain = [generate_text(rng, 100)]
    for _ in range(25):
        chain.append(mutate_text(rng, chain[-1], 1))
    texts = [
        *chain,
        *[base] * 150,
        *[mutate_text(rng, base, rng.randint(1, 6)) for _ in range(120)],
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(8, 45))}" for _ in range(200)
    ]
    texts += [f"{text} {generate_text(rng, 1)}" for text in texts[-20:]]
    rng.shuffle(texts)
    with using_settings(spark, {TEXTS_PER_PART.key: 4}):
        actual = cluster_near_duplicates(
            make_documents(spark, enumerate(texts))
        ).collect()
    assert {row.doc_id: row.class_id for row in actual} == cluster_by_brute_force(
        dict(enumerate(texts))
    )


def test_handles_edge_case_rows_and_similarity_threshold_boundary(spark):
    rng = Random(2)
    edge_cases = generate_edge_case_texts(rng)
    words_a = generate_text(rng, 14).split()
    words_b = generate_text(rng, 13).split()
    rows = [
        *enumerate(edge_cases),
        *enumerate(edge_cases, 10),
        (None, edge_cases[4]),
        (4, edge_cases[4]),
        (18, mutate_text(rng, edge_cases[7], 300)),
    ]
    rows += [
        (20, " ".join(words_a)),
        (21, " ".join(words_a[:12])),
        (22, " ".join(words_b)),
        (23, " ".join(words_b[:11])),
    ]
    rows += [
        (24, "Two words"),
        (25, " two\nWORDS "),
        (26, "two words more"),
        (27, edge_cases[7][:20_000]),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows))
    duplicate_of = {**{n: n - 10 for n in range(11, 18)}, 18: 7, 21: 20, 25: 24}
    assert Counter(map(tuple, cluster_near_duplicates(docs).collect())) == Counter(
        (doc_id, duplicate_of.get(doc_id, doc_id), doc_id not in duplicate_of)
        for doc_id, _ in rows
    )
    deduplicated_docs = drop_near_duplicates(docs)
    assert deduplicated_docs.columns == docs.columns
    expected = Counter({row for row in rows if row[0] not in duplicate_of})
    assert (
        Counter((row.doc_id, row.text) for row in deduplicated_docs.collect())
        == expected
    )


def test_empty_corpus_yields_no_clusters(spark):
    assert cluster_near_duplicates(make_documents(spark, [])).collect() == []
