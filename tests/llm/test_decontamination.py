"""Test indexed phrase search against reference SQL and a brute-force scan."""

import re
from collections import Counter
from random import Random

import duckdb
import pytest

from loopwise.llm.decontamination import find_contamination, drop_contaminated
from loopwise.llm.documents import CORPUS_TABLES
from loopwise.llm.phrase_index import SEGMENT_BYTES
from loopwise.llm.queries import CONTAMINATION_SQL, benchmark_contamination
from loopwise.plans.workspace import create_local_df
from loopwise.session import using_settings
from tests.compare import assert_same_table
from tests.llm.corpus import (
    make_documents,
    generate_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_reference_matches(
    text: str | None, items: list[tuple], window: int, slop: int
) -> tuple:
    """Return the word count, the word positions covered by matches, and the matched benchmark item IDs."""
    words = tokenize(text)
    covered_positions = set()
    matched_ids = set()
    for item_id, item in items:
        terms = tokenize(item)
        for phrase in {
            tuple(terms[pos : pos + window])
            for pos in range(max(len(terms) - window + 1, bool(terms)))
        }:
            for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
                candidates = iter(
                    enumerate(words[start : start + len(phrase) + slop], start)
                )
                positions = [
                    next((pos for pos, word in candidates if word == term), None)
                    for term in phrase
                ]
                if None not in positions:
                    covered_positions.update(range(start, positions[-1] + 1))
                    matched_ids.add(item_id)
    return (
        len(words),
        tuple(sorted(covered_positions)),
        tuple(sorted(matched_ids - {None})),
    )


def test_query_matches_reference_sql(spark, larger_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{larger_dir}/{name}.parquet'"
            )
        expected = connection.sql(CONTAMINATION_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(benchmark_contamination(spark, larger_dir).toArrow(), expected)


@pytest.mark.parametrize("slop", [0, 2])
def test_search_matches_brute_force_across_segments_and_blocks(spark, as_if_huge, slop):
    rng = Random(slop)

    def make_random_text(num_words: int) -> str:
        return "".join(
            rng.choice("aAbcdéÉ") + rng.choice([" ", ", ", "\n"])
            for _ in range(num_words)
        )

    items = [(n, make_random_text(rng.randint(4, 20))) for n in range(40)]
    items += [
        (40, None),
        (41, "?!"),
        (None, "without an id"),
        (42, "x"),
        (43, "the " * 30),
        (44, "the the"),
        items[0],
    ]
    texts = [make_random_text(rng.randint(0, 80)) for _ in range(60)]
    texts += [
        None,
        "",
        "X",
        "without",
        "an id",
        "WITHOUT-an_id",
        "the " * 3_000,
        items[1][1],
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "x y x")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    with using_settings(spark, {SEGMENT_BYTES.key: 500}):
        actual = find_contamination(
            docs, create_local_df(spark, items, CORPUS_TABLES["benchmark"]), 5, slop
        ).collect()

    def expand_spans(row) -> tuple[int, ...]:
        return tuple(pos for span in row.spans for pos in range(span.start, span.stop))

    assert Counter(
        (row.doc_id, row.n_words, expand_spans(row), tuple(row.item_ids))
        for row in actual
    ) == Counter(
        (doc_id, *find_reference_matches(text, items, 5, slop)) for doc_id, text in rows
    )
    assert all(row.n_hit == len(expand_spans(row)) for row in actual)


def test_drops_long_document_with_trailing_match_but_keeps_nine_word_overlap(spark):
    rng = Random(3)
    item_words = generate_text(rng, 30, "fr").split()
    texts = [
        *generate_edge_case_texts(rng),
        " ".join(item_words[:9]),
        f"{generate_text(rng, 50_000)} {' '.join(item_words[-10:])}",
    ]
    docs = with_conflicting_columns(make_documents(spark, enumerate(texts)))
    clean_docs = drop_contaminated(
        docs,
        create_local_df(spark, [(1, " ".join(item_words))], CORPUS_TABLES["benchmark"]),
    )
    assert sorted(clean_docs.collect()) == sorted(docs.collect())[:-1]


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "an item")]), ([(1, "a text")], [])]
)
def test_empty_tables_yield_no_contamination(spark, rows, items):
    actual = find_contamination(
        make_documents(spark, rows),
        create_local_df(spark, items, CORPUS_TABLES["benchmark"]),
    )
    assert list(map(tuple, actual.collect())) == [(1, 2, 0, [], [])] * len(rows)
