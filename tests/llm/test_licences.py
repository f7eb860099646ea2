"""Test licence matching against brute-force Dice coefficients and known examples."""

import re
import textwrap
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from loopwise.llm.documents import read_table
from loopwise.llm.licence_templates import TEMPLATES
from loopwise.llm.licences import scan_licences
from loopwise.llm.queries import document_licences
from tests.llm.corpus import (
    make_documents,
    generate_edge_case_texts,
    generate_text,
    with_conflicting_columns,
)

FULL_TEXTS = dict(reversed(TEMPLATES))
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def dice(left_text: str, right_text: str) -> float:
    left, right = (
        Counter(pairwise(re.findall(r"[^\W_]+", text.lower())))
        for text in (left_text, right_text)
    )
    return 2 * (left & right).total() / (left.total() + right.total())


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = Random(1)
    templates = [*TEMPLATES[:11], *TEMPLATES[11::4]]
    texts = []
    for _, template_text in templates * 4:
        words = template_text.split()[: rng.choice([None, None, -2, 40])]
        for _ in range(rng.randint(0, len(words) // 4 + 1)):
            words.insert(rng.randint(0, len(words)), rng.choice(["foo", "the", *words]))
        texts.append(" ".join(words * rng.choice([1, 1, 1, 2])))
    expected = {}
    for doc_id, text in enumerate(texts):
        neg_score, licence = min(
            (-dice(text, template_text), licence)
            for licence, template_text in templates
        )
        expected[doc_id] = (
            (licence, pytest.approx(-neg_score))
            if -neg_score >= threshold
            else (None, None)
        )
    actual = scan_licences(
        make_documents(spark, enumerate(texts)), templates, threshold
    )
    assert {row.doc_id: (row.licence, row.dice) for row in actual.collect()} == expected


def test_detects_wrapped_edited_and_embedded_licences(spark):
    rng = Random(2)
    # The copyright holder is fictional.
    edited = (
        FULL_TEXTS["BSD-3-Clause"]
        .replace("the copyright holder nor", "Acme nor")
        .replace("\n", "\r\n\r\n")
    )
    comment = textwrap.indent(textwrap.fill(FULL_TEXTS["GPL-2.0"], 60), " * ")
    cases = {
        f"MIT License\n\nCopyright (c) 2020 Acme\n\n{FULL_TEXTS['MIT']}": ["MIT"],
        f"{generate_text(rng, 30_000)}\n{edited}\n{generate_text(rng, 50)}": [
            "BSD-3-Clause"
        ],
        f"/*\n{comment}\n */\nint main() {{}}": ["GPL-2.0"],
        f"{generate_text(rng, 99)}\nRELEASED UNDER THE MIT LICENCE\nAll rights reserved": [
            ALL_RIGHTS_RESERVED,
            "MIT",
        ],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Licensed under the Acme License.": [],
        "the software is provided to the public under the terms of the copyright": [],
        **dict.fromkeys(generate_edge_case_texts(rng), []),
    }
    rows = [
        *enumerate(cases),
        *enumerate(cases),
        (None, FULL_TEXTS["ISC"]),
        (None, FULL_TEXTS["MPL-2.0"]),
    ]
    actual = scan_licences(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    assert {row.doc_id: [match.licence for match in row.matches] for row in actual} == {
        None: ["ISC", "MPL-2.0"],
        **dict(enumerate(cases.values())),
    }
    assert [(row.licence, row.dice) for row in actual if row.doc_id is None] == [
        ("ISC", 1.0)
    ]


def test_query_flags_exactly_the_documents_with_licence_notices(
    spark, larger_dir, capsys
):
    docs = read_table(spark, larger_dir, "documents").collect()
    result = document_licences(spark, larger_dir)
    notice_pattern = re.compile(
        "(?im)^.{0,30}(under the [AGM]|under CC|rights reserved)"
    )
    expected = {doc.doc_id: bool(notice_pattern.search(doc.text)) for doc in docs}
    assert {row.doc_id: row.licence is not None for row in result.collect()} == expected
    result.explain()
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", capsys.readouterr().out)


def test_empty_corpus_or_template_list_yields_no_matches(spark):
    assert scan_licences(make_documents(spark, [])).collect() == []
    assert tuple(
        scan_licences(make_documents(spark, [(1, FULL_TEXTS["MIT"])]), []).first()
    ) == (1, None, None, [])
