"""Synthetic test documents in artificial languages."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.plans.workspace import create_local_df

SYLLABLES = {
    "de": "sch ein ung keit ber lich ach ü tz ver".split(),
    "nl": "ij oo aar een lijk ver sch ui oe te".split(),
    "es": "ción ado os as que ñ rr ez mente ie".split(),
    "fr": "eau oi eux é ment aux que ier ç è".split(),
    "el": "κα το με λο γία ος νη ρι πο σε".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "a b bucket count document draw first group id_key label name node part size stratum words _salt".split()


def generate_text(rng: Random, num_words: int, lang: str = "de") -> str:
    """Generate sentences of random words, long enough to avoid accidental duplicates."""
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    )


def shouting(text: str) -> str:
    """Generate low-quality text by uppercasing each word and appending exclamation marks."""
    return " ".join(f"{word.upper()}!!" for word in text.split())


def stuttering(text: str) -> str:
    """Generate low-quality text by repeating each of the first four words."""
    return " ".join(word for word in text.split()[:4] for _ in range(15))


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], **more: str
) -> DataFrame:
    """Create a DataFrame with `doc_id`, `text` and the extra columns in `more`."""
    return create_local_df(spark, rows, {"doc_id": "bigint", "text": "string", **more})


def with_conflicting_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names or types could break an operator."""
    edge_case_columns = {
        "with.dot": F.lit(1),
        "tags": F.create_map(F.lit("key"), F.lit("value")),
    }
    return rows.withColumns(
        {name: F.lit(f"own {name}") for name in CONFLICTING_COLUMNS} | edge_case_columns
    )


def generate_edge_case_texts(rng: Random) -> list[str | None]:
    """Return null, empty, whitespace-only, non-alphabetic, single-character, single-token and very long texts."""
    return [
        None,
        "",
        " \n\t",
        "12 + 34 = ?",
        "x",
        "\0",
        "y" * 100_000,
        generate_text(rng, 60_000),
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}
