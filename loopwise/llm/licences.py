"""Licence detection using the Dice coefficient of word bigrams, implemented with DataFrame functions only.

For multisets of a and b bigrams with c in common, the coefficient is 2c / (a + b). It can reach a
threshold t only if c, and therefore the smaller multiset, is at least t / (2 - t) of the larger. This
bound prunes most passage-template pairs by size alone, with no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loopwise.llm.licence_templates import TEMPLATES
from loopwise.plans.workspace import create_local_df, written

# Templates are broadcast to every executor, so their total length is capped.
MAX_TEMPLATE_CHARS = 10_000_000
_MATCHES_TYPE = "array<struct<licence: string, dice: double>>"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect the licences in the `text` of each `doc_id`. `templates` holds (licence name, licence text) pairs.

    Case, punctuation, line wrapping and the spelling of "licence" are ignored. Templates are compared
    with the whole text, each paragraph, each line, and each run of lines made up mostly of template
    vocabulary, which detects long licences embedded in other text. A passage is assigned to its most
    similar template if the coefficient reaches `threshold`; ties go to the name that sorts first.

    The result lists all `matches` sorted by name, each with its highest `dice`, and the top match as
    `licence` and `dice`, which are null if nothing matches. Null, empty and one-word texts never match.
    Rows with the same id, including null, are aggregated together. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the threshold must lie above 0 and not above 1, but is {threshold}"
        )
    if sum(len(template_text) for _, template_text in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    # Relax the bound slightly so that floating-point error cannot prune a passage that lies exactly on it.
    min_ratio = threshold / (2 - threshold) * (1 - 1e-9)
    templates_df = create_local_df(
        docs.sparkSession, templates, {"licence": "string", "text": "string"}
    )
    templates_df = templates_df.select(
        "licence", _split_words(_normalise_text("text")).alias("words")
    ).filter(F.size("words") > 1)
    vocabulary = [
        row.word
        for row in templates_df.select(F.explode("words").alias("word"))
        .distinct()
        .collect()
    ]

    best_scores = (
        _score_passages(
            _extract_candidate_passages(docs, vocabulary, min_ratio),
            templates_df,
            min_ratio,
        )
        .filter(F.col("dice") >= threshold)
        .groupBy("doc_id", "passage")
        .agg(
            F.min(F.struct((-F.col("dice")).alias("rank"), "licence", "dice")).alias(
                "best"
            )
        )
        .groupBy("doc_id", "best.licence")
        .agg(F.max("best.dice").alias("dice"))
    )
    match = F.when(F.col("dice").isNotNull(), F.struct("licence", "dice"))
    top_match = F.get(
        F.filter(
            "matches",
            lambda candidate: candidate["dice"] == F.array_max("matches.dice"),
        ),
        0,
    )
    return (
        docs.select("doc_id")
        .unionByName(best_scores, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(match)).cast(_MATCHES_TYPE).alias("matches"))
        .select(
            "doc_id",
            top_match["licence"].alias("licence"),
            top_match["dice"].alias("dice"),
            "matches",
        )
    )


def _normalise_text(text_col: str) -> Column:
    """Normalise text to lower-case words separated by single spaces, preserving line breaks."""
    cleaned = F.regexp_replace(F.lower(text_col), r"[^\p{L}\p{N}\n]+", " ")
    return F.replace(cleaned, F.lit("licence"), F.lit("license"))


def _split_words(normalised: Column) -> Column:
    return F.array_remove(
        F.split(F.replace(normalised, F.lit("\n"), F.lit(" ")), " "), ""
    )


def _extract_candidate_passages(
    docs: DataFrame, vocabulary: Sequence[str], min_ratio: float
) -> DataFrame:
    """Return the `words` of each document's distinct passages that contain enough template vocabulary to match."""
    text, passage = F.col("text"), F.col("passage")
    paragraphs = F.array_distinct(F.array_append(F.split(text, r"\n ?\n"), text))
    multiline_blocks = F.filter(paragraphs, lambda block: block.contains("\n"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")
    vocabulary_hits = F.size(F.filter("words", lambda word: word.isin(*vocabulary)))
    # Exploding a single-element array makes Spark evaluate the expression once instead of in every filter that uses it.
    candidates = written(
        docs.select(
            "doc_id",
            F.xxhash64("text").alias("version"),
            _normalise_text("text").alias("text"),
        )
        .select(
            "doc_id",
            "version",
            F.posexplode(F.concat(lines, multiline_blocks)).alias("line", "passage"),
        )
        .withColumn("line", F.when(~passage.contains("\n"), F.col("line")))
        .select(
            "doc_id",
            "version",
            "line",
            F.explode(F.array(_split_words(passage))).alias("words"),
        )
        .filter(vocabulary_hits >= min_ratio * F.size("words"))
    )
    line_window = Window.partitionBy("doc_id", "version").orderBy("line")
    line_runs = (
        candidates.filter(F.col("line").isNotNull())
        .distinct()
        .withColumn("run", F.col("line") - F.row_number().over(line_window))
        .groupBy("doc_id", "version", "run")
        .agg(
            F.flatten(
                F.sort_array(F.collect_list(F.struct("line", "words")))["words"]
            ).alias("words")
        )
    )
    passages = candidates.select("doc_id", "words").union(
        line_runs.select("doc_id", "words")
    )
    return passages.filter(F.size("words") > 1).distinct()


def _score_passages(
    passages: DataFrame, templates_df: DataFrame, min_ratio: float
) -> DataFrame:
    """Compute `dice` for each passage-template pair that satisfies the size bound."""
    num_bigrams = F.size("words") - 1
    max_template_size = templates_df.agg(F.max(num_bigrams)).first()[0] or 0
    bucketed_templates = templates_df.select(
        "licence",
        _hash_bigrams().alias("wanted"),
        F.explode(
            F.sequence(
                _size_bucket(num_bigrams * min_ratio),
                _size_bucket(num_bigrams / min_ratio),
            )
        ).alias("size_class"),
    )
    passage_size = F.size("bigrams")
    template_size = F.size("wanted")
    return (
        passages.filter(num_bigrams * min_ratio <= max_template_size)
        .select(
            "doc_id",
            F.xxhash64("words").alias("passage"),
            _size_bucket(num_bigrams).alias("size_class"),
            _hash_bigrams().alias("bigrams"),
        )
        .join(F.broadcast(bucketed_templates), "size_class")
        .filter(
            F.least(passage_size, template_size)
            >= min_ratio * F.greatest(passage_size, template_size)
        )
        .withColumn(
            "dice",
            2
            * F.size(F.array_intersect("bigrams", "wanted"))
            / (passage_size + template_size),
        )
    )


def _size_bucket(num_bigrams: Column) -> Column:
    return F.floor(2 * F.log2(num_bigrams))


def _hash_bigrams() -> Column:
    """Encode the bigram multiset of `words` as a set by hashing each bigram with its occurrence index."""
    bigram_hashes = F.transform(
        F.slice("words", 2, F.size("words")),
        lambda word, i: F.xxhash64(F.get("words", i), word),
    )
    occurrence_hashes = F.transform(
        F.array(F.sort_array(bigram_hashes)),
        lambda bigrams: F.transform(
            bigrams,
            lambda bigram, i: F.xxhash64(bigram, i - F.array_position(bigrams, bigram)),
        ),
    )
    return occurrence_hashes[0]
