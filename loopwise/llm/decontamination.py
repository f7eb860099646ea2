"""Detect benchmark contamination by matching word n-grams against a positional index of the corpus."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loopwise.llm.documents import select_by_id
from loopwise.llm.phrase_index import (
    build_index,
    find_phrases,
    get_indexed_documents,
    terms,
)
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import PersistFn, scratch, written

WINDOW_WORDS = 10
_DOCUMENT_KEY = ["segment", "place"]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Build a temporary index of `docs` and run `find_contamination_in_index` on it."""
    with scratch(docs.sparkSession) as persist:
        return find_contamination_in_index(
            persist(build_index(docs)), benchmark, ngram_size, slop
        )


def find_contamination_in_index(
    index: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """For every document in a stored index, find the spans that match the `text` of a benchmark item.

    Searches for every n-gram of `ngram_size` words in each item. Shorter items are matched whole,
    and items with no words are skipped. `slop` is the number of inserted words allowed per n-gram.

    The result has `doc_id`, `n_words`, the merged and sorted `spans` of matched words (`start` inclusive,
    `stop` exclusive), their total length `n_hit`, and the sorted distinct `item_ids`. Duplicate
    documents each get a row. Items with a null id are matched but omitted from `item_ids`.
    """
    with scratch(index.sparkSession) as persist:
        ngrams = persist(_build_benchmark_windows(benchmark, ngram_size))
        matches = persist(_find_window_matches(index, ngrams, slop, persist))
        items_by_phrase = Lookup(ngrams.select("phrase_id", "item_id"), ["phrase_id"])
        matched_items = items_by_phrase.onto(
            matches.select(*_DOCUMENT_KEY, "phrase_id").distinct()
        )
        matched_items = matched_items.groupBy(_DOCUMENT_KEY).agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        return written(
            get_indexed_documents(index)
            .join(_merge_overlapping_spans(matches), _DOCUMENT_KEY, "left")
            .join(matched_items, _DOCUMENT_KEY, "left")
            .select(
                "doc_id",
                "n_words",
                F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                *[
                    F.coalesce(name, F.array()).alias(name)
                    for name in ("spans", "item_ids")
                ],
            )
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Return the documents with no benchmark matches, as defined by `find_contamination`.

    Rows with the same id, including a null id, are kept or dropped together.
    """
    with scratch(docs.sparkSession) as persist:
        matches = _find_window_matches(
            persist(build_index(docs)),
            persist(_build_benchmark_windows(benchmark, ngram_size)),
            slop,
            persist,
        )
        return select_by_id(
            docs, written(matches.select("doc_id").distinct()), listed=False
        )


def _build_benchmark_windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each item's distinct sliding windows of words (n-grams). Identical n-grams share a `phrase_id`."""
    if ngram_size < 1:
        raise ValueError(f"a window needs at least one word, not {ngram_size}")
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    return (
        benchmark.select("item_id", terms("text").alias("words"))
        .withColumn("start", F.explode(F.when(F.size("words") > 0, start_positions)))
        .select("item_id", F.slice("words", F.col("start"), ngram_size).alias("terms"))
        .distinct()
        .withColumn("phrase_id", F.xxhash64("terms"))
    )


def _find_window_matches(
    index: DataFrame, ngrams: DataFrame, slop: int, persist: PersistFn
) -> DataFrame:
    return find_phrases(
        index, persist(ngrams.select("phrase_id", "terms").distinct()), persist, slop
    )


def _merge_overlapping_spans(matches: DataFrame) -> DataFrame:
    doc_window = Window.partitionBy(_DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.withColumn(
            "opens", F.when(F.col("start") <= prev_max_stop, 0).otherwise(1)
        )
        .withColumn("span", F.sum("opens").over(doc_window))
        .groupBy(*_DOCUMENT_KEY, "span")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(_DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
            F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
        )
    )
