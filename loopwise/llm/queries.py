"""Predefined corpus queries over a directory of input tables, with equivalent SQL where possible."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loopwise.llm.archives import read_index, read_records, write_packages
from loopwise.llm.decontamination import find_contamination
from loopwise.llm.documents import held_out, read_table
from loopwise.llm.html_text import extract_text
from loopwise.llm.languages import identify_languages, train_language_model
from loopwise.llm.licences import scan_licences
from loopwise.llm.mixing import MixPlan, plan_mix, round_robin_weights
from loopwise.llm.near_duplicates import cluster_near_duplicates
from loopwise.llm.quality import score_quality, train_quality_model
from loopwise.llm.similar_vectors import find_vector_components
from loopwise.llm.warc import (
    REVISIT,
    build_page_records,
    payload_digest,
    resolve_revisits,
)
from loopwise.plans.workspace import scratch_folder, written

MIX_SHARE = 1.5


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size, with round-robin source weights of 3, 1 and 2 and at most two epochs."""
    return plan_mix(docs, round_robin_weights((3, 1, 2)), [MIX_SHARE], max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    allocations = plan_standard_mix(
        read_table(spark, data_dir, "documents")
    ).allotments()
    return allocations.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by benchmark 10-grams, and summarize the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_WORDS_SQL = r"""regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, words, least(len(words), 10) AS width
          FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark) WHERE len(words) > 0),
windows AS (
    SELECT item_id, unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)])
           AS phrase
    FROM items),
passages AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM docs, (SELECT DISTINCT width FROM items)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS listed
    FROM (SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
          FROM passages JOIN windows USING (phrase))
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and a comma-separated list of all detected licences."""
    licence_matches = scan_licences(read_table(spark, data_dir, "documents"))
    return licence_matches.select(
        "doc_id",
        "licence",
        "dice",
        F.array_join("matches.licence", ",").alias("licences"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to web archives with deduplicated payloads, then read them back and return the record metadata."""
    with scratch_folder(spark, "archives") as archive_dir:
        packages = write_packages(
            build_page_records(read_table(spark, data_dir, "pages")), archive_dir
        )
        records = read_records(read_index(packages)).select(
            "record_id",
            "record_type",
            "refers_to",
            "digest",
            F.col("fields")["page-id"].cast("bigint").alias("page_id"),
            F.length("payload").cast("bigint").alias("payload_bytes"),
            payload_digest("payload").alias("payload_digest"),
        )
        records = written(records)
    return resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == REVISIT, F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, excluding held-out labels from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding held-out documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = train_language_model(docs.filter(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count and connected component at a cosine similarity of at least 0.9."""
    return find_vector_components(read_table(spark, data_dir, "embeddings"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag the one to keep in each cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    return extract_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text"
    )
