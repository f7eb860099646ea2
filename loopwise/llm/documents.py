"""Corpus table schemas and document selection helpers shared across operators."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loopwise.plans.skew import Lookup
from loopwise.schemas import Schema

CORPUS_TABLES: Mapping[str, Schema] = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "embeddings": {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
}
_FOLDS, _HELD_OUT_FOLD = 4, 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from the file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the held-out test split, the quarter of documents that must be excluded from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % _FOLDS).eqNullSafe(_HELD_OUT_FOLD)


def null_safe_id_key() -> Column:
    """Return `doc_id` as a null-safe join key."""
    return F.array(F.col("doc_id").cast("bigint")).alias("id_key")


def select_by_id(docs: DataFrame, ids: DataFrame, listed: bool) -> DataFrame:
    """Semi-join `docs` to `ids` on `doc_id`, or anti-join if `listed` is false. `ids` must be distinct."""
    keyed_docs = docs.select(null_safe_id_key(), F.struct("*").alias("document"))
    lookup = Lookup(ids.select(null_safe_id_key()), ["id_key"])
    return lookup.onto(keyed_docs, "left_semi" if listed else "left_anti").select(
        "document.*"
    )


def sample_training_documents(
    docs: DataFrame, labels: DataFrame, sample_size: int, max_strata: int = 1
) -> DataFrame:
    """Return a deterministic stratified sample of up to `sample_size` documents as `doc_id`, `label` and `text`.

    `labels` must have `doc_id`, `label` and a string `stratum`; rows containing nulls are dropped. Each
    stratum gets an equal quota. If an id has several texts, the lexicographically smallest is used.
    """
    labels = labels.dropna()
    stratum_counts = (
        labels.groupBy("stratum")
        .agg(F.approx_count_distinct("doc_id"))
        .take(max_strata + 1)
    )
    if len(stratum_counts) > min(max_strata, sample_size):
        raise ValueError(
            f"the labels have more than {min(max_strata, sample_size)} classes"
        )
    quota = sample_size // max(len(stratum_counts), 1)
    # Pre-filter by hash, with oversampling, so the window below sorts only a few times the quota per stratum.
    fractions = [
        F.when(F.col("stratum") == stratum, (2 * quota + 50) / total)
        for stratum, total in stratum_counts
    ]
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    sampled_labels = (
        labels.filter(uniform_hash < F.coalesce(*fractions, F.lit(0.0)))
        .distinct()
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("stratum").orderBy(uniform_hash, "doc_id", "label")
            ),
        )
        .filter(F.col("rank") <= quota)
        .select("doc_id", "label")
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
