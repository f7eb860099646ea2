"""Build a training mix from raw documents: quality and language filtering, deduplication, decontamination and mixing.

Each stage takes a Spark session, the output of the previous stage and the input table directory.
All stages but the last return a subset of their input rows unchanged, including any extra columns.
Empty input produces empty output.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from loopwise.llm.decontamination import drop_contaminated
from loopwise.llm.documents import held_out, read_table
from loopwise.llm.languages import filter_by_language, train_language_model
from loopwise.llm.near_duplicates import drop_near_duplicates
from loopwise.llm.quality import filter_by_quality, train_quality_model
from loopwise.llm.queries import MIX_SHARE, plan_standard_mix
from loopwise.plans.workspace import scratch, written
from loopwise.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored below 0.7 by a classifier trained on `labels`.

    Null text is scored as empty text. If there are no labels, all documents are kept.
    """
    labels = read_table(spark, sf_dir, "labels").filter(~held_out())
    return filter_by_quality(docs, train_quality_model(docs, labels))


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently classified as a language in `lang`."""
    return filter_by_language(docs, train_language_model(docs.filter(~held_out())))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id from each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a `benchmark` item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, returning each document once per `epoch` it is selected for (zero to two times)."""
    return plan_standard_mix(docs).mix(docs, MIX_SHARE)


STAGES = [
    ("quality", filter_quality),
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from the `documents` table in `sf_dir`, materializing each stage as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with scratch(spark) as materialize:
        for stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return written(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    options = parser.parse_args()
    run(build_session(), options.tables).write.parquet(options.output)
