"""Parse the raw attribute strings of XML records into typed, validated readings."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import timestamp_lit, seconds_between, seconds_to_micros
from loopwise.functions.numbers import parse_double, parse_int
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import saved
from loopwise.schemas import MAX_ID_LENGTH, METRICS

METRIC_TEXT_COLUMNS = {
    "n_veh_contrib": "contrib_text",
    "flow": "flow_text",
    "occupancy": "occupancy_text",
    "speed": "speed_text",
    "veh_length": "length_text",
    "n_veh_entered": "entered_text",
}
_PARSERS = {"int": parse_int, "double": parse_double}


def anchor_time(records: DataFrame, start: Column | str = "load_start") -> DataFrame:
    """Add `reading_time`: `start` plus the record's offset in seconds, rounded to the nearest microsecond.

    The result is null if the offset is missing or malformed, or if the timestamp falls outside the years 1 to 9999.
    """
    offset = seconds_to_micros(parse_double(F.col("begin_text")))
    time = F.timestamp_micros(F.try_add(F.unix_micros(start), offset))
    return records.withColumn("reading_time", time).withColumn(
        "reading_time",
        F.when(
            F.col("reading_time").between(
                timestamp_lit(datetime.min), timestamp_lit(datetime.max)
            ),
            F.col("reading_time"),
        ),
    )


def cast_metrics(records: DataFrame) -> DataFrame:
    """Add `detector_id` and the six typed metrics. Missing metrics default to 0, and malformed ones become null."""
    metrics = {
        name: _PARSERS[METRICS[name]](F.coalesce(text_col, F.lit("0")))
        for name, text_col in METRIC_TEXT_COLUMNS.items()
    }
    return records.withColumns({"detector_id": F.col("id_text"), **metrics})


def validate_records(typed: DataFrame) -> DataFrame:
    """Add a rejection `reason`: the first of bad_begin, bad_id and bad_metric that applies, or null for a valid record."""
    reason = (
        F.when(F.col("reading_time").isNull(), "bad_begin")
        .when(
            F.col("detector_id").isNull() | (F.length("detector_id") > MAX_ID_LENGTH),
            "bad_id",
        )
        .when(reduce(or_, [F.col(name).isNull() for name in METRICS]), "bad_metric")
    )
    return typed.withColumn("reason", reason)


def find_duplicate_files(files: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file's content, with the original's ID and the time shift from it.

    Contents are compared by SHA-256 digest, so they are read once and never shuffled.
    """
    non_empty_files = files.filter(F.octet_length("xml_text") > 0)
    digests = saved(
        non_empty_files.select(
            "file_id", "load_start", F.sha2("xml_text", 256).alias("digest")
        )
    )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(F.struct("load_start", "file_id")).alias("original"),
            F.count("*").alias("deliveries"),
        )
        .filter(F.col("deliveries") > 1)
    )
    return (
        Lookup(originals, ["digest"])
        .onto(digests)
        .filter(F.col("file_id") != F.col("original.file_id"))
        .select(
            "file_id",
            F.col("original.file_id").alias("original_file_id"),
            seconds_between("original.load_start", "load_start").alias("shift_seconds"),
        )
    )
