"""Views of the detector registry: reporting periods, locations and adjacent detectors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import seconds_to_micros
from loopwise.plans.slices import with_adjacent


def get_reporting_periods(detectors: DataFrame) -> DataFrame:
    """Return `period_micros` for each detector with a positive reporting period."""
    period = seconds_to_micros(F.col("period_seconds")).alias("period_micros")
    return detectors.select("detector_id", period).filter(F.col("period_micros") > 0)


def get_placements(detectors: DataFrame, lanes: DataFrame) -> DataFrame:
    """Return the lane, road edge and speed limit of each detector with a known lane."""
    return detectors.join(lanes, "lane_id").select(
        "detector_id", "lane_id", "edge_id", "speed_limit"
    )


def build_sections(detectors: DataFrame) -> DataFrame:
    """Return the `upstream_id`, `downstream_id` and `length` of each lane section between consecutive detectors."""
    with_prev = with_adjacent(
        detectors, ["lane_id"], [F.floor("lane_pos")], ["lane_pos", "detector_id"]
    )
    return with_prev.filter(F.col("previous").isNotNull()).select(
        F.col("previous.detector_id").alias("upstream_id"),
        F.col("detector_id").alias("downstream_id"),
        (F.col("lane_pos") - F.col("previous.lane_pos")).alias("length"),
    )


def explode_section_ends(sections: DataFrame) -> DataFrame:
    """Explode each section into one row per endpoint, with its `detector_id` and an `is_upstream` flag."""
    endpoints = F.stack(
        F.lit(2), "upstream_id", F.lit(True), "downstream_id", F.lit(False)
    )
    return sections.select("*", endpoints.alias("detector_id", "is_upstream"))
