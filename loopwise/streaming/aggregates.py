"""Streaming aggregates of the feed. Each micro-batch is aggregated independently and appended to the stored summaries."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import FIVE_MINUTES, HOUR, hour_of_day, to_interval_string
from loopwise.functions.measures import (
    CONGESTION,
    FLOW_STATS,
    MEAN_FLOW,
    ROLLUP,
    avg_flow,
    merge,
)
from loopwise.functions.traffic import is_congested
from loopwise.operators.congestion import join_speeds_to_placements
from loopwise.operators.feed import newest_arrivals
from loopwise.operators.ranges import RECENT_WINDOW
from loopwise.operators.rollups import BUCKET_KEY, summarise
from loopwise.operators.series import SERIES_KEY
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import saved
from loopwise.schemas import ARRIVAL
from loopwise.sources.store import Change, Table
from loopwise.sources.tables import summary_table
from loopwise.streaming.runner import StreamingJob
from loopwise.streaming.tables import (
    read_covering_ranges,
    with_revisions,
    revision,
    partial_summary_table,
)


def _merge_hourly_partials(parts: DataFrame) -> DataFrame:
    """Merge hourly partial aggregates, keeping the latest `usual_flow` since a restarted job may use a newer baseline."""
    latest_aggs = [
        F.max_by("usual_flow", "revision").alias("usual_flow"),
        F.max("revision").alias("revision"),
    ]
    return parts.groupBy(*BUCKET_KEY).agg(*merge(MEAN_FLOW), *latest_aggs)


def _with_flow_ratio(hours: DataFrame) -> DataFrame:
    ratio = F.when(F.col("usual_flow") > 0, F.col("avg_flow") / F.col("usual_flow"))
    return (
        hours.drop("revision").select("*", avg_flow()).withColumn("flow_ratio", ratio)
    )


LIVE_ROLLUP = partial_summary_table("live_rollup", ROLLUP)
LIVE_PEAKS = partial_summary_table("live_peaks", FLOW_STATS)
LIVE_SPEED_COUNTS = partial_summary_table("live_speed_counts", CONGESTION)
LIVE_ALERTS = with_revisions(
    summary_table("live_alerts", ["measured", "slow", "min_speed"], edge_id="string")
)
LIVE_DEVIATION = replace(
    summary_table("live_deviation", MEAN_FLOW, usual_flow="double", revision="bigint"),
    merge=_merge_hourly_partials,
    present=_with_flow_ratio,
)
LATEST_ARRIVALS = Table("latest_arrivals", ARRIVAL, merge=newest_arrivals)


def live_rollup(width: timedelta = FIVE_MINUTES) -> StreamingJob:
    """Build a job that maintains the rollup of all readings received so far in `LIVE_ROLLUP`."""
    return StreamingJob(
        "rollup",
        lambda change, batch: change.append(LIVE_ROLLUP, summarise(batch, width)),
        [LIVE_ROLLUP],
    )


def live_peaks(
    length: timedelta = RECENT_WINDOW, step: timedelta = HOUR
) -> StreamingJob:
    """Build a job that maintains flow statistics and peaks in `LIVE_PEAKS` over sliding windows.

    Windows slide by `step`, and their `length` spans several steps.
    """

    def update(change: Change, batch: DataFrame) -> None:
        window_start = F.window(
            "bucket", to_interval_string(length), to_interval_string(step)
        ).start.alias("bucket")
        summaries = (
            summarise(batch, step, FLOW_STATS)
            .groupBy(window_start, *SERIES_KEY)
            .agg(*merge(FLOW_STATS))
        )
        change.append(LIVE_PEAKS, summaries)

    return StreamingJob("peaks", update, [LIVE_PEAKS])


def live_alerts(placements: DataFrame) -> StreamingJob:
    """Build a job that maintains the congested five-minute buckets in `LIVE_ALERTS`.

    Counts are also stored for every bucket, so that late readings can raise or retract an alert.
    """
    placement_lookup = Lookup(saved(placements))

    def update(change: Change, batch: DataFrame) -> None:
        new_counts = change.append(
            LIVE_SPEED_COUNTS,
            summarise(
                join_speeds_to_placements(batch, placement_lookup),
                FIVE_MINUTES,
                CONGESTION,
            ),
        )
        affected_buckets = Lookup(new_counts.select(*BUCKET_KEY), BUCKET_KEY)
        stored_counts, stored_alerts = (
            affected_buckets.onto(
                read_covering_ranges(
                    change.store, table, new_counts, "bucket", "bucket"
                ),
                "left_semi",
            )
            for table in (LIVE_SPEED_COUNTS, LIVE_ALERTS)
        )
        congested = LIVE_SPEED_COUNTS.merge(
            stored_counts.unionByName(new_counts)
        ).filter(is_congested())
        change.append(
            LIVE_ALERTS,
            revision(
                LIVE_ALERTS,
                stored_alerts,
                placement_lookup.onto(congested, skewed_like=new_counts),
            ),
        )

    return StreamingJob("alerts", update, [LIVE_SPEED_COUNTS, LIVE_ALERTS])


def live_deviation(history: DataFrame) -> StreamingJob:
    """Build a job that maintains hourly mean flow and its baseline in `LIVE_DEVIATION`.

    The baseline is the mean flow in `history` for the same detector and hour of day.
    """
    baseline = history.groupBy(*SERIES_KEY, hour_of_day().alias("hour")).agg(
        F.avg("flow").alias("usual_flow")
    )
    baseline_lookup = Lookup(saved(baseline), [*SERIES_KEY, "hour"])

    def update(change: Change, batch: DataFrame) -> None:
        hourly_flow = summarise(
            batch.filter(F.col("flow").isNotNull()), HOUR, MEAN_FLOW
        )
        hourly_flow = hourly_flow.withColumns(
            {"hour": hour_of_day("bucket"), "revision": F.lit(change.draft.version)}
        )
        change.append(LIVE_DEVIATION, baseline_lookup.onto(hourly_flow, "left"))

    return StreamingJob("deviation", update, [LIVE_DEVIATION])


def live_latest() -> StreamingJob:
    """Build a job that maintains each detector's latest reading in `LATEST_ARRIVALS`.

    An older reading that arrives late never replaces a newer one.
    """

    def update(change: Change, batch: DataFrame) -> None:
        change.append(LATEST_ARRIVALS, newest_arrivals(batch))

    return StreamingJob("latest", update, [LATEST_ARRIVALS])
