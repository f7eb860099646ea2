"""Watermarked rollups for consumers that need each bucket emitted once and never revised."""

from datetime import timedelta
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import (
    FIVE_MINUTES,
    HOUR,
    distant_past,
    to_interval_string,
    to_micros,
    time_bucket,
)
from loopwise.functions.measures import ROLLUP, build_aggregations
from loopwise.operators.rollups import coarsen, summarise
from loopwise.operators.series import SERIES_KEY
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import cached, create_local_df
from loopwise.sources.store import Change, Table
from loopwise.sources.tables import summary_table
from loopwise.streaming.runner import StreamingJob

CLOSED_BUCKETS = summary_table("closed_buckets", ROLLUP)
OPEN_BUCKETS = summary_table("open_buckets", ROLLUP)
WATERMARK = Table("watermark", {"watermark": "bigint"}, key="watermark")


def closing_rollup(
    width: timedelta = FIVE_MINUTES,
    lateness: timedelta = HOUR,
    delivery: timedelta = HOUR,
) -> StreamingJob:
    """Build a job that appends each bucket to `CLOSED_BUCKETS` once the latest reading is `lateness` past its end.

    A delivery is a tumbling window of length `delivery` on `received_at`. The watermark advances after
    each one, and a row is dropped if its bucket closed before its delivery. Processing a backlog therefore
    gives the same rollup as processing in real time. Batches must contain complete deliveries, in order.
    """

    def update(change: Change, batch: DataFrame) -> None:
        store = change.store
        is_open = F.unix_micros(time_bucket(width)) + to_micros(width) > F.col(
            "watermark"
        )
        arrivals = batch.withColumn(
            "delivery", F.unix_micros(time_bucket(delivery, "received_at"))
        )
        max_event_times = sorted(
            arrivals.groupBy("delivery")
            .agg(F.unix_micros(F.max("reading_time")))
            .collect()
        )
        stored_watermark = (
            store.read(WATERMARK)
            .agg(F.coalesce(F.max("watermark"), F.unix_micros(distant_past())))
            .first()[0]
        )
        *prior_watermarks, new_watermark = accumulate(
            (time - to_micros(lateness) for _, time in max_event_times),
            max,
            initial=stored_watermark,
        )
        watermarks = zip(
            (start for start, _ in max_event_times), prior_watermarks, strict=True
        )
        watermarks = create_local_df(
            batch.sparkSession, watermarks, {"delivery": "bigint", **WATERMARK.columns}
        )
        accepted = (
            Lookup(watermarks, ["delivery"], at_most=len(max_event_times))
            .onto(arrivals)
            .filter(is_open)
        )

        pending = summarise(accepted, width).unionByName(
            store.read(OPEN_BUCKETS).drop("day")
        )
        should_close = F.unix_micros("bucket") + to_micros(width) <= new_watermark
        with cached(coarsen(pending, width)) as buckets:
            for state_table in (OPEN_BUCKETS, WATERMARK):
                change.drop(state_table)
            change.append_all(
                [
                    (CLOSED_BUCKETS, buckets.filter(should_close)),
                    (OPEN_BUCKETS, buckets.filter(~should_close)),
                    (
                        WATERMARK,
                        create_local_df(
                            batch.sparkSession, [(new_watermark,)], WATERMARK.columns
                        ),
                    ),
                ]
            )

    return StreamingJob("closing_rollup", update, [CLOSED_BUCKETS])


def aggregate_closed_buckets(
    stream: DataFrame, width: timedelta = FIVE_MINUTES, lateness: timedelta = HOUR
) -> DataFrame:
    """Aggregate a stream into buckets, each emitted once the latest reading is `lateness` past its end.

    Emitted buckets are final, so readings that arrive afterwards are dropped. This uses Spark's built-in state
    and watermark, so unlike in `closing_rollup`, which readings are dropped depends on batch boundaries.
    """
    return (
        stream.withWatermark("reading_time", to_interval_string(lateness))
        .groupBy(F.window("reading_time", to_interval_string(width)), *SERIES_KEY)
        .agg(*build_aggregations(ROLLUP))
        .select(F.col("window.start").alias("bucket"), *SERIES_KEY, *ROLLUP)
    )


def closed_bucket_append_job() -> StreamingJob:
    """Build a job that appends the output of `aggregate_closed_buckets` to `CLOSED_BUCKETS`."""
    return StreamingJob(
        "closed_buckets",
        lambda change, batch: change.append(CLOSED_BUCKETS, batch),
        [CLOSED_BUCKETS],
    )
