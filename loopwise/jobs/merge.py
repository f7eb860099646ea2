"""Upsert the feed into the readings table, keeping the latest arrival of each reading.

Each merged row stores its arrival order, so older arrivals in later merges are ignored and merging
the same feed is idempotent.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopwise.operators.feed import ARRIVAL_ORDER, get_latest_arrivals
from loopwise.operators.series import READING_KEY
from loopwise.plans.skew import Lookup
from loopwise.plans.workspace import saved
from loopwise.schemas import READING
from loopwise.sources.store import Store
from loopwise.sources.tables import READINGS, TRACED_READINGS

log = logging.getLogger(__name__)


def merge_feed(store: Store, feed: DataFrame) -> list[date]:
    """Upsert the latest arrival per detector and timestamp, replacing all stored rows with that key.

    Only the date partitions affected by the feed are read and rewritten. Returns those that already existed.
    """
    with store.change() as change:
        upserts = saved(_get_rows_to_upsert(store, feed))
        upsert_keys = Lookup(upserts.select(*READING_KEY), READING_KEY)
        affected_days = store.days_touched(READINGS, upserts)
        if upsert_keys.rows:
            unchanged_rows = upsert_keys.onto(
                store.read(TRACED_READINGS, affected_days), "left_anti"
            )
            change.replace(
                TRACED_READINGS,
                unchanged_rows.unionByName(upserts, allowMissingColumns=True),
                affected_days,
            )
    log.info(
        "merged %d readings, rewriting %d days", upsert_keys.rows, len(affected_days)
    )
    return affected_days


def read_readings_with_origin(store: Store) -> DataFrame:
    """Read all readings with their `origin`: 'updated' or 'inserted' by a merge, otherwise 'kept'."""
    return store.read(TRACED_READINGS).select(
        *READING, F.coalesce("merged.origin", F.lit("kept")).alias("origin")
    )


def _get_rows_to_upsert(store: Store, feed: DataFrame) -> DataFrame:
    """Return the latest arrival per key as a row to upsert, unless the same or a newer arrival is already stored."""
    stored_arrivals = store.read(
        TRACED_READINGS, store.days_touched(READINGS, feed)
    ).select(*READING_KEY, "merged.arrival")
    matches = (
        Lookup(feed.select(*READING_KEY).distinct(), READING_KEY, at_most=feed.count())
        .onto(stored_arrivals, "left_semi")
        .groupBy(*READING_KEY)
        .agg(F.max("arrival").alias("stored_arrival"), F.lit("updated").alias("origin"))
    )
    arrival = F.struct(*ARRIVAL_ORDER)
    merge_metadata = F.struct(
        arrival.alias("arrival"),
        F.coalesce("origin", F.lit("inserted")).alias("origin"),
    )
    return (
        get_latest_arrivals(feed)
        .join(matches, list(READING_KEY), "left")
        .filter(F.col("stored_arrival").isNull() | (arrival > F.col("stored_arrival")))
        .select(*READING, merge_metadata.alias("merged"))
    )
