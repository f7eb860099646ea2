"""The live jobs, fed in random order and several batches with a failure in between, against batch results."""

import os
from dataclasses import replace
from datetime import timedelta
from itertools import groupby
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loopwise.jobs.ingest import refused_files
from loopwise.jobs.readings import create_store
from loopwise.operators.rollups import downsample, build_rollup_report
from loopwise.queries import streams
from loopwise.schemas import ARRIVAL
from loopwise.sources.inputs import stream_feed
from loopwise.sources.store import Store
from loopwise.sources.tables import READINGS
from loopwise.sources.xml_folder import stream_folder
from loopwise.streaming import aggregates, intake, series, watermarked
from tests.compare import assert_same_table, run_sql
from tests.faults import stopping_at_publication
from tests.rows import (
    DAY,
    HOUR,
    make_arrival,
    make_arrow_table,
    at,
    collect_multiset,
    read_input_rows,
    reading,
    table,
    collect_tuples,
)
from tests.test_queries import REFERENCE_SQL
from tests.xml_samples import make_xml_document

# Closed buckets depend on the order of deliveries by design, and have a test of their own.
FEED_QUERIES = [
    each
    for each in REFERENCE_SQL
    if each.__module__ == streams.__name__ and each != streams.stream_closed_buckets
]


class FeedFolder:
    """A folder to which a test delivers the feed, one file per micro-batch."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.files = 0
        self.rows = 0
        folder.mkdir()

    def deliver(self, arrivals):
        self.files += 1
        path = self.folder / f"{self.files}.parquet"
        pq.write_table(make_arrow_table(arrivals, ARRIVAL), path)
        os.utime(path, (self.files, self.files))

    def stream(self):
        return stream_feed(self.spark, str(self.folder), files_per_batch=1)

    def send(self, *readings):
        """Deliver readings, each received after all before it, and return the stream."""
        self.deliver(
            [
                make_arrival(self.rows + n, self.rows + n, row)
                for n, row in enumerate(readings)
            ]
        )
        self.rows += len(readings)
        return self.stream()


@pytest.fixture
def inbox(spark, tmp_path):
    return FeedFolder(spark, tmp_path / "inbox")


@pytest.mark.parametrize("query", FEED_QUERIES, ids=lambda query: query.__name__)
def test_order_batches_and_restarts_do_not_change_the_result(
    spark, awkward_dir, store, inbox, monkeypatch, query
):
    arrivals = read_input_rows(awkward_dir, "reading_feed")
    Random(3).shuffle(arrivals)

    def after_troubled_feed(_spark, _data_dir, job):
        for batch in range(3):
            inbox.deliver(arrivals[batch::3])
        with stopping_at_publication(2, just_after=True), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            job.run(inbox.stream(), store)
        job.run(inbox.stream(), Store(spark, store.location))
        assert store.manifest().last_batches == {job.name: 2}
        return store

    monkeypatch.setattr(streams, "_after_feed", after_troubled_feed)
    assert_same_table(
        query(spark, awkward_dir).toArrow(), run_sql(REFERENCE_SQL[query], awkward_dir)
    )


def test_a_late_reading_splits_a_gap_that_ends_days_later_and_closes_a_short_one(
    store, inbox
):
    def gaps_after(*seconds):
        series.live_gaps().run(inbox.send(*[reading("d", t) for t in seconds]), store)
        return sorted(
            collect_tuples(store.read(series.LIVE_GAPS), "prev_time", "curr_time")
        )

    def between(*pairs):
        return [(at(start), at(end)) for start, end in pairs]

    last = (5 * DAY, 9 * DAY)
    assert gaps_after(0, 20, *last) == between((0, 20), (20, 5 * DAY), last)
    last_chunk = store.manifest().chunks_of(series.LIVE_GAPS)[-1]
    assert gaps_after(10, 2 * DAY) == between((20, 2 * DAY), (2 * DAY, 5 * DAY), last)
    assert gaps_after(-3 * DAY, 15) == between(
        (-3 * DAY, 0), (20, 2 * DAY), (2 * DAY, 5 * DAY), last
    )
    assert last_chunk in store.manifest().chunks


def test_a_correction_withdraws_grid_values_on_the_other_side_of_midnight(store, inbox):
    series.live_speeds().run(
        inbox.send(reading("d", DAY - 60, speed=10), reading("d", DAY + 60, speed=20)),
        store,
    )
    assert sorted(collect_tuples(store.read(series.LIVE_SPEEDS), "speed")) == [
        (10,),
        (15,),
        (20,),
    ]
    series.live_speeds().run(inbox.send(reading("d", DAY - 60, speed=-1)), store)
    assert collect_tuples(store.read(series.LIVE_SPEEDS), "grid_time", "speed") == [
        (at(DAY + 60), 20)
    ]


def test_alerts_are_raised_and_withdrawn_while_the_stream_runs(spark, store, inbox):
    places = table(
        spark,
        [("d", "e", 20.0)],
        {"detector_id": "string", "edge_id": "string", "speed_limit": "double"},
    )
    query = aggregates.live_alerts(places).start(
        inbox.stream(), store, every=timedelta(milliseconds=100)
    )
    try:
        for speed, alerts in ((5, [(1, 1)]), (10, []), (9, [(3, 2)])):
            inbox.send(reading("d", speed, speed=speed))
            query.processAllAvailable()
            assert (
                collect_tuples(store.read(aggregates.LIVE_ALERTS), "measured", "slow")
                == alerts
            )
    finally:
        query.stop()


@pytest.mark.parametrize(
    "name",
    [
        "live_rollup",
        "live_peaks",
        "live_alerts",
        "live_deviation",
        "live_latest",
        "live_gaps",
        "live_speeds",
    ],
)
def test_a_batch_writes_as_much_as_it_brings_and_merging_chunks_changes_no_row(
    spark, store, inbox, name
):
    def rows_in(chunks):
        tables = {kept.name: kept for kept in job.appends_to}
        return sum(
            store.read_chunks(tables[chunk.table], [chunk]).count() for chunk in chunks
        )

    def contents():
        return [
            collect_multiset(store.read(kept).selectExpr("to_json(struct(*))"))
            for kept in job.appends_to
        ]

    bulk = [
        reading(f"d{n}", 200 * step, flow=60, speed=5)
        for n in range(30)
        for step in range(500)
    ]
    schema = {"detector_id": "string", "edge_id": "string", "speed_limit": "double"}
    inputs = {
        "live_alerts": [table(spark, [("d0", "e", 20.0)], schema)],
        "live_deviation": [table(spark, bulk)],
    }
    job = (vars(aggregates) | vars(series))[name](*inputs.get(name, []))
    job.run(inbox.send(*bulk), store)
    before = set(store.manifest().chunks)
    job.run(
        inbox.send(
            *[reading("d0", seconds, flow=1, speed=15) for seconds in (310, DAY + 310)]
        ),
        store,
    )
    after = set(store.manifest().chunks)
    assert before < after
    assert rows_in(after - before) <= 16

    unmerged = contents()
    with store.change() as change:
        for kept in job.appends_to:
            change.compact(kept, change.draft.chunks_of(kept))
    assert contents() == unmerged
    assert rows_in(store.manifest().chunks) == sum(rows.total() for rows in unmerged)


def test_a_rollup_over_many_batches_stays_exact_and_small(spark, store, inbox):
    readings = [reading("d", n % 3 * DAY + n, flow=n) for n in range(36)]
    for batch in range(12):
        inbox.send(*readings[3 * batch : 3 * batch + 3])
    job = replace(aggregates.live_rollup(), chunks_per_merge=4)
    with stopping_at_publication(8, just_after=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.run(inbox.stream(), store)
    job.run(inbox.stream(), Store(spark, store.location))
    assert collect_multiset(
        build_rollup_report(store.read(aggregates.LIVE_ROLLUP))
    ) == collect_multiset(downsample(table(spark, readings)))
    assert (
        store.read_chunks(aggregates.LIVE_ROLLUP, store.manifest().chunks).count() == 9
    )


def test_closed_buckets_are_the_same_delivery_by_delivery_and_are_never_revised(
    spark, sample_dir, store, inbox
):
    arrivals = read_input_rows(sample_dir, "reading_feed")
    for _, deliveries in groupby(
        sorted(arrivals, key=half_day_received), key=half_day_received
    ):
        inbox.deliver(list(deliveries))
    job = watermarked.closing_rollup()
    with stopping_at_publication(2, just_after=True), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job.run(inbox.stream(), store)
    emitted = store.manifest().chunks_of(watermarked.CLOSED_BUCKETS)
    job.run(inbox.stream(), Store(spark, store.location))
    assert emitted and set(emitted) <= set(store.manifest().chunks)
    closed = build_rollup_report(store.read(watermarked.CLOSED_BUCKETS))
    assert_same_table(closed.toArrow(), run_sql(streams.CLOSED_BUCKETS_SQL, sample_dir))


def half_day_received(row):
    return row["received_at"].date(), row["received_at"].hour // 12


def test_a_row_that_the_store_refuses_does_not_block_the_stream(store, inbox):
    intake.timely_intake().run(
        inbox.send(reading("x" * 51, 0), reading(None, 0), reading("fine", 0)), store
    )
    assert collect_tuples(store.read(READINGS), "detector_id") == [("fine",)]
    assert store.read(intake.REJECTED_ARRIVALS).count() == 2


def test_the_small_chunks_of_many_batches_are_merged(store, inbox):
    for seconds in range(5):
        inbox.send(reading("d", seconds))
    replace(intake.timely_intake(), chunks_per_merge=2).run(inbox.stream(), store)
    assert [chunk.compacted for chunk in store.manifest().chunks_of(READINGS)] == [
        True,
        True,
        False,
    ]
    assert sorted(collect_tuples(store.read(READINGS), "reading_time")) == [
        (at(seconds),) for seconds in range(5)
    ]


def test_a_stream_starts_over_in_a_store_that_was_created_anew(store, inbox):
    intake.distinct_intake().run(inbox.send(reading("d", 0)), store)
    create_store(store)
    intake.distinct_intake().run(inbox.stream(), store)
    assert store.read(READINGS).count() == 1


def test_files_are_picked_up_as_they_arrive_despite_broken_ones_and_a_stop(
    spark, store, tmp_path
):
    def deliver(file_id, text, stamp="20240101T000000.000000Z"):
        (tmp_path / "xml").mkdir(exist_ok=True)
        (tmp_path / "xml" / f"{file_id}@{stamp}.xml").write_text(text)
        return stream_folder(spark, str(tmp_path / "xml"))

    text = make_xml_document('begin="1" id="a"')
    with stopping_at_publication(), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        intake.file_ingest_job().run(deliver(1, text), store)
    deliver(1, text, stamp="20240505T000000.000000Z")
    deliver(2, text[:-4])  # a made-up file, cut off on purpose
    intake.file_ingest_job().run(deliver(3, text), store)
    assert collect_multiset(store.read(READINGS), "reading_time") == {(at(1),): 2}
    assert collect_tuples(refused_files(store), "file_id", "status") == [(2, "broken")]


def test_the_watermarked_rollup_emits_each_bucket_once_it_is_closed(store, inbox):
    def closed_after(*seconds):
        stream = watermarked.aggregate_closed_buckets(
            inbox.send(*[reading("d", t) for t in seconds])
        )
        watermarked.closed_bucket_append_job().run(stream, store)
        return collect_tuples(
            store.read(watermarked.CLOSED_BUCKETS), "bucket", "records"
        )

    assert closed_after(0, HOUR) == []
    assert closed_after(299, HOUR + 300) == [(at(0), 2)]
    assert closed_after(1) == [(at(0), 2)]
