"""Tests for the ML models, evaluated on holdout data."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from loopwise.functions.clock import timestamp_lit
from loopwise.models.clustering import cluster_profiles, build_daily_profiles
from loopwise.models.forecast import forecast_flows
from loopwise.models.holdout import get_holdout_start
from loopwise.models.imputation import impute_speeds
from loopwise.queries import models
from loopwise.sources.inputs import read_history
from tests.rows import (
    DAY,
    HOUR,
    at,
    collect_multiset,
    read_input_rows,
    reading,
    table,
    collect_tuples,
    write_tables,
)


@pytest.fixture(scope="module")
def history(larger_dir):
    return read_input_rows(larger_dir, "detector_readings")


@pytest.fixture(scope="module")
def first_test_day(history):
    return max(row["reading_time"] for row in history).date() - timedelta(days=2)


def mean_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: fmean(values) for key, values in groups.items()}


def test_forecast_outperforms_previous_hour_baseline(
    spark, larger_dir, history, first_test_day
):
    hourly_flow = mean_by_key(
        (
            (
                row["detector_id"],
                row["reading_time"].replace(minute=0, second=0, microsecond=0),
            ),
            row["flow"],
        )
        for row in history
        if row["flow"] is not None
    )
    result = sorted(collect_tuples(models.forecast_hourly_flow(spark, larger_dir)))
    assert [row[:4] for row in result] == [
        (
            name,
            hour,
            pytest.approx(flow),
            pytest.approx(hourly_flow[name, hour - timedelta(hours=1)]),
        )
        for (name, hour), flow in sorted(hourly_flow.items())
        if hour.date() >= first_test_day
        and (name, hour - timedelta(hours=1)) in hourly_flow
    ]
    actual, previous, predicted = np.array([row[2:] for row in result]).T
    assert np.abs(predicted - actual).mean() < 0.8 * np.abs(previous - actual).mean()


def test_forecast_has_no_leakage_from_target_hour_or_later(spark, sample_dir):
    readings = read_history(spark, sample_dir)
    noon = timestamp_lit(get_holdout_start(readings) + timedelta(hours=12))
    perturbed_df = readings.withColumn(
        "flow", F.col("flow") * F.when(F.col("reading_time") >= noon, 9).otherwise(1)
    )
    original_predictions, perturbed_predictions = (
        sorted(
            collect_tuples(
                forecast_flows(df).predictions.filter(F.col("hour_start") <= noon),
                "predicted_flow",
            )
        )
        for df in (readings, perturbed_df)
    )
    assert original_predictions
    np.testing.assert_allclose(original_predictions, perturbed_predictions)


@pytest.mark.parametrize("training_flows", [[], [0, 0, 0], [500, 500], [500] * 30])
def test_forecast_stays_in_range_with_little_or_no_training_data(spark, training_flows):
    rows = [
        reading("old", hour * HOUR, flow=flow)
        for hour, flow in enumerate(training_flows)
    ]
    rows += [
        reading("new", 9 * DAY + hour * HOUR, flow=flow)
        for hour, flow in enumerate([-50, 0, 700, 900])
    ]
    evaluation = forecast_flows(table(spark, rows))
    assert (evaluation.tested_rows, evaluation.baseline_error) == (
        3,
        pytest.approx(950 / 3),
    )
    assert all(
        0 <= flow < 2000
        for (flow,) in collect_tuples(evaluation.predictions, "predicted_flow")
    )


def test_imputation_outperforms_detector_mean_baseline(
    spark, larger_dir, history, first_test_day
):
    valid_rows = [
        row
        for row in history
        if (row["n_veh_contrib"] or 0) > 0
        and (row["speed"] is None or row["speed"] > 0)
    ]
    training = [
        (row["detector_id"], row["speed"])
        for row in valid_rows
        if row["reading_time"].date() < first_test_day
    ]
    training = [(name, speed) for name, speed in training if speed]
    global_mean = fmean(speed for _, speed in training)
    baseline = defaultdict(lambda: global_mean, mean_by_key(training))
    result = collect_tuples(models.impute_speed_model(spark, larger_dir))
    assert Counter(row[:3] for row in result) == Counter(
        (row["detector_id"], row["reading_time"], row["speed"])
        for row in valid_rows
        if row["reading_time"].date() >= first_test_day
    )
    assert all(0 < predicted < 1000 for *_, predicted in result)
    errors = np.abs(
        [
            (predicted - actual, baseline[name] - actual)
            for name, _, actual, predicted in result
            if actual
        ]
    )
    assert errors[:, 0].mean() < 0.5 * errors[:, 1].mean()


def test_imputation_has_no_leakage_from_holdout_speeds(spark, awkward_dir):
    readings = read_history(spark, awkward_dir)
    is_holdout = F.col("reading_time") >= timestamp_lit(at(DAY))
    perturbed_df = readings.withColumn(
        "speed", F.col("speed") * F.when(is_holdout, 3).otherwise(1)
    )
    original_predictions, perturbed_predictions = (
        collect_multiset(impute_speeds(df, at(DAY)).predictions, "predicted_speed")
        for df in (readings, perturbed_df)
    )
    assert original_predictions == perturbed_predictions
    assert min(original_predictions)[0] > 0


def test_imputation_predicts_without_training_data(spark):
    evaluation = impute_speeds(table(spark, [reading("d", 0, n_veh_contrib=1)]))
    assert evaluation.tested_rows == 0
    assert collect_tuples(evaluation.predictions, "predicted_speed")[0][0] > 0


def test_profiles_are_assigned_to_nearest_centroid(spark, larger_dir, history):
    hourly_flow = mean_by_key(
        ((row["detector_id"], row["reading_time"].hour), row["flow"])
        for row in history
        if row["flow"] is not None and row["flow"] >= 0
    )
    raw_profiles = {
        name: [hourly_flow.get((name, hour)) for hour in range(24)]
        for name, _ in sorted(hourly_flow)
    }
    expected = {
        name: np.divide(flows, sum(flows))
        for name, flows in raw_profiles.items()
        if None not in flows and sum(flows)
    }
    detector_ids, *columns = zip(
        *sorted(collect_tuples(models.cluster_daily_profiles(spark, larger_dir))),
        strict=True,
    )
    profiles, labels, distances = map(np.array, columns)
    assert list(detector_ids) == list(expected)
    np.testing.assert_allclose(profiles, list(expected.values()))

    assert set(labels) == {0, 1, 2, 3}
    centroid_distances = np.array(
        [
            np.linalg.norm(profiles - profiles[labels == label].mean(axis=0), axis=1)
            for label in range(4)
        ]
    )
    assert list(centroid_distances.argmin(axis=0)) == list(labels)
    np.testing.assert_allclose(centroid_distances.min(axis=0), distances, atol=1e-12)


@pytest.mark.parametrize("peaks", [[8], [8, 17], [3, 8, 12, 17]])
def test_cluster_count_is_capped_at_distinct_profile_count(spark, peaks):
    detector_peaks = [peaks[0]] * 30 + peaks * 2
    rows = [
        reading(f"d{n}", hour * HOUR, flow=900 if hour == peak else 100)
        for n, peak in enumerate(detector_peaks)
        for hour in range(24)
    ]
    clusters = collect_tuples(
        cluster_profiles(build_daily_profiles(table(spark, rows))),
        "cluster_id",
        "distance",
    )
    assert {label for label, _ in clusters} == set(range(len(peaks)))
    assert max(distance for _, distance in clusters) < 1e-12


@pytest.mark.parametrize("blockage", ["trickle", "closure", "standing queue"])
def test_detects_incidents_and_ignores_rush_hours_and_detector_faults(
    spark, tmp_path, blockage
):
    free_flow = (900, 25, 5)
    jam = (900, 6, 21)
    low_flow = (150, 26, 1)
    faulty = (900, 3, 5)
    no_traffic, standstill = (0, -1, 0), (0, -1, 80)
    blockage_states = {
        "trickle": (jam, low_flow),
        "closure": (jam, no_traffic),
        "standing queue": (standstill, no_traffic),
    }
    # Synthetic events on one section: (day, hour) -> (upstream state, downstream state).
    events = {
        (2, 13): (jam, jam),
        (2, 14): (jam, jam),
        (9, 11): blockage_states[blockage],
        (4, 5): (free_flow, no_traffic),
        (4, 18): (no_traffic, no_traffic),
        (7, 22): (standstill, free_flow),
        (3, 20): (faulty, free_flow),
        (10, 2): (jam, free_flow),
        (8, 16): (faulty, faulty),
        **{(day, 8): (jam, jam) for day in range(14) if day % 7 < 5},
    }
    rng, rows = Random(8), []
    for seconds in range(0, 14 * DAY, 300):
        states = events.get(
            (seconds // DAY, seconds % DAY // HOUR), (free_flow, free_flow)
        )
        for name, state in zip(("up", "down"), states, strict=True):
            flow, speed, occupancy = (value * rng.gauss(1, 0.05) for value in state)
            rows.append(
                reading(name, seconds, flow=flow, speed=speed, occupancy=occupancy)
            )
    data_dir = write_tables(
        tmp_path,
        detector_readings=rows,
        detectors=[("up", "lane", 100.0, 300.0), ("down", "lane", 600.0, 300.0)],
        lanes=[("lane", "edge", 0, 27.0, 1000.0, "0,0 1000,0")],
    )
    incidents = models.detect_traffic_incidents(spark, data_dir)
    assert sorted(
        collect_tuples(
            incidents,
            "incident_rank",
            "upstream_id",
            "period_start",
            "period_end",
            "pattern",
        )
    ) == [
        (1, "up", at(2 * DAY + 13 * HOUR), at(2 * DAY + 15 * HOUR), "slowdown"),
        (2, "up", at(9 * DAY + 11 * HOUR), at(9 * DAY + 12 * HOUR), "blockage"),
    ]
