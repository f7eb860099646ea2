"""Synthetic input tables covering the edge cases that occur in detector data.

Values are multiples of 0.25, so that sums are exact and ties are common.
"""

from datetime import timedelta
from itertools import accumulate
from random import Random

from loopwise.schemas import METRICS
from loopwise.session import BROADCAST_ROWS, GROUP_ROWS
from tests.rows import DAY, HOUR, make_arrival, at, reading
from tests.xml_samples import EDGE_CASE_TEXTS

LAST_DAY = 16 * DAY
# Number of copies of one heavily duplicated reading.
COPIES = 250
# Settings that force these tables onto the large-data code paths: narrow slices and salted joins.
LARGE_DATA_SETTINGS = {
    GROUP_ROWS.key: 100,
    BROADCAST_ROWS.key: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

DETECTORS = [
    ("busy", "main_0", 100.0, 1.0),
    ("next", "main_0", 400.5, 2.0),
    ("Next", "main_0", 400.5, None),
    ("mute", "main_0", 900.0, 7.0),
    ("slow", "main_1", 50.0, 900.0),
    ("slow twin", "main_1", 250.0, 7_200.0),
    ("zähler/线圈", "ramp_0", 0.0, 0.75),
    ("", "loop_0", 10.0, 0.0),
    ("lone", "no_such_lane", 5.0, -3.0),
]
LANES = [
    ("main_0", "main", 0, 30.0, 1000.0, "0,0 1000,0"),
    ("main_1", "main", 1, 20.0, 1000.0, "0,3 1000,3"),
    ("ramp_0", "ramp", 0, 40.0, 100.0, "1000,0 1100,0"),
    ("loop_0", "loop", 0, 50.0, 40.0, "1100,0 1120,0 1100,0"),
]
ROAD_EDGES = [
    ("main", "j1", "j2", 1),
    ("beside main", "j1", "j2", None),
    ("ramp", "j2", "j3", 1),
    ("loop", "j3", "j3", 1),
    ("back", "j3", "j1", 1),
    ("dead end", "j2", "j4", 1),
    ("island", "k1", "k2", 1),
    ("island back", "k2", "k1", 1),
    *[(f"approach {n}", f"a{n + 1}", f"a{n}" if n else "j1", 1) for n in range(9)],
]
_DETECTOR_IDS = [row[0] for row in DETECTORS] + [" busy", "stranger", None]


def tables(seed: int = 7) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    history = (
        generate_readings(rng)
        + [reading("busy", DAY + 30, **_generate_metrics(rng, 0))] * COPIES
    )
    times = [row["reading_time"] for row in history]

    def sample_timestamp():
        return rng.choice(
            [None, *rng.choices(times, k=2), at(rng.uniform(-DAY, LAST_DAY + DAY))]
        )

    return {
        "detector_readings": rng.sample(history, len(history)),
        "reading_feed": _generate_feed(rng, history),
        "detector_files": [
            (index - 3, f"file {index % 5}.xml", at(index % 7 * 30_000.000001), text)
            for index, text in enumerate(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::3])
        ],
        "speed_probes": [
            (probe_id, rng.choice(_DETECTOR_IDS), sample_timestamp())
            for probe_id in range(400)
        ],
        "range_requests": [
            (
                request_id,
                rng.choice([*_DETECTOR_IDS, *["busy"] * 8]),
                sample_timestamp(),
                sample_timestamp(),
            )
            for request_id in range(300)
        ],
        "detectors": DETECTORS,
        "lanes": LANES,
        "road_edges": ROAD_EDGES,
    }


def generate_readings(rng: Random) -> list[dict]:
    """Generate dense series that cross midnight, sparse series that span weeks, and series with very few readings."""
    duplicated_series = _generate_series(
        rng, "Next", DAY - 200, 60, [5, 10, 20, 300.000001]
    )
    return [
        *duplicated_series,
        *[
            row | {"reading_time": row["reading_time"] + timedelta(seconds=607.25)}
            for row in duplicated_series
        ],
        *_generate_series(
            rng,
            "busy",
            DAY - 500,
            900,
            [0, 0.25, 0.5, 0.5, 1, 1, 1, 1] * 6 + [10, 10.000001, 60, 300],
        ),
        *_generate_series(rng, "busy", LAST_DAY, 150, [1, 1, 1, 45]),
        *_generate_series(
            rng, "next", DAY - 480, 500, [0, 2, 2, 2, 2, 2, 2, 2, 2, 11, 70]
        ),
        *_generate_series(rng, " busy", 5 * DAY, 30, [0, 5, 3 * HOUR]),
        *_generate_series(rng, "slow", 0, 330, [900] * 10 + [10 * HOUR]),
        *_generate_series(rng, "slow twin", 0, 150, [900, 7_200, 7_200, 5 * HOUR]),
        *_generate_series(rng, "zähler/线圈", DAY - 900, 250, [0.75, 12, 60]),
        *_generate_series(rng, "zähler/线圈", LAST_DAY - HOUR, 20, [60]),
        *_generate_series(rng, "", DAY - 700, 120, [30, 90]),
        reading("lone", 3 * DAY, **_generate_metrics(rng, 0)),
        *[reading("blank", 2 * DAY + seconds) for seconds in (0, 0, 150, 400)],
    ]


def _generate_series(
    rng: Random, detector_id: str, start: float, count: int, steps: list[float]
) -> list[dict]:
    times = accumulate(rng.choices(steps, k=count - 1), initial=start)
    return [
        reading(detector_id, time, **_generate_metrics(rng, index))
        for index, time in enumerate(times)
    ]


def _generate_metrics(rng: Random, index: int) -> dict:
    metrics = {
        "n_veh_contrib": rng.choice([0, 1, 1, 2, 5, -1]),
        "flow": rng.choice([0.0, 360.0, 720.0, 1800.0, 1800.0, 3600.25, -90.5]),
        "occupancy": rng.choice([0.0, 100.0, 250.0, *[rng.randrange(200) / 4] * 6]),
        "speed": rng.choice(
            [
                -1.0,
                -1.0,
                -9.0,
                0.0,
                10.0,
                *[rng.randrange(28, 64) / 4] * 14,
                40.0 + index % 90,
            ]
        ),
        "veh_length": rng.choice([-1.0, 4.25, 4.5, 12.0]),
        "n_veh_entered": rng.choice([0, 1, 1, 3, -2]),
    }
    if rng.random() < 0.02:
        metrics = dict.fromkeys(METRICS, 0)
    metrics = {
        name: None if rng.random() < 0.05 else value for name, value in metrics.items()
    }
    is_stuck = 40 <= index < 52 or 300 <= index < 560
    return metrics | {"speed": 8.5} if is_stuck else metrics


def _generate_feed(rng: Random, history: list[dict]) -> list[dict]:
    """Generate new readings, duplicates and corrections, with arrival delays ranging from negative to several days."""
    rows = [
        *_generate_series(
            rng, "busy", LAST_DAY + DAY - 600, 300, [0, 1, 1, 4, 10, 25, 300]
        ),
        *_generate_series(rng, "slow", LAST_DAY, 40, [60, 300, 900, 11 * HOUR]),
        *_generate_series(rng, "stranger", LAST_DAY + HOUR - 100, 30, [20]),
        *rng.sample(history, 40),
    ]
    rows += rng.sample(rows, 40) + [
        row | _generate_metrics(rng, 0) for row in rng.sample(rows, 60)
    ]
    arrival_ids = rng.sample(range(len(rows)), len(rows))
    delays = [-30, 2, 2, 2.5, 40, HOUR, HOUR + 0.000001, 3 * DAY]
    return [
        make_arrival(
            arrival_id,
            (row["reading_time"] - at(0)).total_seconds() + rng.choice(delays),
            row,
        )
        for arrival_id, row in zip(arrival_ids, rows, strict=True)
    ]
