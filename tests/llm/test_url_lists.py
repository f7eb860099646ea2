"""Test point-in-time URL list lookups against a change log replay per capture. All hosts and lists are synthetic."""

from collections import Counter
from datetime import timedelta
from random import Random

import pytest

from loopwise.functions.clock import EPOCH
from loopwise.llm.url_lists import flag_blocked_captures, build_validity_intervals
from loopwise.plans.workspace import create_local_df
from tests.llm.corpus import with_conflicting_columns

CHANGE_SCHEMA = {
    "list_name": "string",
    "pattern": "string",
    "changed_at": "timestamp",
    "listed": "boolean",
}
CAPTURE_SCHEMA = {"url": "string", "fetched_at": "timestamp"}


def hour(offset: float):
    return EPOCH + timedelta(hours=offset)


def collect_multiset(df, *columns: str) -> Counter:
    return Counter(
        tuple(row.values()) for row in df.select(*columns or "*").toArrow().to_pylist()
    )


def test_builds_validity_intervals_from_changes(spark):
    history = [(offset, True) for offset in (1, 1, 30, 50, 99)] + [
        (offset, False) for offset in (0, 50, 70, 80)
    ]
    changes = [
        ("ads", "HTTP://Ads.example.:80//x/", hour(offset), listed)
        for offset, listed in history
    ]
    changes += [
        (None, "a.example", hour(1), True),
        ("ads", None, hour(1), True),
        ("ads", "/path", hour(1), True),
    ]
    changes += [("ads", "a.example", None, True), ("ads", "a.example", hour(1), None)]
    assert collect_multiset(
        build_validity_intervals(
            with_conflicting_columns(create_local_df(spark, changes, CHANGE_SCHEMA))
        )
    ) == Counter(
        [
            ("ads", "ads.example/x", hour(1), hour(70)),
            ("ads", "ads.example/x", hour(99), None),
        ]
    )


def test_entries_match_by_url_pattern_and_validity_interval(spark):
    changes = [
        ("spam", "bad.example", hour(10), True),
        ("spam", "bad.example", hour(20), False),
        ("fine", "bad.example/docs", hour(0), True),
        ("spam", "[::1]", hour(0), True),
        *[(name, "both.example", hour(0), True) for name in ("fine", "spam", "worse")],
    ]
    blocked = [
        "bad.example",
        "https://u:p@WWW.bad.example.:8/a?b#c",
        "//bad.example/docs%zz",
        "http://[::1]:80/",
    ]
    blocked += [
        "http://both.example",
        f"http://{'a.' * 20_000}bad.example{'/a' * 20_000}",
    ]
    allowed = ["http://bad.example/docs", "http://m.bad.example//%64ocs/a"]
    unlisted = [
        "http://notbad.example",
        "http://bad.example.org",
        "http://x.example/?bad.example",
        "",
        "http://",
        None,
    ]
    expected = [
        *[(url, hour(10), True, "spam") for url in blocked * 2],
        *[(url, hour(10), False, "fine") for url in allowed],
        *[(url, hour(10), False, None) for url in unlisted],
        *[("bad.example", time, False, None) for time in (hour(9.99), hour(20), None)],
    ]
    captures_df = with_conflicting_columns(
        create_local_df(
            spark, expected, {**CAPTURE_SCHEMA, "blocked": "boolean", "time": "string"}
        )
    )
    flagged_df = flag_blocked_captures(
        captures_df,
        build_validity_intervals(create_local_df(spark, changes, CHANGE_SCHEMA)),
        ["fine"],
    )
    assert collect_multiset(
        flagged_df, *CAPTURE_SCHEMA, "blocked", "list_name"
    ) == Counter(expected)
    assert flagged_df.columns[:-5] == captures_df.drop("blocked").columns


def test_skewed_host_with_frequent_changes_matches_replay(spark, as_if_huge):
    rng = Random(1)
    patterns = [
        "hot.example",
        "hot.example",
        "www.hot.example",
        "hot.example/a",
        "cold.example",
        "example",
    ]
    changes = [
        (
            rng.choice(["fine", "spam"]),
            rng.choice(patterns),
            hour(rng.randrange(90)),
            rng.random() < 0.4,
        )
        for _ in range(500)
    ]
    host_paths = [
        ("hot.example", ""),
        ("www.hot.example", "/a/b"),
        ("www.hot.example", "/b"),
        ("cold.example", "/a"),
    ]
    visits = [
        (*rng.choice(host_paths), hour(rng.randrange(-20, 800) / 8))
        for _ in range(1_500)
    ]
    visits += [visits[0]] * 700

    def is_blocked_at(host: str, path: str, time) -> bool:
        state = {
            (name, pattern): listed
            for name, pattern, changed_at, listed in sorted(changes)
            if changed_at <= time
        }
        matches = [
            (len(pattern), name == "spam")
            for (name, pattern), listed in state.items()
            for domain, _, prefix in [pattern.partition("/")]
            if listed
            and f".{host}".endswith(f".{domain}")
            and (not prefix or f"{path}/".startswith(f"/{prefix}/"))
        ]
        return max(matches, default=(0, False))[1]

    expected = [
        (f"http://{host}{path}", time, is_blocked_at(host, path, time))
        for host, path, time in visits
    ]
    captures_df = create_local_df(spark, [row[:2] for row in expected], CAPTURE_SCHEMA)
    flagged_df = flag_blocked_captures(
        captures_df,
        build_validity_intervals(create_local_df(spark, changes, CHANGE_SCHEMA)),
        ["fine"],
    )
    assert collect_multiset(flagged_df, *CAPTURE_SCHEMA, "blocked") == Counter(expected)


@pytest.mark.parametrize(
    ("visits", "changes"),
    [([], [("a", "a.example", EPOCH, True)]), ([("a.example", EPOCH)], [])],
)
def test_empty_tables_block_nothing(spark, visits, changes):
    intervals_df = build_validity_intervals(
        create_local_df(spark, changes, CHANGE_SCHEMA)
    )
    flagged_df = flag_blocked_captures(
        create_local_df(spark, visits, CAPTURE_SCHEMA), intervals_df
    )
    assert [row.blocked for row in flagged_df.collect()] == [False] * len(visits)
