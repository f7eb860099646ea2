"""Point-in-time URL filtering: each capture is checked against the list entries in effect at its fetch time.

An entry's `pattern` is a host with an optional path, such as "example.org/forum". It matches that
host and its subdomains, and that path and its subpaths. Patterns and URLs are normalized the same way:
the scheme, user, port, query, fragment and empty segments are dropped, the path is percent-decoded,
and the host is lowercased.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loopwise.functions.clock import WEEK, floor_to, to_micros
from loopwise.plans.skew import Lookup
from loopwise.plans.slices import RunningAggregate, plan_time_slices, with_running
from loopwise.plans.workspace import scratch, written

_ENTRY_KEY = ["list_name", "pattern"]
_VERDICT_COLUMNS = ("blocked", *_ENTRY_KEY, "valid_from", "valid_to")
_HOST_AND_PATH = r"(?s)^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#]*)"
# List histories span years, so an entry's daily aggregates are rolled up into longer periods before being combined.
_PERIOD = 8 * WEEK
_TEXT_BYTES_PER_ROW = 32


def build_validity_intervals(changes: DataFrame) -> DataFrame:
    """Build the half-open intervals [`valid_from`, `valid_to`) during which each `pattern` was on each `list_name`.

    Each change sets whether a pattern is `listed` as of `changed_at`. Entries still in effect have a
    null `valid_to`. No-op changes and changes with a null field or no host are ignored. If a pattern
    is both added and removed at the same timestamp, it counts as listed.
    """
    changed_at = F.col("changed_at")
    is_listed = F.col("listed")
    states = written(
        changes.filter(F.size(_host_labels("pattern")) > 0)
        .select(
            "list_name",
            _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
                "pattern"
            ),
            changed_at,
            is_listed,
        )
        .dropna()
        .groupBy(*_ENTRY_KEY, changed_at)
        .agg(F.bool_or(is_listed).alias("listed"))
    )
    next_removal = {
        "valid_to": RunningAggregate(
            F.min, F.when(~is_listed, changed_at), backward=True
        )
    }
    return (
        _with_running_totals(states, "changed_at", next_removal)
        .filter(is_listed)
        .groupBy(*_ENTRY_KEY, "valid_to")
        .agg(F.min(changed_at).alias("valid_from"))
        .select(*_ENTRY_KEY, "valid_from", "valid_to")
    )


def flag_blocked_captures(
    captures: DataFrame, intervals: DataFrame, allow_lists: Collection[str] = ()
) -> DataFrame:
    """Flag whether each capture's `url` was `blocked` at `fetched_at`, and add the interval that determined this.

    Among the matching intervals from `build_validity_intervals`, the longest pattern takes precedence. It
    blocks the capture unless its list is in `allow_lists`. Ties prefer blocking, then the first list name and
    pattern in sort order. Captures with no match, host or fetch time are not blocked and get null interval columns.
    All rows are returned, including duplicates. Existing columns with the same names as added ones are replaced.
    """
    visit_key = F.unhex(
        F.md5(F.concat(F.unix_micros("fetched_at").cast("string"), F.lit(" "), "url"))
    ).alias("visit")
    with scratch(captures.sparkSession) as persist:
        intervals = persist(intervals)
        entry_lookup = _build_pattern_lookup(
            persist(intervals.select(*_ENTRY_KEY).distinct()), ["pattern"]
        )
        candidates = captures.select(
            visit_key,
            "fetched_at",
            _host_labels("url").alias("labels"),
            _path_segments("url").alias("segments"),
        ).select(
            "visit",
            "fetched_at",
            F.explode(_candidate_patterns(entry_lookup.table)).alias("pattern"),
        )
        pattern_matches = persist(
            entry_lookup.onto(candidates.filter(F.col("fetched_at").isNotNull()))
        )
        active_intervals = persist(
            _asof_join_intervals(
                persist(pattern_matches.drop("visit").distinct()), intervals
            )
        )

        precedence = F.struct(
            -F.length("pattern"), ~F.col("blocked"), *_VERDICT_COLUMNS
        )
        verdicts = written(
            _build_pattern_lookup(active_intervals, [*_ENTRY_KEY, "fetched_at"])
            .onto(pattern_matches)
            .withColumn("blocked", ~F.col("list_name").isin(list(allow_lists)))
            .groupBy("visit")
            .agg(F.min(precedence).alias("verdict"))
            .select("visit", *[f"verdict.{name}" for name in _VERDICT_COLUMNS])
        )
    keyed_captures = captures.drop(*_VERDICT_COLUMNS).select(
        visit_key, F.struct("*").alias("capture")
    )
    flagged_captures = (
        _build_pattern_lookup(verdicts, ["visit"])
        .onto(keyed_captures, "left")
        .fillna({"blocked": False})
    )
    return flagged_captures.select("capture.*", *_VERDICT_COLUMNS)


def _build_pattern_lookup(entries: DataFrame, join_keys: Sequence[str]) -> Lookup:
    """Build a lookup that counts text bytes as extra rows toward the broadcast limit, as patterns can be any length."""
    row_weight = 1 + F.ceil(F.octet_length(F.concat(*_ENTRY_KEY)) / _TEXT_BYTES_PER_ROW)
    return Lookup(
        entries, join_keys, at_most=entries.agg(F.sum(row_weight)).first()[0] or 0
    )


def _with_running_totals(
    df: DataFrame, time_col: str, aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Add running aggregates per entry, time-sliced to handle skew: one entry may match a third of all captures."""
    slices = plan_time_slices(df, _ENTRY_KEY, time_col)
    partition_cols = [floor_to(F.col("slice"), to_micros(_PERIOD)), *slices.parts]
    return with_running(
        slices.cut(df, time_col),
        _ENTRY_KEY,
        partition_cols,
        F.unix_micros(time_col),
        aggregates,
    )


def _host_labels(url_col: str) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url_col, _HOST_AND_PATH, 1)), r"\."), ""
    )


def _path_segments(url_col: str) -> Column:
    path = F.rtrim(F.regexp_extract(url_col, _HOST_AND_PATH, 2))
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.array_remove(F.split(F.coalesce(decoded, path), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def _candidate_patterns(entries: DataFrame) -> Column:
    """Generate all patterns matching a URL's `labels` and `segments`, up to the maximum depths in `entries`."""
    parts = F.split("pattern", "/")
    max_labels, max_segments = entries.agg(
        F.max(F.size(F.split(parts[0], r"\."))), F.max(F.size(parts) - 1)
    ).first()
    labels = F.col("labels")
    segments = F.col("segments")
    host_suffixes = F.transform(
        F.slice(labels, 1, max_labels or 0), lambda _, i: F.slice(labels, -i - 1, i + 1)
    )
    depths = F.sequence(
        F.lit(0), F.least(F.array_size(segments), F.lit(max_segments or 0))
    )
    return F.flatten(
        F.transform(
            host_suffixes,
            lambda host: F.transform(
                depths, lambda depth: _build_pattern(host, F.slice(segments, 1, depth))
            ),
        )
    )


def _asof_join_intervals(fetch_times: DataFrame, intervals: DataFrame) -> DataFrame:
    """As-of join fetch times to each entry's intervals by unioning them and forward-filling the latest interval."""
    timeline = fetch_times.unionByName(intervals, allowMissingColumns=True)
    timeline = timeline.withColumn("time", F.coalesce("fetched_at", "valid_from"))
    latest_interval = {
        "latest": RunningAggregate(
            F.max,
            F.when(F.col("fetched_at").isNull(), F.struct("valid_from", "valid_to")),
        )
    }
    return (
        _with_running_totals(timeline, "time", latest_interval)
        .select(*_ENTRY_KEY, "fetched_at", "latest.*")
        .filter(F.col("fetched_at") >= F.col("valid_from"))
        .filter(F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    )
