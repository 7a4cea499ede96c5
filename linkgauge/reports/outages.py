"""Reports on downtime and its overlap with planned outage windows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkgauge.functions.clock import MAX_TIMESTAMP
from linkgauge.functions.counters import sum_octets, sum_as_decimal
from linkgauge.functions.expressions import derive, alias_columns
from linkgauge.operators.cleaning import trim_keys
from linkgauge.operators.intervals import POLL_ORDER
from linkgauge.operators.relational import union_all
from linkgauge.operators.series import Series, aggregate_as_of, greatest, total
from linkgauge.operators.skew import Groups
from linkgauge.schemas import INTERFACE_KEYS
from linkgauge.sources.scratch import materialize


def _windows_by_scope(windows: DataFrame) -> dict[tuple[str, ...], DataFrame]:
    """Split valid, non-empty windows into interface and device scopes, indexed by join keys."""
    bounded_windows = derive(
        trim_keys(windows), ends_at=f"coalesce(ends_at, {MAX_TIMESTAMP})"
    )
    valid_windows = bounded_windows.where(
        "device_id IS NOT NULL AND starts_at < ends_at"
    )
    return {
        INTERFACE_KEYS: valid_windows.where("interface_id IS NOT NULL"),
        ("device_id",): valid_windows.where("interface_id IS NULL"),
    }


def mark_planned(df: DataFrame, windows: DataFrame) -> DataFrame:
    """Add a ``planned`` flag: whether a window covers the row's interface at timestamp ``at``.

    A timestamp is covered if it precedes the latest end of the windows that have started by then.
    This avoids both merging overlapping windows and a range join.
    """
    materialized_df = materialize(df)
    flagged_df = derive(materialized_df, planned="false")
    for keys, scoped_windows in _windows_by_scope(windows).items():
        window_starts = scoped_windows.selectExpr(*keys, "starts_at AS at", "ends_at")
        timeline = aggregate_as_of(
            flagged_df,
            window_starts,
            Groups.measure(materialized_df, keys),
            "at",
            covered_until=greatest("ends_at"),
        )
        flagged_timeline = timeline.derive(
            planned="planned OR (at < covered_until) IS TRUE"
        )
        flagged_df = flagged_timeline.rows.select(*flagged_df.columns)
    return flagged_df


def _planned_spans(interfaces: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the earliest window start and latest window end for each interface."""
    aggregations = alias_columns(starts_at="min(starts_at)", ends_at="max(ends_at)")
    spans = (
        interfaces.join(scoped_windows.groupBy(*keys).agg(*aggregations), list(keys))
        for keys, scoped_windows in _windows_by_scope(windows).items()
    )
    return union_all(spans).groupBy(*INTERFACE_KEYS).agg(*aggregations)


def outage_masked_volume(
    intervals: Series, windows: DataFrame, polls: DataFrame
) -> DataFrame:
    """Sum daily octets per interface, excluding intervals that end in a planned outage.

    Intervals outside the overall span of an interface's windows are pre-aggregated by day before
    the window lookup. ``polls`` can be any table that contains the keys of every interface.
    """
    spans = _planned_spans(polls.select(*INTERFACE_KEYS).distinct(), windows)
    # A null interface_id matches no span in the join, but a device-level window can still cover it.
    lookup_ts_expr = "if(interface_id IS NULL OR poll_ts >= starts_at AND poll_ts < ends_at, poll_ts, NULL)"
    partial_totals = (
        intervals.join(spans, "left")
        .rows.groupBy(
            *INTERFACE_KEYS, *alias_columns(day="date(bucket_start)", at=lookup_ts_expr)
        )
        .agg(
            *alias_columns(
                weight="count(*)",
                received=sum_as_decimal("in_octets_delta"),
                sent=sum_as_decimal("out_octets_delta"),
            )
        )
    )
    return (
        mark_planned(partial_totals, windows)
        .groupBy(*INTERFACE_KEYS, "day")
        .agg(
            *alias_columns(
                intervals="sum(weight)",
                masked_intervals="sum(if(planned, weight, 0))",
                in_octets=sum_octets("if(planned, 0, zeroifnull(received))"),
                out_octets=sum_octets("if(planned, 0, zeroifnull(sent))"),
            )
        )
    )


def availability(silver: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute the daily percentage of up polls per interface, excluding planned downtime."""
    lookup_ts_expr = "if(admin_status = 'down', poll_ts, NULL)"
    poll_counts = (
        silver.where("poll_ts IS NOT NULL AND admin_status IN ('up', 'down')")
        .groupBy(
            *INTERFACE_KEYS, *alias_columns(day="date(poll_ts)", at=lookup_ts_expr)
        )
        .agg(*alias_columns(polls="count(*)"))
    )
    daily_counts = (
        mark_planned(poll_counts, windows)
        .groupBy(*INTERFACE_KEYS, "day")
        .agg(
            *alias_columns(
                up_polls="sum(if(at IS NULL, polls, 0))",
                planned_down="sum(if(planned, polls, 0))",
                unplanned_down="sum(if(at IS NULL OR planned, 0, polls))",
            )
        )
    )
    return derive(
        daily_counts,
        availability_pct="try_divide(100 * up_polls, up_polls + unplanned_down)",
    )


def down_episodes(silver: DataFrame, interfaces: Groups) -> DataFrame:
    """Return one row per run of consecutive down polls on an interface, with its recovery time."""
    polls = (
        Series.of(silver.where("poll_ts IS NOT NULL"), interfaces, POLL_ORDER)
        .derive(is_down="admin_status <=> 'down'")
        .previous(was_down="is_down")
        .where("is_down OR was_down")
        .derive(opens="was_down IS NOT TRUE")
        .running(episode=total("int(opens)"))
    )
    aggregations = {
        "down_from": "min(poll_ts)",
        "last_down_ts": "max(poll_ts) FILTER (WHERE is_down)",
        "recovered_at": "max(poll_ts) FILTER (WHERE NOT is_down)",
        "polls": "count_if(is_down)",
    }
    return (
        polls.rows.groupBy(*INTERFACE_KEYS, "episode")
        .agg(
            *alias_columns(
                first_poll_id="max(poll_id) FILTER (WHERE opens)", **aggregations
            )
        )
        .select("first_poll_id", *INTERFACE_KEYS, *aggregations)
    )


def window_usage(silver: DataFrame, windows: DataFrame) -> DataFrame:
    """Report the status, down poll count and latest down timestamp of each planned window.

    The down poll count is the running count just before the window's end minus the running count
    just before its start, which avoids a range join. A window is ``void`` if it has no device or
    no valid time range, and otherwise ``used`` or ``unused``.
    """
    down_polls = materialize(
        silver.where("admin_status = 'down' AND poll_ts IS NOT NULL").select(
            *INTERFACE_KEYS, "poll_ts"
        )
    )
    boundary_counts = []
    for keys, scoped_windows in _windows_by_scope(windows).items():
        boundaries = derive(
            scoped_windows.selectExpr(
                *keys, "window_id", "stack(2, starts_at, -1, ends_at, 1) (at, sign)"
            ),
            at="at - INTERVAL 1 MICROSECOND",
        )
        poll_counts = down_polls.groupBy(*keys, *alias_columns(at="poll_ts")).agg(
            *alias_columns(polls="count(*)")
        )
        aggregations = {
            "so_far": total("polls"),
            "latest": greatest("if(polls > 0, at, NULL)"),
        }
        timeline = aggregate_as_of(
            boundaries,
            poll_counts,
            Groups.measure(boundaries, keys),
            "at",
            **aggregations,
        )
        boundary_counts.append(timeline.rows.select("window_id", "sign", *aggregations))
    usage = (
        union_all(boundary_counts)
        .groupBy("window_id")
        .agg(*alias_columns(inside="sum(sign * so_far)", latest="max(latest)"))
    )
    return windows.join(usage, "window_id", "left").select(
        "window_id",
        *INTERFACE_KEYS,
        "starts_at",
        "ends_at",
        *alias_columns(
            status="if(inside IS NULL, 'void', if(inside > 0, 'used', 'unused'))",
            down_polls="zeroifnull(inside)",
            last_down_ts="if(inside > 0, latest, NULL)",
        ),
    )
