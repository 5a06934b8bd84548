"""Compare the generic operators with brute-force results on inputs that cover every code path."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from clickledger import schemas
from clickledger.operators import running
from clickledger.operators.components import connected_components
from clickledger.operators.intervals import merge_intervals
from clickledger.operators.overlaps import most_similar, neighbour_counts
from clickledger.operators.series import fill_series_gaps
from tests.brute_force import smallest_connected
from tests.builders import make_df
from tests.comparison import assert_same_table, collect_sorted_rows
from tests.costs import moved_rows


def make_numeric_df(spark, column_names, rows):
    schema = schemas.build_schema(**dict.fromkeys(column_names, schemas.BIGINT))
    return make_df(spark, schema, [dict(zip(column_names, row)) for row in rows])


@pytest.mark.parametrize("include_current", [True, False])
def test_sliced_running_aggregates_match_plain_window(
    spark, configure, include_current
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    keys = [0, 0, 0, 1, 2]
    amounts = [None, *range(-9, 9)]
    rows = [(rng.choice(keys), time, rng.choice(amounts)) for time in range(500)]
    input_df = make_numeric_df(spark, ["key", "time", "value"], rows)
    sliced_df = running.with_range_slices(input_df, "key", "time")
    assert sliced_df.filter("key = 0").select("slice").distinct().count() > 3

    value = col("value")
    aggregates = {
        "total": running.running_sum(value),
        "least": running.running_min(value),
        "most": running.running_max(value),
    }
    actual_df = running.with_running_aggregates(
        sliced_df,
        aggregates,
        keys=["key"],
        order=["time"],
        slice_by=col("slice"),
        include_current=include_current,
    )
    window = Window.partitionBy("key").orderBy("time")
    window = window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    window_columns = {
        name: spec.aggregate(value).over(window) for name, spec in aggregates.items()
    }
    assert_same_table(
        actual_df,
        sliced_df.withColumns(window_columns)
        .fillna({"total": 0})
        .select(actual_df.columns),
    )


def test_positions_are_contiguous(spark):
    numbered_df = running.with_positions(spark.range(-500, 50_000, 3), "id")
    assert collect_sorted_rows(numbered_df, "position") == [
        (n,) for n in range(numbered_df.count())
    ]


@pytest.mark.parametrize("slice_length", [2, 25, 10_000])
def test_intervals_merge_across_slices(spark, slice_length):
    rng = random.Random(slice_length)
    starts = [(rng.randrange(3), rng.randrange(-700, 700)) for _ in range(400)]
    lengths = [0] * 20 + [4, 80]
    intervals = [
        (key, t, t + rng.choice(lengths), rng.randrange(9)) for key, t in starts
    ]
    expected = []
    for key, first, last, amount in sorted(intervals):
        if expected and expected[-1][0] == key and first - expected[-1][2] <= 3:
            expected[-1] = (
                key,
                expected[-1][1],
                max(last, expected[-1][2]),
                expected[-1][3] + amount,
            )
        else:
            expected.append((key, first, last, amount))
    df = make_numeric_df(spark, ["key", "first", "last", "amount"], intervals)
    assert (
        collect_sorted_rows(merge_intervals(df, ["key"], ["amount"], 3, slice_length))
        == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(600)] + [(5_000, n) for n in range(1_000, 1_500)]
    edges += [(-rng.randrange(1, 400), -rng.randrange(400, 800)) for _ in range(450)]
    edges_df = make_numeric_df(spark, ["a", "b"], [*edges, (9_999, 9_999)])
    labels = dict(collect_sorted_rows(connected_components(edges_df)))
    expected = smallest_connected(edges)
    assert labels.keys() == expected.keys()
    assert all(expected[label] == expected[node] for node, label in labels.items())
    assert len(set(labels.values())) == len(set(expected.values()))


@pytest.fixture(scope="module")
def groups_of():
    """Map each member to its groups, with two large, several medium and many small groups."""
    rng = random.Random(3)
    groups = defaultdict(set)
    for group, size in enumerate([140, 100, 30, 30, 12, 12, 12] + [1, 2, 3, 4] * 25):
        for member in rng.sample(range(150 if size > 4 else 60), size):
            groups[member].add(group)
    return {**groups, 999: {999}}


def make_memberships_df(spark, groups_by_member):
    sizes = Counter(group for groups in groups_by_member.values() for group in groups)
    rows = [
        (member, g, sizes[g])
        for member, groups in groups_by_member.items()
        for g in groups
    ]
    return make_numeric_df(spark, ["member", "group", "size"], rows)


@pytest.mark.parametrize("limit", [1, 4, 50, 1_000])
def test_neighbour_counts_are_exact_at_any_pairing_limit(spark, groups_of, limit):
    counts = {
        a: sum(bool(g & h) for h in groups_of.values()) - 1
        for a, g in groups_of.items()
    }
    expected = sorted((member, count) for member, count in counts.items() if count)
    assert (
        collect_sorted_rows(
            neighbour_counts(make_memberships_df(spark, groups_of), limit)
        )
        == expected
    )


@pytest.mark.parametrize("limit", [1, 4, 50, 1_000])
def test_most_similar_is_exact_at_any_pairing_limit(spark, groups_of, limit):
    expected = []
    for a, g in sorted(groups_of.items()):
        scored = [
            (-len(g & h) / len(g | h), b, len(g & h))
            for b, h in groups_of.items()
            if a != b
        ]
        top_matches = sorted(entry for entry in scored if entry[2] >= 2)[:3]
        expected += [
            (a, rank, b, shared, -s)
            for rank, (s, b, shared) in enumerate(top_matches, 1)
        ]
    assert (
        collect_sorted_rows(
            most_similar(make_memberships_df(spark, groups_of), 3, limit)
        )
        == expected
    )


@pytest.mark.parametrize("operator", [neighbour_counts, lambda df: most_similar(df, 5)])
def test_write_and_shuffle_volumes_scale_near_linearly_for_large_overlapping_groups(
    spark, operator
):
    rng, metrics = random.Random(4), []
    for member_count in (800, 1_600):
        df = make_memberships_df(
            spark, {n: set(rng.sample(range(24), 6)) for n in range(member_count)}
        )
        with moved_rows(spark) as counts:
            operator(df)
        metrics.append(counts)
    assert all(
        metrics[1][name] < 2.7 * metrics[0][name] for name in ("written", "shuffled")
    ), metrics


@pytest.mark.parametrize("slice_steps", [2, 7, 1_000])
def test_fill_series_gaps_is_independent_of_slice_length(spark, slice_steps):
    totals = {-9: 1, -8: 2, 0: 4, 30: 8}

    def build_rolling_columns(window):
        return {"recent": F.sum("amount").over(window.rowsBetween(-3, 0))}

    sparse_df = make_numeric_df(
        spark, ["key", "step", "amount"], [(1, *total) for total in totals.items()]
    )
    assert collect_sorted_rows(
        fill_series_gaps(
            sparse_df, "key", "step", ["amount"], 3, build_rolling_columns, slice_steps
        )
    ) == [
        (
            1,
            step,
            totals.get(step, 0),
            sum(totals.get(step - lag, 0) for lag in range(4)),
        )
        for step in range(-9, 31)
    ]
